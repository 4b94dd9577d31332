"""Aircraft position reports: normalising, checking, de-duplicating and slicing.

A report is one row of 19 feed fields.  ``(aircraft, second)`` is not a key:
an aircraft may report twice in one second from different positions, and
the same report may arrive more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.ranking import with_global_position
from skyledger.functions import times as T

# The feed fields in feed order with their stored column names.
FEED_TO_STORED = [
    ("AircraftId", "aircraft_id"), ("Latitude", "latitude"), ("Longitude", "longitude"),
    ("Track", "track"), ("Altitude", "altitude"), ("Speed", "speed"), ("Squawk", "squawk"),
    ("RadarId", "radar_id"), ("Type", "aircraft_type"), ("Registration", "registration"),
    ("LastUpdate", "last_update"), ("Origin", "origin"), ("Destination", "destination"),
    ("Flight", "flight"), ("Onground", "onground"), ("Vspeed", "vspeed"), ("Callsign", "callsign"),
    ("SourceType", "source_type"), ("ETA", "eta"),
]
FEED_FIELDS = [f for f, _ in FEED_TO_STORED]
STORED_COLUMNS = [s for _, s in FEED_TO_STORED]
COORDINATE = "decimal(9,6)"
INT_STORED = ("track", "altitude", "speed", "squawk", "vspeed", "eta")
_OTHER_TYPES = {"latitude": COORDINATE, "longitude": COORDINATE, "last_update": "timestamp", "onground": "boolean"}
STORED_SCHEMA = ", ".join(f"{s} {'int' if s in INT_STORED else _OTHER_TYPES.get(s, 'string')}" for s in STORED_COLUMNS)
ROW_DIGEST = "row_digest"
TEXT_STORED = ("aircraft_id", "radar_id", "aircraft_type", "registration", "origin",
               "destination", "flight", "callsign", "source_type")

# Length limits of the stored text columns (characters, untrimmed).
STORED_MAX_LENGTH = {
    "aircraft_id": 10, "registration": 20, "flight": 10, "callsign": 10, "aircraft_type": 20,
    "origin": 3, "destination": 3, "source_type": 50, "radar_id": 10,
}
# Length limits of the feed rules (characters, after trimming white space).
FEED_MAX_LENGTH = {
    "AircraftId": 10, "Type": 20, "Registration": 20, "Origin": 3, "Destination": 3,
    "Flight": 20, "Callsign": 20, "SourceType": 100,
}
FEED_TEXT_FIELDS = tuple(FEED_MAX_LENGTH)


def normalized_columns() -> list[Column]:
    """Feed fields converted to stored names and types.

    Coordinates become decimal(9,6) rounded half up, integers 32-bit; values
    out of range become null.  On-ground is true for 1 and false for 0 only.
    """
    out = []
    for feed, stored in FEED_TO_STORED:
        c = F.col(feed)
        if stored in ("latitude", "longitude"):
            c = c.try_cast(COORDINATE)
        elif stored in INT_STORED:
            c = c.try_cast("int")
        elif stored == "onground":
            c = F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False))
        elif stored == "last_update":
            c = T.epoch_instant(c)
        out.append(c.alias(stored))
    return out


def normalize_positions(reports: DataFrame) -> DataFrame:
    """Every report in stored column names and types; no row is dropped."""
    return reports.select(*normalized_columns())


def position_timestamps(reports: DataFrame) -> DataFrame:
    """Distinct epoch seconds with their UTC instant and UTC date."""
    return reports.where(F.col("LastUpdate").isNotNull()).select("LastUpdate").distinct().select(
        F.col("LastUpdate").alias("last_update_epoch"),
        T.epoch_instant("LastUpdate").alias("last_update"),
        T.utc_date(T.epoch_instant("LastUpdate")).alias("report_date"),
    )


def distinct_positions(reports: DataFrame) -> DataFrame:
    """One row per distinct 19-field report with the number of copies.

    Grouping keys compare nulls as equal, as required.
    """
    return reports.groupBy(*FEED_FIELDS).agg(F.count(F.lit(1)).alias("copies"))


# Bounds of the stored types, for checks on the raw feed values.
INT32_MIN, INT32_MAX = -2147483648, 2147483647
# decimal(9,6) holds |x| <= 999.999999; half-up rounding pushes this and above out.
COORDINATE_LIMIT = 999.9999995


def _out_of_range(stored: str, raw: Column) -> Column:
    """True when a non-null feed value does not fit the stored type (its normalised value is null)."""
    if stored in ("latitude", "longitude"):
        return F.isnan(raw) | (F.abs(raw) >= F.lit(COORDINATE_LIMIT))
    if stored in INT_STORED:
        return (raw < F.lit(INT32_MIN)) | (raw > F.lit(INT32_MAX))
    if stored == "last_update":
        return ~raw.between(-T.MAX_EPOCH_SECONDS, T.MAX_EPOCH_SECONDS)
    if stored == "onground":
        return ~raw.isin(0, 1)
    return F.lit(False)


def _constraint_rules() -> list[tuple[Column, str]]:
    """(failed condition, rule name) pairs of the stored-table rules, in stored column order.

    The rules are those of the normalised values, stated on the raw feed
    values with plain comparisons: a value is null after normalising when it
    is null or does not fit its stored type, so no cast runs per check.
    """
    rules = []
    for feed, stored in FEED_TO_STORED:
        raw = F.col(feed)
        unfit = raw.isNotNull() & _out_of_range(stored, raw)
        if stored != "radar_id":
            rules.append((raw.isNull() | unfit, f"{stored}:not_null"))
        if stored in STORED_MAX_LENGTH:
            rules.append((F.coalesce(F.length(raw) > STORED_MAX_LENGTH[stored], F.lit(False)),
                          f"{stored}:max_length"))
        if stored == "onground":
            rules.append((unfit, "onground:boolean"))
        elif stored in ("latitude", "longitude") or stored in INT_STORED or stored == "last_update":
            rules.append((unfit, f"{stored}:range"))
    return rules


def constraint_errors(reports: DataFrame | None = None) -> Column:
    """Stored-table rules broken by a report, in stored column order.

    Rules apply to the normalised values: every column but radar_id must be
    non-null after normalising (so an out-of-range number or an on-ground
    value other than 0 and 1 also fails ``not_null``), text must fit its
    untrimmed length limit, on-ground must come from 0 or 1, and coordinates
    and integers must fit their stored types.
    """
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in _constraint_rules()]))


def passes_constraints() -> Column:
    """True when no rule fails; cheaper than building the error list for every row."""
    failed = F.lit(False)
    for cond, _ in _constraint_rules():
        failed = failed | cond
    return ~failed


def position_constraint_check(reports: DataFrame) -> DataFrame:
    errors = constraint_errors(reports)
    return reports.select("AircraftId", "LastUpdate", errors.alias("errors")).select(
        "AircraftId", "LastUpdate", "errors", (F.size("errors") == 0).alias("ok")
    )


_TRIM = r"(?U)^\s+|\s+$"


def feed_errors() -> Column:
    """Feed-rule failures in feed field order.

    Every field but RadarId is required.  Text is trimmed of surrounding
    white space first; empty text is ``blank`` and text over its limit
    ``max_length``.  Numbers pass when present.
    """
    checks = []
    for feed in FEED_FIELDS:
        if feed == "RadarId":
            continue
        raw = F.col(feed)
        checks.append(F.when(raw.isNull(), F.lit(f"{feed}:required")))
        if feed in FEED_MAX_LENGTH:
            trimmed = F.regexp_replace(raw, _TRIM, "")
            checks.append(F.when(trimmed == "", F.lit(f"{feed}:blank")))
            checks.append(F.when(F.length(trimmed) > FEED_MAX_LENGTH[feed], F.lit(f"{feed}:max_length")))
    return F.array_compact(F.array(*checks))


def validate_positions(reports: DataFrame) -> DataFrame:
    return reports.select("AircraftId", "LastUpdate", feed_errors().alias("errors")).select(
        "AircraftId", "LastUpdate", "errors", (F.size("errors") == 0).alias("valid")
    )


def stored_and_rejected(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reports into distinct stored rows (with report_date) and rejects.

    Rejected reports keep their feed fields and the list of rules they break.
    Stored rows are distinct over the 19 stored columns, so repeats collapse
    while two different reports of one aircraft in one second stay two rows.
    """
    checked = reports.select(*FEED_FIELDS, passes_constraints().alias("ok"))
    stored = checked.where("ok").select(*normalized_columns()).distinct().withColumn(
        "report_date", T.utc_date("last_update"))
    rejected = checked.where(~F.col("ok")).select(*FEED_FIELDS, constraint_errors().alias("errors"))
    return stored, rejected


def with_digest(stored: DataFrame) -> DataFrame:
    """Stored rows with ``row_digest``, equal for equal reports only; it tells repeats without reading all columns."""
    values = F.struct(*[F.unix_seconds(c).alias(c) if c == "last_update" else F.col(c) for c in STORED_COLUMNS])
    return stored.withColumn(ROW_DIGEST, F.md5(F.to_json(values)))


def by_date(stored: DataFrame) -> DataFrame:
    """Rows brought together by report date, so that a write split by date makes few files; a large date keeps several tasks."""
    return stored.hint("rebalance", "report_date")


def position_load(reports: DataFrame) -> DataFrame:
    return stored_and_rejected(reports)[0]


def position_slice(reports: DataFrame, start: int = 1000, end: int = 2000) -> DataFrame:
    """Distinct reports among the first ``end`` rows that are not among the first ``start``.

    Rows are ordered by receipt time, file and all feed fields, nulls first;
    rows tied in every one of those are identical, so the tie order does not
    matter.  Rows are counted by time of receipt first; only those up to the time that
    holds row ``end`` are put in order, by one range-partitioned numbering
    that serves both limits.
    """
    order = [F.col(c).asc_nulls_first() for c in ["received_at", "source_file", *FEED_FIELDS]]
    earliest = reports.groupBy("received_at").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("received_at").asc_nulls_first()).limit(end)
    before = F.sum("n").over(Window.orderBy(F.col("received_at").asc_nulls_first())) - F.col("n")
    last = earliest.select("received_at", before.alias("before")).where(F.col("before") < end).agg(F.max("received_at").alias("_last"))
    early = reports.join(F.broadcast(last), F.col("received_at").isNull() | (F.col("received_at") <= F.col("_last")))  # one row
    numbered = with_global_position(early.select("received_at", "source_file", *FEED_FIELDS), order, "_pos")
    head = numbered.where(F.col("_pos") <= end)
    return head.select(*FEED_FIELDS).subtract(head.where(F.col("_pos") <= start).select(*FEED_FIELDS))


def position_counts_by_report_date(stored: DataFrame) -> DataFrame:
    """Stored rows and distinct aircraft per report date."""
    return stored.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("positions"),
        F.countDistinct("aircraft_id").alias("aircraft"),
    )


def approx_distinct_aircraft(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct aircraft per UTC day.

    Each executor builds a sketch per day and only sketches are shuffled; the
    relative standard deviation ``rsd`` of 1% keeps estimates well inside 5%.
    """
    return reports.where(F.col("LastUpdate").isNotNull() & F.col("AircraftId").isNotNull()).groupBy(
        T.utc_date(T.epoch_instant("LastUpdate")).alias("report_date")
    ).agg(F.approx_count_distinct("AircraftId", rsd).cast("double").alias("approx_aircraft"))

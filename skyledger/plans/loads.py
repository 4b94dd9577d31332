"""Loads: the schedule feed into four tables and the position feed into one.

A load writes dimensions first, then flights, then statuses, then rejects,
each into its own ``load_id`` folder (``skyledger.sources.store``), so a
failed or repeated load is fixed by running the same load id again.  Row
counts come from ``DataFrame.observe`` on the writes themselves, not from
extra passes over the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import dimensions as D
from skyledger.operators import positions as P
from skyledger.operators import quality as Q
from skyledger.operators import schedule as S
from skyledger.operators.ranking import with_global_position
from skyledger.sources.store import load_path, path_exists, read_stored, write_load
from skyledger.sources.tables import SCHEDULE_FEED, read_columns

FLIGHTS, STATUSES, AIRLINES, AIRPORTS, TRACKINGS = (
    "flights", "flight_statuses", "airlines", "airports", "flight_trackings",
)
SCHEDULE_REJECTS, POSITION_REJECTS = "rejects_schedule", "rejects_positions"
DIM_COLUMNS = ["id", "iata_code", "icao_code", "faa_code", "name"]
Q_GATES = (
    "departure_estimated_out_gate", "departure_actual_out_gate",
    "arrival_estimated_in_gate", "arrival_actual_in_gate",
)


@dataclass
class LoadReport:
    """Rows each table received in one load."""

    load_id: str
    rows: dict[str, int] = field(default_factory=dict)


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def add_dimension_codes(spark: SparkSession, root: str, codes: DataFrame, load_id: str) -> dict[str, int]:
    """Store the (entity, code) pairs the airline and airport tables lack, under ``load_id``.

    A stored code keeps its key for good: a rerun of a load adds only codes
    that no load has stored, for flights of later loads may point to the others.
    Returns the codes that each table now holds from this load.  New keys
    continue after the largest stored key of each table.  Both
    tables are numbered in one distributed pass ordered by (entity, code);
    the per-entity key bases and offsets are one row per entity, joined by
    broadcast.
    """
    tables = {D.AIRLINE: AIRLINES, D.AIRPORT: AIRPORTS}
    stored = [
        df.select(F.lit(entity).alias("entity"), "iata_code", "id")
        for entity, table in tables.items()
        if (df := read_stored(spark, root, table)) is not None
    ]
    unseen = codes.select("entity", "code")
    bases = None
    if stored:
        existing = stored[0] if len(stored) == 1 else stored[0].unionByName(stored[1])
        unseen = unseen.join(
            existing, (unseen["entity"] == existing["entity"]) & unseen["code"].eqNullSafe(existing["iata_code"]),
            "left_anti")
        bases = existing.groupBy("entity").agg(F.max("id").alias("_base"))
    numbered = with_global_position(unseen, [F.col("entity").asc(), F.col("code").asc_nulls_first()], "pos")
    firsts = numbered.groupBy("entity").agg(F.min("pos").alias("_first"))
    keyed = numbered.join(F.broadcast(firsts), "entity")
    if bases is not None:
        keyed = keyed.join(F.broadcast(bases), "entity", "left")
    else:
        keyed = keyed.withColumn("_base", F.lit(None).cast("long"))
    keyed = keyed.select(
        "entity", (F.coalesce(F.col("_base"), F.lit(0)) + F.col("pos") - F.col("_first") + 1).alias("id"),
        F.col("code").alias("iata_code"),
    )
    written = {}
    for entity, table in tables.items():
        new = keyed.where(F.col("entity") == entity).select(
            "id", "iata_code", *[F.lit(None).cast("string").alias(c) for c in ("icao_code", "faa_code", "name")])
        write_load(new, root, table, load_id, keep=True)
        written[table] = read_stored(spark, root, table).where(F.col("load_id") == load_id).count()
    return written


def load_schedule(spark: SparkSession, feed: DataFrame, root: str, load_id: str, reuse_parse: bool = True) -> LoadReport:
    """Load a schedule feed (envelopes) into airlines, airports, flights and flight_statuses.

    Scheduled snapshots whose scheduled times do not parse, and rows that
    break the stored-table rules, go to the schedule rejects with a reason.
    With ``reuse_parse`` the parsed snapshots are persisted (memory, spilling
    to disk) for the three writes and released after; a lost executor's
    share is recomputed from the feed.
    """
    report = LoadReport(load_id)
    report.rows.update(add_dimension_codes(spark, root, D.feed_codes(feed), load_id))

    timed = S.timed_scheduled_snapshots(feed)
    if reuse_parse:
        timed = timed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _write_schedule_facts(spark, timed, root, load_id, report)
    finally:
        if reuse_parse:
            timed.unpersist()


def _write_schedule_facts(spark: SparkSession, timed: DataFrame, root: str, load_id: str,
                          report: LoadReport) -> LoadReport:
    flights = S.flight_rows(timed, ("sequenceNumber", "status_state", "updated_at"))
    flights = flights.withColumn("_flight_ok", Q.flight_passes())
    airlines = read_stored(spark, root, AIRLINES)
    airports = read_stored(spark, root, AIRPORTS)
    keyed = D.resolve_dimension_keys(flights, airlines, airports)

    stored_flights = keyed.where("_flight_ok").select(
        *S.FLIGHT_COLUMNS, F.col("sequenceNumber").alias("sequence_number"),
        "airline_id", "departure_airport_id", "arrival_airport_id",
    )
    stored_flights, f_obs = _observed(stored_flights, FLIGHTS)
    write_load(stored_flights, root, FLIGHTS, load_id)
    report.rows[FLIGHTS] = f_obs.get["rows"]

    statuses = _statuses_checked(timed)
    kept_statuses = statuses.where(F.col("_ok")).select(*S.STATUS_COLUMNS)
    kept_statuses, s_obs = _observed(kept_statuses, STATUSES)
    write_load(kept_statuses, root, STATUSES, load_id)
    report.rows[STATUSES] = s_obs.get["rows"]

    rejects = S.rejected_snapshots(timed).select(*S.SNAPSHOT_KEY, "reason").unionByName(
        flights.where(~F.col("_flight_ok")).select(
            *S.SNAPSHOT_KEY, F.concat_ws(",", Q.flight_errors()).alias("reason")
        )
    ).unionByName(
        statuses.where(~F.col("_ok") & F.col("_flight_ok")).select(
            *S.SNAPSHOT_KEY, F.concat_ws(",", Q.status_errors()).alias("reason")
        )
    )
    rejects, r_obs = _observed(rejects, SCHEDULE_REJECTS)
    write_load(rejects, root, SCHEDULE_REJECTS, load_id)
    report.rows[SCHEDULE_REJECTS] = r_obs.get["rows"]
    return report


def _statuses_checked(timed: DataFrame) -> DataFrame:
    """Status rows with their own rule failures and whether their flight row is stored."""
    rows = S.flight_rows(timed, ("status_state", "updated_at", *Q_GATES))
    rows = rows.where(F.col("updated_at").isNotNull())
    return rows.select(
        *S.SNAPSHOT_KEY,
        F.col("status_state").alias("state"), "updated_at", *Q_GATES,
        *[F.lit(None).cast("string").alias(c) for c in S.STATUS_COLUMNS[9:]],
        Q.flight_passes().alias("_flight_ok"),
    ).withColumn("_ok", F.col("_flight_ok") & Q.status_passes())


def load_positions(spark: SparkSession, reports: DataFrame, root: str, load_id: str) -> LoadReport:
    """Load position reports into flight_trackings by report date; rejects keep their rules."""
    report = LoadReport(load_id)
    stored, rejected = P.stored_and_rejected(reports)
    stored, s_obs = _observed(P.by_date(P.with_digest(stored)), TRACKINGS)
    write_load(stored, root, TRACKINGS, load_id, partition_by=["report_date"])
    report.rows[TRACKINGS] = s_obs.get["rows"]
    rejected, r_obs = _observed(rejected, POSITION_REJECTS)
    write_load(rejected, root, POSITION_REJECTS, load_id)
    report.rows[POSITION_REJECTS] = r_obs.get["rows"]
    return report


def stored_positions(spark: SparkSession, root: str) -> DataFrame:
    """All stored positions with their load; no rows if nothing has been stored yet."""
    stored = read_stored(spark, root, TRACKINGS)
    if stored is None:  # a write that is split by date leaves no file for no rows
        return spark.createDataFrame([], P.STORED_SCHEMA + ", report_date date, load_id string")
    return stored.select(*P.STORED_COLUMNS, "report_date", "load_id")


def append_flight_tables(flights: DataFrame, statuses: DataFrame, root: str, load_id: str) -> dict[str, int]:
    """Write flights, then statuses, under ``load_id``.

    A table with no rows is skipped, unless an earlier run of the load stored
    some: those are removed.
    """
    written = {}
    for table, df in ((FLIGHTS, flights), (STATUSES, statuses)):
        if df.isEmpty() and not path_exists(df.sparkSession, load_path(root, table, load_id)):
            continue
        df, obs = _observed(df, table)
        write_load(df, root, table, load_id)
        written[table] = obs.get["rows"]
    return written


def append_positions(stored: DataFrame, root: str, load_id: str) -> int:
    """Write stored position rows under ``load_id`` split by report_date, replacing the load whole."""
    stored, obs = _observed(P.by_date(P.with_digest(stored)), TRACKINGS)
    write_load(stored, root, TRACKINGS, load_id, partition_by=["report_date"])
    return obs.get["rows"]


def rows_per_load(spark: SparkSession, root: str, tables: list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """Stored row counts per table and load (and any further partition columns)."""
    parts = []
    for table in tables:
        df = read_stored(spark, root, table)
        if df is None:
            continue
        parts.append(df.groupBy("load_id", *by).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "load_id", *by, "rows"))
    if not parts:
        dates = "".join(f", {c} date" for c in by)
        return spark.createDataFrame([], f"table_name string, load_id string{dates}, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _run_root(spark: SparkSession, purpose: str, root: str | None) -> str:
    from skyledger.session import new_run_dir

    return root or new_run_dir(spark, purpose)


def schedule_load(spark: SparkSession, base_dir: str, root: str | None = None, load_id: str = "schedule") -> DataFrame:
    """Run the schedule load of ``base_dir`` and return the stored flights rows of the load."""
    from skyledger.plans.schedule import read_feed

    root = _run_root(spark, "schedule-load", root)
    load_schedule(spark, read_feed(spark, base_dir), root, load_id)
    return read_stored(spark, root, FLIGHTS).where(F.col("load_id") == load_id).select(*S.FLIGHT_COLUMNS)


def position_load(spark: SparkSession, base_dir: str, root: str | None = None, load_id: str = "positions") -> DataFrame:
    """Run the position load of ``base_dir`` and return the stored rows of the load."""
    from skyledger.plans.positions import reports

    root = _run_root(spark, "position-load", root)
    load_positions(spark, reports(spark, base_dir), root, load_id)
    return stored_positions(spark, root).where(F.col("load_id") == load_id).drop("load_id")


def load_all_feeds(spark: SparkSession, base_dir: str, root: str | None = None, load_id: str = "all") -> DataFrame:
    """Schedule load, then position load; rows written per table.

    A failing schedule load raises before any position is loaded.
    """
    from skyledger.plans.positions import reports
    from skyledger.plans.schedule import read_feed

    root = _run_root(spark, "load-all", root)
    sched = load_schedule(spark, read_feed(spark, base_dir), root, load_id)
    pos = load_positions(spark, reports(spark, base_dir), root, load_id)
    rows = [(t, int(sched.rows[t])) for t in (AIRLINES, AIRPORTS, FLIGHTS, STATUSES)]
    rows.append((TRACKINGS, int(pos.rows[TRACKINGS])))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def load_row_counts(spark: SparkSession, base_dir: str, root: str | None = None, load_id: str = "counts") -> DataFrame:
    """Rows read, stored and set aside by the schedule and position loads."""
    from skyledger.plans.positions import reports
    from skyledger.plans.schedule import read_feed

    root = _run_root(spark, "load-counts", root)
    feed = read_feed(spark, base_dir)
    details = F.aggregate("data", F.lit(0).cast("bigint"), lambda n, item: n + F.greatest(F.size(item["statusDetails"]), F.lit(0)))
    snapshots = read_columns(spark, base_dir, SCHEDULE_FEED, ["data.statusDetails.state"]).where("data is not null").agg(F.sum(details)).first()[0]
    sched = load_schedule(spark, feed, root, load_id)
    unreadable = read_stored(spark, root, SCHEDULE_REJECTS).where((F.col("load_id") == load_id) & F.endswith("reason", F.lit(S.UNREADABLE)))

    raw = reports(spark, base_dir)
    pos = load_positions(spark, raw, root, load_id)
    rejected = read_stored(spark, root, POSITION_REJECTS).where(F.col("load_id") == load_id)
    rows = [
        ("positions_read", raw.count()),
        ("positions_stored", int(pos.rows[TRACKINGS])),
        ("positions_rejected", P.normalize_positions(rejected).distinct().count()),
        ("snapshots_read", int(snapshots or 0)),
        ("flights_written", int(sched.rows[FLIGHTS])),
        ("flights_rejected", unreadable.count()),
        ("statuses_written", int(sched.rows[STATUSES])),
    ]
    return spark.createDataFrame(rows, "metric string, value bigint")


def append_flight_tables_scenario(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write one load's flights and statuses under 'a', again under 'a', then under 'b'.

    The stored counts show that a rerun replaces its load and a new load appends.
    """
    from skyledger.plans.schedule import timed

    root = _run_root(spark, "append-flights", root)
    t = timed(spark, base_dir)
    flights = Q.stored_flights(t)
    statuses = _statuses_checked(t).where(F.col("_ok")).select(*S.STATUS_COLUMNS)
    for load_id in ("a", "a", "b"):
        append_flight_tables(flights, statuses, root, load_id)
    return rows_per_load(spark, root, [FLIGHTS, STATUSES])

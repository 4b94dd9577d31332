"""Validation of schedule documents and stored-table rules for flights and statuses.

Every check yields an ``errors`` array column of ``PATH:RULE`` texts built
with ``array_compact(array(when(failed, rule), ...))``, so a row is checked
in one projection on the executors and every reject names its rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators import schedule as S

_TRIM = r"(?U)^\s+|\s+$"

# The rules of a schedule document: (path, kind, max length).  Kinds: "text"
# (required, non-blank after trimming), "int" (required), "object" (required
# nested object whose own fields are listed after it).
SCHEDULE_DOCUMENT_RULES = [
    ("status_key", "text", 100),
    ("schedule_instance_key", "text", 100),
    ("elapsed_time", "int", None),
    ("carrier", "object", None),
    ("carrier.carrier_iata", "text", 10),
    ("carrier.carrier_icao", "text", 10),
    ("carrier.flight_number", "int", None),
    ("carrier.sequence_number", "int", None),
    ("carrier.elapsed_time", "int", None),
    ("carrier.flight_type", "text", None),
    ("carrier.departure_airport", "object", None),
    ("carrier.departure_airport.iata", "text", 10),
    ("carrier.departure_airport.icao", "text", 10),
    ("carrier.departure_terminal", "text", None),
    ("carrier.departure_date", "object", None),
    ("carrier.departure_date.local", "text", None),
    ("carrier.departure_date.utc", "text", None),
    ("carrier.departure_time", "object", None),
    ("carrier.departure_time.local", "text", None),
    ("carrier.departure_time.utc", "text", None),
    ("carrier.arrival_airport", "object", None),
    ("carrier.arrival_airport.iata", "text", 10),
    ("carrier.arrival_airport.icao", "text", 10),
    ("carrier.arrival_terminal", "text", None),
    ("carrier.arrival_date", "object", None),
    ("carrier.arrival_date.local", "text", None),
    ("carrier.arrival_date.utc", "text", None),
    ("carrier.arrival_time", "object", None),
    ("carrier.arrival_time.local", "text", None),
    ("carrier.arrival_time.utc", "text", None),
    ("carrier.aircraft_type_iata", "text", 3),
    ("carrier.service_type_iata", "text", 1),
]


def _parents_present(path: str) -> Column:
    """True when every enclosing object of ``path`` is present (its own check applies)."""
    parts = path.split(".")
    cond = F.lit(True)
    for i in range(1, len(parts)):
        cond = cond & F.col(".".join(parts[:i])).isNotNull()
    return cond


def schedule_document_errors() -> Column:
    """Sorted ``PATH:RULE`` failures of a schedule document."""
    checks = []
    for path, kind, limit in SCHEDULE_DOCUMENT_RULES:
        value = F.col(path)
        reach = _parents_present(path)
        checks.append(F.when(reach & value.isNull(), F.lit(f"{path}:required")))
        if kind == "text":
            trimmed = F.regexp_replace(value, _TRIM, "")
            checks.append(F.when(reach & (trimmed == ""), F.lit(f"{path}:blank")))
            if limit is not None:
                checks.append(F.when(reach & (F.length(trimmed) > limit), F.lit(f"{path}:max_length")))
    return F.array_sort(F.array_compact(F.array(*checks)))


def validate_schedules(documents: DataFrame) -> DataFrame:
    return documents.select("document_id", schedule_document_errors().alias("errors")).select(
        "document_id", "errors", (F.size("errors") == 0).alias("valid")
    )


def _not_null(col: str) -> Column:
    return F.when(F.col(col).isNull(), F.lit(f"{col}:not_null"))


def _max_length(col: str, limit: int) -> Column:
    return F.when(F.length(col) > limit, F.lit(f"{col}:max_length"))


def _flight_rules() -> list[Column]:
    return [
        _not_null("flight_number"), _max_length("flight_number", 10),
        _not_null("flight_type"), _max_length("flight_type", 50),
        _max_length("carrier_iata", 10), _max_length("departure_iata", 10), _max_length("arrival_iata", 10),
    ]


def _status_rules() -> list[Column]:
    return [_not_null("state"), _max_length("state", 50), _not_null("updated_at")]


def flight_errors() -> Column:
    """Stored-table rules of a flights row, sorted."""
    return F.array_sort(F.array_compact(F.array(*_flight_rules())))


def status_errors() -> Column:
    """Stored-table rules of a flight_statuses row, sorted."""
    return F.array_sort(F.array_compact(F.array(*_status_rules())))


def _passes(rules: list[Column]) -> Column:
    """True when no rule yields a failure; avoids building a list for rows that pass."""
    failed = F.lit(False)
    for rule in rules:
        failed = failed | rule.isNotNull()
    return ~failed


def flight_passes() -> Column:
    return _passes(_flight_rules())


def status_passes() -> Column:
    return _passes(_status_rules())


def stored_flights(timed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The flights rows that are stored: built from timed snapshots and free of rule failures."""
    return S.flight_rows(timed, extra).where(flight_passes())


KEY = ["envelope_id", "item_no", "status_no"]


def flight_constraint_check(flights: DataFrame, statuses: DataFrame) -> DataFrame:
    f = flights.select(F.lit("flights").alias("table_name"), *KEY, flight_errors().alias("errors"))
    s = statuses.select(F.lit("flight_statuses").alias("table_name"), *KEY, status_errors().alias("errors"))
    return f.unionByName(s).withColumn("ok", F.size("errors") == 0)


def reject_summary(checked: dict[str, DataFrame]) -> DataFrame:
    """Failures per (check, error) over several checks' ``errors`` columns.

    Pairs are exploded and counted with a partial aggregation, so a rule that
    fails on a large share of rows is pre-counted on every executor.
    """
    parts = [
        df.select(F.lit(name).alias("check"), F.explode("errors").alias("error"))
        for name, df in checked.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("check", "error").agg(F.count(F.lit(1)).alias("failures"))

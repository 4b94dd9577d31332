"""Hand edits of airlines and airports, applied to tables that loads have stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import dimensions as D
from skyledger.operators import schedule as S
from skyledger.operators.ranking import with_global_position
from skyledger.plans.loads import AIRLINES, AIRPORTS, FLIGHTS, STATUSES, load_schedule
from skyledger.sources.store import LOAD_ID, read_stored, table_root
from skyledger.sources.tables import REFERENCE_EDITS, read_table

TABLES = {D.AIRLINE: AIRLINES, D.AIRPORT: AIRPORTS}
EDITED = ["icao_code", "faa_code", "name"]
EDITS_LOAD = "reference-edits"  # load id of rows that only an edit has created


def last_edits(edits: DataFrame) -> DataFrame:
    """The edit that counts for each entity and code; unknown entities and actions are ignored."""
    known = edits.where(F.col("entity").isin(*TABLES) & F.col("action").isin(D.UPSERT, D.DELETE))
    latest = known.groupBy("entity", "iata_code").agg(
        F.max_by(F.struct("action", *EDITED), F.struct("edited_at", "edit_id")).alias("e"))
    return latest.select("entity", F.col("iata_code").alias("code"), "e.*")


def apply_reference_edits(spark: SparkSession, edits: DataFrame, root: str, new_root: str) -> None:
    """Write the schedule tables under ``root`` with ``edits`` applied as a new version under ``new_root``.

    The old version stays as it is, so a failed run is simply repeated, and
    later loads go to ``new_root``.  Stored rows keep their keys; a row that
    only an edit creates gets a new one.  With a deleted airline or airport go
    the flights that name it and their statuses.
    """
    last = last_edits(edits)
    deleted = {}
    for entity, table in TABLES.items():
        stored = read_stored(spark, root, table)
        own = last.where(F.col("entity") == entity).drop("entity")
        matched = stored.alias("s").join(own.alias("e"), F.col("s.iata_code").eqNullSafe(F.col("e.code")), "left")
        deleted[entity] = matched.where(F.col("e.action") == D.DELETE).select("s.id")
        upserted = F.col("e.action").eqNullSafe(F.lit(D.UPSERT))
        kept = matched.where(F.col("e.action").isNull() | upserted).select(
            "s.id", "s.iata_code",
            *[F.when(upserted, F.col(f"e.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in EDITED], f"s.{LOAD_ID}")
        fresh = own.where(F.col("action") == D.UPSERT).join(stored, F.col("code").eqNullSafe(stored["iata_code"]), "left_anti")
        largest = stored.agg(F.max("id")).first()[0] or 0
        added = with_global_position(fresh, [F.col("code").asc_nulls_first()], "place").select(
            (F.col("place") + largest).alias("id"), F.col("code").alias("iata_code"), *EDITED, F.lit(EDITS_LOAD).alias(LOAD_ID))
        _write_version(kept.unionByName(added), new_root, table)

    flights = read_stored(spark, root, FLIGHTS)
    gone = None
    for key, entity in (("airline_id", D.AIRLINE), ("departure_airport_id", D.AIRPORT), ("arrival_airport_id", D.AIRPORT)):
        named = flights.join(deleted[entity].withColumnRenamed("id", key), key, "left_semi").select(LOAD_ID, *S.SNAPSHOT_KEY)
        gone = named if gone is None else gone.unionByName(named)
    for table in (FLIGHTS, STATUSES):
        rows = read_stored(spark, root, table)
        _write_version(rows.join(gone, [LOAD_ID, *S.SNAPSHOT_KEY], "left_anti"), new_root, table)


def _write_version(rows: DataFrame, root: str, table: str) -> None:
    rows.write.mode("overwrite").partitionBy(LOAD_ID).parquet(table_root(root, table))


def reference_usage(spark: SparkSession, root: str) -> DataFrame:
    """Every stored airline and airport with the number of stored flights rows that name it."""
    def member(entity: str, key: str):
        return F.struct(F.lit(entity).alias("entity"), F.col(key).alias("id"))

    named = F.explode(F.array_distinct(F.array(
        member(D.AIRLINE, "airline_id"), member(D.AIRPORT, "departure_airport_id"), member(D.AIRPORT, "arrival_airport_id"))))
    flights = read_stored(spark, root, FLIGHTS)
    if flights is None:  # the edits have deleted all of them
        keys = "airline_id bigint, departure_airport_id bigint, arrival_airport_id bigint"
        flights = spark.createDataFrame([], keys)
    counts = flights.select(named.alias("m")).groupBy("m.entity", "m.id").agg(
        F.count(F.lit(1)).alias("flights"))
    airlines, airports = (
        read_stored(spark, root, table).select(F.lit(entity).alias("entity"), "id", *D.DIMENSION_COLUMNS)
        for entity, table in TABLES.items())
    return airlines.unionByName(airports).join(counts, ["entity", "id"], "left").select(
        "entity", *D.DIMENSION_COLUMNS, F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"))


def update_reference_tables(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the schedule feed, apply the hand edits to the stored tables and list airlines and airports."""
    from skyledger.plans.schedule import read_feed
    from skyledger.session import new_run_dir

    root = root or new_run_dir(spark, "reference-edits")
    load_schedule(spark, read_feed(spark, base_dir), f"{root}/loaded", "schedule")
    apply_reference_edits(spark, read_table(spark, base_dir, REFERENCE_EDITS), f"{root}/loaded", f"{root}/edited")
    return reference_usage(spark, f"{root}/edited")

"""Position-feed jobs: each reads the feed folder ``base_dir`` and returns a DataFrame."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.search import UNSET

from skyledger.operators import latest as L
from skyledger.operators import positions as P
from skyledger.operators import tracks
from skyledger.sources import json_lines as J
from skyledger.sources.tables import POSITION_LINES, POSITION_REPORTS, read_columns, read_table


def reports(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The 19 feed fields of every position report (plus any ``extra`` columns)."""
    return read_columns(spark, base_dir, POSITION_REPORTS, [*P.FEED_FIELDS, *extra])


def stored_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows position_load stores: distinct, normalised, with report_date."""
    return P.position_load(reports(spark, base_dir))


def normalize_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.normalize_positions(reports(spark, base_dir))


def position_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.position_timestamps(read_columns(spark, base_dir, POSITION_REPORTS, ["LastUpdate"]))


def distinct_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.distinct_positions(reports(spark, base_dir))


def position_slice(spark: SparkSession, base_dir: str, start: int = 1000, end: int = 2000) -> DataFrame:
    return P.position_slice(reports(spark, base_dir, ("received_at", "source_file")), start, end)


def validate_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.validate_positions(reports(spark, base_dir))


def position_constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.position_constraint_check(reports(spark, base_dir))


def position_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_positions(spark, base_dir)


def latest_position_per_aircraft(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.latest_position_per_aircraft(reports(spark, base_dir))


def position_counts_by_report_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.position_counts_by_report_date(stored_positions(spark, base_dir))


def approx_distinct_aircraft(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.approx_distinct_aircraft(read_columns(spark, base_dir, POSITION_REPORTS, ["AircraftId", "LastUpdate"]))


def json_feed_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.json_feed_scan(read_table(spark, base_dir, POSITION_LINES))


def corrupt_record_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.corrupt_record_audit(J.scan_lines(read_table(spark, base_dir, POSITION_LINES)))


def corrupt_record_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrupt position lines with their file and line number."""
    return J.split_corrupt(J.scan_lines(read_table(spark, base_dir, POSITION_LINES)))[1]


def position_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_positions(spark, base_dir).select(
        "aircraft_id", "registration", "flight", "callsign", "latitude", "longitude",
        "altitude", "speed", "last_update",
    )


def position_search(spark: SparkSession, base_dir: str, q: str = "xq-ab 7") -> DataFrame:
    from skyledger.functions.search import matches_all_terms

    stored = stored_positions(spark, base_dir)
    return stored.where(matches_all_terms(q, ["flight", "callsign", "registration"])).select(
        "aircraft_id", "flight", "callsign", "registration", "last_update"
    )



def position_filter(
    spark: SparkSession, base_dir: str, onground=True, origin=UNSET, destination="",
) -> DataFrame:
    from skyledger.functions.search import equals_filter

    stored = stored_positions(spark, base_dir)
    cond = equals_filter({"onground": onground, "origin": origin, "destination": destination})
    return stored.where(cond).select("aircraft_id", "last_update", "origin", "destination")


def corrupt_record_quarantine_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Set corrupt position lines aside and load the others as positions; return the lines set aside."""
    from skyledger.plans.loads import load_positions
    from skyledger.session import new_run_dir

    root = root or new_run_dir(spark, "quarantine")
    side = root + "/quarantine"
    scanned = J.scan_lines(read_table(spark, base_dir, POSITION_LINES))
    # Three writes read the scan.  Stored, each line is parsed once, and the load's rules test values instead of parsing again.
    scanned = scanned.withColumn("line", F.when(F.col("corrupt"), F.col("line"))).persist(StorageLevel.DISK_ONLY)
    try:
        load_positions(spark, J.quarantine_corrupt(scanned, side), root, "lines")
    finally:
        scanned.unpersist()
    return spark.read.parquet(side).select("line_id", "file_name", "line_no", "line")


def position_gaps(spark: SparkSession, base_dir: str, min_gap_minutes: int = tracks.TRACK_GAP_MINUTES) -> DataFrame:
    return tracks.position_gaps(stored_positions(spark, base_dir), min_gap_minutes)

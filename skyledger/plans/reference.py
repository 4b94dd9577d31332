"""Jobs over the airline and airport dimensions, listings, searches, filters and edits.

Each job reads the feed folder ``base_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.search import UNSET
from skyledger.operators import changes as C
from skyledger.operators import dimensions as D
from skyledger.operators import listings as LS
from skyledger.operators import quality as Q
from skyledger.operators import schedule as S
from skyledger.operators.latest import latest_status_per_flight as latest_status
from skyledger.plans import positions as position_jobs
from skyledger.plans import schedule as schedule_jobs
from skyledger.sources.tables import (
    DELAY_OVERRIDES, REFERENCE_EDITS, SCHEDULE_FEED, STATUS_UPDATES, read_columns, read_table,
)


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.upsert_records(read_table(spark, base_dir, REFERENCE_EDITS))


def _code_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_columns(spark, base_dir, SCHEDULE_FEED, [
        "envelope_id", "received_at", "data.flightType", "data.carrier.iata",
        "data.departure.airport.iata", "data.arrival.airport.iata", "data.statusDetails.state",
    ])


def dimensions(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(airlines, airports): current records plus the feed codes they lack.

    Both come from one scan of the feed's codes.  The result is small (one
    row per code) and is checkpointed to the shared checkpoint folder, so the
    several joins of a listing reuse it instead of rescanning the feed.
    """
    from skyledger.session import work_root

    work_root(spark)
    codes = D.feed_codes(_code_feed(spark, base_dir)).checkpoint(eager=True)
    return D.upsert_dimensions(records(spark, base_dir), codes)


def airlines(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions(spark, base_dir)[0]


def airports(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions(spark, base_dir)[1]


def upsert_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return records(spark, base_dir)


def upsert_airlines(spark: SparkSession, base_dir: str) -> DataFrame:
    return airlines(spark, base_dir)


def upsert_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    return airports(spark, base_dir)


def resolve_dimension_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    al, ap = dimensions(spark, base_dir)
    keyed = D.resolve_dimension_keys(schedule_jobs.flights(spark, base_dir), D.with_keys(al), D.with_keys(ap))
    return keyed.select(
        *S.SNAPSHOT_KEY, "carrier_iata", "departure_iata", "arrival_iata",
        "airline_id", "departure_airport_id", "arrival_airport_id",
    )


def airline_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return airlines(spark, base_dir).select(*D.DIMENSION_COLUMNS)


def airport_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return airports(spark, base_dir).select(*D.DIMENSION_COLUMNS)


def flight_listing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return LS.flight_listing(schedule_jobs.flights(spark, base_dir), *dimensions(spark, base_dir))


def flight_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return flight_listing_rows(spark, base_dir).select(
        *S.SNAPSHOT_KEY, "flight_number", "airline", "departure_airport", "arrival_airport",
        "departure_time", "arrival_time", "departure_delay", "arrival_delay", "flight_type",
    )


def status_rows_with_flight(spark: SparkSession, base_dir: str) -> DataFrame:
    """status_facts rows carrying their flight's number, codes and delays.

    Status and flights rows are made from the same snapshots, so one pass
    gives both, without a join.  Where the flights row breaks a rule and isn't
    stored, the status has no flight: those columns are null.
    """
    rows = schedule_jobs.built_flights(spark, base_dir, ("status_state", "updated_at")).where(F.col("updated_at").isNotNull())
    own = [*S.SNAPSHOT_KEY, "updated_at"]
    has_flight = Q.flight_passes()
    return rows.select(*own, F.col("status_state").alias("state"), *[
        F.when(has_flight, F.col(c)).alias(c) for c in rows.columns if c not in (*own, "status_state")])


def status_listing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return LS.status_listing(status_rows_with_flight(spark, base_dir), *dimensions(spark, base_dir))


def status_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_listing_rows(spark, base_dir)


def formatted_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return LS.formatted_times(schedule_jobs.flights(spark, base_dir))


def entity_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return LS.entity_labels(
        *dimensions(spark, base_dir), schedule_jobs.flights(spark, base_dir), status_rows_with_flight(spark, base_dir),
    )


def listing_page(spark: SparkSession, base_dir: str, page: int = 1, size: int = 100) -> DataFrame:
    shown = LS.listing_page(schedule_jobs.flights(spark, base_dir), page, size)
    return LS.with_dimension_columns(shown, dimensions(spark, base_dir)[0]).select(
        "position", *S.SNAPSHOT_KEY, "flight_number", "airline", LS.formatted("estimated_departure_time").alias("departure_time"))


def flight_rows_with_airline(spark: SparkSession, base_dir: str) -> DataFrame:
    """flights rows with their airline's name; enough for searching and filtering."""
    return LS.with_dimension_columns(schedule_jobs.flights(spark, base_dir), dimensions(spark, base_dir)[0])


def flight_search(spark: SparkSession, base_dir: str, q: str = "express 1") -> DataFrame:
    return LS.search(
        flight_rows_with_airline(spark, base_dir), q,
        ["flight_number", "airline", "departure_iata", "arrival_iata"],
        [*S.SNAPSHOT_KEY, "flight_number", "airline"],
    )


def airline_search(spark: SparkSession, base_dir: str, q: str = "air") -> DataFrame:
    return LS.search(airlines(spark, base_dir), q, ["iata_code", "icao_code", "name"], ["iata_code", "name"])


def airport_search(spark: SparkSession, base_dir: str, q: str = "regional") -> DataFrame:
    return LS.search(airports(spark, base_dir), q, ["iata_code", "icao_code", "name"], ["iata_code", "name"])


def status_search(spark: SparkSession, base_dir: str, q: str = "ingate 1") -> DataFrame:
    return LS.search(
        status_rows_with_flight(spark, base_dir), q, ["flight_number", "state"],
        [*S.SNAPSHOT_KEY, "flight_number", "state"],
    )


def airline_filter(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    return LS.filter_rows(airlines(spark, base_dir), {"name": name}, ["iata_code", "name"])


def airport_filter(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    return LS.filter_rows(airports(spark, base_dir), {"name": name}, ["iata_code", "name"])


def flight_filter(
    spark: SparkSession, base_dir: str, airline_name=None, departure_iata=UNSET,
    arrival_iata=UNSET, flight_type="Scheduled",
) -> DataFrame:
    params = {"airline": airline_name, "departure_iata": departure_iata,
              "arrival_iata": arrival_iata, "flight_type": flight_type}
    return LS.filter_rows(flight_rows_with_airline(spark, base_dir), params,
                          [*S.SNAPSHOT_KEY, "flight_number", "airline"])


def status_filter(spark: SparkSession, base_dir: str, state="Landed", airline_name=UNSET) -> DataFrame:
    return LS.filter_rows(status_listing_rows(spark, base_dir), {"state": state, "airline_name": airline_name},
                          [*S.SNAPSHOT_KEY, "state", "airline_name"])


def facet_values(spark: SparkSession, base_dir: str) -> DataFrame:
    al, ap = dimensions(spark, base_dir)
    built = schedule_jobs.built_flights(spark, base_dir, ("status_state", "updated_at")).withColumn("stored", Q.flight_passes())
    code = F.when(F.col("stored"), F.col("carrier_iata"))  # a status whose flight isn't stored has no airline
    snapshots = LS.with_dimension_columns(built.withColumn("carrier_iata", code), al)
    tr = position_jobs.stored_positions(spark, base_dir)
    parts = [
        LS.facet_counts(al, {"airlines": (F.lit(True), {"name": F.col("name")})}),
        LS.facet_counts(ap, {"airports": (F.lit(True), {"name": F.col("name")})}),
        LS.facet_counts(snapshots, {
            "flights": (F.col("stored"), {
                "airline_name": F.col("airline_name"), "departure_airport": F.col("departure_iata"),
                "arrival_airport": F.col("arrival_iata"), "flight_type": F.col("flight_type"),
            }),
            "flight_statuses": (F.col("updated_at").isNotNull(), {
                "state": F.col("status_state"), "airline_name": F.col("airline_name")}),
        }),
        LS.facet_counts(tr, {"flight_trackings": (F.lit(True), {
            "onground": F.col("onground"), "origin": F.col("origin"), "destination": F.col("destination"),
        })}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def override_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.override_delays(
        schedule_jobs.flights(spark, base_dir, ("sequenceNumber",)),
        read_table(spark, base_dir, DELAY_OVERRIDES),
    )


def apply_status_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    timed = schedule_jobs.timed(spark, base_dir)
    targets = latest_status(Q.stored_flights(timed, ("sequenceNumber", "received_at", "updated_at", "status_state")))
    return C.apply_status_updates(S.status_rows(timed), targets, read_table(spark, base_dir, STATUS_UPDATES))


def cascade_delete_tables(spark: SparkSession, base_dir: str) -> dict:
    """Each table before the deletes, with the function that applies them."""
    deleted = D.deleted_codes(read_table(spark, base_dir, REFERENCE_EDITS))
    al, ap = dimensions(spark, base_dir)
    return {
        "airlines": (al, lambda df: D.without_deleted(df, deleted, D.AIRLINE)),
        "airports": (ap, lambda df: D.without_deleted(df, deleted, D.AIRPORT)),
        "flights": (schedule_jobs.flights(spark, base_dir), lambda df: D.flights_without_deleted(df, deleted)),
        "flight_statuses": (status_rows_with_flight(spark, base_dir), lambda df: D.flights_without_deleted(df, deleted)),
        "flight_trackings": (position_jobs.stored_positions(spark, base_dir), lambda df: df),
    }


def cascade_delete(spark: SparkSession, base_dir: str, root: str | None = None, version: str = "after-deletes") -> DataFrame:
    """Apply delete edits with their cascade and write each table as a new version.

    Positions have no key to airlines or airports, so all of them stay.  Both
    counts of a table come from one write: the rows entering the delete step
    are observed on the way.
    """
    from skyledger.plans.loads import _observed, _run_root
    from skyledger.sources.store import write_load

    root = _run_root(spark, "cascade-delete", root)
    rows = []
    for table, (before, apply_deletes) in cascade_delete_tables(spark, base_dir).items():
        before, before_obs = _observed(before, table + "_before")
        after, after_obs = _observed(apply_deletes(before), table + "_after")
        write_load(after, root, table, version)
        rows.append((table, int(before_obs.get["rows"]), int(after_obs.get["rows"])))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def apply_status_updates_version(spark: SparkSession, base_dir: str, root: str | None = None,
                                 version: str = "updated") -> DataFrame:
    """apply_status_updates, written as a new version of flight_statuses and read back."""
    from skyledger.plans.loads import STATUSES, _run_root
    from skyledger.sources.store import read_stored, write_load

    root = _run_root(spark, "status-updates", root)
    write_load(apply_status_updates(spark, base_dir), root, STATUSES, version)
    return read_stored(spark, root, STATUSES).drop("load_id")

"""Schedule-feed jobs: each reads the feed folder ``base_dir`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  They read only
the feed leaves they need (see ``read_feed``) and leave the plan to Catalyst.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import latest as L
from skyledger.operators import quality as Q
from skyledger.operators import reports as R
from skyledger.operators import schedule as S
from skyledger.sources.tables import SCHEDULE_FEED, read_columns, read_table


def read_feed(spark: SparkSession, base_dir: str, fields=S.FACT_FIELDS) -> DataFrame:
    """The schedule feed, pruned to the leaves the given snapshot fields read."""
    return read_columns(spark, base_dir, SCHEDULE_FEED, S.feed_read_paths(fields))


def timed(spark: SparkSession, base_dir: str, fields=S.FACT_FIELDS) -> DataFrame:
    return S.timed_scheduled_snapshots(read_feed(spark, base_dir, fields), fields)


def built_flights(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """flights rows built from the feed, before the rules of the stored table apply."""
    return S.flight_rows(timed(spark, base_dir), extra)


def flights(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = (), fields=S.FACT_FIELDS) -> DataFrame:
    """The flights rows that a schedule load stores, without writing them; only ``fields`` of the feed are read."""
    return Q.stored_flights(timed(spark, base_dir, fields), extra)


def labelled_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """flights rows for reports that count delay labels, with no other delays or actual times."""
    return flights(spark, base_dir, fields=S.LABEL_REPORT_FIELDS)


def statuses(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return S.status_rows(timed(spark, base_dir), extra)


def unnest_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = read_columns(spark, base_dir, SCHEDULE_FEED, [
        "envelope_id", "received_at", "data.carrier.iata", "data.flightNumber",
        "data.sequenceNumber", "data.flightType", "data.statusDetails.state",
    ])
    return S.unnest_flights(feed)


def unnest_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = read_columns(spark, base_dir, SCHEDULE_FEED, [
        "envelope_id", "received_at", "data.sequenceNumber",
        "data.statusDetails.state", "data.statusDetails.updatedAt",
    ])
    return S.unnest_statuses(feed)


def flatten_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.flatten_schedule(read_table(spark, base_dir, SCHEDULE_FEED))


def scheduled_only(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = read_columns(spark, base_dir, SCHEDULE_FEED, [
        "envelope_id", "received_at", "data.flightType", "data.statusDetails.state",
    ])
    return S.scheduled_only(feed)


def scheduled_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = read_columns(spark, base_dir, SCHEDULE_FEED, [
        "envelope_id", "received_at", "data.departure.date.utc", "data.departure.time.utc",
        "data.arrival.date.utc", "data.arrival.time.utc",
    ])
    return S.scheduled_timestamps(feed)


def gate_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = read_columns(spark, base_dir, SCHEDULE_FEED, [
        "envelope_id", "received_at",
        "data.statusDetails.departure.estimatedTime.outGate.utc", "data.statusDetails.departure.actualTime.outGate.utc",
        "data.statusDetails.arrival.estimatedTime.inGate.utc", "data.statusDetails.arrival.actualTime.inGate.utc",
    ])
    return S.gate_timestamps(feed)


def status_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = read_columns(spark, base_dir, SCHEDULE_FEED, [
        "envelope_id", "received_at", "data.statusDetails.updatedAt",
    ])
    return S.statuses(S.items(feed)).select(
        *S.SNAPSHOT_KEY, S.T.status_update_instant("s.updatedAt").alias("updated_at")
    )


def delay_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.delay_minutes(read_feed(spark, base_dir))


def delayed_by_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.delayed_by_estimate(read_feed(spark, base_dir))


def early_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.early_flags(read_feed(spark, base_dir))


def delayed_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = read_columns(spark, base_dir, SCHEDULE_FEED, [
        "envelope_id", "received_at", "data.flightType",
        "data.statusDetails.departure.actualTime.outGateTimeliness",
        "data.statusDetails.arrival.actualTime.inGateTimeliness",
    ])
    return S.delayed_by_label(feed)


def delayed_by_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.delayed_by_schedule(flights(spark, base_dir))


def drop_bad_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.drop_bad_schedule(read_feed(spark, base_dir))


def drop_bad_schedule_routed(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """drop_bad_schedule, written with rejected snapshots and their reason apart under ``accepted=false``."""
    from skyledger.plans.quality import routed

    checked = timed(spark, base_dir).select(
        *S.SNAPSHOT_KEY, "scheduled_departure", "scheduled_arrival", "accepted", S.reject_reason().alias("reason"))
    return routed(spark, checked, "accepted", "drop-bad-schedule", root).drop("reason")


def flight_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return flights(spark, base_dir)


def status_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return statuses(spark, base_dir)


def delayed_flight_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.delayed_flight_totals(labelled_flights(spark, base_dir))


def delay_totals_by_basis(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.delay_totals_by_basis(flights(spark, base_dir, ("departure_delay_minutes", "arrival_delay_minutes")))


def delay_totals_by_airline(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.delay_totals_by_airline(labelled_flights(spark, base_dir))


def delay_totals_by_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.delay_totals_by_airport(labelled_flights(spark, base_dir))


def daily_delay_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.daily_delay_counts(labelled_flights(spark, base_dir))


def approx_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.approx_delay_quantiles(timed(spark, base_dir))


def delay_report_json(spark: SparkSession, base_dir: str, report_time: _dt.datetime | None = None) -> DataFrame:
    """The delay totals as a JSON document, or the error document if they fail."""
    when = report_time or _dt.datetime.now(_dt.timezone.utc)
    try:
        totals = R.delayed_flight_totals(labelled_flights(spark, base_dir))
        row = totals.first()  # one row of two counts
        return spark.createDataFrame([row], totals.schema).transform(lambda t: R.delay_report_json(t, when))
    except Exception as exc:  # the document reports any failure to compute the counts
        return R.delay_report_error_json(spark, exc, when)


def latest_status_per_flight(spark: SparkSession, base_dir: str) -> DataFrame:
    from skyledger.operators.latest import latest_status_per_flight as latest
    return latest(flights(spark, base_dir, ("sequenceNumber", "received_at", "updated_at", "status_state")))


def feed_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = read_columns(spark, base_dir, SCHEDULE_FEED, ["envelope_id", "received_at", "data.statusDetails.updatedAt"])
    return R.feed_latency(feed)


def flight_instance_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = read_columns(spark, base_dir, SCHEDULE_FEED, [
        "envelope_id", "received_at", "data.flightType", "data.sequenceNumber",
        "data.statusDetails.departure.actualTime.outGate.utc", "data.statusDetails.arrival.actualTime.inGate.utc",
    ])
    return L.flight_instance_timeline(feed)


def delay_totals_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.delay_totals_by_route(flights(spark, base_dir, ("departure_delay_minutes",)))


def on_time_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.on_time_performance(flights(spark, base_dir))


def daily_delay_counts_by_airline(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.daily_delay_counts_by_airline(labelled_flights(spark, base_dir))


def status_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    from skyledger.operators.latest import status_transition_counts as transitions
    return transitions(flights(spark, base_dir, ("sequenceNumber", "received_at", "updated_at", "status_state")))

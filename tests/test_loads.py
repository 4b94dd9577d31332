"""Loads: a rerun of a load id replaces it whole, a new load id appends."""

import uuid

import pytest
from pyspark.sql import functions as F

from skyledger.operators import positions as P
from skyledger.plans import loads as LD
from skyledger.sources.store import read_stored


def test_rerun_with_fewer_dates_leaves_nothing_behind(spark, data_root, scratch):
    reports = spark.read.parquet(f"{data_root}/sf0.001/position_reports.parquet")
    stored = P.position_load(reports)
    root = f"{scratch}/store-{uuid.uuid4().hex[:8]}"
    LD.append_positions(stored, root, "a")
    first = stored.agg(F.min("report_date")).first()[0]
    LD.append_positions(stored.where(F.col("report_date") == first), root, "a")
    LD.append_positions(stored, root, "b")
    table = read_stored(spark, root, LD.TRACKINGS)
    a_dates = {r["report_date"] for r in table.where("load_id = 'a'").select("report_date").distinct().collect()}
    assert a_dates == {first}
    assert table.where("load_id = 'b'").count() == stored.count()


def test_schedule_load_twice_under_one_id_is_not_doubled(spark, data_root, scratch):
    from skyledger.plans.schedule import read_feed

    feed = read_feed(spark, f"{data_root}/sf0.001")
    root = f"{scratch}/store-{uuid.uuid4().hex[:8]}"
    one = LD.load_schedule(spark, feed, root, "x")
    two = LD.load_schedule(spark, feed, root, "x")
    assert one.rows == two.rows
    flights = read_stored(spark, root, LD.FLIGHTS)
    assert flights.count() == one.rows[LD.FLIGHTS]
    # Every flight resolves to an airline and both airports.
    assert flights.where(F.col("airline_id").isNull() | F.col("departure_airport_id").isNull()
                         | F.col("arrival_airport_id").isNull()).count() == 0
    # Accepted plus rejected snapshots are all the Scheduled snapshots.
    rejects = read_stored(spark, root, LD.SCHEDULE_REJECTS).where("reason like 'scheduled%'").count()
    from skyledger.operators.schedule import scheduled_only
    assert flights.count() + rejects == scheduled_only(feed).count()


def test_failed_schedule_load_stops_before_positions(spark, scratch):
    missing = f"{scratch}/no-such-feed-{uuid.uuid4().hex[:8]}"
    with pytest.raises(Exception):
        LD.load_all_feeds(spark, missing, root=f"{scratch}/store-{uuid.uuid4().hex[:8]}")

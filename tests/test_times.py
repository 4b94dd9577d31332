"""Parsing feed times: exact shapes only, UTC results, null for anything else."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.functions import times as T

UTC = dt.timezone.utc


def _one(spark, expr, *values):
    schema = ", ".join(f"c{i} string" for i in range(len(values)))
    row = spark.createDataFrame([values], schema).select(F.unix_micros(expr).alias("us")).first()
    return None if row["us"] is None else dt.datetime.fromtimestamp(row["us"] / 1e6, UTC).replace(tzinfo=None)


@pytest.mark.parametrize("date,time,expected", [
    ("2026-03-04", "09:05", dt.datetime(2026, 3, 4, 9, 5)),
    ("2026-3-4", "9:5", dt.datetime(2026, 3, 4, 9, 5)),
    ("2026-03-04", "23:59", dt.datetime(2026, 3, 4, 23, 59)),
    ("2026-03-04", "24:00", None),
    ("2026-03-04", "09:05:00", None),
    ("2026-03-04", "99:99", None),
    ("2026-03-04", " 09:05", None),
    ("2026-03-04", "", None),
    ("2026-02-30", "09:05", None),
    ("20260-03-04", "09:05", None),
    (None, "09:05", None),
])
def test_scheduled_instant(spark, date, time, expected):
    assert _one(spark, T.scheduled_instant(F.col("c0"), F.col("c1")), date, time) == expected


@pytest.mark.parametrize("text,expected", [
    ("2026-03-01T10:00:00+07:00", dt.datetime(2026, 3, 1, 3, 0)),
    ("2026-03-01T10:00:00+0700", dt.datetime(2026, 3, 1, 3, 0)),
    ("2026-03-01T10:00:00-02:30", dt.datetime(2026, 3, 1, 12, 30)),
    ("2026-03-01T10:00:00Z", dt.datetime(2026, 3, 1, 10, 0)),
    ("2026-03-01T10:00:00+00:00", dt.datetime(2026, 3, 1, 10, 0)),
    ("2026-03-01T10:00:00", None),
    ("2026-03-01 10:00:00+00:00", None),
    ("", None),
    (None, None),
])
def test_gate_instant(spark, text, expected):
    assert _one(spark, T.gate_instant(F.col("c0")), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2026-03-04T09:15:30.5", dt.datetime(2026, 3, 4, 9, 15, 30, 500000)),
    ("2026-03-04T09:15:30.250", dt.datetime(2026, 3, 4, 9, 15, 30, 250000)),
    ("2026-03-04T09:15:30.123456", dt.datetime(2026, 3, 4, 9, 15, 30, 123456)),
    ("2026-03-04T09:15:30", None),
    ("2026-03-04T09:15:30.1234567", None),
    ("2026-03-04T09:15:30.5Z", None),
    ("", None),
])
def test_status_update_instant(spark, text, expected):
    assert _one(spark, T.status_update_instant(F.col("c0")), text) == expected


def test_results_do_not_depend_on_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = _one(spark, T.scheduled_instant(F.col("c0"), F.col("c1")), "2026-03-04", "09:05")
        day = spark.createDataFrame([(1772615100,)], "s long").select(
            T.utc_date(T.epoch_instant("s")).alias("d")).first()["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2026, 3, 4, 9, 5)
    assert day == dt.date(2026, 3, 4)


def test_utc_text_across_a_daylight_saving_change(spark):
    # 2026-03-08 02:12 UTC falls on the night Chicago moves its clocks forward.
    instant = dt.datetime(2026, 3, 8, 2, 12, 5, tzinfo=UTC)
    df = spark.createDataFrame([(instant,), (None,)], "t timestamp")
    for zone in ("UTC", "America/Chicago", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = [r["s"] for r in df.select(T.utc_text("t").alias("s")).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == ["2026-03-08 02:12:05", None]

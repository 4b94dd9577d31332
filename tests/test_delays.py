"""The three definitions of delayed on hand-computed cases.

A flight scheduled at 10:00 with an estimated gate time of 10:10.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.functions import delays as D

CASES = [
    # actual, label, signed minutes, stored, estimate flag, early flag, label flag, schedule minutes, schedule flag
    ("10:25:00", "Delayed", 15.0, 15, True, False, True, 25, True),
    ("10:10:30", "OnTime", 0.5, 0, True, False, False, 10, True),
    ("10:10:00", "delayed", 0.0, 0, False, False, False, 10, True),
    ("10:08:30", "Delayed", -1.5, -1, False, True, True, 8, True),
    ("10:00:45", None, -9.25, -9, False, True, False, 0, False),
    ("09:55:00", "Early", -15.0, -15, False, True, False, 0, False),
    (None, "Delayed", None, None, False, False, True, 0, False),
]


def _ts(hms):
    if hms is None:
        return None
    h, m, s = map(int, hms.split(":"))
    return dt.datetime(2026, 3, 1, h, m, s, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("actual,label,minutes,stored,est,early,lab,sched_min,sched", CASES)
def test_delay_definitions(spark, actual, label, minutes, stored, est, early, lab, sched_min, sched):
    df = spark.createDataFrame(
        [(_ts(actual), _ts("10:10:00"), _ts("10:00:00"), label)],
        "actual timestamp, estimated timestamp, scheduled timestamp, label string",
    )
    m = D.minutes_between("actual", "estimated")
    row = df.select(
        m.alias("m"), D.truncated_minutes(m).alias("stored"), D.delayed_by_estimate(m).alias("est"),
        D.early_by_estimate(m).alias("early"), D.delayed_by_label("label").alias("lab"),
        D.schedule_delay_minutes("actual", "scheduled").alias("sm"),
    ).withColumn("sched", F.col("sm") > 0).first()
    assert row["m"] == minutes
    assert row["stored"] == stored
    assert (row["est"], row["early"], row["lab"]) == (est, early, lab)
    assert (row["sm"], row["sched"]) == (sched_min, sched)

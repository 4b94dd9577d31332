"""One bad value affects its own row only; a rerun of a load leaves the others right."""

import datetime as dt

from pyspark.sql import functions as F

from skyledger.functions import delays, times
from skyledger.plans import loads
from skyledger.sources.store import read_stored


def test_times_and_delays_out_of_range(spark):
    row = spark.createDataFrame([("9999-12-31T23:59:00Z", "2026-03-01T10:00:00Z", -(2**63))], "late string, early string, epoch long")
    late, early = times.gate_instant("late"), times.gate_instant("early")
    far = row.select(
        delays.truncated_minutes(delays.minutes_between(late, early) * 1000).alias("minutes"),
        delays.schedule_delay_minutes(late, early).alias("delay"), times.epoch_instant("epoch").alias("instant")).first()
    assert (far.minutes, far.delay, far.instant) == (None, 0, None)


def test_a_line_break_after_a_time_makes_it_unreadable(spark):
    rows = spark.createDataFrame(
        [("2026-03-01", "10:00", "2026-03-01T10:00:00Z", "2026-03-01T10:00:00.5", end) for end in ("", "\n")],
        "d string, t string, gate string, updated string, end string")
    whole = [F.concat(c, "end") for c in ("d", "t", "gate", "updated")]
    found = rows.select(
        times.scheduled_instant(whole[0], F.col("t")), times.scheduled_instant(F.col("d"), whole[1]),
        times.gate_instant(whole[2]), times.status_update_instant(whole[3])).collect()
    assert all(isinstance(x, dt.datetime) for x in found[0]) and list(found[1]) == [None] * 4


def test_codes_keep_their_keys_when_an_earlier_load_runs_again(spark, scratch):
    def run(load_id, *codes):
        rows = spark.createDataFrame([("airline", c) for c in codes] + [("airport", "XYZ")], "entity string, code string")
        loads.add_dimension_codes(spark, root, rows, load_id)
        return {r.iata_code: r.id for r in read_stored(spark, root, loads.AIRLINES).collect()}

    root = scratch + "/keys"
    run("a", "BB", "CC")
    before = run("b", "AA", "BB")
    assert run("a", "CC") == before and len(set(before.values())) == 3
    assert set(run("a", "DD", "BB").items()) > set(before.items())


def test_rerun_with_an_empty_table_removes_the_old_rows(spark, scratch):
    rows = spark.range(3)
    loads.append_flight_tables(rows, rows, scratch + "/rerun", "a")
    loads.append_flight_tables(rows, rows.limit(0), scratch + "/rerun", "a")
    assert read_stored(spark, scratch + "/rerun", loads.FLIGHTS).count() == 3
    assert read_stored(spark, scratch + "/rerun", loads.STATUSES).count() == 0

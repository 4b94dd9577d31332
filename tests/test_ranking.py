"""Global positions and dimension keys computed without a single-task window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators.dimensions import with_keys
from skyledger.operators.ranking import with_global_position


def test_positions_equal_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    got = with_global_position(df, [F.col("k").desc()], "pos")
    want = df.select("k", F.row_number().over(Window.orderBy(F.col("k").desc())).alias("pos"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_keys_are_distinct_stable_and_never_null(spark):
    codes = [("AA",), ("aa",), (None,), ("ZZ",), (" AA",)]
    one = {r["iata_code"]: r["id"] for r in with_keys(spark.createDataFrame(codes, "iata_code string").repartition(3)).collect()}
    two = {r["iata_code"]: r["id"] for r in with_keys(spark.createDataFrame(codes[::-1], "iata_code string").coalesce(1)).collect()}
    assert one == two
    assert len(set(one.values())) == len(codes)
    assert all(v is not None for v in one.values())


def test_position_slice_equals_a_sorted_list(spark):
    from skyledger.operators import positions as P

    feed = spark.createDataFrame([(k, f"f{k % 7}") for k in range(300)], "n int, source_file string")
    reports = feed.select(F.timestamp_seconds("n").alias("received_at"), "source_file", *[
        (F.concat(F.lit("A"), (F.col("n") % 90).cast("string")) if c == "AircraftId" else F.lit(None).cast("string")).alias(c)
        for c in P.FEED_FIELDS])
    found = {r.AircraftId for r in P.position_slice(reports.repartition(5), 40, 75).collect()}
    assert found == {f"A{k}" for k in range(40, 75)}
    assert P.position_slice(reports, 400, 500).count() == 0
    assert {r.AircraftId for r in P.position_slice(reports, 0, 1000).collect()} == {f"A{k}" for k in range(90)}

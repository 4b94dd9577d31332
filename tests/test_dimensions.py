"""Dimension laws: idempotent upserts, complete and partition-independent keys."""

from pyspark.sql import functions as F

from skyledger.operators import dimensions as D
from skyledger.plans import reference


def test_upsert_again_adds_nothing(spark, data_root):
    base = f"{data_root}/sf0.01"
    airlines, _ = reference.dimensions(spark, base)
    codes = D.feed_codes(reference._code_feed(spark, base))
    again, _ = D.upsert_dimensions(
        airlines.select(F.lit(D.AIRLINE).alias("entity"), *D.DIMENSION_COLUMNS), codes)
    assert again.where("added").count() == 0
    assert again.count() == airlines.count()


def test_keys_complete_and_independent_of_partitioning(spark, data_root):
    base = f"{data_root}/sf0.01"
    first = {(r[0], r[1], r[2]): tuple(r[6:]) for r in reference.resolve_dimension_keys(spark, base).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = {(r[0], r[1], r[2]): tuple(r[6:]) for r in reference.resolve_dimension_keys(spark, base).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second
    assert all(v is not None for keys in first.values() for v in keys)
    flights = reference.schedule_jobs.flights(spark, base).count()
    assert len(first) == flights


def test_one_key_per_code_and_one_code_per_key(spark, data_root):
    keyed = reference.resolve_dimension_keys(spark, f"{data_root}/sf0.01")
    pairs = keyed.select(F.col("carrier_iata").alias("code"), F.col("airline_id").alias("id")).distinct()
    assert pairs.count() == pairs.select("code").distinct().count() == pairs.select("id").distinct().count()
    airports = keyed.select(F.col("departure_iata").alias("code"), F.col("departure_airport_id").alias("id")).union(
        keyed.select("arrival_iata", "arrival_airport_id")).distinct()
    assert airports.count() == airports.select("code").distinct().count() == airports.select("id").distinct().count()

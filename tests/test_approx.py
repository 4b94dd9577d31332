"""Approximate reports against exact values."""

from pyspark.sql import functions as F

from skyledger.plans import positions, schedule


def test_distinct_aircraft_within_five_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    approx = {r["report_date"]: r["approx_aircraft"] for r in positions.approx_distinct_aircraft(spark, base).collect()}
    reports = spark.read.parquet(f"{base}/position_reports.parquet").where("LastUpdate IS NOT NULL AND AircraftId IS NOT NULL")
    exact = {r["d"]: r["n"] for r in reports.groupBy(
        F.to_date(F.timestamp_seconds("LastUpdate")).alias("d")).agg(F.countDistinct("AircraftId").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_delay_quantiles_rank_within_one_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = {r["carrier_iata"]: r for r in schedule.approx_delay_quantiles(spark, base).collect()}
    values = schedule.delay_minutes(spark, base).join(
        schedule.scheduled_only(spark, base), ["envelope_id", "item_no", "status_no"])
    carriers = schedule.flatten_schedule(spark, base).select("envelope_id", "item_no", "status_no", "carrier_iata")
    rows = values.join(carriers, ["envelope_id", "item_no", "status_no"]).where(
        F.col("departure_delay_minutes").isNotNull()).select("carrier_iata", "departure_delay_minutes").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["carrier_iata"], []).append(r["departure_delay_minutes"])
    assert got.keys() == groups.keys()
    for carrier, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[carrier]["samples"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[carrier][col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            # Some rank of the value lies within 1% of n of the exact rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n

"""Arrival delays of flights in the air, predicted from flights that have landed."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["departure_delay_minutes", "scheduled_minutes", "early_morning", "evening"]


def _minutes(later: str, earlier: str) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 60_000_000.0


def arrival_delay_forecast(current: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Predicted and actual arrival delay, in minutes, of departed flights scheduled at or after ``cutoff``.

    A linear regression learns from flights that were scheduled before the cutoff and
    had arrived by then.  It sees only what is known when a flight departs: how late
    it left, how long it should take and the time of day.  Without any
    flight to learn from there is no forecast.  ``cutoff`` without a zone is UTC.
    """
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    limit = F.timestamp_micros(F.lit(int(cutoff.timestamp() * 1_000_000)))
    hour = F.pmod(F.floor(F.unix_seconds("estimated_departure_time") / 3600), F.lit(24))
    flights = current.where(F.col("actual_departure_time").isNotNull()).select(
        "sequence_number", "estimated_departure_time", "actual_arrival_time",
        _minutes("actual_departure_time", "estimated_departure_time").alias("departure_delay_minutes"),
        _minutes("estimated_arrival_time", "estimated_departure_time").alias("scheduled_minutes"),
        (hour < 6).cast("double").alias("early_morning"), (hour >= 18).cast("double").alias("evening"),
        _minutes("actual_arrival_time", "estimated_arrival_time").alias("actual_arrival_delay"))
    flights = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(flights)
    known = flights.where((F.col("estimated_departure_time") < limit) & (F.col("actual_arrival_time") < limit)).select(
        "features", "actual_arrival_delay")
    asked = flights.where(F.col("estimated_departure_time") >= limit)
    if known.isEmpty():
        return asked.where("false").select(
            "sequence_number", F.lit(0.0).alias("predicted_arrival_delay"), "actual_arrival_delay")
    model = LinearRegression(
        labelCol="actual_arrival_delay", predictionCol="predicted_arrival_delay", solver="normal").fit(known)
    return model.transform(asked).select("sequence_number", "predicted_arrival_delay", "actual_arrival_delay")

"""How the names of airlines and airports changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators import dimensions as D

VALUES = ["icao_code", "faa_code", "name"]


def reference_periods(edits: DataFrame) -> DataFrame:
    """Periods in which the values of a code stayed the same: valid_from (included) to valid_to (excluded, null while running).

    Of several edits of a code at one time the one with the greatest edit_id counts.
    An upsert with the values of the running period changes nothing; a delete ends
    the period.  Edits are few for each code, so a window over a code is small.
    """
    known = edits.where(F.col("entity").isin(D.AIRLINE, D.AIRPORT) & F.col("action").isin(D.UPSERT, D.DELETE))
    last = known.groupBy("entity", "iata_code", "edited_at").agg(F.max_by(F.struct("action", *VALUES), "edit_id").alias("edit"))
    values = F.when(F.col("edit.action") == D.UPSERT, F.struct(*[f"edit.{c}" for c in VALUES]))
    order = Window.partitionBy("entity", "iata_code").orderBy("edited_at")
    states = last.select("entity", "iata_code", "edited_at", values.alias("state"))
    first = F.row_number().over(order) == 1
    changes = states.withColumn("new", first | ~F.col("state").eqNullSafe(F.lag("state").over(order))).where("new")
    periods = changes.withColumn("valid_to", F.lead("edited_at").over(order)).where(F.col("state").isNotNull())
    return periods.select("entity", "iata_code", F.col("edited_at").alias("valid_from"), "valid_to", "state.*")


def with_flights(periods: DataFrame, flights: DataFrame) -> DataFrame:
    """Periods with the number of flights rows that name the code and were scheduled to depart in it.

    Flights are first counted by code and time of departure, so a busy hub sends a
    row for each time and not for each flight.
    """
    def member(entity: str, code: str):
        return F.struct(F.lit(entity).alias("entity"), F.col(code).alias("iata_code"))

    named = F.explode(F.array_distinct(F.array(
        member(D.AIRLINE, "carrier_iata"), member(D.AIRPORT, "departure_iata"), member(D.AIRPORT, "arrival_iata"))))
    used = flights.select(named.alias("m"), F.col("estimated_departure_time").alias("at")).groupBy(
        "m.entity", "m.iata_code", "at").agg(F.count("*").alias("n"))
    inside = (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    counts = periods.join(used, ["entity", "iata_code"]).where(inside).groupBy("entity", "iata_code", "valid_from").agg(
        F.sum("n").alias("flights"))
    return periods.join(counts, ["entity", "iata_code", "valid_from"], "left").select(
        *periods.columns, F.coalesce("flights", F.lit(0).cast("bigint")).alias("flights"))

"""Aircraft that came close to each other in the air."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import EARTH_RADIUS_KM, distance_km
from skyledger.operators.tracks import on_globe

NEAR_KM = 5.0
NEAR_SECONDS = 60
CELL = 4  # a cell is this many times as wide as what counts as near, in space and in time
FULL_CELL = 2000  # positions; the pairs of a fuller cell are shared out among several tasks
FEW_CELLS = 100_000  # so many full cells fit in every task's memory

_AXES = ["x", "y", "z", "t"]


def _axes(at: Column, near_km: float, near_seconds: int) -> list[Column]:
    """Place in space and time, in units of what counts as near.

    Places are points of the globe in three dimensions, where no meridian or pole
    is special.  The straight line between two places is never longer than the way
    over the ground, so near places differ by at most 1 on each axis.
    """
    latitude, longitude = (F.radians(F.col(c).cast("double")) for c in ("latitude", "longitude"))
    unit = EARTH_RADIUS_KM / near_km
    return [F.cos(latitude) * F.cos(longitude) * unit, F.cos(latitude) * F.sin(longitude) * unit, F.sin(latitude) * unit,
            F.unix_seconds(at) / F.lit(float(near_seconds))]


def close_approaches(
    positions: DataFrame, near_km: float = NEAR_KM, near_seconds: int = NEAR_SECONDS, full_cell: int = FULL_CELL,
    few_cells: int = FEW_CELLS,
) -> DataFrame:
    """Pairs of aircraft with airborne positions at most ``near_km`` and ``near_seconds`` apart, whatever their altitudes.

    Space and time are cut into cells.  Each position is looked up in its own
    cell, where all positions stand that may be near one of the cell, so each
    pair is found once.  The first aircraft of a pair is the one that sorts
    first.  A full cell is cut into parts: each part looks up some of its positions
    among all, so no task holds all pairs of a busy place.  Up to ``few_cells`` full
    cells are sent to every task; with more, positions are brought to them.
    """
    rows = on_globe(positions).where(~F.col("onground")).select("aircraft_id", "last_update", "latitude", "longitude", "altitude")
    rows = rows.checkpoint()  # read three times; what makes positions distinct runs once
    rows = rows.select("*", *[a.alias(n) for a, n in zip(_axes(F.col("last_update"), near_km, near_seconds), _AXES)])
    place = F.struct("aircraft_id", "last_update", "latitude", "longitude", "altitude")
    own = rows.select(*[F.floor(F.col(a) / CELL).alias(a) for a in _AXES], place.alias("one"))
    reach = 1 + 1e-6  # rounding loses no pair at the very limit
    around = rows.select(*_AXES, place.alias("other"))
    for axis in _AXES:
        cells = F.sequence(F.floor((F.col(axis) - reach) / CELL), F.floor((F.col(axis) + reach) / CELL))
        around = around.withColumn(axis, F.explode(cells))

    full = own.groupBy(*_AXES).agg(F.ceil(F.count("*") / full_cell).alias("parts")).where("parts > 1").checkpoint()
    if full.count() <= few_cells:
        full = F.broadcast(full)
    parts = F.coalesce("parts", F.lit(1))
    own = own.join(full, _AXES, "left").withColumn("part", F.pmod(F.xxhash64("one"), parts)).drop("parts")
    around = around.join(full, _AXES, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))).drop("parts")

    km = distance_km(*[F.col(c) for c in ("one.latitude", "one.longitude", "other.latitude", "other.longitude")])
    apart = F.abs(F.unix_micros("one.last_update") - F.unix_micros("other.last_update"))
    pairs = own.join(around, [*_AXES, "part"]).where(
        (F.col("one.aircraft_id") < F.col("other.aircraft_id")) & (apart <= near_seconds * 1_000_000)).withColumn("km", km)
    gap = F.abs(F.col("one.altitude").cast("bigint") - F.col("other.altitude").cast("bigint"))
    return pairs.where(F.col("km") <= near_km).groupBy(
        F.col("one.aircraft_id").alias("aircraft_id"), F.col("other.aircraft_id").alias("other_id")).agg(
        F.count("*").alias("meetings"),
        F.min(F.least("one.last_update", "other.last_update")).alias("first_at"),
        F.max(F.greatest("one.last_update", "other.last_update")).alias("last_at"),
        F.min("km").alias("closest_km"), F.min(gap).alias("altitude_gap"))

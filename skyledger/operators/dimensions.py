"""Airline and airport dimensions: hand edits, feed codes, keys and deletes.

Hand edits (``reference_edits``) are the only source of names and ICAO/FAA
codes.  The schedule feed adds codes it uses that no edit created, with only
``iata_code`` filled.  Codes compare as exact text: case and spaces matter,
and a null code is one member that matches only a null code.

Dimension tables are small next to the facts, but nothing here assumes it:
edits are folded with partial aggregation, feed codes are de-duplicated
before any join, and joins are left to adaptive execution, which broadcasts
a side only once its measured size is under the broadcast threshold and
otherwise keeps a sort-merge join (splitting skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import schedule as S
from skyledger.operators.ranking import with_global_position

DIMENSION_COLUMNS = ["iata_code", "icao_code", "faa_code", "name"]
AIRLINE = "airline"
AIRPORT = "airport"
UPSERT = "upsert"
DELETE = "delete"


def _edit_order():
    return F.struct("edited_at", "edit_id")


def upsert_records(edits: DataFrame) -> DataFrame:
    """Current airline and airport rows from upsert edits: the latest edit of a code wins."""
    latest = edits.where(F.col("action") == UPSERT).groupBy("entity", "iata_code").agg(
        F.max_by(F.struct("icao_code", "faa_code", "name"), _edit_order()).alias("v")
    )
    return latest.select("entity", "iata_code", "v.icao_code", "v.faa_code", "v.name")


def existing_rows(records: DataFrame, entity: str) -> DataFrame:
    return records.where(F.col("entity") == entity).select(*DIMENSION_COLUMNS)


def scheduled_items_with_statuses(feed: DataFrame) -> DataFrame:
    """Items that yield Scheduled snapshots: flight type Scheduled and a status list."""
    return S.items(feed, scheduled_only=True).where(F.size("i.statusDetails") > 0)


def feed_codes(feed: DataFrame) -> DataFrame:
    """Distinct (entity, code) pairs of Scheduled snapshots, from one scan of the feed."""
    pairs = F.explode(F.array(
        F.struct(F.lit(AIRLINE).alias("entity"), F.col("i.carrier.iata").alias("code")),
        F.struct(F.lit(AIRPORT).alias("entity"), F.col("i.departure.airport.iata").alias("code")),
        F.struct(F.lit(AIRPORT).alias("entity"), F.col("i.arrival.airport.iata").alias("code")),
    )).alias("p")
    return scheduled_items_with_statuses(feed).select(pairs).select("p.entity", "p.code").distinct()


def upsert_dimensions(records: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(airlines, airports) from current records and the feed's (entity, code) pairs."""
    return (
        add_unseen_codes(existing_rows(records, AIRLINE), codes.where(F.col("entity") == AIRLINE).select("code")),
        add_unseen_codes(existing_rows(records, AIRPORT), codes.where(F.col("entity") == AIRPORT).select("code")),
    )


def feed_airline_codes(feed: DataFrame) -> DataFrame:
    """Distinct carrier codes of Scheduled snapshots, rejected ones included."""
    return scheduled_items_with_statuses(feed).select(F.col("i.carrier.iata").alias("code")).distinct()


def feed_airport_codes(feed: DataFrame) -> DataFrame:
    """Distinct departure and arrival airport codes of Scheduled snapshots."""
    both = F.explode(F.array(F.col("i.departure.airport.iata"), F.col("i.arrival.airport.iata")))
    return scheduled_items_with_statuses(feed).select(both.alias("code")).distinct()


def add_unseen_codes(existing: DataFrame, codes: DataFrame) -> DataFrame:
    """Existing rows (added false) plus codes no existing row has (added true).

    Running it again on its own output adds nothing.
    """
    new = codes.join(existing, codes["code"].eqNullSafe(existing["iata_code"]), "left_anti")
    added = new.select(
        F.col("code").alias("iata_code"),
        *[F.lit(None).cast("string").alias(c) for c in DIMENSION_COLUMNS[1:]],
        F.lit(True).alias("added"),
    )
    return existing.select(*DIMENSION_COLUMNS, F.lit(False).alias("added")).unionByName(added)


def upsert_airlines(records: DataFrame, feed: DataFrame) -> DataFrame:
    return add_unseen_codes(existing_rows(records, AIRLINE), feed_airline_codes(feed))


def upsert_airports(records: DataFrame, feed: DataFrame) -> DataFrame:
    return add_unseen_codes(existing_rows(records, AIRPORT), feed_airport_codes(feed))


def with_keys(dim: DataFrame, key: str = "id") -> DataFrame:
    """Give every dimension row a key: its position in code order (null code first).

    Same code, same key; different codes, different keys; never null; and
    independent of how the rows are partitioned.
    """
    return with_global_position(dim, [F.col("iata_code").asc_nulls_first()], key)


def resolve_dimension_keys(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """flights rows with the keys of their airline and both airports.

    ``airlines`` and ``airports`` carry ``iata_code`` and ``id``.
    """
    al = airlines.select(F.col("iata_code").alias("_al_code"), F.col("id").alias("airline_id"))
    dep = airports.select(F.col("iata_code").alias("_dep_code"), F.col("id").alias("departure_airport_id"))
    arr = airports.select(F.col("iata_code").alias("_arr_code"), F.col("id").alias("arrival_airport_id"))
    out = (
        flights.join(al, flights["carrier_iata"].eqNullSafe(al["_al_code"]), "left")
        .join(dep, F.col("departure_iata").eqNullSafe(dep["_dep_code"]), "left")
        .join(arr, F.col("arrival_iata").eqNullSafe(arr["_arr_code"]), "left")
    )
    return out.drop("_al_code", "_dep_code", "_arr_code")


def deleted_codes(edits: DataFrame) -> DataFrame:
    """(entity, iata_code) whose latest edit is a delete, i.e. deleted after any upsert."""
    latest = edits.groupBy("entity", "iata_code").agg(F.max_by("action", _edit_order()).alias("last_action"))
    return latest.where(F.col("last_action") == DELETE).select("entity", "iata_code")


def without_deleted(dim: DataFrame, deleted: DataFrame, entity: str) -> DataFrame:
    gone = deleted.where(F.col("entity") == entity).select(F.col("iata_code").alias("_gone"))
    return dim.join(gone, dim["iata_code"].eqNullSafe(gone["_gone"]), "left_anti")


def flights_without_deleted(rows: DataFrame, deleted: DataFrame) -> DataFrame:
    """Rows (flights or their statuses) whose airline and airports all survive."""
    airlines = deleted.where(F.col("entity") == AIRLINE).select(F.col("iata_code").alias("_al"))
    airports = deleted.where(F.col("entity") == AIRPORT).select(F.col("iata_code").alias("_ap"))
    out = rows.join(airlines, rows["carrier_iata"].eqNullSafe(airlines["_al"]), "left_anti")
    out = out.join(airports, out["departure_iata"].eqNullSafe(airports["_ap"]), "left_anti")
    return out.join(airports, out["arrival_iata"].eqNullSafe(airports["_ap"]), "left_anti")

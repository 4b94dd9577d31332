"""Schedule feed: unnesting, flattening, filtering and building the fact rows.

A schedule envelope holds ``data[]`` flight items; each item holds
``statusDetails[]``.  A *snapshot* is one status detail of one delivered item,
identified by ``(envelope_id, item_no, status_no)`` with 1-based positions.
A flights row is a snapshot, not a flight: an item with three statuses gives
three rows, and an item without statuses gives none.

All steps here are narrow (``posexplode`` and projections), so building the
facts never shuffles; the ``flightType`` filter sits between the two explodes
so rejected items are never expanded into their statuses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import delays as D
from skyledger.functions import times as T

SNAPSHOT_KEY = ["envelope_id", "item_no", "status_no"]
UNREADABLE = ":unreadable"  # ends the reason for rejecting a snapshot without scheduled times
SCHEDULED = "Scheduled"  # the only flight type that is loaded; exact text

# The 26 fields of a flattened snapshot: output name and path inside the
# item ``i`` or the status detail ``s``.
SNAPSHOT_FIELDS = [
    ("carrier_iata", "i.carrier.iata"),
    ("flightNumber", "i.flightNumber"),
    ("sequenceNumber", "i.sequenceNumber"),
    ("flightType", "i.flightType"),
    ("departure_airport_iata", "i.departure.airport.iata"),
    ("departure_airport_icao", "i.departure.airport.icao"),
    ("departure_time_utc", "i.departure.time.utc"),
    ("departure_date_utc", "i.departure.date.utc"),
    ("arrival_airport_iata", "i.arrival.airport.iata"),
    ("arrival_airport_icao", "i.arrival.airport.icao"),
    ("arrival_time_utc", "i.arrival.time.utc"),
    ("arrival_date_utc", "i.arrival.date.utc"),
    ("elapsedTime", "i.elapsedTime"),
    ("service_type_iata", "i.serviceType.iata"),
    ("aircraft_type_iata", "s.equipment.actualAircraftType.iata"),
    ("aircraft_type_icao", "s.equipment.actualAircraftType.icao"),
    ("status_state", "s.state"),
    ("status_updated_at", "s.updatedAt"),
    ("departure_estimated_outGate", "s.departure.estimatedTime.outGate.utc"),
    ("departure_actual_outGate", "s.departure.actualTime.outGate.utc"),
    ("departure_estimated_outGate_status", "s.departure.estimatedTime.outGateTimeliness"),
    ("departure_actual_outGate_status", "s.departure.actualTime.outGateTimeliness"),
    ("arrival_estimated_inGate", "s.arrival.estimatedTime.inGate.utc"),
    ("arrival_actual_inGate", "s.arrival.actualTime.inGate.utc"),
    ("arrival_estimated_inGate_status", "s.arrival.estimatedTime.inGateTimeliness"),
    ("arrival_actual_inGate_status", "s.arrival.actualTime.inGateTimeliness"),
]
SNAPSHOT_COLUMNS = [name for name, _ in SNAPSHOT_FIELDS]

# The snapshot fields the fact tables need; the others (ICAO codes, elapsed
# time, service and aircraft type, estimated timeliness labels) are carried
# by the feed but never used after flattening.
FACT_FIELDS = [
    f for f in SNAPSHOT_FIELDS
    if f[0] in {
        "carrier_iata", "flightNumber", "sequenceNumber", "flightType",
        "departure_airport_iata", "departure_time_utc", "departure_date_utc",
        "arrival_airport_iata", "arrival_time_utc", "arrival_date_utc",
        "status_state", "status_updated_at",
        "departure_estimated_outGate", "departure_actual_outGate", "departure_actual_outGate_status",
        "arrival_estimated_inGate", "arrival_actual_inGate", "arrival_actual_inGate_status",
    }
]


# Delay reports by label need neither gate times nor the status itself.
LABEL_REPORT_FIELDS = [
    f for f in FACT_FIELDS
    if f[0] not in {
        "sequenceNumber", "status_state", "status_updated_at", "departure_estimated_outGate", "departure_actual_outGate",
        "arrival_estimated_inGate", "arrival_actual_inGate",
    }
]


def feed_read_paths(fields: list[tuple[str, str]] = SNAPSHOT_FIELDS) -> list[str]:
    """Leaf paths of the schedule feed that the given snapshot fields read."""
    paths = ["envelope_id", "received_at"]
    for _, path in fields:
        scope, rest = path.split(".", 1)
        paths.append("data." + rest if scope == "i" else "data.statusDetails." + rest)
    return paths

FLIGHT_COLUMNS = [
    "envelope_id", "item_no", "status_no", "flight_number", "carrier_iata",
    "departure_iata", "arrival_iata", "estimated_departure_time", "actual_departure_time",
    "estimated_arrival_time", "actual_arrival_time", "departure_delay", "arrival_delay",
    "departure_is_delayed", "arrival_is_delayed", "flight_type",
]
STATUS_COLUMNS = [
    "envelope_id", "item_no", "status_no", "state", "updated_at",
    "departure_estimated_out_gate", "departure_actual_out_gate",
    "arrival_estimated_in_gate", "arrival_actual_in_gate",
    "departure_gate", "arrival_gate", "aircraft_registration_number", "actual_aircraft_type_iata",
]


def items(feed: DataFrame, scheduled_only: bool = False) -> DataFrame:
    """One row per delivered item: envelope_id, received_at, item_no and the item ``i``."""
    out = feed.select(
        "envelope_id", "received_at", F.posexplode("data").alias("item_pos", "i")
    ).select("envelope_id", "received_at", (F.col("item_pos") + 1).cast("int").alias("item_no"), "i")
    if scheduled_only:
        out = out.where(is_scheduled(F.col("i.flightType")))
    return out


def is_scheduled(flight_type: Column) -> Column:
    """Exact-text test for the loaded flight type; case and spaces matter, null fails."""
    return flight_type.eqNullSafe(F.lit(SCHEDULED))


def statuses(item_rows: DataFrame) -> DataFrame:
    """One row per status detail ``s`` of each item; items without statuses vanish."""
    return item_rows.select(
        "envelope_id", "received_at", "item_no", "i", F.posexplode("i.statusDetails").alias("status_pos", "s")
    ).select(
        "envelope_id", "received_at", "item_no",
        (F.col("status_pos") + 1).cast("int").alias("status_no"), "i", "s",
    )


def unnest_flights(feed: DataFrame) -> DataFrame:
    """One row per delivered flight item, with its status count."""
    return items(feed).select(
        "envelope_id", "item_no",
        F.col("i.carrier.iata").alias("carrier_iata"),
        F.col("i.flightNumber").alias("flight_number"),
        F.col("i.sequenceNumber").alias("sequence_number"),
        F.col("i.flightType").alias("flight_type"),
        F.when(F.col("i.statusDetails").isNull(), F.lit(0))
        .otherwise(F.size("i.statusDetails")).cast("int").alias("status_count"),
    )


def unnest_statuses(feed: DataFrame) -> DataFrame:
    """One row per status detail of each delivered item."""
    return statuses(items(feed)).select(
        *SNAPSHOT_KEY,
        F.col("i.sequenceNumber").alias("sequence_number"),
        F.col("s.state").alias("state"),
        F.col("s.updatedAt").alias("updated_at_text"),
    )


def snapshots(
    feed: DataFrame,
    scheduled_only: bool = False,
    keep_received_at: bool = False,
    fields: list[tuple[str, str]] = SNAPSHOT_FIELDS,
) -> DataFrame:
    """Flattened snapshots: the key plus the text-valued fields (all 26 by default)."""
    extra = ["received_at"] if keep_received_at else []
    return statuses(items(feed, scheduled_only)).select(
        *SNAPSHOT_KEY, *extra, *[F.col(path).alias(name) for name, path in fields]
    )


def flatten_schedule(feed: DataFrame) -> DataFrame:
    return snapshots(feed)


def scheduled_only(feed: DataFrame) -> DataFrame:
    """Snapshots of items whose flight type is exactly 'Scheduled'."""
    return statuses(items(feed, scheduled_only=True)).select(
        *SNAPSHOT_KEY, F.col("i.flightType").alias("flight_type")
    )


def scheduled_timestamps(feed: DataFrame) -> DataFrame:
    """Scheduled departure and arrival instants of every delivered item."""
    return items(feed).select(
        "envelope_id", "item_no",
        T.scheduled_instant("i.departure.date.utc", "i.departure.time.utc").alias("scheduled_departure"),
        T.scheduled_instant("i.arrival.date.utc", "i.arrival.time.utc").alias("scheduled_arrival"),
    )


def with_times(snap: DataFrame) -> DataFrame:
    """Add parsed scheduled, gate and update instants to flattened snapshots."""
    return snap.select(
        "*",
        T.scheduled_instant("departure_date_utc", "departure_time_utc").alias("scheduled_departure"),
        T.scheduled_instant("arrival_date_utc", "arrival_time_utc").alias("scheduled_arrival"),
        T.gate_instant("departure_estimated_outGate").alias("departure_estimated_out_gate"),
        T.gate_instant("departure_actual_outGate").alias("departure_actual_out_gate"),
        T.gate_instant("arrival_estimated_inGate").alias("arrival_estimated_in_gate"),
        T.gate_instant("arrival_actual_inGate").alias("arrival_actual_in_gate"),
        T.status_update_instant("status_updated_at").alias("updated_at"),
    )


def gate_timestamps(feed: DataFrame) -> DataFrame:
    return statuses(items(feed)).select(
        *SNAPSHOT_KEY,
        T.gate_instant("s.departure.estimatedTime.outGate.utc").alias("departure_estimated_out_gate"),
        T.gate_instant("s.departure.actualTime.outGate.utc").alias("departure_actual_out_gate"),
        T.gate_instant("s.arrival.estimatedTime.inGate.utc").alias("arrival_estimated_in_gate"),
        T.gate_instant("s.arrival.actualTime.inGate.utc").alias("arrival_actual_in_gate"),
    )


def status_timestamps(feed: DataFrame) -> DataFrame:
    return snapshots(feed).select(*SNAPSHOT_KEY, T.status_update_instant("status_updated_at").alias("updated_at"))


def timed_scheduled_snapshots(feed: DataFrame, fields: list[tuple[str, str]] = FACT_FIELDS) -> DataFrame:
    """Scheduled snapshots with every parsed time, signed delay minutes and flags.

    ``fields`` are those that ``feed`` was read with; what comes from others is null.

    Carries ``received_at`` and ``sequenceNumber`` for the reductions and
    edits that need them.  ``accepted`` marks snapshots whose scheduled
    departure and arrival both parse; the others are the rejects.
    """
    read = snapshots(feed, scheduled_only=True, keep_received_at=True, fields=fields)
    t = with_times(read.withColumns({name: F.lit(None).cast("string") for name, _ in FACT_FIELDS if name not in read.columns}))
    dep_min = D.minutes_between("departure_actual_out_gate", "departure_estimated_out_gate")
    arr_min = D.minutes_between("arrival_actual_in_gate", "arrival_estimated_in_gate")
    return t.select(
        "*",
        dep_min.alias("departure_delay_minutes"),
        arr_min.alias("arrival_delay_minutes"),
        (F.col("scheduled_departure").isNotNull() & F.col("scheduled_arrival").isNotNull()).alias("accepted"),
    )


def reject_reason() -> Column:
    """Why a scheduled snapshot was not accepted (null for accepted ones)."""
    dep_bad = F.col("scheduled_departure").isNull()
    arr_bad = F.col("scheduled_arrival").isNull()
    return (
        F.when(dep_bad & arr_bad, F.lit("scheduled_departure,scheduled_arrival" + UNREADABLE))
        .when(dep_bad, F.lit("scheduled_departure" + UNREADABLE))
        .when(arr_bad, F.lit("scheduled_arrival" + UNREADABLE))
    )


def delay_minutes(feed: DataFrame) -> DataFrame:
    return timed_scheduled_snapshots(feed).select(*SNAPSHOT_KEY, "departure_delay_minutes", "arrival_delay_minutes")


def delayed_by_estimate(feed: DataFrame) -> DataFrame:
    return timed_scheduled_snapshots(feed).select(
        *SNAPSHOT_KEY,
        D.delayed_by_estimate("departure_delay_minutes").alias("departure_is_delayed"),
        D.delayed_by_estimate("arrival_delay_minutes").alias("arrival_is_delayed"),
    )


def early_flags(feed: DataFrame) -> DataFrame:
    return timed_scheduled_snapshots(feed).select(
        *SNAPSHOT_KEY,
        D.early_by_estimate("departure_delay_minutes").alias("departure_is_early"),
        D.early_by_estimate("arrival_delay_minutes").alias("arrival_is_early"),
    )


def delayed_by_label(feed: DataFrame) -> DataFrame:
    return statuses(items(feed, scheduled_only=True)).select(
        *SNAPSHOT_KEY,
        D.delayed_by_label("s.departure.actualTime.outGateTimeliness").alias("departure_is_delayed"),
        D.delayed_by_label("s.arrival.actualTime.inGateTimeliness").alias("arrival_is_delayed"),
    )


def drop_bad_schedule(feed: DataFrame) -> DataFrame:
    """Every scheduled snapshot with its scheduled times and the accepted flag."""
    return timed_scheduled_snapshots(feed).select(*SNAPSHOT_KEY, "scheduled_departure", "scheduled_arrival", "accepted")


def rejected_snapshots(timed: DataFrame) -> DataFrame:
    """The scheduled snapshots that are not loaded, each with its reason."""
    kept = [c for c in SNAPSHOT_COLUMNS if c in timed.columns]
    return timed.where(~F.col("accepted")).select(*SNAPSHOT_KEY, *kept, reject_reason().alias("reason"))


def flight_rows(timed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """flights rows (one per accepted scheduled snapshot) from timed snapshots.

    ``estimated_*_time`` hold the *scheduled* times; delays are actual minus
    estimated gate time truncated toward zero; flags come from the labels.
    ``extra`` names further snapshot columns to carry along.
    """
    return timed.where("accepted").select(
        *SNAPSHOT_KEY,
        F.col("flightNumber").cast("string").alias("flight_number"),
        "carrier_iata",
        F.col("departure_airport_iata").alias("departure_iata"),
        F.col("arrival_airport_iata").alias("arrival_iata"),
        F.col("scheduled_departure").alias("estimated_departure_time"),
        F.col("departure_actual_out_gate").alias("actual_departure_time"),
        F.col("scheduled_arrival").alias("estimated_arrival_time"),
        F.col("arrival_actual_in_gate").alias("actual_arrival_time"),
        D.truncated_minutes("departure_delay_minutes").alias("departure_delay"),
        D.truncated_minutes("arrival_delay_minutes").alias("arrival_delay"),
        D.delayed_by_label("departure_actual_outGate_status").alias("departure_is_delayed"),
        D.delayed_by_label("arrival_actual_inGate_status").alias("arrival_is_delayed"),
        F.col("flightType").alias("flight_type"),
        *extra,
    )


def status_rows(timed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """flight_statuses rows: accepted snapshots whose update time parses."""
    null_text = F.lit(None).cast("string")
    return timed.where(F.col("accepted") & F.col("updated_at").isNotNull()).select(
        *SNAPSHOT_KEY,
        F.col("status_state").alias("state"),
        "updated_at",
        "departure_estimated_out_gate", "departure_actual_out_gate",
        "arrival_estimated_in_gate", "arrival_actual_in_gate",
        null_text.alias("departure_gate"), null_text.alias("arrival_gate"),
        null_text.alias("aircraft_registration_number"), null_text.alias("actual_aircraft_type_iata"),
        *extra,
    )


def flight_facts(feed: DataFrame) -> DataFrame:
    return flight_rows(timed_scheduled_snapshots(feed))


def status_facts(feed: DataFrame) -> DataFrame:
    return status_rows(timed_scheduled_snapshots(feed))


def delayed_by_schedule(flights: DataFrame) -> DataFrame:
    """Whole-minute delays and flags of flights rows against the scheduled times."""
    dep = D.schedule_delay_minutes("actual_departure_time", "estimated_departure_time")
    arr = D.schedule_delay_minutes("actual_arrival_time", "estimated_arrival_time")
    return flights.select(
        *SNAPSHOT_KEY,
        dep.alias("departure_delay"),
        arr.alias("arrival_delay"),
        (dep > 0).alias("departure_is_delayed"),
        (arr > 0).alias("arrival_is_delayed"),
    )

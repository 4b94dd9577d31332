"""Reference SQL (DuckDB dialect) for the validation, load and cascade queries."""

from skyledger.operators.quality import SCHEDULE_DOCUMENT_RULES
from skyledger.plans.positions_sql import CONSTRAINT_ERRORS_SQL, STORED_SQL, VALIDATE_POSITIONS_SQL
from skyledger.plans.reference_sql import DELETED_CTE, DIMENSIONS_CTE
from skyledger.plans.schedule_sql import SNAPSHOTS_CTE


def _doc_rule_sql(path: str, kind: str, limit: int | None) -> list[str]:
    parts = path.split(".")
    reach = " AND ".join(f"{'.'.join(parts[:i])} IS NOT NULL" for i in range(1, len(parts))) or "true"
    trimmed = f"regexp_replace({path}, '^\\s+|\\s+$', '', 'g')"
    out = [f"CASE WHEN {reach} AND {path} IS NULL THEN '{path}:required' END"]
    if kind == "text":
        out.append(f"CASE WHEN {reach} AND {trimmed} = '' THEN '{path}:blank' END")
        if limit is not None:
            out.append(f"CASE WHEN {reach} AND length({trimmed}) > {limit} THEN '{path}:max_length' END")
    return out


_DOC_ERRORS = "list_sort(list_filter([\n  " + ",\n  ".join(
    rule for r in SCHEDULE_DOCUMENT_RULES for rule in _doc_rule_sql(*r)
) + "\n], lambda x: x IS NOT NULL))"

VALIDATE_SCHEDULES_SQL = (
    "SELECT document_id, errors, len(errors) = 0 AS valid FROM (SELECT document_id, "
    + _DOC_ERRORS + " AS errors FROM schedule_documents)"
)

FLIGHT_CONSTRAINT_CHECK_SQL = SNAPSHOTS_CTE + r"""
, checked AS (
  SELECT 'flights' AS table_name, envelope_id, item_no, status_no, list_sort(list_filter([
    CASE WHEN flight_number IS NULL THEN 'flight_number:not_null' END,
    CASE WHEN length(flight_number) > 10 THEN 'flight_number:max_length' END,
    CASE WHEN flight_type IS NULL THEN 'flight_type:not_null' END,
    CASE WHEN length(flight_type) > 50 THEN 'flight_type:max_length' END,
    CASE WHEN length(carrier_iata) > 10 THEN 'carrier_iata:max_length' END,
    CASE WHEN length(departure_iata) > 10 THEN 'departure_iata:max_length' END,
    CASE WHEN length(arrival_iata) > 10 THEN 'arrival_iata:max_length' END
  ], lambda x: x IS NOT NULL)) AS errors FROM flights
  UNION ALL
  SELECT 'flight_statuses', envelope_id, item_no, status_no, list_sort(list_filter([
    CASE WHEN state IS NULL THEN 'state:not_null' END,
    CASE WHEN length(state) > 50 THEN 'state:max_length' END
  ], lambda x: x IS NOT NULL)) FROM flights WHERE updated_at IS NOT NULL
)
SELECT table_name, envelope_id, item_no, status_no, errors, len(errors) = 0 AS ok FROM checked
"""

REJECT_SUMMARY_SQL = r"""
WITH v AS (
  SELECT 'validate_schedules' AS "check", unnest(errors) AS error FROM (""" + VALIDATE_SCHEDULES_SQL + r""")
  UNION ALL
  SELECT 'validate_positions', unnest(errors) FROM (""" + VALIDATE_POSITIONS_SQL + r""")
  UNION ALL
  SELECT 'position_constraint_check', unnest(""" + CONSTRAINT_ERRORS_SQL + r""") FROM position_reports
)
SELECT "check", error, count(*) AS failures FROM v GROUP BY ALL
"""

SCHEDULE_LOAD_SQL = SNAPSHOTS_CTE + r"""
SELECT envelope_id, item_no, status_no, flight_number, carrier_iata, departure_iata, arrival_iata,
  estimated_departure_time, actual_departure_time, estimated_arrival_time, actual_arrival_time,
  departure_delay, arrival_delay, departure_is_delayed, arrival_is_delayed, flight_type
FROM flights
"""

POSITION_LOAD_SQL = STORED_SQL + r"""
SELECT *, CAST(last_update AS DATE) AS report_date FROM stored
"""

LOAD_ALL_FEEDS_SQL = SNAPSHOTS_CTE + r"""
SELECT 'airlines' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT carrier_iata FROM sched)) AS rows_written
UNION ALL SELECT 'airports', (SELECT count(*) FROM (SELECT departure_iata FROM sched UNION SELECT arrival_iata FROM sched))
UNION ALL SELECT 'flights', (SELECT count(*) FROM flights)
UNION ALL SELECT 'flight_statuses', (SELECT count(*) FROM flights WHERE updated_at IS NOT NULL AND state IS NOT NULL AND length(state) <= 50)
UNION ALL SELECT 'flight_trackings', (SELECT count(*) FROM (
  SELECT DISTINCT * EXCLUDE (source_file, received_at) FROM position_reports
  WHERE len(""" + CONSTRAINT_ERRORS_SQL + r""") = 0))
"""

LOAD_ROW_COUNTS_SQL = SNAPSHOTS_CTE + r"""
SELECT 'positions_read' AS metric, (SELECT count(*) FROM position_reports) AS value
UNION ALL SELECT 'positions_stored', (SELECT count(*) FROM (
  SELECT DISTINCT AircraftId, Latitude, Longitude, Track, Altitude, Speed, Squawk, RadarId, Type, Registration,
    LastUpdate, Origin, Destination, Flight, Onground, Vspeed, Callsign, SourceType, ETA
  FROM position_reports WHERE len(""" + CONSTRAINT_ERRORS_SQL + r""") = 0))
UNION ALL SELECT 'positions_rejected', (SELECT count(*) FROM (
  SELECT DISTINCT AircraftId, CAST(Latitude AS DECIMAL(9,6)), CAST(Longitude AS DECIMAL(9,6)), TRY_CAST(Track AS INTEGER),
    TRY_CAST(Altitude AS INTEGER), TRY_CAST(Speed AS INTEGER), TRY_CAST(Squawk AS INTEGER), RadarId, Type, Registration,
    LastUpdate, Origin, Destination, Flight, CASE Onground WHEN 1 THEN true WHEN 0 THEN false END,
    TRY_CAST(Vspeed AS INTEGER), Callsign, SourceType, TRY_CAST(ETA AS INTEGER)
  FROM position_reports WHERE len(""" + CONSTRAINT_ERRORS_SQL + r""") > 0))
UNION ALL SELECT 'snapshots_read', (SELECT count(*) FROM snaps)
UNION ALL SELECT 'flights_written', (SELECT count(*) FROM flights)
UNION ALL SELECT 'flights_rejected', (SELECT count(*) FROM sched WHERE NOT accepted)
UNION ALL SELECT 'statuses_written', (SELECT count(*) FROM flights WHERE updated_at IS NOT NULL AND state IS NOT NULL AND length(state) <= 50)
"""

APPEND_FLIGHT_TABLES_SQL = SNAPSHOTS_CTE + r"""
SELECT t.table_name, l.load_id, t.rows FROM (
  SELECT 'flights' AS table_name, count(*) AS rows FROM flights
  UNION ALL
  SELECT 'flight_statuses', count(*) FROM flights WHERE updated_at IS NOT NULL AND state IS NOT NULL AND length(state) <= 50
) t CROSS JOIN (VALUES ('a'), ('b')) l(load_id)
"""

STREAM_DELAY_TOTALS_SQL = SNAPSHOTS_CTE + r"""
SELECT count(*) FILTER (WHERE departure_is_delayed) AS total_delayed_departures,
       count(*) FILTER (WHERE arrival_is_delayed) AS total_delayed_arrivals
FROM flights
"""

CASCADE_DELETE_SQL = DIMENSIONS_CTE + DELETED_CTE + r"""
SELECT 'airlines' AS table_name, (SELECT count(*) FROM airlines) AS rows_before,
  (SELECT count(*) FROM airlines a WHERE NOT EXISTS (
     SELECT 1 FROM deleted d WHERE d.entity = 'airline' AND d.iata_code IS NOT DISTINCT FROM a.iata_code)) AS rows_after
UNION ALL
SELECT 'airports', (SELECT count(*) FROM airports),
  (SELECT count(*) FROM airports a WHERE NOT EXISTS (
     SELECT 1 FROM deleted d WHERE d.entity = 'airport' AND d.iata_code IS NOT DISTINCT FROM a.iata_code))
UNION ALL
SELECT 'flights', (SELECT count(*) FROM flights), (SELECT count(*) FROM kept_flights)
UNION ALL
SELECT 'flight_statuses', (SELECT count(*) FROM flights WHERE updated_at IS NOT NULL),
  (SELECT count(*) FROM kept_flights WHERE updated_at IS NOT NULL)
UNION ALL
SELECT 'flight_trackings', (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file, received_at) FROM position_reports
   WHERE len(""" + CONSTRAINT_ERRORS_SQL + r""") = 0)),
  (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file, received_at) FROM position_reports
   WHERE len(""" + CONSTRAINT_ERRORS_SQL + r""") = 0))
"""

FACET_VALUES_SQL = DIMENSIONS_CTE + r"""
, tr AS (
  SELECT DISTINCT AircraftId, Latitude, Longitude, Track, Altitude, Speed, Squawk, RadarId, Type, Registration,
    LastUpdate, Origin, Destination, Flight, Onground, Vspeed, Callsign, SourceType, ETA
  FROM position_reports WHERE len(""" + CONSTRAINT_ERRORS_SQL + r""") = 0
),
pairs AS (
  SELECT 'airlines' AS table_name, 'name' AS field, name AS value FROM airlines
  UNION ALL SELECT 'airports', 'name', name FROM airports
  UNION ALL SELECT 'flights', 'airline_name', airline_name FROM listing
  UNION ALL SELECT 'flights', 'departure_airport', departure_iata FROM listing
  UNION ALL SELECT 'flights', 'arrival_airport', arrival_iata FROM listing
  UNION ALL SELECT 'flights', 'flight_type', flight_type FROM listing
  UNION ALL SELECT 'flight_statuses', 'state', state FROM status_list
  UNION ALL SELECT 'flight_statuses', 'airline_name', airline_name FROM status_list
  UNION ALL SELECT 'flight_trackings', 'onground', CASE Onground WHEN 1 THEN 'true' ELSE 'false' END FROM tr
  UNION ALL SELECT 'flight_trackings', 'origin', Origin FROM tr
  UNION ALL SELECT 'flight_trackings', 'destination', Destination FROM tr
)
SELECT table_name, field, value, count(*) AS rows FROM pairs GROUP BY ALL
"""

FLATTEN_SCHEDULE_SQL = SNAPSHOTS_CTE + r"""
SELECT envelope_id, item_no, status_no, i.carrier.iata AS carrier_iata, i.flightNumber AS flightNumber,
  i.sequenceNumber AS sequenceNumber, i.flightType AS flightType,
  i.departure.airport.iata AS departure_airport_iata, i.departure.airport.icao AS departure_airport_icao,
  i.departure."time".utc AS departure_time_utc, i.departure.date.utc AS departure_date_utc,
  i.arrival.airport.iata AS arrival_airport_iata, i.arrival.airport.icao AS arrival_airport_icao,
  i.arrival."time".utc AS arrival_time_utc, i.arrival.date.utc AS arrival_date_utc,
  i.elapsedTime AS elapsedTime, i.serviceType.iata AS service_type_iata,
  s.equipment.actualAircraftType.iata AS aircraft_type_iata, s.equipment.actualAircraftType.icao AS aircraft_type_icao,
  s.state AS status_state, s.updatedAt AS status_updated_at,
  s.departure.estimatedTime.outGate.utc AS departure_estimated_outGate,
  s.departure.actualTime.outGate.utc AS departure_actual_outGate,
  s.departure.estimatedTime.outGateTimeliness AS departure_estimated_outGate_status,
  s.departure.actualTime.outGateTimeliness AS departure_actual_outGate_status,
  s.arrival.estimatedTime.inGate.utc AS arrival_estimated_inGate,
  s.arrival.actualTime.inGate.utc AS arrival_actual_inGate,
  s.arrival.estimatedTime.inGateTimeliness AS arrival_estimated_inGate_status,
  s.arrival.actualTime.inGateTimeliness AS arrival_actual_inGate_status
FROM snaps
"""

"""Reference SQL (DuckDB dialect) for the dimension, listing, search, filter and edit queries.

Written independently of the Spark code over the raw tables; the test suite
compares each query of ``skyledger.plans.reference`` with its constant.
"""

from skyledger.plans.schedule_sql import SNAPSHOTS_CTE

DIMENSIONS_CTE = SNAPSHOTS_CTE + r"""
, records AS (
  SELECT entity, iata_code, icao_code, faa_code, name FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, iata_code ORDER BY edited_at DESC, edit_id DESC) AS rn
    FROM reference_edits WHERE action = 'upsert') WHERE rn = 1
),
airline_codes AS (SELECT DISTINCT carrier_iata AS code FROM sched),
airport_codes AS (
  SELECT DISTINCT code FROM (SELECT departure_iata AS code FROM sched UNION ALL SELECT arrival_iata FROM sched)
),
airlines AS (
  SELECT iata_code, icao_code, faa_code, name, false AS added FROM records WHERE entity = 'airline'
  UNION ALL
  SELECT code, NULL, NULL, NULL, true FROM airline_codes
  WHERE NOT EXISTS (SELECT 1 FROM records r WHERE r.entity = 'airline' AND r.iata_code IS NOT DISTINCT FROM code)
),
airports AS (
  SELECT iata_code, icao_code, faa_code, name, false AS added FROM records WHERE entity = 'airport'
  UNION ALL
  SELECT code, NULL, NULL, NULL, true FROM airport_codes
  WHERE NOT EXISTS (SELECT 1 FROM records r WHERE r.entity = 'airport' AND r.iata_code IS NOT DISTINCT FROM code)
),
listing AS (
  SELECT f.*,
    CASE WHEN al.iata_code IS NULL AND NOT EXISTS (SELECT 1 FROM airlines x WHERE x.iata_code IS NOT DISTINCT FROM f.carrier_iata)
         THEN 'N/A' ELSE al.name END AS airline,
    al.name AS airline_name,
    coalesce(al.iata_code, 'None') || ' - ' || coalesce(al.icao_code, 'None') AS airline_label,
    coalesce(dp.name, 'None') || ' - ' || coalesce(dp.iata_code, 'None') || ' - ' || coalesce(dp.icao_code, 'None') AS departure_airport,
    coalesce(ap.name, 'None') || ' - ' || coalesce(ap.iata_code, 'None') || ' - ' || coalesce(ap.icao_code, 'None') AS arrival_airport,
    strftime(estimated_departure_time, '%Y-%m-%d %H:%M:%S') AS departure_time,
    strftime(estimated_arrival_time, '%Y-%m-%d %H:%M:%S') AS arrival_time
  FROM flights f
  LEFT JOIN airlines al ON al.iata_code IS NOT DISTINCT FROM f.carrier_iata
  LEFT JOIN airports dp ON dp.iata_code IS NOT DISTINCT FROM f.departure_iata
  LEFT JOIN airports ap ON ap.iata_code IS NOT DISTINCT FROM f.arrival_iata
),
status_list AS (
  SELECT l.*, 'Flight ' || coalesce(flight_number, 'None') || ' - Status: ' || coalesce(state, 'None') AS status_label
  FROM listing l WHERE updated_at IS NOT NULL
)
"""

UPSERT_RECORDS_SQL = DIMENSIONS_CTE + "SELECT entity, iata_code, icao_code, faa_code, name FROM records"
UPSERT_AIRLINES_SQL = DIMENSIONS_CTE + "SELECT * FROM airlines"
UPSERT_AIRPORTS_SQL = DIMENSIONS_CTE + "SELECT * FROM airports"
AIRLINE_LISTING_SQL = DIMENSIONS_CTE + "SELECT iata_code, icao_code, faa_code, name FROM airlines"
AIRPORT_LISTING_SQL = DIMENSIONS_CTE + "SELECT iata_code, icao_code, faa_code, name FROM airports"

FLIGHT_LISTING_SQL = DIMENSIONS_CTE + r"""
SELECT envelope_id, item_no, status_no, flight_number, airline, departure_airport, arrival_airport,
  departure_time, arrival_time, departure_delay, arrival_delay, flight_type
FROM listing
"""

STATUS_LISTING_SQL = DIMENSIONS_CTE + r"""
SELECT envelope_id, item_no, status_no, coalesce(flight_number, 'None') || ' - ' || airline_label AS flight,
  status_label AS label, state, updated_at, departure_delay, arrival_delay, airline_name
FROM status_list
"""

FORMATTED_TIMES_SQL = DIMENSIONS_CTE + r"""
SELECT envelope_id, item_no, status_no, departure_time, arrival_time FROM listing
"""

ENTITY_LABELS_SQL = DIMENSIONS_CTE + r"""
SELECT 'airline' AS entity, iata_code AS ref, coalesce(iata_code, 'None') || ' - ' || coalesce(icao_code, 'None') AS label FROM airlines
UNION ALL
SELECT 'airport', iata_code, coalesce(name, 'None') || ' - ' || coalesce(iata_code, 'None') || ' - ' || coalesce(icao_code, 'None') FROM airports
UNION ALL
SELECT 'flight', envelope_id || '/' || item_no || '/' || status_no, coalesce(flight_number, 'None') || ' - ' || airline_label FROM listing
UNION ALL
SELECT 'status', envelope_id || '/' || item_no || '/' || status_no, status_label FROM status_list
"""

LISTING_PAGE_SQL = DIMENSIONS_CTE + r"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY envelope_id DESC, item_no DESC, status_no DESC) AS position,
    envelope_id, item_no, status_no, flight_number, airline, departure_time
  FROM listing) WHERE position BETWEEN 1 AND 100
"""

FLIGHT_SEARCH_SQL = DIMENSIONS_CTE + r"""
SELECT envelope_id, item_no, status_no, flight_number, airline FROM listing
WHERE (coalesce(contains(lower(flight_number), 'express'), false) OR coalesce(contains(lower(airline), 'express'), false)
       OR coalesce(contains(lower(departure_iata), 'express'), false) OR coalesce(contains(lower(arrival_iata), 'express'), false))
  AND (coalesce(contains(lower(flight_number), '1'), false) OR coalesce(contains(lower(airline), '1'), false)
       OR coalesce(contains(lower(departure_iata), '1'), false) OR coalesce(contains(lower(arrival_iata), '1'), false))
"""

AIRLINE_SEARCH_SQL = DIMENSIONS_CTE + r"""
SELECT iata_code, name FROM airlines
WHERE coalesce(contains(lower(iata_code), 'air'), false) OR coalesce(contains(lower(icao_code), 'air'), false)
   OR coalesce(contains(lower(name), 'air'), false)
"""

AIRPORT_SEARCH_SQL = DIMENSIONS_CTE + r"""
SELECT iata_code, name FROM airports
WHERE coalesce(contains(lower(iata_code), 'regional'), false) OR coalesce(contains(lower(icao_code), 'regional'), false)
   OR coalesce(contains(lower(name), 'regional'), false)
"""

STATUS_SEARCH_SQL = DIMENSIONS_CTE + r"""
SELECT envelope_id, item_no, status_no, flight_number, state FROM status_list
WHERE (coalesce(contains(lower(flight_number), 'ingate'), false) OR coalesce(contains(lower(state), 'ingate'), false))
  AND (coalesce(contains(lower(flight_number), '1'), false) OR coalesce(contains(lower(state), '1'), false))
"""

AIRLINE_FILTER_SQL = DIMENSIONS_CTE + "SELECT iata_code, name FROM airlines WHERE name IS NULL"
AIRPORT_FILTER_SQL = DIMENSIONS_CTE + "SELECT iata_code, name FROM airports WHERE name IS NULL"

FLIGHT_FILTER_SQL = DIMENSIONS_CTE + r"""
SELECT envelope_id, item_no, status_no, flight_number, airline FROM listing
WHERE airline IS NULL AND flight_type = 'Scheduled'
"""

STATUS_FILTER_SQL = DIMENSIONS_CTE + r"""
SELECT envelope_id, item_no, status_no, state, airline_name FROM status_list WHERE state = 'Landed'
"""

OVERRIDE_DELAYS_SQL = DIMENSIONS_CTE + r"""
, o AS (
  SELECT sequence_number AS seq, departure_delay AS o_dep, arrival_delay AS o_arr FROM (
    SELECT *, row_number() OVER (PARTITION BY sequence_number ORDER BY edited_at DESC, override_id DESC) AS rn
    FROM delay_overrides) WHERE rn = 1
)
SELECT envelope_id, item_no, status_no,
  CASE WHEN o.seq IS NOT NULL THEN o_dep ELSE departure_delay END AS departure_delay,
  CASE WHEN o.seq IS NOT NULL THEN o_arr ELSE arrival_delay END AS arrival_delay,
  departure_is_delayed, arrival_is_delayed, o.seq IS NOT NULL AS overridden
FROM flights f LEFT JOIN o ON o.seq = f.sequence_number
"""

# Updates are replayed one by one in (submitted_at, update_id) order: the last
# state wins and each gate time keeps its last non-null value.
APPLY_STATUS_UPDATES_SQL = DIMENSIONS_CTE + r"""
, target AS (
  SELECT sequence_number, envelope_id, item_no, status_no FROM (
    SELECT *, row_number() OVER (PARTITION BY sequence_number
      ORDER BY updated_at DESC NULLS LAST, received_at DESC, envelope_id DESC, item_no DESC, status_no DESC) AS rn
    FROM flights) WHERE rn = 1
),
u AS (
  SELECT sequence_number, count(*) AS n,
    arg_max(state, (submitted_at, update_id)) AS st,
    max(submitted_at) AS sub,
    arg_max(departure_estimated_out_gate, (submitted_at, update_id)) FILTER (WHERE departure_estimated_out_gate IS NOT NULL) AS g1,
    arg_max(departure_actual_out_gate, (submitted_at, update_id)) FILTER (WHERE departure_actual_out_gate IS NOT NULL) AS g2,
    arg_max(arrival_estimated_in_gate, (submitted_at, update_id)) FILTER (WHERE arrival_estimated_in_gate IS NOT NULL) AS g3,
    arg_max(arrival_actual_in_gate, (submitted_at, update_id)) FILTER (WHERE arrival_actual_in_gate IS NOT NULL) AS g4
  FROM status_updates WHERE state IS NOT NULL GROUP BY sequence_number
),
hit AS (SELECT t.envelope_id, t.item_no, t.status_no, u.* FROM target t JOIN u USING (sequence_number))
SELECT s.envelope_id, s.item_no, s.status_no,
  CASE WHEN h.n IS NOT NULL THEN h.st ELSE s.state END AS state,
  CASE WHEN h.n IS NOT NULL THEN CAST(h.sub AS TIMESTAMP) ELSE s.updated_at END AS updated_at,
  coalesce(CAST(h.g1 AS TIMESTAMP), s.dep_est) AS departure_estimated_out_gate,
  coalesce(CAST(h.g2 AS TIMESTAMP), s.dep_act) AS departure_actual_out_gate,
  coalesce(CAST(h.g3 AS TIMESTAMP), s.arr_est) AS arrival_estimated_in_gate,
  coalesce(CAST(h.g4 AS TIMESTAMP), s.arr_act) AS arrival_actual_in_gate,
  CAST(coalesce(h.n, 0) AS INTEGER) AS updates_applied
FROM (SELECT * FROM sched WHERE accepted AND updated_at IS NOT NULL) s
LEFT JOIN hit h ON h.envelope_id = s.envelope_id AND h.item_no = s.item_no AND h.status_no = s.status_no
"""

DELETED_CTE = r"""
, deleted AS (
  SELECT entity, iata_code FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, iata_code ORDER BY edited_at DESC, edit_id DESC) AS rn
    FROM reference_edits) WHERE rn = 1 AND action = 'delete'
),
kept_flights AS (
  SELECT * FROM flights f
  WHERE NOT EXISTS (SELECT 1 FROM deleted d WHERE d.entity = 'airline' AND d.iata_code IS NOT DISTINCT FROM f.carrier_iata)
    AND NOT EXISTS (SELECT 1 FROM deleted d WHERE d.entity = 'airport' AND d.iata_code IS NOT DISTINCT FROM f.departure_iata)
    AND NOT EXISTS (SELECT 1 FROM deleted d WHERE d.entity = 'airport' AND d.iata_code IS NOT DISTINCT FROM f.arrival_iata)
)
"""

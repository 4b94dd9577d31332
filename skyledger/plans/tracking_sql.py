"""Reference SQL (DuckDB dialect) for the tracking and operations desk queries.

Written independently of the Spark code, by comparing rows with each other
where Spark sorts or slices them; the test suite compares each query with its constant.
"""

from skyledger.plans.positions_sql import STORED_SQL
from skyledger.plans.reference_sql import DIMENSIONS_CTE
from skyledger.plans.schedule_sql import SNAPSHOTS_CTE

CURRENT_CTE = r"""
, current_rows AS (
  SELECT *, carrier_iata || flight_number AS flight FROM (
    SELECT *, row_number() OVER (PARTITION BY sequence_number
      ORDER BY updated_at DESC NULLS LAST, received_at DESC, envelope_id DESC, item_no DESC, status_no DESC) AS rn
    FROM flights WHERE sequence_number IS NOT NULL) WHERE rn = 1
)
"""


def _with_positions(ctes: str) -> str:
    """The schedule's common tables followed by those of the stored positions."""
    return ctes + ", " + STORED_SQL.strip().removeprefix("WITH ")


DISTANCE_KM_SQL = (
    "2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians({a}.latitude - {b}.latitude) / 2), 2) + cos(radians({a}.latitude))"
    " * cos(radians({b}.latitude)) * pow(sin(radians({a}.longitude - {b}.longitude) / 2), 2))))")

AIRCRAFT_TRACKS_SQL = STORED_SQL + r"""
, p AS (
  SELECT aircraft_id, last_update, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
    row_number() OVER (PARTITION BY aircraft_id ORDER BY last_update, latitude, longitude) AS n
  FROM stored WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
s AS (
  SELECT a.aircraft_id, a.n, a.last_update, b.n IS NULL OR epoch(a.last_update) - epoch(b.last_update) > 1800 AS starts,
    """ + DISTANCE_KM_SQL.format(a="a", b="b") + r""" AS km
  FROM p a LEFT JOIN p b ON b.aircraft_id = a.aircraft_id AND b.n = a.n - 1
),
t AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY aircraft_id ORDER BY n) AS track FROM s)
SELECT aircraft_id, min(last_update) AS started_at, max(last_update) AS ended_at, count(*) AS positions,
  sum(CASE WHEN starts THEN 0 ELSE km END) AS distance_km
FROM t GROUP BY aircraft_id, track
"""

FLIGHT_TRACK_COVERAGE_SQL = _with_positions(SNAPSHOTS_CTE + CURRENT_CTE) + r"""
, spans AS (
  SELECT sequence_number, flight, coalesce(actual_departure_time, estimated_departure_time) AS departed_at,
    coalesce(actual_arrival_time, estimated_arrival_time) AS arrived_at
  FROM current_rows
)
SELECT c.sequence_number, c.flight, c.departed_at, c.arrived_at, count(p.aircraft_id) AS positions,
  count(DISTINCT p.aircraft_id) AS aircraft, min(p.last_update) AS first_seen, max(p.last_update) AS last_seen
FROM spans c LEFT JOIN stored p ON p.flight = c.flight AND p.last_update BETWEEN c.departed_at AND c.arrived_at
GROUP BY ALL
"""

POSITION_AT_STATUS_SQL = _with_positions(SNAPSHOTS_CTE) + r"""
SELECT envelope_id, item_no, status_no, state, updated_at, last_update AS position_at, aircraft_id, latitude, longitude, altitude, onground
FROM (
  SELECT f.envelope_id, f.item_no, f.status_no, f.state, f.updated_at, p.last_update, p.aircraft_id, p.latitude, p.longitude,
    p.altitude, p.onground, row_number() OVER (PARTITION BY f.envelope_id, f.item_no, f.status_no
      ORDER BY p.last_update DESC, p.aircraft_id, p.latitude, p.longitude, p.altitude, p.onground) AS rn
  FROM flights f LEFT JOIN stored p ON p.flight = f.carrier_iata || f.flight_number
    AND p.last_update <= f.updated_at AND f.updated_at - p.last_update <= INTERVAL 12 HOUR
  WHERE f.updated_at IS NOT NULL)
WHERE rn = 1
"""

FLIGHT_BOARD_SQL = DIMENSIONS_CTE + r"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sequence_number
    ORDER BY updated_at DESC NULLS LAST, received_at DESC, envelope_id DESC, item_no DESC, status_no DESC) AS rn
  FROM listing WHERE sequence_number IS NOT NULL
),
u AS (
  SELECT sequence_number, arg_max(state, (submitted_at, update_id)) AS st, max(submitted_at) AS sub,
    arg_max(departure_estimated_out_gate, (submitted_at, update_id)) FILTER (WHERE departure_estimated_out_gate IS NOT NULL) AS g1,
    arg_max(departure_actual_out_gate, (submitted_at, update_id)) FILTER (WHERE departure_actual_out_gate IS NOT NULL) AS g2,
    arg_max(arrival_estimated_in_gate, (submitted_at, update_id)) FILTER (WHERE arrival_estimated_in_gate IS NOT NULL) AS g3,
    arg_max(arrival_actual_in_gate, (submitted_at, update_id)) FILTER (WHERE arrival_actual_in_gate IS NOT NULL) AS g4
  FROM status_updates WHERE state IS NOT NULL GROUP BY sequence_number
),
o AS (
  SELECT sequence_number, departure_delay AS o_dep, arrival_delay AS o_arr, true AS corrected FROM (
    SELECT *, row_number() OVER (PARTITION BY sequence_number ORDER BY edited_at DESC, override_id DESC) AS n
    FROM delay_overrides) WHERE n = 1
)
SELECT r.sequence_number, flight_number, airline, departure_airport, arrival_airport,
  estimated_departure_time AS scheduled_departure, estimated_arrival_time AS scheduled_arrival,
  CASE WHEN r.updated_at IS NULL THEN NULL WHEN u.sub IS NULL THEN r.state ELSE u.st END AS state,
  CASE WHEN r.updated_at IS NOT NULL THEN coalesce(CAST(u.sub AS TIMESTAMP), r.updated_at) END AS updated_at,
  CASE WHEN r.updated_at IS NOT NULL THEN coalesce(CAST(g1 AS TIMESTAMP), dep_est) END AS departure_estimated_out_gate,
  CASE WHEN r.updated_at IS NOT NULL THEN coalesce(CAST(g2 AS TIMESTAMP), actual_departure_time) END AS departure_actual_out_gate,
  CASE WHEN r.updated_at IS NOT NULL THEN coalesce(CAST(g3 AS TIMESTAMP), arr_est) END AS arrival_estimated_in_gate,
  CASE WHEN r.updated_at IS NOT NULL THEN coalesce(CAST(g4 AS TIMESTAMP), actual_arrival_time) END AS arrival_actual_in_gate,
  CASE WHEN corrected THEN o_dep ELSE departure_delay END AS departure_delay,
  CASE WHEN corrected THEN o_arr ELSE arrival_delay END AS arrival_delay, departure_is_delayed, arrival_is_delayed
FROM ranked r JOIN (SELECT envelope_id, item_no, status_no, any_value(dep_est) AS dep_est, any_value(arr_est) AS arr_est
                    FROM sched GROUP BY ALL) g USING (envelope_id, item_no, status_no)
LEFT JOIN u ON u.sequence_number = r.sequence_number
LEFT JOIN o ON o.sequence_number = r.sequence_number
WHERE rn = 1
"""

REFERENCE_HISTORY_SQL = SNAPSHOTS_CTE + r"""
, e AS (
  SELECT entity, iata_code, CAST(edited_at AS TIMESTAMP) AS edited, action, icao_code, faa_code, name,
    CASE WHEN action = 'upsert' THEN [coalesce('=' || icao_code, ''), coalesce('=' || faa_code, ''), coalesce('=' || name, '')]
         ELSE [] END AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY entity, iata_code, edited_at ORDER BY edit_id DESC) AS rn FROM reference_edits
        WHERE entity IN ('airline', 'airport') AND action IN ('upsert', 'delete')) WHERE rn = 1
),
changes AS (
  SELECT * FROM (SELECT *, lag(v, 1, []) OVER (PARTITION BY entity, iata_code ORDER BY edited) AS earlier FROM e) WHERE v <> earlier
),
periods AS (
  SELECT entity, iata_code, edited AS valid_from, lead(edited) OVER (PARTITION BY entity, iata_code ORDER BY edited) AS valid_to,
    icao_code, faa_code, name, action
  FROM changes
)
SELECT entity, iata_code, valid_from, valid_to, icao_code, faa_code, name, (
  SELECT count(*) FROM flights f
  WHERE f.estimated_departure_time >= p.valid_from AND (p.valid_to IS NULL OR f.estimated_departure_time < p.valid_to)
    AND CASE WHEN p.entity = 'airline' THEN f.carrier_iata = p.iata_code
             ELSE coalesce(f.departure_iata = p.iata_code, false) OR coalesce(f.arrival_iata = p.iata_code, false) END) AS flights
FROM periods p WHERE action = 'upsert'
"""

CLOSE_APPROACHES_SQL = STORED_SQL + r"""
, p AS (
  SELECT aircraft_id, last_update, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, altitude,
    CAST(floor(epoch(last_update) / 60) AS BIGINT) AS minute
  FROM stored WHERE NOT onground AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
n AS (SELECT *, minute + d AS near_minute FROM p, (SELECT unnest([-1, 0, 1]) AS d)),
m AS (
  SELECT a.aircraft_id, b.aircraft_id AS other_id, a.last_update AS a_at, b.last_update AS b_at,
    abs(a.altitude::BIGINT - b.altitude::BIGINT) AS gap, """ + DISTANCE_KM_SQL.format(a="a", b="b") + r""" AS km
  FROM p a JOIN n b ON a.minute = b.near_minute AND a.aircraft_id < b.aircraft_id
  WHERE abs(epoch(a.last_update) - epoch(b.last_update)) <= 60
)
SELECT aircraft_id, other_id, count(*) AS meetings, min(least(a_at, b_at)) AS first_at, max(greatest(a_at, b_at)) AS last_at,
  min(km) AS closest_km, min(gap) AS altitude_gap
FROM m WHERE km <= 5 GROUP BY aircraft_id, other_id
"""

MISSED_CONNECTIONS_SQL = SNAPSHOTS_CTE + CURRENT_CTE + r"""
SELECT a.sequence_number, a.carrier_iata, a.arrival_iata, a.estimated_arrival_time AS scheduled_arrival,
  count(b.sequence_number) AS connections,
  count(b.sequence_number) FILTER (WHERE a.state IS NOT DISTINCT FROM 'Cancelled' OR b.state IS NOT DISTINCT FROM 'Cancelled'
    OR epoch_us(coalesce(b.actual_departure_time, b.estimated_departure_time))
      - epoch_us(coalesce(a.actual_arrival_time, a.estimated_arrival_time)) < 2700000000) AS missed
FROM current_rows a LEFT JOIN current_rows b
  ON b.carrier_iata = a.carrier_iata AND b.departure_iata = a.arrival_iata AND b.arrival_iata <> a.departure_iata
  AND b.sequence_number <> a.sequence_number
  AND epoch_us(b.estimated_departure_time) - epoch_us(a.estimated_arrival_time) BETWEEN 2700000000 AND 14400000000
GROUP BY ALL
"""

LATE_DELAY_WINDOWS_SQL = SNAPSHOTS_CTE + r"""
, w AS (SELECT *, to_timestamp(floor(epoch(updated_at) / 3600) * 3600) AT TIME ZONE 'UTC' AS hour_start FROM flights
  WHERE sequence_number IS NOT NULL AND updated_at IS NOT NULL)
SELECT departure_iata, hour_start, count(DISTINCT sequence_number) AS flights,
  count(DISTINCT sequence_number) FILTER (WHERE departure_is_delayed) AS delayed
FROM w WHERE epoch_us(received_at) <= epoch_us(hour_start) + 90000000000
GROUP BY departure_iata, hour_start
"""

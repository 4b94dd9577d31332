"""Reference SQL (DuckDB dialect) for the schedule-feed queries.

Each constant states, over a view ``schedule_feed`` of the raw feed, what the
query of the same name in ``skyledger.plans.schedule`` returns.  They are
written independently of the Spark code and serve as its test oracle.
"""

# Snapshots of the feed: every status detail of every delivered item, with
# the parsed times.  Lists are 1-based in DuckDB, as the positions are.
SNAPSHOTS_CTE = r"""
WITH items AS (
  SELECT envelope_id, received_at, item_no, data[item_no] AS i
  FROM (SELECT envelope_id, received_at, data,
               unnest(generate_series(1, len(data)))::INTEGER AS item_no
        FROM schedule_feed)
),
snaps AS (
  SELECT envelope_id, received_at, item_no, status_no, i, i.statusDetails[status_no] AS s
  FROM (SELECT *, unnest(generate_series(1, len(i.statusDetails)))::INTEGER AS status_no FROM items)
),
timed AS (
  SELECT envelope_id, received_at, item_no, status_no,
    i.carrier.iata AS carrier_iata, i.flightNumber AS flight_number_raw,
    i.sequenceNumber AS sequence_number, i.flightType AS flight_type,
    i.departure.airport.iata AS departure_iata, i.arrival.airport.iata AS arrival_iata,
    CASE WHEN regexp_full_match(i.departure.date.utc, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
          AND regexp_full_match(i.departure."time".utc, '[0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(i.departure.date.utc || 'T' || i.departure."time".utc, '%Y-%m-%dT%H:%M') END
      AS scheduled_departure,
    CASE WHEN regexp_full_match(i.arrival.date.utc, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
          AND regexp_full_match(i.arrival."time".utc, '[0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(i.arrival.date.utc || 'T' || i.arrival."time".utc, '%Y-%m-%dT%H:%M') END
      AS scheduled_arrival,
    CASE WHEN regexp_full_match(s.departure.estimatedTime.outGate.utc,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:?[0-9]{2})')
         THEN try_strptime(replace(s.departure.estimatedTime.outGate.utc, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')::TIMESTAMP END
      AS dep_est,
    CASE WHEN regexp_full_match(s.departure.actualTime.outGate.utc,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:?[0-9]{2})')
         THEN try_strptime(replace(s.departure.actualTime.outGate.utc, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')::TIMESTAMP END
      AS dep_act,
    CASE WHEN regexp_full_match(s.arrival.estimatedTime.inGate.utc,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:?[0-9]{2})')
         THEN try_strptime(replace(s.arrival.estimatedTime.inGate.utc, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')::TIMESTAMP END
      AS arr_est,
    CASE WHEN regexp_full_match(s.arrival.actualTime.inGate.utc,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:?[0-9]{2})')
         THEN try_strptime(replace(s.arrival.actualTime.inGate.utc, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')::TIMESTAMP END
      AS arr_act,
    CASE WHEN regexp_full_match(s.updatedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}')
         THEN try_strptime(s.updatedAt, '%Y-%m-%dT%H:%M:%S.%f') END AS updated_at,
    s.state AS state,
    coalesce(s.departure.actualTime.outGateTimeliness = 'Delayed', false) AS dep_label,
    coalesce(s.arrival.actualTime.inGateTimeliness = 'Delayed', false) AS arr_label
  FROM snaps
),
sched AS (
  SELECT *,
    (epoch_us(dep_act) - epoch_us(dep_est)) / 60000000.0 AS dep_minutes,
    (epoch_us(arr_act) - epoch_us(arr_est)) / 60000000.0 AS arr_minutes,
    scheduled_departure IS NOT NULL AND scheduled_arrival IS NOT NULL AS accepted
  FROM timed WHERE flight_type = 'Scheduled'
),
flights AS (
  SELECT envelope_id, item_no, status_no, CAST(flight_number_raw AS VARCHAR) AS flight_number,
    carrier_iata, departure_iata, arrival_iata,
    scheduled_departure AS estimated_departure_time, dep_act AS actual_departure_time,
    scheduled_arrival AS estimated_arrival_time, arr_act AS actual_arrival_time,
    CAST(trunc(dep_minutes) AS INTEGER) AS departure_delay,
    CAST(trunc(arr_minutes) AS INTEGER) AS arrival_delay,
    dep_label AS departure_is_delayed, arr_label AS arrival_is_delayed, flight_type,
    sequence_number, received_at, updated_at, state, dep_minutes, arr_minutes
  FROM sched WHERE accepted
)
"""

UNNEST_FLIGHTS_SQL = r"""
SELECT envelope_id, item_no, data[item_no].carrier.iata AS carrier_iata,
  data[item_no].flightNumber AS flight_number, data[item_no].sequenceNumber AS sequence_number,
  data[item_no].flightType AS flight_type,
  CAST(coalesce(len(data[item_no].statusDetails), 0) AS INTEGER) AS status_count
FROM (SELECT envelope_id, data, unnest(generate_series(1, len(data)))::INTEGER AS item_no FROM schedule_feed)
"""

UNNEST_STATUSES_SQL = SNAPSHOTS_CTE + r"""
SELECT envelope_id, item_no, status_no, i.sequenceNumber AS sequence_number,
  s.state AS state, s.updatedAt AS updated_at_text
FROM snaps
"""

SCHEDULED_ONLY_SQL = SNAPSHOTS_CTE + r"""
SELECT envelope_id, item_no, status_no, flight_type FROM sched
"""

DELAY_MINUTES_SQL = SNAPSHOTS_CTE + r"""
SELECT envelope_id, item_no, status_no, dep_minutes AS departure_delay_minutes,
  arr_minutes AS arrival_delay_minutes
FROM sched
"""

DELAYED_BY_ESTIMATE_SQL = SNAPSHOTS_CTE + r"""
SELECT envelope_id, item_no, status_no, coalesce(dep_minutes > 0, false) AS departure_is_delayed,
  coalesce(arr_minutes > 0, false) AS arrival_is_delayed
FROM sched
"""

EARLY_FLAGS_SQL = SNAPSHOTS_CTE + r"""
SELECT envelope_id, item_no, status_no, coalesce(dep_minutes < 0, false) AS departure_is_early,
  coalesce(arr_minutes < 0, false) AS arrival_is_early
FROM sched
"""

DELAYED_BY_LABEL_SQL = SNAPSHOTS_CTE + r"""
SELECT envelope_id, item_no, status_no, dep_label AS departure_is_delayed, arr_label AS arrival_is_delayed
FROM sched
"""

DROP_BAD_SCHEDULE_SQL = SNAPSHOTS_CTE + r"""
SELECT envelope_id, item_no, status_no, scheduled_departure, scheduled_arrival, accepted FROM sched
"""

SCHEDULED_TIMESTAMPS_SQL = SNAPSHOTS_CTE + r"""
SELECT envelope_id, item_no,
  CASE WHEN regexp_full_match(i.departure.date.utc, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND regexp_full_match(i.departure."time".utc, '[0-9]{1,2}:[0-9]{1,2}')
       THEN try_strptime(i.departure.date.utc || 'T' || i.departure."time".utc, '%Y-%m-%dT%H:%M') END
    AS scheduled_departure,
  CASE WHEN regexp_full_match(i.arrival.date.utc, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND regexp_full_match(i.arrival."time".utc, '[0-9]{1,2}:[0-9]{1,2}')
       THEN try_strptime(i.arrival.date.utc || 'T' || i.arrival."time".utc, '%Y-%m-%dT%H:%M') END
    AS scheduled_arrival
FROM items
"""

GATE_TIMESTAMPS_SQL = SNAPSHOTS_CTE + r"""
SELECT envelope_id, item_no, status_no, dep_est AS departure_estimated_out_gate,
  dep_act AS departure_actual_out_gate, arr_est AS arrival_estimated_in_gate,
  arr_act AS arrival_actual_in_gate
FROM timed
"""

STATUS_TIMESTAMPS_SQL = SNAPSHOTS_CTE + r"""
SELECT envelope_id, item_no, status_no, updated_at FROM timed
"""

FLIGHT_FACTS_SQL = SNAPSHOTS_CTE + r"""
SELECT envelope_id, item_no, status_no, flight_number, carrier_iata, departure_iata, arrival_iata,
  estimated_departure_time, actual_departure_time, estimated_arrival_time, actual_arrival_time,
  departure_delay, arrival_delay, departure_is_delayed, arrival_is_delayed, flight_type
FROM flights
"""

STATUS_FACTS_SQL = SNAPSHOTS_CTE + r"""
SELECT envelope_id, item_no, status_no, state, updated_at,
  dep_est AS departure_estimated_out_gate, dep_act AS departure_actual_out_gate,
  arr_est AS arrival_estimated_in_gate, arr_act AS arrival_actual_in_gate,
  NULL::VARCHAR AS departure_gate, NULL::VARCHAR AS arrival_gate,
  NULL::VARCHAR AS aircraft_registration_number, NULL::VARCHAR AS actual_aircraft_type_iata
FROM sched WHERE accepted AND updated_at IS NOT NULL
"""

DELAYED_BY_SCHEDULE_SQL = SNAPSHOTS_CTE + r"""
, d AS (
  SELECT envelope_id, item_no, status_no,
    coalesce(greatest(0, CAST(trunc((epoch_us(actual_departure_time) - epoch_us(estimated_departure_time)) / 60000000.0) AS INTEGER)), 0) AS departure_delay,
    coalesce(greatest(0, CAST(trunc((epoch_us(actual_arrival_time) - epoch_us(estimated_arrival_time)) / 60000000.0) AS INTEGER)), 0) AS arrival_delay
  FROM flights
)
SELECT envelope_id, item_no, status_no, departure_delay, arrival_delay,
  departure_delay > 0 AS departure_is_delayed, arrival_delay > 0 AS arrival_is_delayed
FROM d
"""

DELAYED_FLIGHT_TOTALS_SQL = SNAPSHOTS_CTE + r"""
SELECT count(*) FILTER (WHERE departure_is_delayed) AS total_delayed_departures,
       count(*) FILTER (WHERE arrival_is_delayed) AS total_delayed_arrivals
FROM flights
"""

DELAY_TOTALS_BY_BASIS_SQL = SNAPSHOTS_CTE + r"""
, f AS (
  SELECT *,
    (epoch_us(actual_departure_time) - epoch_us(estimated_departure_time)) >= 60000000 AS dep_sched,
    (epoch_us(actual_arrival_time) - epoch_us(estimated_arrival_time)) >= 60000000 AS arr_sched
  FROM flights
)
SELECT 'label' AS basis, count(*) AS flights,
  count(*) FILTER (WHERE departure_is_delayed) AS delayed_departures,
  count(*) FILTER (WHERE arrival_is_delayed) AS delayed_arrivals FROM f
UNION ALL
SELECT 'estimate', count(*), count(*) FILTER (WHERE dep_minutes > 0),
  count(*) FILTER (WHERE arr_minutes > 0) FROM f
UNION ALL
SELECT 'schedule', count(*), count(*) FILTER (WHERE dep_sched), count(*) FILTER (WHERE arr_sched) FROM f
"""

DELAY_TOTALS_BY_AIRLINE_SQL = SNAPSHOTS_CTE + r"""
SELECT carrier_iata, count(*) AS flights,
  count(*) FILTER (WHERE departure_is_delayed) AS delayed_departures,
  count(*) FILTER (WHERE arrival_is_delayed) AS delayed_arrivals
FROM flights GROUP BY carrier_iata
"""

DELAY_TOTALS_BY_AIRPORT_SQL = SNAPSHOTS_CTE + r"""
SELECT departure_iata AS airport_iata, 'departure' AS role, count(*) AS flights,
  count(*) FILTER (WHERE departure_is_delayed) AS delayed
FROM flights GROUP BY departure_iata
UNION ALL
SELECT arrival_iata, 'arrival', count(*), count(*) FILTER (WHERE arrival_is_delayed)
FROM flights GROUP BY arrival_iata
"""

DAILY_DELAY_COUNTS_SQL = SNAPSHOTS_CTE + r"""
SELECT CAST(estimated_departure_time AS DATE) AS departure_date, count(*) AS flights,
  count(*) FILTER (WHERE departure_is_delayed) AS delayed_departures,
  count(*) FILTER (WHERE arrival_is_delayed) AS delayed_arrivals
FROM flights GROUP BY 1
"""

LATEST_STATUS_PER_FLIGHT_SQL = SNAPSHOTS_CTE + r"""
, ranked AS (
  SELECT *, count(*) OVER (PARTITION BY sequence_number) AS snapshots,
    row_number() OVER (PARTITION BY sequence_number
      ORDER BY updated_at DESC NULLS LAST, received_at DESC, envelope_id DESC, item_no DESC, status_no DESC) AS rn
  FROM flights
)
SELECT sequence_number, snapshots, envelope_id, item_no, status_no, state, updated_at,
  departure_delay, arrival_delay, departure_is_delayed, arrival_is_delayed
FROM ranked WHERE rn = 1
"""

DELAY_TOTALS_BY_ROUTE_SQL = SNAPSHOTS_CTE + r"""
SELECT departure_iata, arrival_iata, count(*) AS flights,
  count(*) FILTER (WHERE departure_is_delayed) AS delayed_departures,
  count(*) FILTER (WHERE arrival_is_delayed) AS delayed_arrivals,
  avg(dep_minutes) AS avg_departure_delay_minutes
FROM flights GROUP BY departure_iata, arrival_iata
"""

ON_TIME_PERFORMANCE_SQL = SNAPSHOTS_CTE + r"""
SELECT carrier_iata, count(*) AS rated_arrivals,
  count(*) FILTER (WHERE epoch_us(actual_arrival_time) - epoch_us(estimated_arrival_time) <= 15 * 60000000) AS on_time_arrivals,
  (count(*) FILTER (WHERE epoch_us(actual_arrival_time) - epoch_us(estimated_arrival_time) <= 15 * 60000000))::DOUBLE
    / count(*) AS on_time_rate
FROM flights WHERE actual_arrival_time IS NOT NULL GROUP BY carrier_iata
"""

DAILY_DELAY_COUNTS_BY_AIRLINE_SQL = SNAPSHOTS_CTE + r"""
SELECT carrier_iata, CAST(estimated_departure_time AS DATE) AS departure_date, count(*) AS flights,
  count(*) FILTER (WHERE departure_is_delayed) AS delayed_departures,
  count(*) FILTER (WHERE arrival_is_delayed) AS delayed_arrivals
FROM flights GROUP BY 1, 2
"""

STATUS_TRANSITION_COUNTS_SQL = SNAPSHOTS_CTE + r"""
, seq AS (
  SELECT state AS from_state,
    lead(state) OVER w AS to_state, lead(status_no) OVER w AS next_status_no
  FROM flights WHERE sequence_number IS NOT NULL
  WINDOW w AS (PARTITION BY sequence_number ORDER BY updated_at NULLS FIRST, received_at, envelope_id, item_no, status_no)
)
SELECT from_state, to_state, count(*) AS transitions FROM seq WHERE next_status_no IS NOT NULL GROUP BY ALL
"""

FLIGHT_INSTANCE_TIMELINE_SQL = SNAPSHOTS_CTE + r"""
, known AS (
  SELECT sequence_number, dep_act, arr_act, envelope_id, item_no,
    row_number() OVER (PARTITION BY sequence_number, dep_act IS NULL ORDER BY received_at, envelope_id, item_no, status_no) AS dep_no,
    row_number() OVER (PARTITION BY sequence_number, arr_act IS NULL ORDER BY received_at, envelope_id, item_no, status_no) AS arr_no
  FROM sched WHERE sequence_number IS NOT NULL
)
SELECT sequence_number,
  max(dep_act) FILTER (dep_no = 1) AS actual_out_gate,
  max(envelope_id) FILTER (dep_no = 1 AND dep_act IS NOT NULL) AS out_gate_envelope_id,
  max(item_no) FILTER (dep_no = 1 AND dep_act IS NOT NULL) AS out_gate_item_no,
  max(arr_act) FILTER (arr_no = 1) AS actual_in_gate,
  max(envelope_id) FILTER (arr_no = 1 AND arr_act IS NOT NULL) AS in_gate_envelope_id,
  max(item_no) FILTER (arr_no = 1 AND arr_act IS NOT NULL) AS in_gate_item_no
FROM known GROUP BY sequence_number
"""

FEED_LATENCY_SQL = SNAPSHOTS_CTE + r"""
, newest AS (SELECT envelope_id, max(updated_at) AS latest_update FROM timed GROUP BY envelope_id),
late AS (
  SELECT envelope_id, received_at, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date, latest_update,
    (epoch_us(received_at) - epoch_us(latest_update)) / 1000000.0 AS latency_seconds
  FROM schedule_feed LEFT JOIN newest USING (envelope_id)
),
days AS (
  SELECT received_date, quantile_disc(latency_seconds, 0.5) AS day_p50, quantile_disc(latency_seconds, 0.9) AS day_p90
  FROM late WHERE latency_seconds IS NOT NULL GROUP BY received_date
)
SELECT late.*, day_p50, day_p90 FROM late LEFT JOIN days USING (received_date)
"""

UPDATE_REFERENCE_TABLES_SQL = SNAPSHOTS_CTE + r"""
, stored AS (
  SELECT 'airline' AS entity, carrier_iata AS iata_code FROM sched
  UNION SELECT 'airport', departure_iata FROM sched
  UNION SELECT 'airport', arrival_iata FROM sched
),
last AS (
  SELECT * FROM reference_edits WHERE entity IN ('airline', 'airport') AND action IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY entity, iata_code ORDER BY edited_at DESC, edit_id DESC) = 1
),
gone AS (SELECT entity, iata_code FROM last WHERE action = 'delete'),
members AS (
  SELECT s.entity, s.iata_code FROM stored s
  UNION SELECT entity, iata_code FROM last WHERE action = 'upsert'
),
left_over AS (
  SELECT * FROM flights f WHERE NOT EXISTS (
    SELECT 1 FROM gone g WHERE (g.entity = 'airline' AND g.iata_code IS NOT DISTINCT FROM f.carrier_iata)
      OR (g.entity = 'airport' AND (g.iata_code IS NOT DISTINCT FROM f.departure_iata
                                    OR g.iata_code IS NOT DISTINCT FROM f.arrival_iata)))
),
uses AS (
  SELECT 'airline' AS entity, carrier_iata AS code FROM left_over
  UNION ALL SELECT 'airport', departure_iata FROM left_over
  UNION ALL SELECT 'airport', arrival_iata FROM left_over WHERE arrival_iata IS DISTINCT FROM departure_iata
),
counts AS (SELECT entity, code, count(*) AS flights FROM uses GROUP BY ALL)
SELECT m.entity, m.iata_code, l.icao_code, l.faa_code, l.name, coalesce(c.flights, 0) AS flights
FROM members m
LEFT JOIN last l ON l.entity = m.entity AND l.iata_code IS NOT DISTINCT FROM m.iata_code
LEFT JOIN counts c ON c.entity = m.entity AND c.code IS NOT DISTINCT FROM m.iata_code
WHERE l.action IS NULL OR l.action = 'upsert'
"""

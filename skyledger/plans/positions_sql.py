"""Reference SQL (DuckDB dialect) for the position-feed queries.

Written independently of the Spark code over views ``position_reports`` and
``position_lines``; the test suite compares each query with its constant.
"""

FEED_FIELDS_SQL = (
    "AircraftId, Latitude, Longitude, Track, Altitude, Speed, Squawk, RadarId, Type, Registration, "
    "LastUpdate, Origin, Destination, Flight, Onground, Vspeed, Callsign, SourceType, ETA"
)

# Rules of the stored table, in stored column order; empty list when a report passes.
CONSTRAINT_ERRORS_SQL = r"""
list_filter([
  CASE WHEN AircraftId IS NULL THEN 'aircraft_id:not_null' END,
  CASE WHEN length(AircraftId) > 10 THEN 'aircraft_id:max_length' END,
  CASE WHEN Latitude IS NULL OR abs(Latitude) >= 999.9999995 THEN 'latitude:not_null' END,
  CASE WHEN abs(Latitude) >= 999.9999995 THEN 'latitude:range' END,
  CASE WHEN Longitude IS NULL OR abs(Longitude) >= 999.9999995 THEN 'longitude:not_null' END,
  CASE WHEN abs(Longitude) >= 999.9999995 THEN 'longitude:range' END,
  CASE WHEN Track IS NULL OR Track NOT BETWEEN -2147483648 AND 2147483647 THEN 'track:not_null' END,
  CASE WHEN Track NOT BETWEEN -2147483648 AND 2147483647 THEN 'track:range' END,
  CASE WHEN Altitude IS NULL OR Altitude NOT BETWEEN -2147483648 AND 2147483647 THEN 'altitude:not_null' END,
  CASE WHEN Altitude NOT BETWEEN -2147483648 AND 2147483647 THEN 'altitude:range' END,
  CASE WHEN Speed IS NULL OR Speed NOT BETWEEN -2147483648 AND 2147483647 THEN 'speed:not_null' END,
  CASE WHEN Speed NOT BETWEEN -2147483648 AND 2147483647 THEN 'speed:range' END,
  CASE WHEN Squawk IS NULL OR Squawk NOT BETWEEN -2147483648 AND 2147483647 THEN 'squawk:not_null' END,
  CASE WHEN Squawk NOT BETWEEN -2147483648 AND 2147483647 THEN 'squawk:range' END,
  CASE WHEN length(RadarId) > 10 THEN 'radar_id:max_length' END,
  CASE WHEN Type IS NULL THEN 'aircraft_type:not_null' END,
  CASE WHEN length(Type) > 20 THEN 'aircraft_type:max_length' END,
  CASE WHEN Registration IS NULL THEN 'registration:not_null' END,
  CASE WHEN length(Registration) > 20 THEN 'registration:max_length' END,
  CASE WHEN LastUpdate IS NULL OR abs(LastUpdate) > 253402300799 THEN 'last_update:not_null' END,
  CASE WHEN abs(LastUpdate) > 253402300799 THEN 'last_update:range' END,
  CASE WHEN Origin IS NULL THEN 'origin:not_null' END,
  CASE WHEN length(Origin) > 3 THEN 'origin:max_length' END,
  CASE WHEN Destination IS NULL THEN 'destination:not_null' END,
  CASE WHEN length(Destination) > 3 THEN 'destination:max_length' END,
  CASE WHEN Flight IS NULL THEN 'flight:not_null' END,
  CASE WHEN length(Flight) > 10 THEN 'flight:max_length' END,
  CASE WHEN Onground IS NULL OR Onground NOT IN (0, 1) THEN 'onground:not_null' END,
  CASE WHEN Onground NOT IN (0, 1) THEN 'onground:boolean' END,
  CASE WHEN Vspeed IS NULL OR Vspeed NOT BETWEEN -2147483648 AND 2147483647 THEN 'vspeed:not_null' END,
  CASE WHEN Vspeed NOT BETWEEN -2147483648 AND 2147483647 THEN 'vspeed:range' END,
  CASE WHEN Callsign IS NULL THEN 'callsign:not_null' END,
  CASE WHEN length(Callsign) > 10 THEN 'callsign:max_length' END,
  CASE WHEN SourceType IS NULL THEN 'source_type:not_null' END,
  CASE WHEN length(SourceType) > 50 THEN 'source_type:max_length' END,
  CASE WHEN ETA IS NULL OR ETA NOT BETWEEN -2147483648 AND 2147483647 THEN 'eta:not_null' END,
  CASE WHEN ETA NOT BETWEEN -2147483648 AND 2147483647 THEN 'eta:range' END
], lambda x: x IS NOT NULL)
"""

NORMALIZED_SQL = r"""
AircraftId AS aircraft_id, CAST(Latitude AS DECIMAL(9,6)) AS latitude,
CAST(Longitude AS DECIMAL(9,6)) AS longitude, CAST(Track AS INTEGER) AS track,
CAST(Altitude AS INTEGER) AS altitude, CAST(Speed AS INTEGER) AS speed, CAST(Squawk AS INTEGER) AS squawk,
RadarId AS radar_id, Type AS aircraft_type, Registration AS registration,
make_timestamp(LastUpdate * 1000000) AS last_update, Origin AS origin, Destination AS destination,
Flight AS flight, CASE Onground WHEN 1 THEN true WHEN 0 THEN false END AS onground,
CAST(Vspeed AS INTEGER) AS vspeed, Callsign AS callsign, SourceType AS source_type, CAST(ETA AS INTEGER) AS eta
"""

STORED_SQL = r"""
WITH stored AS (
  SELECT DISTINCT """ + NORMALIZED_SQL + r"""
  FROM position_reports WHERE len(""" + CONSTRAINT_ERRORS_SQL + r""") = 0
)
"""

NORMALIZE_POSITIONS_SQL = "SELECT " + NORMALIZED_SQL + " FROM position_reports"

POSITION_TIMESTAMPS_SQL = r"""
SELECT DISTINCT LastUpdate AS last_update_epoch, make_timestamp(LastUpdate * 1000000) AS last_update,
  CAST(make_timestamp(LastUpdate * 1000000) AS DATE) AS report_date
FROM position_reports WHERE LastUpdate IS NOT NULL
"""

DISTINCT_POSITIONS_SQL = (
    "SELECT " + FEED_FIELDS_SQL + ", count(*) AS copies FROM position_reports GROUP BY ALL"
)

POSITION_CONSTRAINT_CHECK_SQL = (
    "SELECT AircraftId, LastUpdate, " + CONSTRAINT_ERRORS_SQL + " AS errors, len("
    + CONSTRAINT_ERRORS_SQL + ") = 0 AS ok FROM position_reports"
)

VALIDATE_POSITIONS_SQL = r"""
WITH t AS (
  SELECT *,
    regexp_replace(AircraftId, '^\s+|\s+$', '', 'g') AS t_id, regexp_replace(Type, '^\s+|\s+$', '', 'g') AS t_type,
    regexp_replace(Registration, '^\s+|\s+$', '', 'g') AS t_reg, regexp_replace(Origin, '^\s+|\s+$', '', 'g') AS t_org,
    regexp_replace(Destination, '^\s+|\s+$', '', 'g') AS t_dst, regexp_replace(Flight, '^\s+|\s+$', '', 'g') AS t_flt,
    regexp_replace(Callsign, '^\s+|\s+$', '', 'g') AS t_cs, regexp_replace(SourceType, '^\s+|\s+$', '', 'g') AS t_src
  FROM position_reports
), e AS (
  SELECT AircraftId, LastUpdate, list_filter([
    CASE WHEN AircraftId IS NULL THEN 'AircraftId:required' END,
    CASE WHEN t_id = '' THEN 'AircraftId:blank' END,
    CASE WHEN length(t_id) > 10 THEN 'AircraftId:max_length' END,
    CASE WHEN Latitude IS NULL THEN 'Latitude:required' END,
    CASE WHEN Longitude IS NULL THEN 'Longitude:required' END,
    CASE WHEN Track IS NULL THEN 'Track:required' END,
    CASE WHEN Altitude IS NULL THEN 'Altitude:required' END,
    CASE WHEN Speed IS NULL THEN 'Speed:required' END,
    CASE WHEN Squawk IS NULL THEN 'Squawk:required' END,
    CASE WHEN Type IS NULL THEN 'Type:required' END,
    CASE WHEN t_type = '' THEN 'Type:blank' END,
    CASE WHEN length(t_type) > 20 THEN 'Type:max_length' END,
    CASE WHEN Registration IS NULL THEN 'Registration:required' END,
    CASE WHEN t_reg = '' THEN 'Registration:blank' END,
    CASE WHEN length(t_reg) > 20 THEN 'Registration:max_length' END,
    CASE WHEN LastUpdate IS NULL THEN 'LastUpdate:required' END,
    CASE WHEN Origin IS NULL THEN 'Origin:required' END,
    CASE WHEN t_org = '' THEN 'Origin:blank' END,
    CASE WHEN length(t_org) > 3 THEN 'Origin:max_length' END,
    CASE WHEN Destination IS NULL THEN 'Destination:required' END,
    CASE WHEN t_dst = '' THEN 'Destination:blank' END,
    CASE WHEN length(t_dst) > 3 THEN 'Destination:max_length' END,
    CASE WHEN Flight IS NULL THEN 'Flight:required' END,
    CASE WHEN t_flt = '' THEN 'Flight:blank' END,
    CASE WHEN length(t_flt) > 20 THEN 'Flight:max_length' END,
    CASE WHEN Onground IS NULL THEN 'Onground:required' END,
    CASE WHEN Vspeed IS NULL THEN 'Vspeed:required' END,
    CASE WHEN Callsign IS NULL THEN 'Callsign:required' END,
    CASE WHEN t_cs = '' THEN 'Callsign:blank' END,
    CASE WHEN length(t_cs) > 20 THEN 'Callsign:max_length' END,
    CASE WHEN SourceType IS NULL THEN 'SourceType:required' END,
    CASE WHEN t_src = '' THEN 'SourceType:blank' END,
    CASE WHEN length(t_src) > 100 THEN 'SourceType:max_length' END,
    CASE WHEN ETA IS NULL THEN 'ETA:required' END
  ], lambda x: x IS NOT NULL) AS errors
  FROM t
)
SELECT AircraftId, LastUpdate, errors, len(errors) = 0 AS valid FROM e
"""

POSITION_LOAD_SQL = STORED_SQL + r"""
SELECT *, CAST(last_update AS DATE) AS report_date FROM stored
"""

POSITION_COUNTS_BY_REPORT_DATE_SQL = STORED_SQL + r"""
SELECT CAST(last_update AS DATE) AS report_date, count(*) AS positions, count(DISTINCT aircraft_id) AS aircraft
FROM stored GROUP BY 1
"""

POSITION_LISTING_SQL = STORED_SQL + r"""
SELECT aircraft_id, registration, flight, callsign, latitude, longitude, altitude, speed, last_update FROM stored
"""

POSITION_SEARCH_SQL = STORED_SQL + r"""
SELECT aircraft_id, flight, callsign, registration, last_update FROM stored
WHERE (coalesce(contains(lower(flight), 'xq-ab'), false) OR coalesce(contains(lower(callsign), 'xq-ab'), false)
       OR coalesce(contains(lower(registration), 'xq-ab'), false))
  AND (coalesce(contains(lower(flight), '7'), false) OR coalesce(contains(lower(callsign), '7'), false)
       OR coalesce(contains(lower(registration), '7'), false))
"""

POSITION_FILTER_SQL = STORED_SQL + r"""
SELECT aircraft_id, last_update, origin, destination FROM stored WHERE onground AND destination = ''
"""

POSITION_SLICE_SQL = r"""
WITH ordered AS (
  SELECT *, row_number() OVER (ORDER BY received_at NULLS FIRST, source_file NULLS FIRST,
    AircraftId NULLS FIRST, Latitude NULLS FIRST, Longitude NULLS FIRST, Track NULLS FIRST,
    Altitude NULLS FIRST, Speed NULLS FIRST, Squawk NULLS FIRST, RadarId NULLS FIRST, Type NULLS FIRST,
    Registration NULLS FIRST, LastUpdate NULLS FIRST, Origin NULLS FIRST, Destination NULLS FIRST,
    Flight NULLS FIRST, Onground NULLS FIRST, Vspeed NULLS FIRST, Callsign NULLS FIRST,
    SourceType NULLS FIRST, ETA NULLS FIRST) AS pos
  FROM position_reports
)
SELECT """ + FEED_FIELDS_SQL + r""" FROM ordered WHERE pos <= 2000
EXCEPT
SELECT """ + FEED_FIELDS_SQL + r""" FROM ordered WHERE pos <= 1000
"""

LATEST_POSITION_PER_AIRCRAFT_SQL = r"""
WITH d AS (SELECT DISTINCT """ + FEED_FIELDS_SQL + r""" FROM position_reports WHERE LastUpdate IS NOT NULL),
m AS (SELECT AircraftId, max(LastUpdate) AS mx FROM d GROUP BY AircraftId),
g AS (
  SELECT m.AircraftId, mx, count(*) AS reports_at_last,
    (list(struct_pack(la := Latitude, lo := Longitude, al := Altitude, og := Onground)
          ORDER BY Latitude NULLS FIRST, Longitude NULLS FIRST, Altitude NULLS FIRST, Onground NULLS FIRST))[1] AS r
  FROM m JOIN d ON d.AircraftId IS NOT DISTINCT FROM m.AircraftId AND d.LastUpdate = m.mx
  GROUP BY m.AircraftId, mx
)
SELECT AircraftId, make_timestamp(mx * 1000000) AS last_update, reports_at_last,
  r.la AS latitude, r.lo AS longitude, r.al AS altitude, r.og AS onground
FROM g
"""

# A line is a complete JSON object; type checks per field pick numbers or text.
JSON_FEED_SCAN_SQL = r"""
WITH l AS (
  SELECT line_id, file_name, line_no,
    CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j,
    NOT coalesce(json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN CAST(line AS JSON) END) = 'OBJECT'
         AND starts_with(trim(line), '{') AND ends_with(trim(line), '}'), false) AS corrupt
  FROM position_lines WHERE NOT regexp_full_match(line, '\s*')
), l2 AS (SELECT line_id, file_name, line_no, corrupt, CASE WHEN NOT corrupt THEN j END AS line FROM l
)
SELECT line_id, file_name, line_no, corrupt,
""" + ",\n".join(
    (
        f"  CASE WHEN NOT corrupt AND json_type(line, '$.{f}') = 'VARCHAR' THEN json_extract_string(line, '$.{f}') END AS {f}"
        if kind == "string" else
        f"  CASE WHEN NOT corrupt AND json_type(line, '$.{f}') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') "
        f"THEN CAST(json_extract(line, '$.{f}') AS DOUBLE) END AS {f}"
        if kind == "double" else
        f"  CASE WHEN NOT corrupt AND json_type(line, '$.{f}') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') "
        f"THEN CAST(trunc(CAST(json_extract(line, '$.{f}') AS DOUBLE)) AS BIGINT) END AS {f}"
    )
    for f, kind in [
        ("AircraftId", "string"), ("Latitude", "double"), ("Longitude", "double"), ("Track", "bigint"),
        ("Altitude", "bigint"), ("Speed", "bigint"), ("Squawk", "bigint"), ("RadarId", "string"),
        ("Type", "string"), ("Registration", "string"), ("LastUpdate", "bigint"), ("Origin", "string"),
        ("Destination", "string"), ("Flight", "string"), ("Onground", "bigint"), ("Vspeed", "bigint"),
        ("Callsign", "string"), ("SourceType", "string"), ("ETA", "bigint"),
    ]
) + "\nFROM l2"

CORRUPT_RECORD_AUDIT_SQL = r"""
SELECT file_name, count(*) AS records,
  count(*) FILTER (WHERE NOT coalesce(json_valid(line)
         AND json_type(CASE WHEN json_valid(line) THEN CAST(line AS JSON) END) = 'OBJECT'
         AND starts_with(trim(line), '{') AND ends_with(trim(line), '}'), false)) AS corrupt_records
FROM position_lines WHERE NOT regexp_full_match(line, '\s*')
GROUP BY file_name
"""

CORRUPT_RECORD_QUARANTINE_SQL = r"""
SELECT line_id, file_name, line_no, line FROM position_lines
WHERE NOT regexp_full_match(line, '\s*')
  AND NOT coalesce(json_valid(line)
           AND json_type(CASE WHEN json_valid(line) THEN CAST(line AS JSON) END) = 'OBJECT'
           AND starts_with(trim(line), '{') AND ends_with(trim(line), '}'), false)
"""

POSITION_GAPS_SQL = STORED_SQL + r"""
, t AS (SELECT DISTINCT aircraft_id, last_update FROM stored),
p AS (SELECT aircraft_id, last_update, lead(last_update) OVER (PARTITION BY aircraft_id ORDER BY last_update) AS nxt FROM t)
SELECT aircraft_id, last_update AS gap_start, nxt AS gap_end,
  (epoch(nxt) - epoch(last_update)) / 60.0 AS gap_minutes
FROM p WHERE nxt IS NOT NULL AND (epoch(nxt) - epoch(last_update)) / 60.0 > 30
"""

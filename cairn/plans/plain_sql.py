"""Plain SQL statements of what several jobs return, for cross-checking.

Each statement runs in DuckDB over the job's input tables registered as views
under their table names (``fix_messages``, ``base_points``, ``huts``,
``readings``).  They state results by brute force (every fix against every
base point, a plain window over each vehicle), which is what makes them
useful as an independent check of the scalable plans.
"""

# Every fix record decoded into its six typed fields (JSON numbers only for
# numeric fields; ISO-8601 text or whole epoch seconds for the time).
DECODED_FIXES_SQL = """
WITH src AS (
  SELECT "partition", "offset", decode(value) AS v FROM fix_messages
), obj AS (
  SELECT "partition", "offset",
         CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v::JSON END AS j
  FROM src
)
SELECT "partition", "offset",
  CASE WHEN json_type(j, '$.vehicle') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
       THEN json_extract_string(j, '$.vehicle') END AS vehicle,
  CASE WHEN json_type(j, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract_string(j, '$.latitude') AS DOUBLE) END AS latitude,
  CASE WHEN json_type(j, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract_string(j, '$.longitude') AS DOUBLE) END AS longitude,
  CASE WHEN json_type(j, '$.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract_string(j, '$.speed') AS DOUBLE) END AS speed,
  CASE WHEN json_type(j, '$.heading') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract_string(j, '$.heading') AS DOUBLE) END AS heading,
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
       THEN make_timestamp(CAST(json_extract_string(j, '$.timestamp') AS BIGINT) * 1000000)
       WHEN json_type(j, '$.timestamp') = 'VARCHAR'
       THEN CAST(timezone('UTC', COALESCE(
              try_strptime(regexp_replace(json_extract_string(j, '$.timestamp'), 'Z$', '+00:00'),
                           '%Y-%m-%dT%H:%M:%S.%g%z'),
              try_strptime(regexp_replace(json_extract_string(j, '$.timestamp'), 'Z$', '+00:00'),
                           '%Y-%m-%dT%H:%M:%S%z'))) AS TIMESTAMP)
  END AS "timestamp"
FROM obj
"""

# Vehicle and ISO-8601 event time only; any non-text time is null.
DECODED_FIX_KEYS_SQL = """
WITH src AS (
  SELECT "partition", "offset", decode(value) AS v FROM fix_messages
), obj AS (
  SELECT "partition", "offset",
         CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v::JSON END AS j
  FROM src
)
SELECT "partition", "offset",
  CASE WHEN json_type(j, '$.vehicle') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
       THEN json_extract_string(j, '$.vehicle') END AS vehicle,
  CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
       THEN CAST(timezone('UTC', COALESCE(
              try_strptime(regexp_replace(json_extract_string(j, '$.timestamp'), 'Z$', '+00:00'),
                           '%Y-%m-%dT%H:%M:%S.%g%z'),
              try_strptime(regexp_replace(json_extract_string(j, '$.timestamp'), 'Z$', '+00:00'),
                           '%Y-%m-%dT%H:%M:%S%z'))) AS TIMESTAMP)
  END AS "timestamp"
FROM obj
"""


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    h = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    return f"(2 * 6371000.0 * atan2(sqrt({h}), sqrt(greatest(0.0, 1 - {h}))))"


FIX_ANCHOR_DISTANCE = _haversine("d.latitude", "d.longitude", "a.latitude", "a.longitude")

# Count and mean speed per vehicle over every decoded fix.
FIX_VEHICLE_SPEED_SQL = f"""
WITH d AS ({DECODED_FIXES_SQL})
SELECT vehicle, count(*) AS count, avg(speed) AS avg_speed FROM d GROUP BY vehicle
"""

_WINDOW_START = "make_timestamp(CAST(floor(epoch_us(\"timestamp\") / 30000000) AS BIGINT) * 30000000)"

# Count and mean speed per vehicle per epoch-aligned 30 s window.
FIX_WINDOW_STATS_SQL = f"""
WITH d AS ({DECODED_FIXES_SQL}), w AS (
  SELECT {_WINDOW_START} AS ws, vehicle, speed FROM d WHERE "timestamp" IS NOT NULL
)
SELECT struct_pack("start" := ws, "end" := ws + INTERVAL 30 SECOND) AS "window", vehicle,
       count(*) AS count, avg(speed) AS avg_speed
FROM w GROUP BY ws, vehicle
"""

# Decoded fixes within 10 m of any base point, each once.
FIX_NEARBY_SQL = f"""
WITH d AS ({DECODED_FIXES_SQL})
SELECT d.* FROM d
WHERE d.latitude IS NOT NULL AND d.longitude IS NOT NULL
  AND EXISTS (SELECT 1 FROM base_points a WHERE {FIX_ANCHOR_DISTANCE} <= 10.0)
"""

# Every decoded fix flagged with whether a base point lies within 10 m.
FIX_NEAR_FLAG_SQL = f"""
WITH d AS ({DECODED_FIXES_SQL})
SELECT d."partition", d."offset",
       COALESCE(d.latitude IS NOT NULL AND d.longitude IS NOT NULL
                AND EXISTS (SELECT 1 FROM base_points a WHERE {FIX_ANCHOR_DISTANCE} <= 10.0), false) AS near
FROM d
"""

# Every (fix record, base point) pair within 10 m with its distance.
FIX_ANCHOR_PAIRS_SQL = f"""
WITH d AS ({DECODED_FIXES_SQL})
SELECT d."partition", d."offset", a.anchor_id, {FIX_ANCHOR_DISTANCE} AS distance_m
FROM d JOIN base_points a ON {FIX_ANCHOR_DISTANCE} <= 10.0
WHERE d.latitude IS NOT NULL AND d.longitude IS NOT NULL
"""

# Per base point: paired fix records and distinct vehicles within 10 m.
ANCHOR_FIX_COUNTS_SQL = f"""
WITH d AS ({DECODED_FIXES_SQL}), p AS (
  SELECT a.anchor_id, d.vehicle FROM d JOIN base_points a ON {FIX_ANCHOR_DISTANCE} <= 10.0
  WHERE d.latitude IS NOT NULL AND d.longitude IS NOT NULL
)
SELECT b.anchor_id, count(p.anchor_id) AS fixes, count(DISTINCT p.vehicle) AS vehicles
FROM base_points b LEFT JOIN p ON p.anchor_id = b.anchor_id
GROUP BY b.anchor_id
"""

# Windowed count and mean speed over the fixes within 10 m of a base point.
NEARBY_WINDOW_STATS_SQL = f"""
WITH n AS ({FIX_NEARBY_SQL}), w AS (
  SELECT {_WINDOW_START} AS ws, vehicle, speed FROM n WHERE "timestamp" IS NOT NULL
)
SELECT struct_pack("start" := ws, "end" := ws + INTERVAL 30 SECOND) AS "window", vehicle,
       count(*) AS count, avg(speed) AS avg_speed
FROM w GROUP BY ws, vehicle
"""

# Closed windows only: those ending at most 5 s before the latest event time.
FINALIZED_WINDOW_STATS_SQL = f"""
WITH s AS ({FIX_WINDOW_STATS_SQL}),
     m AS (SELECT max("timestamp") AS mx FROM ({DECODED_FIXES_SQL}))
SELECT s.* FROM s, m WHERE s."window"."end" <= m.mx - INTERVAL 5 SECOND
"""

# Metres between consecutive fixes of each vehicle, summed.
VEHICLE_DISTANCE_SQL = f"""
WITH d AS ({DECODED_FIXES_SQL}), r AS (
  SELECT vehicle, latitude, longitude,
         lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM d
  WHERE vehicle IS NOT NULL AND "timestamp" IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  WINDOW w AS (PARTITION BY vehicle ORDER BY "timestamp", "partition", "offset")
)
SELECT vehicle, count(*) AS fixes,
       COALESCE(sum({_haversine("plat", "plon", "latitude", "longitude")}), 0.0) AS distance_m
FROM r GROUP BY vehicle
"""

# Nine counts over the catalogue table.
HUT_REPORT_TABLE_SQL = """
WITH c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE status = 'T') AS enabled,
         count(*) FILTER (WHERE status = 'T' AND state = 'Washington') AS wa,
         count(*) FILTER (WHERE status = 'T' AND state = 'Colorado') AS co,
         count(*) FILTER (WHERE status = 'T' AND state = 'California') AS ca,
         count(*) FILTER (WHERE status = 'T' AND state = 'Oregon') AS "or",
         count(*) FILTER (WHERE status = 'T' AND state = 'Wyoming') AS wy,
         count(*) FILTER (WHERE status = 'T' AND state = 'Montana') AS mt,
         count(*) FILTER (WHERE status = 'T' AND state = 'New Mexico') AS nm
  FROM huts
)
SELECT * FROM (
  SELECT 1 AS position, 'total' AS metric, total AS n FROM c UNION ALL
  SELECT 2, 'enabled', enabled FROM c UNION ALL
  SELECT 3, 'Washington', wa FROM c UNION ALL
  SELECT 4, 'Colorado', co FROM c UNION ALL
  SELECT 5, 'California', ca FROM c UNION ALL
  SELECT 6, 'Oregon', "or" FROM c UNION ALL
  SELECT 7, 'Wyoming', wy FROM c UNION ALL
  SELECT 8, 'Montana', mt FROM c UNION ALL
  SELECT 9, 'New Mexico', nm FROM c
) ORDER BY position
"""

# Enabled huts in each of the seven report states, zero rows kept.
ENABLED_BY_STATE_SQL = """
WITH s(state) AS (VALUES ('Washington'), ('Colorado'), ('California'), ('Oregon'),
                         ('Wyoming'), ('Montana'), ('New Mexico'))
SELECT s.state, count(h.state) AS n
FROM s LEFT JOIN huts h ON h.state = s.state AND h.status = 'T'
GROUP BY s.state
"""

# The enabled subset of the catalogue.
HUT_ENABLED_SQL = "SELECT * FROM huts WHERE status = 'T'"

# Pipe-delimited messages for every New Mexico hut.
HUT_PUBLISH_TABLE_SQL = """
SELECT CAST(NULL AS VARCHAR) AS key,
       COALESCE(status, 'null') || '|' || COALESCE(system, 'null') || '|' ||
       COALESCE(name, 'null') || '|' || COALESCE(state, 'null') AS value
FROM huts WHERE state = 'New Mexico'
"""

# Each reading's position projected one second ahead.
READING_PROJECT_SQL = """
SELECT reading_id,
       latitude + speed * 1.0 / 3600.0 * cos(radians(heading)) / 111.0 AS next_latitude,
       longitude + speed * 1.0 / 3600.0 * sin(radians(heading)) / (111.0 * cos(radians(latitude))) AS next_longitude
FROM readings
"""

# Each hut topic record's key and value as text.
HUT_TOPIC_TEXT_SQL = """
SELECT decode(key) AS key, decode(value) AS value FROM hut_messages
"""

# Each vehicle's dead-reckoned track, one reading at a time (a recursive walk
# from the first reading, using the previous reading's speed and heading).
READING_TRACK_SQL = """
WITH RECURSIVE r AS (
  SELECT reading_id, vehicle, latitude, longitude, speed, heading,
         timezone('UTC', "timestamp") AS ts,
         row_number() OVER (PARTITION BY vehicle ORDER BY "timestamp", reading_id) AS rn
  FROM readings WHERE "timestamp" IS NOT NULL
), t AS (
  SELECT vehicle, rn, reading_id, ts, latitude AS tlat, longitude AS tlon, speed, heading
  FROM r WHERE rn = 1
  UNION ALL
  SELECT n.vehicle, n.rn, n.reading_id, n.ts,
         t.tlat + CASE WHEN t.speed IS NULL OR t.heading IS NULL THEN 0.0 ELSE
           t.speed * ((epoch_us(n.ts) - epoch_us(t.ts)) / 1000000.0) / 3600.0
           * cos(radians(t.heading)) / 111.0 END,
         t.tlon + CASE WHEN t.speed IS NULL OR t.heading IS NULL THEN 0.0 ELSE
           t.speed * ((epoch_us(n.ts) - epoch_us(t.ts)) / 1000000.0) / 3600.0
           * sin(radians(t.heading)) / (111.0 * cos(radians(t.tlat))) END,
         n.speed, n.heading
  FROM t JOIN r n ON n.vehicle = t.vehicle AND n.rn = t.rn + 1
)
SELECT reading_id, vehicle, ts AS "timestamp", tlat AS track_latitude, tlon AS track_longitude FROM t
"""

# Runs of a vehicle's consecutive fixes within 10 m of one base point.
FIX_VISITS_SQL = f"""
WITH d AS ({DECODED_FIXES_SQL}), r AS (
  SELECT vehicle, "timestamp", latitude, longitude,
         row_number() OVER (PARTITION BY vehicle ORDER BY "timestamp", "partition", "offset") AS pos
  FROM d
  WHERE vehicle IS NOT NULL AND "timestamp" IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), p AS (
  SELECT d.vehicle, a.anchor_id, d.pos, d."timestamp"
  FROM r d JOIN base_points a ON {FIX_ANCHOR_DISTANCE} <= 10.0
), i AS (
  SELECT *, pos - row_number() OVER (PARTITION BY vehicle, anchor_id ORDER BY pos) AS island FROM p
)
SELECT vehicle, anchor_id, min("timestamp") AS start, max("timestamp") AS "end", count(*) AS fixes,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000000.0 AS dwell_s
FROM i GROUP BY vehicle, anchor_id, island
"""


def _state_values() -> str:
    from cairn.operators.states import US_STATES

    pairs = [(n.lower(), n) for n, _ in US_STATES] + [(c.lower(), n) for n, c in US_STATES]
    return ", ".join(f"('{folded}', '{name}')" for folded, name in pairs)


# State values that are not exactly a US state name, with the state each most
# likely means after trimming, collapsing spaces, folding case and accents.
HUT_STATE_VARIANTS_SQL = f"""
WITH names(folded, likely_state) AS (VALUES {_state_values()}),
counts AS (SELECT state, count(*) AS rows FROM huts GROUP BY state)
SELECT c.state, c.rows, n.likely_state
FROM counts c
LEFT JOIN names n ON n.folded = lower(strip_accents(trim(regexp_replace(c.state, '[\\s\\x0B\\x{{85}}\\p{{Z}}]+', ' ', 'g'))))
WHERE c.state IS NULL OR c.state NOT IN (SELECT likely_state FROM names)
"""

# The six fields of each published fix: missing times stamped with {now}
# (a placeholder filled by the caller), heading wrapped into [0, 360) before
# rounding, coordinates to 6 places and motion to 2, half away from zero on
# each value's shortest decimal spelling.
PUBLISHED_FIX_FIELDS_SQL = """
SELECT vehicle,
       CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 18)), 6) AS DOUBLE) AS latitude,
       CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 18)), 6) AS DOUBLE) AS longitude,
       CAST(round(CAST(CAST(speed AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS speed,
       CAST(round(CAST(CAST(heading - 360.0 * floor(heading / 360.0) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS heading,
       strftime(COALESCE(timezone('UTC', "timestamp"), TIMESTAMP '{now}'), '%Y-%m-%dT%H:%M:%S.%g+00:00') AS "timestamp"
FROM readings
"""

# Each catalogue row with a status, system and name and a US state, states spelt in full, copies counted.
HUT_LAND_SQL = f"""
WITH names(folded, full_name) AS (VALUES {_state_values()}),
usable AS (
  SELECT h.* REPLACE (n.full_name AS state) FROM huts h
  JOIN names n ON n.folded = lower(strip_accents(trim(regexp_replace(h.state, '[\\s\\x0B\\x{{85}}\\p{{Z}}]+', ' ', 'g'))))
  WHERE regexp_matches(h.status, '[^\\s\\x0B\\x{{85}}\\p{{Z}}]') AND regexp_matches(h.system, '[^\\s\\x0B\\x{{85}}\\p{{Z}}]')
    AND regexp_matches(h.name, '[^\\s\\x0B\\x{{85}}\\p{{Z}}]')
)
SELECT *, count(*) AS copies FROM usable GROUP BY ALL
"""

# Windows that lost fixes to the watermark when each micro-batch holds one hour of arrivals.
FIX_WINDOW_BACKFILL_SQL = f"""
WITH d AS ({DECODED_FIXES_SQL}),
a AS (SELECT d.*, time_bucket(INTERVAL 1 HOUR, m."timestamp") AS arrival FROM d JOIN fix_messages m USING ("partition", "offset")),
b AS (
  SELECT arrival, max(max("timestamp")) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 5 SECOND AS mark
  FROM a GROUP BY arrival
), w AS (
  SELECT {_WINDOW_START} AS ws, vehicle, speed, COALESCE({_WINDOW_START} + INTERVAL 30 SECOND <= mark, false) AS late
  FROM a JOIN b USING (arrival) WHERE "timestamp" IS NOT NULL
)
SELECT struct_pack("start" := ws, "end" := ws + INTERVAL 30 SECOND) AS "window", vehicle,
       count(*) FILTER (NOT late) AS streamed_count, avg(speed) FILTER (NOT late) AS streamed_avg_speed,
       count(*) AS count, avg(speed) AS avg_speed
FROM w GROUP BY ws, vehicle HAVING bool_or(late)
"""

# The figures of each vehicle and UTC day over complete fixes, copies counted once.
VEHICLE_DAILY_SQL = f"""
WITH d AS ({DECODED_FIXES_SQL}),
f AS (
  SELECT DISTINCT ON (vehicle, latitude, longitude, speed, heading, d."timestamp") d.*
  FROM d JOIN fix_messages m USING ("partition", "offset")
  WHERE COLUMNS(d.*) IS NOT NULL
  ORDER BY m."timestamp", "partition", "offset"
), s AS (
  SELECT d.*, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon,
         EXISTS (SELECT 1 FROM base_points a WHERE {FIX_ANCHOR_DISTANCE} <= 10.0) AS near
  FROM f d WINDOW w AS (PARTITION BY vehicle ORDER BY "timestamp", "partition", "offset")
)
SELECT CAST("timestamp" AS DATE) AS day, vehicle, count(*) AS fixes, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       max(speed) AS max_speed, count(*) FILTER (near) AS near_fixes,
       COALESCE(sum({_haversine("plat", "plon", "latitude", "longitude")}), 0.0) AS distance_m
FROM s GROUP BY ALL
"""

"""DuckDB SQL stating what the history queries return, used by the tests as an oracle.

Each constant runs over a view named ``history_readings`` (or
``api_requests``) with DuckDB's session time zone set to UTC. Means are the
exact half-up means of the six-decimal values, computed on integers so that
no engine's floating-point rounding decides a tie.
"""

from __future__ import annotations


def _clean(column: str) -> str:
    return f"CASE WHEN isfinite({column}) AND abs({column}) < 1e14 THEN {column} END AS {column}"


def _mean(column: str) -> str:
    """Exact mean of a column, rounded half away from zero to 2 places."""
    total = f"sum(CAST(round({column} * 1000000) AS HUGEINT))"
    count = f"count({column})"
    return (
        f"CASE WHEN {count} > 0 THEN sign({total}) * CAST((2 * abs({total}) + 10000 * {count}) "
        f"// (20000 * {count}) AS DOUBLE) / 100 END"
    )


HISTORY_SCAN_SQL = f"""
SELECT veh_id AS vehicle_id, trip,
       {_clean('latitude')}, {_clean('longitude')}, {_clean('speed')},
       {_clean('maf')}, {_clean('rpm')}, {_clean('engine_load')},
       recorded_at,
       CAST(floor(epoch_us(recorded_at) / 1000000) AS BIGINT) AS epoch_s
FROM history_readings
"""

RECORD_COUNT_SQL = "SELECT count(*) AS total_records FROM history_readings"

DISTINCT_VEHICLES_SQL = """
SELECT count(DISTINCT veh_id) + max(CASE WHEN veh_id IS NULL THEN 1 ELSE 0 END) AS total_vehicles
FROM history_readings
"""

VEHICLE_COUNT_SQL = "SELECT count(DISTINCT veh_id) AS total_vehicles FROM history_readings"

_SUMMARY = f"""
count(*) AS total_records, count(DISTINCT vehicle_id) AS total_vehicles,
{_mean('speed')} AS avg_speed, {_mean('rpm')} AS avg_rpm, {_mean('engine_load')} AS avg_engine_load,
max(speed) AS max_speed, min(speed) AS min_speed, max(rpm) AS max_rpm
"""

FLEET_SUMMARY_SQL = f"WITH h AS ({HISTORY_SCAN_SQL}) SELECT {_SUMMARY} FROM h"

DAILY_FLEET_SUMMARY_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL})
SELECT CAST(recorded_at AS DATE) AS day, {_SUMMARY}
FROM h WHERE recorded_at IS NOT NULL GROUP BY 1
"""

VEHICLE_PROFILE_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL})
SELECT vehicle_id, {_mean('speed')} AS avg_speed, max(rpm) AS max_rpm,
       {_mean('engine_load')} AS avg_engine_load,
       count(*) FILTER (WHERE speed > 120) AS overspeed_events
FROM h WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
"""

VEHICLE_STATS_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL})
SELECT vehicle_id, {_mean('speed')} AS avg_speed, max(speed) AS max_speed,
       {_mean('rpm')} AS avg_rpm, max(rpm) AS max_rpm
FROM h WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
"""

VEHICLE_OVERSPEED_COUNT_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL})
SELECT vehicle_id, count(*) AS overspeed_events FROM h WHERE speed > 120 GROUP BY vehicle_id
"""

OVERSPEED_READINGS_SQL = f"WITH h AS ({HISTORY_SCAN_SQL}) SELECT * FROM h WHERE speed > 120"

SERVING_PREVIEW_SQL = f"""
WITH p AS ({VEHICLE_PROFILE_SQL}) SELECT * FROM p ORDER BY vehicle_id LIMIT 10
"""


def _top(metric: str) -> str:
    return f"""
WITH p AS ({VEHICLE_PROFILE_SQL})
SELECT CAST(row_number() OVER (ORDER BY {metric} DESC NULLS LAST, vehicle_id) AS INTEGER) AS rank, *
FROM p ORDER BY {metric} DESC NULLS LAST, vehicle_id LIMIT 5
"""


TOP_AVG_SPEED_SQL = _top("avg_speed")
TOP_MAX_RPM_SQL = _top("max_rpm")
TOP_AVG_LOAD_SQL = _top("avg_engine_load")
TOP_OVERSPEED_SQL = _top("overspeed_events")

_HEALTH = """greatest(0, 100
    - CASE WHEN speed > 120 THEN 20 ELSE 0 END
    - CASE WHEN rpm > 5000 THEN 30 ELSE 0 END
    - CASE WHEN engine_load > 90 THEN 30 ELSE 0 END
    - CASE WHEN speed = 0 AND rpm > 700 THEN 10 ELSE 0 END)"""

_TIERED = """greatest(0, 100
    - CASE WHEN speed > 120 THEN 20 WHEN speed > 100 THEN 10 ELSE 0 END
    - CASE WHEN rpm > 5000 THEN 30 WHEN rpm > 4000 THEN 15 ELSE 0 END
    - CASE WHEN engine_load > 90 THEN 20 WHEN engine_load > 75 THEN 10 ELSE 0 END)"""

HEALTH_SCORE_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL})
SELECT vehicle_id, recorded_at, speed, rpm, engine_load, CAST({_HEALTH} AS INTEGER) AS health_score FROM h
"""

TIERED_HEALTH_SCORE_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL})
SELECT vehicle_id, recorded_at, speed, rpm, engine_load, CAST({_TIERED} AS INTEGER) AS tiered_health_score FROM h
"""

THRESHOLD_ALERTS_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL})
SELECT vehicle_id, recorded_at, speed, rpm, engine_load, 'SPEEDING' AS alert FROM h WHERE speed > 120
UNION ALL
SELECT vehicle_id, recorded_at, speed, rpm, engine_load, 'HIGH_RPM' FROM h WHERE rpm > 5000
UNION ALL
SELECT vehicle_id, recorded_at, speed, rpm, engine_load, 'HIGH_ENGINE_LOAD' FROM h WHERE engine_load > 90
"""

STATUS_FLAGS_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL})
SELECT vehicle_id, recorded_at, speed, rpm, engine_load,
       coalesce(speed > 0, false) AS is_active,
       coalesce(rpm > 5000, false) AS is_high_rpm,
       coalesce(engine_load > 90, false) AS is_high_load
FROM h
"""

VEHICLE_ALERT_COUNTS_SQL = f"""
WITH a AS ({THRESHOLD_ALERTS_SQL})
SELECT vehicle_id, alert, count(*) AS alert_count FROM a WHERE vehicle_id IS NOT NULL GROUP BY 1, 2
"""

VEHICLE_HEALTH_PROFILE_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL}),
s AS (SELECT vehicle_id, {_HEALTH} AS hs, {_TIERED} AS ths FROM h WHERE vehicle_id IS NOT NULL)
SELECT vehicle_id, count(*) AS reading_count, {_mean('hs')} AS avg_health,
       CAST(min(hs) AS INTEGER) AS min_health, {_mean('ths')} AS avg_tiered_health
FROM s GROUP BY vehicle_id
"""

HISTORY_BUCKET_METRICS_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL})
SELECT CAST(floor(epoch_s / 60) AS BIGINT) AS bucket_id,
       count(*) AS reading_count,
       coalesce(sum(speed), 0) AS speed_sum, coalesce(sum(rpm), 0) AS rpm_sum,
       coalesce(sum(engine_load), 0) AS load_sum,
       CAST(sum({_HEALTH}) AS BIGINT) AS health_sum,
       count(*) FILTER (WHERE rpm > 5000) AS high_rpm_count,
       count(*) FILTER (WHERE engine_load > 90) AS high_load_count,
       coalesce(list_sort(list(DISTINCT vehicle_id) FILTER (WHERE speed > 0 AND vehicle_id IS NOT NULL)),
                []::VARCHAR[]) AS active_vehicle_ids
FROM h WHERE epoch_s IS NOT NULL GROUP BY 1
"""

BUILD_EVENTS_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL})
SELECT vehicle_id, trip, epoch_s, latitude, longitude, speed, rpm, maf, engine_load,
       CAST({_TIERED} AS INTEGER) AS health_score, 'telemetry' AS event_type, 'fleet-producer' AS source
FROM h
"""

VEHICLE_LOOKUP_SQL = f"""
WITH s AS ({VEHICLE_STATS_SQL}),
r AS (
  SELECT request_id, split_part(path, '?', 1) AS route FROM api_requests
),
v AS (
  SELECT request_id, url_decode(replace(regexp_extract(route, '^/api/vehicle/([^/]+)$', 1), '+', '%2B'))
         AS vehicle_id
  FROM r WHERE regexp_matches(route, '^/api/vehicle/[^/]+$')
)
SELECT v.request_id, v.vehicle_id, s.vehicle_id IS NOT NULL AS found,
       s.avg_speed, s.max_speed, s.avg_rpm, s.max_rpm
FROM v LEFT JOIN s ON v.vehicle_id = s.vehicle_id
"""

IDLING_REPORT_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL}),
v AS (
  SELECT vehicle_id, count(*) AS reading_count,
         count(*) FILTER (WHERE speed = 0) AS stationary_readings,
         count(*) FILTER (WHERE speed = 0 AND rpm > 700) AS idle_readings
  FROM h WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
)
SELECT vehicle_id, reading_count, stationary_readings, idle_readings,
       CASE WHEN stationary_readings > 0
            THEN CAST((2 * idle_readings * 10000 + stationary_readings) // (2 * stationary_readings) AS DOUBLE) / 100
       END AS idle_pct
FROM v
"""

TRIP_PROFILE_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL})
SELECT vehicle_id, trip, count(*) AS reading_count, min(recorded_at) AS start_time, max(recorded_at) AS end_time,
       (epoch_us(max(recorded_at)) - epoch_us(min(recorded_at))) // 1000000 AS duration_s,
       {_mean('speed')} AS avg_speed, max(speed) AS max_speed,
       count(*) FILTER (WHERE speed > 120) AS overspeed_events
FROM h WHERE vehicle_id IS NOT NULL AND trip IS NOT NULL GROUP BY vehicle_id, trip
"""

VEHICLE_AVG_SPEED_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL})
SELECT vehicle_id, {_mean('speed')} AS avg_speed FROM h WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
"""

VEHICLE_MAX_RPM_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL})
SELECT vehicle_id, max(rpm) AS max_rpm FROM h WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
"""

VEHICLE_AVG_LOAD_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL})
SELECT vehicle_id, {_mean('engine_load')} AS avg_engine_load FROM h WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
"""

VEHICLE_DAILY_PROFILE_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL})
SELECT vehicle_id, CAST(recorded_at AS DATE) AS day, count(*) AS reading_count,
       {_mean('speed')} AS avg_speed, max(rpm) AS max_rpm,
       {_mean('engine_load')} AS avg_engine_load,
       count(*) FILTER (WHERE speed > 120) AS overspeed_events
FROM h WHERE vehicle_id IS NOT NULL AND recorded_at IS NOT NULL GROUP BY 1, 2
"""

_HALF_UP = "CASE WHEN {n} > 0 THEN sign({s}) * CAST((2 * abs({s}) * 100 + {n}) // (2 * {n}) AS DOUBLE) / 100 END"

FLEET_HEALTH_TREND_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL}),
b AS (
  SELECT CAST(floor(epoch_s / 60) AS BIGINT) AS bucket_id, count(*) AS n,
         CAST(sum({_HEALTH}) AS BIGINT) AS s,
         count(*) FILTER (WHERE rpm > 5000) AS high_rpm_count,
         count(*) FILTER (WHERE engine_load > 90) AS high_load_count
  FROM h WHERE epoch_s IS NOT NULL GROUP BY 1
)
SELECT TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(bucket_id / 60) AS BIGINT) * 3600) AS period_start,
       count(*) AS bucket_count, sum(n) AS reading_count,
       {_HALF_UP.format(n='sum(n)', s='sum(s)')} AS avg_health_score,
       min({_HALF_UP.format(n='n', s='s')}) AS min_bucket_health,
       sum(high_rpm_count) AS high_rpm_count, sum(high_load_count) AS high_load_count
FROM b GROUP BY floor(bucket_id / 60)
"""

SPEEDING_HOTSPOTS_SQL = f"""
WITH h AS ({HISTORY_SCAN_SQL}),
c AS (
  SELECT CAST(floor(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38,20)) * 100) AS BIGINT) AS lat_cell,
         CAST(floor(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38,20)) * 100) AS BIGINT) AS lon_cell,
         count(*) AS reading_count, count(*) FILTER (WHERE speed > 120) AS overspeed_events,
         count(DISTINCT vehicle_id) FILTER (WHERE speed > 120) AS vehicle_count
  FROM h WHERE speed IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  GROUP BY 1, 2
)
SELECT lat_cell, lon_cell, reading_count, overspeed_events,
       CAST((2 * overspeed_events * 10000 + reading_count) // (2 * reading_count) AS DOUBLE) / 100 AS overspeed_pct,
       vehicle_count
FROM c WHERE overspeed_events > 0
"""

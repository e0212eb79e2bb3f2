"""DuckDB SQL equivalents of the `weather` queries that can be expressed as a single statement."""

from plimsoll.plans.terms_sql import (
    HALF_HOUR_MICROS,
    KNOWN_SPEED,
    MESSAGES_CTE,
    NODES_CTE,
    PARAMETER_LIST,
    SERIES_CTE,
    SIX_HOURS_MICROS,
    VALID_POSITION,
    WEATHER_CTE,
    has_keys_sql,
    to_utc,
)
from plimsoll.schema import WEATHER_PARAMETERS

_HAS_POSITION_KEYS = has_keys_sql("lat", "lon", "timestamp")
_NODE_VALUES = ", ".join(
    f"last(value ORDER BY issued_at) FILTER (parameter_name = '{name}') AS {column}"
    for column, name in WEATHER_PARAMETERS.items()
)

ENRICHED_MESSAGES = f"""
WITH {MESSAGES_CTE}, {WEATHER_CTE}
SELECT msg_id, mmsi, {", ".join(WEATHER_PARAMETERS)}
FROM messages LEFT JOIN weather USING (msg_id) WHERE {_HAS_POSITION_KEYS}"""

WAVE_HEIGHTS = f"SELECT msg_id, wave_height FROM ({ENRICHED_MESSAGES})"

WIND_DIRECTIONS = f"""
WITH {MESSAGES_CTE}, {WEATHER_CTE},
vectors AS (
    SELECT msg_id, sum(weight * sin(radians(value))) AS east, sum(weight * cos(radians(value))) AS north
    FROM weights w LEFT JOIN nodes n
      ON n.parameter_name = w.parameter_name AND n.t = node_t AND n.lat = node_lat AND n.lon = node_lon
    WHERE weight > 0 AND w.parameter_name = 'Wind Direction' GROUP BY msg_id HAVING count(value) = count(*)),
angles AS (
    SELECT msg_id, (degrees(atan2(east, north)) + 360) % 360 AS angle, sqrt(east * east + north * north) AS steadiness
    FROM vectors)
SELECT msg_id, CASE WHEN steadiness < 1e-6 THEN NULL WHEN least(angle, 360 - angle) <= 1e-7 THEN 0 ELSE angle END
                   AS wind_direction, steadiness
FROM messages LEFT JOIN angles USING (msg_id) WHERE {_HAS_POSITION_KEYS}"""

CURRENT_GRID = f"""
WITH {NODES_CTE}
SELECT make_timestamp(t) AS valid_time, lat, lon, {to_utc("max(issued_at)")} AS last_issued_at, {_NODE_VALUES}
FROM node_rows GROUP BY t, lat, lon"""

REVISED_VALUES = f"""
WITH {MESSAGES_CTE}, {WEATHER_CTE} SELECT msg_id, parameter_name, old_value, new_value FROM interpolated WHERE revised"""

LAYER_GAPS = f"""
WITH {NODES_CTE},
layers AS (
    SELECT t, unnest({PARAMETER_LIST}) AS parameter_name
    FROM (SELECT unnest(generate_series(min(t), max(t), {SIX_HOURS_MICROS})) AS t FROM nodes)),
places AS (SELECT parameter_name, t, count(value) AS n_valued, count(*) AS n_listed FROM nodes GROUP BY ALL),
issues AS (
    SELECT parameter_name, t, count(DISTINCT issued_at) AS n_issues,
           count(*) - count(DISTINCT (lat, lon, issued_at)) AS n_repeats
    FROM node_rows GROUP BY ALL)
SELECT parameter_name, make_timestamp(t) AS valid_time, coalesce(n_valued, 0) AS n_valued,
       coalesce(n_listed - n_valued, 0) AS n_null,
       (SELECT count(DISTINCT (lat, lon)) FROM nodes) - coalesce(n_listed, 0) AS n_absent,
       coalesce(n_issues, 0) AS n_issues, coalesce(n_repeats, 0) AS n_repeats
FROM layers LEFT JOIN places USING (parameter_name, t) LEFT JOIN issues USING (parameter_name, t)"""

COVERAGE_OUTCOMES = f"""
WITH {MESSAGES_CTE}, {WEATHER_CTE}
SELECT {to_utc("received_at")}::DATE AS day, parameter_name,
       CASE WHEN micros IS NULL THEN 'no_time' WHEN {VALID_POSITION} IS NOT TRUE THEN 'no_position'
            WHEN n_listed = 0 THEN 'outside' WHEN new_value IS NULL THEN 'gap' ELSE 'covered' END AS outcome,
       count(*) AS n_messages
FROM (SELECT *, unnest({PARAMETER_LIST}) AS parameter_name FROM messages WHERE {_HAS_POSITION_KEYS})
LEFT JOIN interpolated USING (msg_id, parameter_name) GROUP BY ALL"""

INCONSISTENT_WIND = f"""
SELECT valid_time, lat, lon, wind_speed, sqrt(wind_u * wind_u + wind_v * wind_v) AS derived_speed
FROM ({CURRENT_GRID}) WHERE round(abs(wind_speed - derived_speed), 6) > 0.5"""

RELATIVE_WIND = f"""
WITH {MESSAGES_CTE}, {WEATHER_CTE}
SELECT msg_id, -(wind_u * sin(radians(course)) + wind_v * cos(radians(course))) AS head_wind,
       wind_u * cos(radians(course)) - wind_v * sin(radians(course)) AS cross_wind,
       sqrt(pow(head_wind + speed * 1852 / 3600, 2) + pow(cross_wind, 2)) AS apparent_speed
FROM messages JOIN weather USING (msg_id)
WHERE {KNOWN_SPEED} AND course >= 0 AND course < 360 AND wind_u + wind_v IS NOT NULL"""

DAILY_EXPOSURE = f"""
WITH {SERIES_CTE}, {WEATHER_CTE}
SELECT mmsi, make_timestamp(micros)::DATE AS day, count(*) AS n_fixes, avg(wave_height) AS mean_wave_height,
       max(wave_height) AS max_wave_height, max(wind_speed) AS max_wind_speed,
       coalesce(sum(lasts) FILTER (lasts <= {HALF_HOUR_MICROS} AND round(wave_height, 6) >= 2.5), 0) / 1e6 AS rough_seconds
FROM (SELECT *, lead(micros) OVER (PARTITION BY mmsi ORDER BY micros) - micros AS lasts FROM track)
JOIN weather USING (msg_id) GROUP BY 1, 2"""

SPEED_BY_BANDS = f"""
WITH {SERIES_CTE}, {WEATHER_CTE}
SELECT floor(s.draught)::BIGINT AS draught_band, floor(round(wave_height, 6))::BIGINT AS wave_band,
       count(*) AS n_messages, count(DISTINCT f.mmsi) AS n_vessels, avg(f.speed) AS mean_speed
FROM (SELECT * FROM fixes JOIN weather USING (msg_id) WHERE {KNOWN_SPEED} AND speed >= 1) f
ASOF LEFT JOIN soundings s ON f.mmsi = s.mmsi AND f.micros >= s.micros GROUP BY ALL"""

"""DuckDB reference SQL for the `tracks` queries that have a uniquely defined result."""

from plimsoll.plans.draught_sql import FIXES_WITH_DRAUGHT
from plimsoll.plans.terms_sql import (
    HALF_HOUR_MICROS,
    KNOWN_SPEED,
    MESSAGES_CTE,
    SERIES_CTE,
    VALID_POSITION,
    km,
    lower_median,
)
from plimsoll.plans.weather_sql import ENRICHED_MESSAGES

_TEN_MINUTES_MICROS = 600_000_000
_LEGS_CTE = f"""{SERIES_CTE},
legs AS (
    SELECT msg_id, mmsi, micros, lat, lon, coalesce(speed >= 0 AND speed < 0.5, false) AS still,
           lag(micros) OVER vessel AS last_micros, lag(lat) OVER vessel AS last_lat, lag(lon) OVER vessel AS last_lon,
           lead(micros) OVER vessel AS next_micros, lead(lat) OVER vessel AS next_lat,
           lead(lon) OVER vessel AS next_lon, lag(speed >= 0 AND speed < 0.5) OVER vessel AS last_still
    FROM track WINDOW vessel AS (PARTITION BY mmsi ORDER BY micros))"""


def _speed_kmh_sql(from_prefix: str, to_prefix: str) -> str:
    return f"({km(from_prefix, to_prefix)} / (({to_prefix}micros - {from_prefix}micros) / 3.6e9))"


def _run_number_sql(same_run_condition: str) -> str:
    return f"sum(CASE WHEN {same_run_condition} THEN 0 ELSE 1 END) OVER (PARTITION BY mmsi ORDER BY micros) AS run_no"


SEGMENTS = f"""
WITH {_LEGS_CTE}
SELECT mmsi, make_timestamp(min(micros)) AS start_time, make_timestamp(max(micros)) AS end_time, count(*) AS n_fixes,
       coalesce(sum({km("last_", "")}) FILTER (micros - last_micros <= {HALF_HOUR_MICROS}), 0) AS distance_km
FROM (SELECT *, {_run_number_sql(f"micros - last_micros <= {HALF_HOUR_MICROS}")} FROM legs) GROUP BY mmsi, run_no"""

SPIKES = f"""
WITH {_LEGS_CTE}
SELECT msg_id, mmsi, make_timestamp(micros) AS event_time, {_speed_kmh_sql("last_", "")} AS kmh_in, {_speed_kmh_sql("", "next_")} AS kmh_out
FROM legs WHERE kmh_in > 100 AND kmh_out > 100 AND {_speed_kmh_sql("last_", "next_")} <= 100"""

JUMP_COUNTS = f"""
WITH {_LEGS_CTE}
SELECT mmsi, count(*) AS n_legs, count(*) FILTER ({_speed_kmh_sql("last_", "")} > 100) AS n_jumps,
       n_jumps >= 5 AND n_jumps > n_legs / 10 AS shared
FROM legs WHERE last_micros IS NOT NULL GROUP BY mmsi"""

STOPS = f"""
WITH {_LEGS_CTE},
stops AS (
    SELECT mmsi, min(micros) AS since, max(micros) AS until, count(*) AS n_fixes,
           {lower_median("lat")} AS lat, {lower_median("lon")} AS lon
    FROM (SELECT *, {_run_number_sql(f"still AND last_still AND micros - last_micros <= {HALF_HOUR_MICROS}")} FROM legs)
    WHERE still GROUP BY mmsi, run_no HAVING until - since >= {HALF_HOUR_MICROS})
SELECT s.mmsi, make_timestamp(since) AS start_time, make_timestamp(until) AS end_time, n_fixes, s.lat, s.lon,
       b.draught AS draught_before, a.draught AS draught_after
FROM stops s ASOF LEFT JOIN soundings b ON s.mmsi = b.mmsi AND s.since >= b.micros
ASOF LEFT JOIN soundings a ON s.mmsi = a.mmsi AND s.until <= a.micros"""

RESAMPLED_POSITIONS = f"""
WITH {_LEGS_CTE},
ticks AS (
    SELECT *, (floor(micros / {_TEN_MINUTES_MICROS})::BIGINT + unnest([1, 2, 3])) * {_TEN_MINUTES_MICROS} AS tick FROM legs
    WHERE next_micros - micros <= {HALF_HOUR_MICROS} AND abs(next_lon - lon) <= 180)
SELECT mmsi, make_timestamp(micros) AS tick, lat, lon, true AS observed FROM legs WHERE micros % {_TEN_MINUTES_MICROS} = 0
UNION ALL
SELECT mmsi, make_timestamp(tick), lat + (next_lat - lat) * (tick - micros) / (next_micros - micros),
       lon + (next_lon - lon) * (tick - micros) / (next_micros - micros), false
FROM ticks WHERE tick < next_micros"""

CELL_TRAFFIC = f"""
WITH {MESSAGES_CTE}
SELECT make_timestamp(micros)::DATE AS day, floor(lat * 4)::INT AS cell_y, floor(lon * 4)::INT AS cell_x,
       count(*) AS n_messages, count(DISTINCT mmsi) AS n_vessels, avg(speed) FILTER ({KNOWN_SPEED}) AS mean_speed
FROM messages WHERE micros IS NOT NULL AND {VALID_POSITION} GROUP BY ALL"""

ENCOUNTERS = f"""
WITH {SERIES_CTE},
minutes AS (SELECT DISTINCT mmsi, micros, lat, lon, floor(micros / 6e7)::BIGINT AS minute_no FROM fixes)
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, make_timestamp(least(a.micros, b.micros))::DATE AS day,
       make_timestamp(min(least(a.micros, b.micros))) AS first_time,
       make_timestamp(max(least(a.micros, b.micros))) AS last_time, min(1000 * {km("a.", "b.")}) AS min_distance_m
FROM (SELECT *, minute_no + unnest([-1, 0, 1]) AS nearby FROM minutes) a JOIN minutes b ON a.nearby = b.minute_no
WHERE a.mmsi < b.mmsi AND abs(a.micros - b.micros) <= 60000000 AND 1000 * {km("a.", "b.")} <= 1852 GROUP BY 1, 2, 3"""

HARBOUR_CELLS = f"""
WITH RECURSIVE busy AS (
    SELECT floor(lat * 32)::INT AS cell_y, floor(lon * 32)::INT AS cell_x, count(*) AS n_messages
    FROM ais_messages WHERE {VALID_POSITION} AND speed >= 0 AND speed < 0.5 GROUP BY ALL HAVING count(*) >= 10),
reachable AS (
    SELECT *, cell_y AS y, cell_x AS x FROM busy
    UNION SELECT r.cell_y, r.cell_x, r.n_messages, b.cell_y, b.cell_x
    FROM reachable r JOIN busy b ON b.cell_y BETWEEN y - 1 AND y + 1 AND b.cell_x BETWEEN x - 1 AND x + 1)
SELECT cell_y, cell_x, n_messages, min(y) AS area_y, first(x ORDER BY y, x) AS area_x, count(*) AS area_cells
FROM reachable GROUP BY ALL"""

VOYAGES = f"""
WITH {SERIES_CTE},
usable AS (
    SELECT msg_id, track.mmsi, micros, lat, lon, wave_height, wind_speed,
           CASE WHEN speed >= 0 AND speed < 0.5 AND area_y IS NOT NULL THEN [area_y, area_x] END AS berth
    FROM track JOIN ({ENRICHED_MESSAGES}) USING (msg_id)
    LEFT JOIN ({HARBOUR_CELLS}) ON cell_y = floor(lat * 32) AND cell_x = floor(lon * 32)
    WHERE track.mmsi NOT IN (SELECT mmsi FROM ({JUMP_COUNTS}) WHERE shared)
      AND msg_id NOT IN (SELECT msg_id FROM ({SPIKES}))),
steps AS (
    SELECT *, micros - lag(micros) OVER vessel AS gap,
           lag(lat) OVER vessel AS last_lat, lag(lon) OVER vessel AS last_lon
    FROM usable WINDOW vessel AS (PARTITION BY mmsi ORDER BY micros)),
passages AS (
    SELECT mmsi, lag(micros) OVER vessel AS departed, micros AS arrived, lag(berth) OVER vessel AS origin,
           berth AS goal, msg_id AS arrival_id
    FROM usable WHERE berth IS NOT NULL WINDOW vessel AS (PARTITION BY mmsi ORDER BY micros) QUALIFY origin != goal)
SELECT passages.mmsi, make_timestamp(departed) AS departed_at, make_timestamp(arrived) AS arrived_at,
       origin[1] AS from_y, origin[2] AS from_x, goal[1] AS to_y, goal[2] AS to_x, count(*) AS n_fixes,
       sum({km("last_", "")}) FILTER (micros > departed) AS distance_km, any_value(draught) AS draught,
       avg(wave_height) AS mean_wave_height, avg(wind_speed) AS mean_wind_speed
FROM passages JOIN steps ON steps.mmsi = passages.mmsi AND micros BETWEEN departed AND arrived
JOIN ({FIXES_WITH_DRAUGHT}) AS laden ON laden.msg_id = arrival_id
GROUP BY passages.mmsi, departed, arrived, origin, goal
HAVING max(gap) FILTER (micros > departed) <= {12 * HALF_HOUR_MICROS}"""

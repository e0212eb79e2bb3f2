"""DuckDB reference SQL for the output of the `streams` queries after all messages are processed."""

from plimsoll.plans.terms_sql import (
    HALF_HOUR_MICROS,
    MESSAGES_CTE,
    SERIES_CTE,
    VALID_POSITION,
    WEATHER_CTE,
    is_known_sql,
    has_keys_sql,
)
from plimsoll.schema import WEATHER_PARAMETERS

TIMED_WEATHER = f"""
WITH {MESSAGES_CTE}, {WEATHER_CTE}
SELECT msg_id, make_timestamp(micros) AS event_time, {", ".join(WEATHER_PARAMETERS)}
FROM messages LEFT JOIN weather USING (msg_id) WHERE {has_keys_sql("lat", "lon", "timestamp")}"""

# Omit msg_id because the row that survives deduplication depends on arrival order.
DISTINCT_REPORTS = (
    "SELECT DISTINCT mmsi, timestamp, type, lat, lon, draught FROM ais_messages"
)

HOURLY_TRAFFIC = f"""
WITH {MESSAGES_CTE}
SELECT device, date_trunc('hour', make_timestamp(micros)) AS hour_start, count(*) AS n_messages,
       count(*) FILTER ({VALID_POSITION}) AS n_positions, count(*) FILTER ({is_known_sql("draught")}) AS n_draughts
FROM messages WHERE epoch_us(received_at) - micros BETWEEN 0 AND 3600000000 GROUP BY ALL"""

VESSEL_STATES = f"""
WITH {SERIES_CTE},
last_fix AS (
    SELECT DISTINCT ON (mmsi) * FROM fixes WHERE micros <= epoch_us(received_at) ORDER BY micros DESC, msg_id DESC),
last_reading AS (
    SELECT DISTINCT ON (mmsi) * FROM readings WHERE micros <= epoch_us(received_at) ORDER BY micros DESC, msg_id DESC)
SELECT mmsi, n_messages, make_timestamp(f.micros) AS position_time, f.lat, f.lon,
       make_timestamp(r.micros) AS draught_time, r.draught
FROM (SELECT mmsi, count(*) AS n_messages FROM ais_messages WHERE mmsi IS NOT NULL GROUP BY mmsi)
LEFT JOIN last_fix f USING (mmsi) LEFT JOIN last_reading r USING (mmsi)"""

SESSIONS = f"""
WITH heard AS (
    SELECT mmsi, epoch_us(received_at) AS t, count(*) AS n FROM ais_messages WHERE mmsi IS NOT NULL GROUP BY ALL),
gaps AS (SELECT *, t - lag(t) OVER (PARTITION BY mmsi ORDER BY t) AS gap FROM heard)
SELECT mmsi, make_timestamp(min(t)) AS start_time, make_timestamp(max(t)) AS end_time, sum(n)::BIGINT AS n_messages
FROM (SELECT *, count(*) FILTER (gap > {HALF_HOUR_MICROS}) OVER (PARTITION BY mmsi ORDER BY t) AS session_no FROM gaps)
GROUP BY mmsi, session_no"""

DRAUGHT_CHANGES = f"""
WITH {SERIES_CTE}
SELECT mmsi, make_timestamp(micros) AS event_time, draught,
       make_timestamp(lag(micros) OVER vessel) AS previous_time, lag(draught) OVER vessel AS previous_draught
FROM soundings WINDOW vessel AS (PARTITION BY mmsi ORDER BY micros)
QUALIFY round(abs(draught - previous_draught), 6) >= 0.5"""

LOCATED_READINGS = f"""
WITH {SERIES_CTE}
SELECT DISTINCT ON (r.msg_id) r.msg_id, r.mmsi, r.draught, f.msg_id AS fix_id, f.lat, f.lon
FROM readings r LEFT JOIN fixes f ON r.mmsi = f.mmsi AND f.micros BETWEEN r.micros - 600000000 AND r.micros + 600000000
ORDER BY abs(r.micros - f.micros), f.micros, f.msg_id DESC"""

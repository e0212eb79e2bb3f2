"""DuckDB reference SQL for the `messages` queries."""

from plimsoll.plans.terms_sql import (
    DRAUGHT_COLUMN_CASTS,
    MESSAGES_CTE,
    VALID_POSITION,
    is_known_sql,
    lower_median,
    has_keys_sql,
    to_utc,
)
from plimsoll.schema import MESSAGE_FIELDS

_PRESENT_KEYS = (
    "["
    + ", ".join(
        f"CASE WHEN {has_keys_sql(name)} THEN '{name}' END" for name in MESSAGE_FIELDS
    )
    + "]"
)
_FIELDS_AND_PRESENCE = ", ".join(
    f'"{name}", {has_keys_sql(name)}' for name in MESSAGE_FIELDS
)

DRAUGHT_ROWS = f"SELECT msg_id, {DRAUGHT_COLUMN_CASTS} FROM ais_messages WHERE {has_keys_sql('mmsi', 'draught')}"

IDENTIFIED_MESSAGES = (
    f"SELECT msg_id, mmsi FROM ais_messages WHERE {has_keys_sql('mmsi')}"
)

DRAUGHT_MESSAGES = (
    f"SELECT msg_id, draught FROM ais_messages WHERE {has_keys_sql('draught')}"
)

POSITIONED_MESSAGES = f"SELECT msg_id, lat, lon, timestamp FROM ais_messages WHERE {has_keys_sql('lat', 'lon', 'timestamp')}"

SUBSET_MEMBERS = f"""
SELECT 'identified' AS subset, msg_id, mmsi IS NULL AS has_nil FROM ({IDENTIFIED_MESSAGES})
UNION ALL SELECT 'draught', msg_id, draught IS NULL FROM ({DRAUGHT_MESSAGES})
UNION ALL SELECT 'positioned', msg_id, lat IS NULL OR lon IS NULL OR timestamp IS NULL FROM ({POSITIONED_MESSAGES})"""

DATES_AND_TIMESTAMPS = f"""
WITH {MESSAGES_CTE}
SELECT msg_id, string_split(timestamp, 'T')[1] AS date, make_timestamp(micros) AS event_time,
       date = strftime(event_time, '%Y-%m-%d') AS same_day
FROM messages"""

SHIP_TYPES_WITH_DEFAULT = f"""
SELECT msg_id, CASE WHEN {has_keys_sql("ship_type")} THEN ship_type ELSE 0 END AS ship_type FROM ais_messages"""

MESSAGES_WITH_DATE = f"""
SELECT msg_id, string_split(timestamp, 'T')[1] AS date, list_sort(list_distinct({_PRESENT_KEYS} || ['date'])) AS keys
FROM ais_messages"""

DESTINATIONS_WITH_DEFAULT = f"""
SELECT msg_id, CASE WHEN {has_keys_sql("destination")} THEN destination ELSE 'UNKNOWN' END AS destination,
       NOT {has_keys_sql("destination")} AS defaulted, list_sort(list_distinct({_PRESENT_KEYS} || ['destination'])) AS keys
FROM ais_messages"""

REPORTS_WITH_RUN_METADATA = f"""
SELECT msg_id, mmsi, draught, max({to_utc("received_at")}::DATE) OVER () + 1 AS run_date, 'nightly-' || run_date AS run_id
FROM ais_messages WHERE {has_keys_sql("mmsi", "draught")}"""

STAGE_COUNTS = f"""
WITH shards AS (
    SELECT count(*) AS read, count(*) FILTER ({has_keys_sql("mmsi")}) AS identified,
           count(*) FILTER ({has_keys_sql("draught")}) AS draught,
           count(*) FILTER ({has_keys_sql("mmsi", "draught")}) AS identified_draught,
           count(*) FILTER ({has_keys_sql("lat", "lon", "timestamp")}) AS positioned
    FROM ais_messages GROUP BY shard_id)
""" + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, coalesce(sum("{stage}"), 0)::BIGINT AS n_rows,
               count(*) FILTER ("{stage}" > 0) AS n_shards, count(*) FILTER ("{stage}" = 0) AS n_emptied,
               coalesce(max("{stage}"), 0) AS max_shard_rows FROM shards"""
    for stage in ("read", "identified", "draught", "identified_draught", "positioned")
)

MESSAGE_PROBLEMS = f"""
WITH {MESSAGES_CTE}
SELECT msg_id, len(problems) = 0 AS clean, problems FROM (
    SELECT msg_id, [problem FOR problem IN [
        CASE WHEN mmsi IS NULL THEN 'no_mmsi' WHEN NOT regexp_full_match(mmsi, '[0-9]{{9}}') THEN 'bad_mmsi' END,
        CASE WHEN timestamp IS NULL THEN 'no_time' WHEN micros IS NULL THEN 'bad_time'
             WHEN micros > epoch_us(received_at) THEN 'future_time' END,
        CASE WHEN {VALID_POSITION} THEN NULL WHEN {has_keys_sql("lat")} OR {has_keys_sql("lon")} THEN 'bad_position' END,
        CASE WHEN {is_known_sql("draught")} THEN NULL WHEN {has_keys_sql("draught")} THEN 'bad_draught' END
    ] IF problem IS NOT NULL] AS problems
    FROM messages)"""

DEDUPLICATED_MESSAGES = f"""
SELECT first(msg_id ORDER BY received_at, msg_id) AS msg_id, {to_utc("min(received_at)")} AS received_at, mmsi, timestamp,
       count(*) AS n_copies, {to_utc("max(received_at)")} AS last_received_at
FROM ais_messages GROUP BY {_FIELDS_AND_PRESENCE}"""

RECEIVER_DELAYS = f"""
WITH {MESSAGES_CTE}
SELECT device, {to_utc("received_at")}::DATE AS day, count(*) AS n_messages, count(*) - count(delay) AS n_no_time,
       count(*) FILTER (delay < 0) AS n_future, count(*) FILTER (delay > 3600) AS n_late,
       {lower_median("delay")} AS median_delay
FROM (SELECT *, (epoch_us(received_at) - micros) / 1e6 AS delay FROM messages) GROUP BY 1, 2"""

BUSIEST_VESSELS = """
SELECT mmsi, count(*) AS n_messages, (SELECT count(mmsi) FROM ais_messages) AS n_total
FROM ais_messages WHERE mmsi IS NOT NULL GROUP BY mmsi
HAVING count(*) * 5000 >= (SELECT count(mmsi) FROM ais_messages)"""

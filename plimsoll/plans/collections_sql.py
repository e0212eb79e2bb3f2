"""DuckDB reference SQL for the queries in `collections`."""

from plimsoll.plans.terms_sql import (
    MESSAGES_CTE,
    VALID_POSITION,
    is_known_sql,
    has_keys_sql,
    to_utc,
)

_SENTENCES = r"[line FOR line IN regexp_split_to_array(coalesce(nmea, ''), '[\r\n]') IF line <> '']"

MESSAGE_COUNT = "SELECT count(*) AS n_rows FROM ais_messages"

HISTORY_AND_FEED = """
SELECT 'history' AS source, NULL::BIGINT AS msg_id, run_date, mmsi, timestamp, date, type,
       NULL::DOUBLE AS lat, NULL::DOUBLE AS lon, draught, loaded
FROM draught_history
UNION ALL
SELECT 'feed', msg_id, NULL, mmsi, timestamp, NULL, type, lat, lon, draught::FLOAT, loaded::VARCHAR FROM ais_messages"""

NUMBERED_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT msg_id, make_timestamp(micros) AS event_time, row_number() OVER (ORDER BY micros NULLS LAST, msg_id) - 1 AS idx
FROM messages"""

REPORTS_WITH_TOKENS = f"""
SELECT *
FROM (SELECT row_number() OVER (ORDER BY msg_id) - 1 AS idx, msg_id FROM ais_messages WHERE {has_keys_sql("draught")})
JOIN (SELECT row_number() OVER (ORDER BY row_id) - 1 AS idx, row_id, value FROM sort_keys) USING (idx)"""

EVEN_SHARDS = """
SELECT row_id, value, place // 1000 AS shard_by_size, place // ceil(n / 4)::BIGINT AS shard_by_count
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS place, count(*) OVER () AS n FROM sort_keys)"""

FIRST_REPORTS = f"""
SELECT (row_number() OVER (ORDER BY m.received_at, msg_id) - 1)::INT AS position, msg_id,
       {to_utc("m.received_at")} AS received_at, mmsi, timestamp, draught
FROM ais_messages m WHERE {has_keys_sql("mmsi", "draught")} ORDER BY position LIMIT 20"""

SORTED_SHARDS = """
SELECT shard_id, row_number() OVER (PARTITION BY shard_id ORDER BY value NULLS FIRST, row_id) - 1 AS position,
       row_id, value
FROM sort_keys"""

SORTED_RUN = """
SELECT position, position // 2000 AS file_no, value
FROM (SELECT row_number() OVER (ORDER BY value NULLS FIRST) - 1 AS position, value FROM sort_keys)"""

MERGED_REPORTS = f"""
SELECT row_number() OVER (ORDER BY mmsi NULLS FIRST, timestamp NULLS FIRST, side, draught NULLS FIRST) - 1 AS position,
       *
FROM (SELECT 'left' AS side, mmsi, timestamp, draught FROM draught_history
      UNION ALL SELECT 'right', mmsi, timestamp, draught::FLOAT FROM ais_messages WHERE {has_keys_sql("mmsi", "draught")})"""

VESSEL_CHUNKS = """
SELECT mmsi, place // 1000 AS chunk_no, group_size,
       list(struct_pack(msg_id, timestamp, type, lat, lon, draught) ORDER BY msg_id) AS messages
FROM (SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY msg_id) - 1 AS place,
             count(*) OVER (PARTITION BY mmsi) AS group_size
      FROM ais_messages)
GROUP BY ALL"""

SHARD_LISTS = """
SELECT shard_id, count(*) AS n_elements, list(value ORDER BY row_id) AS elements FROM sort_keys GROUP BY shard_id"""

CHECKSUM_COUNTS = rf"""
WITH lines AS (SELECT msg_id, unnest({_SENTENCES}) AS line FROM ais_messages),
checked AS (
    SELECT msg_id, regexp_full_match(line, '![[:ascii:]]*\*[[:xdigit:]]{{2}}')
        AND list_bit_xor([0] || [unicode(line[i]) FOR i IN range(2, length(line) - 2)])
            = TRY_CAST('0x' || line[-2:] AS INT) AS sound
    FROM lines)
SELECT msg_id, count(sound)::INT AS n_sentences, (count(*) FILTER (sound))::INT AS n_sound, bool_and(sound) AS intact
FROM ais_messages LEFT JOIN checked USING (msg_id) GROUP BY msg_id"""

SENTENCES = f"""
SELECT msg_id, sentence_no::INT AS sentence_no, sentence,
       CASE WHEN len(pieces) = 7 THEN pieces[5] END AS channel, CASE WHEN len(pieces) = 7 THEN pieces[6] END AS payload
FROM (SELECT *, string_split(sentence, ',') AS pieces
      FROM (SELECT msg_id, unnest(range(len(lines))) AS sentence_no, unnest(lines) AS sentence
            FROM (SELECT msg_id, {_SENTENCES} AS lines FROM ais_messages)))"""

PAYLOAD_HEADERS = """
WITH payloads AS (SELECT msg_id, mmsi, string_split(nmea, ',')[6] AS payload FROM ais_messages WHERE nmea IS NOT NULL),
heads AS (
    SELECT *, CASE WHEN regexp_matches(payload, '^[0-W`-w]{7}') THEN list_sum([
        (unicode(payload[i]) - CASE WHEN payload[i] <= 'W' THEN 48 ELSE 56 END) * (1::BIGINT << (6 * (7 - i)))
        FOR i IN range(1, 8)])::BIGINT END AS bits
    FROM payloads)
SELECT msg_id, (bits >> 36)::INT AS raw_type, ((bits >> 34) % 4)::INT AS raw_repeat,
       printf('%09d', (bits >> 4) % 1073741824) AS raw_mmsi, raw_mmsi = mmsi AS agrees
FROM heads"""

VESSEL_SUMMARIES = f"""
SELECT mmsi, count(*) AS n_messages, list_sort(list_distinct(list(type))) AS types,
       min(lat) FILTER ({VALID_POSITION}) AS min_lat, max(lat) FILTER ({VALID_POSITION}) AS max_lat,
       min(lon) FILTER ({VALID_POSITION}) AS min_lon, max(lon) FILTER ({VALID_POSITION}) AS max_lon,
       avg(draught) FILTER ({is_known_sql("draught")}) AS mean_draught
FROM ais_messages GROUP BY mmsi"""

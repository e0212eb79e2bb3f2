"""DuckDB reference SQL for the queries in `draught`."""

from plimsoll.plans.terms_sql import (
    DRAUGHT_COLUMN_CASTS,
    DRAUGHT_COLUMN_LIST,
    EVENT_MICROS,
    SERIES_CTE,
    is_known_sql,
    lower_median,
    has_keys_sql,
    to_utc,
)

_RUN_DATE = f"{to_utc('received_at')}::DATE + 1 AS run_date"

BACKFILLED_DATES = f"""
WITH fresh AS (SELECT {_RUN_DATE}, mmsi, draught::FLOAT AS draught FROM ais_messages WHERE {has_keys_sql("mmsi", "draught")})
SELECT run_date, replaced, count(*) AS n_rows, count(DISTINCT mmsi) AS n_vessels,
       max(draught) FILTER ({is_known_sql("draught")}) AS max_draught
FROM (SELECT *, true AS replaced FROM fresh
      UNION ALL SELECT run_date, mmsi, draught, false FROM draught_history ANTI JOIN fresh USING (run_date))
GROUP BY ALL"""

MERGED_HISTORY = f"""
WITH incoming AS (
    SELECT {_RUN_DATE}, {DRAUGHT_COLUMN_CASTS} FROM ais_messages m
    WHERE m.mmsi IS NOT NULL AND m.timestamp IS NOT NULL AND {has_keys_sql("draught")}
    QUALIFY msg_id = max(msg_id) OVER (PARTITION BY m.mmsi, m.timestamp))
SELECT 'updated' AS action, * FROM incoming SEMI JOIN draught_history USING (mmsi, timestamp)
UNION ALL SELECT 'inserted', * FROM incoming ANTI JOIN draught_history USING (mmsi, timestamp)
UNION ALL SELECT 'kept', run_date, {DRAUGHT_COLUMN_LIST} FROM draught_history ANTI JOIN incoming USING (mmsi, timestamp)"""

DISTINCT_HISTORY = f"""
SELECT make_timestamp({EVENT_MICROS})::DATE AS day, min(run_date) AS first_run, max(run_date) AS last_run,
       count(*) AS n_copies, {DRAUGHT_COLUMN_LIST}
FROM draught_history GROUP BY ALL"""

VESSEL_REGISTER = f"""
WITH reports AS (
    SELECT mmsi, {EVENT_MICROS} AS micros, 0 AS source, ship_type, length, draught FROM draught_history
    UNION ALL SELECT mmsi, {EVENT_MICROS}, 1, ship_type, length, draught FROM ais_messages)
SELECT mmsi, make_timestamp(min(micros)) AS first_seen, make_timestamp(max(micros)) AS last_seen,
       last(ship_type ORDER BY micros, source, ship_type) FILTER (ship_type > 0) AS ship_type,
       (last(length ORDER BY micros, source, length) FILTER ({is_known_sql("length")}))::FLOAT AS length,
       (last(draught ORDER BY micros, source, draught) FILTER ({is_known_sql("draught")}))::FLOAT AS draught
FROM reports WHERE mmsi IS NOT NULL AND micros IS NOT NULL GROUP BY mmsi"""

IDENTITY_GROUPS = """
WITH RECURSIVE links AS (
    SELECT * FROM (SELECT mmsi, eu_id FROM ais_messages UNION SELECT mmsi, eu_id FROM draught_history)
    WHERE regexp_full_match(mmsi, '[0-9]{9}') AND regexp_full_match(eu_id, '[0-9]{8}') AND eu_id <> '00000000'),
reachable(origin, mmsi) AS (
    SELECT mmsi, mmsi FROM links
    UNION SELECT origin, b.mmsi FROM reachable r JOIN links a ON a.mmsi = r.mmsi JOIN links b ON b.eu_id = a.eu_id)
SELECT origin AS mmsi, min(l.mmsi) AS group_id, count(DISTINCT l.mmsi) AS n_mmsi, count(DISTINCT eu_id) AS n_hulls
FROM reachable r JOIN links l ON l.mmsi = r.mmsi GROUP BY origin"""

DAILY_DRAUGHT = f"""
SELECT mmsi, date, count(*) AS n_reports, count(depth) AS n_known,
       min(depth) AS min_draught, max(depth) AS max_draught, avg(depth) AS mean_draught
FROM (SELECT *, CASE WHEN {is_known_sql("draught")} THEN draught END AS depth FROM draught_history) GROUP BY ALL"""

DRAUGHT_PERIODS = f"""
WITH {SERIES_CTE},
compared AS (
    SELECT mmsi, micros, draught, lag(draught) OVER vessel AS previous, row_number() OVER vessel AS place,
           count(*) OVER (PARTITION BY mmsi) AS n
    FROM soundings WINDOW vessel AS (PARTITION BY mmsi ORDER BY micros))
SELECT mmsi, make_timestamp(micros) AS valid_from, make_timestamp(lead(micros) OVER starts) AS valid_to, draught,
       coalesce(lead(place) OVER starts, n + 1) - place AS n_readings, draught - previous AS change
FROM compared WHERE draught IS DISTINCT FROM previous WINDOW starts AS (PARTITION BY mmsi ORDER BY micros)"""

DRAUGHT_OUTLIERS = f"""
WITH reports AS (SELECT msg_id, mmsi, draught FROM ais_messages WHERE {is_known_sql("draught")})
SELECT *, CASE WHEN draught > median_draught THEN 'high' ELSE 'low' END AS direction
FROM reports JOIN (SELECT mmsi, {lower_median("draught")} AS median_draught FROM reports GROUP BY mmsi) USING (mmsi)
WHERE draught > 4 * median_draught OR draught < median_draught / 4"""

FIXES_WITH_DRAUGHT = f"""
WITH {SERIES_CTE}
SELECT f.msg_id, f.mmsi, make_timestamp(f.micros) AS event_time, s.msg_id AS reading_id, s.draught,
       (f.micros - s.micros) / 1e6 AS age_seconds
FROM fixes f ASOF LEFT JOIN soundings s ON f.mmsi = s.mmsi AND f.micros >= s.micros"""

"""DuckDB reference SQL for the `ingest` queries that do not decode files."""

from plimsoll.plans.terms_sql import to_utc

_FOLDER_CTE = f"""
folder AS (
    SELECT file_name, {to_utc("mtime")} AS mtime, length(hex(content)) // 2 AS size_bytes
    FROM feed_files WHERE content IS NOT NULL)"""

_POLLS_CTE = f"""
listings AS (
    SELECT {to_utc("polled_at")} AS polled_at, file_name, {to_utc("mtime")} AS mtime, size_bytes FROM folder_listings),
polls AS (
    SELECT polled_at, lag(max(mtime), 1, TIMESTAMP '1970-01-01') OVER (ORDER BY polled_at) AS mark_before,
           max(mtime) AS mark_after, first(file_name ORDER BY mtime DESC, file_name) AS newest_file,
           polled_at = max(polled_at) OVER () AS is_last
    FROM listings GROUP BY polled_at),
seen AS (SELECT *, mtime > mark_before AND mtime < mark_after AS taken FROM listings JOIN polls USING (polled_at))"""

FILE_STATUS = f"""
WITH {_FOLDER_CTE}
SELECT *,
       CASE WHEN epoch_us(mtime) / 1e6 <= (SELECT coalesce(arg_max(mtime, line_no), 0) FROM progress_marks) THEN 'done'
            WHEN mtime = max(mtime) OVER () THEN 'held' ELSE 'due' END AS status,
       row_number() OVER (ORDER BY mtime DESC, file_name) = 1 AS is_newest
FROM folder"""

NEWEST_FILE = (
    f"SELECT file_name, mtime, size_bytes FROM ({FILE_STATUS}) WHERE is_newest"
)

DUE_FILES = (
    f"SELECT file_name, mtime, size_bytes FROM ({FILE_STATUS}) WHERE status = 'due'"
)

INGESTED_VERSIONS = f"""
WITH {_POLLS_CTE}
SELECT file_name, mtime, min(polled_at) AS taken_at, arg_min(size_bytes, polled_at) AS size_bytes,
       row_number() OVER (PARTITION BY file_name ORDER BY min(polled_at))::INT AS read_no
FROM seen WHERE mtime < mark_after GROUP BY file_name, mtime"""

RUNS_BY_WATERMARK = f"""
WITH {_POLLS_CTE}
SELECT polled_at, mark_before, mark_after, newest_file, count(*) AS n_listed, count(*) FILTER (taken) AS n_taken,
       coalesce(sum(size_bytes) FILTER (taken), 0)::BIGINT AS bytes_taken
FROM seen GROUP BY 1, 2, 3, 4"""

MISSED_FILES = f"""
WITH {_POLLS_CTE},
final AS (SELECT * FROM seen QUALIFY polled_at = max(polled_at) OVER (PARTITION BY file_name))
SELECT file_name, f.mtime, f.size_bytes,
       CASE WHEN f.is_last AND f.mtime = f.mark_after THEN 'waiting'
            WHEN bool_or(s.mtime = f.mtime AND s.mtime = s.mark_after) THEN 'newest' ELSE 'late' END AS reason,
       bool_or(s.taken) AS read_before, f.is_last AS still_listed
FROM final f JOIN seen s USING (file_name)
GROUP BY file_name, f.mtime, f.size_bytes, f.is_last, f.mark_after
HAVING NOT bool_or(s.taken AND s.mtime = f.mtime)"""

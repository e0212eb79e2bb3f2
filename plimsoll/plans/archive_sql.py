"""DuckDB reference SQL for the queries in `archive` that do not decode files."""

from plimsoll.plans.terms_sql import has_keys_sql
from plimsoll.schema import MESSAGE_FIELDS

_ENCODED_BYTES = {
    "boolean": "1",
    "double": "9",
    "int": (
        "CASE WHEN {0} BETWEEN -32 AND 127 THEN 1 WHEN {0} BETWEEN -128 AND 255 THEN 2"
        " WHEN {0} BETWEEN -32768 AND 65535 THEN 3 ELSE 5 END"
    ),
    "string": (
        "strlen({0}) + CASE WHEN strlen({0}) < 32 THEN 1 WHEN strlen({0}) < 256 THEN 2"
        " WHEN strlen({0}) < 65536 THEN 3 ELSE 5 END"
    ),
}


def _entry_bytes_sql(name: str, dtype: str) -> str:
    value_bytes = _ENCODED_BYTES[dtype].format(f'"{name}"')
    return f'{has_keys_sql(name)}::INT * ({1 + len(name)} + CASE WHEN "{name}" IS NULL THEN 1 ELSE {value_bytes} END)'


_ENTRY_COUNT = " + ".join(f"{has_keys_sql(name)}::INT" for name in MESSAGE_FIELDS)
_NIL_COUNT = " + ".join(
    f'({has_keys_sql(name)} AND "{name}" IS NULL)::INT' for name in MESSAGE_FIELDS
)
_ENTRY_BYTES = " + ".join(
    _entry_bytes_sql(name, dtype) for name, dtype in MESSAGE_FIELDS.items()
)

SHARD_FILE_SIZES = f"""
SELECT shard_id, 'ais-' || (row_number() OVER (ORDER BY shard_id) - 1) || '.msgpack' AS out_file, count(*) AS n_records,
       sum(pairs)::BIGINT AS n_pairs, sum(nils)::BIGINT AS n_nil,
       sum(CASE WHEN pairs < 16 THEN 1 ELSE 3 END + pair_bytes)::BIGINT AS n_bytes
FROM (SELECT shard_id, {_ENTRY_COUNT} AS pairs, {_NIL_COUNT} AS nils, {_ENTRY_BYTES} AS pair_bytes FROM ais_messages)
GROUP BY shard_id"""

COPY_FILE_NAMES = """
SELECT *, 'testout.' || file_no || '.msgpack' AS out_file
FROM (SELECT file_name, row_number() OVER (ORDER BY file_name) - 1 AS file_no FROM feed_files)"""

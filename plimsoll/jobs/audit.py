"""Write an audit record that briefly summarizes the input of a draught run."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, struct

from plimsoll.functions.time import SECOND
from plimsoll.operators.messages import (
    DRAUGHT_REPORT_KEYS,
    IDENTIFIED_KEYS,
    label_subsets,
)
from plimsoll.schema import DRAUGHT_FIELDS, pick
from plimsoll.sources.catalog import Catalog
from plimsoll.sources.msgpack.decode import decode_as_text
from plimsoll.sources.msgpack.scan import ScanSpec, read_records
from plimsoll.sources.progress import write_csv

_MESSAGE_SUBSETS = {
    "first_identified": IDENTIFIED_KEYS,
    "first_draught": DRAUGHT_REPORT_KEYS,
}
_LIKELY_FILES = 16


def write_audit(
    catalog: Catalog, path: str, listing: Catalog | None = None
) -> DataFrame:
    """Overwrite the audit CSV and return its items (at most three) as a DataFrame.

    The first line is the newest file in `listing` (default: `catalog`) with its modification time in epoch
    seconds. It is followed by the first message with a vessel id and the first draught report, in full.
    """
    # Messages are ordered by file name, so finding a draught report in the first few files determines
    # both items. Fall back to a full scan only if those files contain none.
    for search_catalog in (catalog.leading(_LIKELY_FILES), catalog):
        items_df = _get_first_messages(search_catalog)
        audit_table = items_df.toArrow()
        rows_by_item = {row["item"]: row for row in audit_table.to_pylist()}
        if "first_draught" in rows_by_item or catalog.n_files <= _LIKELY_FILES:
            break

    lines = [
        [decode_as_text(rows_by_item[item]["record"])]
        for item in _MESSAGE_SUBSETS
        if item in rows_by_item
    ]
    _, newest_path, newest_name, newest_micros = (listing or catalog).summary()
    if newest_path:
        lines.insert(0, [newest_path, newest_micros / SECOND])
        newest_row = {
            "item": "newest_file",
            "path": newest_path,
            "file_name": newest_name,
            "mtime": newest_micros,
        }
        audit_table = pa.concat_tables(
            [pa.Table.from_pylist([newest_row], audit_table.schema), audit_table]
        )
    write_csv(path, lines)
    return items_df.sparkSession.createDataFrame(
        audit_table, items_df.schema.toNullable()
    )


def _get_first_messages(catalog: Catalog) -> DataFrame:
    fields = pick(DRAUGHT_FIELDS, "mmsi", "timestamp", "draught")
    columns = ["record", "nil_keys", "unconverted_keys"]
    scan = ScanSpec(
        fields, columns, require=IDENTIFIED_KEYS, carry=["file_name", "path", "mtime"]
    )
    # A key counts as present regardless of its value, so treat failed conversions as nil.
    messages_df = read_records(catalog, scan).withColumn(
        "nil_keys", concat("nil_keys", "unconverted_keys")
    )
    return (
        label_subsets(messages_df, _MESSAGE_SUBSETS)
        .groupBy(col("subset").alias("item"))
        .agg(
            F.min(struct("file_name", "path", "pos", "mtime", *fields, "record")).alias(
                "first"
            )
        )
        .select("item", "first.*")
    )

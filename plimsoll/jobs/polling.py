"""Track incremental ingestion of a folder using only its polled file listings.

Both jobs accept any number of polls at once and process them in chronological order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from plimsoll.functions.time import epoch_seconds
from plimsoll.operators.arrivals import (
    summarize_watermark_runs,
    find_versions_to_ingest,
)
from plimsoll.sources.progress import load_watermark, save_watermark
from plimsoll.sources.store import StoredTable
from plimsoll.workspace import materialize_with_metrics


def ingest_file_versions(listings: DataFrame, folder: str) -> DataFrame:
    """Append the file versions ingested by these polls to the table in `folder`, and return the table."""
    table = StoredTable(listings.sparkSession, folder)
    table.append(
        find_versions_to_ingest(listings, table.read() if table.exists() else None)
    )
    return table.read()


def advance_watermark(listings: DataFrame, watermark_path: str) -> DataFrame:
    """Summarize what each poll ingests past the saved watermark, and only then save the last poll's watermark."""
    runs, last_poll = materialize_with_metrics(
        summarize_watermark_runs(listings, load_watermark(watermark_path)),
        file_name=max_by("newest_file", "polled_at"),
        mark=max_by(epoch_seconds("mark_after"), "polled_at"),
    )
    if last_poll["mark"] is not None:
        save_watermark(watermark_path, last_poll["file_name"], last_poll["mark"])
    return runs

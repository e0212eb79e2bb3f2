"""Backfill, upsert into and compact the draught history table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    date_add,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from plimsoll.functions.fields import positive_or_null
from plimsoll.functions.time import parse_timestamp, to_utc_date
from plimsoll.operators.messages import (
    DRAUGHT_REPORT_KEYS,
    DRAUGHT_KEYS,
    as_draught_rows,
    filter_has_keys,
)
from plimsoll.schema import DRAUGHT_COLUMNS, to_ddl
from plimsoll.sources import files
from plimsoll.sources.progress import Run
from plimsoll.sources.store import StoredTable

REPORT_KEY = ["mmsi", "timestamp"]


def nightly_run_date() -> Column:
    """Return the `run_date` of the nightly run that loads a message: the UTC day after `received_at`."""
    return date_add(to_utc_date("received_at"), 1).alias("run_date")


def overwrite_run_date_partitions(
    df: DataFrame, table_path: str, run_id: str | None = None
) -> str:
    """Overwrite only the `run_date` partitions present in `df`, and return the run id."""
    run_id = Run.labelled(run_id=run_id).run_id
    with_run_id = df.withColumn("run_id", lit(run_id)).hint("rebalance", "run_date")
    with_run_id.write.option("partitionOverwriteMode", "dynamic").parquet(
        files.qualify_path(table_path), "overwrite", "run_date"
    )
    return run_id


def backfill(
    messages: DataFrame, table_path: str, run_id: str | None = None
) -> DataFrame:
    """Overwrite the run dates covered by `messages`, and return a summary of every run date in the table."""
    run_id = overwrite_run_date_partitions(
        as_draught_rows(
            filter_has_keys(messages, DRAUGHT_REPORT_KEYS), nightly_run_date()
        ),
        table_path,
        run_id,
    )
    reader = messages.sparkSession.read.schema(
        f"{to_ddl(DRAUGHT_COLUMNS)}, run_id string, run_date date"
    )
    return (
        reader.parquet(
            *([files.escape_glob(table_path)] if files.is_folder(table_path) else [])
        )
        .groupBy("run_date")
        .agg(
            bool_or(col("run_id").eqNullSafe(run_id)).alias("replaced"),
            count("*").alias("n_rows"),
            count_distinct("mmsi").alias("n_vessels"),
            F.max(positive_or_null("draught")).alias("max_draught"),
        )
    )


def create_history_table(history: DataFrame, folder: str) -> None:
    """Create a draught table that `merge_reports` can update."""
    table = StoredTable(history.sparkSession, folder, "run_date")
    table.replace(
        table.gathered(history.selectExpr("'kept' AS action", "0 AS merge_no", "*"))
    )


def merge_reports(
    messages: DataFrame, folder: str, quarantine_folder: str
) -> DataFrame:
    """Upsert draught messages into the history table, rewriting only the affected `run_date` partitions.

    The last message received for each MMSI and raw timestamp replaces all existing rows with that key.
    Messages missing either are quarantined. Returns the table with the `action` that this
    merge took on each row: `inserted`, `updated` or `kept`.
    """
    spark = messages.sparkSession
    reports = filter_has_keys(messages, DRAUGHT_KEYS).select("*", nightly_run_date())
    has_key = isnotnull("mmsi") & isnotnull("timestamp")
    StoredTable(spark, quarantine_folder, "run_date").upsert(
        reports.filter(~has_key), ["msg_id"]
    )

    table = StoredTable(spark, folder, "run_date")
    existing_keys = table.read().select(*REPORT_KEY, "run_date").distinct()
    merge_no = table.version() + 1
    incoming, incoming_dates = table.stage(
        as_draught_rows(reports.filter(has_key), "msg_id", "run_date")
        .groupBy(*REPORT_KEY)
        .agg(max_by(struct("run_date", *DRAUGHT_COLUMNS), "msg_id").alias("report"))
        .select("report.*")
    )
    matched_keys, matched_dates = table.stage(
        existing_keys.join(incoming, REPORT_KEY, "left_semi")
    )
    updates = matched_keys.select(
        *REPORT_KEY, lit("updated").alias("action")
    ).distinct()
    upserts = incoming.join(updates, REPORT_KEY, "left").fillna({"action": "inserted"})
    unchanged = table.read(incoming_dates | matched_dates).join(
        matched_keys, REPORT_KEY, "left_anti"
    )
    columns = table.read().columns
    merged = unchanged.unionByName(
        upserts.withColumn("merge_no", lit(merge_no))
    ).select(*columns)
    table.replace_partitions(merged, incoming_dates | matched_dates)

    action = when(col("merge_no") == merge_no, col("action")).otherwise("kept")
    return table.read().withColumn("action", action).drop("merge_no")


def compact_history(history: DataFrame, folder: str) -> DataFrame:
    """Deduplicate the history, write it partitioned by event date, and return the table."""
    table = StoredTable(history.sparkSession, folder, "day")
    deduplicated = (
        history.groupBy(*DRAUGHT_COLUMNS)
        .agg(
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
            count("*").alias("n_copies"),
        )
        .select(
            to_utc_date(parse_timestamp()).alias("day"),
            "first_run",
            "last_run",
            "n_copies",
            *DRAUGHT_COLUMNS,
        )
    )
    table.replace(table.gathered(deduplicated))
    return table.read()

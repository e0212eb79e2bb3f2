"""Incrementally extract draught reports from complete files as they arrive in a directory.

The stream reads an arrivals table rather than the directory itself. Spark's built-in file source would
skip certain file names and old files, and would keep the name of every file ever seen in memory.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, unix_millis

from plimsoll.functions.time import to_utc_date
from plimsoll.jobs.draught import read_draught_table, write_run
from plimsoll.sources import files
from plimsoll.sources.catalog import CATALOG_SCHEMA, Catalog, Source, list_files
from plimsoll.sources.progress import Run
from plimsoll.streaming.runner import drain


def stream_draught(
    spark: SparkSession,
    source: Source,
    table_path: str,
    files_per_batch: int = 1_000_000,
) -> DataFrame:
    """Ingest the files added since the last run, regardless of age, and return the full table.

    Each file is read once, so it must be complete on arrival. For files that are appended to, use
    `jobs.draught.ingest_new_files`.
    """
    state_dir = f"{files.qualify_path(table_path)}/_stream"
    register_new_files(spark, source, f"{state_dir}/arrivals", files_per_batch)
    reader = spark.readStream.schema(CATALOG_SCHEMA).option("maxFilesPerTrigger", 1)
    # In a stream, current_timestamp() is the batch start time, which is restored on replay. A replayed
    # batch therefore gets the same labels and overwrites its own output, even on a different day.
    arrivals = reader.parquet(files.escape_glob(f"{state_dir}/arrivals")).withColumn(
        "started", current_timestamp()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        catalog = Catalog.of(batch_df)
        if catalog.n_files:
            run_date, started_ms = catalog.files.select(
                to_utc_date("started"), unix_millis("started")
            ).first()
            write_run(
                catalog,
                table_path,
                Run.labelled(run_date, f"batch-{batch_id}-{started_ms}"),
            )

    drain(arrivals, state_dir, process_batch)
    return read_draught_table(spark, table_path)


def register_new_files(
    spark: SparkSession, source: Source, arrivals_path: str, files_per_batch: int
) -> None:
    """Append unregistered, non-empty files to the arrivals table, writing one Parquet file per batch."""
    files.make_folder(arrivals_path)
    registered = spark.read.schema(CATALOG_SCHEMA).parquet(
        files.escape_glob(arrivals_path)
    )
    unregistered = Catalog.of(
        list_files(spark, source)
        .files.filter("size_bytes > 0")
        .join(registered, "file_name", "left_anti")
    )
    if unregistered.n_files:
        unregistered.files.repartition(
            math.ceil(unregistered.n_files / files_per_batch)
        ).write.parquet(arrivals_path, mode="append")

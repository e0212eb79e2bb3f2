"""Extract draught reports from raw message files into a typed Parquet table.

The table has one partition per run, `run_date=.../run_id=...`, so runs on the same day do not
overwrite each other and a rerun replaces only its own output. Messages are decoded, filtered and
written in one stage, without a shuffle.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from plimsoll.functions.time import SECOND
from plimsoll.jobs.audit import write_audit
from plimsoll.jobs.outcome import Outcome, new_fault_report_path
from plimsoll.operators.arrivals import filter_modified_between
from plimsoll.operators.messages import DRAUGHT_REPORT_KEYS, as_draught_rows
from plimsoll.schema import DRAUGHT_COLUMNS, DRAUGHT_FIELDS, to_ddl
from plimsoll.sources import files
from plimsoll.sources.catalog import Catalog, Source, list_files
from plimsoll.sources.msgpack.scan import ScanSpec, read_records
from plimsoll.sources.progress import (
    FileBatch,
    ProcessedFileLog,
    Run,
    RunDate,
    advancing_mark,
    load_watermark,
)
from plimsoll.workspace import new_output_path, materialize

TABLE_SCHEMA = f"file_name string, pos bigint, run_no int, {to_ddl(DRAUGHT_COLUMNS)}, run_date date, run_id string"


def extract_draught(
    spark: SparkSession,
    source: Source,
    table: str,
    audit_path: str | None = None,
    run_date: RunDate = None,
    run_id: str | None = None,
) -> Outcome:
    """Extract draught reports from the given files without updating ingestion progress.

    By default `run_id` is derived from the paths, so extracting the same files again on
    the same day overwrites the previous output.
    """
    catalog = list_files(spark, source)
    outcome = write_run(
        catalog, table, Run.labelled(run_date, run_id or _fingerprint_catalog(catalog))
    )
    if audit_path and catalog.n_bytes:
        write_audit(catalog, audit_path)
    return outcome


def ingest_since_watermark(
    spark: SparkSession,
    folder: Source,
    table: str,
    progress_path: str,
    audit_path: str,
    run_date: RunDate = None,
) -> Outcome | None:
    """Ingest files modified since the saved watermark, except the newest. Return None if none qualify.

    The watermark advances to the latest ingested file, so deferred files remain pending. Late-arriving
    files with an older modification time are never ingested; use `ingest_new_files` in that case.
    """
    if (
        files.resolve_filesystem(audit_path)[1]
        == files.resolve_filesystem(progress_path)[1]
    ):
        raise ValueError(
            "The audit would overwrite the progress record; give each its own path."
        )
    listing = list_files(spark, folder)
    cutoff_seconds = (listing.summary().newest_micros or 0) / SECOND
    pending = Catalog.of(
        filter_modified_between(
            listing.files, load_watermark(progress_path), cutoff_seconds
        )
    )
    if not pending.n_files:
        return None
    summary = pending.summary()
    with advancing_mark(
        progress_path, summary.newest_path, summary.newest_micros / SECOND, run_date
    ) as run:
        outcome = write_run(pending, table, run)
        write_audit(pending, audit_path, listing)
    return outcome


def ingest_new_files(
    spark: SparkSession,
    folder: Source,
    table: str,
    ledger_folder: str,
    hold_newest: bool = True,
    run_date: RunDate = None,
) -> Outcome:
    """Ingest all unprocessed files, regardless of age.

    If the previous run was interrupted, retry it with the same files and defer newer ones to the
    next run. Disable `hold_newest` to drain a folder that is no longer being written to.
    """
    file_log = ProcessedFileLog(spark, ledger_folder)
    batch = file_log.begin(folder, hold_newest, run_date)
    outcome = write_batch(batch, table)
    file_log.commit(batch)
    return outcome


def write_batch(batch: FileBatch, table: str) -> Outcome:
    """Write the draught rows for a batch from the processed-file log."""
    return write_run(batch.catalog, table, batch.run, batch.run_no)


def write_run(
    catalog: Catalog, table: str, run: Run, run_no: int | None = None
) -> Outcome:
    """Write the catalog's draught rows as one run. If no file has content, the table is unchanged.

    Existing output from the same run stays in place until the new output is complete.
    """
    spark = catalog.files.sparkSession
    table = files.qualify_path(table)
    report_path = (
        new_fault_report_path(table)
        if catalog.n_bytes
        else new_output_path(spark, "faults")
    )
    messages_df = read_records(
        catalog,
        ScanSpec(DRAUGHT_FIELDS, require=DRAUGHT_REPORT_KEYS, report=report_path),
    )
    draught_df = as_draught_rows(
        messages_df, "file_name", "pos", lit(run_no).cast("int").alias("run_no")
    )
    if catalog.n_bytes:
        _write_run_partition(draught_df, table, run)
        reader = spark.read.schema(TABLE_SCHEMA).option("basePath", table)
        result_df = reader.parquet(files.escape_glob(run.folder(table)))
    else:
        # Run the scan anyway so that missing files are reported.
        result_df = run.stamp(materialize(draught_df))
    return Outcome(catalog, report_path, result_df).logged("Draught extraction")


def read_draught_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the rows of all runs, or return an empty DataFrame if nothing has been written yet."""
    return spark.read.schema(TABLE_SCHEMA).parquet(
        *([files.escape_glob(table)] if files.is_folder(table) else [])
    )


def _write_run_partition(df: DataFrame, table: str, run: Run) -> None:
    if not files.exists(run.folder(table)):
        df.write.parquet(run.folder(table))
        return
    # Dynamic overwrite replaces a partition only on job commit, and only if there are new rows for it.
    observation = Observation()
    writer = run.stamp(df.observe(observation, count("*").alias("n_rows"))).write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        table, "overwrite", ["run_date", "run_id"]
    )
    if not observation.get["n_rows"]:
        df.limit(0).write.parquet(run.folder(table), "overwrite")


def _fingerprint_catalog(catalog: Catalog) -> str:
    paths_hash = catalog.summary().paths_hash or 0
    return f"files-{paths_hash % 2**64:016x}"

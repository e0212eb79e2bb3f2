"""Queries that extract draught reports from raw files and track incremental ingestion progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from plimsoll.jobs import draught, polling
from plimsoll.jobs.audit import write_audit
from plimsoll.operators import arrivals
from plimsoll.plans.feed import feed_files, restore_feed_folder
from plimsoll.schema import DRAUGHT_COLUMNS
from plimsoll.sources import catalog
from plimsoll.sources.progress import save_watermark
from plimsoll.sources.tables import read_table
from plimsoll.workspace import new_output_path


def extract_draught(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract draught reports from all raw files and return the rows written for today's run."""
    output_dir = new_output_path(spark, "draught")
    result = draught.extract_draught(
        spark,
        feed_files(spark, data_dir),
        f"{output_dir}/table",
        f"{output_dir}/audit.csv",
    )
    return result.rows.select("file_name", "pos", *DRAUGHT_COLUMNS)


def ingest_draught(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the next incremental load from the saved watermark and return the ingested draught reports."""
    output_dir = new_output_path(spark, "ingest")
    table_path = f"{output_dir}/table"
    progress_path = f"{output_dir}/progress.csv"
    save_watermark(progress_path, *_read_last_watermark(spark, data_dir))
    draught.ingest_since_watermark(
        spark,
        restore_feed_folder(spark, data_dir),
        table_path,
        progress_path,
        f"{output_dir}/audit.csv",
    )
    return draught.read_draught_table(spark, table_path).select(
        "file_name", "pos", *DRAUGHT_COLUMNS
    )


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return audit records for the feed's newest file, first identified message and first draught report."""
    audit_records = write_audit(
        feed_files(spark, data_dir), f"{new_output_path(spark, 'audit')}/audit.csv"
    )
    return audit_records.select(
        "item", "file_name", "mtime", "pos", "mmsi", "timestamp", "draught"
    )


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed files with their ingestion status: `done`, `due` or `held`."""
    listing = catalog.list_files(spark, restore_feed_folder(spark, data_dir)).files
    return arrivals.with_status(listing, _read_last_watermark(spark, data_dir)[1]).drop(
        "path"
    )


def newest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently modified feed file."""
    return catalog.newest_file(_read_feed_listing(spark, data_dir))


def filter_mtime_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed files modified strictly after the saved watermark and strictly before the newest file."""
    listing = _read_feed_listing(spark, data_dir)
    return arrivals.filter_modified_between(
        listing,
        _read_last_watermark(spark, data_dir)[1],
        arrivals.get_latest_mtime(listing) or 0.0,
    )


def unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file version ingested from a live folder, with the poll that picked it up."""
    return polling.ingest_file_versions(
        read_table(spark, data_dir, "folder_listings"), new_output_path(spark, "taken")
    )


def checkpoint_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what each poll ingests when progress is tracked by a single modification-time watermark."""
    progress_path = f"{new_output_path(spark, 'progress')}/mark.csv"
    return polling.advance_watermark(
        read_table(spark, data_dir, "folder_listings"), progress_path
    )


def missed_files_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were skipped or only partially read under a modification-time watermark."""
    return arrivals.find_files_missed_by_watermark(
        read_table(spark, data_dir, "folder_listings")
    )


def _read_last_watermark(spark: SparkSession, data_dir: str) -> tuple[str, float]:
    last_row = (
        read_table(spark, data_dir, "progress_marks").orderBy(desc("line_no")).first()
    )
    return (last_row.file_name, last_row.mtime) if last_row else ("", 0.0)


def _read_feed_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    existing_files = read_table(spark, data_dir, "feed_files").filter(
        "content IS NOT NULL"
    )
    return existing_files.selectExpr(
        "file_name", "mtime", "bigint(length(content)) AS size_bytes"
    )

"""Queries over the raw message files stored in the `feed_files` table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from plimsoll.functions.paths import format_numbered_path
from plimsoll.jobs import archive, inspection, loading, sorting, typed
from plimsoll.operators.collections import zip_with_index
from plimsoll.plans.feed import feed_files, restore_feed_folder
from plimsoll.schema import DRAUGHT_FIELDS, MESSAGE_FIELDS, pick
from plimsoll.sources.msgpack.scan import ScanSpec, read_records
from plimsoll.sources.tables import read_messages, read_table
from plimsoll.workspace import new_output_path

log = logging.getLogger(__name__)

COPY_NAME_TEMPLATE = "testout.%s.msgpack"

# The vessel id plus the receiver metadata fields added to a message.
RECEIVER_FIELDS = {
    "mmsi": "string",
    "signal": "struct<dbm: int, slots: array<int>, ok: boolean>",
    "data": "binary",
    "uptime_ns": "bigint",
}


def read_msgpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from fully valid files without a schema, and report the rejected files."""
    scan_spec = ScanSpec(
        columns=["kind", "n_bytes", "keys"],
        on_fault="reject",
        report=_get_fault_folder(spark),
    )
    return read_records(feed_files(spark, data_dir), scan_spec)


def read_msgpack_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each file up to its first error, returning the main fields and which were nil or failed to convert."""
    fields = pick(MESSAGE_FIELDS, "mmsi", "timestamp", "type", "lat", "lon", "draught")
    scan_spec = ScanSpec(
        fields,
        ["kind", "nil_keys", "unconverted_keys"],
        report=_get_fault_folder(spark),
    )
    return read_records(feed_files(spark, data_dir), scan_spec)


def read_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw message's struct, array and binary fields and round-trip them through new files."""
    return typed.rewrite_typed(
        spark,
        restore_feed_folder(spark, data_dir),
        new_output_path(spark, "typed"),
        RECEIVER_FIELDS,
    ).rows


def verify_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each file is readable and any errors found."""
    return inspection.verify_files(spark, feed_files(spark, data_dir)).drop("path")


def read_msgpack_chunked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the byte range of each 1000-record chunk in each file."""
    chunks = inspection.index_chunks(spark, feed_files(spark, data_dir), 1000)
    return chunks.select(
        "file_name", "chunk_no", "n_records", "byte_offset", "n_bytes", "n_identified"
    )


def archive_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys in the raw messages by value type and frequency."""
    return inspection.profile_keys(spark, feed_files(spark, data_dir))


def archive_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw messages to a typed Parquet table partitioned by day, and read it back."""
    fields = pick(MESSAGE_FIELDS, "mmsi", "timestamp", "type", "lat", "lon") | pick(
        DRAUGHT_FIELDS, "draught"
    )
    return loading.convert_archive_to_parquet(
        spark, feed_files(spark, data_dir), fields, new_output_path(spark, "loaded")
    ).rows


def filter_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the messages that report a draught to new files with all fields intact, and read them back."""
    output_files = archive.filter_archive(
        spark, feed_files(spark, data_dir), new_output_path(spark, "filtered")
    ).written
    records = read_records(
        output_files,
        ScanSpec(pick(DRAUGHT_FIELDS, "mmsi", "draught"), ["record"], on_fault="fail"),
    )
    return records.selectExpr("file_name AS out_file", "record", "mmsi", "draught")


def copy_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each file's valid records to a numbered output file and return the manifest."""
    pattern = f"{new_output_path(spark, 'copies')}/{COPY_NAME_TEMPLATE}"
    return archive.copy_archive(
        spark, feed_files(spark, data_dir), pattern
    ).rows.selectExpr(
        "source_name AS file_name",
        "file_name AS out_file",
        "n_records",
        "size_bytes AS n_bytes",
        "sha256",
    )


def format_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output name for each file, as a dry run of `copy_archive`."""
    indexed_df = zip_with_index(
        read_table(spark, data_dir, "feed_files").select("file_name"),
        ["file_name"],
        "file_no",
    )
    return indexed_df.withColumn(
        "out_file", format_numbered_path(COPY_NAME_TEMPLATE, "file_no")
    )


def write_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feed into files of 2000 records, preserving order, and return the manifest."""
    pattern = f"{new_output_path(spark, 'compacted')}/{archive.MESSAGE_FILE_PATTERN}"
    manifest = archive.compact_archive(
        spark, feed_files(spark, data_dir), pattern, 2000
    ).rows
    return manifest.selectExpr(
        "file_no",
        "n_records",
        "size_bytes AS n_bytes",
        "first_file",
        "first_pos",
        "sha256",
    )


def write_msgpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the decoded messages as one MessagePack file per shard and return the manifest."""
    return archive.export_messages(
        read_messages(spark, data_dir), new_output_path(spark, "exported")
    ).selectExpr(
        "shard_id",
        "file_name AS out_file",
        "n_records",
        "n_pairs",
        "n_nil",
        "size_bytes AS n_bytes",
    )


def sort_archive_by_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive sorted by vessel and time, and return each raw message's new location."""
    return sorting.sort_archive_by_vessel(
        spark, feed_files(spark, data_dir), new_output_path(spark, "sorted"), 2000
    ).rows


def group_archive_by_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw messages bucketed by vessel and summarize each vessel's group."""
    bucketed = loading.bucket_by_vessel(
        spark, feed_files(spark, data_dir), new_output_path(spark, "groups")
    )
    return loading.summarize_groups(bucketed.rows)


def _get_fault_folder(spark: SparkSession) -> str:
    report_dir = new_output_path(spark, "faults")
    log.info("Faulty files will be listed in %s", report_dir)
    return report_dir

"""Rewrite raw message archives, preserving record bytes and recovering valid records from corrupt files."""

import posixpath
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence, when

from plimsoll.functions.columns import floor_div
from plimsoll.jobs.outcome import Outcome, new_fault_report_path
from plimsoll.operators.collections import zip_with_index
from plimsoll.operators.joins import lookup_join
from plimsoll.operators.messages import DRAUGHT_KEYS, with_nil_keys
from plimsoll.operators.slices import SLICE_COLUMN, Slices
from plimsoll.schema import MESSAGE_FIELDS
from plimsoll.settings import SPLIT_BYTES
from plimsoll.sources.catalog import Catalog, Source, list_files
from plimsoll.sources.msgpack.encode import message_encoding, passthrough_encoding
from plimsoll.sources.msgpack.scan import (
    ScanSpec,
    split_copy_encoding,
    count_split_records,
    read_splits,
)
from plimsoll.sources.msgpack.sink import replace_files, write_files
from plimsoll.sources.msgpack.splits import plan_splits, estimate_task_count
from plimsoll.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

RECORDS_PER_FILE = 2000

# Default file name patterns for filtered output and for all other message output.
FILTERED_FILE_PATTERN = "test-output-%s.msgpack"
MESSAGE_FILE_PATTERN = "ais-%s.msgpack"


def copy_archive(spark: SparkSession, source: Source, pattern: str) -> Outcome:
    """Copy files to the paths given by `pattern`, numbered from 0 in file name order.

    An empty or missing file produces an empty copy. The manifest records each copy's `source_name`.
    """
    catalog = list_files(spark, source)
    report_path = new_fault_report_path(posixpath.dirname(pattern))
    files_df = catalog.files.select("path", "file_name", "size_bytes")
    indexed_df = materialize(
        zip_with_index(files_df, ["file_name", "path"], "file_no", catalog.n_files)
    )
    splits_df = plan_splits(catalog.annotated(indexed_df)).withColumn(
        "part", col("byte_offset")
    )
    output = write_files(
        splits_df,
        pattern,
        [],
        split_copy_encoding(report=report_path),
        min_files=catalog.n_files,
    )
    manifest_df = output.files.join(
        indexed_df.selectExpr("file_no", "file_name AS source_name"), "file_no"
    )
    return Outcome(catalog, report_path, manifest_df, output).logged("Copying")


def filter_archive(
    spark: SparkSession,
    source: Source,
    folder: str,
    keys: Sequence[str] = DRAUGHT_KEYS,
    pattern: str = FILTERED_FILE_PATTERN,
) -> Outcome:
    """Write messages containing all `keys` to numbered files, preserving order within each input file.

    Small input files are combined, so an output file corresponds to roughly one task's input. A
    large input file produces one consecutively numbered file per split.
    """
    catalog = list_files(spark, source)
    report_path = new_fault_report_path(folder)
    output = replace_files(
        _assign_splits_to_outputs(catalog),
        f"{folder}/{pattern}",
        ["path"],
        split_copy_encoding(keys, report_path),
    )
    return Outcome(catalog, report_path, output.files, output).logged("Filtering")


def compact_archive(
    spark: SparkSession,
    source: Source,
    pattern: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> Outcome:
    """Compact the input, ordered by modification time and name, into files of `records_per_file` records.

    The first pass counts the records in each split. This determines every record's global index, so
    the second pass can read adjacent splits together and write them without shuffling records. The
    manifest gives the source of each file's first record as `first_file` and `first_pos`.
    """
    if records_per_file < 1:
        raise ValueError("records_per_file must be positive.")
    catalog = list_files(spark, source)
    report_path = new_fault_report_path(posixpath.dirname(pattern))
    splits_df = plan_splits(
        catalog.annotated(
            catalog.files.select("path", "file_name", "mtime", "size_bytes")
        )
    )
    counts_df, totals = materialize_with_metrics(
        count_split_records(splits_df, report_path).filter("n_records > 0"),
        n_splits=count("*"),
        n_records=F.sum("n_records"),
    )
    slices = Slices.plan(
        counts_df,
        [],
        ["mtime", "file_name", "path", "byte_offset"],
        n_rows=totals["n_splits"],
    )
    offsets_df = materialize(
        slices.number(counts_df, "first_place", weight=col("n_records"))
    )

    n_tasks = estimate_task_count(catalog)
    parts_df = offsets_df.withColumns(
        {
            "part": floor_div(
                "first_place", (totals["n_records"] or 0) // n_tasks + 1
            ).cast("int"),
            "shift": col("first_place") - col("first_pos"),
        }
    )
    scan = ScanSpec(columns=["record"], carry=["part", "shift"], report=report_path)
    records_df = (
        read_splits(parts_df.repartitionById(n_tasks, "part"), scan)
        .withColumn("place", col("shift") + col("pos"))
        .withColumn("file_no", floor_div("place", records_per_file))
    )
    output = replace_files(records_df, pattern, ["place"], passthrough_encoding())
    manifest_df = output.files.join(
        _locate_first_records(offsets_df, records_per_file), "file_no"
    )
    return Outcome(catalog, report_path, manifest_df, output).logged("Compaction")


def export_messages(
    messages_df: DataFrame,
    folder: str,
    pattern: str = MESSAGE_FILE_PATTERN,
    shard_col: str = "shard_id",
    order_by: Sequence[str] = ("msg_id",),
    fields: Iterable[str] = MESSAGE_FIELDS,
) -> DataFrame:
    """Write decoded messages as maps of their present fields, one file per shard; return the manifest.

    Files are numbered in ascending shard order. Large shards are sorted and encoded in slices.
    """
    shards_df, n_shards = materialize_with_count(
        messages_df.select(shard_col).distinct()
    )
    indexed_df = materialize(
        zip_with_index(shards_df, [shard_col], "file_no", n_shards)
    )
    sliced_df = (
        Slices.plan(messages_df, [shard_col], order_by)
        .assign(with_nil_keys(messages_df))
        .withColumnRenamed(SLICE_COLUMN, "part")
    )
    df = lookup_join(sliced_df, indexed_df, [shard_col]).repartition("file_no", "part")
    return write_files(
        df, f"{folder}/{pattern}", order_by, message_encoding(list(fields))
    ).files.join(indexed_df, "file_no")


def _assign_splits_to_outputs(catalog: Catalog) -> DataFrame:
    """Assign each split a `file_no` and `part` in the filtered output. Large files are numbered first."""
    split_bytes = SPLIT_BYTES.get(catalog.files.sparkSession)
    size = col("size_bytes")
    files_df = catalog.files.select("path", "size_bytes", lit(0).alias("first_no"))
    n_large_file_outputs = 0
    if catalog.largest > split_bytes:
        n_outputs = when(
            size > split_bytes, floor_div(size - 1, split_bytes) + 1
        ).otherwise(0)
        indexed_df = Slices.plan(files_df, [], ["path"], n_rows=catalog.n_files).number(
            files_df, "first_no", weight=n_outputs
        )
        files_df, totals = materialize_with_metrics(
            indexed_df, n_outputs=F.sum(n_outputs)
        )
        n_large_file_outputs = totals["n_outputs"]
    # Matches the index of the task that reads a small file, so a task's small files share one part.
    task_no = pmod(F.hash("path", "byte_offset"), estimate_task_count(catalog))
    split_file_no = when(
        size > split_bytes, col("first_no") + floor_div("byte_offset", split_bytes)
    )
    output_cols = {
        "file_no": split_file_no.otherwise(n_large_file_outputs + task_no),
        "part": col("byte_offset"),
    }
    return plan_splits(catalog.annotated(files_df)).withColumns(output_cols)


def _locate_first_records(offsets_df: DataFrame, records_per_file: int) -> DataFrame:
    """Find the source of each output file's first record from the splits' global record offsets."""
    start = col("first_place")
    first = floor_div(start + (records_per_file - 1), records_per_file)
    last = floor_div(start + col("n_records") - 1, records_per_file)
    return offsets_df.withColumn(
        "file_no", explode(when(first <= last, sequence(first, last)))
    ).select(
        "file_no",
        col("file_name").alias("first_file"),
        (col("first_pos") + col("file_no") * records_per_file - start).alias(
            "first_pos"
        ),
    )

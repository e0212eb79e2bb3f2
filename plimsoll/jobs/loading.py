"""Load raw archives into Parquet tables, preserving each message's raw record."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, pmod

from plimsoll.functions.columns import quoted
from plimsoll.functions.time import parse_timestamp, to_utc_date
from plimsoll.jobs.outcome import Outcome, new_fault_report_path
from plimsoll.sources.catalog import Source, list_files
from plimsoll.sources.msgpack.scan import ScanSpec, read_records
from plimsoll.sources.store import StoredTable
from plimsoll.workspace import materialize

_BUCKET_BYTES = 4 << 30
_MIN_BUCKETS = 8


def convert_archive_to_parquet(
    spark: SparkSession, source: Source, fields: dict[str, str], folder: str
) -> Outcome:
    """Overwrite the `messages` (partitioned by event date) and `quarantine` tables in `folder`.

    Besides the typed `fields`, each message keeps its `keys`, which distinguish missing from nil, and
    its raw `record`, which holds the undeclared fields. Records that are not maps are quarantined.
    """
    catalog = list_files(spark, source)
    report_path = new_fault_report_path(folder)
    scan_spec = ScanSpec(
        fields | {"timestamp": "string"}, ["kind", "keys", "record"], report=report_path
    )
    records = materialize(read_records(catalog, scan_spec))
    non_map_records = records.filter("kind != 'map'").select(
        "file_name", "pos", "kind", "record"
    )
    StoredTable(spark, f"{folder}/quarantine").replace(non_map_records)

    messages = records.filter("kind = 'map'").select(
        "file_name",
        "pos",
        to_utc_date(parse_timestamp()).alias("day"),
        *map(quoted, fields),
        "keys",
        "record",
    )
    table = StoredTable(spark, f"{folder}/messages", "day")
    table.replace(table.gathered(messages))
    return Outcome(catalog, report_path, table.read()).logged("Loading")


def bucket_by_vessel(spark: SparkSession, source: Source, folder: str) -> Outcome:
    """Write raw messages bucketed by MMSI, so that one vessel can be fetched without a full scan.

    Vessels are hashed into buckets and sorted within them. A vessel's messages are consecutive rows rather
    than one collected value, so there is no size limit; Spark splits a large bucket across several files.
    """
    catalog = list_files(spark, source)
    report_path = new_fault_report_path(folder)
    n_buckets = max(_MIN_BUCKETS, math.ceil(catalog.n_bytes / _BUCKET_BYTES))
    messages = read_records(
        catalog,
        ScanSpec(
            {"mmsi": "string"}, ["n_bytes", "record"], require=(), report=report_path
        ),
    )
    table = StoredTable(spark, folder, "bucket")
    bucketed = table.gathered(
        messages.withColumn("bucket", pmod(F.hash("mmsi"), n_buckets))
    )
    table.replace(
        bucketed.sortWithinPartitions("bucket", "mmsi", "file_name", "pos"),
        n_buckets=n_buckets,
    )
    return Outcome(catalog, report_path, table.read().drop("bucket")).logged("Grouping")


def fetch_vessel(spark: SparkSession, folder: str, mmsi: str | None) -> DataFrame:
    """Read one vessel's messages written by `bucket_by_vessel`. Pass None for messages without an MMSI."""
    table = StoredTable(spark, folder)
    lookup_key = lit(mmsi).cast("string")
    in_bucket = col("bucket") == pmod(F.hash(lookup_key), table.notes()["n_buckets"])
    return (
        table.read()
        .filter(in_bucket & col("mmsi").eqNullSafe(lookup_key))
        .drop("bucket")
    )


def summarize_groups(messages: DataFrame) -> DataFrame:
    """Summarize a bucketed table per vessel: message, byte and file counts, and the first message's location."""
    return (
        messages.groupBy("mmsi", "file_name")
        .agg(
            count("*").alias("n_messages"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min("pos").alias("pos"),
        )
        .groupBy("mmsi")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.sum("n_bytes").alias("n_bytes"),
            count("*").alias("n_files"),
            F.min("file_name").alias("first_file"),
            min_by("pos", "file_name").alias("first_pos"),
        )
    )

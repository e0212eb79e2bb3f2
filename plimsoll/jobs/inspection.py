"""Read-only jobs that verify, index and profile an archive of raw message files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    count,
    count_if,
    get,
    posexplode,
    zeroifnull,
)

from plimsoll.functions.columns import floor_div
from plimsoll.functions.fields import has_keys
from plimsoll.functions.paths import base_name
from plimsoll.sources.catalog import Source, list_files
from plimsoll.sources.msgpack.scan import ScanSpec, count_split_records, read_records
from plimsoll.sources.msgpack.splits import plan_splits


def verify_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return each file's first `fault` and the number of records, maps and bytes readable before it."""
    catalog = list_files(spark, source)
    return (
        count_split_records(
            plan_splits(catalog.annotated(catalog.files.select("path", "size_bytes")))
        )
        .groupBy("path")
        .agg(
            base_name("path").alias("file_name"),
            F.max("fault").alias("fault"),
            F.sum("n_records").alias("n_records"),
            F.sum("n_maps").alias("n_maps"),
            F.max("good_bytes").alias("good_bytes"),
            (zeroifnull(F.max("size_bytes")) - F.max("good_bytes")).alias("lost_bytes"),
        )
    )


def index_chunks(
    spark: SparkSession, source: Source, records_per_chunk: int = 1000
) -> DataFrame:
    """Split each file's records into chunks, and count the messages with an MMSI in each chunk.

    Pass any subset of the result to `read_splits` to read those chunks without scanning the whole files.
    """
    if records_per_chunk < 1:
        raise ValueError("records_per_chunk must be positive.")
    scan_spec = ScanSpec(
        {"mmsi": "string"},
        ["byte_offset", "n_bytes", "nil_keys", "unconverted_keys"],
        carry=["path"],
    )
    return (
        read_records(list_files(spark, source), scan_spec)
        .groupBy("path", floor_div("pos", records_per_chunk).alias("chunk_no"))
        .agg(
            base_name("path").alias("file_name"),
            count("*").alias("n_records"),
            F.min("pos").alias("first_pos"),
            F.min("byte_offset").alias("byte_offset"),
            F.sum("n_bytes").alias("n_bytes"),
            count_if(
                has_keys("mmsi") | array_contains("unconverted_keys", "mmsi")
            ).alias("n_identified"),
        )
    )


def profile_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the message count, file count and first file for each top-level key and value type."""
    return (
        read_records(
            list_files(spark, source),
            ScanSpec(columns=["keys", "value_kinds"], require=()),
        )
        .select("file_name", "value_kinds", posexplode("keys").alias("place", "field"))
        .groupBy("field", get("value_kinds", "place").alias("kind"), "file_name")
        .count()
        .groupBy("field", "kind")
        .agg(
            F.sum("count").alias("n_messages"),
            count("*").alias("n_files"),
            F.min("file_name").alias("first_file"),
        )
    )

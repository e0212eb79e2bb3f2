"""Read the Parquet tables in a data directory with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from plimsoll.schema import DRAUGHT_COLUMNS, MESSAGE_FIELDS, to_ddl
from plimsoll.sources import files

SCHEMAS = {
    "ais_messages": (
        f"msg_id bigint, shard_id bigint, received_at timestamp, nil_keys array<string>, {to_ddl(MESSAGE_FIELDS)}"
    ),
    "feed_files": "file_name string, mtime timestamp, arrived_at timestamp, content binary",
    "progress_marks": "line_no bigint, file_name string, mtime double",
    "folder_listings": "polled_at timestamp, file_name string, mtime timestamp, size_bytes bigint",
    "weather_nodes": (
        "parameter_name string, valid_time timestamp, lat double, lon double, issued_at timestamp, value double"
    ),
    "draught_history": f"run_date date, {to_ddl(DRAUGHT_COLUMNS)}",
    "sort_keys": "row_id bigint, shard_id bigint, value string",
    "track_history": "msg_id bigint, mmsi string, timestamp string, lat double, lon double, speed double",
}

BATCH_BYTES = 64 << 30

# By default, the file source skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "3650000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from the file or directory `name.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.escape_glob(f"{data_dir}/{name}.parquet")
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded AIS messages, one row per delivery."""
    return read_table(spark, data_dir, "ais_messages")


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather forecasts, one row per parameter, grid node and issue time."""
    return read_table(spark, data_dir, "weather_nodes")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the table `name` as a file stream, with about `batch_bytes` per micro-batch.

    Every file is read, regardless of its age on arrival.
    """
    # The file source rejects a path to a single file, but accepts a glob pattern that matches one.
    pattern = f"{files.escape_glob(data_dir)}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(pattern)

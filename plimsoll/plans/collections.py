"""Queries that index, sort, group and transform entire datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, lpad, size, when

from plimsoll.functions import nmea
from plimsoll.functions.time import parse_timestamp
from plimsoll.jobs import sorting
from plimsoll.operators import collections, messages, user_logic, vessel_summary
from plimsoll.sources.tables import read_messages, read_table
from plimsoll.workspace import new_output_path, materialize


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages."""
    return collections.count_rows(read_messages(spark, data_dir))


def concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the draught history and the feed by column name, with history rows first."""
    common_cols = ["mmsi", "timestamp", "type", "draught", "loaded"]
    history_table = read_table(spark, data_dir, "draught_history")
    history = history_table.selectExpr(
        "'history' AS source", "run_date", "date", *common_cols
    )
    feed = read_messages(spark, data_dir).selectExpr(
        "'feed' AS source", "msg_id", "lat", "lon", *common_cols
    )
    return messages.concat(history, feed).select(
        "source",
        "msg_id",
        "run_date",
        "mmsi",
        "timestamp",
        "date",
        "type",
        "lat",
        "lon",
        "draught",
        "loaded",
    )


def zip_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all messages in event-time order, with missing or unparseable timestamps last."""
    events = read_messages(spark, data_dir).select(
        "msg_id", parse_timestamp().alias("event_time")
    )
    flagged_events = events.withColumn("untimed", isnull("event_time"))
    return collections.zip_with_index(
        flagged_events, ["untimed", "event_time", "msg_id"]
    ).drop("untimed")


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair draught messages with the tokens in `sort_keys` by row position."""
    reports = messages.filter_has_keys(
        read_messages(spark, data_dir), messages.DRAUGHT_KEYS
    ).select("msg_id")
    tokens = read_table(spark, data_dir, "sort_keys").select("row_id", "value")
    return collections.zip_by_position(reports, ["msg_id"], tokens, ["row_id"])


def from_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the `sort_keys` sequence both by size (1000 rows each) and by count (4 shards)."""
    sequence = read_table(spark, data_dir, "sort_keys").select("row_id", "value")
    return collections.from_sequence(sequence, shard_size=1000, shard_count=4)


def take_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 draught reports received."""
    reports = messages.filter_has_keys(
        read_messages(spark, data_dir), messages.DRAUGHT_REPORT_KEYS
    )
    projected_df = reports.select(
        "msg_id", "received_at", "mmsi", "timestamp", "draught"
    )
    return collections.take_first(projected_df, ["received_at", "msg_id"], 20)


def sort_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable-sort each shard of `sort_keys` by value."""
    shards = collections.sort_shards(
        read_table(spark, data_dir, "sort_keys"), "shard_id", "value", ["row_id"]
    )
    return shards.select("shard_id", "position", "row_id", "value")


def sort_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the values of `sort_keys` to globally sorted files, then read them back and verify them."""
    values = read_table(spark, data_dir, "sort_keys")
    sorted_df = materialize(
        sorting.read_sorted_run(
            sorting.write_sorted_run(values, new_output_path(spark, "run")), "string"
        )
    )
    sorting.verify_sorted_run(sorted_df, values)
    return sorted_df


def merge_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge historical and incoming draught reports by vessel and timestamp string, with history first on ties."""
    history = read_table(spark, data_dir, "draught_history").select(
        "mmsi", "timestamp", "draught"
    )
    reports = messages.filter_has_keys(
        read_messages(spark, data_dir), messages.DRAUGHT_REPORT_KEYS
    )
    incoming_reports = reports.select("mmsi", "timestamp", col("draught").cast("float"))
    return collections.merge_sorted(
        history, incoming_reports, ["mmsi", "timestamp"], within_side=["draught"]
    )


def group_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each vessel's messages into arrays of at most 1000 elements."""
    columns = ["msg_id", "timestamp", "type", "lat", "lon", "draught"]
    chunks = collections.group_collect(
        read_messages(spark, data_dir), "mmsi", ["msg_id"], columns, 1000
    )
    return chunks.withColumnsRenamed({"key": "mmsi", "members": "messages"})


def glom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect all values in each shard of `sort_keys` into a single row."""
    return collections.glom(
        read_table(spark, data_dir, "sort_keys"), "shard_id", ["row_id"], "value"
    )


def map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the checksums of each message's raw NMEA sentences."""
    raw_df = read_messages(spark, data_dir).select("msg_id", "nmea")
    schema = "n_sentences int, n_sound int"
    counts_df = user_logic.map_records(
        raw_df, nmea.count_sound_sentences, ["nmea"], schema, batched=True
    )
    n_sentences = col("n_sentences")
    return counts_df.drop("nmea").withColumn(
        "intact", when(n_sentences > 0, col("n_sound") == n_sentences)
    )


def flat_map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw NMEA sentence, with its channel and payload if it is well formed."""
    fields = col("pieces")
    is_well_formed = size(fields) == 7
    return (
        user_logic.flat_map_records(
            read_messages(spark, data_dir), nmea.split_sentences("nmea")
        )
        .selectExpr(
            "msg_id",
            "item_no AS sentence_no",
            "item AS sentence",
            "split(item, ',') AS pieces",
        )
        .withColumns(
            {
                "channel": when(is_well_formed, fields[4]),
                "payload": when(is_well_formed, fields[5]),
            }
        )
        .drop("pieces")
    )


def map_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the message type and MMSI from each raw payload, and check it against the decoded MMSI."""
    raw_df = read_messages(spark, data_dir).filter("nmea IS NOT NULL")
    payloads = raw_df.selectExpr(
        "msg_id", "mmsi", "split_part(nmea, ',', 6) AS payload"
    )
    schema = "msg_id bigint, mmsi string, raw_type bigint, raw_repeat bigint, raw_mmsi bigint"
    mmsi_str = col("raw_mmsi").cast("string")
    padded_mmsi = when(length(mmsi_str) < 9, lpad(mmsi_str, 9, "0")).otherwise(mmsi_str)
    return user_logic.map_partitions(
        payloads, nmea.read_payload_fields, schema, nmea.HEADER_BITS
    ).select(
        "msg_id",
        col("raw_type").cast("int"),
        col("raw_repeat").cast("int"),
        padded_mmsi.alias("raw_mmsi"),
        (padded_mmsi == col("mmsi")).alias("agrees"),
    )


def fold_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's message types, position bounding box and mean draught."""
    return vessel_summary.summarize_vessels(read_messages(spark, data_dir))

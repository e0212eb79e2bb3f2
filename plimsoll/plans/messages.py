"""Queries that filter, transform and validate decoded messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plimsoll.functions.fields import present_keys
from plimsoll.functions.time import parse_timestamp, to_utc_date, extract_date_string
from plimsoll.jobs import cleaning
from plimsoll.jobs.history import nightly_run_date
from plimsoll.operators import messages, quality, summaries
from plimsoll.operators.messages import (
    DRAUGHT_REPORT_KEYS,
    IDENTIFIED_KEYS,
    POSITION_KEYS,
    DRAUGHT_KEYS,
)
from plimsoll.schema import MESSAGE_FIELDS
from plimsoll.sources.progress import Run
from plimsoll.sources.store import StoredTable
from plimsoll.sources.tables import read_messages
from plimsoll.workspace import new_output_path

SUBSETS = {
    "identified": IDENTIFIED_KEYS,
    "draught": DRAUGHT_KEYS,
    "positioned": POSITION_KEYS,
}


def project_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project draught reports onto the draught table schema, including the report date."""
    return messages.as_draught_rows(
        messages.filter_has_keys(read_messages(spark, data_dir), DRAUGHT_REPORT_KEYS),
        "msg_id",
    )


def filter_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign messages to the `identified`, `draught` and `positioned` subsets based on the keys they contain."""
    return messages.label_subsets(read_messages(spark, data_dir), SUBSETS).select(
        "subset", "msg_id", "has_nil"
    )


def filter_identified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that have an `mmsi` key, even if its value is nil."""
    return messages.filter_has_keys(
        read_messages(spark, data_dir), IDENTIFIED_KEYS
    ).select("msg_id", *IDENTIFIED_KEYS)


def filter_draught(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that have a `draught` key, even if its value is nil or zero."""
    return messages.filter_has_keys(
        read_messages(spark, data_dir), DRAUGHT_KEYS
    ).select("msg_id", *DRAUGHT_KEYS)


def filter_positioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that have position and timestamp keys, regardless of their values."""
    return messages.filter_has_keys(
        read_messages(spark, data_dir), POSITION_KEYS
    ).select("msg_id", *POSITION_KEYS)


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw date string and parsed event time, and whether they give the same UTC date."""
    dated_df = read_messages(spark, data_dir).select(
        "msg_id",
        extract_date_string().alias("date"),
        parse_timestamp().alias("event_time"),
    )
    return dated_df.withColumn(
        "same_day", col("date") == to_utc_date("event_time").cast("string")
    )


def get_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's ship type, using 0 if the key is missing and null if the value is nil."""
    return read_messages(spark, data_dir).select(
        "msg_id", messages.get_field("ship_type", 0).alias("ship_type")
    )


def set_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a `date` field holding the date part of the raw timestamp, or nil if there is no timestamp."""
    dated_df = messages.set_field(
        read_messages(spark, data_dir), "date", extract_date_string()
    )
    return dated_df.select(
        "msg_id", "date", present_keys([*MESSAGE_FIELDS, "date"]).alias("keys")
    )


def get_and_set_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default a missing `destination` key to `UNKNOWN` and return each message's destination and keys."""
    filled_df = messages.fill_default(
        read_messages(spark, data_dir), "destination", "UNKNOWN"
    )
    return filled_df.select(
        "msg_id", "destination", "defaulted", present_keys(MESSAGE_FIELDS).alias("keys")
    )


def stamp_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag draught reports with metadata for the nightly run that follows the last received report."""
    reports = messages.filter_has_keys(
        read_messages(spark, data_dir), DRAUGHT_REPORT_KEYS
    )
    run_date = reports.agg(F.max(nightly_run_date())).first()[0]
    return Run.labelled(run_date, f"nightly-{run_date}").stamp(
        reports.select("msg_id", *DRAUGHT_REPORT_KEYS)
    )


def stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and shards remaining after each filter stage."""
    stages = {"read": (), **SUBSETS, "identified_draught": DRAUGHT_REPORT_KEYS}
    return messages.profile_stages(read_messages(spark, data_dir), stages, "shard_id")


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split messages into clean and quarantine tables, then read back each message's validation errors."""
    output_dir = new_output_path(spark, "validated")
    cleaning.split_by_quality(
        read_messages(spark, data_dir),
        f"{output_dir}/clean",
        f"{output_dir}/quarantine",
    )
    clean_df = (
        StoredTable(spark, f"{output_dir}/clean")
        .read()
        .selectExpr("msg_id", "true AS clean", "array() AS problems")
    )
    quarantined_df = (
        StoredTable(spark, f"{output_dir}/quarantine")
        .read()
        .selectExpr("msg_id", "false AS clean", "problems")
    )
    return quarantined_df.unionByName(clean_df)


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages, keeping the first delivery along with its copy count and last received time."""
    deduplicated_df = cleaning.write_deduplicated_messages(
        read_messages(spark, data_dir), new_output_path(spark, "deduplicated")
    )
    return deduplicated_df.select(
        "msg_id", "received_at", "mmsi", "timestamp", "n_copies", "last_received_at"
    )


def receiver_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize message volume, latency and unusable timestamps per receiver and day."""
    return quality.summarize_receiver_health(read_messages(spark, data_dir))


def approx_distinct_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vessel counts per receiver and day, plus totals, from persisted sketches."""
    sketches = cleaning.update_vessel_sketches(
        read_messages(spark, data_dir), new_output_path(spark, "sketches")
    )
    return summaries.estimate_distinct_vessels(sketches)


def approx_draught_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the reported draught per ship type."""
    return summaries.estimate_draught_quantiles(read_messages(spark, data_dir))


def approx_busiest_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the MMSIs that account for at least one in 5000 messages."""
    return summaries.find_busiest_vessels(read_messages(spark, data_dir), 5000)

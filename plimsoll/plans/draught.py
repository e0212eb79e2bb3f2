"""Draught queries over the history table, the vessel register and per-vessel readings."""

from pyspark.sql import DataFrame, SparkSession

from plimsoll.jobs import history, register
from plimsoll.operators import draught, regions
from plimsoll.sources.tables import read_messages, read_table
from plimsoll.workspace import new_output_path


def write_parquet_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history table for the feed's dates and summarize each run date partition."""
    table_path = new_output_path(spark, "draught")
    history.overwrite_run_date_partitions(_read_history(spark, data_dir), table_path)
    return history.backfill(read_messages(spark, data_dir), table_path)


def upsert_draught_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's draught messages into the history table and return each row with its merge action."""
    output_dir = new_output_path(spark, "draught")
    history.create_history_table(_read_history(spark, data_dir), f"{output_dir}/table")
    return history.merge_reports(
        read_messages(spark, data_dir),
        f"{output_dir}/table",
        f"{output_dir}/quarantine",
    )


def compact_draught_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate history rows that were written more than once by repeated runs."""
    return history.compact_history(
        _read_history(spark, data_dir), new_output_path(spark, "compacted")
    )


def vessel_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's latest known attributes after upserting the history table and then the feed."""
    register_dir = new_output_path(spark, "register")
    register.update_register(_read_history(spark, data_dir), register_dir, precedence=0)
    register.update_register(read_messages(spark, data_dir), register_dir, precedence=1)
    return register.read_register(spark, register_dir)


def vessel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the MMSIs that are linked by shared inland hull numbers."""
    return regions.find_identity_groups(
        read_messages(spark, data_dir), _read_history(spark, data_dir)
    )


def daily_draught(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history table by vessel and its stored `date` column."""
    return draught.summarize_daily_draught(_read_history(spark, data_dir))


def draught_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's periods of constant draught."""
    return draught.get_draught_periods(read_messages(spark, data_dir))


def draught_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that are outliers relative to the vessel's median draught."""
    return draught.find_outliers(read_messages(spark, data_dir))


def draught_at_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each position report to its vessel's latest draught as of that time."""
    return draught.join_draught_to_fixes(read_messages(spark, data_dir))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "draught_history")

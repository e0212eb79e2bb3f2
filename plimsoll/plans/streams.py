"""Queries that run a streaming job over all available input and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from plimsoll.plans.feed import restore_feed_folder
from plimsoll.schema import DRAUGHT_COLUMNS, WEATHER_PARAMETERS
from plimsoll.sources.tables import read_forecasts, stream_table
from plimsoll.streaming import draught, feed, readings, vessels
from plimsoll.workspace import new_output_path


def stream_draught(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract draught reports from raw files as they arrive in the feed folder."""
    reports = draught.stream_draught(
        spark, restore_feed_folder(spark, data_dir), new_output_path(spark, "draught")
    )
    return reports.select("file_name", "pos", *DRAUGHT_COLUMNS)


def stream_enrich_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the message stream with all seven weather parameters."""
    forecasts = read_forecasts(spark, data_dir)
    enriched_df = feed.enrich_with_weather(
        _read_message_stream(spark, data_dir),
        forecasts,
        new_output_path(spark, "enriched"),
    )
    return enriched_df.select("msg_id", "event_time", *WEATHER_PARAMETERS)


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the reports in the message stream."""
    return feed.deduplicate(
        _read_message_stream(spark, data_dir), new_output_path(spark, "reports")
    )


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time messages per receiver and event-time hour."""
    return feed.count_hourly_traffic(
        _read_message_stream(spark, data_dir), new_output_path(spark, "traffic")
    )


def stream_vessel_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest position and latest draught of each vessel."""
    return vessels.track_vessel_state(
        _read_message_stream(spark, data_dir), new_output_path(spark, "vessels")
    )


def stream_vessel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each vessel's messages into sessions of continuous reception."""
    return vessels.track_sessions(
        _read_message_stream(spark, data_dir), new_output_path(spark, "sessions")
    )


def stream_draught_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for draught changes of at least 0.5 metres."""
    return readings.alert_on_changes(
        _read_message_stream(spark, data_dir), new_output_path(spark, "alerts")
    )


def stream_locate_draught(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each draught reading to the position where it was reported."""
    return readings.locate_readings(
        _read_message_stream(spark, data_dir), new_output_path(spark, "matches")
    )


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "ais_messages")

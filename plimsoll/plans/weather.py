"""Queries that enrich messages with weather data, and that maintain and validate the weather grid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, unix_seconds

from plimsoll.jobs import enrichment, forecasts
from plimsoll.operators import exposure, regions, weather_checks
from plimsoll.operators.gap_filling import fill_gaps
from plimsoll.operators.interpolation import interpolate, interpolate_direction
from plimsoll.operators.messages import POSITION_KEYS, filter_has_keys
from plimsoll.plans.feed import restore_feed_folder
from plimsoll.schema import MESSAGE_FIELDS, WEATHER_PARAMETERS, pick
from plimsoll.sources.msgpack.scan import ScanSpec, read_records
from plimsoll.sources.tables import read_forecasts, read_messages
from plimsoll.workspace import new_output_path


def interpolate_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the wave height for each message with a position."""
    parameter = pick(WEATHER_PARAMETERS, "wave_height")
    enriched_df = interpolate(
        _read_positioned_messages(spark, data_dir),
        read_forecasts(spark, data_dir),
        parameter,
    )
    return enriched_df.select("msg_id", *parameter)


def enrich_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate all seven weather parameters for each message with a position."""
    enriched_df = interpolate(
        _read_positioned_messages(spark, data_dir), read_forecasts(spark, data_dir)
    )
    return enriched_df.select("msg_id", "mmsi", *WEATHER_PARAMETERS)


def interpolate_wind_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wind direction for each message with a position, using circular interpolation."""
    messages = _read_positioned_messages(spark, data_dir)
    weather = read_forecasts(spark, data_dir)
    column = "wind_direction"
    enriched_df = interpolate_direction(
        messages, weather, column, WEATHER_PARAMETERS[column]
    )
    return enriched_df.select("msg_id", column, "steadiness")


def enrich_archive_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add weather data to raw messages that have a position, write them to new files and read them back."""
    feed_dir = restore_feed_folder(spark, data_dir)
    output_dir = new_output_path(spark, "enriched")
    output_files = enrichment.enrich_archive(
        spark, feed_dir, read_forecasts(spark, data_dir), output_dir
    ).written
    message_fields = pick(MESSAGE_FIELDS, "mmsi", "timestamp", "lat", "lon")
    scan_spec = ScanSpec(
        message_fields | dict.fromkeys(WEATHER_PARAMETERS.values(), "double"),
        ["keys"],
        on_fault="fail",
    )
    return read_records(output_files, scan_spec).select(
        col("file_name").alias("out_file"),
        *message_fields,
        size("keys").alias("n_keys"),
        *(col(name).alias(column) for column, name in WEATHER_PARAMETERS.items()),
    )


def load_weather_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the lookup table of the latest values for each grid node.

    Forecasts from the later half of the issue-time range are loaded first, so that current weather
    is available early. The earlier half is then backfilled without overwriting newer values.
    """
    weather = read_forecasts(spark, data_dir)
    output_dir = new_output_path(spark, "grid")
    issued_seconds = unix_seconds("issued_at")
    midpoint = (
        weather.agg((F.min(issued_seconds) + F.max(issued_seconds)) / 2).first()[0] or 0
    )
    forecasts.upsert_forecasts(weather.filter(issued_seconds > midpoint), output_dir)
    forecasts.upsert_forecasts(weather.filter(issued_seconds <= midpoint), output_dir)
    return forecasts.read_grid(spark, output_dir)


def reenrich_revised_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply forecast revisions to the stored enriched messages and return the old and new weather values."""
    weather = read_forecasts(spark, data_dir)
    output_dir = new_output_path(spark, "enriched")
    messages = read_messages(spark, data_dir).select(
        "msg_id", "mmsi", "nil_keys", *POSITION_KEYS
    )
    forecasts.write_enriched_messages(
        messages, forecasts.get_initial_forecasts(weather), output_dir
    )
    return forecasts.apply_revisions(weather, output_dir)


def weather_layer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing layers, gaps within layers, reissued forecasts and duplicate loads in the grid."""
    return weather_checks.summarize_layer_gaps(read_forecasts(spark, data_dir))


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many messages can be enriched, and why the rest cannot, per day and parameter."""
    return weather_checks.summarize_coverage(
        read_messages(spark, data_dir), read_forecasts(spark, data_dir)
    )


def wind_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid nodes where the stored wind speed is inconsistent with the stored wind components."""
    return weather_checks.find_inconsistent_wind(read_forecasts(spark, data_dir))


def fill_wave_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing wave heights, such as those on the coast, from nearby grid nodes."""
    filled_df = fill_gaps(
        read_forecasts(spark, data_dir), WEATHER_PARAMETERS["wave_height"]
    )
    return filled_df.withColumnRenamed("value", "wave_height")


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track areas of strong wind across space and time, along with the vessels affected by each."""
    return regions.find_storm_systems(
        read_forecasts(spark, data_dir), read_messages(spark, data_dir)
    )


def relative_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headwind, crosswind and apparent wind speed for each vessel report."""
    wind_df = exposure.with_relative_wind(
        read_messages(spark, data_dir), read_forecasts(spark, data_dir)
    )
    return wind_df.select("msg_id", "head_wind", "cross_wind", "apparent_speed")


def vessel_weather_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize wave and wind exposure and time in rough seas per vessel and day."""
    return exposure.summarize_daily_exposure(
        read_messages(spark, data_dir), read_forecasts(spark, data_dir)
    )


def speed_by_draught_and_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the speed of vessels under way by draught and wave height."""
    return exposure.summarize_speed_by_draught_and_waves(
        read_messages(spark, data_dir), read_forecasts(spark, data_dir)
    )


def _read_positioned_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_has_keys(read_messages(spark, data_dir), POSITION_KEYS).select(
        "msg_id", "mmsi", *POSITION_KEYS
    )

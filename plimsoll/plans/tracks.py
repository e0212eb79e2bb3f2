"""Queries over vessel tracks."""

from pyspark.sql import DataFrame, SparkSession

from plimsoll.operators import lanes, regions, shared_tracks, tracks, voyages
from plimsoll.operators.encounters import find_encounters
from plimsoll.operators.series import fixes
from plimsoll.operators.simplify import simplify
from plimsoll.sources.store import StoredTable
from plimsoll.sources.tables import read_forecasts, read_messages, read_table
from plimsoll.workspace import new_output_path


def track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each vessel's track into segments of continuous reception."""
    return tracks.build_segments(read_messages(spark, data_dir))


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-point position outliers in each track."""
    return tracks.find_spikes(read_messages(spark, data_dir))


def vessel_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect port calls, returning where each vessel was stationary and its draught before and after."""
    return tracks.stops(read_messages(spark, data_dir))


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each vessel's track at ten-minute intervals."""
    return tracks.resample(read_messages(spark, data_dir))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track to the fixes needed to reconstruct it within a 200-metre tolerance."""
    return simplify(read_messages(spark, data_dir), 200.0)


def traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic per weather grid cell."""
    return tracks.compute_traffic_density(read_messages(spark, data_dir))


def vessel_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessel pairs with fixes within one nautical mile and one minute of each other, per day."""
    return find_encounters(read_messages(spark, data_dir))


def shared_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag MMSIs whose tracks are physically impossible for a single vessel."""
    return tracks.detect_shared_ids(read_messages(spark, data_dir))


def split_shared_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the fixes of each shared MMSI to individual vessels."""
    return shared_tracks.split_shared_tracks(read_messages(spark, data_dir))


def harbour_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find harbours and anchorages as connected components of cells with many reports from stationary vessels."""
    return regions.find_harbour_areas(read_messages(spark, data_dir))


def voyage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each harbour-to-harbour voyage with its distance, draught and weather conditions."""
    return voyages.build_voyage_log(
        read_messages(spark, data_dir), read_forecasts(spark, data_dir)
    )


def learn_shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the shipping lanes between harbour pairs and flag voyages that deviate from them."""
    messages = read_messages(spark, data_dir)
    return _learn_lanes_and_flag_voyages(
        lanes.get_station_crossings(
            fixes(messages), regions.find_harbour_areas(messages)
        )
    )


def learn_service_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the usual routes of vessels on regular services and flag historical voyages that deviate from them."""
    reports = read_table(spark, data_dir, "track_history")
    return _learn_lanes_and_flag_voyages(
        lanes.get_station_crossings(
            tracks.get_clean_fixes(reports), regions.find_harbour_areas(reports)
        )
    )


def _learn_lanes_and_flag_voyages(crossings: DataFrame) -> DataFrame:
    lanes_table = StoredTable(
        crossings.sparkSession, new_output_path(crossings.sparkSession, "lanes")
    )
    lanes_table.replace(lanes.learn_lanes(crossings))
    return lanes.flag_off_lane_voyages(crossings, lanes_table.read())

"""Check that each named query returns the same rows as its reference SQL statement."""

import functools
from concurrent.futures import ThreadPoolExecutor

import pytest

from plimsoll.plans import (
    archive,
    archive_sql,
    collections,
    collections_sql,
    draught,
    draught_sql,
    ingest,
    ingest_sql,
    messages,
    messages_sql,
    streams,
    streams_sql,
    tracks,
    tracks_sql,
    weather,
    weather_sql,
)
from tests.support.frames import assert_same_rows, records, run_sql

STATEMENTS = {
    ingest.list_files: ingest_sql.FILE_STATUS,
    ingest.newest_file: ingest_sql.NEWEST_FILE,
    ingest.filter_mtime_window: ingest_sql.DUE_FILES,
    ingest.unprocessed_files: ingest_sql.INGESTED_VERSIONS,
    ingest.checkpoint_progress: ingest_sql.RUNS_BY_WATERMARK,
    ingest.missed_files_backfill: ingest_sql.MISSED_FILES,
    archive.format_path: archive_sql.COPY_FILE_NAMES,
    archive.write_msgpack: archive_sql.SHARD_FILE_SIZES,
    messages.project_schema: messages_sql.DRAUGHT_ROWS,
    messages.filter_by_keys: messages_sql.SUBSET_MEMBERS,
    messages.filter_identified: messages_sql.IDENTIFIED_MESSAGES,
    messages.filter_draught: messages_sql.DRAUGHT_MESSAGES,
    messages.filter_positioned: messages_sql.POSITIONED_MESSAGES,
    messages.timestamp_to_date: messages_sql.DATES_AND_TIMESTAMPS,
    messages.get_field: messages_sql.SHIP_TYPES_WITH_DEFAULT,
    messages.set_field: messages_sql.MESSAGES_WITH_DATE,
    messages.get_and_set_field: messages_sql.DESTINATIONS_WITH_DEFAULT,
    messages.stamp_run: messages_sql.REPORTS_WITH_RUN_METADATA,
    messages.stage_profile: messages_sql.STAGE_COUNTS,
    messages.validate_messages: messages_sql.MESSAGE_PROBLEMS,
    messages.dedupe_messages: messages_sql.DEDUPLICATED_MESSAGES,
    messages.receiver_health: messages_sql.RECEIVER_DELAYS,
    messages.approx_busiest_vessels: messages_sql.BUSIEST_VESSELS,
    collections.count_rows: collections_sql.MESSAGE_COUNT,
    collections.concat: collections_sql.HISTORY_AND_FEED,
    collections.zip_with_index: collections_sql.NUMBERED_MESSAGES,
    collections.zip_by_position: collections_sql.REPORTS_WITH_TOKENS,
    collections.from_sequence: collections_sql.EVEN_SHARDS,
    collections.take_first: collections_sql.FIRST_REPORTS,
    collections.sort_partitions: collections_sql.SORTED_SHARDS,
    collections.sort_global: collections_sql.SORTED_RUN,
    collections.merge_sorted: collections_sql.MERGED_REPORTS,
    collections.group_collect: collections_sql.VESSEL_CHUNKS,
    collections.glom: collections_sql.SHARD_LISTS,
    collections.map_records: collections_sql.CHECKSUM_COUNTS,
    collections.flat_map_records: collections_sql.SENTENCES,
    collections.map_partitions: collections_sql.PAYLOAD_HEADERS,
    collections.fold_by_key: collections_sql.VESSEL_SUMMARIES,
    draught.write_parquet_dated: draught_sql.BACKFILLED_DATES,
    draught.upsert_draught_history: draught_sql.MERGED_HISTORY,
    draught.compact_draught_history: draught_sql.DISTINCT_HISTORY,
    draught.vessel_register_upsert: draught_sql.VESSEL_REGISTER,
    draught.vessel_identity_groups: draught_sql.IDENTITY_GROUPS,
    draught.daily_draught: draught_sql.DAILY_DRAUGHT,
    draught.draught_periods: draught_sql.DRAUGHT_PERIODS,
    draught.draught_outliers: draught_sql.DRAUGHT_OUTLIERS,
    draught.draught_at_position: draught_sql.FIXES_WITH_DRAUGHT,
    weather.interpolate_parameter: weather_sql.WAVE_HEIGHTS,
    weather.enrich_weather: weather_sql.ENRICHED_MESSAGES,
    weather.interpolate_wind_direction: weather_sql.WIND_DIRECTIONS,
    weather.load_weather_grid: weather_sql.CURRENT_GRID,
    weather.reenrich_revised_weather: weather_sql.REVISED_VALUES,
    weather.weather_layer_gaps: weather_sql.LAYER_GAPS,
    weather.weather_coverage: weather_sql.COVERAGE_OUTCOMES,
    weather.wind_consistency: weather_sql.INCONSISTENT_WIND,
    weather.relative_wind: weather_sql.RELATIVE_WIND,
    weather.vessel_weather_exposure: weather_sql.DAILY_EXPOSURE,
    weather.speed_by_draught_and_waves: weather_sql.SPEED_BY_BANDS,
    tracks.track_segments: tracks_sql.SEGMENTS,
    tracks.position_spikes: tracks_sql.SPIKES,
    tracks.vessel_stops: tracks_sql.STOPS,
    tracks.track_resample: tracks_sql.RESAMPLED_POSITIONS,
    tracks.traffic_density: tracks_sql.CELL_TRAFFIC,
    tracks.vessel_encounters: tracks_sql.ENCOUNTERS,
    tracks.shared_identities: tracks_sql.JUMP_COUNTS,
    tracks.harbour_areas: tracks_sql.HARBOUR_CELLS,
    tracks.voyage_log: tracks_sql.VOYAGES,
    streams.stream_enrich_weather: streams_sql.TIMED_WEATHER,
    streams.stream_hourly_traffic: streams_sql.HOURLY_TRAFFIC,
    streams.stream_vessel_state: streams_sql.VESSEL_STATES,
    streams.stream_vessel_sessions: streams_sql.SESSIONS,
    streams.stream_draught_changes: streams_sql.DRAUGHT_CHANGES,
    streams.stream_locate_draught: streams_sql.LOCATED_READINGS,
}


@functools.cache
def run_side_by_side(spark, data_dir: str, queries: frozenset) -> dict:
    """Run the queries concurrently, which is much faster because planning dominates on tables this small."""
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, spark, data_dir, query):
    selected_queries = frozenset(
        item.callspec.params["query"]
        for item in request.session.items
        if item.path == request.path
    )
    actual = run_side_by_side(spark, data_dir, selected_queries)[query].result()
    assert_same_rows(records(actual), run_sql(data_dir, STATEMENTS[query]))

"""Tests for track operators that have no exact row-level expected output. The vessels built here are synthetic."""

import collections
import itertools
import math
import random

import pytest
from pyspark.sql.functions import col, substring

from plimsoll.operators import lanes
from plimsoll.operators.regions import find_harbour_areas
from plimsoll.operators.series import fixes
from plimsoll.operators.shared_tracks import split_shared_tracks
from plimsoll.operators.simplify import simplify
from plimsoll.operators.voyages import build_voyage_log
from plimsoll.plans import tracks
from plimsoll.plans.terms_sql import HALF_HOUR_MICROS, SERIES_CTE
from plimsoll.settings import MIN_SLICE_ROWS, overriding
from plimsoll.sources.tables import SCHEMAS, read_messages
from tests.conftest import TINY_LIMITS
from tests.support.frames import (
    assert_same_rows,
    collect_column,
    frame,
    make_messages_df,
    records,
    run_sql,
    stamp,
)

DAY = 48 * HALF_HOUR_MICROS


def pieces(data_dir: str) -> list[list[dict]]:
    segments = []
    for fix in run_sql(
        data_dir,
        f"WITH {SERIES_CTE} SELECT msg_id, mmsi, micros, lat, lon FROM track ORDER BY 2, 3",
    ):
        prev_fix = segments[-1][-1] if segments else None
        same_vessel_day = prev_fix and (
            prev_fix["mmsi"],
            prev_fix["micros"] // DAY,
        ) == (fix["mmsi"], fix["micros"] // DAY)
        if not same_vessel_day or fix["micros"] - prev_fix["micros"] > HALF_HOUR_MICROS:
            segments.append([])
        segments[-1].append(fix)
    return segments


def error_m(fix: dict, start_fix: dict, end_fix: dict) -> float:
    fraction = (fix["micros"] - start_fix["micros"]) / (
        end_fix["micros"] - start_fix["micros"]
    )
    y, x = (
        math.radians(start_fix[axis] + (end_fix[axis] - start_fix[axis]) * fraction)
        for axis in ("lat", "lon")
    )
    lat = math.radians(fix["lat"])
    lon = math.radians(fix["lon"])
    haversine = (
        math.sin((lat - y) / 2) ** 2
        + math.cos(y) * math.cos(lat) * math.sin((lon - x) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1)))


def kept_by_worst_fit(piece: list[dict]) -> int:
    n_retained = min(2, len(piece))
    index_ranges = [(0, len(piece) - 1)]
    for first, last in index_ranges:
        errors = {
            index: error_m(piece[index], piece[first], piece[last])
            for index in range(first + 1, last)
        }
        if errors and errors[split_index := max(errors, key=errors.get)] > 200:
            n_retained += 1
            index_ranges += [(first, split_index), (split_index, last)]
    return n_retained


def test_simplified_tracks_reconstruct_every_fix_within_tolerance(spark, data_dir):
    retained_ids = collect_column(tracks.simplify_tracks(spark, data_dir), "msg_id")
    unmatched_ids = set(retained_ids)
    assert len(unmatched_ids) == len(retained_ids)
    for segment in pieces(data_dir):
        retained_indices = [
            index for index, fix in enumerate(segment) if fix["msg_id"] in unmatched_ids
        ]
        unmatched_ids -= {fix["msg_id"] for fix in segment}
        assert (retained_indices[0], retained_indices[-1]) == (0, len(segment) - 1)
        for first, last in itertools.pairwise(retained_indices):
            assert all(
                error_m(fix, segment[first], segment[last]) <= 200
                for fix in segment[first + 1 : last]
            )
    assert not unmatched_ids


def test_simplify_retains_about_as_few_fixes_as_douglas_peucker(spark, sample_dir):
    assert tracks.simplify_tracks(spark, sample_dir).count() <= 1.05 * sum(
        map(kept_by_worst_fit, pieces(sample_dir))
    )


def test_simplify_result_is_unchanged_when_days_exceed_size_limits(spark, rough_dir):
    baseline_ids = collect_column(tracks.simplify_tracks(spark, rough_dir), "msg_id")
    with overriding(spark, TINY_LIMITS):
        assert (
            collect_column(tracks.simplify_tracks(spark, rough_dir), "msg_id")
            == baseline_ids
        )
    assert len(baseline_ids) <= 1.5 * sum(map(kept_by_worst_fit, pieces(rough_dir)))


def test_long_straight_segment_retains_only_endpoints(spark):
    timestamp_expr = "string(make_timestamp_ntz(2024, 3, 1, 0, 0, 0) + make_dt_interval(0, 0, 0, id / 5)) AS timestamp"
    stationary_df = spark.range(380_000).selectExpr(
        "id AS msg_id",
        "string(id < 80000) AS mmsi",
        timestamp_expr,
        "1D AS lat",
        "2D AS lon",
    )
    assert collect_column(simplify(stationary_df), "msg_id") == [
        0,
        79_999,
        80_000,
        379_999,
    ]


def test_segment_can_span_arrow_batches(spark):
    turning_track = [
        {"mmsi": "a", "timestamp": stamp(n), "lat": min(n, 20) / 100, "lon": n / 100}
        for n in range(40)
    ]
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert collect_column(
            simplify(make_messages_df(spark, turning_track)), "msg_id"
        ) == [0, 20, 39]


def make_voyage(
    mmsi: str, detour: float, eastward: bool, spike_at: int | None = None
) -> list[dict]:
    """Build a voyage with 12 fixes in the origin harbour, 40 along a curved route and 12 in the destination harbour."""
    rng = random.Random(mmsi)
    fractions = [0] * 12 + [step / 41 for step in range(1, 41)] + [1] * 12
    amplitude = 0.1 + detour + rng.uniform(-0.005, 0.005)
    return [
        {
            "mmsi": mmsi,
            "timestamp": stamp(10 * step),
            "speed": 10.0 if 0 < fraction < 1 else 0.0,
        }
        | {
            "lat": 50.01
            + amplitude * math.sin(math.pi * fraction)
            + 0.3 * (step == spike_at),
            "lon": 0.01 + 2 * fraction,
        }
        for step, fraction in enumerate(fractions if eastward else reversed(fractions))
    ]


def test_voyage_log_scans_messages_four_times(spark, tiny_limits):
    reports = [fix for i in range(4) for fix in make_voyage(f"ship {i}", 0, True)]
    messages = make_messages_df(spark, reports)
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    voyage_log = build_voyage_log(
        messages.mapInArrow(count_rows, messages.schema),
        frame(spark, SCHEMAS["weather_nodes"], []),
    )
    assert collect_column(voyage_log, "n_fixes", "mmsi") == [42] * 4
    assert n_rows_read.value == 4 * len(reports)


@pytest.mark.parametrize("slice_rows", [1, 8192], ids=["cuts at every fix", "no cuts"])
def test_voyage_log_handles_spikes_nulls_and_duplicates(spark, slice_rows):
    reports = make_voyage("laden", 0, True) + make_voyage(
        "spiked", 0, False, spike_at=30
    )
    reports += [
        fix | {null_column: None}
        for fix in reports[:64:4]
        for null_column in ("mmsi", "timestamp", "lat")
    ]
    draughts = [
        (stamp(-5), 4.0),
        (stamp(100), 9.5),
        (stamp(200), 0.0),
        (None, 7.0),
        (stamp(600), 3.0),
    ]
    reports += [
        {"mmsi": mmsi, "timestamp": ts, "draught": draught}
        for mmsi in ("laden", None)
        for ts, draught in draughts
    ]
    messages = make_messages_df(
        spark, [report | {"msg_id": i // 2} for i, report in enumerate(reports)] * 2
    )
    with overriding(
        spark,
        {MIN_SLICE_ROWS.key: str(slice_rows), "spark.sql.shuffle.partitions": "32"},
    ):
        voyage_log = build_voyage_log(
            messages, frame(spark, SCHEMAS["weather_nodes"], [])
        )
        actual = sorted(
            map(
                tuple,
                voyage_log.select(
                    "mmsi", "n_fixes", "draught", "mean_wind_speed"
                ).collect(),
            )
        )
    assert actual == [("laden", 42, 9.5, None), ("spiked", 41, None, None)]


def test_lane_follows_typical_route_and_only_detour_is_flagged(spark):
    typical_fixes = [
        fix for i in range(8) for fix in make_voyage(f"usual {i}", 0, i % 2 == 0)
    ]
    messages = make_messages_df(
        spark,
        typical_fixes
        + make_voyage("straight", -0.1, True)
        + make_voyage("spiked", 0, False, spike_at=30),
    )
    crossings = lanes.get_station_crossings(
        fixes(messages), find_harbour_areas(messages)
    )
    lanes_df = lanes.learn_lanes(crossings)
    assert 10 < max(abs(row["centre_km"]) for row in records(lanes_df)) < 12
    voyages = records(lanes.flag_off_lane_voyages(crossings, lanes_df))
    assert len(voyages) == 10
    assert [row["mmsi"] for row in voyages if row["off_lane"]] == ["straight"]


def test_learns_two_lanes_and_flags_voyage_between_them(spark):
    northern_fixes = [
        fix for i in range(12) for fix in make_voyage(f"north {i}", 0, i % 2 == 0)
    ]
    southern_fixes = [
        fix for i in range(5) for fix in make_voyage(f"south {i}", -0.25, i % 2 == 0)
    ]
    messages = make_messages_df(
        spark, northern_fixes + southern_fixes + make_voyage("between", -0.12, True)
    )
    crossings = lanes.get_station_crossings(
        fixes(messages), find_harbour_areas(messages)
    )
    lanes_df = lanes.learn_lanes(crossings)
    assert lanes_df.filter(col("station") == lanes.NUM_STATIONS // 2).count() == 2
    assert [
        row["mmsi"]
        for row in records(lanes.flag_off_lane_voyages(crossings, lanes_df))
        if row["off_lane"]
    ] == ["between"]


def test_few_regular_service_voyages_are_off_lane(spark, sample_dir):
    voyages = records(tracks.learn_service_lanes(spark, sample_dir))
    deviations_km = [row["deviation_km"] for row in voyages if row["off_lane"]]
    assert 0 < len(deviations_km) < len(voyages) / 5 and min(deviations_km) > 2


def test_splits_crossing_vessels_with_shared_mmsi_across_tiles(spark, tiny_limits):
    speed_knots = 0.002 * 60 * 60
    routes = {
        "east": (0, 0.002, 90.0),
        "north": (0.002, 0, 0.0),
        "west": (0, -0.002, 270.0),
    }
    shared_mmsi_fixes = [
        {
            "mmsi": "shared",
            "timestamp": stamp(minute),
            "lat": lat_rate * minute,
            "lon": 4 + lon_rate * minute,
        }
        | {"speed": speed_knots, "course": course, "shipname": name}
        for lag, (name, (lat_rate, lon_rate, course)) in enumerate(routes.items())
        for minute in range(-400 + 3 * lag, 400, 10)
    ]
    unique_mmsi_fixes = [
        {"mmsi": "single", "timestamp": stamp(minute), "lat": 1.0, "lon": 1.0}
        for minute in range(20)
    ]
    track_ids = collect_column(
        split_shared_tracks(
            make_messages_df(
                spark, shared_mmsi_fixes + shared_mmsi_fixes[:5] + unique_mmsi_fixes
            )
        ),
        "track_id",
    )
    assert track_ids == [80 * (i // 80) for i in range(240)] + [0] * 5


def test_recovers_sample_tracks_merged_under_shared_mmsi(spark, sample_dir):
    messages = read_messages(spark, sample_dir).filter("mmsi LIKE '2________'")
    true_mmsi_by_msg_id = {
        row["msg_id"]: row["mmsi"] for row in records(fixes(messages))
    }
    counts_by_track = collections.defaultdict(collections.Counter)
    for row in records(
        split_shared_tracks(messages.withColumn("mmsi", substring("mmsi", -1, 1)))
    ):
        counts_by_track[row["track_id"]][true_mmsi_by_msg_id[row["msg_id"]]] += 1
    n_fixes = sum(counts.total() for counts in counts_by_track.values())
    purity = sum(max(counts.values()) for counts in counts_by_track.values()) / n_fixes
    long_track_fraction = (
        sum(
            counts.total()
            for counts in counts_by_track.values()
            if counts.total() >= 10
        )
        / n_fixes
    )
    assert n_fixes > 0.9 * len(true_mmsi_by_msg_id)
    assert purity > 0.85
    assert long_track_fraction > 0.85


def test_track_splitting_in_dense_tile_is_independent_of_partitioning(spark):
    rng, reports = random.Random(0), []
    for _ in range(300):
        lat, lon, course, start = (
            rng.uniform(*bounds)
            for bounds in ((0.3, 1.2), (0.3, 1.2), (0, 360), (300, 310))
        )
        lat_rate, lon_rate = (
            12 / 3600 * trig_fn(math.radians(course))
            for trig_fn in (math.cos, math.sin)
        )
        reports += [
            {
                "mmsi": "shared",
                "timestamp": stamp(start + minute),
                "speed": 12.0,
                "course": course,
            }
            | {"lat": lat + lat_rate * minute, "lon": lon + lon_rate * minute}
            for minute in range(0, 120, 10)
        ]
    baseline_rows = records(split_shared_tracks(make_messages_df(spark, reports)))
    assert sum(
        row["track_id"] == row["msg_id"] // 12 * 12 for row in baseline_rows
    ) > 0.98 * len(reports)
    with overriding(
        spark, {MIN_SLICE_ROWS.key: "8", "spark.sql.shuffle.partitions": "7"}
    ):
        assert_same_rows(
            split_shared_tracks(make_messages_df(spark, reports)), baseline_rows
        )


def test_named_queries_find_tracks_and_voyages_in_sample_data(spark, sample_dir):
    track_rows = records(tracks.split_shared_tracks(spark, sample_dir))
    track_sizes = collections.Counter(row["track_id"] for row in track_rows)
    assert all(row["track_fixes"] == track_sizes[row["track_id"]] for row in track_rows)
    assert sum(size for size in track_sizes.values() if size >= 10) > 0.8 * len(
        track_rows
    )
    voyages = records(tracks.learn_shipping_lanes(spark, sample_dir))
    assert sum(bool(row["off_lane"]) for row in voyages) < len(voyages) / 2

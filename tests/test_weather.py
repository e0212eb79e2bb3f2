"""Test interpolation and grid maintenance against hand-computed cases and pure Python reference implementations."""

import collections
import itertools
import math
import re

import pytest

from plimsoll.jobs import forecasts
from plimsoll.operators import interpolation
from plimsoll.operators.gap_filling import fill_gaps
from plimsoll.operators.grid import Grid, current_nodes
from plimsoll.operators.interpolation import interpolate, interpolate_direction
from plimsoll.plans import weather, weather_sql
from plimsoll.plans.terms_sql import NODES_CTE, SERIES_CTE, SIX_HOURS_MICROS
from plimsoll.schema import WEATHER_PARAMETERS
from plimsoll.settings import MAX_BROADCAST_BYTES, MAX_DAYS_PER_TASK, overriding
from plimsoll.sources.store import StoredTable
from plimsoll.sources.tables import SCHEMAS, read_forecasts, read_messages
from tests.support.frames import (
    assert_same_rows,
    at,
    collect_column,
    frame,
    from_micros,
    make_messages_df,
    get_query_plan,
    records,
    run_sql,
    stamp,
)


def get_latest_forecast_values(
    data_dir: str, parameter: str
) -> dict[tuple, float | None]:
    rows = run_sql(
        data_dir,
        f"WITH {NODES_CTE} SELECT * FROM nodes WHERE parameter_name = '{parameter}'",
    )
    return {
        (
            row["t"] // SIX_HOURS_MICROS,
            round(row["lat"] * 4),
            round(row["lon"] * 4),
        ): row["value"]
        for row in rows
    }


def place(node: tuple, time_column: str) -> dict:
    return {
        time_column: from_micros(node[0] * SIX_HOURS_MICROS),
        "lat": node[1] / 4,
        "lon": node[2] / 4,
    }


def test_interpolation_reproduces_linear_field_on_custom_grid_across_tiles(spark):
    def linear_field(minute, lat, lon):
        return minute + 100.0 * lat - 7.0 * lon

    nodes = itertools.product(
        range(-300, 301, 60), *[[step / 10 for step in range(-6, 7)]] * 2
    )
    grid_rows = [
        ("Salinity", at(minute), lat, lon, at(0), linear_field(minute, lat, lon))
        for minute, lat, lon in nodes
    ]
    points = list(
        itertools.product(
            [-300, -0.5, 0, 239, 300], [-0.6, -0.4, -0.01, 0.35], [-0.45, 0.0, 0.4, 0.6]
        )
    )
    out_of_bounds = [(300.01, 0.0, 0.0), (0, -0.61, 0.0), (0, 0.0, 0.61)]
    messages = make_messages_df(
        spark,
        [
            {"timestamp": stamp(t), "lat": y, "lon": x}
            for t, y, x in points + out_of_bounds
        ],
    )
    result_df = interpolate(
        messages,
        frame(spark, SCHEMAS["weather_nodes"], grid_rows),
        {"salinity": "Salinity"},
        grid=Grid(0.1, 3600),
    )
    assert collect_column(result_df, "salinity") == pytest.approx(
        [*itertools.starmap(linear_field, points), None, None, None]
    )


def test_only_direction_interpolation_wraps_around_north(spark):
    angles = {0.0: 350.0, 0.25: 10.0, 0.5: 190.0}
    grid_rows = [
        ("Wind Direction", at(0), 0.0, lon, at(0), angle)
        for lon, angle in angles.items()
    ]
    grid = frame(spark, SCHEMAS["weather_nodes"], grid_rows)
    messages = make_messages_df(
        spark,
        [{"timestamp": stamp(0), "lat": 0.0, "lon": lon} for lon in (0.125, 0.375)],
    )
    assert collect_column(interpolate(messages, grid), "wind_direction") == [
        180.0,
        100.0,
    ]
    assert collect_column(
        interpolate_direction(messages, grid, "angle", "Wind Direction"), "angle"
    ) == [0.0, None]


def test_forecast_upsert_is_order_independent_and_idempotent(
    spark, rough_dir, tmp_path
):
    forecasts_df = read_forecasts(spark, rough_dir)
    for bucket in (1, 0, 1):
        forecasts.upsert_forecasts(
            forecasts_df.filter(f"pmod(hash(issued_at, parameter_name), 2) = {bucket}"),
            str(tmp_path),
        )
    assert_same_rows(
        forecasts.read_grid(spark, str(tmp_path)),
        run_sql(rough_dir, weather_sql.CURRENT_GRID),
    )

    is_invalid = "parameter_name = 'wave height' OR lat = 0.1 OR unix_seconds(valid_time) % 21600 != 0"
    quarantined_df = StoredTable(spark, f"{tmp_path}/quarantine").read().drop("day")
    assert_same_rows(quarantined_df.filter(is_invalid), forecasts_df.filter(is_invalid))
    messages = read_messages(spark, rough_dir).select(
        "msg_id", "timestamp", "lat", "lon"
    )
    assert_same_rows(
        forecasts.read_tiles(spark, str(tmp_path)).interpolate(messages),
        interpolate(messages, forecasts_df),
    )


def test_applying_revisions_matches_full_recompute(spark, rough_dir, tmp_path):
    forecasts_df = read_forecasts(spark, rough_dir)
    messages = read_messages(spark, rough_dir)
    forecasts.write_enriched_messages(
        messages, forecasts.get_initial_forecasts(forecasts_df), str(tmp_path)
    )
    for _ in range(2):
        forecasts.apply_revisions(forecasts_df, str(tmp_path))
        stored_df = (
            StoredTable(spark, str(tmp_path))
            .read()
            .select("msg_id", "mmsi", *WEATHER_PARAMETERS)
        )
        assert_same_rows(stored_df, run_sql(rough_dir, weather_sql.ENRICHED_MESSAGES))


def test_revisions_apply_late_and_reverted_values(spark, tmp_path):
    revisions = [
        ("Temperature", at(0), 0.0, 0.0, at(i), value)
        for i, value in enumerate([280.0, 290.0, 280.0])
    ]
    messages = make_messages_df(
        spark, [{"timestamp": stamp(0), "lat": 0.0, "lon": 0.0}]
    )
    forecasts.write_enriched_messages(
        messages, frame(spark, SCHEMAS["weather_nodes"], []), str(tmp_path)
    )
    for i, revision in enumerate(revisions):
        forecasts.apply_revisions(
            frame(spark, SCHEMAS["weather_nodes"], revisions[: i + 1]), str(tmp_path)
        )
        assert collect_column(
            StoredTable(spark, str(tmp_path)).read(), "temperature"
        ) == [revision[-1]]


def make_temperature_forecasts(spark, revised_steps: list[int]):
    """Build ten days of six-hourly forecasts of 280 at one location, plus a revision to 290 for `revised_steps`."""
    versions = [(step, 0, 280.0) for step in range(40)] + [
        (step, 1, 290.0) for step in revised_steps
    ]
    rows = [
        ("Temperature", at(360 * step), 0.0, 0.0, at(issue_minute), value)
        for step, issue_minute, value in versions
    ]
    return frame(spark, SCHEMAS["weather_nodes"], rows)


@pytest.mark.parametrize(
    ("layout", "broadcast_bytes", "revised_steps", "shuffled"),
    [
        ("timestamp", 1 << 20, [2], [False, False]),
        ("mmsi", 1 << 20, [2, 6, 10, 14, 18], [True, True]),
        ("timestamp", 0, [2], [True, False]),
    ],
    ids=["in order of time", "many days in a task", "shuffled by tile"],
)
def test_repartitions_by_day_only_if_a_task_could_span_many_days(
    spark, tmp_path, monkeypatch, layout, broadcast_bytes, revised_steps, shuffled
):
    plans, original_update = [], StoredTable._update

    def capture_write_plan(table, rows, *args):
        if table.partition_by:
            plans.append(get_query_plan(rows))
        return original_update(table, rows, *args)

    monkeypatch.setattr(StoredTable, "_update", capture_write_plan)
    reports = [
        {"mmsi": str(hour % 4), "timestamp": stamp(60 * hour), "lat": 0.0, "lon": 0.0}
        for hour in range(192)
    ]
    messages = make_messages_df(spark, reports).repartitionByRange(4, layout)
    forecasts_df = make_temperature_forecasts(spark, revised_steps)
    with overriding(
        spark,
        {MAX_DAYS_PER_TASK.key: "4", MAX_BROADCAST_BYTES.key: str(broadcast_bytes)},
    ):
        forecasts.write_enriched_messages(
            messages, forecasts.get_initial_forecasts(forecasts_df), str(tmp_path)
        )
        assert forecasts.apply_revisions(
            forecasts_df, str(tmp_path)
        ).count() == 11 * len(revised_steps)
    assert ["hashpartitioning(day" in plan for plan in plans] == shuffled
    assert len(StoredTable(spark, str(tmp_path)).read().inputFiles()) < 12


@pytest.mark.parametrize("max_days", [0, 16], ids=["gathered", "written in place"])
def test_revision_updates_rows_within_one_time_step_and_preserves_nulls_and_duplicates(
    spark, tmp_path, max_days
):
    timestamps = [
        *map(stamp, (1080, 1260, 1440, 1620, 1800)),
        "2024-03-01T23:00:00-04:00",
        "soon",
    ]
    reports = [
        {"msg_id": msg_id, "timestamp": ts, "lat": 0.0, "lon": 0.0}
        for msg_id, ts in enumerate(timestamps)
    ]
    reports += [reports[2], reports[2] | {"msg_id": None}]
    reports += [
        reports[2] | {"msg_id": 7, key: None, "nil_keys": [key]}
        for key in ("timestamp", "lat")
    ]
    messages = make_messages_df(spark, reports)
    forecasts_df = make_temperature_forecasts(spark, [4])
    with overriding(spark, {MAX_DAYS_PER_TASK.key: str(max_days)}):
        forecasts.write_enriched_messages(
            messages, forecasts.get_initial_forecasts(forecasts_df), str(tmp_path)
        )
        changes = forecasts.apply_revisions(forecasts_df, str(tmp_path))
        assert forecasts.apply_revisions(forecasts_df, str(tmp_path)).isEmpty()

    expected = [
        (1, 285.0),
        (2, 290.0),
        (2, 290.0),
        (None, 290.0),
        (3, 285.0),
        (5, 285.0),
    ]
    assert_same_rows(
        changes.select("msg_id", "new_value"),
        frame(spark, "msg_id bigint, new_value double", expected),
    )
    columns = ["msg_id", "timestamp", *WEATHER_PARAMETERS]
    stored_df = StoredTable(spark, str(tmp_path)).read()
    assert_same_rows(
        stored_df.select(columns), interpolate(messages, forecasts_df).select(columns)
    )


def test_small_batch_pushes_down_grid_filter_and_avoids_shuffle(
    spark, sample_dir, monkeypatch
):
    forecasts_df = read_forecasts(spark, sample_dir)
    scan_plans = []
    messages = read_messages(spark, sample_dir).select(
        "msg_id", "timestamp", "lat", "lon"
    )
    batch_df = messages.filter("timestamp RLIKE '^(2024-03-01T23|1970|2043)'")
    expected = records(interpolate(batch_df, forecasts_df))

    def capture_scan_plan(df, *args):
        scan_plans.append(get_query_plan(df, "formatted"))
        return current_nodes(df, *args)

    full_grid_bytes = (
        interpolation.WeatherTiles.of_forecasts(forecasts_df).table.count() * 9000
    )
    monkeypatch.setattr(interpolation, "current_nodes", capture_scan_plan)
    with overriding(spark, {MAX_BROADCAST_BYTES.key: str(full_grid_bytes // 3)}):
        enriched_df = interpolate(batch_df, forecasts_df)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(valid_time", scan_plans[0])
    assert "hashpartitioning" not in get_query_plan(enriched_df)
    assert any(row["temperature"] for row in expected)
    assert_same_rows(enriched_df, expected)


def test_gap_filling_matches_iterative_neighbour_mean_regardless_of_tile_size(
    spark, data_dir
):
    values = get_latest_forecast_values(data_dir, "Wave Height")
    fill_round_by_node = {node: None for node, value in values.items() if value is None}
    for round_no in itertools.count(1):
        means = {}
        for t, y, x in (node for node in fill_round_by_node if values[node] is None):
            neighbour_values = map(
                values.get, [(t, y - 1, x), (t, y + 1, x), (t, y, x - 1), (t, y, x + 1)]
            )
            if non_null_values := [
                value for value in neighbour_values if value is not None
            ]:
                means[t, y, x] = sum(non_null_values) / len(non_null_values)
        if not means:
            break
        values |= means
        fill_round_by_node |= dict.fromkeys(means, round_no)
    expected = [
        place(node, "valid_time") | {"wave_height": values[node], "round_no": round_no}
        for node, round_no in fill_round_by_node.items()
    ]
    assert_same_rows(weather.fill_wave_gaps(spark, data_dir), expected)
    small_tile_result = fill_gaps(
        read_forecasts(spark, data_dir), "Wave Height", tile=8, margin=6
    )
    assert_same_rows(
        small_tile_result.withColumnRenamed("value", "wave_height"), expected
    )


def test_storm_systems_are_connected_components_of_high_wind_nodes(spark, data_dir):
    speeds = {
        node: speed
        for node, speed in get_latest_forecast_values(data_dir, "Wind Speed").items()
        if (speed or 0) >= 10.8
    }
    vessels_by_node = collections.defaultdict(set)
    for fix in run_sql(
        data_dir, f"WITH {SERIES_CTE} SELECT mmsi, micros, lat, lon FROM fixes"
    ):
        grid_coords = fix["micros"] / SIX_HOURS_MICROS, fix["lat"] * 4, fix["lon"] * 4
        vessels_by_node[tuple(math.floor(coord + 0.5) for coord in grid_coords)].add(
            fix["mmsi"]
        )

    expected, unvisited = [], set(speeds)
    while unvisited:
        component = [unvisited.pop()]
        for t, y, x in component:
            neighbours = {
                node
                for d in (-1, 1)
                for node in ((t + d, y, x), (t, y + d, x), (t, y, x + d))
            } & unvisited
            unvisited -= neighbours
            component += neighbours
        expected.append(
            place(min(component), "start_time")
            | {
                "end_time": from_micros(max(component)[0] * SIX_HOURS_MICROS),
                "n_nodes": len(component),
            }
            | {"peak_speed": max(map(speeds.get, component))}
            | {
                "n_vessels": len(
                    set().union(*(vessels_by_node[node] for node in component))
                )
            }
        )
    assert_same_rows(weather.storm_systems(spark, data_dir), expected)

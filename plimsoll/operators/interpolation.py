"""Interpolate gridded weather at the position and time of each message.

Nodes are packed into tiles of 4 x 4 x 4 cells, one row per tile, with boundary nodes replicated
in adjacent tiles. All eight corners of a message's cell are then in one row, so a single equi-join
handles any number of parameters, and the grid only roughly doubles in size. If the grid is too large
to broadcast, only the tiles that contain points are built. These are often small enough to broadcast,
so processing an hour of messages avoids both scanning years of weather and shuffling the messages.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    atan2,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    cos,
    degrees,
    explode,
    expr,
    floor,
    get,
    hypot,
    lit,
    pmod,
    radians,
    sequence,
    shiftright,
    sin,
    spark_partition_id,
    struct,
    transform,
    when,
)

from plimsoll.functions.columns import (
    ColumnOrName,
    as_column,
    isolate_codegen,
    with_pushdown_barrier,
    add_filter_barrier,
    floor_div,
    quoted,
)
from plimsoll.functions.fields import has_valid_position
from plimsoll.functions.time import parse_timestamp_micros
from plimsoll.operators.grid import NODE_KEYS, STANDARD_GRID, Grid, current_nodes
from plimsoll.schema import WEATHER_PARAMETERS
from plimsoll.settings import MAX_BROADCAST_BYTES
from plimsoll.workspace import materialize_with_count, materialize_with_metrics

# Maps each cell corner's column name to its offset (0 or 1) along the three axes.
CORNERS = {
    f"_corner_{t}{y}{x}": (t, y, x) for t, y, x in itertools.product((0, 1), repeat=3)
}

_TILE_BITS = 2
_TILE_CELLS = 1 << _TILE_BITS
_TILE_NODES = (_TILE_CELLS + 1) ** 3
_TILE = [f"_tile_{axis}" for axis in NODE_KEYS]

# Approximate size of a forecast row in a tile. Used only to decide whether tile pruning is worthwhile.
_BYTES_PER_FORECAST = 48
_MAX_PERIODS = 32
_SENTINEL_TILE = -(1 << 60)

# A tile stores its nodes in a flat array. A node's slot is its array index, derived from the node and tile indices.
_STRIDES = dict(zip(NODE_KEYS, ((_TILE_CELLS + 1) ** 2, _TILE_CELLS + 1, 1)))
_SLOT_INDEX_SQL = " + ".join(
    f"int({axis} - _tile_{axis} * {_TILE_CELLS}) * {stride}"
    for axis, stride in _STRIDES.items()
)


@dataclass(frozen=True)
class WeatherTiles:
    """Node values materialized as tiles for point lookups. Build once and reuse."""

    table: DataFrame
    columns: Sequence[str]
    grid: Grid
    is_broadcast: bool

    @classmethod
    def of_forecasts(
        cls,
        forecasts: DataFrame,
        parameters: dict[str, str] = WEATHER_PARAMETERS,
        grid: Grid = STANDARD_GRID,
    ) -> "WeatherTiles":
        """Build tiles from the latest values of `parameters`, a mapping from column name to parameter name."""
        return cls.of_nodes(current_nodes(forecasts, parameters, grid), grid)

    @classmethod
    def for_points(
        cls,
        points: DataFrame,
        forecasts: DataFrame,
        parameters: dict[str, str] = WEATHER_PARAMETERS,
        micros: ColumnOrName | None = None,
        grid: Grid = STANDARD_GRID,
    ) -> "WeatherTiles":
        """Like `of_forecasts`, but valid only for `points`. Pruning a large grid costs an extra scan of `points`."""
        if forecasts.count() * _BYTES_PER_FORECAST <= MAX_BROADCAST_BYTES.get(
            forecasts.sparkSession
        ):
            return cls.of_forecasts(forecasts, parameters, grid)
        required_tiles = (
            _with_grid_cell(points, micros, grid).select(*_TILE).dropna().distinct()
        )
        required_tiles, metrics = materialize_with_metrics(
            required_tiles, times=collect_set(_TILE[0])
        )
        pruned_forecasts = forecasts.filter(
            _build_valid_time_filter(sorted(metrics["times"]), grid)
        )
        return cls.of_nodes(
            current_nodes(pruned_forecasts, parameters, grid), grid, required_tiles
        )

    @classmethod
    def of_nodes(
        cls,
        nodes: DataFrame,
        grid: Grid = STANDARD_GRID,
        required_tiles: DataFrame | None = None,
    ) -> "WeatherTiles":
        """Build tiles from numeric columns with one row per node, optionally limited to `required_tiles`."""
        columns = nodes.drop(*NODE_KEYS).columns
        for axis, tile in zip(NODE_KEYS, _TILE):
            first = shiftright(col(axis) - 1, _TILE_BITS)
            last = shiftright(axis, _TILE_BITS)
            nodes = nodes.withColumn(tile, explode(sequence(first, last)))
        if required_tiles is not None:
            nodes = nodes.join(required_tiles, _TILE, "left_semi")
        all_slots = sequence(lit(0), lit(_TILE_NODES - 1))
        by_slot = transform(
            all_slots,
            lambda slot: get("found", array_position("slots", slot).cast("int") - 1),
        )
        table, n_tiles = materialize_with_count(
            nodes.select(
                *_TILE,
                expr(_SLOT_INDEX_SQL).alias("slot"),
                struct(*map(quoted, columns)).alias("node"),
            )
            # A tile has few nodes, spread across all tasks, so map-side aggregation would not help.
            .repartition(*_TILE)
            .groupBy(*_TILE)
            .agg(
                collect_list("slot").alias("slots"), collect_list("node").alias("found")
            )
            .select(*_TILE, by_slot.alias("_nodes"))
        )
        # In memory a node takes eight bytes for each value, eight for its offset and eight for its null flags.
        n_bytes = n_tiles * _TILE_NODES * 8 * (len(columns) + 2)
        can_broadcast = n_bytes <= MAX_BROADCAST_BYTES.get(nodes.sparkSession)
        return cls(
            broadcast(table) if can_broadcast else table.hint("merge"),
            columns,
            grid,
            can_broadcast,
        )

    def around(
        self, points: DataFrame, micros: ColumnOrName | None = None
    ) -> DataFrame:
        """Add each point's cell indices (`ti`, `yi`, `xi`) and the nodes at the cell's `CORNERS` as structs.

        The time is read from `timestamp` unless `micros` is provided. `ti` is null without a time, and
        `yi` and `xi` are null without a valid position. A point on a cell face does not depend on the
        opposite face, so the corners of its own face are reused in place of the opposite ones.
        """
        corners = []
        for name, offsets in CORNERS.items():
            steps = "".join(
                f" + _step_{axis}"
                for axis, is_upper in zip(NODE_KEYS, offsets)
                if is_upper
            )
            corners.append(f"get(_nodes, _slot{steps}) AS {name}")
        steps = (
            f"IF(_past_{axis} > 0, {stride}, 0) AS _step_{axis}"
            for axis, stride in _STRIDES.items()
        )
        indexed = _with_grid_cell(points, micros, self.grid)
        if not self.is_broadcast:
            # Points without a time or position would skew the join. Salt their null keys with values that never match.
            indexed = indexed.withColumns(
                {
                    tile: coalesce(tile, _SENTINEL_TILE + spark_partition_id())
                    for tile in _TILE
                }
            )
        return (
            indexed.join(self.table, _TILE, "left")
            .selectExpr("*", f"{_SLOT_INDEX_SQL} AS _slot", *steps)
            .selectExpr("* EXCEPT (_nodes)", *corners)
        )

    def interpolate(
        self, points: DataFrame, micros: ColumnOrName | None = None
    ) -> DataFrame:
        """Add or replace the tiles' columns with values interpolated at each point. All points are kept."""
        other_columns = [
            quoted(name) for name in points.columns if name not in self.columns
        ]
        interpolated = self.around(points, micros).select(
            *other_columns,
            *(interpolate_trilinear(name).alias(name) for name in self.columns),
        )
        return add_filter_barrier(interpolated, self.columns)


def interpolate_trilinear(column: str) -> Column:
    """Interpolate `column` trilinearly from a point's cell corners. The result is null if any corner value is."""
    terms = [f"{corner}.{quoted(column)}" for corner in CORNERS]
    for axis in reversed(NODE_KEYS):
        terms = [
            f"({lower} * (1 - _past_{axis}) + {upper} * _past_{axis})"
            for lower, upper in itertools.batched(terms, 2)
        ]
    return isolate_codegen(expr(terms[0]))


def interpolate(
    points: DataFrame,
    forecasts: DataFrame,
    parameters: dict[str, str] = WEATHER_PARAMETERS,
    micros: ColumnOrName | None = None,
    grid: Grid = STANDARD_GRID,
) -> DataFrame:
    """Add an interpolated column for each of `parameters`, a mapping from column name to parameter name.

    The time is read from `timestamp` unless `micros` is provided. Values are not extrapolated,
    longitude does not wrap, and directions are treated as scalars.
    """
    return WeatherTiles.for_points(
        points, forecasts, parameters, micros, grid
    ).interpolate(points, micros)


def interpolate_direction(
    points: DataFrame,
    forecasts: DataFrame,
    column: str,
    parameter: str,
    grid: Grid = STANDARD_GRID,
) -> DataFrame:
    """Interpolate an angle in degrees as a unit vector, so that the midpoint of 350 and 10 is 0.

    Also adds `steadiness`, the length of the mean vector. The direction is null where the corner
    vectors cancel out.
    """
    vectors = current_nodes(forecasts, {"angle": parameter}, grid).select(
        *NODE_KEYS,
        sin(radians("angle")).alias("_east"),
        cos(radians("angle")).alias("_north"),
    )
    angle, length = col("_angle"), col("_length")
    direction = (
        when(length < 1e-6, None)
        .when(F.abs(angle) <= 1e-7, 0.0)
        .otherwise(pmod(angle, 360.0))
    )
    return (
        WeatherTiles.of_nodes(vectors, grid)
        .interpolate(points)
        .withColumns(
            {
                "_angle": degrees(atan2("_east", "_north")),
                "_length": hypot("_east", "_north"),
            }
        )
        .withColumns(
            {column: direction, "steadiness": when(length > 1, 1.0).otherwise(length)}
        )
        .drop("_east", "_north", "_angle", "_length")
    )


def _with_grid_cell(
    points: DataFrame, micros: ColumnOrName | None, grid: Grid
) -> DataFrame:
    """Add each point's cell indices, tile keys and fractional offsets within the cell (`_past_*`, 0 to 1)."""
    time = col("_time")
    y = col("_y")
    x = col("_x")
    time_step = grid.micros
    grid_coords = {"_y": grid.steps("lat"), "_x": grid.steps("lon")}
    fractions = pmod(time, time_step) / time_step, y - col("yi"), x - col("xi")
    return (
        points.withColumn(
            "_time",
            with_pushdown_barrier(
                parse_timestamp_micros() if micros is None else as_column(micros)
            ),
        )
        .withColumns(
            {
                name: when(has_valid_position(), steps)
                for name, steps in grid_coords.items()
            }
        )
        .withColumns({"ti": floor_div(time, time_step), "yi": floor(y), "xi": floor(x)})
        .withColumns(
            {f"_past_{axis}": fraction for axis, fraction in zip(NODE_KEYS, fractions)}
            | {
                tile: shiftright(axis, _TILE_BITS)
                for axis, tile in zip(NODE_KEYS, _TILE)
            }
        )
    )


def _build_valid_time_filter(tile_times: list[int], grid: Grid) -> Column:
    """Build a scan filter that covers the ascending `tile_times` with a bounded number of `valid_time` ranges.

    A single min-to-max range would prune poorly, as one bad timestamp can extend it by decades.
    """

    def get_tile_start(tile_time: int) -> Column:
        return grid.time_at(lit(tile_time * _TILE_CELLS).cast("bigint"))

    gaps = sorted(itertools.pairwise(tile_times), key=lambda pair: pair[0] - pair[1])[
        : _MAX_PERIODS - 1
    ]
    bounds = sorted(
        [
            *tile_times[:1],
            *(time for gap in gaps if gap[1] - gap[0] > 1 for time in gap),
            *tile_times[-1:],
        ]
    )
    periods = (
        (get_tile_start(first), get_tile_start(last + 1))
        for first, last in itertools.batched(bounds, 2)
    )
    return reduce(
        or_, itertools.starmap(col("valid_time").between, periods), lit(False)
    )

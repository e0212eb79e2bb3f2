"""Find vessel identity groups, harbour areas and storm systems using connected components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lpad,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from plimsoll.functions.fields import is_digits, is_stationary, has_valid_position
from plimsoll.functions.geo import grid_cell
from plimsoll.operators.components import with_components
from plimsoll.operators.grid import NODE_KEYS, STANDARD_GRID, Grid, current_nodes
from plimsoll.operators.joins import lookup_join
from plimsoll.operators.messages import concat
from plimsoll.operators.series import fixes
from plimsoll.schema import WEATHER_PARAMETERS, pick
from plimsoll.workspace import materialize

HARBOUR_CELLS_PER_DEGREE = 32
STRONG_BREEZE_MPS = 10.8

_PLACEHOLDER_HULL_NUMBER = "00000000"


def find_identity_groups(*reports: DataFrame) -> DataFrame:
    """Assign each MMSI that reported an inland hull number to a group of MMSIs linked by shared hulls.

    Transponders move between hulls, so links are followed transitively. `group_id` is the group's smallest MMSI.
    """
    # MMSIs and hull numbers share one bipartite graph, with hulls encoded as negative node IDs.
    edges = materialize(
        concat(*(df.select("mmsi", "eu_id") for df in reports))
        .filter(
            is_digits("eu_id", 8)
            & (col("eu_id") != _PLACEHOLDER_HULL_NUMBER)
            & is_digits("mmsi", 9)
        )
        .selectExpr("bigint(mmsi) AS a", "-bigint(eu_id) AS b")
        .distinct()
    )
    nodes = with_components(
        edges.select(explode(array("a", "b")).alias("node")).distinct(), edges
    )
    node = col("node")
    is_vessel = node >= 0

    def format_mmsi(node_id: Column) -> Column:
        return lpad(node_id.cast("string"), 9, "0")

    groups = nodes.groupBy("component").agg(
        format_mmsi(F.min(when(is_vessel, node))).alias("group_id"),
        count_if(is_vessel).alias("n_mmsi"),
        count_if(~is_vessel).alias("n_hulls"),
    )
    vessels = nodes.filter(is_vessel).select(
        format_mmsi(node).alias("mmsi"), "component"
    )
    return lookup_join(vessels, groups, ["component"]).drop("component")


def find_harbour_areas(
    messages: DataFrame,
    cells_per_degree: int = HARBOUR_CELLS_PER_DEGREE,
    min_messages: int = 10,
) -> DataFrame:
    """Return the cells with at least `min_messages` stationary reports, grouped into 8-connected areas.

    Each area is identified by its smallest (`cell_y`, `cell_x`) pair, as `area_y` and `area_x`.
    """
    dense_cells = (
        messages.filter(has_valid_position() & is_stationary())
        .groupBy(*grid_cell(cells_per_degree))
        .agg(count("*").alias("n_messages"))
        .filter(col("n_messages") >= min_messages)
    )
    cells = label_connected_cells(
        dense_cells, ["cell_y", "cell_x"], [(0, 1), (1, -1), (1, 0), (1, 1)]
    )
    min_cell = F.min(struct("cell_y", "cell_x"))
    areas = cells.groupBy("component").agg(
        min_cell["cell_y"].alias("area_y"),
        min_cell["cell_x"].alias("area_x"),
        count("*").alias("area_cells"),
    )
    return lookup_join(cells, areas, ["component"]).drop("component")


def find_storm_systems(
    forecasts: DataFrame,
    messages: DataFrame,
    min_speed: float = STRONG_BREEZE_MPS,
    grid: Grid = STANDARD_GRID,
) -> DataFrame:
    """Find connected components of high-wind nodes in space and time, and count the distinct vessels in each."""
    speeds = current_nodes(forecasts, pick(WEATHER_PARAMETERS, "wind_speed"), grid)
    high_wind_nodes = speeds.filter(col("wind_speed") >= min_speed)
    nodes = materialize(
        label_connected_cells(
            high_wind_nodes, NODE_KEYS, [(1, 0, 0), (0, 1, 0), (0, 0, 1)]
        )
    )
    systems = nodes.groupBy("component").agg(
        F.min(struct(*NODE_KEYS)).alias("origin"),
        grid.time_at(F.max("ti")).alias("end_time"),
        count("*").alias("n_nodes"),
        F.max("wind_speed").alias("peak_speed"),
    )
    vessel_counts = (
        fixes(messages)
        .select("mmsi", *grid.nearest_node())
        .join(nodes, list(NODE_KEYS))
        .groupBy("component")
        .agg(count_distinct("mmsi").alias("n_vessels"))
    )
    return (
        systems.join(vessel_counts, "component", "left")
        .select("*", "origin.*")
        .select(
            *grid.coordinates(),
            "end_time",
            "n_nodes",
            "peak_speed",
            zeroifnull("n_vessels").alias("n_vessels")
        )
        .withColumnRenamed("valid_time", "start_time")
    )


def label_connected_cells(
    cells: DataFrame, axes: Sequence[str], offsets: Sequence[Sequence[int]]
) -> DataFrame:
    """Add a `component` label to distinct grid cells, treating cells that differ by one of `offsets` as adjacent."""
    nodes = materialize(cells.withColumn("node", monotonically_increasing_id()))
    shifted = [
        struct(*((col(axis) + delta).alias(axis) for axis, delta in zip(axes, offset)))
        for offset in offsets
    ]
    neighbours = nodes.select(col("node").alias("a"), inline(array(*shifted)))
    edges = neighbours.join(nodes.select(col("node").alias("b"), *axes), list(axes))
    return with_components(nodes, edges).drop("node")

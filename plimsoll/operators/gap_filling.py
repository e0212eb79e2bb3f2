"""Fill a parameter's null grid nodes by iteratively averaging their non-null neighbours.

Each iteration propagates values by one node, so a tile with a margin (halo) of n nodes can run n
iterations independently. Tiles are processed in parallel and exchange halos until convergence.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, isnull, lit, sequence

from plimsoll.functions.columns import floor_div
from plimsoll.operators.grid import NODE_KEYS, STANDARD_GRID, Grid, current_nodes
from plimsoll.workspace import materialize_with_metrics

_FILLED_SCHEMA = "ti bigint, yi bigint, xi bigint, value double, round_no int"


def fill_gaps(
    forecasts: DataFrame,
    parameter: str,
    grid: Grid = STANDARD_GRID,
    tile: int = 256,
    margin: int = 32,
) -> DataFrame:
    """Return one row per currently null node, with its filled `value` and fill iteration as `round_no`.

    Each iteration fills a gap with the mean of its non-null neighbours to the north, south, east
    and west. Both columns are null for a gap that cannot be filled.
    """
    if not 0 < margin <= tile:
        raise ValueError("The margin must be positive and no wider than a tile.")
    nodes = current_nodes(forecasts, {"value": parameter}, grid).withColumn(
        "round_no", lit(None).cast("int")
    )
    n_iterations = 0
    while True:
        gaps, metrics = materialize_with_metrics(
            _fill_tiles(nodes, tile, margin, n_iterations),
            last_sweep=F.max("round_no"),
            n_open=count_if(isnull("value")),
        )
        n_iterations += margin
        if metrics["last_sweep"] != n_iterations or not metrics["n_open"]:
            return gaps.select(*grid.coordinates(), "value", "round_no")
        # Unfilled gaps have no originally non-null neighbours, so later passes need only the gap nodes.
        nodes = gaps


def _fill_tiles(
    nodes: DataFrame, tile: int, margin: int, iteration_offset: int
) -> DataFrame:
    """Run `margin` more iterations per tile and return all originally null nodes."""

    def fill_tile(key: tuple, table: pa.Table) -> pa.Table:
        _, tile_y, tile_x = (part.as_py() for part in key)
        y = table["yi"].to_numpy()
        x = table["xi"].to_numpy()
        values = table["value"].to_numpy().copy()
        filled_at = table["round_no"].fill_null(0).to_numpy().copy()
        neighbour_indices = _find_neighbour_indices(y, x)
        for iteration in range(iteration_offset + 1, iteration_offset + margin + 1):
            gaps = np.flatnonzero(np.isnan(values))
            neighbours = np.append(values, np.nan)[neighbour_indices[:, gaps]]
            fillable = ~np.isnan(neighbours).all(axis=0)
            if not fillable.any():
                break
            values[gaps[fillable]], filled_at[gaps[fillable]] = (
                np.nanmean(neighbours[:, fillable], axis=0),
                iteration,
            )
        in_tile = (y // tile == tile_y) & (x // tile == tile_x)
        result = table.select(NODE_KEYS).append_column(
            "value", pa.array(values, mask=np.isnan(values))
        )
        result = result.append_column(
            "round_no", pa.array(filled_at, mask=filled_at == 0)
        )
        return result.filter(in_tile & (np.isnan(values) | (filled_at > 0)))

    for axis, name in (("yi", "tile_y"), ("xi", "tile_x")):
        first = floor_div(col(axis) - margin, tile)
        last = floor_div(col(axis) + margin, tile)
        nodes = nodes.withColumn(name, explode(sequence(first, last)))
    return nodes.groupBy("ti", "tile_y", "tile_x").applyInArrow(
        fill_tile, _FILLED_SCHEMA
    )


def _find_neighbour_indices(y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return the neighbour's row index for each direction and node, or -1 if there is no neighbour."""
    y, x = y - y.min() + 1, x - x.min() + 1
    row_index = np.full((y.max() + 2, x.max() + 2), -1)
    row_index[y, x] = np.arange(len(y))
    return np.stack(
        [
            row_index[y - 1, x],
            row_index[y + 1, x],
            row_index[y, x - 1],
            row_index[y, x + 1],
        ]
    )

"""Per-vessel time series operators used to build tracks and draught histories.

A series has one row per `mmsi` and timestamp (`micros`). Messages with the same timestamp are
deduplicated by keeping the greatest `msg_id`. The structs `prev`, `this` and `next` hold the
previous, current and next row.

A heavily skewed id is split into slices that overlap by one row. Every pair of consecutive rows
then shares exactly one slice, so a single shuffle is enough regardless of skew. Planning the slices
requires a scan, which callers can skip by passing `slices` already planned for the same rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    every,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)

from plimsoll.functions.columns import ColumnOrName, with_pushdown_barrier, is_true
from plimsoll.functions.fields import is_positive_finite, has_valid_position
from plimsoll.functions.time import MINUTE, parse_timestamp_micros
from plimsoll.operators.slices import SLICE_COLUMN, Slices
from plimsoll.workspace import materialize

# A longer gap between messages is treated as a loss of reception.
MAX_GAP = 30 * MINUTE

# Columns hashed to sample rows when planning slices.
ROW_ID_COLUMNS = ["msg_id"]

# Each boundary row is duplicated: one copy closes the previous slice, the other opens the next.
_BOUNDARY_COLUMN = "_border"
_CLOSES, _INSIDE, _OPENS = -1, 0, 1


def to_time_series(messages: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `msg_id`, `mmsi`, `micros` and `columns` from messages with a vessel id and a parseable timestamp."""
    micros = with_pushdown_barrier(parse_timestamp_micros()).alias("micros")
    return (
        messages.filter("mmsi IS NOT NULL")
        .select("msg_id", "mmsi", micros, *columns)
        .filter("micros IS NOT NULL")
    )


def fixes(messages: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the time series of messages with a valid position."""
    return to_time_series(messages.filter(has_valid_position()), "lat", "lon", *columns)


def readings(messages: DataFrame) -> DataFrame:
    """Return the time series of messages with a known draught."""
    return to_time_series(messages.filter(is_positive_finite("draught")), "draught")


def plan_slices(series: DataFrame) -> Slices:
    """Plan slice boundaries for skewed ids. Every boundary row must be present in the data that is later sliced."""
    slices = Slices.plan(
        series, ["mmsi"], ["micros", "msg_id"], identity=ROW_ID_COLUMNS
    )
    return replace(
        slices,
        cuts=list(
            {(bound["mmsi"], bound["micros"]): bound for bound in slices.cuts}.values()
        ),
    )


def build_overlapping_slices(
    series: DataFrame, slices: Slices | None = None
) -> DataFrame:
    """Return the deduplicated series with `SLICE_COLUMN` added, partitioned and sorted by vessel and slice."""
    slices = slices or plan_slices(series)
    slice_id = col(SLICE_COLUMN)
    mmsi = col("mmsi")
    micros = col("micros")

    def is_at_boundary(boundary: Column) -> Column:
        return (boundary["micros"] == micros) & (boundary["mmsi"] == mmsi)

    # A row with the same timestamp as its upper boundary is superseded by the boundary row, whose msg_id
    # is greater. Dropping it here avoids shuffling large numbers of duplicates of one message.
    boundary_flags = (
        when(is_at_boundary(slices.cut(slice_id)), None)
        .when(is_at_boundary(slices.cut(slice_id - 1)), lit([_CLOSES, _OPENS]))
        .otherwise(lit([_INSIDE]))
    )
    return (
        slices.assign(series)
        .withColumn(_BOUNDARY_COLUMN, explode(boundary_flags))
        .withColumn(
            SLICE_COLUMN,
            when(col(_BOUNDARY_COLUMN) == _CLOSES, slice_id - 1).otherwise(slice_id),
        )
        .withColumn(
            "_superseded", lead(micros).over(_slice_window()).eqNullSafe(micros)
        )
        .filter("NOT _superseded")
        .drop("_superseded")
    )


def drop_slice_overlap(sliced: DataFrame) -> DataFrame:
    """Deduplicate the boundary rows from `build_overlapping_slices`, keeping the copy in the later slice."""
    return sliced.filter(col(_BOUNDARY_COLUMN) != _CLOSES).drop(
        SLICE_COLUMN, _BOUNDARY_COLUMN
    )


def with_next(
    series: DataFrame, *columns: str, slices: Slices | None = None
) -> DataFrame:
    """Add `this` and `next` structs of `micros` and `columns`. `next` is null for a vessel's last row."""
    return drop_slice_overlap(_with_prev_and_next(series, columns, slices)).drop("prev")


def filter_by_neighbours(
    series: DataFrame,
    columns: Sequence[str],
    condition: Column,
    slices: Slices | None = None,
) -> DataFrame:
    """Filter the series by a condition on `prev`, `this` and `next`."""
    return (
        _with_prev_and_next(series, columns, slices)
        .filter((col(_BOUNDARY_COLUMN) != _INSIDE) | condition)
        .groupBy(*series.columns)
        .agg(*(F.max(name).alias(name) for name in ("prev", "this", "next")))
        .filter(condition)
    )


def summarize_runs(
    series: DataFrame,
    columns: Sequence[str],
    continues: Column,
    slices: Slices | None = None,
    **aggregations: tuple[Callable, Column],
) -> DataFrame:
    """Sessionize a series into one row per run, with `run_start`, `run_end`, `n_rows` and the `aggregations`.

    A row extends the previous row's run if `continues` is true. Each aggregation pairs `F.sum`,
    `F.min` or `F.max` with an expression over `this` and at most one neighbour. A summed
    expression must be null when that neighbour is missing.
    """
    boundary_flag = col(_BOUNDARY_COLUMN)
    aggregations = {
        "run_end": (F.max, col("micros")),
        "n_rows": (F.sum, (boundary_flag != _OPENS).cast("int")),
        **aggregations,
    }
    partial_runs = (
        _with_run_start(series, columns, continues, slices)
        .groupBy("mmsi", SLICE_COLUMN, "run_start")
        .agg(
            when(every(boundary_flag == _INSIDE), col("run_start")).alias("_uncut"),
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregations.items()
            ),
        )
    )
    # Only partial runs that touch a boundary (at most two per slice) share a window partition.
    cross_slice_window = Window.partitionBy("mmsi", "_uncut").orderBy(
        SLICE_COLUMN, "run_start"
    )
    return (
        partial_runs.withColumn(
            "run_start", F.max("run_start").over(cross_slice_window)
        )
        .groupBy("mmsi", "_uncut", "run_start")
        .agg(
            *(
                agg_func(name).alias(name)
                for name, (agg_func, _) in aggregations.items()
            )
        )
        .drop("_uncut")
    )


def label_runs(
    series: DataFrame, columns: Sequence[str], continues: Column, wanted: Column
) -> DataFrame:
    """Return the rows matching `wanted`, each labelled with its `run_start`. See `summarize_runs`."""
    boundary_flag = col(_BOUNDARY_COLUMN)
    labelled = materialize(
        _with_run_start(series, columns, continues)
        .filter((boundary_flag == _CLOSES) | ((boundary_flag == _INSIDE) & wanted))
        .drop("prev", "this", "next")
    )
    # The run in progress at each boundary. There is one row per boundary, so it is safe to broadcast.
    boundary_runs = labelled.filter(boundary_flag == _CLOSES).select(
        "mmsi",
        F.max("run_start")
        .over(Window.partitionBy("mmsi").orderBy("micros"))
        .alias("_carried"),
        (col(SLICE_COLUMN) + 1).alias(SLICE_COLUMN),
    )
    return (
        labelled.filter(wanted)
        .join(broadcast(boundary_runs), ["mmsi", SLICE_COLUMN], "left")
        .select(*series.columns, coalesce("run_start", "_carried").alias("run_start"))
    )


def _slice_window() -> WindowSpec:
    return Window.partitionBy("mmsi", SLICE_COLUMN).orderBy("micros", "msg_id")


def _with_prev_and_next(
    series: DataFrame, columns: Sequence[str], slices: Slices | None
) -> DataFrame:
    window = _slice_window()
    return (
        build_overlapping_slices(series, slices)
        .withColumn("this", struct("micros", *columns))
        .withColumns(
            {"prev": lag("this").over(window), "next": lead("this").over(window)}
        )
    )


def _with_run_start(
    series: DataFrame,
    columns: Sequence[str],
    continues: Column,
    slices: Slices | None = None,
) -> DataFrame:
    """Add `run_start`, which is null if the run began in an earlier slice."""
    starts_run = (col(_BOUNDARY_COLUMN) != _OPENS) & ~is_true(continues)
    cumulative_window = _slice_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_start = F.max(when(starts_run, col("micros"))).over(cumulative_window)
    return _with_prev_and_next(series, columns, slices).withColumn(
        "run_start", run_start
    )

"""As-of joins that match each row to the same vessel's nearest reports in time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bitwise_not,
    col,
    desc,
    explode,
    expr,
    last,
    least,
    lit,
    struct,
    when,
)

from plimsoll.functions.columns import named
from plimsoll.operators.slices import SLICE_COLUMN, Slices
from plimsoll.settings import MAX_SORTED_ROWS_PER_TASK


def as_of_join(
    probes: DataFrame, history: DataFrame, probe_id: str = "msg_id"
) -> DataFrame:
    """Join each probe row to the `history` rows with the same `mmsi` and the nearest `micros`.

    The `earlier` struct is the latest row at or before the probe, and `later` the earliest at or after it.
    There is no limit on the time difference, and ties go to the highest `msg_id`. Both sides are unioned
    and sorted, so the cost scales with the sum of their sizes rather than the product. Spark computes only
    the direction that is used. Larger inputs are split across more tasks, keeping per-task memory bounded.
    """
    history_events = history.select(
        "mmsi",
        "micros",
        *named(
            _is_probe=lit(False),
            _id=col("msg_id"),
            _known=struct(*history.drop("mmsi").columns),
        ),
    )
    probe_events = probes.withColumns({"_is_probe": lit(True), "_id": col(probe_id)})
    events = probe_events.unionByName(history_events, allowMissingColumns=True)
    max_rows = MAX_SORTED_ROWS_PER_TASK.get(probes.sparkSession)
    slices = Slices.plan(
        events,
        ["mmsi"],
        ["micros", "_is_probe", "_id"],
        identity=["_id"],
        rows_per_task=max_rows,
    )
    sliced = slices.assign(events)
    if slices.cuts:
        sliced = sliced.unionByName(
            _get_slice_boundary_rows(history_events, slices), allowMissingColumns=True
        )

    def get_last_history_row(time_order: Column) -> Column:
        window = Window.partitionBy("mmsi", SLICE_COLUMN).orderBy(
            time_order, "_is_probe", "_id"
        )
        return last("_known", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return (
        slices.spread(sliced)
        .withColumns(
            {
                "earlier": get_last_history_row(asc("micros")),
                "later": get_last_history_row(desc("micros")),
            }
        )
        .filter("_is_probe")
        .drop("_is_probe", "_id", "_known", SLICE_COLUMN)
    )


def join_nearest_fixes(
    draught_readings: DataFrame, position_fixes: DataFrame, tolerance: int
) -> DataFrame:
    """Add to each reading the `fix_id`, `lat` and `lon` of the vessel's nearest fix in time.

    These are null if there is no fix within `tolerance` microseconds. Ties go to the earlier
    timestamp, then to the highest `msg_id`.
    """
    prev_gap = expr("micros - earlier.micros")
    next_gap = expr("later.micros - micros")
    nearest = when(prev_gap <= least(next_gap, lit(tolerance)), col("earlier")).when(
        next_gap <= tolerance, col("later")
    )
    return (
        as_of_join(draught_readings, position_fixes)
        .withColumn("fix", nearest)
        .select(
            *draught_readings.columns,
            col("fix.msg_id").alias("fix_id"),
            "fix.lat",
            "fix.lon",
        )
    )


def _get_slice_boundary_rows(history_events: DataFrame, slices: Slices) -> DataFrame:
    """For each slice of a hot key, return copies of the last history row before it and the first one after it."""
    slice_bounds = (
        slices.assign(history_events.filter(slices.in_large_group))
        .groupBy("mmsi", SLICE_COLUMN)
        .agg(
            F.max(struct("micros", "_id", "_known")).alias("last"),
            F.min(struct("micros", bitwise_not("_id").alias("_id"), "_known")).alias(
                "first"
            ),
        )
    )
    # Slices with no history rows need boundary rows too.
    all_slices = slice_bounds.unionByName(
        slices.listed(history_events.sparkSession), allowMissingColumns=True
    )
    preceding_window, following_window = (
        Window.partitionBy("mmsi")
        .orderBy(direction(SLICE_COLUMN))
        .rangeBetween(Window.unboundedPreceding, -1)
        for direction in (asc, desc)
    )
    return (
        all_slices.withColumn("last", F.max("last").over(preceding_window))
        .withColumn("first", F.min("first").over(following_window))
        .select(
            "mmsi",
            SLICE_COLUMN,
            explode(array("last._known", "first._known")).alias("_known"),
        )
        .filter("_known IS NOT NULL")
        .withColumns(
            {
                "micros": col("_known.micros"),
                "_is_probe": lit(False),
                "_id": col("_known.msg_id"),
            }
        )
    )

"""Track analytics over each vessel's time-ordered positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    max_by,
    min_by,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from plimsoll.functions.columns import with_pushdown_barrier, floor_div, is_true
from plimsoll.functions.fields import has_valid_speed, is_stationary, has_valid_position
from plimsoll.functions.geo import distance_km, grid_cell, speed_kmh
from plimsoll.functions.time import MINUTE, parse_timestamp, to_utc_date
from plimsoll.operators.as_of import as_of_join
from plimsoll.operators.joins import anti_join
from plimsoll.operators.medians import compute_lower_medians
from plimsoll.operators.series import (
    MAX_GAP,
    fixes,
    label_runs,
    plan_slices,
    readings,
    summarize_runs,
    filter_by_neighbours,
    with_next,
)
from plimsoll.operators.slices import Slices
from plimsoll.workspace import materialize

MAX_PLAUSIBLE_KMH = 100.0


def build_segments(messages: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Split tracks into segments of continuous reception, each with its fix count and distance travelled."""
    continues = _micros_since_previous() <= max_gap
    leg_km = when(continues, distance_km("prev", "this"))
    return summarize_runs(
        fixes(messages), ["lat", "lon"], continues, km=(F.sum, leg_km)
    ).select(
        "mmsi",
        *_run_time_columns(),
        col("n_rows").alias("n_fixes"),
        zeroifnull("km").alias("distance_km"),
    )


def find_spikes(
    messages: DataFrame,
    max_kmh: float = MAX_PLAUSIBLE_KMH,
    slices: Slices | None = None,
) -> DataFrame:
    """Find fixes whose inbound and outbound speeds exceed `max_kmh` while the speed between their neighbours does not."""
    kmh_in = speed_kmh("prev", "this")
    kmh_out = speed_kmh("this", "next")
    is_spike = (
        (kmh_in > max_kmh)
        & (kmh_out > max_kmh)
        & (speed_kmh("prev", "next") <= max_kmh)
    )
    return filter_by_neighbours(
        fixes(messages), ["lat", "lon"], is_spike, slices
    ).select(
        "msg_id",
        "mmsi",
        timestamp_micros("micros").alias("event_time"),
        kmh_in.alias("kmh_in"),
        kmh_out.alias("kmh_out"),
    )


def detect_shared_ids(
    messages: DataFrame,
    max_kmh: float = MAX_PLAUSIBLE_KMH,
    slices: Slices | None = None,
) -> DataFrame:
    """Count legs and jumps (legs faster than `max_kmh`) per vessel id.

    An id is flagged as `shared` if it has at least five jumps and they make up over 10% of its legs.
    """
    return (
        with_next(fixes(messages), "lat", "lon", slices=slices)
        .filter("next IS NOT NULL")
        .groupBy("mmsi")
        .agg(
            count("*").alias("n_legs"),
            count_if(speed_kmh("this", "next") > max_kmh).alias("n_jumps"),
        )
        .withColumn("shared", expr("n_jumps >= 5 AND 10 * n_jumps > n_legs"))
    )


def get_clean_fixes(
    messages: DataFrame, *columns: str, slices: Slices | None = None
) -> DataFrame:
    """Return the fixes with shared ids and spikes removed. If given, `slices` must be planned over all fixes."""
    # Using the same slices lets shared-id and spike detection reuse one shuffle of the fixes.
    slices = slices or plan_slices(fixes(messages))
    unshared_fixes = anti_join(
        fixes(messages, *columns),
        detect_shared_ids(messages, slices=slices).filter("shared"),
        ["mmsi"],
    )
    spikes = find_spikes(messages, slices=slices).withColumn(
        "micros", unix_micros("event_time")
    )
    # Drop all of the vessel's fixes at a spike's timestamp, so that a superseded duplicate cannot replace it.
    return anti_join(unshared_fixes, spikes, ["mmsi", "micros"])


def resample(
    messages: DataFrame, interval: int = 10 * MINUTE, max_gap: int = MAX_GAP
) -> DataFrame:
    """Resample positions at multiples of `interval` microseconds using linear interpolation.

    Legs that exceed `max_gap` or cross the date line are not interpolated, and nothing is extrapolated.
    """
    leg_start = col("micros")
    leg_end = col("next.micros")
    tick = col("tick_no") * interval
    can_interpolate = (leg_end - leg_start <= max_gap) & expr(
        "abs(next.lon - lon) <= 180"
    )
    first_tick = floor_div(leg_start - 1, interval) + 1
    last_tick = floor_div(
        when(can_interpolate, leg_end - 1).otherwise(leg_start), interval
    )
    is_observed = tick == leg_start
    fraction = (tick - leg_start) / (leg_end - leg_start)

    def interpolate(axis: str) -> Column:
        start, end = col(axis), col(f"next.{axis}")
        return (
            when(is_observed, start)
            .otherwise(start + (end - start) * fraction)
            .alias(axis)
        )

    return (
        with_next(fixes(messages), "lat", "lon")
        .withColumn(
            "tick_no",
            explode(when(first_tick <= last_tick, sequence(first_tick, last_tick))),
        )
        .select(
            "mmsi",
            timestamp_micros(tick).alias("tick"),
            interpolate("lat"),
            interpolate("lon"),
            is_observed.alias("observed"),
        )
    )


def stops(
    messages: DataFrame, min_duration: int = 30 * MINUTE, max_gap: int = MAX_GAP
) -> DataFrame:
    """Return each stop's location and time range, with the last draught reported before it and the first after."""
    stop_keys = ["mmsi", "run_start"]
    stationary = col("still")
    track = fixes(messages, is_true(is_stationary()).alias("still"))
    stationary_fixes = label_runs(
        track,
        ["still"],
        stationary & col("prev.still") & (_micros_since_previous() <= max_gap),
        wanted=stationary,
    )
    stop_intervals = materialize(
        stationary_fixes.groupBy(*stop_keys)
        .agg(F.max("micros").alias("run_end"), count("*").alias("n_fixes"))
        .filter(col("run_end") - col("run_start") >= min_duration)
        .join(
            compute_lower_medians(
                stationary_fixes, stop_keys, lat=col("lat"), lon=col("lon")
            ),
            stop_keys,
        )
    )
    endpoints = stop_intervals.selectExpr(
        "*", "stack(2, false, run_start, true, run_end) AS (is_end, micros)"
    )
    return (
        as_of_join(endpoints, readings(messages), probe_id="run_start")
        .groupBy("mmsi", *_run_time_columns(), "n_fixes", "lat", "lon")
        .agg(
            min_by("earlier.draught", "is_end").alias("draught_before"),
            max_by("later.draught", "is_end").alias("draught_after"),
        )
    )


def compute_traffic_density(
    messages: DataFrame, cells_per_degree: int = 4
) -> DataFrame:
    """Compute the message count, distinct vessel count and mean speed per event date and grid cell."""
    return (
        messages.filter(has_valid_position())
        .withColumn("day", with_pushdown_barrier(to_utc_date(parse_timestamp())))
        .filter("day IS NOT NULL")
        .groupBy("day", *grid_cell(cells_per_degree))
        .agg(
            count("*").alias("n_messages"),
            count_distinct("mmsi").alias("n_vessels"),
            avg(when(has_valid_speed(), col("speed"))).alias("mean_speed"),
        )
    )


def _micros_since_previous() -> Column:
    return col("micros") - col("prev.micros")


def _run_time_columns() -> list[Column]:
    return [
        timestamp_micros("run_start").alias("start_time"),
        timestamp_micros("run_end").alias("end_time"),
    ]

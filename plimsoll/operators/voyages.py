"""Build a log of voyages between harbours, with distance sailed, draught and weather conditions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    struct,
    timestamp_micros,
    try_divide,
    when,
    zeroifnull,
)

from plimsoll.functions.columns import named
from plimsoll.functions.fields import is_positive_finite, is_stationary
from plimsoll.functions.geo import distance_km, grid_cell
from plimsoll.functions.time import HOUR
from plimsoll.operators.as_of import as_of_join
from plimsoll.operators.interpolation import interpolate
from plimsoll.operators.joins import lookup_join
from plimsoll.operators.regions import HARBOUR_CELLS_PER_DEGREE, find_harbour_areas
from plimsoll.operators.series import (
    ROW_ID_COLUMNS,
    fixes,
    plan_slices,
    readings,
    summarize_runs,
)
from plimsoll.operators.slices import Slices, in_sample
from plimsoll.operators.tracks import get_clean_fixes
from plimsoll.schema import WEATHER_PARAMETERS, pick
from plimsoll.workspace import materialize

_VOYAGE_WEATHER_PARAMETERS = pick(WEATHER_PARAMETERS, "wave_height", "wind_speed")


def build_voyage_log(
    messages: DataFrame, forecasts: DataFrame, max_gap: int = 6 * HOUR
) -> DataFrame:
    """Return one row per voyage from a berth to the vessel's next berth, if that is in a different harbour.

    Excludes shared MMSIs, position spikes and voyages with a gap between fixes longer than `max_gap`.
    Draught is the latest value reported as of arrival. Weather is averaged over all of the voyage's fixes.
    """
    message_subset = materialize(_select_draught_reports_and_sample(messages))
    slices = plan_slices(fixes(message_subset))
    fixes_with_berths, slices = slices.store_subset(
        _get_fixes_with_berths(messages, slices)
    )
    track = interpolate(
        fixes_with_berths, forecasts, _VOYAGE_WEATHER_PARAMETERS, "micros"
    )
    # A run is a berthed fix plus the at-sea fixes that follow it. The arrival is the first fix after the run.
    aggs = {
        "origin": (F.max, col("berth")),
        "arrival": (F.max, when(isnotnull("next.berth"), col("next"))),
        "distance_km": (F.sum, distance_km("this", "next")),
        "longest_gap": (F.max, col("next.micros") - col("micros")),
    }
    for name in _VOYAGE_WEATHER_PARAMETERS:
        leg_value = when(isnotnull("next"), col(name))
        aggs |= {
            f"{name}_sum": (F.sum, leg_value),
            f"{name}_count": (F.sum, when(isnotnull(leg_value), 1)),
        }
    runs = summarize_runs(
        track,
        ["lat", "lon", "berth", *_VOYAGE_WEATHER_PARAMETERS],
        isnull("berth"),
        slices,
        **aggs,
    )

    voyages = runs.filter(
        (col("origin") != col("arrival.berth")) & (col("longest_gap") <= max_gap)
    )
    voyages = materialize(voyages.withColumn("micros", col("arrival.micros")))
    return as_of_join(voyages, readings(message_subset), probe_id="run_start").select(
        "mmsi",
        *named(
            departed_at=timestamp_micros("run_start"),
            arrived_at=timestamp_micros("micros"),
        ),
        *named(from_y=col("origin.area_y"), from_x=col("origin.area_x")),
        *named(to_y=col("arrival.berth.area_y"), to_x=col("arrival.berth.area_x")),
        (col("n_rows") + 1).alias("n_fixes"),
        "distance_km",
        "earlier.draught",
        *(
            _mean_with_arrival(name).alias(f"mean_{name}")
            for name in _VOYAGE_WEATHER_PARAMETERS
        ),
    )


def _select_draught_reports_and_sample(messages: DataFrame) -> DataFrame:
    """Select the rows and columns needed for the draught lookup and slice planning, so both share one scan."""
    is_needed = is_positive_finite("draught") | in_sample(
        messages.sparkSession, ROW_ID_COLUMNS
    )
    return messages.filter(is_needed).select(
        "msg_id", "mmsi", "timestamp", "lat", "lon", "draught"
    )


def _get_fixes_with_berths(messages: DataFrame, slices: Slices) -> DataFrame:
    """Return fixes without shared MMSIs or spikes. For stationary fixes in a harbour, `berth` identifies it."""
    clean_fixes = get_clean_fixes(messages, "speed", slices=slices).select(
        "*", *grid_cell(HARBOUR_CELLS_PER_DEGREE)
    )
    fixes_with_areas = lookup_join(
        clean_fixes, find_harbour_areas(messages), ["cell_y", "cell_x"]
    )
    berth = when(is_stationary() & isnotnull("area_y"), struct("area_y", "area_x"))
    return fixes_with_areas.select(
        "msg_id", "mmsi", "micros", "lat", "lon", berth.alias("berth")
    )


def _mean_with_arrival(name: str) -> Column:
    arrival_value = col(f"arrival.{name}")
    total = zeroifnull(f"{name}_sum")
    count = zeroifnull(f"{name}_count")
    return try_divide(
        total + zeroifnull(arrival_value), count + isnotnull(arrival_value).cast("int")
    )

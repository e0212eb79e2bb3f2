"""Measure vessels' exposure to weather and its effects on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    floor,
    hypot,
    when,
)

from plimsoll.functions.fields import (
    has_valid_course,
    has_valid_speed,
    is_under_way,
    has_valid_position,
)
from plimsoll.functions.geo import METRES_PER_NAUTICAL_MILE
from plimsoll.functions.time import SECOND, micros_to_date
from plimsoll.operators.as_of import as_of_join
from plimsoll.operators.interpolation import interpolate
from plimsoll.operators.series import MAX_GAP, fixes, readings, with_next
from plimsoll.schema import WEATHER_PARAMETERS, pick

ROUGH_SEA_M = 2.5


def head_wind() -> Column:
    """Return the headwind component of `wind_u` and `wind_v` relative to the vessel's `course`."""
    return expr("-(wind_u * sin(radians(course)) + wind_v * cos(radians(course)))")


def cross_wind() -> Column:
    """Return the crosswind component of `wind_u` and `wind_v`, positive towards starboard."""
    return expr("wind_u * cos(radians(course)) - wind_v * sin(radians(course))")


def with_relative_wind(messages: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add `head_wind`, `cross_wind` and `apparent_speed` in m/s, dropping messages where they cannot be computed."""
    valid_messages = messages.filter(
        has_valid_position() & has_valid_speed() & has_valid_course()
    )
    vessel_speed_mps = col("speed") * METRES_PER_NAUTICAL_MILE / 3600
    return (
        interpolate(
            valid_messages, forecasts, pick(WEATHER_PARAMETERS, "wind_u", "wind_v")
        )
        .filter("wind_u IS NOT NULL AND wind_v IS NOT NULL")
        .withColumns({"head_wind": head_wind(), "cross_wind": cross_wind()})
        .withColumn(
            "apparent_speed", hypot(col("head_wind") + vessel_speed_mps, "cross_wind")
        )
    )


def summarize_daily_exposure(
    messages: DataFrame, forecasts: DataFrame, rough_sea_m: float = ROUGH_SEA_M
) -> DataFrame:
    """Summarize wave height, wind speed and time spent in rough seas over each vessel's fixes per day.

    A fix's duration is the time until the next fix. Reception gaps longer than `MAX_GAP` are not counted.
    """
    parameters = pick(WEATHER_PARAMETERS, "wave_height", "wind_speed")
    duration = col("next.micros") - col("micros")
    is_rough_interval = (duration <= MAX_GAP) & (
        F.round("wave_height", 6) >= rough_sea_m
    )
    return (
        interpolate(with_next(fixes(messages)), forecasts, parameters, "micros")
        .groupBy("mmsi", micros_to_date().alias("day"))
        .agg(
            count("*").alias("n_fixes"),
            avg("wave_height").alias("mean_wave_height"),
            F.max("wave_height").alias("max_wave_height"),
            F.max("wind_speed").alias("max_wind_speed"),
            (F.sum(when(is_rough_interval, duration).otherwise(0)) / SECOND).alias(
                "rough_seconds"
            ),
        )
    )


def summarize_speed_by_draught_and_waves(
    messages: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return the mean speed of vessels under way, by one-metre bands of last reported draught and wave height."""
    under_way_fixes = fixes(messages.filter(is_under_way()), "speed")
    fixes_with_waves = interpolate(
        under_way_fixes, forecasts, pick(WEATHER_PARAMETERS, "wave_height"), "micros"
    )
    return (
        as_of_join(fixes_with_waves, readings(messages))
        .groupBy(
            floor("earlier.draught").alias("draught_band"),
            floor(F.round("wave_height", 6)).alias("wave_band"),
        )
        .agg(
            count("*").alias("n_messages"),
            count_distinct("mmsi").alias("n_vessels"),
            avg("speed").alias("mean_speed"),
        )
    )

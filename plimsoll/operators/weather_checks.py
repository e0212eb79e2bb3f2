"""Data quality checks for the weather grid and its coverage of the messages."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    getbit,
    isnull,
    lit,
    max_by,
    posexplode,
    sequence,
    when,
)

from plimsoll.functions.time import to_utc_date
from plimsoll.operators.grid import (
    NODE_KEYS,
    STANDARD_GRID,
    Grid,
    current_nodes,
    issued_at_by_parameter,
    node_rows,
)
from plimsoll.operators.interpolation import CORNERS, WeatherTiles
from plimsoll.operators.messages import POSITION_KEYS, filter_has_keys
from plimsoll.schema import WEATHER_PARAMETERS, pick


def to_bitmask(conditions: Iterable[Column]) -> Column:
    """Return a bitmask with bit n set where the n-th condition is true. Conditions must not be null."""
    return reduce(
        add,
        (
            condition.cast("int") * (1 << bit)
            for bit, condition in enumerate(conditions)
        ),
    )


def bitwise_or_corners(mask_field: str) -> Column:
    """Return the bitwise OR of `mask_field` across the grid corners around a point."""
    return expr(" | ".join(f"nvl({corner}.{mask_field}, 0)" for corner in CORNERS))


def bitwise_and_corners(mask_field: str) -> Column:
    """Return the bitwise AND of `mask_field` across the grid corners around a point."""
    return expr(" & ".join(f"nvl({corner}.{mask_field}, 0)" for corner in CORNERS))


def summarize_coverage(
    messages: DataFrame, forecasts: DataFrame, grid: Grid = STANDARD_GRID
) -> DataFrame:
    """Count position messages by received date, parameter and `outcome`.

    The outcome is `no_time`, `no_position`, `outside` (off the grid), `gap` (missing grid value) or `covered`.
    Messages are pre-aggregated by coverage bitmask to avoid exploding each one into a row per parameter.
    """
    issued_at_cols = issued_at_by_parameter(WEATHER_PARAMETERS).values()
    nodes = (
        node_rows(forecasts, WEATHER_PARAMETERS, grid)
        .groupBy(*NODE_KEYS)
        .agg(
            to_bitmask(
                F.max(issued_at).isNotNull() for issued_at in issued_at_cols
            ).alias("listed"),
            to_bitmask(
                max_by("value", issued_at).isNotNull() for issued_at in issued_at_cols
            ).alias("valued"),
        )
    )
    mask_counts = (
        WeatherTiles.of_nodes(nodes, grid)
        .around(filter_has_keys(messages, POSITION_KEYS))
        .groupBy(
            to_utc_date("received_at").alias("day"),
            when(isnull("ti"), "no_time")
            .when(isnull("yi"), "no_position")
            .alias("unusable"),
            bitwise_or_corners("listed").alias("listed"),
            bitwise_and_corners("valued").alias("valued"),
        )
        .count()
    )
    grid_outcome = when(getbit("listed", "bit") == 0, "outside").when(
        getbit("valued", "bit") == 0, "gap"
    )
    return (
        mask_counts.select(
            "*", posexplode(_parameter_names()).alias("bit", "parameter_name")
        )
        .groupBy(
            "day",
            "parameter_name",
            coalesce("unusable", grid_outcome.otherwise("covered")).alias("outcome"),
        )
        .agg(F.sum("count").alias("n_messages"))
    )


def summarize_layer_gaps(forecasts: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """Count missing values, forecast issues and duplicates per parameter and time step, including empty steps."""
    nodes = node_rows(forecasts, WEATHER_PARAMETERS, grid)
    layer_keys = ["parameter_name", "ti"]
    node_counts = (
        nodes.groupBy(*layer_keys, "yi", "xi", "issued_at")
        .agg(F.max("value").alias("value"), (count("*") - 1).alias("n_repeats"))
        .groupBy(*layer_keys, "yi", "xi")
        .agg(
            max_by("value", "issued_at").alias("value"),
            F.sum("n_repeats").alias("n_repeats"),
        )
        .groupBy(*layer_keys)
        .agg(
            count("value").alias("n_valued"),
            count("*").alias("n_listed"),
            F.sum("n_repeats").alias("n_repeats"),
        )
    )
    issue_counts = nodes.groupBy(*layer_keys).agg(
        count_distinct("issued_at").alias("n_issues")
    )
    expected_layers = (
        nodes.agg(
            sequence(F.min("ti"), F.max("ti")).alias("steps"),
            count_distinct("yi", "xi").alias("n_places"),
        )
        .select("n_places", explode("steps").alias("ti"))
        .withColumn("parameter_name", explode(_parameter_names()))
    )
    return (
        expected_layers.join(
            node_counts.join(issue_counts, layer_keys), layer_keys, "left"
        )
        .fillna(0)
        .select(
            "parameter_name",
            grid.time_at("ti").alias("valid_time"),
            "n_valued",
            (col("n_listed") - col("n_valued")).alias("n_null"),
            (col("n_places") - col("n_listed")).alias("n_absent"),
            "n_issues",
            "n_repeats",
        )
    )


def find_inconsistent_wind(
    forecasts: DataFrame, tolerance: float = 0.5, grid: Grid = STANDARD_GRID
) -> DataFrame:
    """Return nodes whose stored wind speed differs from the u/v-derived speed by more than `tolerance` m/s."""
    derived_speed = expr("sqrt(wind_u * wind_u + wind_v * wind_v)")
    return (
        current_nodes(
            forecasts, pick(WEATHER_PARAMETERS, "wind_u", "wind_v", "wind_speed"), grid
        )
        .filter(F.round(F.abs(col("wind_speed") - derived_speed), 6) > tolerance)
        .select(*grid.coordinates(), "wind_speed", derived_speed.alias("derived_speed"))
    )


def _parameter_names() -> Column:
    return lit(list(WEATHER_PARAMETERS.values()))

"""Define the regular weather forecast grid and select the latest value at each node."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    max_by,
    rint,
    timestamp_micros,
    unix_micros,
    when,
)

from plimsoll.functions.columns import ColumnOrName, as_column, floor_div, named
from plimsoll.functions.fields import finite_or_null
from plimsoll.functions.time import SECOND
from plimsoll.schema import WEATHER_PARAMETERS

NODE_KEYS = ("ti", "yi", "xi")

# Above this, double precision is insufficient to distinguish neighbouring nodes.
_MAX_GRID_INDEX = 1e15


@dataclass(frozen=True)
class Grid:
    """A grid with nodes at multiples of `seconds` in time and of `degrees` in latitude and longitude.

    Nodes are indexed by those multiples, in the columns `ti`, `yi` and `xi`.
    """

    degrees: float = 0.25
    seconds: int = 6 * 3600

    def __post_init__(self):
        if not (self.degrees > 0 and self.seconds > 0):
            raise ValueError("A grid's steps must be positive.")

    @property
    def micros(self) -> int:
        """The time step in microseconds."""
        return self.seconds * SECOND

    def steps(self, degrees: ColumnOrName) -> Column:
        """Convert a latitude or longitude to grid steps."""
        return as_column(degrees) * (1 / self.degrees)

    def degrees_at(self, steps: ColumnOrName) -> Column:
        """Convert grid steps to a latitude or longitude."""
        return as_column(steps) / (1 / self.degrees)

    def time_at(self, steps: ColumnOrName) -> Column:
        """Convert time steps since the Unix epoch to a timestamp."""
        return timestamp_micros(as_column(steps) * self.micros)

    def on_node(self) -> Column:
        """Return a predicate for forecast rows that lie exactly on a grid node."""

        def is_aligned(degrees: Column) -> Column:
            return (F.abs(degrees) < _MAX_GRID_INDEX) & (
                self.degrees_at(rint(self.steps(degrees))) == degrees
            )

        return (
            (unix_micros("valid_time") % self.micros == 0)
            & is_aligned(col("lat"))
            & is_aligned(col("lon"))
        )

    def coordinates(self) -> list[Column]:
        """Convert node indices to `valid_time`, `lat` and `lon` columns."""
        return named(
            valid_time=self.time_at("ti"),
            lat=self.degrees_at("yi"),
            lon=self.degrees_at("xi"),
        )

    def nearest_node(self) -> list[Column]:
        """Return the indices of the node nearest to `micros`, `lat` and `lon`. Ties round to the higher index."""
        return named(
            ti=floor_div(col("micros") + self.micros // 2, self.micros),
            yi=floor(self.steps("lat") + 0.5),
            xi=floor(self.steps("lon") + 0.5),
        )


STANDARD_GRID = Grid()


def is_usable(parameters: dict[str, str], grid: Grid = STANDARD_GRID) -> Column:
    """Return a predicate for forecast rows that match one of `parameters` and lie on a grid node."""
    return col("parameter_name").isin(*parameters.values()) & grid.on_node()


def node_rows(
    forecasts: DataFrame, parameters: dict[str, str], grid: Grid = STANDARD_GRID
) -> DataFrame:
    """Return usable forecast rows keyed by node index, with non-finite values replaced by null."""
    return forecasts.filter(is_usable(parameters, grid)).select(
        floor_div(unix_micros("valid_time"), grid.micros).alias("ti"),
        rint(grid.steps("lat")).try_cast("bigint").alias("yi"),
        rint(grid.steps("lon")).try_cast("bigint").alias("xi"),
        "parameter_name",
        "issued_at",
        finite_or_null("value").alias("value"),
    )


def issued_at_by_parameter(parameters: dict[str, str]) -> dict[str, Column]:
    """Map each output column to `issued_at`, nulled for other parameters so that aggregates skip those rows."""
    name = col("parameter_name")
    issued_at = col("issued_at")
    return {
        column: when(name == parameter, issued_at)
        for column, parameter in parameters.items()
    }


def current_nodes(
    forecasts: DataFrame,
    parameters: dict[str, str] = WEATHER_PARAMETERS,
    grid: Grid = STANDARD_GRID,
) -> DataFrame:
    """Pivot forecasts to one row per node with each parameter's most recently issued value, even if null."""
    latest = [
        max_by("value", issued_at).alias(column)
        for column, issued_at in issued_at_by_parameter(parameters).items()
    ]
    return node_rows(forecasts, parameters, grid).groupBy(*NODE_KEYS).agg(*latest)

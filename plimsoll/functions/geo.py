"""Distances on a spherical Earth. A point is a struct with `lat` and `lon`; a position fix also has `micros`."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, expr, floor, lit, nanvl, sqrt, try_divide

from plimsoll.functions.time import HOUR

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
METRES_PER_NAUTICAL_MILE = 1852.0


def distance_km(a: str, b: str) -> Column:
    """Return the great-circle (haversine) distance between the points in two columns."""
    haversine = expr(
        f"pow(sin(radians({b}.lat - {a}.lat) / 2), 2)"
        f" + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)"
    )
    # For antipodal points, rounding error can push the square root above 1, where asin returns NaN.
    return nanvl(asin(sqrt(haversine)), lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def speed_kmh(a: str, b: str) -> Column:
    """Return the implied speed between the position fix in column `a` and the later one in `b`."""
    return try_divide(
        distance_km(a, b), (col(f"{b}.micros") - col(f"{a}.micros")) / HOUR
    )


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return `cell_y` and `cell_x`, the row and column of the grid cell containing `lat` and `lon`."""
    return [
        floor(col(coord_col) * cells_per_degree).cast("int").alias(name)
        for name, coord_col in (("cell_y", "lat"), ("cell_x", "lon"))
    ]

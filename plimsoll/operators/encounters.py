"""Find vessels that were close to each other at about the same time, using a spatiotemporal self-join.

Space and time are divided into buckets, and each fix is compared only with the buckets in range. Within
a bucket, each vessel's fixes are collected into groups of bounded size, so a hot key's self-matches are
discarded a whole group at a time. Encounters are aggregated map-side before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    cos,
    explode,
    floor,
    greatest,
    least,
    radians,
    row_number,
    sequence,
    sin,
    struct,
    timestamp_micros,
    xxhash64,
)

from plimsoll.functions.columns import floor_div, named
from plimsoll.functions.geo import (
    EARTH_RADIUS_KM,
    METRES_PER_NAUTICAL_MILE,
    distance_km,
)
from plimsoll.functions.time import MINUTE, micros_to_date
from plimsoll.operators.series import fixes

# Bucket dimensions, as multiples of the search radius and of the time tolerance.
_BOX_RADII, _BOX_SPANS = 4, 2
_FIXES_PER_GROUP = 4096


def find_encounters(
    messages: DataFrame,
    radius_m: float = METRES_PER_NAUTICAL_MILE,
    within: int = MINUTE,
) -> DataFrame:
    """Return the first and last encounter times and the minimum distance per vessel pair and day.

    An encounter is a pair of fixes at most `radius_m` metres and `within` microseconds apart.
    """
    if radius_m <= 0 or within <= 0:
        raise ValueError("radius_m and within must be positive.")
    bucket_size_m = _BOX_RADII * radius_m
    bucket_micros = _BOX_SPANS * within
    ecef_fixes = (
        fixes(messages).drop("msg_id").distinct().withColumns(_to_ecef(bucket_size_m))
    )
    # A chord is shorter than its arc, so this radius misses no matches; the extra metre covers rounding error.
    probes = _explode_to_candidate_buckets(
        ecef_fixes, (radius_m + 1) / bucket_size_m, within, bucket_micros
    )

    distance_m = distance_km("a", "b") * 1000
    micros = col("micros")
    return (
        # Spark cannot estimate the size of the exploded `probes`, so force a sort-merge join to avoid broadcasting it.
        probes.join(
            _group_fixes_by_bucket(ecef_fixes, bucket_micros).hint("merge"), "box"
        )
        .filter(
            (col("mmsi") != col("other_mmsi"))
            & micros.between(col("first") - within, col("last"))
        )
        .withColumn("a", struct("lat", "lon"))
        .withColumn("b", explode("bundle"))
        .filter(
            (col("b.micros") - micros).between(0, within) & (distance_m <= radius_m)
        )
        .groupBy(
            least("mmsi", "other_mmsi").alias("mmsi_a"),
            greatest("mmsi", "other_mmsi").alias("mmsi_b"),
            micros_to_date(micros).alias("day"),
        )
        .agg(
            timestamp_micros(F.min(micros)).alias("first_time"),
            timestamp_micros(F.max(micros)).alias("last_time"),
            F.min(distance_m).alias("min_distance_m"),
        )
    )


def _to_ecef(unit_m: float) -> dict[str, Column]:
    """Return ECEF coordinates in units of `unit_m`, avoiding special cases at the antimeridian and poles."""
    radius = 1000 * EARTH_RADIUS_KM / unit_m
    lat = radians("lat")
    lon = radians("lon")
    xy_radius = cos(lat) * radius
    return {
        "x": xy_radius * cos(lon),
        "y": xy_radius * sin(lon),
        "z": sin(lat) * radius,
    }


def _explode_to_candidate_buckets(
    ecef_fixes: DataFrame, radius: float, within: int, bucket_micros: int
) -> DataFrame:
    """Explode each fix into one row per bucket (`box`) that could contain a match at the same time or later."""
    buckets = {
        "t": sequence(
            floor_div("micros", bucket_micros),
            floor_div(col("micros") + within, bucket_micros),
        )
    }
    buckets |= {
        axis: sequence(floor(col(axis) - radius), floor(col(axis) + radius))
        for axis in "xyz"
    }
    for axis, indices in buckets.items():
        ecef_fixes = ecef_fixes.withColumn(axis, explode(indices))
    return ecef_fixes.select(
        xxhash64(*buckets).alias("box"), "mmsi", "micros", "lat", "lon"
    )


def _group_fixes_by_bucket(ecef_fixes: DataFrame, bucket_micros: int) -> DataFrame:
    """Group fixes by vessel and bucket (`box`). Hash collisions only add candidate pairs to filter out."""
    time_bounds = named(first=F.min("micros"), last=F.max("micros"))
    return (
        ecef_fixes.withColumn(
            "box", xxhash64(floor_div("micros", bucket_micros), *map(floor, "xyz"))
        )
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("box", "mmsi").orderBy("micros")),
        )
        .groupBy("box", "mmsi", floor_div("place", _FIXES_PER_GROUP))
        .agg(collect_list(struct("micros", "lat", "lon")).alias("bundle"), *time_bounds)
        .select("box", col("mmsi").alias("other_mmsi"), "bundle", "first", "last")
    )

"""Learn shipping lanes between harbours and flag the voyages that deviate from them.

A voyage is a vessel's fixes between leaving one harbour and reaching another. Each fix is projected
to along-track and cross-track coordinates on the straight line between the two, which is divided into
stations. At each station, voyages are grouped by the nearest traffic peak, as two harbours may be
connected by several routes. A lane's centre is its voyages' median offset, which is robust to outliers.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    cos,
    count,
    expr,
    floor,
    get,
    greatest,
    hypot,
    least,
    lit,
    percentile_approx,
    radians,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    try_divide,
)

from plimsoll.functions.columns import named
from plimsoll.functions.geo import KM_PER_DEGREE, grid_cell, speed_kmh
from plimsoll.operators.as_of import as_of_join
from plimsoll.operators.joins import lookup_join
from plimsoll.operators.medians import compute_lower_medians
from plimsoll.operators.regions import HARBOUR_CELLS_PER_DEGREE
from plimsoll.operators.tracks import MAX_PLAUSIBLE_KMH
from plimsoll.workspace import materialize

VOYAGE_KEYS = ["mmsi", "departed_at", "arrived_at", "origin", "destination"]
STATION_KEYS = ["harbour_a", "harbour_b", "station"]
LANE_KEYS = [*STATION_KEYS, "lane"]
NUM_STATIONS = 20

# Bin width of the offset histogram, and the radius in bins within which voyages count as nearby. Twice that
# radius is less than any harbour's radius, so diverging routes stay in one lane until their peaks separate.
_BIN_KM, _NEAR_BINS = 0.25, 3

# Ratio of the median absolute deviation (MAD) to the standard deviation for normally distributed data.
_MAD_PER_SIGMA = 0.6745


def get_harbour_cells(areas: DataFrame) -> DataFrame:
    """Return the `find_harbour_areas` cells with a `harbour` struct: `name`, `radius_km`, centroid `lat` and `lon`."""
    area_keys = ["area_y", "area_x"]
    weight = col("n_messages")

    def centroid_degrees(axis: str) -> Column:
        return (
            F.sum((col(axis) + 0.5) * weight) / F.sum(weight) / HARBOUR_CELLS_PER_DEGREE
        )

    def extent_km(axis: str) -> Column:
        return (F.max(axis) - F.min(axis) + 1) * (
            KM_PER_DEGREE / HARBOUR_CELLS_PER_DEGREE
        )

    lat = centroid_degrees("cell_y")
    lon = centroid_degrees("cell_x")
    radius = hypot(extent_km("cell_y"), extent_km("cell_x") * cos(radians(lat))) / 2
    harbour = struct(
        *named(name=concat_ws("/", *area_keys), radius_km=radius, lat=lat, lon=lon)
    )
    return lookup_join(
        areas, areas.groupBy(*area_keys).agg(harbour.alias("harbour")), area_keys
    ).select("cell_y", "cell_x", "harbour")


def get_voyage_fixes(track: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the fixes between port calls at two different harbours, with the calls as `earlier` and `later`.

    A port call is the last or first fix in a `harbour`. Fixes that imply an implausible speed to or from
    either call are dropped, as they are bad positions or belong to another vessel.
    """
    labelled_fixes = materialize(
        track.select("*", *grid_cell(HARBOUR_CELLS_PER_DEGREE))
        .join(materialize(get_harbour_cells(areas)), ["cell_y", "cell_x"], "left")
        .drop("cell_y", "cell_x")
    )
    max_leg_speed = greatest(speed_kmh("earlier", "this"), speed_kmh("this", "later"))
    return (
        as_of_join(
            labelled_fixes.filter("harbour IS NULL").drop("harbour"),
            labelled_fixes.filter("harbour IS NOT NULL"),
        )
        .withColumn("this", struct("micros", "lat", "lon"))
        .filter("earlier.harbour.name != later.harbour.name")
        .filter(max_leg_speed <= MAX_PLAUSIBLE_KMH)
    )


def get_station_crossings(track: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the vessel's mean position and cross-track `offset_km` for each voyage and station crossed.

    `track` contains fixes. Both directions between two harbours are measured from `harbour_a` to `harbour_b`.
    """

    def project_to_local_km(point: str) -> tuple[Column, Column]:
        east = expr(
            f"(pmod({point}.lon - a.lon + 180, 360) - 180) * cos(radians((a.lat + b.lat) / 2))"
        )
        return east * KM_PER_DEGREE, expr(f"{point}.lat - a.lat") * KM_PER_DEGREE

    (x, y), (line_x, line_y) = project_to_local_km("this"), project_to_local_km("b")
    along_track = try_divide(x * line_x + y * line_y, line_x * line_x + line_y * line_y)
    cross_track_km = try_divide(y * line_x - x * line_y, hypot(line_x, line_y))
    station = greatest(
        lit(0), least(lit(NUM_STATIONS - 1), floor(along_track * NUM_STATIONS))
    ).cast("int")
    endpoints = "earlier.harbour", "later.harbour"
    return materialize(
        get_voyage_fixes(track, areas)
        .withColumns({"a": least(*endpoints), "b": greatest(*endpoints)})
        .groupBy(
            "mmsi",
            timestamp_micros("earlier.micros").alias("departed_at"),
            timestamp_micros("later.micros").alias("arrived_at"),
            col("earlier.harbour.name").alias("origin"),
            col("later.harbour.name").alias("destination"),
            col("a.name").alias("harbour_a"),
            col("b.name").alias("harbour_b"),
            station.alias("station"),
        )
        .agg(
            *named(
                n_fixes=count("*"),
                lat=avg("lat"),
                lon=avg("lon"),
                offset_km=avg(cross_track_km),
            ),
            F.max(greatest("a.radius_km", "b.radius_km")).alias("harbour_radius_km"),
        )
    )


def learn_lanes(
    crossings: DataFrame, min_voyages: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Estimate the centre and half width for each station and `lane` with at least `min_voyages` voyages.

    A station has a lane wherever at least `min_share` of its voyages cluster, or a single lane if there
    is no such cluster. The half width is three MAD-based standard deviations. Vessels head for different
    berths, so a lane is never narrower than its larger harbour.
    """
    peak_distances = transform("peaks", lambda peak: F.abs(col("offset_km") - peak))
    nearest_peak = coalesce(
        array_position(peak_distances, array_min(peak_distances)), lit(1)
    )
    lane_crossings = lookup_join(
        crossings,
        materialize(_find_traffic_peaks(crossings, min_voyages, min_share)),
        STATION_KEYS,
    ).withColumn("lane", nearest_peak)
    centres = materialize(
        compute_lower_medians(
            lane_crossings,
            LANE_KEYS,
            centre_km=col("offset_km"),
            lat=col("lat"),
            lon=col("lon"),
        )
    )
    sigma = percentile_approx(expr("abs(offset_km - centre_km)"), 0.5) / _MAD_PER_SIGMA
    return (
        lane_crossings.drop("lat", "lon")
        .join(centres, LANE_KEYS)
        .groupBy(*centres.columns)
        .agg(
            *named(
                n_voyages=count("*"),
                half_width_km=greatest(3 * sigma, F.max("harbour_radius_km")),
            )
        )
        .filter(col("n_voyages") >= min_voyages)
    )


def flag_off_lane_voyages(crossings: DataFrame, lanes: DataFrame) -> DataFrame:
    """Return one row per voyage, flagged `off_lane` if it is outside all lanes at two or more stations.

    The flag is null if no lane is known. Two stations are required because a single bad position can
    cause a false positive at one. For the same reason, `deviation_km` is the voyage's second largest
    distance from the centre of the nearest lane.
    """

    def measure_deviation(lane: Column) -> Column:
        deviation = F.abs(col("offset_km") - lane.centre_km)
        return struct(
            *named(
                beyond_km=deviation - lane.half_width_km,
                km=deviation,
                n_voyages=lane.n_voyages,
            )
        )

    station_lanes = collect_list(
        struct("centre_km", "half_width_km", "n_voyages")
    ).alias("lanes")
    return (
        lookup_join(
            crossings, lanes.groupBy(*STATION_KEYS).agg(station_lanes), STATION_KEYS
        )
        .withColumn("nearest", array_min(transform("lanes", measure_deviation)))
        .groupBy(*VOYAGE_KEYS)
        .agg(
            F.sum("n_fixes").alias("n_fixes"),
            F.max("nearest.n_voyages").alias("lane_voyages"),
            get(sort_array(collect_list("nearest.km"), asc=False), 1).alias(
                "deviation_km"
            ),
            expr("sum(int(nearest.beyond_km > 0)) >= 2").alias("off_lane"),
        )
    )


def _find_traffic_peaks(
    crossings: DataFrame, min_voyages: int, min_share: float
) -> DataFrame:
    """Return the offsets of each station's traffic `peaks`.

    Windows run over histogram bins, so their size does not depend on traffic volume.
    """
    station_window = Window.partitionBy(*STATION_KEYS)

    def centred_window(n_bins: int) -> WindowSpec:
        return station_window.orderBy("bin").rangeBetween(-n_bins, n_bins)

    peak_score = struct("n_near", "count", "bin")
    is_dense = col("n_near") >= greatest(
        lit(min_voyages), min_share * F.sum("count").over(station_window)
    )
    return (
        crossings.groupBy(*STATION_KEYS, floor(col("offset_km") / _BIN_KM).alias("bin"))
        .count()
        .withColumn("n_near", F.sum("count").over(centred_window(_NEAR_BINS)))
        .withColumn(
            "is_peak",
            is_dense
            & (peak_score == F.max(peak_score).over(centred_window(2 * _NEAR_BINS))),
        )
        .filter("is_peak")
        .groupBy(*STATION_KEYS)
        .agg(sort_array(collect_list((col("bin") + 0.5) * _BIN_KM)).alias("peaks"))
    )

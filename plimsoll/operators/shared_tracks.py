"""Separate the tracks of ships that report under the same vessel id.

Each fix is assigned to the open track whose dead-reckoned position matches it best. Matching only
needs nearby fixes, so it runs per tile (a fixed grid square over a six-hour window) and produces
tracklets. Unmatched endpoints are matched again on shifted tiles to reconnect tracks split by tile
boundaries. The tracklets are then merged into complete tracks using connected components.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    floor,
    lit,
    min_by,
    pmod,
    radians,
    struct,
    timestamp_micros,
    when,
    xxhash64,
)

from plimsoll.functions.columns import named
from plimsoll.functions.fields import has_valid_course, has_valid_speed
from plimsoll.functions.geo import KM_PER_DEGREE, METRES_PER_NAUTICAL_MILE
from plimsoll.functions.time import HOUR
from plimsoll.operators.components import with_components
from plimsoll.operators.joins import lookup_join
from plimsoll.operators.messages import concat
from plimsoll.operators.series import fixes
from plimsoll.operators.slices import slice_count
from plimsoll.operators.tracks import detect_shared_ids
from plimsoll.workspace import materialize

MAX_SILENT_HOURS = 1.0

_TILE_DEGREES, _TILE_HOURS = 1.5, 6

# Each pass is (shift as a fraction of a tile, whether turns are allowed). Fixes less than a quarter
# of a tile apart share a tile in one of the first four passes, so all steady courses are linked
# before their fixes can be matched to a turning ship.
_PASSES = [
    (0, False),
    (1 / 4, False),
    (1 / 2, False),
    (3 / 4, False),
    (0, True),
    (1 / 2, True),
]

# Allowed distance from the dead-reckoned position: the error of a fix, plus a drift per hour since
# the last fix. The ship's speed is added to the drift when turns are allowed.
_FIX_ERROR_KM = 0.25
_DRIFT_KMH = 2.0
_UNKNOWN_SPEED_KMH = 40.0

# How often open tracks are reindexed by predicted position, and the count up to which a linear scan is cheaper.
_FILING_HOURS, _FEW_ENDS = 0.05, 8

# A fix's time in hours, its position and velocity as east + north * 1j, and its drift per hour.
Motion = tuple[float, complex, complex, float]


def split_shared_tracks(messages: DataFrame) -> DataFrame:
    """Return every fix of the shared vessel ids with a `track_id` that identifies a single ship.

    `track_id` is the `msg_id` of the track's first fix and `track_fixes` is its fix count. An
    unmatched position forms a single-fix track. A gap of over an hour starts a new track.
    """
    shared_ids = materialize(
        detect_shared_ids(messages).filter("shared").select("mmsi")
    )
    initial_columns = named(
        kmh=when(has_valid_speed(), col("speed") * (METRES_PER_NAUTICAL_MILE / 1000)),
        heading=when(has_valid_course(), radians("course")),
        piece=col("msg_id"),
        is_start=lit(True),
        is_end=lit(True),
    )
    shared_fixes = fixes(
        messages.join(shared_ids, "mmsi", "left_semi"), *initial_columns
    )
    tracklet_fixes, links = _build_tracklets_and_links(shared_fixes)

    tracklets = tracklet_fixes.groupBy(col("piece").alias("node")).agg(
        *named(start=F.min("micros"), n_fixes=count("*"))
    )
    tracklets = materialize(with_components(tracklets, links))
    tracks = tracklets.groupBy("component").agg(
        min_by("node", struct("start", "node")).alias("track_id"),
        F.sum("n_fixes").alias("track_fixes"),
    )
    track_lookup = lookup_join(tracklets, tracks, ["component"]).selectExpr(
        "node AS piece", "track_id", "track_fixes"
    )
    return tracklet_fixes.join(materialize(track_lookup), "piece", "left").select(
        "msg_id",
        "mmsi",
        timestamp_micros("micros").alias("event_time"),
        "lat",
        "lon",
        "track_id",
        "track_fixes",
    )


def _build_tracklets_and_links(
    unlinked_fixes: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return all fixes with their first-pass tracklet id (`piece`), and the tracklet links found by later passes."""
    tracklet_fixes = candidates = _link_in_tiles(
        unlinked_fixes, *_PASSES[0]
    ).withColumn("piece", col("continues"))
    links = []
    for shift, allow_turns in _PASSES[1:]:
        candidates = _link_in_tiles(
            candidates.filter("is_start OR is_end"), shift, allow_turns
        )
        links.append(candidates.selectExpr("piece AS a", "continues AS b"))
    return tracklet_fixes, concat(*links)


def _link_in_tiles(candidates: DataFrame, shift: float, allow_turns: bool) -> DataFrame:
    """Set `continues` to the tracklet that each fix extends, or to its own tracklet if unmatched."""
    candidates = candidates.withColumn("continues", col("piece"))
    columns = candidates.columns
    schema = candidates.schema.toNullable()
    # Most tiles hold few fixes, so they are sent to Python in hash buckets about the size of a slice.
    buckets = candidates.withColumns(_get_tile_coordinates(shift)).groupBy(
        pmod("tile", slice_count(candidates.sparkSession)).alias("lot")
    )
    return materialize(
        buckets.applyInArrow(
            lambda table: _link_tracklets(table, allow_turns).select(columns), schema
        )
    )


def _get_tile_coordinates(shift: float) -> dict[str, Column]:
    """Return `tile`, a hash of a fix's vessel id and tile, and its `east` and `north` offsets in the tile in km."""
    y, x = (col(axis) / _TILE_DEGREES + shift for axis in ("lat", "lon"))
    row = floor(y)
    column = floor(x)
    side_km = _TILE_DEGREES * KM_PER_DEGREE
    period = floor(col("micros") / (_TILE_HOURS * HOUR) + shift)
    return {
        "tile": xxhash64("mmsi", period, row, pmod(column, round(360 / _TILE_DEGREES))),
        "east": (x - column)
        * side_km
        * cos(radians((row + (0.5 - shift)) * _TILE_DEGREES)),
        "north": (y - row) * side_km,
    }


def _link_tracklets(table: pa.Table, allow_turns: bool) -> pa.Table:
    """Link each tracklet start to the best-matching earlier open track in its tile."""
    table = table.sort_by(
        [(name, "ascending") for name in ("tile", "micros", "msg_id")]
    )
    tile, is_start, is_end, continues = (
        table[name].to_numpy().tolist()
        for name in ("tile", "is_start", "is_end", "continues")
    )
    for _, tile_motions in itertools.groupby(
        enumerate(_motions(table, allow_turns)), lambda item: tile[item[0]]
    ):
        motions = dict(tile_motions)
        open_tracks = _OpenTrackIndex(motions)
        for row_idx, fix in motions.items():
            if is_start[row_idx] and (best_idx := open_tracks.claim(fix)) is not None:
                is_start[row_idx], is_end[best_idx], continues[row_idx] = (
                    False,
                    False,
                    continues[best_idx],
                )
            if is_end[row_idx]:
                open_tracks.add(row_idx)
    input_columns = dict(zip(table.column_names, table.columns))
    return pa.table(
        input_columns | {"is_start": is_start, "is_end": is_end, "continues": continues}
    )


def _motions(table: pa.Table, allow_turns: bool) -> Iterator[Motion]:
    micros, east, north, kmh, heading = map(
        np.asarray, table.select(["micros", "east", "north", "kmh", "heading"])
    )
    velocity = np.nan_to_num(kmh * (np.sin(heading) + 1j * np.cos(heading)))
    drift = _DRIFT_KMH + allow_turns * np.nan_to_num(kmh, nan=_UNKNOWN_SPEED_KMH)
    return zip(
        (micros / HOUR).tolist(),
        (east + 1j * north).tolist(),
        velocity.tolist(),
        drift.tolist(),
    )


class _OpenTrackIndex:
    """Spatial grid index of a tile's open tracks, keyed by the cell of each dead-reckoned position.

    Cells are wide enough that any track matching a fix is in the fix's cell or an adjacent one.
    """

    def __init__(self, motions: dict[int, Motion]):
        _, _, velocities, drifts = zip(*motions.values())
        max_error_km = _FIX_ERROR_KM + MAX_SILENT_HOURS * max(drifts)
        self._side = 2 * max_error_km + _FILING_HOURS / 2 * max(map(abs, velocities))
        self._motions, self._filed_at = motions, 0.0
        self._cell_of: dict[int, tuple[int, int]] = {}
        self._in_cell: dict[tuple[int, int], set[int]] = defaultdict(set)

    def add(self, row_idx: int) -> None:
        """Index the fix at `row_idx` as the end of an open track."""
        time, position, velocity, _ = self._motions[row_idx]
        self._cell_of[row_idx] = self._cell(
            position + (self._filed_at + _FILING_HOURS / 2 - time) * velocity
        )
        self._in_cell[self._cell_of[row_idx]].add(row_idx)

    def claim(self, fix: Motion) -> int | None:
        """Close and return the end that leads to this fix most plausibly, if any can. Fixes come in order of time."""
        time, position, velocity, drift = fix
        if not 0 <= time - self._filed_at <= _FILING_HOURS:
            self._refile(time)
        matches = []
        for row_idx in self._near(position):
            end_time, end_position, end_velocity, end_drift = self._motions[row_idx]
            hours = time - end_time
            displacement = position - end_position
            error = (
                abs(displacement - hours * end_velocity)
                + abs(displacement - hours * velocity)
            ) / 2
            if hours <= MAX_SILENT_HOURS and error <= _FIX_ERROR_KM + hours * max(
                drift, end_drift
            ):
                matches.append((error + hours * _DRIFT_KMH, row_idx))
        if not matches:
            return None
        _, best_idx = min(matches)
        self._in_cell[self._cell_of.pop(best_idx)].remove(best_idx)
        return best_idx

    def _refile(self, time: float) -> None:
        open_indices = [
            row_idx
            for row_idx in self._cell_of
            if time - self._motions[row_idx][0] <= MAX_SILENT_HOURS
        ]
        self._filed_at, self._cell_of, self._in_cell = time, {}, defaultdict(set)
        for row_idx in open_indices:
            self.add(row_idx)

    def _near(self, position: complex) -> list[int]:
        if len(self._cell_of) <= _FEW_ENDS:
            return list(self._cell_of)
        nearby_cells = itertools.product(
            *(range(coord - 1, coord + 2) for coord in self._cell(position))
        )
        return [
            row_idx for cell in nearby_cells for row_idx in self._in_cell.get(cell, ())
        ]

    def _cell(self, position: complex) -> tuple[int, int]:
        return math.floor(position.real / self._side), math.floor(
            position.imag / self._side
        )

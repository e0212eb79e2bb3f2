"""Simplify tracks by dropping fixes that can be reconstructed by interpolation."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lead,
    max_by,
    negative,
    struct,
    timestamp_micros,
)

from plimsoll.functions.columns import floor_div, is_true, named
from plimsoll.functions.geo import EARTH_RADIUS_KM, distance_km
from plimsoll.functions.time import DAY
from plimsoll.operators.joins import lookup_join, matching, anti_join
from plimsoll.operators.messages import concat
from plimsoll.operators.series import (
    MAX_GAP,
    fixes,
    label_runs,
    filter_by_neighbours,
    with_next,
)
from plimsoll.settings import MAX_FIXES_PER_TASK
from plimsoll.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_FIX_COLUMNS = ["msg_id", "micros", "lat", "lon"]

# A droppable fix and both its neighbours fit one line, so it is within twice the tolerance of the line
# between them. Keeping fixes beyond this multiple up front avoids one pass per fix on erratic tracks.
_JUMP_TOLERANCE_FACTOR = 3


def simplify(
    messages: DataFrame, tolerance_m: float = 200.0, max_gap: int = MAX_GAP
) -> DataFrame:
    """Return a subset of fixes from which every dropped fix can be interpolated to within `tolerance_m`.

    Tracks are split into segments at gaps and at UTC midnight. Starting from a segment's endpoints, the fix
    furthest from its time-interpolated position is kept until all are within tolerance (Douglas-Peucker).
    If a vessel has too many fixes in a day for one task, the first iterations are distributed across tasks.
    """
    daily_fixes = fixes(messages).withColumn("part", floor_div("micros", DAY))
    keys = ["mmsi", "part"]
    is_skewed = col("count") > MAX_FIXES_PER_TASK.get(messages.sparkSession)
    skewed_keys, n_skewed = materialize_with_count(
        daily_fixes.groupBy(*keys).count().filter(is_skewed)
    )
    simplified = _simplify_parts(
        anti_join(daily_fixes, skewed_keys, keys) if n_skewed else daily_fixes,
        tolerance_m,
        max_gap,
    )
    if n_skewed:
        anchors, parts = _split_tracks(
            materialize(matching(daily_fixes, skewed_keys, keys).drop("part")),
            tolerance_m,
            max_gap,
        )
        simplified = simplified.unionByName(
            anchors.unionByName(_simplify_parts(parts, tolerance_m, max_gap)).distinct()
        )
    return simplified.select(
        "msg_id", "mmsi", timestamp_micros("micros").alias("event_time"), "lat", "lon"
    )


def _split_tracks(
    track: DataFrame, tolerance_m: float, max_gap: int
) -> tuple[DataFrame, DataFrame]:
    """Split tracks at anchor fixes until each span is within tolerance or small enough for one task.

    Return the anchors and the spans that still exceed the tolerance, labelled by `part`.
    """

    def in_same_segment(a: str, b: str) -> Column:
        earlier = col(f"{a}.micros")
        later = col(f"{b}.micros")
        return is_true(
            (later - earlier <= max_gap)
            & (floor_div(earlier, DAY) == floor_div(later, DAY))
        )

    is_jump = _error_m("prev", "next") > _JUMP_TOLERANCE_FACTOR * tolerance_m
    is_anchor = (
        ~in_same_segment("prev", "this") | ~in_same_segment("this", "next") | is_jump
    )
    anchors = [
        materialize(
            filter_by_neighbours(track, ["lat", "lon"], is_anchor).select(
                "mmsi", *_FIX_COLUMNS
            )
        )
    ]
    flagged = track.join(
        anchors[0].selectExpr("msg_id", "true AS anchor"), "msg_id", "left"
    )
    endpoints = with_next(anchors[0], "msg_id", "lat", "lon").selectExpr(
        "mmsi", "micros AS run_start", "this AS a", "next AS b"
    )
    interior = lookup_join(
        label_runs(flagged, [], isnull("anchor"), wanted=isnull("anchor")),
        endpoints,
        ["mmsi", "run_start"],
    )
    interior = interior.select(
        "mmsi", struct("micros", "msg_id", "lat", "lon").alias("this"), "a", "b"
    )

    parts = []
    is_oversized = col("n_fixes") > MAX_FIXES_PER_TASK.get(track.sparkSession)
    while True:
        interior = materialize(
            interior.withColumns({"part": col("a.micros"), "error": _error_m("a", "b")})
        )
        max_error_fix = max_by("this", struct("error", negative("this.micros")))
        spans = interior.groupBy("mmsi", "part").agg(
            *named(worst=max_error_fix, most=F.max("error"), n_fixes=count("*"))
        )
        spans_to_split, metrics = materialize_with_metrics(
            spans.filter(col("most") > tolerance_m), n_long=count_if(is_oversized)
        )
        interior = lookup_join(interior, spans_to_split, ["mmsi", "part"], "inner")
        with_endpoints = expr(
            "inline(IF(this = worst, array(a, this, b), array(this)))"
        )
        parts.append(
            interior.filter(~is_oversized).select("mmsi", "part", with_endpoints)
        )
        if not metrics["n_long"]:
            return concat(*anchors), concat(*parts)
        anchors.append(spans_to_split.filter(is_oversized).select("mmsi", "worst.*"))
        interior = interior.filter(is_oversized & expr("this != worst")).selectExpr(
            "mmsi",
            "this",
            "IF(this < worst, a, worst) AS a",
            "IF(this < worst, worst, b) AS b",
        )


def _error_m(start: str, end: str) -> Column:
    """Return the distance in metres from the fix `this` to its position interpolated between `start` and `end`."""
    fraction = f"((this.micros - {start}.micros) / ({end}.micros - {start}.micros))"
    coord_exprs = (
        f"{start}.{axis} + ({end}.{axis} - {start}.{axis}) * {fraction} AS {axis}"
        for axis in ("lat", "lon")
    )
    return 1000 * distance_km(f"struct({', '.join(coord_exprs)})", "this")


def _simplify_parts(parts: DataFrame, tolerance_m: float, max_gap: int) -> DataFrame:
    """Simplify each `part` of each vessel within one task."""
    window = Window.partitionBy("mmsi", "part").orderBy("micros", "msg_id")
    track = (
        parts.withColumn(
            "superseded", lead("micros").over(window).eqNullSafe(col("micros"))
        )
        .filter("NOT superseded")
        .select("mmsi", "part", *_FIX_COLUMNS)
        .sortWithinPartitions("mmsi", "part", "micros")
    )

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, is_segment_start in _align_batches_to_segments(batches, max_gap):
            yield batch.filter(
                _select_fixes_to_keep(batch, is_segment_start, tolerance_m)
            )

    return track.mapInArrow(simplify_batches, track.schema.toNullable()).drop("part")


def _align_batches_to_segments(
    batches: Iterator[pa.RecordBatch], max_gap: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete segments, each with a mask marking the first fix of every segment."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder[0], batch])
        micros = rows["micros"].to_numpy()
        is_segment_start = np.ones(rows.num_rows, bool)
        is_segment_start[1:] = (np.diff(micros) > max_gap) | (
            np.diff(micros // DAY) != 0
        )
        for name in ("mmsi", "part"):
            is_segment_start[1:] |= np.asarray(
                pc.not_equal(rows[name][1:], rows[name][:-1])
            )
        last_start = np.flatnonzero(is_segment_start)[-1]
        if last_start:
            yield rows.slice(0, last_start), is_segment_start[:last_start]
        remainder = rows.slice(last_start), is_segment_start[last_start:]
    if remainder:
        yield remainder


def _select_fixes_to_keep(
    batch: pa.RecordBatch, is_segment_start: np.ndarray, tolerance_m: float
) -> np.ndarray:
    """Return a mask of the fixes to keep, vectorized across all segments.

    Each pass keeps the fix with the largest error in every span that exceeds the tolerance.
    """
    micros = batch["micros"].to_numpy()
    lat = np.radians(batch["lat"].to_numpy())
    lon = np.radians(batch["lon"].to_numpy())

    def compute_error_m(
        idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        fraction = (micros[idx] - micros[start]) / (micros[end] - micros[start])
        y, x = (
            axis[start] + (axis[end] - axis[start]) * fraction for axis in (lat, lon)
        )
        haversine = (
            np.sin((lat[idx] - y) / 2) ** 2
            + np.cos(y) * np.cos(lat[idx]) * np.sin((lon[idx] - x) / 2) ** 2
        )
        return 2000 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))

    keep_mask = is_segment_start | np.append(is_segment_start[1:], True)
    interior_idx = np.flatnonzero(~keep_mask)
    keep_mask[interior_idx] = (
        compute_error_m(interior_idx, interior_idx - 1, interior_idx + 1)
        > _JUMP_TOLERANCE_FACTOR * tolerance_m
    )
    pending_idx = np.flatnonzero(~keep_mask)
    while pending_idx.size:
        anchor_idx = np.flatnonzero(keep_mask)
        span_ids = np.searchsorted(anchor_idx, pending_idx)
        errors = compute_error_m(
            pending_idx, anchor_idx[span_ids - 1], anchor_idx[span_ids]
        )
        max_errors = np.zeros(len(anchor_idx))
        np.maximum.at(max_errors, span_ids, errors)
        needs_split = max_errors[span_ids] > tolerance_m
        candidates = np.flatnonzero(needs_split & (errors == max_errors[span_ids]))
        keep_mask[
            pending_idx[candidates[np.diff(span_ids[candidates], prepend=-1) != 0]]
        ] = True
        pending_idx = pending_idx[needs_split & ~keep_mask[pending_idx]]
    return keep_mask

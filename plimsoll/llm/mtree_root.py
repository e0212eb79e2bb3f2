"""The root index over all M-trees, which routes each query to the trees it needs to search.

Each entry covers a *region*: the vectors nearest to one pivot. A region is split across as many
trees as its size requires. For any vector within `r` of a pivot `p`, the inner product with `q` is at
most `q . p + |q| r`, so a region can be pruned if this bound is below the scores of a query's matches.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from plimsoll.llm.mtree import LOWEST, DISTANCE_TOLERANCE, to_matrix
from plimsoll.llm.texts import concat_ranges, struct_array

# The root index is sent to every task, so its entry count is capped regardless of table size.
MAX_REGIONS = 1024

PLACEMENT_SCHEMA = "region int, pivot_distance double"

_BATCH_SIZE = 1024


def place(pivots: pa.Array, vectors: pa.Array) -> pa.Array:
    """Return the index of and distance to each vector's nearest pivot, as `PLACEMENT_SCHEMA` structs."""
    placements = []
    for start in range(0, len(vectors), _BATCH_SIZE):
        points, centres = (
            m.astype(float)
            for m in _to_aligned_matrices(vectors.slice(start, _BATCH_SIZE), pivots)
        )
        nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        distances = np.linalg.norm(points - centres[nearest], axis=1)
        placements.append(
            struct_array(region=nearest.astype(np.int32), pivot_distance=distances)
        )
    return pa.concat_arrays(placements)


@dataclass(frozen=True)
class RootIndex:
    """The pivot, covering radius and tree count of each region. Tree ids are consecutive, in region order."""

    pivots: pa.Array
    radii: np.ndarray
    tree_counts: np.ndarray

    @property
    def n_trees(self) -> int:
        """The total number of trees across all regions."""
        return int(self.tree_counts.sum())

    @property
    def first_trees(self) -> np.ndarray:
        """The id of each region's first tree."""
        return np.cumsum(self.tree_counts) - self.tree_counts

    def route(
        self, probe_range: range, queries: pa.Array, min_scores: pa.Array
    ) -> pa.Array:
        """Return the trees within `probe_range` of each query's probe order that could meet its minimum score.

        The probe order starts with the region whose pivot scores highest, then continues by descending
        upper bound. Once a range yields no trees for a query, no later range will either.
        """
        min_scores = min_scores.fill_null(LOWEST).to_numpy()
        batches = (
            slice(start, start + _BATCH_SIZE)
            for start in range(0, len(queries), _BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                self._route(probe_range, queries[batch], min_scores[batch])
                for batch in batches
            ]
        )

    def _route(
        self, probe_range: range, queries: pa.Array, min_scores: np.ndarray
    ) -> pa.Array:
        scores, bounds = self._scores_and_bounds(queries)
        is_top_region = np.arange(len(self.radii)) == scores.argmax(axis=1)[:, None]
        order = np.argsort(
            np.where(is_top_region, -np.inf, -bounds), axis=1, kind="stable"
        )
        sizes = self.tree_counts[order]
        region_offsets = np.cumsum(sizes, axis=1) - sizes
        starts, stops = (
            (rank - region_offsets).clip(0, sizes)
            for rank in (probe_range.start, probe_range.stop)
        )
        counts = (stops - starts) * (
            np.take_along_axis(bounds, order, axis=1) >= min_scores[:, None]
        )
        tree_ids = np.repeat(
            (self.first_trees[order] + starts).ravel(), counts.ravel()
        ) + concat_ranges(counts.ravel())
        offsets = np.append(0, np.cumsum(counts.sum(axis=1)))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), tree_ids.astype(np.int32)
        )

    def _scores_and_bounds(self, queries: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Compute the pivot score and score upper bound for each query and region.

        All sums are exact, so a query's probe order does not depend on how queries are batched.
        """
        matrices = _to_aligned_matrices(queries, self.pivots)
        fits_doubles = all(
            (m.astype(float) ** 2).sum(axis=1).max() < 2.0**52 for m in matrices
        )
        query_matrix, pivot_matrix = (
            m.astype(float if fits_doubles else object) for m in matrices
        )
        scores = (query_matrix @ pivot_matrix.T).astype(float)
        query_norms, pivot_norms = (
            np.sqrt((m * m).sum(axis=1).astype(float))
            for m in (query_matrix, pivot_matrix)
        )
        padded_radii = self.radii + DISTANCE_TOLERANCE * (pivot_norms + self.radii)
        return scores, np.maximum(scores + query_norms[:, None] * padded_radii, LOWEST)


def _to_aligned_matrices(*vector_arrays: pa.Array) -> list[np.ndarray]:
    """Convert arrays of vectors to matrices, zero-padded to a common width."""
    width = max(vectors.value_lengths().to_numpy().max() for vectors in vector_arrays)
    return [to_matrix(pa.chunked_array([vectors]), width) for vectors in vector_arrays]

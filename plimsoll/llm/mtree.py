"""An M-tree over one block of integer vectors, built and searched within a single task.

See Ciaccia, Patella and Zezula, "M-tree: An Efficient Access Method for Similarity Search in Metric
Spaces", 1997. The inner product is not a metric, so each vector is augmented with a coordinate that
lifts it onto a sphere whose radius is the block's maximum norm. Queries use 0 for this coordinate,
so the nearest augmented vector is the one with the highest inner product.
"""

import heapq
from collections import deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from plimsoll.llm.texts import concat_ranges

# Leaf entries have a null `child`. For internal entries, `radius` is the covering radius of the subtree.
ENTRY_SCHEMA = "page int, child int, vec_id bigint, vector array<bigint>, lift double, parent_distance double, radius double"

# Bounds are widened by this fraction of the vector norms, so that rounding errors never prune a tie.
DISTANCE_TOLERANCE = 1e-6
LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


class _Page(NamedTuple):
    children: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray


def build_tree(block: pa.Table, page_size: int) -> pa.Table:
    """Bulk-load rows of `vec_id` and `vector` into pages of at most `page_size` entries. Page 0 is the root."""
    block = block.sort_by("vec_id")
    points = to_matrix(block["vector"]).astype(float)
    squared_norms = (points**2).sum(axis=1)
    points = np.column_stack([points, np.sqrt(squared_norms.max() - squared_norms)])

    def compute_distances(rows: np.ndarray, pivot: int) -> np.ndarray:
        return np.linalg.norm(points[rows] - points[pivot], axis=1)

    pages = []
    queue = deque([(np.arange(len(points)), 0)])
    while queue:
        rows, parent = queue.popleft()
        children = np.full(len(rows), -1)
        radii = np.zeros(len(rows))
        if len(rows) > page_size:
            clusters = _cluster_by_nearest_pivot(
                points, rows, min(page_size, -(-2 * len(rows) // page_size))
            )
            rows = np.array([pivot for _, pivot in clusters])
            children = len(pages) + 1 + len(queue) + np.arange(len(clusters))
            radii = np.array(
                [compute_distances(members, pivot).max() for members, pivot in clusters]
            )
            queue.extend(clusters)
        pages.append(
            (
                np.full(len(rows), len(pages)),
                children,
                rows,
                compute_distances(rows, parent),
                radii,
            )
        )

    page_ids, children, rows, parent_distances, radii = map(np.concatenate, zip(*pages))
    return pa.table(
        {
            "page": pa.array(page_ids, pa.int32()),
            "child": pa.array(children, pa.int32(), mask=children < 0),
            "vec_id": block["vec_id"].take(rows),
            "vector": block["vector"].take(rows),
            "lift": points[rows, -1],
            "parent_distance": parent_distances,
            "radius": radii,
        }
    )


class Search:
    """Best-first search of one tree for a batch of queries, which share the priority queue and page reads.

    After `run`, row q of `ids` and `scores` holds the top `n_found[q]` matches for query q, and
    `n_products` is the number of inner products computed.
    """

    def __init__(
        self,
        entries: pa.Table,
        query_ids: pa.ChunkedArray,
        queries: pa.ChunkedArray,
        k: int,
    ):
        entries = entries.sort_by("page")
        vectors = to_matrix(entries["vector"])
        children = entries["child"].fill_null(-1).to_numpy()
        ids = entries["vec_id"].to_numpy()
        fields = (
            children,
            ids,
            vectors,
            entries["parent_distance"].to_numpy(),
            entries["radius"].to_numpy(),
        )
        page_starts = np.flatnonzero(np.diff(entries["page"].to_numpy())) + 1
        self._pages = [
            _Page(*page)
            for page in zip(*(np.split(field, page_starts) for field in fields))
        ]

        self._query_ids = query_ids.to_numpy()
        self._queries = to_matrix(queries, vectors.shape[1])
        max_squared_norm = (vectors[0].astype(float) ** 2).sum() + entries["lift"][
            0
        ].as_py() ** 2
        self._squares = (self._queries.astype(float) ** 2).sum(
            axis=1
        ) + max_squared_norm
        # Doubles represent integers exactly up to 2 ** 53. Beyond that, fall back to Python integers.
        self._exact_type = float if self._squares.max() < 2.0**53 else object

        self.ids = np.full((len(queries), k), HIGHEST)
        self.scores = np.full((len(queries), k), LOWEST)
        self.n_found = np.zeros(len(queries), int)
        self.n_products = 0

    def above(self, scores: pa.ChunkedArray, ids: pa.ChunkedArray) -> "Search":
        """Restrict each query to matches ranked at or above the given score and id.

        Call before `run`. Null means no threshold.
        """
        self.scores[:] = scores.fill_null(LOWEST).to_numpy()[:, None]
        self.ids[:] = ids.fill_null(HIGHEST).to_numpy()[:, None]
        return self

    def run(self) -> "Search":
        """Run the search, visiting pages in order of their smallest distance lower bound across queries."""
        all_queries = np.arange(len(self._queries))
        queue = [(0.0, 0, all_queries, None, np.zeros(len(all_queries)))]
        while queue:
            _, page_id, queries, dist_to_parent, page_bounds = heapq.heappop(queue)
            page = self._pages[page_id]
            radius = self._reach(queries)[:, None]
            is_active = np.broadcast_to(
                page_bounds[:, None] <= radius, (len(queries), len(page.ids))
            )
            if dist_to_parent is not None:
                # Apply the triangle inequality to the stored distances to prune entries before scoring them.
                is_active = is_active & (
                    np.abs(dist_to_parent[:, None] - page.parent_distances)
                    <= radius + page.radii
                )
            scores = self._products(queries, page.vectors, is_active)
            if page.children[0] < 0:
                self._keep_best(queries, page.ids, scores, is_active)
                continue
            distances = self._distances(queries[:, None], scores)
            lower_bounds = np.maximum(distances - page.radii, 0)
            is_active = is_active & (lower_bounds <= radius)
            for entry in np.flatnonzero(is_active.any(axis=0)):
                rows = is_active[:, entry]
                child_state = (
                    page.children[entry],
                    queries[rows],
                    distances[rows, entry],
                    lower_bounds[rows, entry],
                )
                heapq.heappush(queue, (lower_bounds[rows, entry].min(), *child_state))
        return self

    def _distances(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[queries] - 2.0 * scores, 0))

    def _reach(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's search radius: the maximum distance at which a vector can enter its top k."""
        kth_scores = self.scores[queries, -1]
        radius = self._distances(queries, kth_scores) + DISTANCE_TOLERANCE * np.sqrt(
            self._squares[queries]
        )
        return np.where(kth_scores > LOWEST, radius, np.inf)

    def _products(
        self, queries: np.ndarray, vectors: np.ndarray, is_active: np.ndarray
    ) -> np.ndarray:
        """Compute inner products between queries and entries that appear in any active pair. The rest are 0."""
        rows = np.flatnonzero(is_active.any(axis=1))
        columns = np.flatnonzero(is_active.any(axis=0))
        products = (
            self._queries[queries[rows]].astype(self._exact_type)
            @ vectors[columns].astype(self._exact_type).T
        )
        self.n_products += products.size
        if self._exact_type is object:
            products = products.clip(LOWEST, HIGHEST)
        if products.shape == is_active.shape:
            return products.astype(np.int64)
        scores = np.zeros(is_active.shape, np.int64)
        scores[np.ix_(rows, columns)] = products
        return scores

    def _contenders(
        self,
        queries: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        is_active: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the top-k candidates in a leaf's score matrix."""
        k = self.ids.shape[1]
        kth_scores = self.scores[queries, -1]
        kth_ids = self.ids[queries, -1]
        is_candidate = (
            is_active
            & (scores >= kth_scores[:, None])
            & (ids != self._query_ids[queries, None])
        )
        overfull_rows = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > k)
        if len(overfull_rows):
            # Selecting the page's top k first is much cheaper than sorting every candidate into the results.
            candidate_scores = np.where(
                is_candidate[overfull_rows], scores[overfull_rows], LOWEST
            )
            is_candidate[overfull_rows] &= (
                candidate_scores
                >= np.partition(candidate_scores, -k, axis=1)[:, -k, None]
            )
        rows, columns = np.divmod(np.flatnonzero(is_candidate), len(ids))
        is_better = (scores[rows, columns] > kth_scores[rows]) | (
            ids[columns] <= kth_ids[rows]
        )
        return rows[is_better], columns[is_better]

    def _keep_best(
        self,
        queries: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        is_active: np.ndarray,
    ) -> None:
        rows, columns = self._contenders(queries, ids, scores, is_active)
        updated_queries, n_new = np.unique(queries[rows], return_counts=True)
        k = self.ids.shape[1]
        query_indices = np.append(np.repeat(updated_queries, k), queries[rows])
        all_ids = np.append(self.ids[updated_queries], ids[columns])
        all_scores = np.append(self.scores[updated_queries], scores[rows, columns])
        top_k = np.lexsort([all_ids, ~all_scores, query_indices])[
            concat_ranges(n_new + k) < k
        ].reshape(-1, k)
        self.ids[updated_queries], self.scores[updated_queries] = (
            all_ids[top_k],
            all_scores[top_k],
        )
        self.n_found[updated_queries] = np.minimum(
            self.n_found[updated_queries] + n_new, k
        )


def to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to a common width."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _cluster_by_nearest_pivot(
    points: np.ndarray, rows: np.ndarray, n_clusters: int
) -> list[tuple[np.ndarray, int]]:
    """Sample pivots from the rows, assign each row to the nearest, and return each cluster's members and pivot."""
    pivots = np.random.default_rng(len(rows)).choice(rows, n_clusters, replace=False)
    nearest = (points[rows] @ points[pivots].T).argmax(axis=1)
    clusters = []
    for pivot_index in np.unique(nearest):
        members = rows[nearest == pivot_index]
        # Duplicate vectors all map to the same pivot, so split any cluster that holds more than half the rows.
        splits = (
            np.array_split(members, 2) if 2 * len(members) > len(rows) else [members]
        )
        clusters += [(split, pivots[pivot_index]) for split in splits]
    return clusters

"""Exact maximum inner product search, using best-first traversal of a distributed M-tree.

A small root page partitions the vectors into regions around pivots, and each region is stored as trees
of bounded size. Queries visit their most promising trees in rounds of increasing size. After each
round, a query's k-th best match so far becomes its pruning threshold (`floor`): the query is not routed
to regions that cannot meet it, and each task uses it to prune its tree and filter its matches. The
number of matches shuffled per query therefore grows with the number of rounds, not the number of trees.

Most trees and pages are pruned when the vectors are clustered. When they are spread uniformly over
many dimensions, no exact index can prune them, and the cost approaches that of comparing every query
with every vector.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    inline,
    isnotnull,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from plimsoll.functions.columns import named
from plimsoll.llm import mtree
from plimsoll.llm.mtree_root import MAX_REGIONS, PLACEMENT_SCHEMA, RootIndex, place
from plimsoll.operators.joins import lookup_join
from plimsoll.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(("query", "query_id", "vec_id", "score"), pa.int64())
)

# A search stores one bound per query and pending page, so a block's queries are processed in batches of this size.
_QUERIES_PER_SEARCH = 1024

# Each round visits this multiple of the trees in all previous rounds, up to a cap that limits its shuffle size.
_WAVE_GROWTH, _WIDEST_WAVE = 15, 1024


@dataclass(frozen=True)
class MTreeForest:
    """The page entries of a set of M-trees, each tagged with its `tree` id, and their root index."""

    entries: DataFrame
    root: RootIndex


def quantize_embedding(embedding: Column, scale: int) -> Column:
    """Quantize each component as `floor(scale * x)`. Return null if any component is null, NaN or infinite."""
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def build_forest(
    vectors: DataFrame, tree_size: int = 16_384, page_size: int = 256
) -> MTreeForest:
    """Index rows of `vec_id` and integer `vector`, with up to about `tree_size` rows per tree.

    The pivots are a sample of at most `MAX_REGIONS` rows; the sample affects performance but never results.
    A skewed region, such as one containing a hot vector, is split across many trees. Rows with a null
    id, a null vector or a null vector component are dropped.
    """
    valid_vectors, n_rows = materialize_with_count(_prepare_vectors(vectors))
    # Region sizes vary, so aim for half a tree on average to let most regions fit in a single tree.
    n_pivots = min(MAX_REGIONS, math.ceil(2 * n_rows / tree_size))
    pivots = (
        valid_vectors.orderBy(F.hash("row"))
        .limit(n_pivots)
        .toArrow()["vector"]
        .combine_chunks()
    )

    def assign_regions(batch: pa.Array) -> pa.Array:
        return place(pivots, batch)

    with_regions = valid_vectors.select(
        "*", inline(array(arrow_udf(assign_regions, PLACEMENT_SCHEMA)("vector")))
    )
    aggregations = named(
        radius=F.max("pivot_distance"), n_trees=ceil(count("*") / tree_size)
    )
    regions = (
        with_regions.groupBy("region").agg(*aggregations).toArrow().sort_by("region")
    )
    root = RootIndex(
        pivots.take(regions["region"].to_numpy()),
        regions["radius"].to_numpy(),
        regions["n_trees"].to_numpy(),
    )
    region_lookup = vectors.sparkSession.createDataFrame(
        regions.append_column("first_tree", pa.array(root.first_trees))
    )

    def build_tree_entries(group: pa.Table) -> pa.Table:
        entries = mtree.build_tree(group, page_size)
        return entries.append_column("tree", pa.repeat(group["tree"][0], len(entries)))

    tree_id = (col("first_tree") + _partition_id("n_trees")).cast("int")
    with_tree_ids = with_regions.join(broadcast(region_lookup), "region").select(
        tree_id.alias("tree"), "vec_id", "vector"
    )
    return MTreeForest(
        materialize(
            with_tree_ids.groupBy("tree").applyInArrow(
                build_tree_entries, f"{mtree.ENTRY_SCHEMA}, tree int"
            )
        ),
        root,
    )


def find_top_k_matches(
    forest: MTreeForest, queries: DataFrame, k: int, block_size: int = 16_384
) -> DataFrame:
    """Return each query's top `k` matches by inner product, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Queries also have `vec_id` and `vector`, and are dropped under the same rules as indexed rows.
    A query never matches its own id, ties go to the smaller id, and all candidates are returned if
    there are fewer than `k`. Duplicate rows count separately, both as queries and as matches.
    Shorter vectors are zero-padded, and scores are clamped to the bigint range.
    """
    active_queries = materialize(_prepare_vectors(queries))
    top_matches = _keep_top_k(
        queries.sparkSession.createDataFrame(_MATCH_SCHEMA.empty_table()), k
    )
    for queue_positions in _plan_search_rounds(forest.root.n_trees):
        routed = _route_queries(
            forest.root,
            active_queries,
            top_matches.filter(col("rank") == k),
            queue_positions,
        )
        routed, metrics = materialize_with_metrics(
            routed, n_visits=F.sum(size("trees"))
        )
        if not metrics["n_visits"]:
            break
        # A tree is shuffled once per query block, so use the largest blocks that still keep all cores busy.
        visits_per_core = math.ceil(
            metrics["n_visits"] / queries.sparkSession.sparkContext.defaultParallelism
        )
        matches = _search_trees(
            forest.entries, routed, k, min(block_size, visits_per_core)
        )
        top_matches = materialize(
            _keep_top_k(top_matches.drop("rank").unionByName(matches), k)
        )
        active_queries = routed.filter(size("trees") > 0).select(
            *active_queries.columns
        )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _route_queries(
    root: RootIndex, queries: DataFrame, kth_matches: DataFrame, queue_positions: range
) -> DataFrame:
    """Add `floor` and `floor_id` from each query's k-th match, if any, and the `trees` to visit in this round."""

    def select_trees(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        return root.route(queue_positions, vectors, thresholds)

    thresholds = kth_matches.selectExpr(
        "query AS row", "score AS floor", "vec_id AS floor_id"
    )
    return queries.join(thresholds, "row", "left").withColumn(
        "trees", arrow_udf(select_trees, "array<int>")("vector", "floor")
    )


def _plan_search_rounds(n_trees: int) -> Iterator[range]:
    """Yield, for each round, the range of positions to visit in every query's tree queue."""
    queue_positions = range(1)
    while queue_positions.start < n_trees:
        yield queue_positions
        queue_positions = range(
            queue_positions.stop,
            queue_positions.stop
            + min(_WAVE_GROWTH * queue_positions.stop, _WIDEST_WAVE),
        )


def _search_trees(
    entries: DataFrame, routed: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Return the matches for one round. Each task searches one tree for one query block, even for a hot tree."""
    visits = routed.withColumn("tree", explode("trees")).drop("trees")
    block_counts = materialize(
        visits.groupBy("tree").agg(ceil(count("*") / block_size).alias("n_blocks"))
    )
    block_ids = expr("explode(sequence(0L, n_blocks - 1))")
    blocks = lookup_join(visits, block_counts, ["tree"], "inner").withColumn(
        "block", _partition_id("n_blocks")
    )
    trees = lookup_join(entries, block_counts, ["tree"], "inner").withColumn(
        "block", block_ids
    )
    trees, blocks = (
        df.drop("n_blocks").groupBy("tree", "block") for df in (trees, blocks)
    )

    def search_tree(tree: pa.Table, block: pa.Table) -> pa.Table:
        batches = (
            block.slice(start, _QUERIES_PER_SEARCH)
            for start in range(0, len(block), _QUERIES_PER_SEARCH)
        )
        return pa.concat_tables(
            [
                _MATCH_SCHEMA.empty_table(),
                *map(partial(_search_query_block, tree, k=k), batches),
            ]
        )

    return trees.cogroup(blocks).applyInArrow(
        search_tree, ", ".join(f"{name} bigint" for name in _MATCH_SCHEMA.names)
    )


def _search_query_block(entries: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    search = mtree.Search(entries, queries["vec_id"], queries["vector"], k)
    results = search.above(queries["floor"], queries["floor_id"]).run()
    rows, ranks = np.nonzero(np.arange(k) < results.n_found[:, None])
    query_columns = queries["row"].take(rows), queries["vec_id"].take(rows)
    return pa.table(
        [*query_columns, results.ids[rows, ranks], results.scores[rows, ranks]],
        schema=_MATCH_SCHEMA,
    )


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and add a unique `row` id. The result must be materialized to keep the ids stable."""
    valid_vectors = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid_vectors = valid_vectors.filter(
        isnotnull("vec_id") & forall("vector", isnotnull)
    )
    return valid_vectors.withColumn("row", monotonically_increasing_id())


def _partition_id(n_partitions_column: str) -> Column:
    """Assign a partition by hashing `row`, so that hot ids and hot vectors cannot cause skew."""
    return pmod(xxhash64("row"), n_partitions_column)

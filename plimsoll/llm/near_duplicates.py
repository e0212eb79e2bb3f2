"""Find clusters of near-duplicate documents with HyperMinHash.

1. Compute a sketch of each document. Documents with identical shingle sets collapse into one *node*.
2. Bucket nodes by LSH bands of their registers. The smallest node id in a bucket is its *leader*.
3. Compare each node with its smallest leader. This connects most of any duplicate cluster in
   linear time, regardless of its size.
4. Compare nodes that share a bucket but are still in different components, so no edge is missed.

Comparisons run in *tiles* of bounded size. Within a tile, the sketches' collision-corrected estimate
selects candidate pairs, which are verified against their full shingle sets, and the task emits only
a spanning forest. The cost is quadratic only in nodes that share buckets and most of their shingles
with many others without being connected to them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from plimsoll.functions.columns import named
from plimsoll.llm.frames import (
    join_lookup,
    document_key,
    restore_columns,
    stash_columns,
)
from plimsoll.llm.hyperminhash import N_BUCKETS
from plimsoll.llm.shingles import PROFILE_SCHEMA, SKETCH_SCHEMA, SimilarityConfig
from plimsoll.llm.texts import fetch_compressed_texts, make_batched_udf
from plimsoll.operators.components import with_components
from plimsoll.operators.joins import (
    lookup_join,
    matching,
    adaptive_broadcasts_only,
    anti_join,
)
from plimsoll.settings import Setting
from plimsoll.workspace import materialize, materialize_with_count, materialize_result

# Approximate total number of shingles and registers per block of nodes. A tile consists of two blocks.
BLOCK_SIZE = Setting("spark.plimsoll.llm.blockSize", 1 << 18)

# A group with more blocks than this to compare pairwise is skewed, and is worth pruning first.
_SKEW_THRESHOLD_BLOCKS = 8


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the smallest id in the cluster) and `kept` (whether the row has that id).

    A text that is null or has no words has no shingles and matches nothing. Texts are never
    truncated. Duplicate rows get the same result, while rows that only share an id are treated as
    separate documents. `component_id` is null only if every id in the cluster is null.
    """
    assignments = _assign_canonical_documents(docs, similarity).select(
        "key",
        "n_shingles",
        *named(component_id=col("first.doc_id"), kept=expr("doc_id <=> first.doc_id"))
    )
    return join_lookup(docs, assignments.hint("merge"), key=document_key())


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` cluster: the one with the smallest id."""
    canonical_keys = materialize_result(
        docs.sparkSession,
        lambda: _assign_canonical_documents(docs, similarity)
        .filter("key = first.key")
        .select("key"),
    )
    distinct_docs = stash_columns(docs, key=document_key()).dropDuplicates(["key"])
    # The rows are already partitioned by key, so broadcasting the keys would save nothing.
    return restore_columns(
        distinct_docs.join(canonical_keys.hint("merge"), "key", "left_semi"), docs
    )


def _assign_canonical_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each distinct document's `key`, `doc_id`, `n_shingles` and its cluster's canonical document (`first`)."""
    sketch = make_batched_udf(similarity.sketches, SKETCH_SCHEMA)("text")
    sketches = materialize(
        docs.select("doc_id", *named(key=document_key(), s=sketch)).select(
            "key", "doc_id", "s.*"
        )
    )
    doc_ref = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "key")
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest", "n_shingles")
        .agg(*named(first=F.min(doc_ref), registers=first("registers")))
        .withColumn("node", monotonically_increasing_id())
    )
    # Buckets, shingle sets and tiles are all far larger than the materialized tables they are derived from.
    with adaptive_broadcasts_only(docs.sparkSession):
        edges = _build_edges(docs, nodes, similarity)
        components = materialize(
            with_components(nodes.select("node", "set_digest", "first"), edges)
        )
    canonical_docs = components.groupBy("component").agg(F.min("first").alias("first"))
    canonical_by_digest = lookup_join(
        components.select("set_digest", "component"),
        canonical_docs.hint("merge"),
        ["component"],
    )
    assignments = lookup_join(
        sketches.drop("registers").distinct(),
        canonical_by_digest.hint("merge"),
        ["set_digest"],
    )
    return assignments.select(
        "key", "doc_id", "n_shingles", coalesce("first", doc_ref).alias("first")
    )


def _build_edges(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (`a`, `b`) that give the same connected components as comparing all pairs in each bucket."""
    node_leaders = materialize(_assign_bucket_leaders(nodes, similarity))
    profiles = materialize(
        _build_shingle_profiles(
            docs, matching(nodes, _union_leaders(node_leaders), ["node"]), similarity
        )
    )
    sizes = profiles.select("node", "n_shingles")

    leader_groups = _union_leaders(
        node_leaders.groupBy("node").agg(F.min("leader").alias("leader"))
    ).join(sizes, "node")
    leader_groups = leader_groups.selectExpr(
        "leader AS group",
        "node",
        "node AS component",
        "n_shingles",
        "node = leader AS meets_all",
    )
    leader_edges = materialize(
        _find_cross_component_edges(materialize(leader_groups), profiles, similarity)
    )

    unresolved, n_unresolved = materialize_with_count(
        _find_unresolved_members(
            node_leaders, materialize(with_components(sizes, leader_edges))
        )
    )
    if not n_unresolved:
        return leader_edges
    return leader_edges.unionByName(
        _find_cross_component_edges(
            _prune_skewed_groups(unresolved, profiles, similarity), profiles, similarity
        )
    )


def _assign_bucket_leaders(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each `node` with the `leader` of every bucket it belongs to, excluding self-pairs."""
    bands = make_batched_udf(similarity.bands, "array<bigint>")("registers")
    node_buckets = nodes.select("node", explode_outer(bands).alias("bucket"))
    leaders = (
        node_buckets.groupBy("bucket")
        .agg(*named(leader=F.min("node"), n=count("*")))
        .filter("n > 1")
    )
    return (
        lookup_join(node_buckets, leaders, ["bucket"], "inner")
        .filter("node != leader")
        .select("node", "leader")
        .distinct()
    )


def _union_leaders(node_leaders: DataFrame) -> DataFrame:
    """Return the (`node`, `leader`) pairs plus a self-pair for each leader."""
    return node_leaders.selectExpr(
        "explode(array(node, leader)) AS node", "leader"
    ).distinct()


def _build_shingle_profiles(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build full shingle sets for the given nodes only, since the sets are larger than the texts."""
    node_keys = materialize(nodes.select("first.key", "node", "n_shingles"))
    texts = fetch_compressed_texts(docs, document_key(), node_keys).join(
        node_keys, "key"
    )
    profile = make_batched_udf(similarity.profiles, PROFILE_SCHEMA)("packed")
    return texts.withColumn("profile", profile).select(
        "node", "n_shingles", "profile.*"
    )


def _find_unresolved_members(
    node_leaders: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of groups that span more than one component.

    Buckets with connected leaders are merged into one `group`, so a node is shuffled once per group
    rather than once per band. Nodes in a group's largest component need not be compared with each other again.
    """
    node_groups = lookup_join(
        _union_leaders(node_leaders),
        components.selectExpr("node AS leader", "component AS group"),
        ["leader"],
    )
    members = materialize(
        node_groups.select("group", "node").distinct().join(components, "node")
    )
    unresolved_groups = (
        members.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            *named(
                largest=max_by("component", struct("count", "component")),
                n_components=count("*"),
            )
        )
        .filter("n_components > 1")
    )
    unresolved = lookup_join(members, unresolved_groups, ["group"], "inner")
    return unresolved.selectExpr(*members.columns, "component != largest AS meets_all")


def _prune_skewed_groups(
    members: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop nodes from skewed groups if they share too few shingles with other components to form an edge.

    The pruning is lossless, and eliminates large groups whose members only have a passage in common.
    """
    skewed_groups, n_skewed = materialize_with_count(
        _count_blocks(members).filter(col("n_meeting") > _SKEW_THRESHOLD_BLOCKS)
    )
    if not n_skewed:
        return members
    member_shingles = matching(members, skewed_groups, ["group"]).join(
        profiles.select("node", "shingles"), "node"
    )
    member_shingles = member_shingles.select(
        *members.columns, explode("shingles").alias("shingle")
    )
    shared_shingles = (
        member_shingles.groupBy("group", "shingle")
        .agg(expr("min(component) < max(component) AS shared"))
        .filter("shared")
    )
    overlap_counts = (
        matching(member_shingles, shared_shingles, ["group", "shingle"])
        .groupBy(*members.columns)
        .count()
    )
    candidates = overlap_counts.filter(
        100 * col("count") >= similarity.percent * col("n_shingles")
    ).drop("count")
    return materialize(
        anti_join(members, skewed_groups, ["group"]).unionByName(candidates)
    )


def _count_blocks(members: DataFrame) -> DataFrame:
    """Count the blocks each group needs for its `meets_all` members and for its remaining members."""

    def count_blocks_where(condition: Column) -> Column:
        size = F.sum(when(condition, col("n_shingles") + N_BUCKETS))
        return least(
            ceil(size / BLOCK_SIZE.get(members.sparkSession)), count_if(condition)
        )

    meets_all = col("meets_all")
    counts = named(
        n_meeting=count_blocks_where(meets_all),
        n_other=greatest(count_blocks_where(~meets_all), lit(1)),
    )
    return members.groupBy("group").agg(*counts).filter("n_meeting > 0")


def _find_cross_component_edges(
    members: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between components. A member with `meets_all` shares a tile with every other member of its group."""
    tiles = (
        lookup_join(members, _count_blocks(members), ["group"], "inner")
        .selectExpr(
            "group",
            "node",
            "component",
            "IF(meets_all, pmod(xxhash64(node), n_meeting), n_meeting + pmod(xxhash64(node), n_other)) AS block",
            "explode(sequence(0, n_meeting + IF(meets_all, n_other, 0) - 1)) AS met",
        )
        .filter("block != met")
        .selectExpr(
            "xxhash64(group, least(block, met), greatest(block, met)) AS tile",
            "node",
            "component",
        )
    )
    tile_profiles = tiles.join(profiles, "node").select(
        "tile", "component", "registers", "shingles"
    )
    by_tile = tile_profiles.repartition("tile").sortWithinPartitions("tile")
    return by_tile.mapInArrow(similarity.link_tiles, "a bigint, b bigint")

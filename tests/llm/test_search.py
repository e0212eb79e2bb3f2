"""Test vector search against a brute-force reference, and check M-tree structure and pruning."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from plimsoll.llm import mtree, queries, queries_sql, search
from plimsoll.llm.mtree_root import RootIndex
from tests.llm import corpus
from tests.support.frames import assert_same_rows, collect_column, frame

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows: list[tuple], query_rows: list[tuple], k: int) -> list[dict]:
    expected = []
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        expected += [
            {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -neg_score}
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return expected


def make_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.integers(-100, 100, (60, 8))[rng.integers(0, 60, n_rows)] + rng.integers(
        -2, 3, (n_rows, 8)
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = corpus.run_sql(
        sample_dir, "embeddings", queries_sql.HIGHEST_INNER_PRODUCTS
    )
    assert_same_rows(queries.best_matches(spark, sample_dir), expected)


@pytest.mark.parametrize("queries_per_search", [1024, 5])
def test_many_deep_trees_with_ties_and_heavily_duplicated_vector(
    spark, monkeypatch, queries_per_search
):
    monkeypatch.setattr(search, "_QUERIES_PER_SEARCH", queries_per_search)
    vectors = make_clustered_vectors(1500)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    query_rows = [*rows[::25], (-1, [0] * 8)]
    forest = search.build_forest(
        frame(spark, VECTOR_SCHEMA, rows), tree_size=400, page_size=4
    )
    matches_df = search.find_top_k_matches(
        forest, frame(spark, VECTOR_SCHEMA, query_rows), k=7, block_size=16
    )
    assert_same_rows(matches_df, brute_force_top_k(rows, query_rows, 7))


@pytest.mark.parametrize("tree_size", [16_384, 2])
def test_handles_edge_case_rows_and_column_name_collisions(spark, tree_size):
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (2, [-4, 1, 7]),
        (3, []),
        (4, [2**30 + 1, 2**30]),
        (5, [2**30 + 3, -1]),
    ]
    vectors_df = corpus.with_clashing_columns(
        frame(
            spark, VECTOR_SCHEMA, [*valid_rows, (None, [1]), (6, None), (7, [1, None])]
        ),
        "block",
        "row",
    )
    forest = search.build_forest(vectors_df, tree_size, page_size=2)
    for k in (20, 2):
        assert_same_rows(
            search.find_top_k_matches(forest, vectors_df, k),
            brute_force_top_k(valid_rows, valid_rows, k),
        )


def test_only_finite_embeddings_are_quantized(spark):
    embeddings = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf], []]
    embeddings_df = frame(
        spark, "vec_id bigint, embedding array<float>", list(enumerate(embeddings))
    )
    actual = collect_column(
        embeddings_df.withColumn(
            "vector", search.quantize_embedding(col("embedding"), 64)
        ),
        "vector",
        "vec_id",
    )
    assert actual == [[32, -1], None, None, None, None, []]


def test_handles_empty_tables(spark):
    empty_df = frame(spark, VECTOR_SCHEMA, [])
    single_row_df = frame(spark, VECTOR_SCHEMA, [(1, [1])])
    assert (
        search.find_top_k_matches(
            search.build_forest(empty_df), single_row_df, k=3
        ).count()
        == 0
    )
    assert (
        search.find_top_k_matches(
            search.build_forest(single_row_df), empty_df, k=3
        ).count()
        == 0
    )


def test_stored_bounds_prune_most_inner_products_on_clustered_vectors():
    vectors = make_clustered_vectors(6000)
    block = pa.table({"vec_id": np.arange(6000), "vector": vectors.tolist()})
    entries = mtree.build_tree(block, page_size=16)
    assert (
        np.bincount(entries["page"]).max() <= 16 and entries["child"].null_count == 6000
    )

    results = [
        mtree.Search(
            entries, block["vec_id"][i : i + 1], block["vector"][i : i + 1], 5
        ).run()
        for i in range(20)
    ]
    for i, result in enumerate(results):
        assert (
            result.scores[0].tolist()
            == sorted(np.delete(vectors, i, axis=0) @ vectors[i], reverse=True)[:5]
        )
    assert np.mean([result.n_products for result in results]) < 6000 / 8


def test_root_index_prunes_most_trees_on_clustered_vectors(spark):
    rows = list(enumerate(make_clustered_vectors(3000).tolist()))
    query_rows = rows[::50]
    expected = brute_force_top_k(rows, rows[::50], 5)
    forest = search.build_forest(
        frame(spark, VECTOR_SCHEMA, rows), tree_size=15, page_size=8
    )
    assert_same_rows(
        search.find_top_k_matches(forest, frame(spark, VECTOR_SCHEMA, query_rows), k=5),
        expected,
    )

    thresholds = pa.array([match["score"] for match in expected if match["rank"] == 5])
    visited_trees = forest.root.route(
        range(forest.root.n_trees),
        pa.array([vector for _, vector in query_rows]),
        thresholds,
    )
    assert len(visited_trees.flatten()) < len(query_rows) * forest.root.n_trees / 8


def test_routing_without_score_threshold_visits_every_tree_once():
    vectors = pa.array(make_clustered_vectors(40).tolist())
    root = RootIndex(vectors[:30], np.arange(30.0), np.arange(30) % 4 + 1)
    null_thresholds = pa.nulls(len(vectors), pa.int64())
    rounds = [
        root.route(ranks, vectors, null_thresholds).to_pylist()
        for ranks in (range(1), range(1, 16), range(16, 256))
    ]
    assert all(
        sorted(first + second + third) == list(range(root.n_trees))
        for first, second, third in zip(*rounds)
    )


def test_tree_search_returns_only_matches_meeting_score_threshold():
    block = pa.table({"vec_id": range(10), "vector": [[i // 2] for i in range(10)]})
    query_table = pa.table(
        {"vec_id": [-1], "vector": [[1]], "floor": [3], "floor_id": [6]}
    )
    tree_search = mtree.Search(
        mtree.build_tree(block, page_size=2),
        query_table["vec_id"],
        query_table["vector"],
        5,
    )
    tree_search.above(query_table["floor"], query_table["floor_id"]).run()
    assert tree_search.ids[0, : tree_search.n_found[0]].tolist() == [8, 9, 6]

"""Test near-duplicate detection against a brute-force reference, and sketches against their theoretical properties."""

import itertools
import re

import numpy as np
import pytest

from plimsoll.llm import hyperminhash, queries, queries_sql
from plimsoll.llm.near_duplicates import (
    BLOCK_SIZE,
    drop_near_duplicates,
    group_near_duplicates,
)
from plimsoll.llm.shingles import SimilarityConfig
from plimsoll.settings import overriding
from plimsoll.sources import files
from plimsoll.workspace import materialize, new_scratch_path, scratch_scope
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_document_rows,
    generate_text,
)
from tests.support.frames import assert_same_rows, records

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def make_shingles(text: str | None, width: int) -> set:
    words = corpus.split_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_near_duplicates(rows: list[dict], width: int) -> list[dict]:
    shingle_sets = [make_shingles(row["text"], width) for row in rows]
    labels = np.arange(len(rows))
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels[labels == labels[a]] = labels[b]
    expected = []
    for row, shingles, label in zip(rows, shingle_sets, labels):
        component_id = min(
            {rows[i]["doc_id"] for i in np.flatnonzero(labels == label)} - {None},
            default=None,
        )
        expected.append(
            dict(
                zip(
                    RESULT_COLUMNS,
                    (
                        row["doc_id"],
                        len(shingles),
                        component_id,
                        row["doc_id"] == component_id,
                    ),
                )
            )
        )
    return expected


def random_set(seed: int, size: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, size, np.uint64)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = corpus.run_sql(
        sample_dir, "documents", queries_sql.NEAR_DUPLICATE_GROUPS
    )
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_finds_all_matches_in_buckets_spanning_many_tiles(spark):
    dense_cluster = [
        replace_random_words(generate_text(0, 150), seed, seed % 14)
        for seed in range(140)
    ]
    # These pairs share buckets with the dense cluster, but each document matches only its partner.
    outliers = [
        replace_random_words(
            replace_random_words(generate_text(0, 150), seed, 12), seed + offset, 1
        )
        for seed in range(200, 230)
        for offset in (100, 200)
    ]
    shared_prefix_texts = [
        generate_text(1, 100) + " " + generate_text(seed // 2, 50) + f" {seed}"
        for seed in range(600, 720)
    ]
    edit_chain = list(
        itertools.accumulate(
            range(800, 840),
            lambda text, seed: replace_random_words(text, seed, 7),
            initial=generate_text(2, 150),
        )
    )
    threshold_cases = ["a b c d e", "A B C D E f", "g h i j", "g h i j k"]
    rows = make_document_rows(
        [
            *outliers,
            *dense_cluster,
            *shared_prefix_texts,
            *edit_chain,
            *threshold_cases,
            *[generate_text(3, 30)] * 150,
        ]
    )
    with overriding(spark, {BLOCK_SIZE.key: "2000"}):
        grouped = group_near_duplicates(
            documents(spark, rows), SimilarityConfig(shingle_words=2)
        )
    assert_same_rows(
        grouped.select(RESULT_COLUMNS), brute_force_near_duplicates(rows, 2)
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs = corpus.with_clashing_columns(
        documents(spark, corpus.make_edge_case_rows()), "KEPT", "first"
    )
    actual = corpus.collect_and_check_passthrough(group_near_duplicates(docs))
    assert_same_rows(
        [{name: row[name] for name in RESULT_COLUMNS} for row in actual],
        brute_force_near_duplicates(corpus.make_edge_case_rows(), 5),
    )


def test_keeps_one_row_per_group(spark):
    text = generate_text(0, 200)
    rows = [
        (7, text),
        (3, replace_random_words(text, 1, 2)),
        (3, replace_random_words(text, 1, 2)),
        (None, text),
        (8, ""),
        (9, ""),
        (None, "alone"),
    ]
    deduplicated = records(drop_near_duplicates(documents(spark, rows)))
    assert sorted(str(row["doc_id"]) for row in deduplicated) == ["3", "8", "9", "None"]


def test_grouping_avoids_estimate_based_broadcasts_and_restores_thresholds(
    spark, tmp_path, stored_plans
):
    threshold_keys = [
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    ]
    original_thresholds = [spark.conf.get(key) for key in threshold_keys]
    rows = make_document_rows(
        [
            replace_random_words(generate_text(seed // 10, 150), seed, seed % 14)
            for seed in range(40)
        ]
    )
    grouped = materialize(
        queries.near_duplicates(spark, corpus.write_documents(spark, tmp_path, rows))
    )
    assert_same_rows(grouped, brute_force_near_duplicates(rows, 2))
    assert len(stored_plans) > 1 and not any(
        "BroadcastExchange" in plan for plan in stored_plans
    )
    assert [spark.conf.get(key) for key in threshold_keys] == original_thresholds


def test_deduplication_cleans_up_intermediate_tables(spark):
    with scratch_scope(spark):
        deduplicated = drop_near_duplicates(
            documents(spark, make_document_rows([generate_text(0, 30)] * 2))
        )
        assert (
            len(
                list(
                    files.list_folder_names(
                        new_scratch_path(spark, "rows").rpartition("/")[0]
                    )
                )
            )
            == 1
        )
        assert [row["doc_id"] for row in records(deduplicated)] == [0]


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("size", [30, 300, 30_000])
def test_jaccard_estimates_are_unbiased(size):
    estimates = []
    for seed in range(60):
        union = random_set(seed, size)
        sketch_a, sketch_b = hyperminhash.compute_sketches(
            [union[: size * 9 // 10], union[size // 10 :]]
        )
        estimates.append(
            hyperminhash.estimate_jaccard(
                sketch_a, size * 9 // 10, sketch_b[None], np.array([size * 9 // 10])
            )[0]
        )
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) < 0.03


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = hyperminhash.compute_sketches(
        [random_set(seed, 5000) for seed in range(300)]
    )
    collisions = np.concatenate(
        [(registers[:row] == registers[row]).sum(axis=1) for row in range(300)]
    )
    assert collisions.mean() == pytest.approx(
        hyperminhash.expected_collisions(5000, np.array([5000]))[0], rel=0.1
    )


def test_short_unrelated_texts_have_distinct_band_keys():
    keys = hyperminhash.compute_band_keys(
        hyperminhash.compute_sketches(
            [random_set(seed, 1 + seed % 5) for seed in range(60)]
        ),
        5,
    )
    assert len(np.unique(keys)) == keys.size

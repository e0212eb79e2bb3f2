"""Test source mixing against targets computed in pure Python."""

import itertools
from collections import Counter

import pytest

from plimsoll.llm import mixing, queries
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, split_words
from tests.support.frames import assert_same_rows, frame, records, read_table_rows

WEIGHTS_SCHEMA = "source string, weight double"


def count_words_by_source(rows: list[dict]) -> Counter:
    word_counts = Counter()
    for row in rows:
        word_counts[row["source"]] += len(split_words(row["text"]))
    return word_counts


def standard_targets(word_counts: Counter) -> dict:
    weights = dict(
        zip(
            sorted(word_counts, key=lambda source: (source is None, source)),
            itertools.cycle([5, 2, 1]),
        )
    )
    targets, remaining_budget = {}, 1.5 * word_counts.total()
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in weights
            if allocations[source] > 2 * word_counts[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * word_counts[source]
            remaining_budget -= targets[source]
            del weights[source]


def test_query_samples_each_source_to_exact_budget(spark, sample_dir, tmp_path):
    rows = [
        row | {"source": "hot"} if row["doc_id"] % 3 == 0 else row
        for row in read_table_rows(sample_dir, "documents")
    ]
    edge_case_sources = [
        (None, generate_text(1, 9000)),
        ("", None),
        ("\uffff", generate_text(2, 30_000)),
        ("🚢", generate_text(3, 30_000)),
    ]
    rows += [
        {"doc_id": -1 - n, "source": source, "text": text}
        for n, (source, text) in enumerate(edge_case_sources)
    ]
    word_counts = count_words_by_source(rows)
    rows_by_id = {row["doc_id"]: row for row in rows}
    targets = standard_targets(word_counts)
    sampled_words = Counter()
    n_truncated = Counter()

    actual = records(
        queries.source_mix(spark, corpus.write_documents(spark, tmp_path, rows))
    )
    assert sorted(row["doc_id"] for row in actual) == sorted(rows_by_id)
    for row in actual:
        source, size = rows_by_id[row["doc_id"]]["source"], len(
            split_words(rows_by_id[row["doc_id"]]["text"])
        )
        assert (row["size"], row["source_size"], row["target"]) == (
            size,
            word_counts[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row["taken"] <= 2 * size
        sampled_words[source] += row["taken"]
        n_truncated[source] += row["taken"] not in (0, size, 2 * size)
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert max(n_truncated.values()) == 1
    assert_same_rows(
        queries.apply_standard_mix(documents(spark, rows[::-1]).repartition(7)).select(
            *actual[0]
        ),
        actual,
    )


def test_mixed_corpus_matches_allocated_word_counts(spark):
    rows = [
        {
            "doc_id": n,
            "text": generate_text(n, 10).replace(" ", " \n"),
            "source": "aaabc"[n % 5],
        }
        for n in range(100)
    ]
    weights = frame(spark, WEIGHTS_SCHEMA, [("a", 1.0), ("b", 3.0), ("absent", 9.0)])
    mixed = records(
        mixing.build_mixed_corpus(
            mixing.mix_sources(documents(spark, rows), weights, 0.9, max_epochs=4)
        )
    )
    assert count_words_by_source(mixed) == {"a": 225, "b": 675}
    assert Counter(row["epoch"] for row in mixed if row["source"] == "b") == {
        0: 20,
        1: 20,
        2: 20,
        3: 8,
    }
    assert all(rows[row["doc_id"]]["text"].startswith(row["text"]) for row in mixed)


def test_duplicate_rows_split_budget_evenly(spark):
    docs = documents(spark, [{"doc_id": 1, "text": generate_text(1, 100)}] * 8)
    mixed = mixing.mix_sources(docs, frame(spark, WEIGHTS_SCHEMA, [(None, 1.0)]), 0.25)
    assert [row["taken"] for row in records(mixed)] == [25] * 8


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = corpus.make_edge_case_rows()
    actual = corpus.collect_and_check_passthrough(
        queries.apply_standard_mix(
            corpus.with_clashing_columns(documents(spark, rows), "size", "weight")
        )
    )
    assert len(actual) == len(rows) and all(
        row["size"] == len(split_words(row["text"])) for row in actual
    )
    for source, target in standard_targets(count_words_by_source(rows)).items():
        assert (
            abs(sum(row["taken"] for row in actual if row["source"] == source) - target)
            < 2
        )


def test_handles_empty_input(spark):
    assert (
        mixing.build_mixed_corpus(
            queries.apply_standard_mix(documents(spark, []))
        ).count()
        == 0
    )

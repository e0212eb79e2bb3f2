"""Round-trip tests for sequence packing and optimality checks for its solver."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plimsoll.llm import packing, packing_plan, queries
from tests.llm import corpus
from tests.llm.corpus import documents
from tests.support.frames import assert_same_rows, records, read_table_rows

REFERENCE_TOKENIZER = corpus.load_reference_tokenizer(queries.PACKING_VOCABULARY)


def reference_token_ids(text: str | None) -> np.ndarray:
    return np.array(
        [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0],
        "<u4",
    )


def check_sequence_lengths(chunks: list[dict], max_length: int) -> list[int]:
    """Assert that each sequence's chunks are contiguous and fit, and return the token count per sequence."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= max_length
    )
    return list(sequence_lengths.values())


def test_query_packs_every_token_once_with_little_padding(spark, sample_dir):
    chunks = records(queries.packed_chunks(spark, sample_dir))
    ids_by_doc = {
        row["doc_id"]: reference_token_ids(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    packed_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        token_ids = ids_by_doc[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            packed_counts[chunk["doc_id"]],
            len(token_ids),
        )
        assert chunk["ids_crc32"] == zlib.crc32(
            token_ids[chunk["start"] :][: chunk["length"]]
        )
        packed_counts[chunk["doc_id"]] += chunk["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert np.mean(check_sequence_lengths(chunks, 1024)) > 0.97 * 1024


def test_edge_case_documents_round_trip_through_sequences(spark, byte_vocabulary):
    rows = corpus.make_edge_case_rows()
    chunks_df = packing.split_into_chunks(
        corpus.with_clashing_columns(documents(spark, rows), "ids"),
        byte_vocabulary,
        300,
        end_id=0,
    )
    assigned_df = packing.assign_chunks_to_sequences(
        corpus.with_clashing_columns(chunks_df, "offset"), 300
    )
    chunks = corpus.collect_and_check_passthrough(assigned_df)
    sequences = {
        row["sequence_id"]: row
        for row in records(packing.assemble_sequences(assigned_df, 300, pad_id=70_000))
    }
    assert sorted(sum(row["lengths"]) for row in sequences.values()) == sorted(
        check_sequence_lengths(chunks, 300)
    )
    for row in sequences.values():
        assert np.frombuffer(row["ids"], "<u4")[sum(row["lengths"]) :].tolist() == [
            70_000
        ] * (300 - sum(row["lengths"]))

    def extract_chunk_bytes(chunk: dict) -> bytes:
        return sequences[chunk["sequence_id"]]["ids"][4 * chunk["offset"] :][
            : 4 * chunk["length"]
        ]

    actual = Counter(
        (chunk["doc_id"], chunk["start"], extract_chunk_bytes(chunk))
        for chunk in chunks
    )
    encoded = [(row["doc_id"], reference_token_ids(row["text"])) for row in rows]
    assert actual == Counter(
        (doc_id, start, ids[start : start + 300].tobytes())
        for doc_id, ids in encoded
        for start in range(0, len(ids), 300)
    )


def test_compressed_chunks_are_smaller_and_produce_same_sequences(
    spark, byte_vocabulary
):
    docs = documents(
        spark,
        corpus.make_document_rows(
            [*corpus.EDGE_CASE_TEXTS, corpus.generate_text(1, 100_000)]
        ),
    )
    uncompressed_df, compressed_df = (
        packing.split_into_chunks(docs, byte_vocabulary, 1024, 70_000, compress)
        for compress in (False, True)
    )
    n_bytes = sum(len(row["ids"]) for row in records(uncompressed_df))
    assert (
        sum(len(row["compressed_ids"]) for row in records(compressed_df))
        < 0.4 * n_bytes
    )

    def build_sequences(chunks_df):
        return packing.assemble_sequences(
            packing.assign_chunks_to_sequences(chunks_df, 1024),
            1024,
            pad_id=70_001,
            doc_ids="doc_id",
        )

    assert_same_rows(build_sequences(compressed_df), build_sequences(uncompressed_df))


def test_assignment_of_skewed_lengths_is_independent_of_partitioning(spark):
    chunks_df = spark.range(9000).selectExpr(
        "id AS doc_id", "0L AS start", "IF(id % 3 = 0, 7L, 1 + id % 61) AS length"
    )
    assignments = records(packing.assign_chunks_to_sequences(chunks_df, 64))
    assert (
        len(assignments) == 9000
        and np.mean(check_sequence_lengths(assignments, 64)) > 63
    )
    assert_same_rows(
        packing.assign_chunks_to_sequences(chunks_df.repartition(7), 64), assignments
    )


def test_handles_empty_table_and_rejects_oversized_chunk(spark):
    assert queries.build_packing_manifest(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.assign_chunks_to_sequences(
            spark.sql("SELECT 1L AS doc_id, 0L AS start, 9L AS length"), 8
        )


@settings(max_examples=60, deadline=None)
@given(
    st.sampled_from([1, 2, 16, 100, 301, 1024]),
    st.dictionaries(st.integers(0, 1023), st.integers(1, 10**11), max_size=30),
)
def test_plan_uses_every_chunk_exactly_once(max_length, counts):
    histogram = {1 + length % max_length: count for length, count in counts.items()}
    planned_counts = Counter()
    for lengths, repeats in packing_plan.plan_sequences(histogram, max_length):
        assert sum(lengths) <= max_length and repeats > 0
        for length in lengths:
            planned_counts[length] += repeats
    assert planned_counts == histogram


def test_solver_needs_fewer_sequences_than_greedy_packing():
    histogram = {40: 1000, 30: 2000}
    assert packing_plan.plan_sequences(histogram, 100) == [((40, 30, 30), 1000)]
    assert (
        sum(
            repeats
            for _, repeats in packing_plan.pack_greedily(Counter(histogram), 100)
        )
        > 1100
    )


def test_solver_packs_most_chunks_of_large_corpus():
    remaining = Counter(
        (
            np.random.default_rng(0).lognormal(6.3, 1, 300_000).astype(int) % 1024 + 1
        ).tolist()
    )
    assert all(
        sum(lengths) > 1010
        for lengths, _ in packing_plan.pack_with_nnls(remaining, 1024)
    )
    assert remaining.total() < 0.08 * 300_000


def test_nnls_solution_satisfies_optimality_conditions():
    combinations = np.array(
        [
            (a, b, 24 - a - b)
            for a in range(25)
            for b in range(a + 1)
            if 0 <= 24 - a - b <= b
        ]
    )
    counts = np.append(0.0, np.random.default_rng(1).integers(0, 1000, 24))
    solution = packing_plan.non_negative_least_squares(combinations, counts)
    packing_matrix = np.array(
        [np.bincount(combination, minlength=25)[1:] for combination in combinations]
    )
    neg_gradient = packing_matrix @ (counts[1:] - solution @ packing_matrix)
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-3
        and np.abs(neg_gradient[solution > 0]).max() < 1e-3
    )

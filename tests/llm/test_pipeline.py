"""Test that each pipeline stage takes effect and leaves clean documents unchanged."""

from collections import Counter

import pytest

import corpus_pipeline
from plimsoll.workspace import materialize
from tests.llm import corpus
from tests.llm.test_mixing import standard_targets, count_words_by_source
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.llm.test_packing import reference_token_ids, check_sequence_lengths
from tests.llm.test_secret_scan import find_known_secret_spans
from tests.support.frames import records, read_table_rows


def extract_and_check_pieces(sequences: list[dict]) -> list[dict]:
    """Extract the chunks from packed sequences, asserting that each sequence is padded to 1024 tokens."""
    chunks = []
    for sequence in sequences:
        offset = 0
        for doc_id, start, length in zip(
            sequence["doc_ids"], sequence["starts"], sequence["lengths"], strict=True
        ):
            ids = sequence["ids"][4 * offset : 4 * (offset + length)]
            chunks.append(
                sequence
                | {
                    "doc_id": doc_id,
                    "start": start,
                    "length": length,
                    "offset": offset,
                    "ids": ids,
                }
            )
            offset += length
        assert sequence["ids"][4 * offset :] == bytes(4 * (1024 - offset))
    return chunks


def test_each_stage_produces_expected_output(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")[:400]
    long_text = max((row["text"] for row in rows if row["lang"] == "en"), key=len)
    injected_rows = [
        {"doc_id": 1001, "text": None},
        {"doc_id": 1002, "text": "12 34 -- 56"},
        {
            "doc_id": 1003,
            "text": corpus.replace_random_words(long_text, 1, 3),
            "lang": "en",
        },
        # The password is fake test data.
        {
            "doc_id": 1004,
            "text": " ".join(long_text.split()[::-7]) + " password=made-up-for-a-test",
        },
    ]
    docs = corpus.with_clashing_columns(
        corpus.documents(spark, [*rows, rows[0], *injected_rows]),
        "score",
        "size",
        "epoch",
        "kept",
    )
    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        results.append(corpus.collect_and_check_passthrough(docs))
        assert docs.columns == columns and {
            (row["score"], row["size"]) for row in results[-1]
        } == {("my score", "my size")}
    filtered, deduplicated, redacted, mixed = results

    filtered_ids = {row["doc_id"] for row in filtered}
    assert filtered_ids >= {
        row["doc_id"] for row in rows if len(corpus.split_words(row["text"])) >= 20
    } | {1003, 1004}
    assert not filtered_ids & {1001, 1002} and all(row["lang"] for row in filtered)

    canonical_ids = {
        row["component_id"] for row in brute_force_near_duplicates(filtered, 5)
    }
    assert (
        sorted(row["doc_id"] for row in deduplicated) == sorted(canonical_ids)
        and 1003 not in canonical_ids
    )

    original_texts = {row["doc_id"]: row["text"] for row in deduplicated}
    assert len(redacted) == len(deduplicated) and not any(
        find_known_secret_spans(row["text"]) for row in redacted
    )
    assert all(
        (row["text"] != original_texts[row["doc_id"]])
        == bool(find_known_secret_spans(original_texts[row["doc_id"]]))
        for row in redacted
    )

    word_counts = count_words_by_source(mixed)
    assert all(
        abs(word_counts[source] - target) <= 0.5
        for source, target in standard_targets(count_words_by_source(redacted)).items()
    )
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)

    chunks = extract_and_check_pieces(
        records(corpus_pipeline.pack(spark, docs, sample_dir))
    )
    packed_counts = Counter()
    expected_counts = Counter()
    for chunk in chunks:
        packed_counts[chunk["doc_id"]] += chunk["length"]
    for row in mixed:
        expected_counts[row["doc_id"]] += len(reference_token_ids(row["text"]))
    assert (
        packed_counts == expected_counts
        and sum(check_sequence_lengths(chunks, 1024)) == expected_counts.total()
    )
    assert Counter(
        (chunk["doc_id"], chunk["start"], bytes(chunk["ids"])) for chunk in chunks
    ) == Counter(
        (doc_id, start, ids[start : start + 1024].tobytes())
        for doc_id, ids in (
            (row["doc_id"], reference_token_ids(row["text"])) for row in mixed
        )
        for start in range(0, len(ids), 1024)
    )


@pytest.mark.parametrize("learned", [("en",), ("en", "de"), ("en", "de", "fr", "es")])
def test_filters_out_unknown_languages(spark, sample_dir, learned):
    rows = read_table_rows(sample_dir, "documents")[:400]
    clean_rows = [
        row
        for row in rows
        if row["lang"] in learned and len(corpus.split_words(row["text"])) >= 20
    ]
    # These texts are synthetic test data.
    unknown_language_texts = [
        "Hyvää huomenta, tänään on kaunis päivä ja lähdemme kävelylle metsään ystävien kanssa.",
        "Вчера вечером мы пошли с друзьями в кино.",
        "昨天晚上我们和朋友一起去看电影。",
        corpus.generate_text(1, 80),
    ]
    injected_rows = [
        {"doc_id": 1001 + i, "text": text}
        for i, text in enumerate(unknown_language_texts)
    ]
    filtered = records(
        corpus_pipeline.keep_known_languages(
            spark, corpus.documents(spark, clean_rows + injected_rows), sample_dir
        )
    )
    assert sorted(row["doc_id"] for row in filtered) == sorted(
        row["doc_id"] for row in clean_rows
    )


def test_deduplication_does_not_auto_broadcast(spark, stored_plans):
    texts = [
        corpus.replace_random_words(corpus.generate_text(seed // 3, 200), seed, 1)
        for seed in range(30)
    ]
    deduplicated_df = materialize(
        corpus_pipeline.keep_one_of_each(
            spark, corpus.documents(spark, corpus.make_document_rows(texts)), ""
        )
    )
    assert sorted(row["doc_id"] for row in records(deduplicated_df)) == list(
        range(0, 30, 3)
    )
    assert len(stored_plans) > 1 and not any(
        "BroadcastExchange" in plan for plan in stored_plans
    )


def test_handles_edge_case_rows_end_to_end(spark, tmp_path):
    rows = [row | {"lang": "xx"} for row in corpus.make_edge_case_rows()]
    chunks = extract_and_check_pieces(
        records(
            corpus_pipeline.run(spark, corpus.write_documents(spark, tmp_path, rows))
        )
    )
    assert check_sequence_lengths(chunks, 1024) and not {
        chunk["doc_id"] for chunk in chunks
    } & {0, 1, 2}


def test_handles_empty_table(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, corpus.write_documents(spark, tmp_path, [])).count()
        == 0
    )

"""Test token IDs and counts against reference tokenizers, and check that cached counts are reused."""

import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from plimsoll.llm import queries, vocabulary
from plimsoll.llm.token_counts import read_cached_counts, count_tokens
from plimsoll.llm.vocabulary import Vocabulary
from tests.llm import corpus
from tests.llm.corpus import documents, make_document_rows, generate_text
from tests.support.frames import assert_same_rows, collect_column

REFERENCE_WORD_TOKENIZER = corpus.load_reference_tokenizer(queries.COUNTING_VOCABULARY)
REFERENCE_BYTE_TOKENIZER = corpus.load_reference_tokenizer(queries.PACKING_VOCABULARY)

FRAGMENTS = [
    *"    \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000aZ9.,é\u0301Σ船🚢",
    "'s",
    "'ll",
    "<|endoftext|>",
    "word",
]
TRICKY_TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=20
).map("".join)


def n_tokens(text: str | None) -> int:
    return len(REFERENCE_WORD_TOKENIZER.encode(text or "", add_special_tokens=False))


@settings(max_examples=400, deadline=None)
@given(st.lists(TRICKY_TEXTS | st.none(), min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(
    word_vocabulary, byte_vocabulary, texts
):
    for vocab, reference_tokenizer in (
        (word_vocabulary, REFERENCE_WORD_TOKENIZER),
        (byte_vocabulary, REFERENCE_BYTE_TOKENIZER),
    ):
        expected = [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert vocab.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_word_cache_eviction_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "_MAX_REMEMBERED_BYTES", 3000)
    small_cache_vocab = Vocabulary(spark, queries.PACKING_VOCABULARY, by_word=True)
    for text in (generate_text(seed, 300) for seed in range(8)):
        assert small_cache_vocab.encode(pa.array([text])).to_pylist() == [
            REFERENCE_BYTE_TOKENIZER.encode(text).ids
        ]


def test_query_matches_reference_tokenizer(spark, tmp_path):
    rows = corpus.make_edge_case_rows() + make_document_rows(
        [
            "<|endoftext|>",
            "<|ENDOFTEXT|>",
            "J\u030c",
            "j\u030c",
            "a " * 2048,
            "a " * 2049,
        ]
    )
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len((row["text"] or "").encode()),
            "n_tokens": n,
            "over_limit": n > 2048,
        }
        for row in rows
        for n in [n_tokens(row["text"])]
    ]
    assert_same_rows(
        queries.token_counts(spark, corpus.write_documents(spark, tmp_path, rows)),
        expected,
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, word_vocabulary, tmp_path
):
    cache_path = str(tmp_path / "cache")
    first_batch = ["A ship", "a  SHIP", "a\nship", "A ship", None, ""]
    second_batch = ["a ship", "another ship"]
    for texts, n_entries in (
        (first_batch, 2),
        (second_batch, 3),
        (first_batch + second_batch, 3),
    ):
        docs = corpus.with_clashing_columns(
            documents(spark, make_document_rows(texts)), "n_tokens", "content_digest"
        )
        actual = corpus.collect_and_check_passthrough(
            count_tokens(docs, word_vocabulary, cache_path)
        )
        assert {row["doc_id"]: row["n_tokens"] for row in actual} == dict(
            enumerate(map(n_tokens, texts))
        )
        assert (
            read_cached_counts(spark, word_vocabulary, cache_path).count() == n_entries
        )


def test_shared_cache_isolates_counts_by_tokenizer(
    spark, word_vocabulary, byte_vocabulary, tmp_path
):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["Harbourmaster  ahoy", "HARBOURMASTER\n\n\nahoy"]
    for vocab, reference_encode in (
        (word_vocabulary, REFERENCE_WORD_TOKENIZER.encode),
        (byte_vocabulary, REFERENCE_BYTE_TOKENIZER.encode),
        (
            Vocabulary(spark, model_path),
            sentencepiece.SentencePieceProcessor(model_file=model_path).encode,
        ),
    ):
        counts_df = count_tokens(
            documents(spark, make_document_rows(texts)), vocab, str(tmp_path)
        )
        assert collect_column(counts_df, "n_tokens", "doc_id") == [
            len(reference_encode(text)) for text in texts
        ]


def test_handles_empty_table(spark, word_vocabulary, tmp_path):
    assert (
        count_tokens(
            documents(spark, []), word_vocabulary, str(tmp_path / "cache")
        ).count()
        == 0
    )


def test_rejects_unsupported_vocabulary_file_extension(spark):
    with pytest.raises(ValueError, match="must end in"):
        Vocabulary(spark, "README.md")

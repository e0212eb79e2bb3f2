"""Test secret detection and redaction on injected keys. All credentials here are fake test data."""

import hashlib
import random
import re
import string
import uuid

import pytest

from plimsoll.llm import queries
from plimsoll.llm.secret_scan import find_secrets, redact_secrets
from tests.llm import corpus
from tests.llm.corpus import documents, make_document_rows, generate_text
from tests.support.frames import collect_column, records, read_table_rows

ACCESS_KEY = "AKIA" + "MADEUP0123456789"

TEXTS_WITH_SECRETS = [
    "🚢 é PassWord' = 'made-up-for-a-test' api_key:short APIKEY : 0123456789abcdef0123",
    "token=token=short, secret:token: made-up-for-a-test",
    "to\u212aen=made-up-for-a-test \u017fecret=made-up-for-a-test token\t=made-up-for-a-test",
    f"{ACCESS_KEY} {ACCESS_KEY[:17]} secret={ACCESS_KEY} 0123456789abcde 0123456789abcdef",
    generate_text(0, 100_000) + f" {ACCESS_KEY}",
]


def find_known_secret_spans(text: str | None) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 16
    ]
    return [
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    ]


def random_key(seed: int, alphabet: str = string.ascii_letters + string.digits) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=24 + seed % 20))


def test_query_detects_known_patterns_and_ignores_prose(spark, sample_dir, tmp_path):
    texts = (
        [row["text"] for row in read_table_rows(sample_dir, "documents")]
        + corpus.EDGE_CASE_TEXTS
        + TEXTS_WITH_SECRETS
    )
    actual = records(
        queries.secret_spans(
            spark, corpus.write_documents(spark, tmp_path, make_document_rows(texts))
        )
    )
    assert len(actual) == len(texts)
    for row in actual:
        expected = ",".join(find_known_secret_spans(texts[row["doc_id"]]))
        assert (row["spans"], row["base_sha256"]) == (
            expected,
            hashlib.sha256(expected.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == expected.count(kind)
            for kind in ("assign", "access", "hex")
        )


def test_query_reports_full_assignment_span_and_applies_min_length_to_value(
    spark, tmp_path
):
    texts = ['é token = "0123456789abcdef"', "password=eleven.char"]
    result_df = queries.secret_spans(
        spark, corpus.write_documents(spark, tmp_path, make_document_rows(texts))
    )
    expected = ["assign:2:27,hex:11:27", ""]
    assert collect_column(result_df, "spans", "doc_id") == expected
    assert collect_column(result_df, "base_sha256", "doc_id") == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected
    ]


def test_detects_random_strings_without_known_pattern(spark, rank_vocabulary):
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + string.digits,
        string.ascii_letters,
    ]
    keys = [random_key(seed, alphabet) for alphabet in alphabets for seed in range(100)]
    keys += ["demo_" + random_key(seed) for seed in range(100)]
    docs = documents(spark, make_document_rows([f"é {key}, no less" for key in keys]))
    detected_spans = collect_column(
        find_secrets(docs, rank_vocabulary), "secrets", "doc_id"
    )
    is_detected = [
        spans == [{"kind": "random", "start": 2, "end": 2 + len(key)}]
        for spans, key in zip(detected_spans, keys)
    ]
    assert sum(is_detected) > 0.95 * len(keys)


@pytest.mark.parametrize(
    "key_of",
    [
        lambda seed: random_key(seed, string.ascii_lowercase),
        lambda seed: random_key(seed, string.ascii_lowercase).capitalize(),
        lambda seed: random_key(seed, string.ascii_uppercase) + "42",
        lambda seed: ("7" + random_key(seed))[: 12 + seed % 8],
    ],
    ids=["lower", "capitalized", "upper_and_digits", "short"],
)
def test_redacts_single_case_and_short_keys(spark, rank_vocabulary, key_of):
    # The keys are fake test data.
    docs = documents(
        spark, make_document_rows([f"é {key_of(seed)}, no less" for seed in range(200)])
    )
    assert (
        collect_column(redact_secrets(docs, rank_vocabulary), "text", "doc_id").count(
            "é [REDACTED], no less"
        )
        > 180
    )


def test_does_not_redact_long_words_or_numbers(spark, rank_vocabulary):
    text = "Donaudampfschifffahrtsgesellschaft INTERNATIONALIZATION najprawdopodobniej 3rd-generation 123456789012345"
    assert (
        redact_secrets(documents(spark, make_document_rows([text])), rank_vocabulary)
        .first()
        .text
        == text
    )


def test_digests_and_identifiers_are_not_flagged_as_random(spark, rank_vocabulary):
    non_secrets = [
        *(
            hashlib.new(name, b"x").hexdigest().upper()
            for name in ("md5", "sha1", "sha256", "sha512")
        ),
        str(uuid.uuid5(uuid.NAMESPACE_DNS, "x")),
        f"/srv/jobs/{uuid.uuid5(uuid.NAMESPACE_DNS, 'y')}/log",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "sha384-" + random_key(1),
        "getXMLHttpRequestUtf8BodyAsJSON",
        "x86_64-pc-gnu/lib/qt5_gl_fx",
        "MAX_TX_RX_BUF_SZ_V2_X",
        "2024-03-01_12-30-59_v2",
        "a" * 100_000 + "1a",
    ]
    detected_spans = collect_column(
        find_secrets(
            documents(spark, make_document_rows(non_secrets)), rank_vocabulary
        ),
        "secrets",
        "doc_id",
    )
    assert [
        text
        for text, spans in zip(non_secrets, detected_spans)
        if any(span["kind"] == "random" for span in spans)
    ] == []


def test_redacts_overlapping_matches_once(spark, rank_vocabulary):
    texts = [
        None,
        "",
        "nothing here",
        f"é token=x0123456789abcdef0y and {random_key(3)}.",
    ]
    redacted_df = redact_secrets(
        documents(spark, make_document_rows(texts)), rank_vocabulary
    )
    assert collect_column(redacted_df, "text", "doc_id") == [
        *texts[:3],
        "é token=[REDACTED] and [REDACTED].",
    ]
    assert (
        collect_column(find_secrets(redacted_df, rank_vocabulary), "secrets", "doc_id")
        == [[]] * 4
    )


def test_handles_edge_case_rows_column_name_collisions_and_empty_table(
    spark, rank_vocabulary
):
    docs = corpus.with_clashing_columns(
        documents(spark, corpus.make_edge_case_rows()), "secrets"
    )
    assert [
        row["secrets"]
        for row in corpus.collect_and_check_passthrough(
            find_secrets(docs, rank_vocabulary)
        )
    ] == [[]] * docs.count()
    assert find_secrets(documents(spark, []), rank_vocabulary).count() == 0

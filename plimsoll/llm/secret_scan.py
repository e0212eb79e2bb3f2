"""Detect credentials in text, both by known patterns and as random-looking strings.

A vocabulary trained on real text encodes words and names in few tokens, but needs about one token
for every one or two characters of a random key. A long string with few characters per token is
therefore flagged, unless it looks like a digest or an identifier. No shuffle is required.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from plimsoll.llm.texts import make_batched_udf
from plimsoll.llm.vocabulary import Vocabulary

RANDOM_KIND = "random"

# Maps each kind to its regex and minimum secret length. The capture group holds the secret.
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}

# Random strings have the same minimum length as the shortest known pattern.
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{12,}={0,2}"
# Up to this length, rare words need as many tokens as random single-case strings.
_MAX_WORD_LENGTH = 19

# Allowlist of random-looking strings that are not secrets: whole-string formats, and names and paths of benign parts.
_INTEGRITY_DIGEST = r"sha(?:1|256|384|512)-.*"
_ULID = r"[0-7][0-9A-HJKMNP-TV-Z]{25}"
_UUID = r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
_HEX_DIGEST = r"(?i:(?:0x)?(?:(?:[0-9a-f]{32}){1,4}|[0-9a-f]{40})|[0-9a-f]{56})"
_WORD_OR_NUMBER = rf"(?:(?![A-Za-z0-9]{{{_MAX_WORD_LENGTH + 1}}})(?:[a-z]++|[A-Z]++|[A-Z][a-z]++))?[0-9]*+"
_LOWER_CASE = rf"[a-z]{{2,{_MAX_WORD_LENGTH - 1}}}+"
_CAMEL_CASE = (
    rf"(?:{_LOWER_CASE})?(?:[A-Z]{{1,5}}+{_LOWER_CASE}[0-9]{{0,3}}+)++[A-Z]{{0,5}}+"
)
_NAME_PART = (
    rf"(?>(?:{_UUID}|{_HEX_DIGEST}|{_WORD_OR_NUMBER}|{_CAMEL_CASE})(?:[/_+-]++|$))"
)
_ALLOWLIST_PATTERN = re.compile(rf"{_INTEGRITY_DIGEST}|{_ULID}|[/_+-]*+{_NAME_PART}++")

# Token merging is quadratic in the length of a run of letters, so long strings are encoded in chunks.
_CHUNK_CHARS = 512
_SPAN_LIST_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


def find_secrets(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_chars_per_token: float = 1.9,
    with_names: bool = False,
) -> DataFrame:
    """Add `secrets`: each finding's `kind`, `start` and exclusive `end`, as code point offsets into the full text.

    Findings are ordered by start, then by kind: `assign` (a value assigned to a password, token or key),
    `access` (a cloud access key id), `hex` and `random`. Findings of different kinds may overlap, but a
    random string contained in another finding is not reported again. Null or empty texts have no findings.
    Only `text` is read, so duplicate rows get the same result.

    Set `with_names` to make `assign` findings span the whole assignment, from the name to the end of the value.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = [[] for _ in texts]
        for row_index, _, spans in _scan(
            vocabulary, max_chars_per_token, texts, with_names
        ):
            findings[row_index] = spans
        return pa.array(findings, _SPAN_LIST_TYPE)

    secrets = make_batched_udf(
        scan_batch, "array<struct<kind: string, start: bigint, end: bigint>>"
    )("text")
    return docs.withColumn("secrets", secrets)


def redact_secrets(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_chars_per_token: float = 1.9,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Mask the secrets `find_secrets` detects in `text`. Overlapping findings share one mask, and nulls stay null."""
    redacted = make_batched_udf(
        partial(_redact, vocabulary, max_chars_per_token, mask), "string"
    )("text")
    return docs.withColumn("text", coalesce(redacted, "text"))


def _redact(
    vocabulary: Vocabulary, max_chars_per_token: float, mask: str, texts: pa.Array
) -> pa.Array:
    """Return the redacted texts, with null for texts without secrets to avoid sending them back to the JVM."""
    redacted = [None] * len(texts)
    for row_index, text, spans in _scan(vocabulary, max_chars_per_token, texts):
        segments, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        redacted[row_index] = mask.join([*segments, text[cursor:]])
    return pa.array(redacted, pa.string())


def _scan(
    vocabulary: Vocabulary,
    max_chars_per_token: float,
    texts: pa.Array,
    with_names: bool = False,
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and secret spans of each text that has findings."""
    # A single vectorized regex pass filters out most texts, so only the rest are scanned in Python.
    prefilter_pattern = "|".join(
        [
            _CANDIDATE_PATTERN,
            *(pattern for pattern, _ in KNOWN_SECRET_PATTERNS.values()),
        ]
    )
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter_pattern)
    ).to_pylist():
        text = texts[row_index].as_py()
        spans = [
            (kind, *match.span(0 if with_names else 1))
            for kind, (pattern, min_chars) in KNOWN_SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_chars
        ]
        is_covered = np.zeros(len(text), bool)
        for _, start, end in spans:
            is_covered[start:end] = True
        spans += [
            (RANDOM_KIND, *match.span())
            for match in re.finditer(_CANDIDATE_PATTERN, text)
            if not is_covered[match.start() : match.end()].all()
            and not _ALLOWLIST_PATTERN.fullmatch(match[0].rstrip("="))
            and _chars_per_token(vocabulary, match[0]) <= max_chars_per_token
        ]
        if spans:
            yield row_index, text, sorted(spans, key=lambda span: span[1])


def _chars_per_token(vocabulary: Vocabulary, candidate: str) -> float:
    chunks = [
        candidate[start : start + _CHUNK_CHARS]
        for start in range(0, len(candidate), _CHUNK_CHARS)
    ]
    return len(candidate) / len(vocabulary.encode(pa.array(chunks)).flatten())

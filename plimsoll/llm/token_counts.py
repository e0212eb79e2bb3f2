"""Count tokens and cache the counts so that each text is encoded only once per tokenizer."""

import hashlib
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from plimsoll.functions.columns import named
from plimsoll.llm.frames import restore_columns, stash_columns
from plimsoll.llm.texts import (
    as_bytes,
    fetch_compressed_texts,
    make_batched_udf,
    decompress_texts,
)
from plimsoll.llm.vocabulary import ENCODING_BATCH_BYTES, Vocabulary
from plimsoll.operators.joins import lookup_join, anti_join
from plimsoll.sources import files
from plimsoll.workspace import materialize_with_count

_CACHE_SCHEMA = "content_digest binary, n_tokens bigint, tokenizer_digest string"
_CACHE_KEY = ["content_digest", "tokenizer_digest"]

# The tokenizer normalisation steps that `_normalise_texts` supports.
_NFC_NORMALISER = {"type": "NFC"}
_LOWERCASE_NORMALISER = {"type": "Lowercase"}
_WHITESPACE_NORMALISER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, cache_dir: str) -> DataFrame:
    """Add `n_tokens`, the token count of the full text.

    `cache_dir` is a Parquet directory of counts keyed by the digests of the normalised content and
    the tokenizer version, and is created if missing. Each distinct uncached text is encoded once
    and its count appended. Failed runs and reruns are safe because entries are deduplicated on read.

    Null and empty texts have 0 tokens, and there is no length limit. Duplicate rows each get a count.
    Only the `text` column is read.
    """
    spark = docs.sparkSession
    version = lit(vocabulary.version)
    digest = make_batched_udf(partial(_compute_content_digests, vocabulary), "binary")(
        "text"
    )
    keyed = stash_columns(docs, content_digest=digest, tokenizer_digest=version)
    uncached = anti_join(
        keyed.select(*_CACHE_KEY).distinct(),
        read_cached_counts(spark, vocabulary, cache_dir),
        _CACHE_KEY,
    )
    misses, n_misses = materialize_with_count(
        uncached.selectExpr("content_digest AS key")
    )
    if n_misses:
        token_count = make_batched_udf(
            partial(_count, vocabulary), "bigint", ENCODING_BATCH_BYTES
        )("packed")
        cache_cols = named(
            content_digest=col("key"), n_tokens=token_count, tokenizer_digest=version
        )
        _write_cache(
            fetch_compressed_texts(docs, digest, misses).select(*cache_cols),
            cache_dir,
            "append",
        )
    counts = read_cached_counts(spark, vocabulary, cache_dir).dropDuplicates(_CACHE_KEY)
    return restore_columns(lookup_join(keyed, counts, _CACHE_KEY), docs, "n_tokens")


def read_cached_counts(
    spark: SparkSession, vocabulary: Vocabulary, cache_dir: str
) -> DataFrame:
    """Read the cached counts for this tokenizer, creating an empty cache if none exists."""
    _write_cache(spark.createDataFrame([], _CACHE_SCHEMA).limit(0), cache_dir, "ignore")
    entries = spark.read.schema(_CACHE_SCHEMA).parquet(files.escape_glob(cache_dir))
    return entries.filter(col("tokenizer_digest") == vocabulary.version)


def _write_cache(entries: DataFrame, cache_dir: str, mode: str) -> None:
    entries.write.parquet(
        files.qualify_path(cache_dir), mode, partitionBy="tokenizer_digest"
    )


def _compute_content_digests(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    return pa.array(
        hashlib.sha256(text).digest()[:16]
        for text in as_bytes(_normalise_texts(vocabulary, texts))
    )


def _normalise_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Normalise case and whitespace where doing so cannot change this tokenizer's output."""
    steps = vocabulary.normalizers
    special_tokens = vocabulary.special_strings
    if any(
        step not in (_NFC_NORMALISER, _LOWERCASE_NORMALISER, _WHITESPACE_NORMALISER)
        for step in steps
    ):
        return texts
    normalised = pc.ascii_lower(texts) if _LOWERCASE_NORMALISER in steps else texts
    if _WHITESPACE_NORMALISER in steps:
        normalised = pc.replace_substring_regex(
            normalised, r"[ \t-\r]{2,}|[\t-\r]", " "
        )
    # A combining mark may compose with only one case of a letter, and special tokens must match verbatim.
    keep_original = pc.match_substring_regex(texts, r"[\x{0300}-\x{036F}]")
    for token in special_tokens:
        for variant in (texts, normalised):
            keep_original = pc.or_(
                keep_original, pc.match_substring_regex(variant, rf"\Q{token}\E")
            )
    return pc.if_else(keep_original, texts, normalised)


def _count(vocabulary: Vocabulary, packed: pa.Array) -> pa.Array:
    return vocabulary.encode(decompress_texts(packed)).value_lengths().cast(pa.int64())

"""Executor-side text utilities: size-bounded batching, word indexing and compression for shuffles."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, first, lit

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_BYTES = 1 << 20


def iter_batch_bounds(
    values: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[int, int]]:
    """Split a string or binary array into consecutive index ranges of at most `batch_bytes` plus one value."""
    ends = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // batch_bytes, prepend=-1))
    return itertools.pairwise([*starts.tolist(), len(values)])


def make_batched_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to a string or binary column in batches of about `batch_bytes`.

    Multiple such UDFs in the same projection share one Python worker, and their input is transferred once.
    """

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(values[start:end])
                for start, end in iter_batch_bounds(values, batch_bytes)
            ]
        )

    return arrow_udf(apply, return_type)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty strings."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def struct_array(**fields) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def fetch_compressed_texts(
    docs: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return the compressed text (`packed`) of one matching document for each binary `key` in `keys_df`.

    Texts are compressed and deduplicated before the shuffle. If `keys_df` is small enough for
    Spark to broadcast, unmatched texts are not shuffled at all.
    """
    # With a nullable key, the join would add a null filter that evaluates the key a second time.
    key = coalesce(key, lit(b""))
    compressed = docs.select(
        key.alias("key"),
        make_batched_udf(_compress_texts, "binary")("text").alias("packed"),
    )
    return (
        compressed.groupBy("key")
        .agg(first("packed").alias("packed"))
        .join(keys_df, "key", "left_semi")
    )


def decompress_texts(compressed: pa.Array) -> pa.Array:
    """Decompress the texts returned by `fetch_compressed_texts`."""
    texts = map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist())
    return pa.array(texts, pa.large_binary()).view(pa.large_string())


def _compress_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, as_bytes(texts)), pa.binary()
    )


class WordIndex:
    """Word offsets for a batch of texts, concatenated in `data` with a newline before and after each text.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at byte `text_starts[t]` and contains
    words `bounds[t]` (inclusive) to `bounds[t + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        encoded = as_bytes(texts)
        # Pad the buffer so that any word can be read in 8-byte chunks.
        self.data = np.frombuffer(b"\n".join([b"", *encoded, b" " * 8]), np.uint8)
        is_space = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        n_bytes = self.ends - self.starts
        n_chunks = (n_bytes + 7) >> 3
        chunk_offsets = 8 * concat_ranges(n_chunks)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        excess_bits = 8 * np.maximum(
            0, 8 + chunk_offsets - np.repeat(n_bytes, n_chunks)
        )
        chunks = uint64_view[
            np.repeat(self.starts, n_chunks) + chunk_offsets
        ] << excess_bits.view(np.uint64)
        return hash_runs(
            chunks, np.cumsum(n_chunks) - n_chunks, n_chunks
        ) + n_bytes.view(np.uint64)


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each `n` in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def hash_runs(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of each non-empty run of unsigned `values`."""
    offsets = concat_ranges(lengths)
    salts = splitmix64(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64))
    terms = splitmix64(values[np.repeat(starts, lengths) + offsets] + salts[offsets])
    return np.add.reduceat(terms, np.cumsum(lengths) - lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)

"""Pack documents into fixed-length training sequences with little padding and no unnecessary splits.

`split_into_chunks` tokenizes the documents, `assign_chunks_to_sequences` maps each chunk to a sequence, and
`assemble_sequences` concatenates and pads them. Only the length histogram is collected to the driver.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from plimsoll.llm.frames import restore_columns, stash_columns
from plimsoll.llm.ordering import materialize_with_salted_keys, with_prefix_sum
from plimsoll.llm.packing_plan import PackingPattern, plan_sequences
from plimsoll.llm.texts import BATCH_BYTES, concat_ranges, iter_batch_bounds
from plimsoll.llm.vocabulary import ENCODING_BATCH_BYTES, Vocabulary

_TOKEN_ID_DTYPE = np.dtype("<u4")
_HALF_ID_DTYPE = np.dtype("<u2")
_SLOT_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in ("length", "first_rank", "repeats", "first_sequence", "offset")
    }
)


def split_into_chunks(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int,
    end_id: int,
    compress: bool = False,
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and split the token ids into full windows and a remainder.

    Each chunk has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and `ids`
    (little-endian uint32 values). A null or empty text yields only the end id. Every row is treated
    as a separate document, even if it is a duplicate or its id is null. Other columns are not read.

    With `compress`, chunks have `compressed_ids` instead of `ids`. This uses much less disk for
    intermediate data, and `assemble_sequences` produces the same sequences from either form.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    chunks = texts.mapInArrow(
        partial(_tokenize_and_chunk, vocabulary, window, end_id, compress), schema
    )
    return chunks.withColumnRenamed("ids", "compressed_ids") if compress else chunks


def assign_chunks_to_sequences(chunks: DataFrame, window: int) -> DataFrame:
    """Add `sequence_id`, consecutive from 0, and the chunk's `offset` in that sequence.

    Chunks of equal length are ranked pseudo-randomly to break ties, and the packing plan maps ranks
    to slots. Chunks must have `doc_id`, `start` and `length`; any other columns are passed through.
    """
    length = col("length")
    keyed_chunks = materialize_with_salted_keys(
        stash_columns(chunks, key=xxhash64("doc_id", "start", length), length=length)
    )
    histogram = dict(
        keyed_chunks.groupBy("length").count().orderBy("length").take(window + 1)
    )
    if not histogram.keys() <= set(range(1, window + 1)):
        raise ValueError(f"Every piece must have a length from 1 to {window}.")

    # The plan has at most a few patterns per length, so its size is bounded by the window.
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, window))
    )
    assigned_chunks = (
        with_prefix_sum(keyed_chunks, "length", lit(1), "rank")
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < first_rank + repeats")
        .withColumn("sequence_id", expr("first_sequence + rank - first_rank"))
    )
    return restore_columns(assigned_chunks, chunks, "sequence_id", "offset")


def assemble_sequences(
    assigned_chunks: DataFrame, window: int, pad_id: int, **array_cols: str
) -> DataFrame:
    """Return each `sequence_id` with its `ids`, padded to the window, and its chunk `lengths` for attention masks.

    `array_cols` adds more arrays like `lengths`, mapping each output name to the chunk column to collect.
    """
    array_cols = {"lengths": "length", **array_cols}
    ids_col = "ids" if "ids" in assigned_chunks.columns else "compressed_ids"
    chunks = sort_array(
        collect_list(struct(*dict.fromkeys(["offset", *array_cols.values(), ids_col])))
    )
    array_exprs = (chunks[column].alias(name) for name, column in array_cols.items())
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        chunks[ids_col].alias("ids"), *array_exprs
    )
    if ids_col != "ids":
        sequences = sequences.mapInArrow(
            partial(_decompress_chunks, window), sequences.schema
        )
    concatenated = aggregate("ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = call_function(
        "rpad",
        concatenated,
        lit(window * _TOKEN_ID_DTYPE.itemsize),
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.withColumn("ids", padded)


def _tokenize_and_chunk(
    vocabulary: Vocabulary,
    window: int,
    end_id: int,
    compress: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start_row, end_row in iter_batch_bounds(
            batch["text"], ENCODING_BATCH_BYTES
        ):
            encoded = vocabulary.encode(batch["text"][start_row:end_row])
            doc_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(doc_tokens - 1), end_id
            ).astype(_TOKEN_ID_DTYPE, copy=False)
            n_chunks = -(-doc_tokens // window)
            doc_indices = np.repeat(np.arange(len(encoded)), n_chunks)
            starts = window * concat_ranges(n_chunks)
            lengths = np.minimum(window, doc_tokens[doc_indices] - starts)
            chunks = np.split(ids, np.cumsum(lengths)[:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(start_row + doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": (
                        _compress_chunks(chunks)
                        if compress
                        else [chunk.tobytes() for chunk in chunks]
                    ),
                }
            )


def _compress_chunks(chunks: list[np.ndarray]) -> list[bytes]:
    """Compress each chunk with zstd, grouping the ids' mostly zero upper 16 bits so they compress to almost nothing."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(chunk.view(_HALF_ID_DTYPE).reshape(-1, 2).T.tobytes())
        for chunk in chunks
    ]


def _decompress_chunks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reverse `_compress_chunks` for the chunks in each sequence's `ids`, a few sequences at a time."""
    decompress = zstandard.ZstdDecompressor().decompress
    batch_size = max(1, BATCH_BYTES // (window * _TOKEN_ID_DTYPE.itemsize))

    def decompress_chunk(chunk: bytes) -> bytes:
        return (
            np.frombuffer(decompress(chunk), _HALF_ID_DTYPE).reshape(2, -1).T.tobytes()
        )

    for batch in batches:
        field_index = batch.schema.get_field_index("ids")
        field = batch.field("ids")
        for start_row in range(0, len(batch), batch_size):
            sub_batch = batch.slice(start_row, batch_size)
            ids = pa.array(
                [
                    list(map(decompress_chunk, chunks))
                    for chunks in sub_batch["ids"].to_pylist()
                ],
                field.type,
            )
            yield sub_batch.set_column(field_index, field, ids)


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per slot in each pattern, with the range of chunk ranks assigned to that slot."""
    slots = []
    assigned_counts = Counter()
    n_sequences = 0
    for lengths, repeats in patterns:
        offset = 0
        for length in lengths:
            slots.append(
                dict(
                    zip(
                        _SLOT_SCHEMA.names,
                        (length, assigned_counts[length], repeats, n_sequences, offset),
                    )
                )
            )
            assigned_counts[length] += repeats
            offset += length
        n_sequences += repeats
    return pa.Table.from_pylist(slots, _SLOT_SCHEMA)

"""Remove duplicate passages by hashing every span of a few sentences and every long sliding window of words.

Duplicates are detected from hashes and offsets in a single shuffle of the spans. Each chunk of
texts is deduplicated locally before the shuffle, so a passage found in a third of all documents
sends its task only one row per chunk, even though a chunk has thousands of rows.

There is one window per word, so most are first deduplicated in blocks. A window's anchor is the
minimum hash of its half-length n-grams, and a block is a group of adjacent windows that share an
anchor. A block with the same words as an earlier one is a duplicate in full. Equal windows always
have equal anchors, so individual windows are compared only where distinct blocks share an anchor.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    rank,
    sort_array,
    struct,
    when,
    xxhash64,
)

from plimsoll.llm.frames import restore_columns, stash_columns
from plimsoll.llm.texts import WordIndex, hash_runs, splitmix64, iter_batch_bounds
from plimsoll.operators.joins import lookup_join
from plimsoll.workspace import materialize, materialize_result

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SPAN_SCHEMA = "doc_id bigint, text_hash bigint, span bigint, anchor bigint, start int, n_bytes int"
_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")

# Starts and ends are sorted independently, so merged ranges are delimited by the gaps between adjacent spans.
_MERGE_SPANS_SQL = """
    zip_with(
        filter(spans, (span, at) -> at = 0 OR span.start > spans[at - 1].end),
        filter(spans, (span, at) -> at = size(spans) - 1 OR span.end < spans[at + 1].start),
        (opening, closing) -> named_struct('start', opening.start, 'end', closing.end))
"""

# The outer transform converts the text to bytes once instead of once per range.
_REMOVE_SPANS_SQL = """
    IF(size(removed) = 0, text, transform(array(binary(text)), bytes -> concat_ws('',
        string(substring(bytes, 1, removed[0].start)),
        transform(removed, (span, at) -> string(substring(
            bytes, span.end + 1, coalesce(get(removed, at + 1).start, length(bytes)) - span.end)))))[0])
"""
_EXTRACT_SPANS_SQL = """
    inline(transform(array(binary(text)), bytes -> transform(stretches, span -> named_struct(
        'origin', span.start, 'text', string(substring(bytes, span.start + 1, span.end - span.start)))))[0])
"""


class WordSpans(NamedTuple):
    """Parallel arrays of each span's hash, first word index, exclusive end index and optional anchor."""

    hashes: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray | None = None


@dataclass(frozen=True)
class SpanShape:
    """Length settings for the spans that extend forwards and backwards from each sentence.

    A span covers `n_sentences`, or more if needed to reach `min_words`, since a few very short
    sentences can recur by chance. It ends early once it has `enough_words`, so duplicate passages of
    one or two long sentences are also detected. A sentence ends at a line break or at a word ending
    in one of `.!?`, optionally followed by a quote or bracket. A sentence of more than
    `longest_sentence` words is treated as unpunctuated text, such as a transcript, and each of its
    words counts as a sentence.

    Because spans extend in both directions, they fully cover any sequence of sentences long enough
    to hold one. Any `window_words` consecutive words also form a span, regardless of sentence and
    line boundaries, so a duplicate passage of at least that length is covered in full.
    """

    n_sentences: int = 3
    min_words: int = 20
    enough_words: int = 25
    longest_sentence: int = 50
    window_words: int = 51

    def sentence_runs(self, words: WordIndex) -> WordSpans:
        """Return the spans aligned to sentence boundaries."""
        bounds = _find_sentence_bounds(words, self.longest_sentence)
        sentence_hashes = hash_runs(words.hashes(), bounds[:-1], np.diff(bounds))
        starts, ends = self._runs(bounds)
        starts = starts[ends < len(bounds)]
        ends = ends[ends < len(bounds)]
        return WordSpans(
            hash_runs(sentence_hashes, starts, ends - starts),
            bounds[starts],
            bounds[ends],
        )

    def windows(self, words: WordIndex) -> WordSpans:
        """Return the sliding window starting at each word."""
        hashes = _sliding_hashes(words.hashes(), self.window_words)
        starts = np.arange(len(hashes))
        return WordSpans(hashes, starts, starts + self.window_words)

    def anchors(self, words: WordIndex) -> WordSpans:
        """Return one block per anchor occurrence, covering all the windows that share it."""
        anchor_words = (self.window_words + 1) // 2
        hashes = _sliding_hashes(words.hashes(), anchor_words)
        anchor_positions = _sliding_argmin(hashes, self.window_words - anchor_words + 1)
        text_ends = np.repeat(words.bounds[1:], np.diff(words.bounds))[
            : len(anchor_positions)
        ]
        starts = np.flatnonzero(
            np.arange(len(anchor_positions)) + self.window_words <= text_ends
        )
        anchor_positions = anchor_positions[starts]
        first_windows = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        last_windows = np.flatnonzero(np.diff(anchor_positions, append=-1))
        window_hashes = (
            splitmix64(hashes[starts])
            + hashes[starts + self.window_words - anchor_words]
        )
        block_hashes = hash_runs(
            window_hashes, first_windows, last_windows + 1 - first_windows
        )
        return WordSpans(
            block_hashes,
            starts[first_windows],
            starts[last_windows] + self.window_words,
            hashes[anchor_positions[first_windows]],
        )

    def _runs(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end sentence index of every span, ignoring document boundaries."""
        n_sentences = len(bounds) - 1
        starts = np.arange(n_sentences)
        ends = self._reach(bounds)
        backward_starts = n_sentences - self._reach(-bounds[::-1])[::-1]
        backward_ends = starts + 1
        is_distinct = (backward_starts >= 0) & (
            ends.take(backward_starts, mode="clip") != backward_ends
        )
        # No span is strictly nested in another, so starts and ends can be sorted independently.
        return np.sort(np.append(starts, backward_starts[is_distinct])), np.sort(
            np.append(ends, backward_ends[is_distinct])
        )

    def _reach(self, bounds: np.ndarray) -> np.ndarray:
        """Return the end of the span starting at each sentence, out of bounds if too few sentences follow."""
        default_ends = np.arange(len(bounds) - 1) + self.n_sentences
        ends = np.maximum(
            default_ends, np.searchsorted(bounds, bounds[:-1] + self.min_words)
        )
        return np.minimum(
            ends, np.searchsorted(bounds, bounds[:-1] + self.enough_words)
        )


def remove_repeated_spans(docs: DataFrame, shape: SpanShape = SpanShape()) -> DataFrame:
    """Remove from `text` every word covered by a duplicate of an earlier span.

    Also add `removed`, the `start` and `end` of each removed range as UTF-8 byte offsets into the
    original text, and `n_removed_bytes`, their total length. Spans are equal if they have the same
    words, compared by 64-bit hash. They are ordered by `doc_id` (nulls last), then by position in the text.

    Null texts and texts too short for a span are unchanged. A copy of an earlier document has all
    its words removed. Rows with the same id and text count as one document and get the same result;
    other rows that share an id are ordered by text hash.
    """
    text_hash = xxhash64("text")
    texts = docs.select(
        col("doc_id").cast("bigint"),
        text_hash.alias("text_hash"),
        lit(0).alias("origin"),
        "text",
    )
    blocks = materialize_result(
        docs.sparkSession, lambda: _find_duplicate_blocks(texts, shape)
    )
    duplicate_blocks, candidate_blocks = (
        blocks.where(condition).drop("is_repeat")
        for condition in ("is_repeat", "NOT is_repeat")
    )
    duplicate_windows = materialize_result(
        docs.sparkSession,
        lambda: _find_duplicate_ranges(
            _spans(_extract_anchor_regions(texts, candidate_blocks), shape.windows)
        ),
    )
    duplicate_sentences = materialize_result(
        docs.sparkSession,
        lambda: _find_duplicate_ranges(_spans(texts, shape.sentence_runs)),
    )
    duplicate_ranges = (
        duplicate_blocks.union(duplicate_windows)
        .union(duplicate_sentences)
        .select(*_DOCUMENT_KEY, inline("stretches"))
    )
    merged_ranges = materialize(
        _merge_overlapping_spans(duplicate_ranges).withColumnRenamed(
            "stretches", "removed"
        )
    )

    cleaned = (
        lookup_join(
            stash_columns(docs, doc_id=col("doc_id"), text_hash=text_hash),
            merged_ranges,
            _DOCUMENT_KEY,
        )
        .withColumn("removed", coalesce("removed", array()))
        .withColumn(
            "n_removed_bytes",
            expr(
                "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
            ),
        )
    )
    return restore_columns(cleaned, docs, "removed", "n_removed_bytes").withColumn(
        "text", expr(_REMOVE_SPANS_SQL)
    )


def _spans(texts: DataFrame, runs_of: Callable[[WordIndex], WordSpans]) -> DataFrame:
    """Return each span's document key, hash and byte range, including trailing whitespace.

    A text may be a fragment of its document, starting at byte offset `origin`. `span` is null for
    duplicates of earlier spans in the same chunk. `anchor` is null for those too, and also when two
    earlier blocks in the chunk have the same anchor, since two are enough to mark it as shared.
    """
    return texts.mapInArrow(partial(_extract_spans, runs_of), _SPAN_SCHEMA)


def _extract_spans(
    runs_of: Callable[[WordIndex], WordSpans], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in iter_batch_bounds(batch["text"]):
            chunk = _sort_and_deduplicate(batch[start:end])
            words = WordIndex(chunk["text"])
            hash_columns, starts, ends = _merge_local_duplicates(
                _drop_cross_document_spans(runs_of(words), words)
            )
            row_indices = np.searchsorted(words.bounds, starts, side="right") - 1
            start_offsets = words.starts[starts]
            end_offsets = np.append(words.starts, len(words.data))[ends]
            origins = chunk["origin"].to_numpy()[row_indices]
            range_columns = {
                "start": (
                    origins + start_offsets - words.text_starts[row_indices]
                ).astype(np.int32),
                "n_bytes": (
                    np.minimum(end_offsets, words.text_starts[row_indices + 1] - 1)
                    - start_offsets
                ).astype(np.int32),
            }
            yield pa.record_batch(
                {name: chunk[name].take(row_indices) for name in _DOCUMENT_KEY}
                | hash_columns
                | range_columns
            )


def _sort_and_deduplicate(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate and sort rows by document key and `origin`, with null ids last."""
    keys = zip(*(chunk[name].to_pylist() for name in (*_DOCUMENT_KEY, "origin")))
    index_by_key = {(key[0] is None, key): index for index, key in enumerate(keys)}
    return chunk.take([index_by_key[key] for key in sorted(index_by_key)])


def _drop_cross_document_spans(spans: WordSpans, words: WordIndex) -> WordSpans:
    """Keep only the spans that start and end in the same text."""
    is_within_text = (
        spans.ends
        <= words.bounds[np.searchsorted(words.bounds, spans.firsts, side="right")]
    )
    return WordSpans(
        *(values[is_within_text] for values in spans if values is not None)
    )


def _merge_local_duplicates(
    spans: WordSpans,
) -> tuple[dict[str, pa.Array], np.ndarray, np.ndarray]:
    """Merge overlapping duplicates in a chunk and return the `span` and `anchor` columns, starts and ends."""
    is_repeat = pd.Index(spans.hashes).duplicated()
    is_group_start = ~(
        is_repeat & np.roll(is_repeat, 1) & (spans.firsts < np.roll(spans.ends, 1))
    )
    span_hashes = pa.array(spans.hashes.view(np.int64), mask=is_repeat)
    anchors = pa.nulls(len(is_group_start), pa.int64())
    if spans.anchors is not None:
        n_blocks = (
            pd.Series(~is_repeat).groupby(spans.anchors, sort=False).cumsum().to_numpy()
        )
        anchors = pa.array(
            spans.anchors.view(np.int64), mask=is_repeat | (n_blocks > 2)
        )
    hash_columns = {
        "span": span_hashes.filter(is_group_start),
        "anchor": anchors.filter(is_group_start),
    }
    return (
        hash_columns,
        spans.firsts[is_group_start],
        spans.ends[np.roll(is_group_start, -1)],
    )


def _find_duplicate_blocks(texts: DataFrame, shape: SpanShape) -> DataFrame:
    """Return each document's ranges (`stretches`) of duplicate and candidate blocks, distinguished by `is_repeat`.

    A candidate block is not itself a duplicate but shares its anchor with a different block.
    Candidates contain all remaining duplicate windows, along with their first occurrences.
    """
    blocks = _find_recurring_spans(_spans(texts, shape.anchors), "anchor")
    n_distinct = count_if(~col("is_repeat")).over(Window.partitionBy("anchor", "salt"))
    blocks = blocks.withColumn("shares_anchor", isnull("anchor") | (n_distinct > 1))
    return _merge_overlapping_spans(
        blocks.where("is_repeat OR shares_anchor"), "is_repeat"
    )


def _extract_anchor_regions(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Extract the text fragments covered by the `ranges` around shared anchors."""
    return lookup_join(texts, ranges, _DOCUMENT_KEY, "inner").select(
        *_DOCUMENT_KEY, expr(_EXTRACT_SPANS_SQL)
    )


def _find_duplicate_ranges(spans: DataFrame) -> DataFrame:
    """Return each document's ranges (`stretches`) covered by duplicates of earlier spans."""
    return _merge_overlapping_spans(
        _find_recurring_spans(spans, "span").where("is_repeat")
    )


def _merge_overlapping_spans(spans: DataFrame, *group_columns: str) -> DataFrame:
    """Merge overlapping and nested spans into `stretches`, grouped by document and `group_columns`."""
    keys = [*_DOCUMENT_KEY, *group_columns]
    ranges = collect_set(struct("start", "end"))
    grouped = spans.groupBy(*keys).agg(
        *(sort_array(ranges[field]).alias(field) for field in ("start", "end"))
    )
    grouped = grouped.withColumn("spans", arrays_zip("start", "end"))
    return grouped.select(*keys, expr(_MERGE_SPANS_SQL).alias("stretches"))


def _find_recurring_spans(spans: DataFrame, key: str) -> DataFrame:
    """Return the spans whose `key` occurs more than once, flagging duplicates of earlier spans with `is_repeat`.

    Null keys are already known to recur, and are salted to spread them across tasks. Both window
    specs use the same ordering, so they share one shuffle and one sort.
    """
    sort_columns = asc_nulls_last("doc_id"), "text_hash", "start"
    key_window = Window.partitionBy(key, "salt").orderBy("span", *sort_columns)
    span_window = Window.partitionBy(key, "salt", "span").orderBy(*sort_columns)
    n_rows = count("*").over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        spans.withColumn("salt", when(isnull(key), F.hash(*_DOCUMENT_KEY)))
        .withColumn("recurs", isnull(key) | (n_rows > 1))
        .where("recurs")
        .withColumn("is_repeat", isnull("span") | (rank().over(span_window) > 1))
        .withColumn("end", col("start") + col("n_bytes"))
    )


def _doubling_steps(width: int) -> Iterator[int]:
    """Return the increments that grow a window from 1 to `width`, at most doubling it each step."""
    return (
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    )


def _sliding_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of `width` values."""
    for step in _doubling_steps(width):
        values = splitmix64(splitmix64(values[:-step]) + values[step:])
    return values


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` values. Ties go to the first."""
    indices = np.arange(len(values))
    for step in _doubling_steps(width):
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
    return indices


def _find_sentence_bounds(words: WordIndex, max_sentence_words: int) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = words.data[words.ends - 1]
    previous_byte = words.data[words.ends - 2]
    is_boundary = np.append(
        True,
        np.isin(last_byte, _SENTENCE_TERMINATORS)
        | (
            np.isin(last_byte, _CLOSING_PUNCTUATION)
            & np.isin(previous_byte, _SENTENCE_TERMINATORS)
        ),
    )
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    lengths = np.diff(np.flatnonzero(is_boundary))
    is_boundary[:-1] |= np.repeat(lengths > max_sentence_words, lengths)
    return np.flatnonzero(is_boundary)

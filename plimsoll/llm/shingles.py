"""Executor-side near-duplicate detection: shingle and sketch texts, and link near duplicates within each tile."""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from plimsoll.llm import hyperminhash
from plimsoll.llm.texts import (
    WordIndex,
    hash_runs,
    concat_ranges,
    struct_array,
    decompress_texts,
)

SKETCH_SCHEMA = "n_shingles bigint, set_digest binary, registers binary"
PROFILE_SCHEMA = "registers binary, shingles array<bigint>"

# A pair is verified unless its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH banding settings for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of `shingle_words` words, with ASCII letters
    lowercased. A text with fewer words has one shingle. Two texts are near duplicates if the Jaccard
    similarity of their sets is at least `percent` / 100. Shingles are compared by their 64-bit hashes.

    Two sets of similarity s share no band with probability (1 - s ** band_size) ** (256 // band_size):
    about two in a billion at the default threshold. A lower threshold needs a smaller `band_size`.
    """

    shingle_words: int = 5
    percent: int = 80
    band_size: int = 5

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        words = WordIndex(pc.ascii_lower(texts))
        n_words = np.diff(words.bounds)
        widths = np.minimum(n_words, self.shingle_words)
        counts = np.where(n_words > 0, n_words - widths + 1, 0)
        starts = np.repeat(words.bounds[:-1], counts) + concat_ranges(counts)
        hashes = hash_runs(words.hashes(), starts, np.repeat(widths, counts))
        sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
        return [
            np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]])
            for row in sorted_hashes
        ]

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Compute a `SKETCH_SCHEMA` struct for each text."""
        shingle_sets = self.sets(texts)
        return struct_array(
            n_shingles=[len(shingles) for shingles in shingle_sets],
            set_digest=[xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            registers=[
                row.tobytes() for row in hyperminhash.compute_sketches(shingle_sets)
            ],
        )

    def bands(self, registers: pa.Array) -> pa.Array:
        """Compute the LSH band keys of each serialized sketch."""
        keys = hyperminhash.compute_band_keys(
            hyperminhash.from_bytes(registers.to_pylist()), self.band_size
        )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    def profiles(self, compressed_texts: pa.Array) -> pa.Array:
        """Compute a `PROFILE_SCHEMA` struct for each compressed text."""
        shingle_sets = self.sets(decompress_texts(compressed_texts))
        return struct_array(
            registers=[
                row.tobytes() for row in hyperminhash.compute_sketches(shingle_sets)
            ],
            shingles=pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, shingle_sets)]),
                np.concatenate(shingle_sets).view(np.int64),
            ),
        )

    def link_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges (`a`, `b`) between the components in each tile. The rows must be sorted by tile."""
        edges = itertools.chain.from_iterable(
            self._spanning_links(*zip(*(member[1:] for member in tile)))
            for _, tile in itertools.groupby(_iter_members(batches), itemgetter(0))
        )
        for edge_batch in itertools.batched(edges, 10_000):
            yield pa.record_batch(
                [pa.array(endpoints, pa.int64()) for endpoints in zip(*edge_batch)],
                ["a", "b"],
            )

    def _spanning_links(
        self,
        components: Sequence[int],
        sketches: Sequence[bytes],
        shingle_sets: Sequence[np.ndarray],
    ) -> Iterator[tuple[int, int]]:
        """Yield verified edges that form a spanning forest, skipping pairs already in the same component."""
        labels = np.array(components)
        registers = hyperminhash.from_bytes(sketches)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        for current in range(1, len(shingle_sets)):
            candidates = np.flatnonzero(labels[:current] != labels[current])
            if not len(candidates):
                continue
            estimates = hyperminhash.estimate_jaccard(
                registers[current],
                sizes[current],
                registers[candidates],
                sizes[candidates],
            )
            pending = candidates[self._plausible(*estimates)]
            batch_size = 1
            # The best candidate usually connects a text to all the others, so start with a small batch.
            while len(pending):
                batch, pending = pending[:batch_size], pending[batch_size:]
                for other in batch[
                    self._verify(
                        shingle_sets[current], [shingle_sets[other] for other in batch]
                    )
                ]:
                    if labels[other] != labels[current]:
                        yield labels[current], labels[other]
                        labels[labels == labels[current]] = labels[other]
                pending = pending[labels[pending] != labels[current]]
                batch_size = 16 * batch_size

    def _plausible(self, estimates: np.ndarray, n_buckets: np.ndarray) -> np.ndarray:
        """Return the indices of the estimates that meet the threshold within the error margin, highest first."""
        threshold = self.percent / 100
        error_margin = (
            _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / n_buckets)
            + 1 / n_buckets
        )
        candidates = np.flatnonzero(estimates + error_margin >= threshold)
        return candidates[np.argsort(-estimates[candidates])]

    def _verify(
        self, query_set: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        """Check whether each candidate's exact Jaccard similarity to `query_set` meets the threshold."""
        candidate_shingles = np.concatenate(candidate_sets)
        sizes = np.array([len(shingles) for shingles in candidate_sets])
        is_shared = (
            query_set.take(np.searchsorted(query_set, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        n_shared = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return 100 * n_shared >= self.percent * (len(query_set) + sizes - n_shared)


def _iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row's tile, component, registers and shingle set."""
    for batch in batches:
        sizes = batch["shingles"].value_lengths().to_numpy()
        shingle_sets = np.split(
            batch["shingles"].flatten().to_numpy().view(np.uint64),
            np.cumsum(sizes)[:-1],
        )
        yield from zip(
            *(batch[name].to_pylist() for name in ("tile", "component", "registers")),
            shingle_sets,
        )

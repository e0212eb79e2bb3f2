"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The first 8 bits of a hash select one of 256 buckets. Each bucket's minimum hash is compressed into a
16-bit register, which encodes the number of leading zeros after the bucket bits and the 10 bits after
the first set bit. A register value of zero marks an empty bucket.
"""

from collections.abc import Sequence

import numpy as np

from plimsoll.llm.texts import hash_runs, splitmix64

BUCKET_BITS = 8
MANTISSA_BITS = 10
N_BUCKETS = 1 << BUCKET_BITS

# Use only as many of the remaining hash bits as a double can represent exactly.
_VALUE_BITS = 53


def compute_sketches(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one sketch (a row of registers) for each set of hashes."""
    hashes = np.concatenate(hash_sets)
    set_indices = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    flat_indices = set_indices * N_BUCKETS + (hashes >> (64 - BUCKET_BITS)).view(
        np.int64
    )
    min_hashes = np.full(len(hash_sets) * N_BUCKETS, 1 << _VALUE_BITS)
    np.minimum.at(
        min_hashes,
        flat_indices,
        ((hashes << BUCKET_BITS) >> (64 - _VALUE_BITS)).view(np.int64),
    )
    # The initial value is one bit longer than any hash value, so empty buckets encode to 0.
    fractions, bit_lengths = np.frexp(np.maximum(min_hashes, 1))
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = ((_VALUE_BITS + 1 - bit_lengths) << MANTISSA_BITS) | mantissas
    return registers.astype("<u2").reshape(-1, N_BUCKETS)


def from_bytes(sketches: Sequence[bytes]) -> np.ndarray:
    """Deserialize sketches into rows of registers."""
    return np.frombuffer(b"".join(sketches), "<u2").reshape(-1, N_BUCKETS)


def compute_band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of `band_size` registers in each sketch. The sketched sets must be non-empty."""
    n_bands = N_BUCKETS // band_size
    starts = (
        np.arange(len(registers))[:, None] * N_BUCKETS + np.arange(n_bands) * band_size
    ).ravel()
    keys = hash_runs(
        _densify(registers).ravel(), starts, np.full(len(starts), band_size)
    )
    return keys.view(np.int64).reshape(-1, n_bands) ^ np.arange(n_bands)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between one non-empty set and each of the others.

    Returns the estimates and the number of buckets each is based on.
    """
    is_filled = sketch != 0
    n_equal = np.count_nonzero((other_sketches == sketch) & is_filled, axis=1)
    n_used = np.count_nonzero((other_sketches != 0) | is_filled, axis=1)
    return (n_equal - expected_collisions(size, other_sizes)) / n_used, n_used


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. Values with the same number of
    leading zeros fall into equal-width bins, and two values in the same bin collide.
    """
    unique_sizes, inverse_indices = np.unique(other_sizes, return_inverse=True)
    rate = size / N_BUCKETS
    rates = unique_sizes[:, None] / N_BUCKETS
    lower_bounds = 0.5 ** np.arange(1, _VALUE_BITS + 1)
    tail_probs = np.exp(-(rate + rates) * lower_bounds)
    collision_probs = (
        lower_bounds
        / (1 << MANTISSA_BITS)
        * rate
        * rates
        / (rate + rates)
        * (tail_probs - tail_probs**2)
    )
    return N_BUCKETS * collision_probs.sum(axis=1)[inverse_indices]


def _densify(registers: np.ndarray) -> np.ndarray:
    """Tag each register with its bucket index and fill empty buckets from non-empty ones.

    Without this, all short texts would match on their empty bands. Each bucket probes the others in
    its own fixed random order (Shrivastava, "Optimal Densification for Fast and Accurate Minwise
    Hashing", 2017), so a copied register has the same match probability as any other.
    """
    tagged = registers | (np.arange(N_BUCKETS, dtype=np.uint64) << 16)
    rows, buckets = np.nonzero(registers == 0)
    for probe_targets in (
        splitmix64(np.arange(N_BUCKETS**2, dtype=np.uint64))
        .reshape(N_BUCKETS, -1)
        .argsort(axis=0)
    ):
        candidates = probe_targets[buckets]
        found = registers[rows, candidates] != 0
        tagged[rows[found], buckets[found]] = tagged[rows[found], candidates[found]]
        rows, buckets = rows[~found], buckets[~found]
    return tagged

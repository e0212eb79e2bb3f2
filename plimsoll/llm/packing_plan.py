"""Plan which chunk lengths are packed into a sequence together, and how often, using only a length histogram.

Implements non-negative least-squares histogram packing (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). The problem size depends on the window, not on the corpus.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The solver rounds lengths up into at most this many size classes, which gives about 5,600 combinations.
_MAX_CLASSES = 256


class PackingPattern(NamedTuple):
    """The ordered chunk lengths of a sequence, and the number of sequences with that layout."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(histogram: Mapping[int, int], window: int) -> list[PackingPattern]:
    """Return patterns that fit the window and use each length exactly as often as it occurs."""
    remaining = Counter(histogram)
    return [*pack_with_nnls(remaining, window), *pack_greedily(remaining, window)]


def pack_with_nnls(remaining: Counter, window: int) -> Iterator[PackingPattern]:
    """Fit window-filling combinations of up to three lengths to `remaining`, subtracting the packed chunks in place."""
    class_width = -(-window // _MAX_CLASSES)
    n_classes = window // class_width
    lengths_by_class = [[] for _ in range(n_classes + 1)]
    for length in sorted(remaining):
        lengths_by_class[min(-(-length // class_width), n_classes)].append(length)
    combinations = _enumerate_triples(n_classes)
    solution = non_negative_least_squares(
        combinations,
        np.array(
            [
                sum(map(remaining.get, class_lengths))
                for class_lengths in lengths_by_class
            ],
            float,
        ),
    )

    for index in np.argsort(-solution, kind="stable")[: np.count_nonzero(solution)]:
        classes, repeats_needed = combinations[index][combinations[index] > 0], round(
            solution[index]
        )
        while repeats_needed and (
            lengths := _pick_available_lengths(
                [lengths_by_class[class_id] for class_id in classes], remaining
            )
        ):
            yield (pattern := _allocate_pattern(lengths, remaining, repeats_needed))
            repeats_needed -= pattern.repeats


def pack_greedily(remaining: Counter, window: int) -> Iterator[PackingPattern]:
    """Pack all of `remaining`, filling each sequence with the longest chunks that still fit."""
    while available_lengths := sorted(+remaining, reverse=True):
        lengths, capacity = [], window
        for length in available_lengths:
            if length <= capacity:
                n_chunks = min(capacity // length, remaining[length])
                lengths += [length] * n_chunks
                capacity -= length * n_chunks
        yield _allocate_pattern(lengths, remaining, remaining[lengths[0]])


def non_negative_least_squares(
    combinations: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Solve for how often to use each combination of classes so that the class totals best match `counts`.

    Class 0 represents an empty slot. The Lawson-Hanson active-set method uses no more
    combinations than there are classes, so rounding the result introduces little error.
    """
    unit_vectors = np.diag((np.arange(len(counts)) > 0).astype(float))
    active, weights, residual = np.array([], int), np.array([]), unit_vectors @ counts
    for _ in range(8 * len(counts)):
        gains = residual[combinations].sum(axis=1)
        if gains.max() <= 1e-7 * max(counts.max(), 1):
            break
        active, weights = np.append(active, gains.argmax()), np.append(weights, 0.0)
        while True:
            columns = unit_vectors[combinations[active]].sum(axis=1)
            optimum = np.linalg.solve(columns @ columns.T, columns @ counts)
            if (optimum >= 0).all():
                break
            # Step towards the unconstrained optimum until a weight reaches zero, then drop it from the active set.
            negative = np.flatnonzero(optimum < 0)
            step_sizes = weights[negative] / (weights[negative] - optimum[negative])
            weights = np.maximum(weights + step_sizes.min() * (optimum - weights), 0)
            active, weights = (
                np.delete(values, negative[step_sizes.argmin()])
                for values in (active, weights)
            )
        weights, residual = optimum, unit_vectors @ counts - optimum @ columns
    return np.bincount(active, weights, len(combinations))


def _enumerate_triples(total: int) -> np.ndarray:
    """Return all non-increasing triples of non-negative integers that sum to `total`."""
    first, second = np.indices((total + 1, total + 1)).reshape(2, -1)
    third = total - first - second
    return np.stack([first, second, third], axis=1)[
        (first >= second) & (second >= third) & (third >= 0)
    ]


def _pick_available_lengths(
    candidates: list[list[int]], remaining: Counter
) -> list[int]:
    """Pick one available length from each candidate list, or return an empty list if any is exhausted."""
    selected = []
    for lengths in candidates:
        available = [
            length for length in lengths if remaining[length] > selected.count(length)
        ]
        if not available:
            return []
        selected.append(available[-1])
    return selected


def _allocate_pattern(
    lengths: list[int], remaining: Counter, max_repeats: int
) -> PackingPattern:
    required = Counter(lengths)
    repeats = min(
        max_repeats, *(remaining[length] // n for length, n in required.items())
    )
    remaining.subtract({length: n * repeats for length, n in required.items()})
    return PackingPattern(tuple(lengths), repeats)

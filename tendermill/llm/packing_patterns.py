"""Plan sequence packing using only a histogram of piece lengths.

All combinations of up to three lengths that exactly fill a sequence are enumerated, and their repeat
counts are fitted to the histogram by non-negative least squares (Krell, Kosec, Perez and Fitzgibbon,
"Efficient sequence packing without cross-contamination", 2021). The counts are rounded, and the
remaining pieces are packed best-fit. The cost depends on sequence capacity, not corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

_FIT_STEPS = 150


class PackingPattern(NamedTuple):
    """A sequence layout repeated ``sequences`` times. ``runs`` holds (length, piece count) pairs."""

    sequences: int
    runs: tuple[tuple[int, int], ...]


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[n]`` pieces of each length up to the capacity."""
    candidates = enumerate_exact_fits(histogram)
    fitted, residual = round_counts(
        candidates, fit_counts(candidates, histogram), histogram
    )
    return fitted + pack_best_fit(residual)


def enumerate_exact_fits(histogram: np.ndarray) -> np.ndarray:
    """Return columns of three descending lengths that sum to the capacity; 0 means no piece."""
    capacity = len(histogram) - 1
    is_available = np.append(True, histogram[1:] > 0)
    fits = [np.empty((3, 0), np.int64)]
    for longest in np.flatnonzero(is_available)[::-1]:
        free_space = capacity - longest
        middle = np.arange((free_space + 1) // 2, min(longest, free_space) + 1)
        middle = middle[is_available[middle] & is_available[free_space - middle]]
        fits.append(
            np.stack([np.full(len(middle), longest), middle, free_space - middle])
        )
    return np.concatenate(fits, axis=1)


def fit_counts(candidates: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts ``x >= 0`` that minimise the weighted squares of ``histogram - A x``.

    The multiplicative update (Daube-Witherspoon and Muehllehner, 1986) keeps counts non-negative
    and needs only sparse products. Long pieces get higher weights, as short leftovers pack easily.
    """
    relative_lengths = np.arange(len(histogram)) / (len(histogram) - 1)
    weights = relative_lengths**2 / np.maximum(histogram, 1)

    def weighted_pattern_sums(piece_counts: np.ndarray) -> np.ndarray:
        return sum((weights * piece_counts).take(lengths) for lengths in candidates)

    target, counts = weighted_pattern_sums(histogram), np.ones(candidates.shape[1])
    for _ in range(_FIT_STEPS):
        fitted_histogram = sum(
            np.bincount(lengths, counts, len(histogram)) for lengths in candidates
        )
        counts *= target / weighted_pattern_sums(fitted_histogram)
    return counts


def round_counts(
    candidates: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackingPattern], np.ndarray]:
    """Round the counts and return the feasible patterns and a histogram of the remaining pieces.

    Rounding error carries over to the next count, so that small counts do not all round to zero.
    """
    rounded = np.diff(np.rint(np.cumsum(counts)), prepend=0).astype(np.int64)
    selected = np.flatnonzero(rounded)
    patterns, remaining = [], histogram.tolist()
    for lengths, count in zip(
        candidates.T[selected].tolist(), rounded[selected].tolist()
    ):
        runs = tuple(Counter(filter(None, lengths)).items())
        if num_sequences := min(
            count, *(remaining[length] // num_pieces for length, num_pieces in runs)
        ):
            patterns.append(PackingPattern(num_sequences, runs))
            for length, num_pieces in runs:
                remaining[length] -= num_sequences * num_pieces
    return patterns, np.array(remaining)


def pack_best_fit(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack with best-fit decreasing, processing sequences with the same layout as one batch."""
    capacity = len(histogram) - 1
    bins = [(capacity, PackingPattern(int(histogram.sum()), ()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, (num_sequences, runs) = bins.pop(bisect_left(bins, (length,)))
            num_pieces = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // num_pieces)
            insort(
                bins,
                (
                    free_space - num_pieces * length,
                    PackingPattern(num_filled, (*runs, (length, num_pieces))),
                ),
            )
            if num_filled < num_sequences:
                insort(
                    bins, (free_space, PackingPattern(num_sequences - num_filled, runs))
                )
            remaining -= num_filled * num_pieces
    return [pattern for _, pattern in bins if pattern.runs]

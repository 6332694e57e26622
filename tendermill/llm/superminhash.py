"""Vectorised word shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from itertools import pairwise

import numpy as np

from tendermill.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    hash_spans,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tendermill.llm.texts import Texts, find_words, non_whitespace_mask

EMPTY_SLOT = np.iinfo(np.uint64).max


def shingle_sets(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, with per-text offsets.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
    ``shingle_words`` words produces one shingle, and a text without words produces none.
    """
    lowercased = texts.lower_ascii()
    words = find_words(lowercased, non_whitespace_mask(lowercased.data))
    word_counts = np.diff(words.offsets)

    # Zero-pad each text so that a short text still forms a complete shingle.
    padded_offsets = lengths_to_offsets(word_counts + shingle_words)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_spans(
        lowercased.data, words.starts, words.lengths
    )
    rolling_hashes = padded_hashes.copy()
    for shift in range(1, shingle_words):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes[:-shift] += padded_hashes[shift:]

    counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = run_start_mask(shingles)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    unique_indices = np.flatnonzero(is_first_occurrence)
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return one signature per set. The fraction of matching slots estimates Jaccard similarity.

    Each element permutes the slots by Fisher-Yates and gives the slot of rank ``j`` a candidate
    value of ``j`` plus a random fraction; each slot keeps the minimum. An element therefore
    determines few slots, which lowers the variance. A set stops early once all its slots are
    filled, since later ranks only produce larger values. An empty set's slots stay ``EMPTY_SLOT``.
    """
    signatures = np.full((len(offsets) - 1, num_slots), EMPTY_SLOT)
    set_sizes = np.diff(offsets)

    def draw_candidates(seeds: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each element's swap index in ``[rank, num_slots)`` and its candidate value."""
        random_bits = mix64(seeds + np.uint64(rank * int(GOLDEN_GAMMA) % 2**64))
        swap_indices = rank + ((random_bits >> 32) * (num_slots - rank) >> 32).astype(
            np.int64
        )
        return swap_indices, random_bits & 0xFFFFFFFF | rank << 32

    def has_empty_slots(set_indices: np.ndarray) -> np.ndarray:
        return signatures[set_indices].max(axis=1) == EMPTY_SLOT

    slot_offsets = parent_indices(offsets) * num_slots
    swap_indices, candidates = draw_candidates(elements, 0)
    np.minimum.at(signatures.ravel(), slot_offsets + swap_indices, candidates)

    # Large sets are complete after rank 0, so only elements of small sets need a permutation.
    active_sets = np.flatnonzero(
        (set_sizes > 0) & has_empty_slots(np.arange(len(set_sizes)))
    )
    active_elements = concat_ranges(offsets[active_sets], set_sizes[active_sets])
    row_offsets = np.arange(len(active_elements)) * num_slots
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(active_elements)
    )
    permutations[row_offsets + swap_indices[active_elements]] = 0
    for rank in range(1, num_slots):
        if not len(active_sets):
            break
        swap_indices, candidates = draw_candidates(elements[active_elements], rank)
        np.minimum.at(
            signatures.ravel(),
            slot_offsets[active_elements] + permutations[row_offsets + swap_indices],
            candidates,
        )
        permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        is_incomplete = has_empty_slots(active_sets)
        still_active = np.repeat(is_incomplete, set_sizes[active_sets])
        active_sets = active_sets[is_incomplete]
        active_elements = active_elements[still_active]
        row_offsets = row_offsets[still_active]
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive slots, salting by slot so that bands do not share keys."""
    slot_salts = np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    return (
        mix64(signatures + slot_salts)
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
    )

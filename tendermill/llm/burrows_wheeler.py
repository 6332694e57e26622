"""Find repeated substrings by merging Burrows-Wheeler transforms (BWTs).

Each text shard is transformed independently. The transforms are merged by refining their
interleave, one character of context per pass, without comparing suffixes across shards (Holt and
McMillan, 2014). The pass in which two adjacent rows split into different blocks gives their longest
common prefix (LCP) length (Egidi and Manzini, 2017). Runs of high LCP values identify the repeats.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tendermill.llm.arrays import (
    run_start_mask,
    sliding_uint64,
    lengths_to_offsets,
    parent_indices,
    chunk_by_size,
)
from tendermill.llm.texts import Texts

SHARD_BYTES = 1 << 15


class BurrowsWheelerTransform(NamedTuple):
    """A shard's sorted rotations: their offsets (``starts``) and preceding bytes (``symbols``)."""

    symbols: np.ndarray
    starts: np.ndarray


def transform(shard: np.ndarray, depth: int) -> BurrowsWheelerTransform:
    """Sort a shard's rotations by at least their first ``depth`` bytes using prefix multiplying."""
    size = len(shard)
    keys = sliding_uint64(np.resize(shard, size + 8))[:size].byteswap()
    prefix_len = 8
    rank_bits = size.bit_length()
    while True:
        starts = np.argsort(keys)
        if prefix_len >= depth:
            return BurrowsWheelerTransform(shard[starts - 1], starts)
        ranks = np.empty(size, np.uint64)
        ranks[starts] = np.cumsum(run_start_mask(keys[starts]))
        ranks_per_key = min(64 // rank_bits, -(-depth // prefix_len))
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -i * prefix_len)
        prefix_len *= ranks_per_key


def merge(
    transforms: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the transforms' rows by their first ``depth`` bytes, using only the BWT symbols.

    Returns the global row indices in merged order, and each row's LCP length with the previous
    row, capped at ``depth``.
    """
    symbols = np.concatenate([shard.symbols for shard in transforms])
    offsets = lengths_to_offsets([len(shard.symbols) for shard in transforms])
    # The last-to-first mapping: the row, in the same shard, of the rotation one byte earlier.
    lf_mapping = np.empty(len(symbols), np.intp)
    for shard, start, end in zip(transforms, offsets, offsets[1:]):
        lf_mapping[start + np.argsort(shard.symbols, kind="stable")] = np.arange(
            start, end
        )
    symbol_starts = np.flatnonzero(run_start_mask(np.sort(symbols, kind="stable")))

    interleave = np.arange(len(symbols))
    block_ids = np.zeros(len(symbols), np.int32)
    lcp = np.zeros(len(symbols), np.min_scalar_type(depth))
    for _ in range(depth):
        # NumPy's stable sort uses radix sort for bytes, so each pass takes linear time.
        order = np.argsort(symbols.take(interleave), kind="stable")
        interleave = lf_mapping.take(interleave).take(order)
        is_block_start = run_start_mask(block_ids.take(order))
        is_block_start[symbol_starts] = True
        if is_block_start.all():
            break
        lcp += ~is_block_start
        np.cumsum(is_block_start, out=block_ids)
    return interleave, lcp


def find_repeated_spans(
    passages: Texts, doc_ids: np.ndarray, length: int, shard_bytes: int = SHARD_BYTES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find spans covered by ``length``-byte substrings also found in a passage with a smaller id.

    Returns each span's passage index, start and end; spans may overlap. Passages must be non-empty.
    """
    offsets = passages.offsets
    bounds = [
        (offsets[a], offsets[b])
        for a, b in chunk_by_size(passages.lengths, shard_bytes)
    ]
    transforms = [transform(passages.data[start:end], length) for start, end in bounds]
    rows, lcp = merge(transforms, length)
    starts = np.concatenate(
        [shard.starts + offset for shard, (offset, _) in zip(transforms, bounds)]
    )[rows]

    # Drop rotations that run past the end of their passage, as they are not document substrings.
    passage_ids = parent_indices(offsets)
    in_bounds = starts + length <= offsets[passage_ids[starts] + 1]
    starts = starts[in_bounds]
    interval_ids = np.cumsum(lcp < length)[in_bounds]
    ids = doc_ids[passage_ids[starts]]
    is_interval_start = run_start_mask(interval_ids)
    min_ids = np.minimum.reduceat(ids, np.flatnonzero(is_interval_start))[
        np.cumsum(is_interval_start) - 1
    ]
    repeats = np.sort(starts[ids > min_ids])

    runs = np.flatnonzero(
        run_start_mask(repeats - np.arange(len(repeats)))
        | run_start_mask(passage_ids[repeats])
    )
    span_passages = passage_ids[repeats[runs]]
    span_starts = repeats[runs] - offsets[span_passages]
    return (
        span_passages,
        span_starts,
        span_starts + np.diff(runs, append=len(repeats)) + length - 1,
    )

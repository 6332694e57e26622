"""Find candidate duplicate passages and assign routing keys that co-locate potential matches.

A window is a substring of the minimum match length. Its anchor is the minimum hash of its k-grams
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003), so identical windows have the same anchor and
consecutive windows usually share one. A window whose anchor occurs in no other document cannot be
a duplicate. Each shared anchor gets a route: a key for the text segment where it first occurs.
Identical windows therefore share a route, and a copied passage is shuffled as a single record.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.llm import arrays
from tendermill.llm.arrays import (
    binary_array,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from tendermill.llm.texts import Texts, release_memory

_SEGMENT_BYTES = 1 << 12
_SCAN_BYTES = 1 << 16
_BLOCKS_PER_BUCKET = 2

# Record layouts for a block's anchor occurrences and for the routes assigned to shared anchors.
_OCCURRENCE_DTYPE = np.dtype(
    [("anchor", "<u4"), ("stretch", "<u2"), ("windows", "<u2"), ("shared", "?")]
)
_ROUTING_DTYPE = np.dtype([("anchor", "<u8"), ("route", "<i8")])
_MAX_WINDOWS = np.iinfo(np.uint16).max


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows in a text sharing an anchor (its high 32 bits are the bucket)."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray


def route_candidate_passages(
    docs: DataFrame, window_size: int, block_bytes: int, hot_windows: int
) -> DataFrame:
    """Return each candidate's ``doc_id``, ``text_hash``, ``start``, ``route`` and ``content``.

    Any window shared by two documents appears in a passage from each, both with the same route.
    Texts are hash-partitioned into blocks, and each block emits an anchor once, however frequent.
    Hot anchors (more than ``hot_windows`` windows, too many for one task) get a negative route.
    """
    if not 0 < hot_windows < _MAX_WINDOWS:
        raise ValueError(f"hot_windows must be positive and below {_MAX_WINDOWS}")
    sizes = docs.groupBy(
        "doc_id", "text_hash", F.octet_length("text").alias("size")
    ).count()
    total_bytes, num_duplicate_keys = sizes.agg(
        F.sum("size"), F.count_if(F.col("count") > 1)
    ).first()
    if num_duplicate_keys:
        # Deduplicate to avoid skew: identical rows hash to one block and yield the same passages.
        docs = docs.distinct()
    num_blocks = (total_bytes or 0) // block_bytes + 1
    buckets = num_blocks // _BLOCKS_PER_BUCKET + 1

    def emit_occurrences(block: pa.Table) -> pa.Table:
        runs = find_runs(Texts.of(block["text"]), window_size, buckets)
        return _build_occurrences(runs, block["block"][0].as_py())

    def assign_routes(bucket: pa.Table) -> pa.Table:
        return _route_shared_anchors(bucket, hot_windows)

    def extract_passages(block: pa.Table, routes: pa.Table) -> pa.Table:
        texts = Texts.of(block["text"])
        anchor_routes = Texts.of(routes["records"]).data.view(_ROUTING_DTYPE)
        passages = _merge_runs_into_passages(
            block,
            texts,
            find_runs(texts, window_size, buckets),
            anchor_routes,
            window_size,
        )
        release_memory()
        return passages

    docs_with_block = docs.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text_hash"), num_blocks)
    )
    by_block = docs_with_block.groupBy("block")
    occurrences = by_block.applyInArrow(
        emit_occurrences, "bucket long, source long, records binary"
    )
    routes = occurrences.groupBy("bucket").applyInArrow(
        assign_routes, "source long, records binary"
    )
    schema = "doc_id long, text_hash long, start long, route long, content binary"
    return by_block.cogroup(routes.groupBy("source")).applyInArrow(
        extract_passages, schema
    )


def _window_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute each window's anchor: its minimum k-gram hash, with k about half the window size."""
    kgram_size = max(window_size // 2 - 1, 1)
    chunk_hashes = mix64(
        arrays.sliding_uint64(data) & arrays.BYTE_MASKS[min(kgram_size, 8)]
    )
    hashes = chunk_hashes[: len(data) - kgram_size + 1].copy()
    for byte_offset in range(8, kgram_size, 8):
        hashes *= arrays.GOLDEN_GAMMA
        hashes += chunk_hashes[min(byte_offset, kgram_size - 8) :][: len(hashes)]
    kgrams_covered = 1
    kgrams_per_window = window_size - kgram_size + 1
    while kgrams_covered < kgrams_per_window:
        step = min(kgrams_covered, kgrams_per_window - kgrams_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        kgrams_covered = kgrams_covered + step
    return hashes


def find_runs(texts: Texts, window_size: int, buckets: int) -> AnchorRuns:
    """Group consecutive windows into runs by anchor. Each text must contain at least one window."""
    window_ends = texts.offsets[1:] - window_size + 1
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[texts.offsets] = is_boundary[window_ends] = True
    starts, anchors = [], []
    for chunk_start in range(0, window_ends[-1], _SCAN_BYTES):
        # Overlap by one window to detect runs that continue from the previous chunk.
        overlap = min(chunk_start, 1)
        chunk = texts.data[
            chunk_start - overlap : chunk_start + _SCAN_BYTES + window_size - 1
        ]
        chunk_anchors = _window_anchors(chunk, window_size)
        is_run_start = run_start_mask(chunk_anchors)[overlap:]
        run_starts = np.flatnonzero(
            is_run_start | is_boundary[chunk_start : chunk_start + len(is_run_start)]
        )
        starts.append(chunk_start + run_starts)
        anchors.append(chunk_anchors[overlap + run_starts])
    starts = np.concatenate(starts)
    anchors = mix64(np.concatenate(anchors))
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    window_counts = np.diff(starts, append=window_ends[-1])
    anchors = (anchors >> 32) % buckets << 32 | anchors & 0xFFFFFFFF
    in_bounds = starts < window_ends[rows]
    return AnchorRuns(
        anchors[in_bounds], rows[in_bounds], starts[in_bounds], window_counts[in_bounds]
    )


def _pack_records_by_key(
    keys: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Pack consecutive records with the same key into one binary value to shuffle fewer rows."""
    group_starts = np.flatnonzero(run_start_mask(keys))
    return keys[group_starts].astype(np.int64), binary_array(
        records, np.append(group_starts, len(keys))
    )


def _build_occurrences(runs: AnchorRuns, block_id: int) -> pa.Table:
    order = np.argsort(runs.anchors)
    anchors = runs.anchors[order]
    rows = runs.rows[order]
    group_starts = np.flatnonzero(run_start_mask(anchors))
    records = np.empty(len(group_starts), _OCCURRENCE_DTYPE)
    records["anchor"] = anchors[group_starts]
    records["stretch"] = (
        np.minimum.reduceat(runs.starts[order], group_starts) // _SEGMENT_BYTES
    )
    records["windows"] = np.minimum(
        np.add.reduceat(runs.windows[order], group_starts), _MAX_WINDOWS
    )
    records["shared"] = np.minimum.reduceat(rows, group_starts) < np.maximum.reduceat(
        rows, group_starts
    )
    bucket_ids, packed_records = _pack_records_by_key(
        anchors[group_starts] >> 32, records
    )
    return pa.table(
        {
            "bucket": bucket_ids,
            "source": np.full(len(bucket_ids), block_id),
            "records": packed_records,
        }
    )


def _route_shared_anchors(bucket: pa.Table, hot_windows: int) -> pa.Table:
    """Assign routes to anchors that occur in multiple documents, grouped by source block."""
    packed_records = Texts.of(bucket["records"])
    occurrences = packed_records.data.view(_OCCURRENCE_DTYPE)
    sources = np.repeat(
        bucket["source"].to_numpy(),
        packed_records.lengths // _OCCURRENCE_DTYPE.itemsize,
    )
    anchors = occurrences["anchor"].copy()
    order = np.argsort(anchors)
    is_group_start = run_start_mask(anchors[order])
    shared_indices = order[
        ~(is_group_start & np.roll(is_group_start, -1)) | occurrences["shared"][order]
    ]
    occurrences = occurrences[shared_indices]
    sources = sources[shared_indices]

    is_group_start = run_start_mask(occurrences["anchor"])
    group_starts = np.flatnonzero(is_group_start)
    routes = np.minimum.reduceat(sources << 16 | occurrences["stretch"], group_starts)
    is_hot = (
        np.add.reduceat(occurrences["windows"].astype(np.int64), group_starts)
        > hot_windows
    )
    routes[is_hot] = ~occurrences["anchor"][group_starts[is_hot]].astype(np.int64)
    records = np.empty(len(occurrences), _ROUTING_DTYPE)
    records["anchor"] = (
        occurrences["anchor"].astype(np.uint64) | bucket["bucket"][0].as_py() << 32
    )
    records["route"] = routes[np.cumsum(is_group_start) - 1]
    source_order = np.argsort(sources)
    block_ids, packed_records = _pack_records_by_key(
        sources[source_order], records[source_order]
    )
    return pa.table({"source": block_ids, "records": packed_records})


def _merge_runs_into_passages(
    block: pa.Table,
    texts: Texts,
    runs: AnchorRuns,
    anchor_routes: np.ndarray,
    window_size: int,
) -> pa.Table:
    """Merge adjacent runs with the same route. Hot runs stay separate to allow deduplication."""
    route_indices = pc.index_in(runs.anchors, pa.array(anchor_routes["anchor"].copy()))
    route_indices = route_indices.fill_null(-1).to_numpy()
    is_shared = route_indices >= 0
    routes = anchor_routes["route"][route_indices[is_shared]]
    rows = runs.rows[is_shared]
    starts = runs.starts[is_shared]
    window_counts = runs.windows[is_shared]
    cumulative_gaps = starts - lengths_to_offsets(window_counts)[:-1]
    group_starts = np.flatnonzero(
        run_start_mask(routes)
        | run_start_mask(rows)
        | run_start_mask(cumulative_gaps)
        | (routes < 0)
    )
    rows = rows[group_starts]
    starts = starts[group_starts]
    sizes = np.add.reduceat(window_counts, group_starts) + window_size - 1
    return pa.table(
        {
            "doc_id": block["doc_id"].take(rows),
            "text_hash": block["text_hash"].take(rows),
            "start": starts - texts.offsets[rows],
            "route": routes[group_starts],
            "content": binary_array(
                texts.data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
            ),
        }
    )

"""Exact substring deduplication: remove passages that also occur in a document with a smaller id.

Candidate passages are partitioned by shared anchor into groups of bounded size (``anchors``). Each
group's shards are Burrows-Wheeler transformed and merged to find the repeated spans
(``burrows_wheeler``). Identical passages are deduplicated before the transform. Passages with hot
anchors, which would skew a group, are partitioned by window content instead. Nothing is sampled or
capped, and the result does not depend on any of the partition size settings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.llm.anchors import route_candidate_passages
from tendermill.llm.arrays import (
    binary_array,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
)
from tendermill.llm.burrows_wheeler import find_repeated_spans
from tendermill.llm.steps import save
from tendermill.llm.texts import (
    CHUNK_BYTES,
    Texts,
    rechunk_batches,
    distinct,
    release_memory,
)
from tendermill.operators.reshape import named

_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_REPEATS_SCHEMA = "doc_id long, text_hash long, start long, end long"

_WINDOWS_PER_BUCKET = 1 << 17


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    whole_characters: bool = False,
    block_bytes: int = 1 << 22,
    group_bytes: int = 1 << 17,
    hot_windows: int = 1 << 12,
) -> DataFrame:
    """Return every row with the byte ``spans`` removed from its text and the ``kept`` bytes.

    A byte is removed if it lies in a substring of ``length`` UTF-8 bytes that also occurs in a
    document with a smaller id. Spans are maximal, sorted and end-exclusive. ``whole_characters``
    expands them to character boundaries, so that the kept bytes are valid text.

    Texts are not truncated, and null is treated as empty. Rows with the same id are not
    deduplicated against each other, and duplicate rows are all returned. Rows with a null id are
    excluded from matching. Existing ``spans`` and ``kept`` columns are overwritten, and empty input
    produces no rows.
    """
    if length < 1:
        raise ValueError("A repeat must be at least one byte long")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    keys = named(doc_id=F.col(id_column).cast("long"), text_hash=F.xxhash64(text))
    texts = docs.select(*keys, text.alias("text"))
    eligible_texts = texts.where(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= length)
    )
    passages = save(
        route_candidate_passages(eligible_texts, length, block_bytes, hot_windows)
    ).frame
    repeats = _find_repeats(passages, length, group_bytes)
    # The number of spans collected per document is bounded by the document's length.
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found")
    spans = save(repeats.groupBy(*_ROW_KEY_COLUMNS).agg(sorted_spans)).frame

    joined = docs.select(F.struct("*").alias("row"), *keys).join(
        spans, _ROW_KEY_COLUMNS, "left"
    )
    original_text = F.coalesce(
        F.col("row")[text_column].cast("string"), F.lit("")
    ).cast("binary")
    affected_text = F.when(F.col("found").isNotNull(), original_text)
    deduplicated = joined.select(
        "row",
        _apply_span_removal(affected_text, F.col("found"), whole_characters).alias(
            "cut"
        ),
    )
    return deduplicated.select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.drop("spans", "kept").columns
        ),
        F.coalesce("cut.spans", F.array().cast(_SPANS_SCHEMA)).alias("spans"),
        F.coalesce("cut.kept", original_text).alias("kept"),
    )


def deduplicate_passages(
    docs: DataFrame,
    length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove repeated passages from each text at character boundaries, keeping the input columns.

    Documents whose entire text is removed are dropped. Null and empty texts are left unchanged.
    """
    keyed = docs.select(
        *named(own=F.struct("*"), doc_id=F.col(id_column), text=F.col(text_column))
    )
    deduplicated = remove_repeated_passages(keyed, length, whole_characters=True)
    is_unchanged = F.size("spans") == 0
    text = F.when(is_unchanged, F.col("text")).otherwise(F.col("kept").cast("string"))
    retained = deduplicated.where(is_unchanged | (F.length("kept") > 0))
    return retained.select(
        F.col("own").withField(text_column, text).alias("own")
    ).select("own.*")


def _find_repeats(passages: DataFrame, length: int, group_bytes: int) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the repeated bytes in the passages."""
    is_hot = F.col("route") < 0
    is_duplicate = F.col("content").isNull()
    cold_bytes = F.sum(F.when(~is_hot, F.octet_length("content")))
    hot_windows = F.sum(F.when(is_hot, F.octet_length("content") - length + 1))
    collapsed = save(
        _collapse_duplicates(passages), cold_bytes=cold_bytes, hot_windows=hot_windows
    )
    originals = collapsed.frame.where(~is_duplicate)
    num_groups = (collapsed.metrics["cold_bytes"] or 0) // group_bytes + 1
    cold_spans = _find_repeats_with_bwt(originals.where(~is_hot), length, num_groups)
    hot_spans = _find_hot_anchor_repeats(
        originals.where(is_hot), length, collapsed.metrics["hot_windows"] or 0
    )
    return cold_spans.union(hot_spans).union(
        collapsed.frame.where(is_duplicate).select(*cold_spans.columns)
    )


def _collapse_duplicates(passages: DataFrame) -> DataFrame:
    """Add each passage's ``end`` and null its content if a smaller id has an identical passage."""
    hashed = passages.withColumn("digest", F.unhex(F.sha2("content", 256)))
    id_range_aggs = named(first_id=F.min("doc_id"), last_id=F.max("doc_id"))
    duplicate_digests = save(
        hashed.groupBy("digest").agg(*id_range_aggs).where("first_id < last_id")
    ).frame
    is_first = F.col("doc_id") == F.coalesce("first_id", "doc_id")
    end = F.col("start") + F.octet_length("content")
    return hashed.join(duplicate_digests, "digest", "left").select(
        *_ROW_KEY_COLUMNS,
        "route",
        "start",
        *named(end=end, content=F.when(is_first, F.col("content"))),
    )


def _find_hot_anchor_repeats(
    passages: DataFrame, length: int, num_windows: int
) -> DataFrame:
    """Find repeated spans in passages whose anchors are too frequent for a single task.

    Sorting clusters an anchor's passages while still splitting them across partitions, so nearly
    all repeats are found within a batch. Only each batch's first occurrences are then shuffled,
    bucketed by content hash.
    """
    window_dtype = np.dtype(
        [
            ("content", f"V{length}"),
            *((name, "<i8") for name in (*_ROW_KEY_COLUMNS, "start")),
        ]
    )
    num_buckets = num_windows // _WINDOWS_PER_BUCKET + 1

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches, "content", CHUNK_BYTES // 4):
            for windows in _iter_window_batches(batch, window_dtype):
                spans, first_occurrences = _split_duplicate_windows(windows)
                bucket = (
                    _window_contents(first_occurrences).hashes() % num_buckets
                ).astype(np.int64)
                bucket_ids, sizes = np.unique(bucket, return_counts=True)
                packed_windows = binary_array(
                    first_occurrences[np.argsort(bucket)], lengths_to_offsets(sizes)
                )
                shuffle_rows = pa.table(
                    {"bucket": bucket_ids, "windows": packed_windows}
                )
                yield from pa.concat_tables(
                    [spans, shuffle_rows], promote_options="default"
                ).to_batches()

    def find_bucket_repeats(bucket: pa.Table) -> pa.Table:
        return _split_duplicate_windows(
            Texts.of(bucket["windows"]).data.view(window_dtype)
        )[0]

    ordered = passages.orderBy("route", "text_hash")
    partial_results = save(
        ordered.mapInArrow(
            deduplicate_batches, f"{_REPEATS_SCHEMA}, bucket long, windows binary"
        )
    ).frame
    cross_batch_spans = (
        partial_results.dropna(subset="bucket")
        .groupBy("bucket")
        .applyInArrow(find_bucket_repeats, _REPEATS_SCHEMA)
    )
    return cross_batch_spans.union(
        partial_results.where(F.col("bucket").isNull()).select(
            *cross_batch_spans.columns
        )
    )


def _iter_window_batches(
    passages: pa.RecordBatch, window_dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Yield bounded-size batches with one record per sliding window of the passages."""
    texts = Texts.of(passages["content"])
    length = window_dtype["content"].itemsize
    window_counts = texts.lengths - length + 1
    rows = np.repeat(np.arange(len(passages)), window_counts)
    offsets = concat_ranges(0, window_counts)
    window_view = np.lib.stride_tricks.sliding_window_view(texts.data, length)
    for batch_start in range(0, len(rows), _WINDOWS_PER_BUCKET):
        batch_rows, batch_offsets = (
            values[batch_start : batch_start + _WINDOWS_PER_BUCKET]
            for values in (rows, offsets)
        )
        windows = np.empty(len(batch_rows), window_dtype)
        windows["content"] = (
            window_view[texts.offsets[batch_rows] + batch_offsets]
            .ravel()
            .view(window_dtype["content"])
        )
        for name in (*_ROW_KEY_COLUMNS, "start"):
            windows[name] = passages[name].to_numpy()[batch_rows]
        windows["start"] += batch_offsets
        yield windows


def _window_contents(windows: np.ndarray) -> Texts:
    content = windows["content"].copy()
    return Texts(content.view(np.uint8), np.arange(len(content) + 1) * content.itemsize)


def _split_duplicate_windows(windows: np.ndarray) -> tuple[pa.Table, np.ndarray]:
    """Return the spans of windows that also occur under a smaller id, and the remaining windows."""
    contents, content_index = distinct(_window_contents(windows))
    min_ids = np.full(len(contents.lengths), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, content_index, windows["doc_id"].copy())
    is_duplicate = windows["doc_id"] > min_ids[content_index]
    duplicates = windows[is_duplicate]
    run_keys = duplicates["start"] - np.arange(len(duplicates))
    run_starts = np.flatnonzero(
        run_start_mask(run_keys)
        | run_start_mask(duplicates["doc_id"])
        | run_start_mask(duplicates["text_hash"])
    )
    spans = {
        name: duplicates[name][run_starts] for name in (*_ROW_KEY_COLUMNS, "start")
    }
    span_lengths = (
        np.diff(run_starts, append=len(duplicates))
        + windows.dtype["content"].itemsize
        - 1
    )
    return (
        pa.table({**spans, "end": spans["start"] + span_lengths}),
        windows[~is_duplicate],
    )


def _find_repeats_with_bwt(
    passages: DataFrame, length: int, num_groups: int
) -> DataFrame:
    def find_group_repeats(group: pa.Table) -> pa.Table:
        doc_ids = group["doc_id"].to_numpy()
        passage_index, start, end = find_repeated_spans(
            Texts.of(group["content"]), doc_ids, length
        )
        passage_start = group["start"].to_numpy()[passage_index]
        keys = {name: group[name].take(passage_index) for name in _ROW_KEY_COLUMNS}
        return pa.table(
            {**keys, "start": passage_start + start, "end": passage_start + end}
        )

    grouped = passages.withColumn(
        "group", F.pmod(F.xxhash64("route"), num_groups)
    ).groupBy("group")
    return grouped.applyInArrow(find_group_repeats, _REPEATS_SCHEMA)


def remove_spans(text: bytes, sorted_spans: list[dict], whole_characters: bool) -> dict:
    """Merge overlapping or adjacent spans, sorted by start, and remove them from the text."""
    merged_spans = []
    for span in sorted_spans:
        start, end = span["start"], span["end"]
        while whole_characters and start > 0 and text[start] & 0xC0 == 0x80:
            start -= 1
        while whole_characters and end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        if merged_spans and start <= merged_spans[-1][1]:
            start, prev_end = merged_spans.pop()
            end = max(end, prev_end)
        merged_spans.append((start, end))
    bounds = [0, *(bound for span in merged_spans for bound in span), len(text)]
    kept_bytes = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return {"spans": merged_spans, "kept": kept_bytes}


def _apply_span_removal(
    text: Column, sorted_spans: Column, whole_characters: bool
) -> Column:
    @F.arrow_udf(f"struct<spans: {_SPANS_SCHEMA}, kept: binary>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            (
                remove_spans(text.as_py(), row_spans.as_py(), whole_characters)
                if row_spans.is_valid
                else {}
            )
            for text, row_spans in zip(texts, spans)
        ]
        release_memory()
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        return pa.array(
            results, pa.struct({"spans": pa.list_(span_type), "kept": pa.binary()})
        )

    # Nondeterministic so that a filter on the result does not rerun the UDF in another Python worker.
    return remove_spans_udf.asNondeterministic()(text, sorted_spans)

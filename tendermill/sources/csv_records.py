"""Split CSV files of any size into records in parallel, using a single boundary rule.

A record ends at a line feed or carriage return outside quotes. Quoted fields may contain both, so
Spark's CSV reader would need one task per file. This module instead reads files as lines, which
Spark divides into blocks (input splits). A block's initial quote state is unknown, so the first
scan summarizes it for both cases: starting inside and outside a quoted field. The summaries resolve
the actual state and yield the headers and the few records that span blocks. The second scan then
needs no shuffle and no copy of the data.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tendermill.errors import DataQualityError
from tendermill.functions.csv_text import max_field_count
from tendermill.operators.reshape import named, explode_variants
from tendermill.sources.scratch import Saved, materialize

# Serialize this module with task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A longer record is treated as an unclosed quote and fails the delivery before anything is loaded.
MAX_RECORD_BYTES = 16 * 1024 * 1024

# Summaries truncate records to this size. Blocks are rescanned if a spanning record is truncated.
_SUMMARY_BYTES = 64 * 1024

_QUOTE, _COMMA, _LINE_FEED, _RETURN = b'",\n\r'

# Block summary for one initial quote state. The head is the text before the first record
# boundary, and the tail is the text after the last.
_QUOTE_CASE_TYPE = pa.struct(
    {
        "head": pa.binary(),
        "head_size": pa.int64(),
        "tail": pa.binary(),
        "tail_size": pa.int64(),
        "has_end": pa.bool_(),
        "ends_inside": pa.bool_(),
        "longest": pa.int64(),
    }
)
_BLOCK_SUMMARY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "block": pa.int64(),
        "outside": _QUOTE_CASE_TYPE,
        "inside": _QUOTE_CASE_TYPE,
    }
)


@dataclass(frozen=True)
class CsvRecords:
    """The ``header`` (first record) and data records (``record_text``) of each ``file``.

    Empty records are dropped unless they are the header. ``widest_header`` is an upper bound on
    the number of fields in any header.
    """

    paths: list[str]
    headers: DataFrame
    widest_header: int
    records: DataFrame


def read_records(spark: SparkSession, patterns: Sequence[str]) -> CsvRecords:
    """Recursively read the files matching ``patterns`` and split them into headers and records."""
    reader = _create_fixed_split_session(spark).read
    text_df = reader.text(list(patterns), lineSep="\n", recursiveFileLookup=True)
    lines_df = text_df.select(
        *named(
            file=F.col("_metadata.file_path"),
            block=F.col("_metadata.file_block_start"),
            line=F.concat("value", F.lit("\n")).cast("binary"),
        )
    )
    is_header = F.col("record_no") == 0
    record = F.col("record_text")

    def materialize_spanning_records(blocks_inside: set[str] | None) -> Saved:
        return materialize(
            _assemble_spanning_records(_summarize_blocks(lines_df, blocks_inside)),
            widest=F.max(F.when(is_header, max_field_count(record))),
            broken=F.max(F.when(F.col("longest") > MAX_RECORD_BYTES, F.col("file"))),
            inside=F.flatten(F.collect_list("blocks_inside")),
            cut=F.count_if(F.octet_length(record) < F.col("size")),
        )

    spanning = materialize_spanning_records(None)
    if spanning.metrics["broken"]:
        raise DataQualityError(
            f"A quoted field is never closed in {spanning.metrics['broken']}"
        )
    blocks_inside = set(spanning.metrics["inside"])
    if spanning.metrics["cut"]:
        spanning = materialize_spanning_records(blocks_inside)

    inner_df = _extract_inner_records(lines_df, blocks_inside)
    # Read with the caller's session so the union and all downstream steps run in it.
    spanning_df = spark.read.schema(spanning.frame.schema).parquet(spanning.path)
    spanning_data_df = spanning_df.where(~is_header & (record != "")).select(
        "file", "record_text"
    )
    headers_df = spanning_df.where(is_header).select("file", record.alias("header"))
    return CsvRecords(
        text_df.inputFiles(),
        headers_df,
        spanning.metrics["widest"] or 0,
        spanning_data_df.union(inner_df),
    )


def _create_fixed_split_session(spark: SparkSession) -> SparkSession:
    """Clone the session with input splits that stay stable even if the executor count changes."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    key = "spark.sql.files.minPartitionNum"
    session.conf.set(
        key, spark.conf.get(key, None) or spark.sparkContext.defaultParallelism
    )
    return session


def find_record_ends(data: np.ndarray, starts_inside: bool) -> tuple[np.ndarray, bool]:
    """Return the record end offsets in a chunk of whole lines, and whether it ends inside quotes.

    Only odd-length runs of quotes affect the quote state. Such a run toggles the state at the
    start of a field, and resets it to unquoted anywhere else.
    """
    run_bounds = np.flatnonzero(np.diff(data == _QUOTE, prepend=False, append=False))
    odd_run_starts = run_bounds[::2][(run_bounds[1::2] - run_bounds[::2]) % 2 == 1]
    # For a run at offset 0, the previous-byte index wraps around to the final line feed.
    toggles = np.append(
        starts_inside, np.isin(data[odd_run_starts - 1], (_COMMA, _LINE_FEED, _RETURN))
    )
    toggle_counts = np.cumsum(toggles)
    in_quotes = (
        toggle_counts - np.maximum.accumulate(toggle_counts * ~toggles)
    ) % 2 == 1
    line_breaks = np.flatnonzero((data == _LINE_FEED) | (data == _RETURN))
    return line_breaks[~in_quotes[np.searchsorted(odd_run_starts, line_breaks)]], bool(
        in_quotes[-1]
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, Iterator[np.ndarray]]]:
    """Yield each block's file path, start offset and bytes, in chunks of whole lines."""

    def split_batches_by_block() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = (
                pc.run_end_encode(batch[key]).run_ends for key in ("file", "block")
            )
            yield from (
                batch[start:end] for start, end in pairwise([0, *np.union1d(*run_ends)])
            )

    def concat_lines(lines: pa.Array) -> np.ndarray:
        concatenated = pc.binary_join(
            pa.ListArray.from_arrays([0, len(lines)], lines), b""
        )[0]
        return np.frombuffer(concatenated.as_buffer(), np.uint8)

    def get_block_key(batch: pa.RecordBatch) -> tuple[str, int]:
        return batch["file"][0].as_py(), batch["block"][0].as_py()

    for (file, block), block_batches in groupby(
        split_batches_by_block(), key=get_block_key
    ):
        yield file, block, (concat_lines(batch["line"]) for batch in block_batches)


def _update_block_summary(
    summary: dict, data: np.ndarray, ends: np.ndarray, ends_inside: bool
) -> None:
    """Update a block summary in place with the next chunk, truncating text to its byte limit."""

    def append_to_tail(chunk: np.ndarray) -> None:
        summary["tail"] += chunk[: summary["limit"] - len(summary["tail"])].tobytes()
        summary["tail_size"] += len(chunk)

    if len(ends):
        append_to_tail(data[: ends[0]])
        if not summary["has_end"]:
            summary |= {
                "has_end": True,
                "head": summary["tail"],
                "head_size": summary["tail_size"],
            }
        longest = max(
            summary["longest"], summary["tail_size"], np.diff(ends).max(initial=1) - 1
        )
        summary |= {"longest": longest, "tail": b"", "tail_size": 0}
        data = data[ends[-1] + 1 :]
    append_to_tail(data)
    summary["ends_inside"] = ends_inside


def _summarize_blocks(lines_df: DataFrame, blocks_inside: set[str] | None) -> DataFrame:
    """Summarize each block for both initial quote states.

    If the actual state is known from ``blocks_inside``, its text is kept in full, up to
    ``MAX_RECORD_BYTES``.
    """

    def init_case(block_id: str, starts_inside: bool) -> dict:
        is_actual_state = blocks_inside is not None and starts_inside == (
            block_id in blocks_inside
        )
        limit = MAX_RECORD_BYTES if is_actual_state else _SUMMARY_BYTES
        empty_summary = {"tail": b"", "tail_size": 0, "has_end": False, "longest": 0}
        return empty_summary | {"ends_inside": starts_inside, "limit": limit}

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file, block, chunks in _iter_blocks(batches):
            outside, inside = cases = [
                init_case(f"{file}#{block}", state) for state in (False, True)
            ]
            for chunk in chunks:
                states = {case["ends_inside"] for case in cases}
                results_by_state = {
                    state: find_record_ends(chunk, state) for state in states
                }
                for case in cases:
                    _update_block_summary(
                        case, chunk, *results_by_state[case["ends_inside"]]
                    )
            summary = {
                "file": file,
                "block": block,
                "outside": outside,
                "inside": inside,
            }
            yield pa.RecordBatch.from_pylist([summary], _BLOCK_SUMMARY_SCHEMA)

    return lines_df.mapInArrow(
        summarize_partition, from_arrow_schema(_BLOCK_SUMMARY_SCHEMA)
    )


def _assemble_spanning_records(summaries_df: DataFrame) -> DataFrame:
    """Reassemble the records at block boundaries from heads and tails, numbered from 0 per file.

    A block preserves the quote state, toggles it, or resets it to a fixed value. The state after a
    block is therefore determined by the most recent reset and the toggles since then.
    """
    file_window = Window.partitionBy("file").orderBy("block")
    outside, inside, flipped = map(
        F.col, ("outside.ends_inside", "inside.ends_inside", "flipped")
    )
    last_reset = F.last(
        F.when(outside == inside, outside != flipped), ignorenulls=True
    ).over(file_window)
    blocks_df = (
        summaries_df.withColumn(
            "flipped", F.count_if(outside & ~inside).over(file_window) % 2 == 1
        )
        .withColumn("ends_inside", F.coalesce(last_reset, F.lit(False)) != flipped)
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(file_window)
        )
        .withColumn("case", F.expr("if(starts_inside, inside, outside)"))
        .select("file", "block", "starts_inside", "case.*")
        .withColumn("ended", F.count_if("has_end").over(file_window))
    )
    record_numbers = {
        "head": F.when(F.col("has_end"), F.col("ended") - 1),
        "tail": F.col("ended"),
    }
    parts_df = blocks_df.select(
        "file",
        "block",
        "starts_inside",
        "longest",
        explode_variants(
            {
                "record_no": record_no,
                "part": F.col(part_name),
                "size": F.col(f"{part_name}_size"),
            }
            for part_name, record_no in record_numbers.items()
        ),
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("file", "record_no").orderBy("block")
    )
    sized_parts_df = parts_df.dropna(subset="record_no").withColumn(
        "size", cumulative_size
    )
    part_within_limit = F.when(
        F.col("size") <= MAX_RECORD_BYTES, F.struct("block", "part")
    )
    sorted_parts = F.sort_array(F.collect_list(part_within_limit))["part"].cast(
        "array<string>"
    )
    quoted_block_id = F.when(F.col("starts_inside"), F.concat_ws("#", "file", "block"))
    return sized_parts_df.groupBy("file", "record_no").agg(
        *named(
            record_text=F.array_join(sorted_parts, ""),
            size=F.max("size"),
            longest=F.max(F.greatest("longest", "size")),
            blocks_inside=F.collect_set(quoted_block_id),
        )
    )


def _extract_inner_records(lines_df: DataFrame, blocks_inside: set[str]) -> DataFrame:
    """Return the non-empty records between the first and last record boundaries of each block."""

    def split_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, block, chunks in _iter_blocks(batches):
            in_quotes, partial_record, skip_count = (
                f"{file}#{block}" in blocks_inside,
                b"",
                1,
            )
            for chunk in chunks:
                ends, in_quotes = find_record_ends(chunk, in_quotes)
                text = partial_record + np.delete(chunk, ends).tobytes()
                offsets = np.append(
                    0, len(partial_record) + ends - np.arange(len(ends))
                )
                partial_record = text[offsets[-1] :]
                if len(ends):
                    buffers = [
                        None,
                        pa.py_buffer(offsets.astype(np.int32)),
                        pa.py_buffer(text),
                    ]
                    records = pa.Array.from_buffers(pa.binary(), len(ends), buffers)[
                        skip_count:
                    ]
                    skip_count = 0
                    yield pa.record_batch(
                        {"file": pa.repeat(file, len(records)), "text": records}
                    )

    records_df = lines_df.mapInArrow(split_records, "file string, text binary").where(
        F.length("text") > 0
    )
    return records_df.select("file", F.col("text").cast("string").alias("record_text"))

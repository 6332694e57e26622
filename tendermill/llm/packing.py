"""Pack token pieces into as few training sequences as possible without splitting any piece."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.llm.arrays import lengths_to_offsets
from tendermill.llm.packing_patterns import PackingPattern, plan_patterns
from tendermill.llm.steps import columns_except, save
from tendermill.operators.ranking import add_global_row_numbers
from tendermill.operators.reshape import named, union_by_name


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, length_column: str = "length"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, zero-based with no gaps.

    Only the length histogram is collected to the driver. The resulting packing plan orders its
    slots by length, so each piece's position in a distributed sort determines its slot.

    Duplicate rows each get a slot, and ties are broken by row content. Existing output columns are
    overwritten, and empty input produces no rows. Pieces with a null or zero length take no space
    and get a null sequence id and offset. A negative length or one above ``capacity`` is an error.
    """
    record = F.struct(*columns_except(pieces, "sequence_id", "offset"))
    wrapped = pieces.select(*named(record=record, length=F.col(length_column)))
    is_packable = F.col("length").between(1, capacity)
    is_empty = F.zeroifnull("length") == 0
    saved = save(wrapped, usable=F.count_if(is_packable | is_empty))
    if saved.metrics["usable"] < saved.rows:
        raise ValueError(
            f"Every piece with tokens must have a length from 1 to {capacity}"
        )

    packable = saved.frame.where(is_packable)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in packable.groupBy("length").count().collect():
        histogram[length] = count
    numbered = add_global_row_numbers(packable, ["length", F.xxhash64("record")]).frame
    assigned = numbered.withColumn(
        "place", _locate_piece(F.col("position") - 1, plan_patterns(histogram))
    )
    return union_by_name([assigned, saved.frame.where(is_empty)]).select(
        "record.*", "place.*"
    )


def _locate_piece(position: Column, patterns: Sequence[PackingPattern]) -> Column:
    """Map a piece's zero-based position in length order to its sequence id and offset."""
    runs, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, num_pieces in pattern.runs:
            runs.append((length, num_pieces, pattern.sequences, first_sequence, offset))
            offset += length * num_pieces
        first_sequence += pattern.sequences
    run_table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    run_starts = lengths_to_offsets(run_table[:, 1] * run_table[:, 2])

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def look_up_slots(column: pa.Array) -> pa.Array:
        positions = column.to_numpy()
        run_index = np.searchsorted(run_starts, positions, "right") - 1
        length, num_pieces, _, first_sequence_id, offset = run_table[run_index].T
        sequence_index, piece_index = np.divmod(
            positions - run_starts[run_index], num_pieces
        )
        slots = [first_sequence_id + sequence_index, offset + piece_index * length]
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])

    return look_up_slots(position)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``token_pieces`` into ``ids``, ``doc_ids`` and ``lengths`` per sequence."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            *named(
                ids=F.aggregate(
                    "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
                ),
                doc_ids=F.col("parts.doc_id"),
                lengths=F.col("parts.length"),
            ),
        )
    )

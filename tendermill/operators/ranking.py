"""Row numbering and top-N selection without sending a whole table or a hot key to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.sources.scratch import Saved, materialize

# monotonically_increasing_id() stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def build_frequency_order(count_col: str, label_col: str) -> list[Column]:
    """Return the standard ranking order: count descending, then label ascending with nulls last."""
    return [F.desc(count_col), F.asc_nulls_last(label_col)]


def get_top_n(rows: DataFrame, order: Sequence[Column], size: int) -> DataFrame:
    """Return the top ``size`` rows with their ``position``, shuffling only each task's top rows."""
    top_df = rows.orderBy(*order).limit(size)
    return top_df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def add_global_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], **metrics: Column
) -> Saved:
    """Add a consecutive, 1-based ``position`` to a DataFrame of any size.

    An unpartitioned window would run in one task. Instead, the rows are sorted across tasks and
    materialized, and each partition is offset by the row counts of the preceding partitions.
    """
    sorted_df = rows.orderBy(*order).withColumn(
        "position", F.monotonically_increasing_id()
    )
    saved = materialize(sorted_df, last_place=F.max("position"), **metrics)
    position = F.col("position")
    if saved.rows and saved.metrics["last_place"] >= saved.rows:
        partition_id = F.shiftright(position, _ROW_OFFSET_BITS).cast("int")
        row_counts = dict(saved.frame.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts))), initial=0
        )
        partition_offset = F.get(
            F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"),
            partition_id,
        )
        position = partition_offset + position.bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return Saved(saved.frame.withColumn("position", position + 1), saved.metrics)


def rank_by_frequency(
    groups_df: DataFrame, count_col: str, label_col: str
) -> DataFrame:
    """Add each group's ``position`` by frequency. Cardinality can be very high in dirty data."""
    ranked_df = add_global_row_numbers(
        groups_df, build_frequency_order(count_col, label_col)
    ).frame
    return ranked_df.withColumn("position", F.col("position").cast("int"))


def get_top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], size: int = 1
) -> DataFrame:
    """Return the top ``size`` rows per key, with their ``position``.

    Spark applies this limit in every task before the shuffle, which limits skew from hot keys.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).where(F.col("position") <= size)


def get_latest_versions(updates_df: DataFrame, key: str) -> DataFrame:
    """Return the latest update per key by ``changed_at``, breaking ties by highest ``update_id``."""
    newest_first = [F.desc("changed_at"), F.desc("update_id")]
    return get_top_n_per_key(updates_df, [key], newest_first).drop("position")

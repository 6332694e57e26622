"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions.text import quote_identifier
from tendermill.llm.texts import Texts, iter_text_chunks
from tendermill.session import defaults
from tendermill.sources.scratch import Saved, materialize

_STEP_SETTINGS = {
    # A checkpointed step is never recomputed, so its shuffle files can be deleted after the write.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each batch is held off-heap twice, by the executor and by its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_SCREEN_WORDS = 1 << 20


def save(rows: DataFrame, **metrics: Column) -> Saved:
    """Write a DataFrame to the shared checkpoint directory so that it survives executor loss."""
    with defaults(rows.sparkSession, _STEP_SETTINGS):
        return materialize(rows, **metrics)


def columns_except(rows: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``, quoted to handle special characters."""
    return [F.col(quote_identifier(name)) for name in rows.drop(*names).columns]


def score_texts(text: Column, score: Callable[[Texts], np.ndarray]) -> Column:
    """Apply ``score`` to size-bounded chunks of whole texts, returning one double per text."""

    @F.arrow_udf("double")
    def score_batch(column: pa.Array) -> pa.Array:
        chunk_scores = [
            score(Texts.of(column[row_slice])) for row_slice in iter_text_chunks(column)
        ]
        return pa.array(np.concatenate([np.empty(0), *chunk_scores]))

    return score_batch(F.make_valid_utf8(text.cast("string")))


def screened(rows: DataFrame, column: str, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` value may be in the checkpointed ``keys_df``.

    Uses a single-hash Bloom filter whose fixed size allows a broadcast, so ``rows`` is not
    shuffled. The false positive rate grows with the number of keys, and an exact join must follow.
    """
    return _join_prefilter(rows, column, keys_df, "left_semi")


def bloom_rejected_rows(rows: DataFrame, column: str, keys_df: DataFrame) -> DataFrame:
    """Return the rows that ``screened`` rejects, whose keys are definitely not in ``keys_df``."""
    return _join_prefilter(rows, column, keys_df, "left_anti")


def _join_prefilter(
    rows: DataFrame, column: str, keys_df: DataFrame, how: str
) -> DataFrame:
    word_index = F.pmod(F.shiftright(F.xxhash64(column), 6), _SCREEN_WORDS)
    bit_index = F.pmod(F.xxhash64(column), 64).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def prefiltered_join(
    rows: DataFrame, right_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Inner join a selective, checkpointed table, using a Bloom filter to reduce the shuffle."""
    return screened(rows, join_keys[0], right_df).join(
        right_df.hint("merge"), join_keys
    )


def partition_into_tiles(
    members: DataFrame, member_key: Column, block_size: int
) -> DataFrame:
    """Replicate group members into tiles (block pairs), so that no task holds a whole large group.

    ``is_home`` marks members to compare with all others in their group; the rest (guests) are never
    compared with each other. ``homes`` and ``guests`` hold the group's count of each. Every pair
    with a home member is assigned to exactly one tile, ``(left, right)``, given by the pair's two
    ``block`` values, which may be equal.
    """
    home_blocks, guest_blocks = (
        F.ceil(F.col(name) / block_size) for name in ("homes", "guests")
    )
    guest_block = home_blocks + F.pmod(member_key, guest_blocks)
    block = F.when(F.col("is_home"), F.pmod(member_key, home_blocks)).otherwise(
        guest_block
    )
    num_tiles = home_blocks + F.when(F.col("is_home"), guest_blocks).otherwise(0)
    return (
        members.where(F.col("homes") > 0)
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {
                "left": F.least("block", "partner"),
                "right": F.greatest("block", "partner"),
            }
        )
        .drop("is_home", "homes", "guests", "partner")
    )


def tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right blocks."""
    block = tile["block"].to_numpy()
    return tuple(
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("left", "right")
    )


def with_components(
    rows: DataFrame, id_column: str, components: DataFrame
) -> DataFrame:
    """Add ``component_id``, defaulting to the row's own id if it has no edges."""
    # The components table grows with the corpus, so it is never broadcast.
    labels = components.toDF(id_column, "component_id").hint("merge")
    joined_df = rows.join(labels, id_column, "left")
    return joined_df.withColumn("component_id", F.coalesce("component_id", id_column))

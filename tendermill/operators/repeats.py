"""Prefilter a table to rows with duplicate keys before shuffling wide rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.operators.joins import get_input_size_bytes
from tendermill.sources.scratch import materialize

MAX_BROADCAST_HASHES = 4_000_000

# Sample keys covering about this much input to decide whether prefiltering is worthwhile.
_TRIAL_BYTES = 64 * 1024 * 1024
_MAX_SAMPLE_SPLITS = 4096


def filter_duplicate_candidates(
    df: DataFrame, key: str, max_hashes: int = MAX_BROADCAST_HASHES
) -> DataFrame:
    """Return all rows with a duplicate key, usually with very few false positives.

    Only an eight-byte hash of each key is shuffled. A collision only adds a non-duplicate row, so
    downstream results stay exact. If there are too many duplicate hashes to broadcast, all rows
    are returned. For large tables, this is first estimated from a sample of the keys.
    """
    key_hash = F.xxhash64(key)

    def find_duplicate_hashes(input_df: DataFrame) -> DataFrame:
        counts_df = input_df.groupBy(key_hash.alias("_hash")).count()
        return counts_df.where(F.col("count") > 1).drop("count")

    num_splits = min(get_input_size_bytes(df) // _TRIAL_BYTES, _MAX_SAMPLE_SPLITS)
    sample_hashes_df = find_duplicate_hashes(df.where(key_hash % num_splits == 0))
    if num_splits > 1 and sample_hashes_df.count() * num_splits > max_hashes / 2:
        return df
    duplicate_hashes = materialize(find_duplicate_hashes(df))
    if duplicate_hashes.rows > max_hashes:
        return df
    return df.join(
        F.broadcast(duplicate_hashes.frame), key_hash == F.col("_hash"), "left_semi"
    )

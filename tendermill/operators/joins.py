"""Joins between a large table and a lookup table that is usually, but not always, small.

The lookup table is broadcast only if it passes a size check. Otherwise both sides are shuffled,
and hot keys are salted across tasks to reduce skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024

# Files can be highly compressed, so also check the row count of all but the smallest tables.
BROADCAST_LIMIT_ROWS = 2_000_000
_SMALL_TABLE_BYTES = 256 * 1024

# A key is hot if it covers more than 1/MAX_HOT_KEYS of the rows, which bounds the hot key count.
MAX_HOT_KEYS = 500


def get_input_size_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files, or a very large value for non-file sources.

    Uses actual file sizes, as the planner's estimate for a projection can be several times too low.
    """
    plan_leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(plan_leaves.apply(i).stats().sizeInBytes()))
        for i in range(plan_leaves.size())
    )


def _can_broadcast(table: DataFrame) -> bool:
    size_bytes = get_input_size_bytes(table)
    if size_bytes > BROADCAST_LIMIT_BYTES:
        return False
    return size_bytes <= _SMALL_TABLE_BYTES or table.count() <= BROADCAST_LIMIT_ROWS


def join_lookup_table(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_matches: bool = False,
) -> DataFrame:
    """Join potentially skewed rows to a stored table, using an inner, left, semi or anti join."""
    join = join_groups if null_matches else type(rows).join
    if _can_broadcast(table):
        return join(rows, F.broadcast(table), list(keys), how)
    hot_key_hashes = (
        _find_hot_key_hashes(rows, keys) if _can_salt(rows, table, keys) else []
    )
    if not hot_key_hashes:
        return join(rows, table, list(keys), how)

    # Salt by partition ID, since nothing else distinguishes identical rows.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(
        F.xxhash64(*keys).isin(hot_key_hashes), num_partitions
    ).otherwise(1)
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_groups(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on grouping keys using null-safe equality."""
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(other.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def get_hashable_keys(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the keys whose equal values have equal hashes, which excludes collated strings."""
    dtypes = dict(rows.dtypes)
    return [key for key in keys if "collate" not in dtypes[key]]


def _can_salt(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> bool:
    """Check that the input can be pre-scanned and equal keys hash identically on both sides."""
    left_types, right_types = (
        [dict(df.dtypes)[key] for key in keys] for df in (rows, table)
    )
    return (
        not rows.isStreaming
        and left_types == right_types
        and get_hashable_keys(rows, keys) == list(keys)
    )


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Find hot key hashes with a top-k sketch, without shuffling the rows.

    Estimation errors affect how evenly the join is distributed, but not its result.
    """
    top_k_expr = f"approx_top_k(key, {MAX_HOT_KEYS}, {10 * MAX_HOT_KEYS})"
    hashes_df = rows.select(F.xxhash64(*keys).alias("key"))
    hash_counts, row_count = hashes_df.selectExpr(top_k_expr, "count(*)").first()
    return [
        key_hash for key_hash, count in hash_counts if count * MAX_HOT_KEYS > row_count
    ]

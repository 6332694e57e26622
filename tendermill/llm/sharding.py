"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each key is assigned to the shard with the highest hash score. Shards are scored independently, so
adding a shard only moves records into that shard, and removing one only moves the records it held.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.llm.steps import columns_except, save
from tendermill.operators.ranking import add_global_row_numbers
from tendermill.operators.reshape import named

_FRACTION_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard for a key. Shard ``i`` receives keys in proportion to ``weights[i]``.

    A weight of 0 disables a shard without renumbering the others. Keys are hashed as strings, so
    their type does not matter. Equal keys share a shard, and null is hashed like any other key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive"
        )

    def score_shard(shard: Column) -> Column:
        key_hash = F.xxhash64(key.cast("string"), shard["number"])
        uniform = (
            F.shiftrightunsigned(key_hash, 64 - _FRACTION_BITS) + 0.5
        ) / 2.0**_FRACTION_BITS
        return F.struct(
            *named(score=-shard["weight"] / F.log(uniform), number=shard["number"])
        )

    shards_sql = ", ".join(
        f"named_struct('number', {shard_id}, 'weight', {float(weight)!r}D)"
        for shard_id, weight in enumerate(weights)
        if weight
    )
    return F.array_max(F.transform(F.expr(f"array({shards_sql})"), score_shard))[
        "number"
    ]


def assign_shards(
    df: DataFrame, key_column: str, weights: Sequence[float]
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its contiguous zero-based index within the shard.

    Slots are ordered by key hash, which gives each shard a reproducible pseudorandom order, and
    numbering a shard is distributed across tasks. Duplicate records each get a slot, empty input
    returns an empty DataFrame, and existing ``shard`` or ``slot`` columns are replaced.
    """
    record = F.struct(*columns_except(df, "shard", "slot"))
    shard = rendezvous_shard(F.col(key_column), weights)
    sort_key = F.xxhash64(F.col(key_column).cast("string"))
    sharded_df = df.select(*named(record=record, shard=shard, order=sort_key))
    # A unique tiebreaker lets the sort split a hot key's records across partitions.
    checkpointed_df = save(
        sharded_df.withColumn("serial", F.monotonically_increasing_id())
    ).frame
    numbered_df = add_global_row_numbers(
        checkpointed_df, ["shard", "order", "serial"]
    ).frame
    shard_offsets = dict(numbered_df.groupBy("shard").agg(F.min("position")).collect())
    offset = F.get(
        F.lit([shard_offsets.get(shard_id, 0) for shard_id in range(len(weights))]),
        "shard",
    )
    return numbered_df.select(
        "record.*", "shard", (F.col("position") - offset).alias("slot")
    )


def write_shards(
    df: DataFrame, key_column: str, weights: Sequence[float], path: str
) -> None:
    """Write the records as Parquet, partitioned by ``shard``. The path must not already exist."""
    sharded_df = df.withColumn("shard", rendezvous_shard(F.col(key_column), weights))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)

"""Deterministic, fixed-size uniform sampling that depends only on the data and the seed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions.hashing import row_hash
from tendermill.functions.text import quote_identifier
from tendermill.operators.joins import join_lookup_table
from tendermill.sources.scratch import materialize


def sample_rows(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer.

    ``rand(seed)`` depends on the partitioning, and a plain row hash selects either all duplicates
    of a row or none. Instead, identical rows are counted, each copy gets an exponential arrival
    time derived from a hash, and the earliest arrivals are selected. For n copies, the i-th
    interarrival time is exponential with rate n - i + 1. Only the first ``size`` copies need to be
    generated, since later ones can never be selected.
    """
    columns = [quote_identifier(name) for name in df.columns]
    hashed_df = df.withColumn("_row", row_hash(df.columns))

    num_copies = F.col("count")
    copy_index = F.col("copy")
    random_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_row", copy_index), 12)
    interarrival_time = -F.log((random_bits + 0.5) / 2**52) / (
        num_copies - copy_index + 1
    )
    sample_counts_df = (
        hashed_df.groupBy("_row")
        .count()
        .withColumn(
            "copy",
            F.explode(F.sequence(F.lit(1), F.least(num_copies, F.lit(max(size, 1))))),
        )
        .withColumn(
            "arrival",
            F.sum(interarrival_time).over(
                Window.partitionBy("_row").orderBy(copy_index)
            ),
        )
        .orderBy("arrival", "_row")
        .limit(size)
        .groupBy("_row")
        .agg(F.count("*").alias("_times"))
    )
    sample_df = join_lookup_table(
        hashed_df, materialize(sample_counts_df).frame, ["_row"], "inner"
    ).distinct()
    return sample_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_times"))
    ).select(*columns)

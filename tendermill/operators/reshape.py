"""Helpers for building report tables from aggregates without joins."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_COLUMNS_PER_METHOD = 10


def named(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword name."""
    return [column.alias(name) for name, column in columns.items()]


def row_count(weight: str | None = None, condition: Column | None = None) -> Column:
    """Count rows, optionally filtered by ``condition`` and weighted by the ``weight`` column."""
    row_weight = F.col(weight) if weight else F.lit(1)
    return F.coalesce(
        F.sum(row_weight if condition is None else F.when(condition, row_weight)),
        F.lit(0),
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_by_keys(dfs: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Combine DataFrames with different metrics and at most one row per key into a wide table."""
    unioned_df = union_by_name(dfs)
    agg_exprs = [
        F.max(name).alias(name) for name in unioned_df.columns if name not in keys
    ]
    return unioned_df.groupBy(*keys).agg(*agg_exprs)


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator that expands each input row into one row per variant in a single scan."""
    return F.inline(F.array(*(F.struct(*named(**variant)) for variant in variants)))


def unpivot_metrics(
    label_col: str, value_col: str, metrics: Mapping[str, Column]
) -> Column:
    """Return a generator that emits one (label, value) row per metric."""
    return explode_variants(
        {label_col: F.lit(name), value_col: metric} for name, metric in metrics.items()
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown through expensive columns.

    Catalyst pushes a filter down by inlining the expressions it references. That parses a field
    once per comparison, in a method too large for the JVM to compile. A filter on a generator's
    output cannot be pushed down.
    """
    other_cols = df.colRegex(f"`(?!(?:{'|'.join(columns)})$).*`")
    return df.select(other_cols, explode_variants([columns]))


def with_columns_batched(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but in batches that keep generated methods small enough to compile.

    Spark generates one Java method for consecutive projections, and the JVM interprets a method
    of over 8,000 bytes, which is about three times slower. A one-row generator starts a new method.
    """
    names = list(columns)
    if len(names) <= _COLUMNS_PER_METHOD:
        return df.withColumns(dict(columns))
    for start in range(0, len(names), _COLUMNS_PER_METHOD):
        batch = {
            name: columns[name] for name in names[start : start + _COLUMNS_PER_METHOD]
        }
        df = (
            df.withColumns(batch)
            .selectExpr("*", "explode(array(0)) AS _break")
            .drop("_break")
        )
    return df


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small metadata DataFrame in the JVM; ``createDataFrame`` would start Python workers."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def create_counts_df(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Build a single-row DataFrame of precomputed counts, typed like a count aggregation."""
    columns = {name: F.lit(count).cast("bigint") for name, count in counts.items()}
    return spark.range(1, numPartitions=1).select(*named(**columns))

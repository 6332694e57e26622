"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task. Instead, a
first scan builds a histogram of narrow logarithmic buckets per group to locate the target ranks.
A second scan keeps only the values in those buckets. A bucket that is still too large for one task
is split into finer ranges until each fits. Only counts and the remaining values are shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions.amounts import integer_divide
from tendermill.operators.joins import get_hashable_keys, join_lookup_table
from tendermill.operators.reshape import named
from tendermill.sources.scratch import materialize

# A bucket spans about 6% of its value, so the full double range needs fewer than 23,000 buckets.
CELLS_PER_LOG_UNIT = 16
SPLITS_PER_RANGE = 4096
MAX_ROWS_PER_RANGE = 2_000_000

_RANGE_CONTAINS_RANK = "rank > rows_before AND rank <= rows_before + rows"


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Run only the first scan, returning ``low``, ``high`` and ``rows`` per group and ``cell``.

    A materialized histogram can replace that scan when computing quantiles for any of its groups,
    individually or merged. Null values are counted in a null bucket.
    """
    values_df = _with_bucket(
        df.selectExpr(*keys, f"{value_col} AS value"), CELLS_PER_LOG_UNIT
    )
    return values_df.groupBy(*keys, "cell").agg(
        *_build_range_aggregates({"rows": "count(*)"})
    )


def get_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks_fn: Callable[[Column], Column],
    running_totals: bool = False,
    cells_per_log_unit: int = CELLS_PER_LOG_UNIT,
    max_rows_per_range: int = MAX_ROWS_PER_RANGE,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Return the values at the given ascending ranks within each group, ignoring nulls.

    ``ranks_fn`` maps a group's size to an array of 1-based ranks; use finer buckets for many ranks.
    The result has the keys, ``group_rows``, ``rank`` and ``value``, and optionally the
    ``running_total`` up to that rank. Without running totals, and with the default bucket size,
    the output of :func:`build_histogram` for ``df`` may be passed as ``cells``.
    """
    values_df = df.selectExpr(*keys, f"{value_col} AS value").where("value IS NOT NULL")
    values_df = _with_bucket(values_df, cells_per_log_unit)
    sum_exprs = {"rows": "count(*)"} | (
        {"total": "sum(value)"} if running_totals else {}
    )
    ranges_df = _build_bucket_ranges(values_df, keys, sum_exprs, cells)
    ranges_df = ranges_df.withColumn(
        "ranks", F.array_distinct(ranks_fn(F.col("group_rows")))
    )

    while True:
        ranked_df = ranges_df.withColumn(
            "ranks", F.expr(f"filter(ranks, rank -> {_RANGE_CONTAINS_RANK})")
        )
        targets = materialize(
            ranked_df.where("size(ranks) > 0"),
            fullest=F.expr("max(if(low < high, rows, 0))"),
            low=F.min("low"),
            high=F.max("high"),
        )
        if targets.rows:
            # Unlike the join, a filter is pushed down to the scan, before any join or fan-out.
            values_df = values_df.where(
                F.col("value").between(*map(targets.metrics.get, ("low", "high")))
            )
        in_range_df = _join_values_to_ranges(values_df, targets.frame, [*keys, "cell"])
        if (targets.metrics["fullest"] or 0) <= max_rows_per_range:
            break
        in_range_df = materialize(in_range_df).frame
        values_df = in_range_df.select(*values_df.columns)
        relative_offset = "try_divide(double(value - low), double(high - low))"
        ranges_df = _split_ranges(
            in_range_df,
            keys,
            sum_exprs,
            f"floor({relative_offset} * {SPLITS_PER_RANGE})",
        )

    output_exprs = ["low AS value"]
    if running_totals:
        occurrences = "cast(rank - rows_before AS decimal(16,0))"
        output_exprs.append(f"total_before + {occurrences} * low AS running_total")
    per_value_df = _split_ranges(in_range_df, keys, sum_exprs, "value").selectExpr(
        "*", "explode(ranks) AS rank"
    )
    return per_value_df.where(_RANGE_CONTAINS_RANK).selectExpr(
        *keys, "group_rows", "rank", *output_exprs
    )


def _with_bucket(values_df: DataFrame, cells_per_log_unit: int) -> DataFrame:
    bucket_expr = f"floor(signum(value) * log1p(abs(double(value))) * {cells_per_log_unit}) AS cell"
    return values_df.selectExpr("*", bucket_expr)


def _build_range_aggregates(sum_exprs: Mapping[str, str]) -> list[Column]:
    agg_exprs = {"low": "min(value)", "high": "max(value)", **sum_exprs}
    return [F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]


def _build_bucket_ranges(
    values_df: DataFrame,
    keys: Sequence[str],
    sum_exprs: Mapping[str, str],
    histogram_df: DataFrame | None,
) -> DataFrame:
    """Return one range per group and bucket, with ``low``, ``high``, sums and preceding sums."""
    if histogram_df is None:
        buckets_df = values_df.groupBy(*keys, "cell").agg(
            *_build_range_aggregates(sum_exprs)
        )
    else:
        merge_aggs = named(low=F.min("low"), high=F.max("high"), rows=F.sum("rows"))
        buckets_df = (
            histogram_df.where("cell IS NOT NULL")
            .groupBy(*keys, "cell")
            .agg(*merge_aggs)
        )
    ordered_window = Window.partitionBy(*keys).orderBy("low")
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return buckets_df.withColumns(
        {
            "group_rows": F.sum("rows").over(group_window),
            **{
                f"{name}_before": F.sum(name).over(ordered_window) - F.col(name)
                for name in sum_exprs
            },
        }
    )


def _join_values_to_ranges(
    values_df: DataFrame, ranges_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join values to the ranges containing them, prefiltering with a semi join on the key hash."""
    key_hash = F.xxhash64(*get_hashable_keys(values_df, join_keys)).alias("cell_hash")
    candidates_df = join_lookup_table(
        values_df.select("*", key_hash),
        ranges_df.select(key_hash),
        ["cell_hash"],
        "semi",
    )
    joined_df = join_lookup_table(
        candidates_df.drop("cell_hash"),
        ranges_df,
        join_keys,
        "inner",
        null_matches=True,
    )
    return joined_df.where("value BETWEEN low AND high")


def _split_ranges(
    df: DataFrame, keys: Sequence[str], sum_exprs: Mapping[str, str], split_expr: str
) -> DataFrame:
    """Split each range into subranges by ``split_expr``, which must be non-decreasing in value."""
    parent_cols = [
        *keys,
        "cell",
        "group_rows",
        "ranks",
        *(f"{name}_before" for name in sum_exprs),
    ]
    ordered_window = Window.partitionBy(*keys, "rows_before").orderBy("low")
    subranges_df = df.groupBy(*parent_cols, F.expr(f"{split_expr} AS part")).agg(
        *_build_range_aggregates(sum_exprs)
    )
    return subranges_df.drop("part").withColumns(
        {
            f"{name}_before": F.col(f"{name}_before")
            + F.sum(name).over(ordered_window)
            - F.col(name)
            for name in sum_exprs
        }
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    max_rows_per_range: int = MAX_ROWS_PER_RANGE,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with ``group_rows`` and a linearly interpolated quantile per name.

    Decimal input yields exact decimal quantiles; other numeric types yield doubles. ``cells`` is
    an optional precomputed histogram of ``df`` from :func:`build_histogram`.
    """
    is_decimal = df.schema[value_col].dataType.typeName() == "decimal"
    ratios = {
        name: Fraction(prob).limit_denominator(10_000)
        for name, prob in probabilities.items()
    }

    def get_lower_rank(group_size: Column, ratio: Fraction) -> Column:
        return integer_divide((group_size - 1) * ratio.numerator, ratio.denominator) + 1

    def get_bounding_ranks(group_size: Column) -> Column:
        lower_ranks = [get_lower_rank(group_size, ratio) for ratio in ratios.values()]
        return F.array(*lower_ranks, *(rank + 1 for rank in lower_ranks))

    def interpolate_quantile(ratio: Fraction) -> Column:
        group_size = F.col("group_rows")
        rank_offset = F.col("rank") - get_lower_rank(group_size, ratio)
        lower, upper = (
            F.max(F.when(rank_offset == offset, F.col("value"))) for offset in (0, 1)
        )
        weight = (
            (group_size - 1) * ratio.numerator % ratio.denominator / ratio.denominator
        )
        interpolated = lower + (upper - lower) * (
            weight.cast("decimal(9,9)") if is_decimal else weight
        )
        return F.when(weight > 0, interpolated).otherwise(lower)

    bounds_df = get_values_at_ranks(
        df,
        keys,
        value_col,
        get_bounding_ranks,
        max_rows_per_range=max_rows_per_range,
        cells=cells,
    )
    quantiles = {name: interpolate_quantile(ratio) for name, ratio in ratios.items()}
    return bounds_df.groupBy(*keys, "group_rows").agg(*named(**quantiles))


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Return the keys and each group's exact median as a double."""
    medians_df = exact_quantiles(df, keys, value_col, {output_col: 0.5}, cells=cells)
    return medians_df.select(*keys, F.col(output_col).cast("double").alias(output_col))

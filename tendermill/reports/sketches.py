"""Single-pass estimates from bounded-size, mergeable sketches, for data too large to aggregate exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions.text import quote_identifier
from tendermill.operators.reshape import named, explode_variants, union_by_name

# 2^14 registers: at most 16 KB per sketch, with a standard error of about 0.8%.
REGISTER_BITS = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _build_distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch, hashing values first because the sketch ignores empty strings."""
    value = F.col(quote_identifier(column))
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), REGISTER_BITS)


def estimate_cardinalities(rows: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    return rows.select(
        explode_variants(
            {
                "column_name": F.lit(name),
                "non_null": F.count(quote_identifier(name)),
                "approx_distinct": F.hll_sketch_estimate(_build_distinct_sketch(name)),
            }
            for name in rows.columns
        )
    )


def estimate_frequent_values(rows: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find each column's values that occur in at least a ``min_support`` fraction of rows.

    Values below half of ``min_support`` are excluded. The threshold is midway between those bounds,
    and the sketch is sized to keep its error well within that margin.
    """
    threshold = 0.75 * min_support
    top_k = round(2 / min_support)
    max_items_tracked = round(30 / min_support)
    column_stats = explode_variants(
        {
            "column_name": F.lit(name),
            "frequent": F.expr(
                f"approx_top_k(string({quote_identifier(name)}), {top_k}, {max_items_tracked})"
            ),
            "rows": F.count("*"),
        }
        for name in rows.columns
    )
    return (
        rows.select(column_stats)
        .select(
            "column_name",
            "rows",
            F.inline("frequent").alias("column_value", "approx_records"),
        )
        .where(
            F.col("column_value").isNotNull()
            & (F.col("approx_records") >= threshold * F.col("rows"))
        )
        .drop("rows")
    )


def estimate_amount_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return the exact non-null amount count and approximate percentiles per currency and year."""
    probabilities = [percentile / 100 for percentile in percentiles]
    amount = F.col("estimated_amount").cast("double")
    estimates = F.percentile_approx(amount, probabilities, QUANTILE_ACCURACY)
    return (
        fact.where(F.col("estimated_amount").isNotNull())
        .groupBy("currency", "pub_year")
        .agg(
            *named(
                percentile=F.lit(list(percentiles)),
                amounts=F.count("*"),
                estimate=estimates,
            )
        )
        .select(
            "currency",
            "pub_year",
            "amounts",
            F.inline(F.arrays_zip("percentile", "estimate")),
        )
        .select("currency", "pub_year", "percentile", "amounts", "estimate")
    )


def sketch_processes(fact: DataFrame) -> DataFrame:
    """Compute exact ``fact_rows`` and a HyperLogLog sketch of process ``codes`` per unit and year."""
    # Spark uses sort-based aggregation for this many sketches; hashing keeps the sorted rows narrow.
    hashed = fact.select(
        "unit_key", "pub_year", F.xxhash64("process_code").alias("code")
    )
    aggregates = named(
        fact_rows=F.count("*"), codes=F.hll_sketch_agg("code", REGISTER_BITS)
    )
    return hashed.groupBy("unit_key", "pub_year").agg(*aggregates)


def roll_up_processes(sketches: DataFrame) -> DataFrame:
    """Roll up row counts and approximate distinct codes by unit and year, unit, year and overall."""
    grouping_sets = {
        "unit_year": ["unit_key", "pub_year"],
        "unit": ["unit_key"],
        "year": ["pub_year"],
        "total": [],
    }
    metrics = named(
        fact_rows=F.coalesce(F.sum("fact_rows"), F.lit(0)),
        approx_processes=F.hll_sketch_estimate(F.hll_union_agg("codes", True)),
    )
    return union_by_name(
        sketches.groupBy(*keys).agg(*metrics).select(F.lit(level).alias("level"), "*")
        for level, keys in grouping_sets.items()
    )

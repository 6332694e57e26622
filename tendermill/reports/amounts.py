"""Distribution of DOP amounts in the fact table. Results are descriptive and imply no wrongdoing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions.amounts import integer_divide
from tendermill.operators.cleaning import filter_by_currency
from tendermill.operators.joins import join_lookup_table
from tendermill.operators.quantiles import exact_quantiles, get_values_at_ranks
from tendermill.operators.reshape import named
from tendermill.operators.star import StarSchema
from tendermill.schema import MONEY_TOTAL_TYPE
from tendermill.sources.scratch import materialize

# Histogram bins 0.1% wide, so few rows share a bin with a band boundary. Under 40,000 bins in total.
_FINE_CELLS_PER_LOG_UNIT = 1024


def compute_concentration(fact_df: DataFrame, num_bands: int = 100) -> DataFrame:
    """Summarize non-negative DOP amounts in equal-frequency bands, largest first.

    Avoids a global sort by using only each band's first and last rows: their amounts give its
    bounds, and the running totals at those two ranks give its total.
    """
    amount = F.col("estimated_amount")
    negated_df = (
        filter_by_currency(fact_df)
        .where(amount >= 0)
        .select((-amount).alias("negated"))
    )

    def get_boundary_ranks(group_size: Column) -> Column:
        band_indices = F.sequence(F.lit(0), F.lit(num_bands))
        last_ranks = F.transform(
            band_indices, lambda band: integer_divide(group_size * band, num_bands)
        )
        return F.concat(last_ranks, F.transform(last_ranks, lambda rank: rank + 1))

    boundaries_df = get_values_at_ranks(
        negated_df,
        [],
        "negated",
        get_boundary_ranks,
        running_totals=True,
        cells_per_log_unit=_FINE_CELLS_PER_LOG_UNIT,
    )
    rank, value = F.col("rank"), -F.col("value")
    running_total = (-F.col("running_total")).cast(MONEY_TOTAL_TYPE)
    band = (integer_divide(rank * num_bands - 1, F.col("group_rows")) + 1).cast("int")
    band_stats_df = boundaries_df.groupBy(band.alias("band")).agg(
        *named(
            records=F.max(rank) - F.min(rank) + 1,
            min_amount=F.min(value),
            max_amount=F.max(value),
            band_total=(F.max(running_total) - F.min(running_total - value)).cast(
                MONEY_TOTAL_TYPE
            ),
            through=F.max(running_total).cast("double"),
        )
    )
    cumulative_share = F.try_divide(
        "through", F.max("through").over(Window.partitionBy())
    )
    return band_stats_df.withColumn("cumulative_share", cumulative_share).drop(
        "through"
    )


def find_outliers(star: StarSchema, iqr_multiplier: int = 3) -> DataFrame:
    """Return DOP facts whose amount exceeds ``Q3 + iqr_multiplier * IQR`` for their peer group.

    Peer groups share modality and year. The upper fence is an exact decimal, so an amount equal
    to it is not an outlier.
    """
    group_keys = ["modality_name", "pub_year"]
    dop_facts_df = filter_by_currency(star.facts_with("modality_name"))
    quartiles_df = exact_quantiles(
        dop_facts_df, group_keys, "estimated_amount", {"q1": 0.25, "q3": 0.75}
    )
    upper_fence = F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    fences_df = materialize(quartiles_df.withColumn("upper_fence", upper_fence)).frame
    return (
        join_lookup_table(
            dop_facts_df, fences_df, group_keys, "inner", null_matches=True
        )
        .where(F.col("estimated_amount") > F.col("upper_fence"))
        .select(
            *("fact_id", "process_code", *group_keys, "estimated_amount"),
            F.col("group_rows").alias("peer_rows"),
            *(
                F.col(name).cast("double").alias(name)
                for name in ("q1", "q3", "upper_fence")
            ),
        )
    )

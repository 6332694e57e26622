"""Outlier limits for amounts, derived by iterative sigma clipping on a log scale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.functions.text import trim_whitespace
from tendermill.operators.cleaning import flag_invalid_amounts
from tendermill.operators.joins import join_lookup_table
from tendermill.operators.reshape import named, union_by_name
from tendermill.sources.scratch import materialize


def compute_sigma_clip_limits(raw_df: DataFrame, num_stddevs: float = 4.0) -> DataFrame:
    """Sigma-clip positive amounts until convergence and return the limits for each currency.

    A currency's retained values always form an interval, so rows are never rewritten: each iteration
    is one aggregation over the in-range values of the currencies that have not yet converged.
    """
    value = F.col("value")
    log_columns = named(moneda=trim_whitespace("moneda"), value=F.log10("amount"))
    log_amounts = materialize(
        flag_invalid_amounts(raw_df).select(*log_columns).where(value < float("inf"))
    ).frame

    max_deviation = F.when(
        F.min(value) < F.max(value), num_stddevs * F.stddev_samp(value)
    )
    lower = F.avg(value) - max_deviation
    upper = F.avg(value) + max_deviation
    aggregations = named(
        kept_rows=F.count("*"),
        lower=lower,
        upper=upper,
        keep_from=F.greatest(lower, F.min(value)),
        keep_to=F.least(upper, F.max(value)),
        drops=max_deviation.isNotNull()
        & ((F.min(value) < lower) | (F.max(value) > upper)),
    )
    iteration_stats, remaining_df = [], log_amounts
    while True:
        stats = materialize(
            remaining_df.groupBy("moneda").agg(*aggregations),
            changing=F.count_if("drops"),
        )
        iteration_stats.append(stats.frame)
        if not stats.metrics["changing"]:
            break
        intervals = stats.frame.where("drops").select("moneda", "keep_from", "keep_to")
        joined_df = join_lookup_table(
            log_amounts, intervals, ["moneda"], "inner", null_matches=True
        )
        remaining_df = joined_df.where(
            value.between(F.col("keep_from"), F.col("keep_to"))
        )

    return (
        union_by_name(iteration_stats)
        .groupBy("moneda")
        .agg(
            *named(
                rounds=F.count_if("drops").cast("int"),
                kept_rows=F.min("kept_rows"),
                dropped_rows=F.max("kept_rows") - F.min("kept_rows"),
                lower_limit=F.pow(F.lit(10.0), F.min_by("lower", "kept_rows")),
                upper_limit=F.pow(F.lit(10.0), F.min_by("upper", "kept_rows")),
            )
        )
    )

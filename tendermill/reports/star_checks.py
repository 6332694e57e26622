"""Warehouse data quality checks. They count fact rows, including duplicates, and never raise.

All additive metrics come from a single aggregation of the fact table. Only the distinct code count
and the exact median require separate scans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions.amounts import (
    CURRENCIES,
    dop_amount,
    zero_if_null,
    percentage,
    total,
)
from tendermill.functions.notation import date_parts
from tendermill.operators.cleaning import filter_by_currency
from tendermill.operators.joins import join_lookup_table
from tendermill.operators.quantiles import exact_median
from tendermill.operators.ranking import rank_by_frequency
from tendermill.operators.repeats import filter_duplicate_candidates
from tendermill.operators.reshape import unpivot_metrics, named, combine_by_keys
from tendermill.operators.star import DIMENSION_KEYS, TableProvider
from tendermill.schema import FACT_TABLE, FACT_COLUMNS, STAGING_TABLE

_FLAG_PREFIXES = {
    "is_mipymes": "mipymes",
    "is_mipymes_women": "mipymes_women",
    "is_green_purchase": "green_purchase",
    "is_joint_purchase": "joint_purchase",
}


def aggregate_fact_stats(
    fact: DataFrame, group_keys: Sequence[str] = (*DIMENSION_KEYS, "currency")
) -> DataFrame:
    """Pre-aggregate the fact table into the counts, sums and min/max dates used by the checks."""
    amount = F.col("estimated_amount")
    publication_date = F.col("publication_date")
    return fact.groupBy(*group_keys).agg(
        *named(
            rows=F.count("*"),
            amounts=F.count(amount),
            amount=F.sum(amount),
            negative_amounts=F.count_if(amount < 0),
            zero_amounts=F.count_if(amount == 0),
            null_amounts=F.count_if(amount.isNull()),
            null_dates=F.count_if(publication_date.isNull()),
            first_date=F.min(publication_date),
            last_date=F.max(publication_date),
            **{flag: F.count_if(flag) for flag in _FLAG_PREFIXES},
        )
    )


def _rows(condition: Column | None = None) -> Column:
    row_count = F.col("rows") if condition is None else F.when(condition, F.col("rows"))
    return F.coalesce(F.sum(row_count), F.lit(0))


def _compute_mean_amount() -> Column:
    return F.try_divide(F.sum("amount").cast("double"), F.sum("amounts"))


def count_orphan_facts(
    tables: TableProvider, tallies: DataFrame | None = None
) -> DataFrame:
    """Count fact rows with a null or unmatched foreign key for each dimension."""
    fact_stats = (
        aggregate_fact_stats(tables[FACT_TABLE], DIMENSION_KEYS)
        if tallies is None
        else tallies
    )
    orphan_counts = []
    for (key, table), name in zip(
        DIMENSION_KEYS.items(), ("units", "modalities", "statuses")
    ):
        fact_stats = join_lookup_table(
            fact_stats, tables[table].select(key, F.lit(True).alias(name)), [key]
        )
        orphan_counts.append(_rows(F.col(name).isNull()).alias(f"orphan_{name}"))
    return fact_stats.agg(*orphan_counts)


def count_distinct_dimension_keys(tallies: DataFrame) -> DataFrame:
    """Count the fact table's distinct foreign keys for each dimension, including orphans."""
    names = ("purchasing_units", "modalities", "process_statuses")
    counts = (
        F.count_distinct(key).alias(name) for key, name in zip(DIMENSION_KEYS, names)
    )
    return tallies.agg(*counts)


def check_code_uniqueness(fact: DataFrame) -> DataFrame:
    """Count distinct process codes and duplicate rows beyond the first per code."""
    distinct_count = F.count_distinct("process_code")
    duplicate_count = F.count("*") - distinct_count
    return fact.agg(
        *named(
            unique_process_codes=distinct_count, duplicate_process_codes=duplicate_count
        )
    )


def check_value_validity(tallies: DataFrame) -> DataFrame:
    """Count negative, zero and null amounts and null dates, and report the date range.

    The counts are null for an empty fact table so that empty input is not mistaken for a pass.
    """
    count_columns = ("negative_amounts", "zero_amounts", "null_amounts", "null_dates")
    date_bounds = named(first_date=F.min("first_date"), last_date=F.max("last_date"))
    return tallies.agg(
        *(F.sum(name).alias(name) for name in count_columns), *date_bounds
    )


def dop_figures(fact: DataFrame, tallies: DataFrame | None = None) -> DataFrame:
    """Compute the row count, total, mean, exact median and mean-to-median ratio for DOP rows."""
    dop_stats = filter_by_currency(
        aggregate_fact_stats(fact, ["currency"]) if tallies is None else tallies
    )
    aggregates = named(
        dop_rows=_rows(), dop_total=total("amount"), dop_mean=_compute_mean_amount()
    )
    median = exact_median(
        filter_by_currency(fact), [], "estimated_amount", "dop_median"
    )
    metrics = combine_by_keys([dop_stats.agg(*aggregates), median])
    return metrics.withColumn("mean_to_median", F.try_divide("dop_mean", "dop_median"))


def quality_summary(tables: TableProvider, tallies: DataFrame) -> DataFrame:
    """Combine the single-row warehouse checks into one row, using materialized fact statistics."""
    fact = tables[FACT_TABLE]
    checks = combine_by_keys(
        [
            tables[STAGING_TABLE].agg(F.count("*").alias("staging_rows")),
            tallies.agg(_rows().alias("fact_rows")),
            count_orphan_facts(tables, tallies),
            check_code_uniqueness(fact),
            check_value_validity(tallies),
            dop_figures(fact, tallies),
            count_distinct_dimension_keys(tallies),
        ]
    )
    row_difference = "staging_rows - fact_rows AS row_difference"
    return checks.selectExpr(*checks.columns[:2], row_difference, *checks.columns[2:])


def distribution_by_currency(tallies: DataFrame) -> DataFrame:
    """Compute the row count, total and mean amount per currency, ranked by row count."""
    metrics = named(
        process_count=_rows(),
        total_amount=total("amount"),
        average_amount=_compute_mean_amount(),
    )
    return rank_by_frequency(
        tallies.groupBy("currency").agg(*metrics), "process_count", "currency"
    )


def flag_shares(tallies: DataFrame) -> DataFrame:
    """Count rows with each flag set and their percentage of all rows, including null flags."""
    metrics = {}
    for flag, prefix in _FLAG_PREFIXES.items():
        metrics[f"{prefix}_processes"] = F.sum(flag)
        metrics[f"{prefix}_share_pct"] = percentage(F.sum(flag), _rows()).cast(
            "decimal(10,2)"
        )
    return tallies.where(F.col("rows") > 0).agg(*named(**metrics))


def check_fact_consistency(fact: DataFrame) -> DataFrame:
    """Count fact rows with cross-column inconsistencies that would make reports disagree."""
    has_amount = F.col("estimated_amount").isNotNull()
    has_known_currency = F.col("currency").isin(*CURRENCIES).eqNullSafe(True)
    violation_conditions = {
        "Amount without a known currency": has_amount & ~has_known_currency,
        "For women's MiPyMEs but not for MiPyMEs": F.col("is_mipymes_women")
        & ~F.col("is_mipymes"),
        **{
            f"{name} differs from the date": ~date_part.eqNullSafe(F.col(name))
            for name, date_part in date_parts("publication_date").items()
        },
    }
    counts = {
        name: F.count_if(condition) for name, condition in violation_conditions.items()
    }
    return fact.select(unpivot_metrics("check_name", "records", counts))


def find_duplicate_codes(fact: DataFrame) -> DataFrame:
    """Find duplicate process codes and the excess DOP amount from all but the latest fact row."""
    versions = (
        filter_duplicate_candidates(fact, "process_code")
        .groupBy(*FACT_COLUMNS[1:])
        .agg(
            *named(
                rows=F.count("*"),
                first_id=F.min("fact_id"),
                last_id=F.max("fact_id"),
                dop_total=F.sum(dop_amount()),
            )
        )
    )
    latest_amount = F.max_by(dop_amount(), "last_id")
    code_stats = versions.groupBy("process_code").agg(
        *named(
            fact_rows=F.sum("rows"),
            versions=F.count("*"),
            first_fact_id=F.min("first_id"),
            last_fact_id=F.max("last_id"),
            excess_dop_amount=zero_if_null(
                total("dop_total") - zero_if_null(latest_amount)
            ),
        )
    )
    return code_stats.where(F.col("fact_rows") > 1)

"""Audit reports for the cleaning step and data quality checks on its output.

Amount reports take ``judged``, the output of ``flag_invalid_amounts``, so a job that builds
several reports parses the amounts only once.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.errors import DataQualityError
from tendermill.functions import notation
from tendermill.functions.amounts import DOP, limit_label, percentage
from tendermill.functions.text import null_if_empty, trim_whitespace
from tendermill.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    flag_invalid_amounts,
    trim_text,
)
from tendermill.operators.quantiles import exact_median, exact_quantiles
from tendermill.operators.ranking import (
    get_top_n_per_key,
    build_frequency_order,
    get_top_n,
)
from tendermill.operators.reshape import (
    create_counts_df,
    unpivot_metrics,
    named,
    explode_variants,
    row_count,
    combine_by_keys,
)
from tendermill.schema import FLAG_COLUMNS

CANDIDATE_AMOUNT_LIMITS = tuple(10**power for power in range(8, 13))

_REMOVAL_REASON_COUNT = 3


def count_removal_reasons(judged: DataFrame, weight: str | None = None) -> DataFrame:
    """Count rejected rows per reason and rank the reasons, with ``total_removed`` on each row.

    For pre-aggregated input, ``weight`` names the column holding each group's row count.
    """
    rejected_df = judged.dropna(subset="removal_reason")
    counts_df = rejected_df.groupBy("removal_reason").agg(
        row_count(weight).alias("records")
    )
    ranked_df = get_top_n(
        counts_df,
        build_frequency_order("records", "removal_reason"),
        _REMOVAL_REASON_COUNT,
    )
    total_removed = F.sum("records").over(Window.partitionBy()).alias("total_removed")
    return ranked_df.select("removal_reason", "records", total_removed, "position")


def first_rejected(judged: DataFrame, size: int = 20) -> DataFrame:
    """Return the first ``size`` rejected rows, ordered by raw process code, amount and currency."""
    sort_cols = ["codigo_proceso", "monto_estimado", "moneda"]
    rejected_df = judged.dropna(subset="removal_reason")
    top_n_df = get_top_n(
        rejected_df, [F.asc_nulls_last(name) for name in sort_cols], size
    )
    return top_n_df.select("position", *sort_cols, "removal_reason")


def list_unexpected_flags(raw_df: DataFrame, size: int = 10) -> DataFrame:
    """List the first ``size`` non-boolean values per flag column, trimmed and uppercased."""
    flag_values_df = raw_df.unpivot(
        [], list(FLAG_COLUMNS), "flag_column", "text"
    ).dropna()
    unexpected_df = (
        trim_text(flag_values_df.groupBy("flag_column", "text").count(), ["text"])
        .where(notation.flag("text").isNull())
        .groupBy("flag_column", F.upper("text").alias("flag_value"))
        .agg(F.sum("count").alias("records"))
    )
    top_n_df = get_top_n_per_key(
        unexpected_df, ["flag_column"], [F.col("flag_value")], size
    )
    return top_n_df.select("flag_column", "flag_value", "position", "records")


def build_amount_count_metrics(
    amount: Column, rules: CleaningRules = DEFAULT_RULES
) -> dict[str, Column]:
    """Build the aggregates for :func:`amount_quality`, which a job can observe during a write."""
    return {
        "raw_rows": F.count("*"),
        "null_amounts": F.count_if(amount.isNull()),
        "negative_amounts": F.count_if(amount < 0),
        "extreme_amounts": F.count_if(amount >= float(rules.amount_limit)),
        "zero_amounts": F.count_if(amount == 0),
        "removed_rows": F.count("removal_reason"),
        "cleaned_rows": F.count("*") - F.count("removal_reason"),
    }


def amount_quality(
    judged: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    known: Mapping[str, int] | None = None,
) -> DataFrame:
    """Count null, negative, extreme and zero amounts, and compute the row retention percentage.

    Pass precomputed :func:`build_amount_count_metrics` values as ``known`` to avoid a scan.
    """
    metrics = build_amount_count_metrics(F.col("amount"), rules)
    if known is None:
        counts_df = judged.agg(*named(**metrics))
    else:
        counts_df = create_counts_df(
            judged.sparkSession, {name: known[name] for name in metrics}
        )
    retention_pct = percentage(F.col("cleaned_rows"), F.col("raw_rows"))
    return counts_df.withColumn("retention_pct", retention_pct.cast("decimal(7,4)"))


def integrity_checks(
    cleaned: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Run five integrity checks on a cleaned table; ``passed`` is true when ``records`` is zero."""
    code = F.col("codigo_proceso")
    amount = F.col("monto_estimado")
    extreme_label = f"Extreme cleaned amounts ({limit_label(rules.amount_limit)})"
    violation_counts = {
        # Wrap the code in a struct so that null counts as a distinct value.
        "Duplicated process codes": F.count("*") - F.count_distinct(F.struct(code)),
        "Null process codes": F.count_if(code.isNull()),
        "Negative cleaned amounts": F.count_if(amount < 0),
        "Null cleaned amounts": F.count_if(amount.isNull()),
        extreme_label: F.count_if(amount >= float(rules.amount_limit)),
    }
    checks_df = cleaned.select(
        unpivot_metrics("check_name", "records", violation_counts)
    )
    return checks_df.withColumn("passed", F.col("records") == 0)


def require_checks_passed(checks_df: DataFrame) -> None:
    """Raise ``DataQualityError`` listing the failed :func:`integrity_checks`, if any."""
    failed_checks = [
        f"{row.check_name} ({row.records})"
        for row in checks_df.collect()
        if not row.passed
    ]
    if failed_checks:
        raise DataQualityError(
            "Cleaned data fails its checks: " + ", ".join(failed_checks)
        )


def _compute_overflow_safe_stat(agg_func: Callable[[Column], Column]) -> Column:
    """Aggregate ``amount``, falling back to scaled values if the sum or squares overflow."""
    amount, scale = F.col("amount"), 2.0**600
    unscaled = agg_func(amount)
    return F.when(F.abs(unscaled) < float("inf"), unscaled).otherwise(
        agg_func(amount / scale) * scale
    )


def _expand_by_stage(df: DataFrame, amount_col: str) -> DataFrame:
    """Emit rows with finite amounts under ``stage`` "raw", and valid rows again under "cleaned"."""
    is_valid = F.col("removal_reason").isNull()
    stages = F.when(is_valid, F.lit(["raw", "cleaned"])).otherwise(F.lit(["raw"]))
    return df.where(is_valid | (F.abs(amount_col) < float("inf"))).withColumn(
        "stage", F.explode(stages)
    )


def describe_amounts(judged: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Compute eight statistics of finite amounts across all currencies, before and after cleaning.

    ``cells`` is an optional ``build_histogram`` result for the amounts by ``removal_reason``.
    """
    # Adding zero normalizes -0.0 to 0.0.
    amounts_df = _expand_by_stage(judged, "amount").select(
        "stage", (F.col("amount") + 0.0).alias("amount")
    )
    if cells is not None:
        # Infinite and finite amounts never share a histogram bin.
        cells = _expand_by_stage(cells, "low")
    basic_stats_df = amounts_df.groupBy("stage").agg(
        *named(
            mean=_compute_overflow_safe_stat(F.avg),
            spread=_compute_overflow_safe_stat(F.stddev_samp),
            low=F.min("amount"),
            high=F.max("amount"),
        )
    )
    probabilities = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    quartiles_df = exact_quantiles(
        amounts_df, ["stage"], "amount", probabilities, cells=cells
    )
    stats_df = combine_by_keys([basic_stats_df, quartiles_df], ["stage"])

    def get_stage_stat(stage: str, name: str):
        value = F.max(F.when(F.col("stage") == stage, F.col(name))).cast("double")
        return F.coalesce(value, F.lit(0.0)) if name == "group_rows" else value

    columns_by_label = {
        "Count": "group_rows",
        "Mean": "mean",
        "Std Dev": "spread",
        "Min": "low",
        "25%": "q1",
        "50% (Median)": "q2",
        "75%": "q3",
        "Max": "high",
    }
    summary_df = stats_df.select(
        explode_variants(
            {"metric": F.lit(label)}
            | {f"{s}_value": get_stage_stat(s, name) for s in ("raw", "cleaned")}
            for label, name in columns_by_label.items()
        )
    )
    return summary_df.withColumns(
        {
            f"{stage}_text": F.coalesce(
                F.format_number(f"{stage}_value", 2), F.lit("NaN")
            )
            for stage in ("raw", "cleaned")
        }
    )


def compare_amount_limits(
    raw_df: DataFrame, limits: Sequence[int] = CANDIDATE_AMOUNT_LIMITS
) -> DataFrame:
    """Compute row retention and DOP metrics for each candidate limit on extreme amounts."""
    amount, is_dop = F.col("amount"), F.col("is_dop")
    amounts_df = flag_invalid_amounts(raw_df).select(
        "amount", (trim_whitespace("moneda") == DOP).alias("is_dop")
    )

    def build_limit_metrics(limit: int):
        is_valid = (amount >= 0) & (amount < float(limit))
        valid_dop_amount = F.when(is_valid & is_dop, amount)
        return {
            "amount_limit": F.lit(limit).cast("bigint"),
            "kept_rows": F.count_if(is_valid),
            "extreme_rows": F.count_if(amount >= float(limit)),
            "dop_rows": F.count(valid_dop_amount),
            "dop_total": F.coalesce(F.sum(valid_dop_amount), F.lit(0.0)),
            "dop_mean": F.avg(valid_dop_amount),
        }

    exploded_limits = F.explode(F.lit(list(limits)).cast("array<bigint>")).alias(
        "amount_limit"
    )
    valid_dop_df = (
        amounts_df.where(is_dop)
        .select("amount", exploded_limits)
        .where(F.when(amount < F.col("amount_limit"), amount >= 0))
    )
    medians_df = exact_median(valid_dop_df, ["amount_limit"], "amount", "dop_median")
    totals_df = amounts_df.select(explode_variants(map(build_limit_metrics, limits)))
    return combine_by_keys([totals_df, medians_df], ["amount_limit"])


def count_errors_by_unit(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count rows by error type per purchasing unit. Unparseable unit codes form one null group."""
    text_cols = [
        "codigo_proceso",
        "codigo_unidad_compra",
        "unidad_compra",
        "fecha_publicacion",
    ]
    invalid_flag_conditions = (
        F.col(name).isNotNull() & notation.flag(name).isNull() for name in FLAG_COLUMNS
    )
    flagged_df = trim_text(
        flag_invalid_amounts(raw_df, rules), [*text_cols, *FLAG_COLUMNS]
    ).select(
        *named(
            unit_code=notation.parse_integer("codigo_unidad_compra"),
            code=null_if_empty("codigo_proceso"),
            name=null_if_empty("unidad_compra"),
            rejected=F.col("removal_reason").isNotNull(),
            bad_date=notation.date(
                "fecha_publicacion", rules.other_date_formats
            ).isNull(),
            bad_flag=reduce(or_, invalid_flag_conditions),
        )
    )
    return flagged_df.groupBy("unit_code").agg(
        *named(
            records=F.count("*"),
            rejected_rows=F.count_if("rejected"),
            bad_date_rows=F.count_if("bad_date"),
            bad_flag_rows=F.count_if("bad_flag"),
            missing_code_rows=F.count("*") - F.count("code"),
            repeated_code_rows=F.count("code") - F.count_distinct("code"),
            unit_names=F.count_distinct("name"),
        )
    )

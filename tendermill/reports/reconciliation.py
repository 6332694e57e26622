"""Reconciliation checks between pipeline layers.

The two sides are compared by aggregation rather than a row-level join, so nulls compare equal and
duplicate rows are partially aggregated before the shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions.amounts import dop_amount, zero_if_null
from tendermill.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    kept,
    nullify_missing_values,
    cast_export,
)
from tendermill.operators.joins import join_lookup_table
from tendermill.operators.measures import evaluate_measures
from tendermill.operators.reshape import (
    unpivot_metrics,
    named,
    combine_by_keys,
    union_by_name,
)
from tendermill.operators.star import StarSchema
from tendermill.reports import cleaned_kpis, star_checks
from tendermill.schema import DATE_PARTS, MONEY_TYPE
from tendermill.session import run_concurrently
from tendermill.sources.scratch import materialize

COMPARED_COLUMNS = ("codigo_proceso", "monto_estimado", "moneda", *DATE_PARTS)

_TRACKED_COLUMNS = {
    "status_changed": "estado_proceso",
    "currency_changed": "moneda",
    "amount_changed": "monto_estimado",
    "date_changed": "fecha_publicacion",
}

# Metric name -> absolute tolerance for differences between layers.
_METRIC_TOLERANCES = {
    "dop_count": 0.01,
    "dop_total": 0.01,
    "dop_mean": 0.01,
    "dop_median": 0.01,
    "dop_share": 0.0001,
}


def _union_sides(**frames: DataFrame) -> DataFrame:
    return union_by_name(
        rows.withColumn("side", F.lit(side)) for side, rows in frames.items()
    )


def _is_side(side: str) -> Column:
    return F.col("side") == side


def _recompute_cleaned_rows(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Recompute the cleaned export as persisted: missing values null, amounts rounded to cents."""
    cleaned = nullify_missing_values(kept(cast_export(raw, rules)))
    return cleaned.withColumn("monto_estimado", F.col("rounded_amount"))


def count_both_sides(
    raw: DataFrame, saved: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count recomputed and persisted rows for each combination of ``COMPARED_COLUMNS`` values."""
    saved_rounded = saved.withColumn(
        "monto_estimado", F.col("monto_estimado").try_cast(MONEY_TYPE)
    )
    rows = _union_sides(
        fresh=_recompute_cleaned_rows(raw, rules).select(*COMPARED_COLUMNS),
        saved=saved_rounded.select(*COMPARED_COLUMNS),
    )
    counts = named(
        fresh_rows=F.count_if(_is_side("fresh")),
        saved_rows=F.count_if(_is_side("saved")),
    )
    return rows.groupBy(*COMPARED_COLUMNS).agg(*counts)


def build_comparison_metrics() -> dict[str, Column]:
    """Build aggregates over :func:`count_both_sides`: row totals and whether the sides match."""
    totals = {
        side: F.coalesce(F.sum(side), F.lit(0)) for side in ("fresh_rows", "saved_rows")
    }
    return totals | {
        "sides_equal": F.count_if(F.col("fresh_rows") != F.col("saved_rows")) == 0
    }


def summarize_comparison(counts: DataFrame) -> DataFrame:
    """Summarize the output of :func:`count_both_sides` in a single row."""
    return counts.agg(*named(**build_comparison_metrics()))


def list_differences(counts: DataFrame) -> DataFrame:
    """Filter the output of :func:`count_both_sides` to rows with mismatched counts."""
    return counts.where(F.col("fresh_rows") != F.col("saved_rows"))


def compare_staging_with_fact(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Find process codes whose row count or DOP total differs; ``finding`` is the first failed check."""
    rows = _union_sides(
        staging=staging.select(
            *named(
                process_code=F.col("codigo_proceso"),
                amount=dop_amount("monto_estimado", "moneda"),
            )
        ),
        fact=fact.select("process_code", dop_amount().alias("amount")),
    )
    sides = ("staging", "fact")
    metrics = {f"{side}_rows": F.count_if(_is_side(side)) for side in sides} | {
        f"{side}_dop_total": zero_if_null(
            F.sum(F.when(_is_side(side), F.col("amount")))
        )
        for side in sides
    }
    finding = (
        F.when(F.col("fact_rows") == 0, "only_staging")
        .when(F.col("staging_rows") == 0, "only_fact")
        .when(F.col("staging_rows") != F.col("fact_rows"), "row_count")
        .when(F.col("staging_dop_total") != F.col("fact_dop_total"), "amount")
    )
    code_stats = rows.groupBy("process_code").agg(*named(**metrics))
    return code_stats.select("process_code", finding.alias("finding"), *metrics).dropna(
        subset="finding"
    )


def capture_changes(
    raw: DataFrame, staging: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Find process codes inserted, deleted or updated in an export relative to staging.

    A code has changed if any status, currency, amount or date appears on only one side. Comparing
    min and max values resolves almost all codes. Only inconclusive codes need a value-by-value
    comparison, and a skewed key's values are never collected into a set.
    """
    code = "codigo_proceso"
    tracked_columns = list(_TRACKED_COLUMNS.values())
    rows = _union_sides(
        new=_recompute_cleaned_rows(raw, rules).select(code, *tracked_columns),
        old=staging.select(code, *tracked_columns),
    )
    rows = rows.dropna(subset=code)
    changes = materialize(
        _classify_changes(_compare_min_max(rows, code)), unsure=F.count_if("unsure")
    )
    confirmed_changes = [changes.frame.where("NOT unsure")]
    if changes.metrics["unsure"]:
        # Materialize these codes separately so the broadcast decision is based on their own size.
        inconclusive_codes = materialize(
            changes.frame.where("unsure").select(code)
        ).frame
        confirmed_changes.append(
            _classify_changes(
                _compare_values(
                    join_lookup_table(rows, inconclusive_codes, [code], "semi"), code
                )
            )
        )
    return union_by_name(confirmed_changes).drop("unsure")


def _compare_min_max(rows: DataFrame, code: str) -> DataFrame:
    """Count each side's rows per code and flag columns whose min, max or null presence differs.

    The result is conclusive unless the code is flagged ``unsure``: a column's statistics match,
    but at least one side has enough rows to contain another value between the min and max.
    """
    aggregates = {"rows": F.count("*")}
    for name in _TRACKED_COLUMNS.values():
        aggregates |= {
            f"least_{name}": F.min(name),
            f"greatest_{name}": F.max(name),
            f"null_{name}": F.bool_or(F.isnull(name)),
        }
    new_stats, old_stats = (
        rows.where(_is_side(side)).groupBy(code).agg(*named(**aggregates)).alias(side)
        for side in ("new", "old")
    )
    counts = {
        f"{side}_rows": F.coalesce(f"{side}.rows", F.lit(0)) for side in ("new", "old")
    }
    change_flags, inconclusive_conditions = {}, []
    for flag, name in _TRACKED_COLUMNS.items():
        stat_columns = (f"{stat}_{name}" for stat in ("least", "greatest", "null"))
        stats_match = F.expr(
            " AND ".join(f"new.{column} <=> old.{column}" for column in stat_columns)
        )
        change_flags[flag] = ~stats_match
        inconclusive_conditions.append(
            stats_match & ~F.expr(f"new.least_{name} <=> new.greatest_{name}")
        )
    is_inconclusive = F.greatest(*inconclusive_conditions) & (
        F.greatest(*counts.values()) > 2
    )
    return new_stats.join(old_stats, code, "full").select(
        code, *named(**change_flags, **counts, unsure=is_inconclusive)
    )


def _compare_values(rows: DataFrame, code: str) -> DataFrame:
    """Compare all values per code. Unlike :func:`_compare_min_max`, this is exact but shuffles every value."""
    tracked_columns = _TRACKED_COLUMNS.values()
    unpivot_expr = F.posexplode(
        F.array(*(F.col(name).cast("string") for name in tracked_columns))
    )
    value_counts = (
        rows.select(code, "side", unpivot_expr.alias("attribute", "value"))
        .groupBy(code, "attribute", "value")
        .agg(*named(new=F.count_if(_is_side("new")), old=F.count_if(_is_side("old"))))
    )
    attribute = F.col("attribute")
    is_unmatched = F.least("new", "old") == 0
    change_flags = {
        flag: F.bool_or(is_unmatched & (attribute == i))
        for i, flag in enumerate(_TRACKED_COLUMNS)
    }
    counts = {
        f"{side}_rows": F.sum(F.when(attribute == 0, F.col(side)))
        for side in ("new", "old")
    }
    return value_counts.groupBy(code).agg(
        *named(**change_flags, **counts, unsure=F.lit(False))
    )


def _classify_changes(comparison: DataFrame) -> DataFrame:
    """Assign each code a ``change_type`` and drop codes confirmed to be unchanged."""
    count_columns = ("new_rows", "old_rows")
    change_type = (
        F.when(F.col("old_rows") == 0, "new")
        .when(F.col("new_rows") == 0, "gone")
        .when(F.greatest(*_TRACKED_COLUMNS), "changed")
    )
    on_both_sides = F.least(*count_columns) > 0
    change_flags = {
        name: F.when(on_both_sides, F.col(name)) for name in _TRACKED_COLUMNS
    }
    return comparison.select(
        "codigo_proceso",
        *named(change_type=change_type, **change_flags),
        *count_columns,
        "unsure",
    ).where("change_type IS NOT NULL OR unsure")


def _unpivot_layer_metrics(
    metrics: DataFrame, name: str, overrides: Mapping[str, Column]
) -> DataFrame:
    values = {
        metric: overrides.get(metric, F.col(metric)).cast("double")
        for metric in _METRIC_TOLERANCES
    }
    return metrics.select(unpivot_metrics("metric", name, values))


def compare_layers(cleaned: DataFrame, star: StarSchema) -> DataFrame:
    """Reconcile the five DOP metrics across the cleaned data, the fact table and the measures.

    Count semantics differ by layer: the first two count rows, while measures count distinct codes.
    """

    def compute_fact_metrics() -> DataFrame:
        dop_count = F.col("dop_rows")
        overrides = {
            "dop_count": dop_count,
            "dop_share": F.try_divide(dop_count, F.lit(star.fact.count())),
        }
        return _unpivot_layer_metrics(
            star_checks.dop_figures(star.fact), "star_value", overrides
        )

    def compute_measure_metrics() -> DataFrame:
        metrics = evaluate_measures(
            star, ["dop_processes", *list(_METRIC_TOLERANCES)[1:]]
        )
        return _unpivot_layer_metrics(
            metrics, "measure_value", {"dop_count": F.col("dop_processes")}
        )

    layers = run_concurrently(
        cleaned.sparkSession,
        {
            "cleaned_value": lambda: _unpivot_layer_metrics(
                cleaned_kpis.compute_dop_metrics(cleaned), "cleaned_value", {}
            ),
            "star_value": compute_fact_metrics,
            "measure_value": compute_measure_metrics,
        },
    )
    tolerances = F.create_map(
        *(F.lit(part) for entry in _METRIC_TOLERANCES.items() for part in entry)
    )
    all_non_null = F.size(F.array_compact(F.array(*layers))) == len(layers)
    within_tolerance = (
        F.greatest(*layers) - F.least(*layers) < tolerances[F.col("metric")]
    )
    return combine_by_keys(list(layers.values()), ["metric"]).withColumn(
        "agrees", all_non_null & within_tolerance
    )

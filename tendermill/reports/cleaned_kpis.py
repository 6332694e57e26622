"""KPIs for the cleaned export, based on row counts and unrounded amounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions import notation
from tendermill.functions.amounts import DOP, dop_amount
from tendermill.operators.cleaning import filter_by_currency
from tendermill.operators.quantiles import exact_median
from tendermill.operators.ranking import (
    build_frequency_order,
    rank_by_frequency,
    get_top_n,
)
from tendermill.operators.reshape import (
    unpivot_metrics,
    named,
    explode_variants,
    row_count,
    combine_by_keys,
)
from tendermill.sources.scratch import materialize

_FLAG_METRICS = {
    "Processes marked for MiPyMEs": "dirigido_mipymes",
    "Processes marked for MiPyMEs women": "dirigido_mipymes_mujeres",
    "Green-purchase records": "compra_verde",
    "Joint-purchase records": "compra_conjunta",
}


def summarize_currencies(
    cleaned: DataFrame, histogram_df: DataFrame | None = None
) -> DataFrame:
    """Return row count, total, mean and median per currency, unconverted and ranked by row count.

    ``histogram_df`` is an optional ``build_histogram`` result for the amounts by currency.
    """
    totals_df = cleaned.groupBy("moneda").agg(
        *named(
            records=F.count("*"),
            total_amount=F.sum("monto_estimado"),
            average_amount=F.avg("monto_estimado"),
        )
    )
    medians_df = exact_median(
        cleaned, ["moneda"], "monto_estimado", "median_amount", histogram_df
    )
    return rank_by_frequency(
        combine_by_keys([totals_df, medians_df], ["moneda"]), "records", "moneda"
    )


def _build_dop_metric_columns(
    total_rows: Column, dop_count: Column, dop_total: Column
) -> list[Column]:
    return named(
        rows=total_rows,
        dop_count=dop_count,
        dop_share=F.coalesce(F.try_divide(dop_count, total_rows), F.lit(0.0)),
        dop_total=F.coalesce(dop_total, F.lit(0.0)),
        dop_mean=F.try_divide(dop_total, dop_count),
    )


def compute_dop_metrics(
    cleaned: DataFrame, currencies: DataFrame | None = None
) -> DataFrame:
    """Return one row with the overall ``rows`` and the DOP count, share, total, mean and median.

    Pass ``currencies`` from :func:`summarize_currencies` to avoid scanning ``cleaned``.
    """
    if currencies is None:
        amount = dop_amount("monto_estimado", "moneda")
        totals_df = cleaned.agg(
            *_build_dop_metric_columns(F.count("*"), F.count(amount), F.sum(amount))
        )
        dop_df = filter_by_currency(cleaned, column="moneda")
        median_df = exact_median(dop_df, [], "monto_estimado", "dop_median")
    else:
        dop_count = row_count("records", F.col("moneda") == DOP)
        dop_total = F.sum(dop_amount("total_amount", "moneda"))
        totals_df = currencies.agg(
            *_build_dop_metric_columns(row_count("records"), dop_count, dop_total)
        )
        median_df = filter_by_currency(currencies, column="moneda").selectExpr(
            "median_amount AS dop_median"
        )
    return combine_by_keys([totals_df, median_df])


def executive_kpis(
    cleaned: DataFrame, raw_rows: int, currencies: DataFrame | None = None
) -> DataFrame:
    """Derive the eight KPIs from :func:`compute_dop_metrics`. Share and retention are fractions."""
    metrics = {
        "Cleaned records": F.col("rows"),
        "DOP records": F.col("dop_count"),
        "DOP record share": F.col("dop_share"),
        "Total DOP estimated amount": F.col("dop_total"),
        "Average DOP estimated amount": F.col("dop_mean"),
        "Median DOP estimated amount": F.col("dop_median"),
        "DOP mean / median ratio": F.try_divide("dop_mean", "dop_median"),
        "ETL retention": F.col("rows") / max(raw_rows, 1),
    }
    values = {label: metric.cast("double") for label, metric in metrics.items()}
    return compute_dop_metrics(cleaned, currencies).select(
        unpivot_metrics("metric", "value", values)
    )


def profile_procurement(cleaned: DataFrame) -> DataFrame:
    """Count distinct units, modalities and statuses, and report rows and share per policy flag."""
    dimension_cols = {
        "Purchasing units": notation.parse_integer("codigo_unidad_compra"),
        "Procurement modalities": F.col("modalidad"),
        "Process statuses": F.col("estado_proceso"),
    }
    group_counts_df = cleaned.groupBy(
        "codigo_unidad_compra", "modalidad", "estado_proceso"
    ).agg(
        F.count("*").alias("rows"),
        *(F.count_if(flag).alias(flag) for flag in _FLAG_METRICS.values()),
    )
    null_share = F.lit(None).cast("double")
    metrics = [
        (label, F.count_distinct(column), null_share)
        for label, column in dimension_cols.items()
    ]
    metrics += [
        (
            label,
            F.coalesce(F.sum(flag), F.lit(0)),
            F.try_divide(F.sum(flag), F.sum("rows")),
        )
        for label, flag in _FLAG_METRICS.items()
    ]
    return group_counts_df.select(
        explode_variants(
            {"metric": F.lit(label), "records": count, "share": share}
            for label, count, share in metrics
        )
    )


def leading_modalities(cleaned: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the top three modalities by row count, including null, and their combined share.

    For pre-aggregated input, ``weight`` names the column holding each group's row count.
    """
    counts_df = cleaned.groupBy("modalidad").agg(row_count(weight).alias("records"))
    materialized = materialize(counts_df, all_rows=F.sum("records"))
    share = F.sum("records").over(Window.partitionBy()) / F.lit(
        materialized.metrics["all_rows"]
    )
    top_modalities_df = get_top_n(
        materialized.frame, build_frequency_order("records", "modalidad"), 3
    )
    return top_modalities_df.select(
        "position", "modalidad", "records", share.alias("top3_share")
    )

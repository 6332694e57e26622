"""Dashboard queries that evaluate the shared measures with each page's groupings and filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.operators.measures import evaluate_measures, evaluate_measures_by_level
from tendermill.operators.reshape import named
from tendermill.operators.star import StarSchema
from tendermill.sources.scratch import materialize

CORE_MEASURES = (
    "total_processes",
    "dop_total",
    "dop_mean",
    "dop_median",
    "dop_share",
    "mipymes_share",
)
FLAG_MEASURES = (
    "mipymes_processes",
    "mipymes_women_processes",
    "green_processes",
    "joint_processes",
)

_PROCESS_COUNT_ALIAS = {"total_processes": "processes"}


def yearly_kpis(star: StarSchema) -> DataFrame:
    """Return the fact row count, distinct process count and DOP total per publication year."""
    yearly_df = evaluate_measures(
        star, ["records", "total_processes", "dop_total"], by=["pub_year"]
    )
    return yearly_df.withColumnsRenamed({"records": "fact_rows"} | _PROCESS_COUNT_ALIAS)


def build_overview(star: StarSchema) -> DataFrame:
    """Compute all ten measures overall and for each year, modality, status and unit with facts."""
    slices = {
        "year": "pub_year",
        "modality": "modality_name",
        "status": "status_name",
        "unit": "unit_code",
    }
    grouping_sets = {"total": []} | {
        name: [attribute] for name, attribute in slices.items()
    }
    measures = [*CORE_MEASURES, *FLAG_MEASURES]
    member = F.coalesce(
        *(F.col(attribute).cast("string") for attribute in slices.values())
    )
    return (
        evaluate_measures_by_level(star, measures, grouping_sets)
        .where(F.col("total_processes") > 0)
        .select(*named(slice=F.col("level"), member=member), *measures)
    )


def summarize_modality_volumes(star: StarSchema) -> DataFrame:
    """Summarize volume and share of all processes by modality and by exception type within it."""
    hierarchy = ["modality_name", "exception_type"]
    grouping_sets = {"total": [], "modality": hierarchy[:1], "exception": hierarchy}
    measures_df = evaluate_measures_by_level(
        star, ["records", "total_processes", "dop_total"], grouping_sets
    )
    materialized = materialize(
        measures_df.withColumnsRenamed(_PROCESS_COUNT_ALIAS),
        all_codes=F.max("processes"),
    )
    share = F.try_divide("processes", F.lit(materialized.metrics["all_codes"])).alias(
        "process_share"
    )
    volumes_df = materialized.frame.where(F.col("level") != "total")
    return volumes_df.select(
        "level", *hierarchy, "records", "processes", share, "dop_total"
    )


def summarize_status_by_currency(star: StarSchema) -> DataFrame:
    """Count rows and processes by status and currency, with subtotals and a grand total."""
    grouping_sets = {
        "cell": ["status_name", "currency"],
        "status": ["status_name"],
        "currency": ["currency"],
        "total": [],
    }
    counts_df = evaluate_measures_by_level(
        star, ["records", "total_processes"], grouping_sets
    )
    subtotal_flags = named(
        all_statuses=F.col("level").isin("currency", "total"),
        all_currencies=F.col("level").isin("status", "total"),
    )
    return counts_df.select(*subtotal_flags, *counts_df.columns[1:]).withColumnsRenamed(
        _PROCESS_COUNT_ALIAS
    )


def build_calendar_drilldown(star: StarSchema) -> DataFrame:
    """Compute volume, DOP amounts and MiPyMEs share overall and by year, quarter and month."""
    hierarchy = ["pub_year", "pub_quarter", "pub_month"]
    grouping_sets = {
        "total": [],
        "year": hierarchy[:1],
        "quarter": hierarchy[:2],
        "month": hierarchy,
    }
    measures = ["total_processes", "dop_total", "dop_median", "mipymes_share"]
    measures_df = evaluate_measures_by_level(star, measures, grouping_sets).fillna(
        {"mipymes_share": 0.0}
    )
    return measures_df.withColumnsRenamed(_PROCESS_COUNT_ALIAS)

"""Exploration job: profile an export, audit the cleaning step and report summary KPIs."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.errors import DataQualityError
from tendermill.functions.text import trim_whitespace
from tendermill.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    flag_invalid_amounts,
    kept,
    cast_export,
)
from tendermill.operators.joins import join_lookup_table
from tendermill.operators.quantiles import build_histogram
from tendermill.operators.reshape import named
from tendermill.plans.clean_export import read_cleaned, read_export
from tendermill.reports import cleaned_kpis, cleaning_audit, profiling, reconciliation
from tendermill.schema import FLAG_COLUMNS
from tendermill.session import run_concurrently
from tendermill.sources.files import Location
from tendermill.sources.scratch import Saved, materialize
from tendermill.sources.tables import Table

log = logging.getLogger(__name__)

ReportSections = dict[str, Callable[[], DataFrame]]

# Columns required by the report sections that read the cleaned data.
_REPORT_COLUMNS = (
    "codigo_proceso",
    "codigo_unidad_compra",
    "modalidad",
    "estado_proceso",
    "moneda",
    "monto_estimado",
    *FLAG_COLUMNS,
    "removal_reason",
)


def explore_export(
    spark: SparkSession,
    export_path: str,
    output_path: str,
    sample_path: str | None = None,
    cleaned_path: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Write each report section as a table under ``output_path`` and return them by name.

    Falls back to the sample if the full export is missing. If the full export has existing cleaned
    output at ``cleaned_path``, that output is reconciled against freshly cleaned data. With
    ``strict``, the checks are written first and any failure aborts the job, leaving previously
    published KPIs unchanged.
    """
    candidates = [path for path in (export_path, sample_path) if path]
    source = next((path for path in candidates if Location(spark, path).exists()), None)
    if source is None:
        raise FileNotFoundError(f"No export found at {' or '.join(candidates)}")
    if source != export_path:
        log.warning(
            "%s is absent, so all figures describe the sample %s", export_path, source
        )

    raw_df = read_export(spark, source)
    typed = _save_typed(raw_df, rules)
    checks = _build_check_sections(typed, rules)
    if (
        source == export_path
        and cleaned_path
        and Location(spark, cleaned_path).exists()
    ):
        saved_df = read_cleaned(spark, cleaned_path)
        counts = reconciliation.count_both_sides(raw_df, saved_df, rules)
        checks["saved_comparison"] = partial(
            reconciliation.summarize_comparison, counts
        )

    def write_section(name: str, build_section: Callable[[], DataFrame]) -> DataFrame:
        table = Table(spark, f"{output_path}/{name}")
        table.replace(build_section(), source=source)
        return table.read()

    prechecks = checks if strict else {}
    report = run_concurrently(
        spark,
        {name: partial(write_section, name, prechecks[name]) for name in prechecks},
    )
    if strict:
        cleaning_audit.require_checks_passed(report["integrity_checks"])
        if (
            "saved_comparison" in report
            and not report["saved_comparison"].first().sides_equal
        ):
            raise DataQualityError(
                f"{cleaned_path} differs from a fresh cleaning of {source}"
            )
    sections = _build_report_sections(raw_df, typed, rules) | checks
    remaining = {
        name: partial(write_section, name, sections[name])
        for name in sections
        if name not in prechecks
    }
    return run_concurrently(spark, remaining) | report


def run_strict_exploration(
    spark: SparkSession, export_path: str, output_path: str
) -> dict:
    """Run the job in strict mode and summarize the saved checks, plus the KPIs if they passed."""

    def read_section(section: str) -> DataFrame:
        return Table(spark, f"{output_path}/{section}").read()

    kpis = {}
    try:
        explore_export(spark, export_path, output_path, strict=True)
        kpis = dict(read_section("executive_kpis").collect())
    except DataQualityError as error:
        log.warning("No KPIs were published for %s: %s", export_path, error)
    violations = dict(
        read_section("integrity_checks").select("check_name", "records").collect()
    )
    return {
        "cleaned_rows": read_section("amount_quality").first().cleaned_rows,
        "duplicate_codes": violations["Duplicated process codes"],
        "null_codes": violations["Null process codes"],
        "failed_checks": ", ".join(
            sorted(name for name in violations if violations[name])
        ),
        "published": bool(kpis),
        "dop_rows": int(kpis["DOP records"]) if kpis else None,
        "dop_total": kpis.get("Total DOP estimated amount"),
        "dop_median": kpis.get("Median DOP estimated amount"),
    }


def drop_null_and_duplicate_codes(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop valid rows whose process code is null or shared with another valid row.

    Rows rejected by the cleaning rules pass through unchanged.
    """
    flagged_df = flag_invalid_amounts(raw_df, rules).withColumn(
        "code", trim_whitespace("codigo_proceso")
    )
    duplicates_df = materialize(
        kept(flagged_df).groupBy("code").count().where("count > 1")
    ).frame
    has_unique_code = F.col("code").isNotNull() & F.col("count").isNull()
    joined_df = join_lookup_table(flagged_df, duplicates_df, ["code"])
    return joined_df.where(
        has_unique_code | F.col("removal_reason").isNotNull()
    ).select(*raw_df.columns)


def _save_typed(raw_df: DataFrame, rules: CleaningRules) -> Saved:
    """Cast and materialize all rows, collecting the amount count metrics in the same pass.

    Every row retains its raw currency and modality. Rejected rows also retain their raw process
    code and amount.
    """
    raw_values = F.struct("codigo_proceso", "monto_estimado", "moneda", "modalidad")
    typed_df = cast_export(raw_df.withColumn("written", raw_values), rules).select(
        *_REPORT_COLUMNS,
        *named(
            written=F.when(F.col("removal_reason").isNotNull(), F.col("written")),
            written_currency=F.col("written.moneda"),
            written_modality=F.col("written.modalidad"),
        ),
    )
    return materialize(
        typed_df,
        **cleaning_audit.build_amount_count_metrics(F.col("monto_estimado"), rules),
    )


def _judged(typed: Saved) -> DataFrame:
    return typed.frame.selectExpr(
        "written.*", "monto_estimado AS amount", "removal_reason"
    )


def _build_check_sections(typed: Saved, rules: CleaningRules) -> ReportSections:
    """Build the data quality sections that a strict run writes before deciding to continue."""
    cleaned_df = kept(typed.frame)
    flagged_df = _judged(typed)
    return {
        "amount_quality": partial(
            cleaning_audit.amount_quality, flagged_df, rules, typed.metrics
        ),
        "integrity_checks": partial(cleaning_audit.integrity_checks, cleaned_df, rules),
    }


def _build_report_sections(
    raw_df: DataFrame, typed: Saved, rules: CleaningRules
) -> ReportSections:
    """Build the profiling, audit and KPI sections.

    A shared histogram provides both the counts and the first pass of the quantile calculations.
    """
    cleaned_df = kept(typed.frame)
    flagged_df = _judged(typed)
    group_columns = [
        "removal_reason",
        "moneda",
        "modalidad",
        "written_currency",
        "written_modality",
    ]
    histogram_df = materialize(
        build_histogram(typed.frame, group_columns, "monto_estimado")
    ).frame
    raw_counts_df = histogram_df.selectExpr(
        "written_currency moneda", "written_modality modalidad", "rows"
    )
    currencies_df = cleaned_kpis.summarize_currencies(cleaned_df, kept(histogram_df))
    return {
        "executive_kpis": partial(
            cleaned_kpis.executive_kpis, cleaned_df, typed.rows, currencies_df
        ),
        "column_profile": partial(profiling.profile_columns, raw_df),
        "amount_statistics": partial(
            cleaning_audit.describe_amounts, flagged_df, histogram_df
        ),
        "currency_summary": lambda: currencies_df,
        "shape": partial(profiling.shape, raw_df, typed.rows),
        "preview": partial(profiling.preview, raw_df),
        "date_range": partial(profiling.date_range, raw_df, rules),
        "currency_counts": partial(
            profiling.count_values, raw_counts_df, "moneda", "rows"
        ),
        "top_modalities": partial(
            profiling.top_values, raw_counts_df, "modalidad", weight="rows"
        ),
        "removal_reasons": partial(
            cleaning_audit.count_removal_reasons, histogram_df, "rows"
        ),
        "rejected_sample": partial(cleaning_audit.first_rejected, flagged_df),
        "procurement_profile": partial(cleaned_kpis.profile_procurement, cleaned_df),
        "modality_concentration": partial(
            cleaned_kpis.leading_modalities, kept(histogram_df), "rows"
        ),
    }

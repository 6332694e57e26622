"""Test the exploration job's report sections and scan reuse. The invalid rows are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tendermill.errors import DataQualityError
from tendermill.operators.cleaning import CleaningRules, clean, flag_invalid_amounts
from tendermill.plans.explore_export import explore_export
from tendermill.reports import cleaned_kpis, cleaning_audit, profiling
from tendermill.schema import SOURCE_COLUMNS
from tendermill.sources.dataset import EXPORT_TABLE
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_same_rows
from tests.rows import frame, raw_row

# This limit falls inside a bin of the amount histogram.
RULES = CleaningRules(amount_limit=5000, other_date_formats=("dd/MM/yyyy",))

EDGE_CASE_ROWS = [
    dict.fromkeys(SOURCE_COLUMNS),
    dict.fromkeys(SOURCE_COLUMNS) | {"monto_estimado": "3"},
    dict.fromkeys(SOURCE_COLUMNS, "") | {"monto_estimado": "4"},
    raw_row(moneda=" DOP", modalidad="Subasta ", fecha_publicacion="01/02/1999"),
    *(
        raw_row(monto_estimado=text)
        for text in ("-0", "0", "4999", "5000", "inf", "-inf", "x")
    ),
]

EXPORT_FACTORIES = {
    "odd": lambda spark: frame(
        spark,
        EXPORT_TABLE,
        [*generate_edge_case_tables()[EXPORT_TABLE], *EDGE_CASE_ROWS * 2],
    ),
    "empty": lambda spark: frame(spark, EXPORT_TABLE, []),
    "numbered currencies": lambda spark: frame(
        spark, EXPORT_TABLE, [raw_row(moneda=code) for code in ("9", "10", None)]
    ).selectExpr("int(moneda) AS moneda", "* EXCEPT (moneda)"),
}


def saved(df: DataFrame, directory: Path) -> str:
    """Write a single Parquet file, so doubles are summed in a fixed order, and return the path."""
    path = str(directory / "export.parquet")
    df.coalesce(1).write.parquet(path)
    return path


@pytest.fixture
def full_scans(monkeypatch) -> list[int]:
    """Record how many times each Parquet write's plan scans the raw or typed export."""
    scan_counts = []
    original_write = DataFrameWriter.parquet

    def count_scans_and_write(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().optimizedPlan().toString()
        scan_counts.append(plan.count(" Relation [codigo_proceso"))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_scans_and_write)
    return scan_counts


@pytest.mark.parametrize("export", EXPORT_FACTORIES)
def test_each_section_matches_standalone_report(spark, tmp_path, export):
    path = saved(EXPORT_FACTORIES[export](spark), tmp_path)
    raw_df = spark.read.parquet(path)
    cleaned_df = clean(raw_df, RULES)
    flagged_df = flag_invalid_amounts(raw_df, RULES)
    expected = {
        "executive_kpis": cleaned_kpis.executive_kpis(cleaned_df, raw_df.count()),
        "column_profile": profiling.profile_columns(raw_df),
        "amount_statistics": cleaning_audit.describe_amounts(flagged_df),
        "currency_summary": cleaned_kpis.summarize_currencies(cleaned_df),
        "shape": profiling.shape(raw_df),
        "preview": profiling.preview(raw_df),
        "date_range": profiling.date_range(raw_df, RULES),
        "currency_counts": profiling.count_values(raw_df, "moneda"),
        "top_modalities": profiling.top_values(raw_df, "modalidad"),
        "amount_quality": cleaning_audit.amount_quality(flagged_df, RULES),
        "removal_reasons": cleaning_audit.count_removal_reasons(flagged_df),
        "rejected_sample": cleaning_audit.first_rejected(flagged_df),
        "integrity_checks": cleaning_audit.integrity_checks(cleaned_df, RULES),
        "procurement_profile": cleaned_kpis.profile_procurement(cleaned_df),
        "modality_concentration": cleaned_kpis.leading_modalities(cleaned_df),
    }
    sections = explore_export(spark, path, str(tmp_path / "report"), rules=RULES)
    assert sections.keys() == expected.keys()
    for name, section_df in sections.items():
        assert section_df.dtypes == expected[name].dtypes, name
        assert_same_rows(section_df, expected[name])


def test_successful_run_reuses_scans_across_sections(spark, tmp_path, full_scans):
    rows = [raw_row(codigo_proceso=code) for code in "AB"]
    path = saved(frame(spark, EXPORT_TABLE, rows), tmp_path)
    explore_export(spark, path, str(tmp_path / "report"), strict=True)
    assert 0 < sum(full_scans) <= 12


def test_failed_run_scans_only_for_casting_and_validation(spark, tmp_path, full_scans):
    path = saved(frame(spark, EXPORT_TABLE, [raw_row()] * 2), tmp_path)
    with pytest.raises(DataQualityError, match="Duplicated"):
        explore_export(spark, path, str(tmp_path / "report"), strict=True)
    assert 0 < sum(full_scans) <= 2

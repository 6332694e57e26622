"""Tests comparing reports with hand-computed results and approximations with exact values."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from statistics import mean, stdev

import numpy as np
import pytest

from tendermill.errors import DataQualityError
from tendermill.operators.cleaning import clean, flag_invalid_amounts
from tendermill.operators.exchange import ExchangeRates
from tendermill.operators.star import StarSchema
from tendermill.plans import queries as jobs
from tendermill.plans.clean_export import clean_export, read_export, write_sample
from tendermill.plans.explore_export import explore_export
from tendermill.reports import (
    amounts,
    calendar,
    cleaning_audit,
    conversion,
    profiling,
    queries,
    reconciliation,
    star_checks,
    units,
)
from tendermill.reports.cleaning_audit import integrity_checks, require_checks_passed
from tendermill.schema import FACT_TABLE, MODALITY_TABLE, SOURCE_COLUMNS, STAGING_TABLE
from tendermill.sources.dataset import EXPORT_TABLE, FX_RATES_TABLE
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.rows import (
    collect_sorted_values,
    fact_row,
    frame,
    raw_row,
    staging_row,
    write_csv_file,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, empty_dir) -> str:
    data_dirs = {
        "sample": str(data_root / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def make_star(spark, facts: list[dict]) -> StarSchema:
    modalities_df = frame(spark, MODALITY_TABLE, [(1, "Subasta", "Ninguna")])
    return StarSchema(
        {FACT_TABLE: frame(spark, FACT_TABLE, facts), MODALITY_TABLE: modalities_df}
    )


def test_percentages_round_half_even_in_profiles_and_half_up_in_shares(spark):
    df = spark.range(800).selectExpr("nullif(id, 0) AS id")
    assert profiling.profile_columns(df).first().null_pct == Decimal("0.12")
    facts_df = frame(
        spark, FACT_TABLE, [fact_row(n, is_mipymes=n == 0) for n in range(800)]
    )
    shares_df = star_checks.flag_shares(star_checks.aggregate_fact_stats(facts_df))
    assert shares_df.first().mipymes_share_pct == Decimal("0.13")


def test_null_process_codes_count_as_duplicates_and_fail_strict_check(spark):
    rows = [raw_row(codigo_proceso=code) for code in ("A", " A", None, None, "")]
    message = r"Duplicated process codes \(2\), Null process codes \(2\)$"
    with pytest.raises(DataQualityError, match=message):
        require_checks_passed(integrity_checks(clean(frame(spark, EXPORT_TABLE, rows))))
    require_checks_passed(integrity_checks(clean(frame(spark, EXPORT_TABLE, rows[:1]))))


def test_integrity_checks_detect_invalid_amounts(spark):
    rows = [
        staging_row(codigo_proceso=str(n), monto_estimado=n)
        for n in (-1, None, 10**11, 0)
    ]
    assert collect_sorted_values(
        cleaning_audit.integrity_checks(frame(spark, STAGING_TABLE, rows)), "records"
    ) == [
        0,
        0,
        1,
        1,
        1,
    ]


def test_amount_statistics_match_numpy(spark, data_dir):
    finite_rows = fetch_sql_rows(
        data_dir, "SELECT amount, kept FROM $trimmed_export WHERE isfinite(amount)"
    )
    stats_df = queries.describe_raw_vs_clean(spark, data_dir)
    stats_by_metric = {row.metric: row for row in stats_df.collect()}
    for stage in ("raw", "cleaned"):
        values = [
            amount for amount, is_valid in finite_rows if is_valid or stage == "raw"
        ]
        expected = [0.0] + [None] * 7
        if values:
            moments = [len(values), np.mean(values), np.std(values, ddof=1)]
            expected = map(
                float, [*moments, *np.quantile(values, [0, 0.25, 0.5, 0.75, 1])]
            )
        metrics = [
            "Count",
            "Mean",
            "Std Dev",
            "Min",
            "25%",
            "50% (Median)",
            "75%",
            "Max",
        ]
        actual = [
            (metric, row[f"{stage}_value"]) for metric, row in stats_by_metric.items()
        ]
        assert_same_rows(actual, zip(metrics, expected))
    for row in stats_by_metric.values():
        value = row.cleaned_value
        assert row.cleaned_text == ("NaN" if value is None else f"{value:,.2f}")


def test_stddev_of_single_amount_is_reported_as_nan(spark):
    raw_df = flag_invalid_amounts(
        frame(spark, EXPORT_TABLE, [raw_row(monto_estimado="1234.5")])
    )
    formatted = dict(
        cleaning_audit.describe_amounts(raw_df).select("metric", "raw_text").collect()
    )
    assert (formatted["Std Dev"], formatted["Max"]) == ("NaN", "1,234.50")


@pytest.mark.parametrize("values", [[1, 2, 1e160], [1.5e308, 1.7e308, 1.6e308]])
def test_mean_and_stddev_do_not_overflow_on_large_amounts(spark, values):
    raw_df = flag_invalid_amounts(
        frame(spark, EXPORT_TABLE, [raw_row(monto_estimado=str(n)) for n in values])
    )
    stats = dict(
        cleaning_audit.describe_amounts(raw_df).select("metric", "raw_value").collect()
    )
    assert [stats["Mean"], stats["Std Dev"]] == pytest.approx(
        [mean(values), stdev(values)]
    )


def test_mean_to_median_ratio_is_null_when_median_is_zero(spark):
    facts_df = frame(
        spark,
        FACT_TABLE,
        [fact_row(n, amount) for n, amount in enumerate(["0", "0", "9"])],
    )
    assert tuple(star_checks.dop_figures(facts_df).first()) == (
        3,
        Decimal(9),
        3.0,
        0.0,
        None,
    )


@pytest.mark.parametrize(
    ("saved", "equal"),
    [(["2", "1"], True), (["1", "2", "2"], False), (["1", "2.01"], False)],
    ids=["reordered", "one more copy", "one cent"],
)
def test_saved_rows_are_compared_as_a_multiset(spark, saved, equal):
    raw_df = frame(
        spark, EXPORT_TABLE, [raw_row(monto_estimado=amount) for amount in ("1", "2")]
    )
    saved_df = frame(
        spark,
        STAGING_TABLE,
        [staging_row(monto_estimado=Decimal(text)) for text in saved],
    )
    summary_df = reconciliation.summarize_comparison(
        reconciliation.count_both_sides(raw_df, saved_df)
    )
    assert tuple(summary_df.first()) == (2, len(saved), equal)


def test_amount_equal_to_upper_fence_is_not_an_outlier(spark):
    facts = [
        fact_row(10 * year + n, amount, pub_year=year)
        for year, max_amount in [(1, "0.90"), (2, "0.91")]
        for n, amount in enumerate(["0.10", "0.10", "0.20", "0.30", max_amount])
    ]
    assert collect_sorted_values(
        amounts.find_outliers(make_star(spark, facts)), "estimated_amount"
    ) == [Decimal("0.91")]


def test_process_code_expires_from_trailing_window_after_90_days(spark):
    publications = [(0, "A"), (10, "A"), (89, "B"), (99, "B"), (100, "C")]
    facts = [
        fact_row(
            day, process_code=code, publication_date=date(2025, 1, 1) + timedelta(day)
        )
        for day, code in publications
    ]
    activity_df = units.compute_trailing_activity(
        frame(spark, FACT_TABLE, facts)
    ).orderBy("publication_date")
    actual = activity_df.select("trailing_rows", "trailing_processes").collect()
    assert list(map(tuple, actual)) == [(1, 1), (2, 1), (3, 2), (3, 2), (3, 2)]


def test_fx_conversion_uses_latest_valid_rate_regardless_of_age(spark):
    quotes = [
        (1, "USD", date(900, 1, 15), Decimal(50)),
        (2, "USD", date(2025, 5, 20), Decimal(60)),
        (3, "USD", date(2025, 5, 20), Decimal("0.5")),
        (4, "USD", date(2025, 5, 21), Decimal(0)),
    ]
    dates = [date(900, 1, 14), date(2025, 5, 19), date(2025, 5, 20), date.max, None]
    facts = [
        fact_row(n, "-0.01", currency="USD", publication_date=d)
        for n, d in enumerate(dates)
    ]
    rates = ExchangeRates(frame(spark, FX_RATES_TABLE, quotes))
    converted_df = conversion.convert_facts(
        frame(spark, FACT_TABLE, facts), rates
    ).orderBy("fact_id")
    expected = [None, Decimal("-0.50"), Decimal("-0.01"), Decimal("-0.01"), None]
    assert [row.amount_dop for row in converted_df.collect()] == expected


def test_month_spine_has_no_gaps_for_very_old_dates(spark):
    dates = [date(999, 11, 30), date(1000, 2, 1)]
    star = make_star(
        spark, [fact_row(n, publication_date=day) for n, day in enumerate(dates)]
    )
    months = calendar.compute_time_intelligence(star).orderBy("month_start").collect()
    assert [row.processes for row in months] == [1, 0, 0, 1]
    assert months[0].month_start == date(999, 11, 1)


def count_column_values(data_dir: str) -> dict[str, Counter]:
    rows = fetch_sql_rows(data_dir, "FROM raw_processes")
    return {
        name: Counter(row[n] for row in rows) for n, name in enumerate(SOURCE_COLUMNS)
    }


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_approx_cardinalities_are_within_tolerance(spark, data_dir):
    counts = count_column_values(data_dir)
    estimates = queries.approx_column_cardinalities(spark, data_dir).collect()
    assert [row.column_name for row in estimates] == list(SOURCE_COLUMNS)
    for name, non_null_count, estimate in estimates:
        assert non_null_count == counts[name].total() - counts[name][None]
        assert is_within_tolerance(estimate, len(counts[name].keys() - {None}))


def test_approx_frequent_values_include_all_heavy_hitters_and_no_rare_values(
    spark, data_dir
):
    frequent = queries.approx_frequent_values(spark, data_dir)
    estimates = {row[:2]: row[2] for row in frequent.collect()}
    counts = count_column_values(data_dir)
    row_count = counts["url"].total()
    for (name, value), estimate in estimates.items():
        assert value is not None and counts[name][value] >= 0.005 * row_count
        assert abs(estimate - counts[name][value]) <= 0.005 * row_count
    frequent = {
        (name, v)
        for name in counts
        for v, n in counts[name].items()
        if n >= 0.01 * row_count
    }
    assert {pair for pair in frequent if pair[1] is not None} <= set(estimates)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    groups = defaultdict(list)
    sql = "SELECT currency, pub_year, estimated_amount FROM fact_procurement"
    for currency, year, amount in fetch_sql_rows(data_dir, sql):
        if amount is not None:
            groups[currency, year].append(float(amount))
    estimates = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(groups)
    for currency, year, percentile, row_count, estimate in estimates:
        values = np.array(groups[currency, year])
        quantile = percentile / 100
        assert row_count == len(values) and values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= (quantile + 0.005) * row_count + 1
        assert (values <= estimate).sum() >= (quantile - 0.005) * row_count - 1


def test_approx_process_counts_are_within_tolerance_at_every_rollup_level(
    spark, data_dir
):
    exact = fetch_sql_rows(data_dir, "FROM $exact_process_counts")
    estimates = {
        row[:4]: row[4] for row in jobs.approx_process_counts(spark, data_dir).collect()
    }
    assert set(estimates) == {row[:4] for row in exact}
    assert all(is_within_tolerance(estimates[row[:4]], row[4]) for row in exact)


def test_review_sample_approximates_export_distribution(spark, data_dir):
    export = fetch_sql_rows(data_dir, "FROM raw_processes")
    sample = list(map(tuple, jobs.review_sample(spark, data_dir).collect()))
    assert len(sample) == min(1000, len(export)) and Counter(sample) <= Counter(export)
    for index in map(
        SOURCE_COLUMNS.index, ("modalidad", "moneda", "codigo_unidad_compra")
    ):
        sample_counts = Counter(row[index] for row in sample)
        for value, count in Counter(row[index] for row in export).items():
            assert math.isclose(
                sample_counts[value] / len(sample), count / len(export), abs_tol=0.07
            )


def test_exploration_falls_back_to_sample_when_export_is_missing(spark, tmp_path):
    rows = [raw_row(codigo_proceso=str(number)) for number in range(9)]
    sample_path = str(tmp_path / "sample")
    missing_path = str(tmp_path / "absent.csv")
    with pytest.raises(FileNotFoundError, match="absent.csv or .*sample"):
        explore_export(spark, missing_path, str(tmp_path / "report"), sample_path)

    sample_df = write_sample(
        spark, write_csv_file(tmp_path / "export.csv", rows), sample_path, size=4
    )
    assert_same_rows(read_export(spark, sample_path), sample_df)
    sections = explore_export(
        spark,
        missing_path,
        str(tmp_path / "report"),
        sample_path,
        cleaned_path=sample_path,
    )
    assert dict(sections["executive_kpis"].collect())["Cleaned records"] == 4
    assert "saved_comparison" not in sections


def test_exploration_reconciles_export_with_saved_cleaned_files(spark, tmp_path):
    rows = [raw_row(monto_estimado=amount) for amount in ("1.005", "83913724.54", "-1")]
    export_path = write_csv_file(tmp_path / "export.csv", rows)
    cleaned_path = str(tmp_path / "cleaned")
    clean_export(spark, export_path, cleaned_path)
    sections = explore_export(
        spark, export_path, str(tmp_path / "report"), cleaned_path=cleaned_path
    )
    assert tuple(sections["saved_comparison"].first()) == (2, 2, True)
    assert all(not section.isEmpty() for section in sections.values())


@pytest.mark.parametrize(
    ("code", "message"), [("A", "Duplicated process"), ("B", "differs from")]
)
def test_failed_strict_exploration_writes_checks_but_not_kpis(
    spark, tmp_path, code, message
):
    rows = [raw_row(codigo_proceso=process_code) for process_code in ("A", code)]
    cleaned_path = str(tmp_path / "cleaned")
    clean_export(
        spark, write_csv_file(tmp_path / "earlier.csv", rows[:1]), cleaned_path
    )
    export_path = write_csv_file(tmp_path / "export.csv", rows)
    with pytest.raises(DataQualityError, match=message):
        explore_export(
            spark,
            export_path,
            str(tmp_path / "report"),
            cleaned_path=cleaned_path,
            strict=True,
        )
    assert (
        spark.read.parquet(str(tmp_path / "report" / "integrity_checks")).count() == 5
    )
    assert not (tmp_path / "report" / "executive_kpis").exists()

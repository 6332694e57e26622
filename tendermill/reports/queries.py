"""Report entry points. Each takes ``(spark, data_dir)`` and runs against a dataset directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.operators.cleaning import clean, flag_invalid_amounts
from tendermill.operators.constraints import constraint_violations
from tendermill.operators.dimensions import unmapped_members
from tendermill.operators.exchange import ExchangeRates
from tendermill.operators.measures import evaluate_measures
from tendermill.operators.star import StarSchema
from tendermill.reports import (
    amounts,
    calendar,
    cleaned_kpis,
    cleaning_audit,
    conversion,
    dashboard,
    profiling,
    reconciliation,
    relaunches,
    sketches,
    spellings,
    star_checks,
    status_history,
    units,
)
from tendermill.schema import FACT_TABLE, STAGING_TABLE
from tendermill.sources.dataset import (
    EXPORT_TABLE,
    CHANGE_FEED_TABLE,
    FX_RATES_TABLE,
    Dataset,
)
from tendermill.sources.scratch import materialize, observe_metrics

log = logging.getLogger(__name__)


def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir)[EXPORT_TABLE]


def _load_star(spark: SparkSession, data_dir: str) -> StarSchema:
    return StarSchema(Dataset(spark, data_dir))


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's row and column counts, with each column's name and position."""
    return profiling.shape(_export(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's first five rows, sorted by all columns."""
    return profiling.preview(_export(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export column's type, non-null count, null percentage and exact distinct count."""
    return profiling.profile_columns(_export(spark, data_dir))


def column_notations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export column's values by detected format, such as number, date, flag or text."""
    return profiling.profile_value_formats(_export(spark, data_dir))


def publication_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's publication date range and the number of parseable dates."""
    return profiling.date_range(_export(spark, data_dir))


def raw_currency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export rows by raw currency value, including null."""
    return profiling.count_values(_export(spark, data_dir), "moneda")


def top_raw_modalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent procurement methods in the raw export."""
    return profiling.top_values(_export(spark, data_dir), "modalidad")


def approx_column_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each export column's distinct count in a single pass."""
    return sketches.estimate_cardinalities(_export(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which values make up at least 1% of each export column, in a single pass."""
    return sketches.estimate_frequent_values(_export(spark, data_dir))


def linked_process_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster process codes by shared notice URLs."""
    return relaunches.cluster_process_codes(_export(spark, data_dir))


def clean_procurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export. Empty strings and missing-value markers remain until it is persisted."""
    return clean(_export(spark, data_dir))


def removal_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected during cleaning, by reason and in total."""
    return cleaning_audit.count_removal_reasons(
        flag_invalid_amounts(_export(spark, data_dir))
    )


def rejected_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows rejected during cleaning."""
    return cleaning_audit.first_rejected(flag_invalid_amounts(_export(spark, data_dir)))


def unexpected_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first ten values of each flag that cleaning converts to null."""
    return cleaning_audit.list_unexpected_flags(_export(spark, data_dir))


def amount_quality_and_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, negative, extreme and zero amounts, and the export's retention rate."""
    return cleaning_audit.amount_quality(flag_invalid_amounts(_export(spark, data_dir)))


def cleaned_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the cleaned export for duplicate or null codes and invalid amounts."""
    return cleaning_audit.integrity_checks(clean_procurement(spark, data_dir))


def describe_raw_vs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the amount distribution before and after cleaning, as numbers and formatted text."""
    return cleaning_audit.describe_amounts(
        flag_invalid_amounts(_export(spark, data_dir))
    )


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention and DOP metrics across five thresholds for extreme amounts."""
    return cleaning_audit.compare_amount_limits(_export(spark, data_dir))


def unit_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with data quality errors per purchasing unit."""
    return cleaning_audit.count_errors_by_unit(_export(spark, data_dir))


def currency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, total, mean and median of cleaned amounts per currency."""
    return cleaned_kpis.summarize_currencies(clean_procurement(spark, data_dir))


def procurement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize units, methods, statuses and policy flag shares in the cleaned export."""
    return cleaned_kpis.profile_procurement(clean_procurement(spark, data_dir))


def modality_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent methods in the cleaned export and their combined share."""
    return cleaned_kpis.leading_modalities(clean_procurement(spark, data_dir))


def reconcile_persisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between staging and the recomputed cleaned export, and log totals."""
    dataset = Dataset(spark, data_dir)
    counts = reconciliation.count_both_sides(
        dataset[EXPORT_TABLE], dataset[STAGING_TABLE]
    )
    counts, observation = observe_metrics(
        counts, **reconciliation.build_comparison_metrics()
    )
    differences = materialize(reconciliation.list_differences(counts)).frame
    log.info("Compared a fresh cleaning with the saved rows: %s", observation.get)
    return differences


def export_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find processes inserted, deleted or updated in the export relative to staging."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.capture_changes(dataset[EXPORT_TABLE], dataset[STAGING_TABLE])


def staging_fact_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find processes that differ between the staging and fact tables."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.compare_staging_with_fact(
        dataset[STAGING_TABLE], dataset[FACT_TABLE]
    )


def unmapped_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staging values with no match in the persisted dimensions."""
    dataset = Dataset(spark, data_dir)
    return unmapped_members(dataset[STAGING_TABLE], dataset)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of not-null, unique key, foreign key and length constraints."""
    return constraint_violations(Dataset(spark, data_dir))


def fact_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows whose flags, date parts or currency are inconsistent with other columns."""
    return star_checks.check_fact_consistency(_load_star(spark, data_dir).fact)


def staging_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of each staging name or category's most frequent spelling."""
    return spellings.find_spelling_variants(Dataset(spark, data_dir)[STAGING_TABLE])


def duplicate_process_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find process codes with multiple fact rows and how much they inflate the DOP total."""
    return star_checks.find_duplicate_codes(_load_star(spark, data_dir).fact)


def currency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact row count, total amount and mean amount per currency."""
    fact_stats = star_checks.aggregate_fact_stats(
        _load_star(spark, data_dir).fact, ["currency"]
    )
    return star_checks.distribution_by_currency(fact_stats)


def fact_flag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of fact rows with each policy flag set."""
    return star_checks.flag_shares(
        star_checks.aggregate_fact_stats(_load_star(spark, data_dir).fact, [])
    )


def yearly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts, processes and DOP total per year in the stored star."""
    return dashboard.yearly_kpis(_load_star(spark, data_dir))


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ten measures overall and by year, modality, status and unit."""
    return dashboard.build_overview(_load_star(spark, data_dir))


def measures_filtered_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate core measures by unit and category for non-annulled small purchases in 2022-2025."""
    filters = {
        "pub_year": F.col("pub_year").between(2022, 2025),
        "modality_name": ["Pedido Directo Simplificado", "Cotización Abreviada"],
        "status_name": F.col("status_name") != "Anulado",
    }
    group_keys = ["unit_code", "process_object", "unit_name"]
    return evaluate_measures(
        _load_star(spark, data_dir), dashboard.CORE_MEASURES, group_keys, filters
    )


def measures_by_currency_and_mipymes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate measures by year, currency and MiPyMEs flag; measure-level filters take precedence."""
    measures = [*dashboard.CORE_MEASURES[:-1], "mipymes_processes", "mipymes_share"]
    return evaluate_measures(
        _load_star(spark, data_dir), measures, ["pub_year", "currency", "is_mipymes"]
    )


def volume_by_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and share per procurement method and exception type."""
    return dashboard.summarize_modality_volumes(_load_star(spark, data_dir))


def status_currency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processes by status and currency, with subtotals and a grand total."""
    return dashboard.summarize_status_by_currency(_load_star(spark, data_dir))


def calendar_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and DOP amounts overall and by year, quarter and month."""
    return dashboard.build_calendar_drilldown(_load_star(spark, data_dir))


def monthly_time_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, year-to-date, rolling and year-over-year metrics per procurement method."""
    return calendar.compute_time_intelligence(_load_star(spark, data_dir))


def top_purchasing_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten purchasing units by fact row count."""
    return units.get_top_units(_load_star(spark, data_dir))


def unit_year_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard for each purchasing unit and year."""
    return units.build_yearly_scorecards(_load_star(spark, data_dir))


def largest_processes_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest DOP records per unit and year."""
    return units.get_largest_records(_load_star(spark, data_dir))


def unit_trailing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's rows, processes and DOP total over the trailing 90 days."""
    return units.compute_trailing_activity(_load_star(spark, data_dir).fact)


def unit_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each unit's historical names and indicate which one the dimension uses."""
    return units.build_name_history(Dataset(spark, data_dir)[STAGING_TABLE])


def unit_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unit codes into institutions across name and code changes."""
    return units.cluster_units_by_name(Dataset(spark, data_dir)[STAGING_TABLE])


def amount_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each percentile bucket's share of the DOP total, largest amounts first."""
    return amounts.compute_concentration(_load_star(spark, data_dir).fact)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find DOP amounts that are high outliers for their procurement method and year."""
    return amounts.find_outliers(_load_star(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per currency and year in a single pass."""
    return sketches.estimate_amount_quantiles(_load_star(spark, data_dir).fact)


def fx_converted_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each fact row's amount to DOP using the exchange rate as of its publication date."""
    dataset = Dataset(spark, data_dir)
    return conversion.convert_facts(
        dataset[FACT_TABLE], ExchangeRates(dataset[FX_RATES_TABLE])
    )


def fx_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly totals across all currencies, converted to DOP and USD."""
    dataset = Dataset(spark, data_dir)
    return conversion.compute_yearly_totals(
        dataset[FACT_TABLE], ExchangeRates(dataset[FX_RATES_TABLE])
    )


def status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each status transition's frequency and the time spent in the preceding status."""
    periods = status_history.build_status_periods(
        Dataset(spark, data_dir)[CHANGE_FEED_TABLE]
    )
    return status_history.compute_transition_times(periods)

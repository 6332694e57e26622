"""Entry points that run each batch job on a dataset directory, given ``(spark, data_dir)``.

The dataset is never modified. Each job runs in scratch storage on its own copy of the tables it
updates, and the entry point returns the job's output.
"""

import logging
import os
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.errors import InjectedFailureError
from tendermill.functions.amounts import dop_amount, total
from tendermill.operators import cleaning, staging
from tendermill.operators.dimensions import build_dimension_members, dimension_tables
from tendermill.operators.reshape import create_literal_df, named, union_by_name
from tendermill.operators.star import DIMENSION_KEYS, StarSchema
from tendermill.plans import create_warehouse as setup
from tendermill.plans import incremental, maintenance
from tendermill.plans import refresh_star as modelling
from tendermill.plans.check_warehouse import QUALITY_REPORT_TABLE, check_warehouse
from tendermill.plans.clean_export import clean_export, read_cleaned, write_sample
from tendermill.plans.explore_export import (
    run_strict_exploration,
    explore_export,
    drop_null_and_duplicate_codes,
)
from tendermill.plans.full_refresh import (
    CLEANED_TABLE,
    REJECTED_QUARANTINE_TABLE,
    FullRefresh,
    count_rows_by_outcome,
)
from tendermill.plans.lineage import record_lineage
from tendermill.reports import (
    calendar,
    dashboard,
    reconciliation,
    sketches,
    status_history,
)
from tendermill.reports.sql_client import query_volume_by_members
from tendermill.schema import (
    CLEANED_HEADER,
    FACT_TABLE,
    FACT_COLUMNS,
    MODALITY_TABLE,
    SOURCE_COLUMNS,
    SOURCE_HEADER,
    STAGING_TABLE,
    STATUS_TABLE,
    UNIT_TABLE,
)
from tendermill.sources import csv_files, delivery
from tendermill.sources.archive import check_archive, extract_file_id, unpack_archive
from tendermill.sources.dataset import (
    CLEANED_ARCHIVE,
    EXPORT_TABLE,
    EXPORT_ARCHIVE,
    CHANGE_FEED_TABLE,
    Dataset,
)
from tendermill.sources.scratch import (
    materialize,
    allocate_scratch_path,
    short_lived_scratch,
)
from tendermill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _create_working_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.copy_of(Dataset(spark, data_dir))


def _get_export_path(data_dir: str) -> str:
    return f"{data_dir}/{EXPORT_TABLE}.parquet"


def _save_and_reload(table_name: str, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(df.sparkSession)
    warehouse.replace({table_name: df})
    return warehouse[table_name]


def etl_export_to_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as CSV, run the cleaning job, and read the cleaned files back."""
    raw_df = Dataset(spark, data_dir)[EXPORT_TABLE]
    cleaned_path = allocate_scratch_path(spark, "cleaned")
    with short_lived_scratch():
        source_path = allocate_scratch_path(spark, "export")
        csv_files.write_csv(
            raw_df, source_path, {name: name.upper() for name in raw_df.columns}
        )
        clean_export(spark, source_path, cleaned_path)
    return read_cleaned(spark, cleaned_path)


def conform_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the export directly to the staging schema and log rejection counts per rule."""
    validated_df = staging.stage_export(Dataset(spark, data_dir)[EXPORT_TABLE])
    rejection_counts = staging.count_rejections(validated_df)
    log.info(
        "%d rows conform to staging; refused: %s",
        rejection_counts.pop(None, 0),
        rejection_counts,
    )
    return staging.staging_rows(validated_df)


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows rejected by cleaning, with their raw values and rejection reason."""
    return _save_and_reload(
        REJECTED_QUARANTINE_TABLE,
        cleaning.rejected_rows(Dataset(spark, data_dir)[EXPORT_TABLE]),
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 1,000-row sample of the export in the source CSV format."""
    return write_sample(
        spark, _get_export_path(data_dir), allocate_scratch_path(spark, "sample")
    )


def validate_file_headers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate archived source and cleaned file headers; ``strict`` raises on an invalid one."""
    dataset = Dataset(spark, data_dir)
    layers = {
        "export": (EXPORT_ARCHIVE, SOURCE_HEADER),
        "processed": (CLEANED_ARCHIVE, CLEANED_HEADER),
    }
    header_checks_df = union_by_name(
        check_archive(dataset[archive], header.values()).withColumn(
            "layer", F.lit(layer)
        )
        for layer, (archive, header) in layers.items()
    )
    if strict:
        delivery.require_valid_headers(header_checks_df, CLEANED_HEADER.values())
    return header_checks_df.select(
        "layer",
        *named(file_id=F.col("file"), header_columns=F.size("names")),
        "data_records",
        delivery.format_column_names("missing"),
        delivery.format_column_names("extra"),
        "is_valid",
    )


def source_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploration job on the export and return its executive KPIs."""
    sections = explore_export(
        spark,
        _get_export_path(data_dir),
        allocate_scratch_path(spark, "exploration"),
        sample_path=f"{data_dir}/sample",
        cleaned_path=f"{data_dir}/cleaned",
    )
    return sections["executive_kpis"]


def integrity_gated_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run strict exploration on the export before and after dropping null and duplicate codes."""
    filtered_path = f"{allocate_scratch_path(spark, 'screened')}.parquet"
    report_path = allocate_scratch_path(spark, "report")
    drop_null_and_duplicate_codes(Dataset(spark, data_dir)[EXPORT_TABLE]).write.parquet(
        filtered_path
    )
    attempts = [
        {"attempt": name} | run_strict_exploration(spark, path, report_path)
        for name, path in {
            "delivered": _get_export_path(data_dir),
            "screened": filtered_path,
        }.items()
    ]
    schema = """
        attempt string, cleaned_rows bigint, duplicate_codes bigint, null_codes bigint,
        failed_checks string, published boolean,
        dop_rows bigint, dop_total double, dop_median double
    """
    return create_literal_df(spark, attempts, schema)


def publish_star_for_sql(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Return a SQL client's report before a refresh, after an injected failure, and after retry."""
    warehouse = _create_working_copy(spark, data_dir)
    database = database or f"tendermill_{warehouse.run_id}"
    warehouse.register(database, f"{warehouse.location}/_catalog")

    def snapshot_report(phase: str) -> DataFrame:
        report_df = query_volume_by_members(spark, database)
        return materialize(report_df.select(F.lit(phase).alias("moment"), "*")).frame

    before_df = snapshot_report("before")
    with suppress(InjectedFailureError):
        modelling.refresh_star(warehouse, stop_before_fact=True)
    after_failure_df = snapshot_report("stopped")
    modelling.refresh_star(Warehouse(spark, warehouse.location))
    return union_by_name([before_df, after_failure_df, snapshot_report("after")])


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a copy of the five tables, recreate them in a new database, and list their columns."""
    return setup.create_warehouse(_create_working_copy(spark, data_dir))


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the three dimensions, and return their members with source row counts."""
    members_df = build_dimension_members(Dataset(spark, data_dir)[STAGING_TABLE])
    Warehouse.scratch(spark).replace(dimension_tables(members_df))
    return members_df


def refresh_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from staging and return the facts with their dimension attributes."""
    warehouse = _create_working_copy(spark, data_dir)
    modelling.refresh_star(warehouse)
    return StarSchema(warehouse).flattened()


def star_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the stored star schema and return a one-row summary."""
    return check_warehouse(_create_working_copy(spark, data_dir))[QUALITY_REPORT_TABLE]


def export_to_yearly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with quality checks and return yearly process counts and DOP totals."""
    warehouse = Warehouse.scratch(spark)
    FullRefresh(warehouse, Dataset(spark, data_dir)[EXPORT_TABLE]).run()
    return dashboard.yearly_kpis(StarSchema(warehouse))


def resume_stopped_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a full refresh before the fact load, resume from its journal, and count output rows."""
    raw_df = Dataset(spark, data_dir)[EXPORT_TABLE]
    stopped_warehouse = Warehouse.scratch(spark)
    FullRefresh(stopped_warehouse, raw_df).run(stop_after="dimensions")
    resumed_warehouse = Warehouse(
        spark, stopped_warehouse.location, stopped_warehouse.run_id
    )
    FullRefresh(resumed_warehouse, raw_df).run(stop_after="publish")
    output_labels = {
        CLEANED_TABLE: "cleaned",
        REJECTED_QUARANTINE_TABLE: "rejected",
        STAGING_TABLE: "staging",
        UNIT_TABLE: "units",
        MODALITY_TABLE: "modalities",
        STATUS_TABLE: "statuses",
        FACT_TABLE: "fact",
    }
    return setup.count_rows(resumed_warehouse, output_labels, "output_name")


def refresh_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and count the export's rows by outcome and reason."""
    warehouse = Warehouse.scratch(spark)
    FullRefresh(warehouse, Dataset(spark, data_dir)[EXPORT_TABLE]).run(
        stop_after="publish"
    )
    return count_rows_by_outcome(warehouse)


def cross_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned layer and star schema, and reconcile their DOP metrics and measures."""
    warehouse = Warehouse.scratch(spark)
    FullRefresh(warehouse, Dataset(spark, data_dir)[EXPORT_TABLE]).run(
        stop_after="publish"
    )
    return reconciliation.compare_layers(
        warehouse[CLEANED_TABLE], StarSchema(warehouse)
    )


def lineage_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record lineage (source columns, rules, files and run) for every column and measure."""
    dataset = Dataset(spark, data_dir)
    export_df = dataset[EXPORT_TABLE] if dataset.table(EXPORT_TABLE).exists() else None
    source_warehouse = Warehouse(spark, data_dir, origin=dataset)
    return record_lineage(source_warehouse, export_df, target=Warehouse.scratch(spark))


def upsert_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each process's latest change feed record into staging and return the table."""
    warehouse = _create_working_copy(spark, data_dir)
    incremental.upsert_staging(warehouse, warehouse[CHANGE_FEED_TABLE])
    return warehouse[STAGING_TABLE]


def upsert_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored dimensions from staging and return every member with its outcome."""
    return incremental.upsert_dimensions(_create_working_copy(spark, data_dir))


def merge_fact_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging into the fact table and return it with ``kept_fact_id`` on unchanged rows."""
    warehouse = _create_working_copy(spark, data_dir)
    previous_max_id = incremental.get_max_fact_id(warehouse)
    incremental.merge_fact(warehouse)
    unchanged_id = F.when(F.col("fact_id") <= previous_max_id, F.col("fact_id")).alias(
        "kept_fact_id"
    )
    return warehouse[FACT_TABLE].select("fact_id", unchanged_id, *FACT_COLUMNS[1:])


def refresh_from_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the stored star schema and return the denormalized facts."""
    warehouse = _create_working_copy(spark, data_dir)
    incremental.apply_changes(warehouse, warehouse[CHANGE_FEED_TABLE])
    return StarSchema(warehouse).flattened().drop("fact_id", *DIMENSION_KEYS)


def reload_fact_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Backfill one year of the fact table from staging and summarize the whole table by year."""
    warehouse = _create_working_copy(spark, data_dir)
    incremental.reload_year(warehouse, year)
    return (
        warehouse[FACT_TABLE]
        .groupBy("pub_year")
        .agg(
            *named(
                reloaded=F.col("pub_year").eqNullSafe(year),
                fact_rows=F.count("*"),
                processes=F.count_distinct("process_code"),
                units=F.count_distinct("unit_key"),
                dop_total=total(dop_amount()),
            )
        )
    )


def undo_repeated_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staging and return each row with its original number of copies."""
    return maintenance.undo_repeated_append(_create_working_copy(spark, data_dir))


def restore_fact_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table, keeping the last-loaded row per process, and return it."""
    warehouse = _create_working_copy(spark, data_dir)
    maintenance.restore_grain(warehouse)
    return warehouse[FACT_TABLE]


def process_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each process's status history as validity periods."""
    change_feed_df = Dataset(spark, data_dir)[CHANGE_FEED_TABLE]
    return _save_and_reload(
        "process_status_history", status_history.build_status_periods(change_feed_df)
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a date dimension spanning the fact table's years, with daily fact row counts."""
    return _save_and_reload(
        "dim_date", calendar.build_date_dimension(Dataset(spark, data_dir)[FACT_TABLE])
    )


def approx_process_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one sketch per unit and year, and estimate distinct process counts from those alone."""
    sketches_df = sketches.sketch_processes(Dataset(spark, data_dir)[FACT_TABLE])
    return sketches.roll_up_processes(_save_and_reload("process_sketches", sketches_df))

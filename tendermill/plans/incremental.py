"""Incremental loads that update part of the warehouse.

Each load writes its changes as drafts and publishes them atomically once the row counts reconcile,
so an interrupted job loses no data and is safe to rerun. Quarantined rows are appended per run.
"""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.errors import reconcile_row_counts
from tendermill.operators.cleaning import DEFAULT_RULES, CleaningRules
from tendermill.operators.constraints import require_constraints
from tendermill.operators.dimensions import (
    dimension_tables,
    get_max_fact_keys,
    upsert_dimension_members,
)
from tendermill.operators.facts import lookup_dimension_keys
from tendermill.operators.joins import join_lookup_table
from tendermill.operators.ranking import get_latest_versions
from tendermill.operators.staging import accepted, refused, stage_updates
from tendermill.operators.star import DIMENSION_KEYS
from tendermill.plans.refresh_star import (
    FACT_QUARANTINE_TABLE,
    StarRefreshReport,
    prepare_fact_rows,
)
from tendermill.schema import (
    BOOKKEEPING,
    FACT_TABLE,
    STAGING_TABLE,
    STAGING_COLUMNS,
    VERSION,
)
from tendermill.session import run_concurrently
from tendermill.sources.scratch import materialize
from tendermill.sources.tables import Table
from tendermill.sources.warehouse import (
    SOURCE_CHANGE_FEED,
    SOURCE_STAGING,
    Drafts,
    LoadMetadata,
    Warehouse,
)

log = logging.getLogger(__name__)

UPDATE_QUARANTINE_TABLE = "quarantine_updates"

_CODE_COLUMNS = {STAGING_TABLE: "codigo_proceso", FACT_TABLE: "process_code"}


@dataclass(frozen=True)
class MergeReport:
    """Merge metrics, where ``final_rows = old_rows - replaced_rows + loaded_rows``."""

    old_rows: int
    replaced_rows: int
    loaded_rows: int
    final_rows: int
    inserted_codes: int
    replaced_codes: int
    quarantined_rows: int


def upsert_by_code(
    warehouse: Warehouse, table_name: str, drafts: Drafts
) -> tuple[Drafts, MergeReport]:
    """Build drafts that upsert a table by process code and append the other drafts' rows.

    Incoming rows replace all existing rows with the same code. The code column is scanned to find
    the affected files, and only those are rewritten.
    """
    table = warehouse.table(table_name)
    incoming = drafts[table_name]
    merge_key = _CODE_COLUMNS[table_name]
    existing_df = table.read()
    incoming_codes = materialize(table.preview(incoming).select(merge_key).distinct())
    code_files_df = existing_df.select(merge_key, table.file_of_row().alias("file"))
    matched_df = join_lookup_table(
        code_files_df, incoming_codes.frame, [merge_key], "left_semi"
    )
    replaced = materialize(
        matched_df.groupBy(merge_key, "file").count(),
        old_rows=F.sum("count"),
        files=F.collect_set("file"),
    )
    replaced_codes_df = replaced.frame.select(merge_key)
    replaced_rows = replaced.metrics["old_rows"] or 0

    def drop_replaced_rows(df: DataFrame) -> DataFrame:
        return join_lookup_table(
            df, replaced_codes_df, [merge_key], "left_anti"
        ).selectExpr(*df.columns)

    results = run_concurrently(
        warehouse.spark,
        {
            "remainder": lambda: table.rewritten(
                replaced.metrics["files"], drop_replaced_rows
            ),
            "old_rows": existing_df.count,
            "replaced_codes": replaced_codes_df.distinct().count,
        },
    )
    merged = results["remainder"].plus(incoming)
    final_rows = table.preview(merged).count()
    reconcile_row_counts(
        table_name, results["old_rows"] - replaced_rows + incoming.rows, final_rows
    )

    quarantines = {name: draft for name, draft in drafts.items() if name != table_name}
    report = MergeReport(
        old_rows=results["old_rows"],
        replaced_rows=replaced_rows,
        loaded_rows=incoming.rows,
        final_rows=final_rows,
        inserted_codes=incoming_codes.rows - results["replaced_codes"],
        replaced_codes=results["replaced_codes"],
        quarantined_rows=sum(draft.rows for draft in quarantines.values()),
    )
    log.info("Merging into %s: %s", table_name, report)
    return warehouse.appended(quarantines) | {table_name: merged}, report


def filter_current_updates(updates_df: DataFrame, table: Table) -> DataFrame:
    """Return each process's latest update with its version, unless the table has a newer one."""
    merge_key = _CODE_COLUMNS[STAGING_TABLE]
    version = F.struct("changed_at", "update_id")
    version = version.cast("struct<changed_at: timestamp_ntz, update_id: bigint>")
    latest_df = materialize(
        get_latest_versions(updates_df, merge_key).withColumn(VERSION, version)
    ).frame
    if VERSION not in table.columns():
        return latest_df
    existing_df = (
        table.read()
        .select(_CODE_COLUMNS[table.folder.name], VERSION)
        .toDF(merge_key, "stored")
    )
    matched_df = join_lookup_table(
        existing_df.dropna(), latest_df.select(merge_key, VERSION), [merge_key], "inner"
    )
    stale_codes_df = materialize(
        matched_df.where(F.col("stored") > F.col(VERSION)).select(merge_key)
    ).frame
    return join_lookup_table(latest_df, stale_codes_df, [merge_key], "left_anti")


def _merge_into_staging(
    warehouse: Warehouse, updates_df: DataFrame
) -> tuple[Drafts, MergeReport]:
    current_df = filter_current_updates(
        accepted(updates_df), warehouse.table(STAGING_TABLE)
    )
    columns = [*STAGING_COLUMNS, "update_id", *BOOKKEEPING]
    drafts = warehouse.draft(
        {
            UPDATE_QUARANTINE_TABLE: warehouse.with_run_id(
                refused(updates_df).distinct()
            ),
            STAGING_TABLE: warehouse.with_load_number(current_df).selectExpr(*columns),
        }
    )
    return upsert_by_code(warehouse, STAGING_TABLE, drafts)


def upsert_staging(
    warehouse: Warehouse, feed_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> MergeReport:
    """Upsert the latest valid update for each process into staging.

    Late-arriving updates older than the stored version are ignored. Rows from the feed keep their
    ``update_id``; invalid updates are quarantined.
    """
    warehouse.require_ready([STAGING_TABLE])
    drafts, report = _merge_into_staging(warehouse, stage_updates(feed_df, rules))
    load = LoadMetadata(
        "upsert_staging", SOURCE_CHANGE_FEED, asdict(rules), incremental=True
    )
    warehouse.publish(drafts, load, feed_df.inputFiles())
    return report


def _upsert_dimensions(
    warehouse: Warehouse, df: DataFrame, keep_greater_names: bool
) -> DataFrame:
    members = upsert_dimension_members(
        warehouse, df, keep_greater_names, get_max_fact_keys(warehouse[FACT_TABLE])
    )
    tables = dimension_tables(members.frame)
    require_constraints(tables, tables, rules=["unique"])
    log.info(
        "Dimension members: %(inserted)d inserted, %(updated)d updated", members.metrics
    )
    return members.frame


def upsert_dimensions(warehouse: Warehouse) -> DataFrame:
    """Insert new dimension members from staging and update unit names.

    Existing surrogate keys are preserved because facts may reference them. Returns all members
    with the ``action`` taken.
    """
    warehouse.require_ready([STAGING_TABLE, *DIMENSION_KEYS.values()])
    members_df = _upsert_dimensions(
        warehouse, warehouse[STAGING_TABLE], keep_greater_names=False
    )
    load = LoadMetadata("upsert_dimensions", SOURCE_STAGING, incremental=True)
    warehouse.replace(dimension_tables(members_df), load)
    return members_df


def get_max_fact_id(warehouse: Warehouse) -> int:
    """Return the maximum ``fact_id``, or 0 if the table is empty. New ids start above it."""
    return warehouse[FACT_TABLE].agg(F.max("fact_id")).first()[0] or 0


def _write_fact_drafts(warehouse: Warehouse, mapped_df: DataFrame) -> Drafts:
    return warehouse.draft(
        {FACT_TABLE: prepare_fact_rows(mapped_df, get_max_fact_id(warehouse))}
    )


def merge_fact(warehouse: Warehouse) -> MergeReport:
    """Upsert staging into the fact table by process code. Unmatched facts keep their ids."""
    warehouse.require_ready()
    mapped_df = lookup_dimension_keys(warehouse.table(STAGING_TABLE).read(), warehouse)
    drafts, report = upsert_by_code(
        warehouse, FACT_TABLE, _write_fact_drafts(warehouse, mapped_df)
    )
    warehouse.publish(
        drafts, LoadMetadata("merge_fact", SOURCE_STAGING, incremental=True)
    )
    return report


def apply_changes(
    warehouse: Warehouse, feed_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> dict[str, MergeReport]:
    """Run the daily load: apply a change feed to the staging, dimension and fact tables.

    Staging receives the latest valid update per process, and the fact table the latest one with a
    unit code. A unit's name changes only if the incoming name sorts higher. The result is
    therefore independent of how the feed is batched and the order in which batches arrive.
    """
    warehouse.require_ready()
    updates_df = materialize(stage_updates(feed_df, rules)).frame
    valid_df = accepted(updates_df)
    has_unit = F.col("codigo_unidad_compra").isNotNull()

    def merge_into_star() -> tuple[Drafts, MergeReport]:
        members_df = _upsert_dimensions(
            warehouse, valid_df.where(has_unit), keep_greater_names=True
        )
        dimensions = dimension_tables(members_df)
        current_df = filter_current_updates(
            valid_df.where(has_unit), warehouse.table(FACT_TABLE)
        )
        incoming_df = current_df.unionByName(
            valid_df.where(~has_unit).distinct(), allowMissingColumns=True
        )
        mapped_df = lookup_dimension_keys(
            warehouse.with_load_number(incoming_df), dimensions
        )
        fact_drafts, report = upsert_by_code(
            warehouse, FACT_TABLE, _write_fact_drafts(warehouse, mapped_df)
        )
        return warehouse.draft(dimensions) | fact_drafts, report

    merges = {
        STAGING_TABLE: lambda: _merge_into_staging(warehouse, updates_df),
        FACT_TABLE: merge_into_star,
    }
    (staging_drafts, staging_report), (star_drafts, fact_report) = run_concurrently(
        warehouse.spark, merges
    ).values()
    load = LoadMetadata(
        "apply_changes", SOURCE_CHANGE_FEED, asdict(rules), incremental=True
    )
    warehouse.publish(staging_drafts | star_drafts, load, feed_df.inputFiles())
    return {STAGING_TABLE: staging_report, FACT_TABLE: fact_report}


def reload_year(warehouse: Warehouse, year: int) -> StarRefreshReport:
    """Overwrite one ``pub_year`` partition of the fact table from staging, leaving the rest."""
    warehouse.require_ready()
    fact_table = warehouse.table(FACT_TABLE)
    in_year = F.col("pub_year").eqNullSafe(year)
    mapped_df = lookup_dimension_keys(
        warehouse.table(STAGING_TABLE).read().where(in_year), warehouse
    )
    drafts = _write_fact_drafts(warehouse, mapped_df)
    report = StarRefreshReport(
        drafts[FACT_TABLE].rows, drafts[FACT_QUARANTINE_TABLE].rows
    )

    partition_files = [
        path for path in fact_table.files() if path.startswith(f"pub_year={year}/")
    ]
    reloaded = fact_table.rewritten(
        partition_files, lambda df: df.where(~in_year)
    ).plus(drafts.pop(FACT_TABLE))
    load = LoadMetadata("reload_year", SOURCE_STAGING, {"year": year}, incremental=True)
    warehouse.publish(warehouse.appended(drafts) | {FACT_TABLE: reloaded}, load)
    log.info("Reloaded %d: %s", year, report)
    return report

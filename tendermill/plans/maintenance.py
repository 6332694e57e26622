"""Idempotent repair and maintenance jobs for warehouse tables."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendermill.errors import reconcile_row_counts
from tendermill.operators.ranking import get_top_n_per_key
from tendermill.operators.repeats import filter_duplicate_candidates
from tendermill.plans.incremental import MergeReport, upsert_by_code
from tendermill.schema import (
    BOOKKEEPING,
    FACT_TABLE,
    LOAD_NUMBER,
    STAGING_TABLE,
    STAGING_COLUMNS,
)
from tendermill.sources.scratch import materialize
from tendermill.sources.warehouse import LoadMetadata, Warehouse

log = logging.getLogger(__name__)


def undo_repeated_append(warehouse: Warehouse) -> DataFrame:
    """Deduplicate staging and return the distinct rows with their original counts in ``copies``."""
    warehouse.require_ready([STAGING_TABLE])
    staging_df = warehouse.table(STAGING_TABLE).read()
    metadata_aggs = [
        F.max(name).alias(name)
        for name in staging_df.columns
        if name not in STAGING_COLUMNS
    ]
    counts_df = staging_df.groupBy(*STAGING_COLUMNS).agg(
        *metadata_aggs, F.count("*").alias("copies")
    )
    deduplicated = materialize(counts_df, old_rows=F.sum("copies"))
    load = LoadMetadata("undo_repeated_append", incremental=True)
    warehouse.replace({STAGING_TABLE: deduplicated.frame.drop("copies")}, load)
    removed_count = (deduplicated.metrics["old_rows"] or 0) - deduplicated.rows
    log.info(
        "Removed %d repeated rows from %s; %d remain",
        removed_count,
        STAGING_TABLE,
        deduplicated.rows,
    )
    return deduplicated.frame.drop(*BOOKKEEPING)


def restore_grain(warehouse: Warehouse) -> MergeReport:
    """Deduplicate the fact table by process code.

    Keeps the row from the latest staging load, breaking ties by the highest ``fact_id``.
    """
    warehouse.require_ready([FACT_TABLE])
    key = "process_code"
    fact_df = warehouse.table(FACT_TABLE).read()
    latest_first = [
        F.desc(name) for name in (LOAD_NUMBER, "fact_id") if name in fact_df.columns
    ]
    top_two_df = get_top_n_per_key(
        filter_duplicate_candidates(fact_df, key), [key], latest_first, size=2
    )
    flagged_df = top_two_df.withColumn(
        "repeats", F.max("position").over(Window.partitionBy(key)) > 1
    )
    latest_df = flagged_df.where("repeats AND position = 1").selectExpr(
        *fact_df.columns
    )
    drafts, report = upsert_by_code(
        warehouse, FACT_TABLE, warehouse.draft({FACT_TABLE: latest_df})
    )
    warehouse.publish(drafts, LoadMetadata("restore_grain", incremental=True))
    return report


def compact(warehouse: Warehouse, table_name: str) -> list[str]:
    """Compact a table's data files and return the directories it no longer references.

    Do not run this while another job is writing to the table. A stopped stream can be resumed
    afterwards.
    """
    table = warehouse.table(table_name)
    draft = table.draft(table.well_sized())
    reconcile_row_counts(table_name, table.read().count(), draft.rows)
    warehouse.publish({table_name: draft}, LoadMetadata("compact", incremental=True))
    return table.unused_folders()

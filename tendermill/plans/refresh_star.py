"""Modelling job that rebuilds the three dimensions and the fact table from staging."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tendermill.errors import InjectedFailureError, reconcile_row_counts
from tendermill.operators.constraints import require_constraints
from tendermill.operators.dimensions import build_dimension_members, dimension_tables
from tendermill.operators.facts import (
    FACT_SELECT_EXPRS,
    validate_key_mappings,
    lookup_dimension_keys,
    with_fact_ids,
)
from tendermill.operators.staging import count_rejections
from tendermill.operators.star import TableProvider
from tendermill.schema import BOOKKEEPING, FACT_TABLE, STAGING_TABLE, STAGING_COLUMNS
from tendermill.sources.warehouse import (
    SOURCE_STAGING,
    LoadMetadata,
    ValidatedRows,
    Warehouse,
)

log = logging.getLogger(__name__)

# Staging rows rejected by fact loads since the fact table was last refreshed.
FACT_QUARANTINE_TABLE = "quarantine_facts"


@dataclass(frozen=True)
class StarRefreshReport:
    """Refresh row counts. ``fact_rows`` and ``quarantined_rows`` sum to the staging row count."""

    fact_rows: int
    quarantined_rows: int


def prepare_fact_rows(mapped_df: DataFrame, id_offset: int = 0) -> ValidatedRows:
    """Prepare mapped staging rows as facts with new IDs, routing rejected rows to quarantine.

    The projected rows are rebalanced by year first, so the file count scales with data size.
    """

    def assign_fact_ids(df: DataFrame) -> DataFrame:
        with_ids_df = with_fact_ids(df.hint("rebalance", "pub_year"), id_offset)
        return with_ids_df.selectExpr("fact_id", *df.columns)

    select_exprs = [
        *FACT_SELECT_EXPRS,
        *(name for name in BOOKKEEPING if name in mapped_df.columns),
    ]
    return ValidatedRows(
        mapped_df,
        select_exprs,
        FACT_QUARANTINE_TABLE,
        STAGING_COLUMNS,
        finish=assign_fact_ids,
    )


def validate_and_prepare_facts(
    staging_df: DataFrame,
    dimensions: TableProvider,
    strict: bool = False,
    collation: str | None = None,
) -> tuple[ValidatedRows, int]:
    """Validate key mappings (reads five columns); return the fact rows and their expected count."""
    mapped_df = lookup_dimension_keys(staging_df, dimensions, collation)
    rejection_counts = count_rejections(mapped_df)
    validate_key_mappings(rejection_counts, strict)
    return prepare_fact_rows(mapped_df), rejection_counts.get(None, 0)


def refresh_star(
    warehouse: Warehouse,
    strict: bool = False,
    collation: str | None = None,
    stop_before_fact: bool = False,
) -> StarRefreshReport:
    """Rebuild the star schema. Readers see the old version until all four new tables are written.

    Rows without a process code or unit code are quarantined. With ``strict`` they fail the job
    instead, as does overlong text. Members that compare equal under ``collation`` are merged.
    ``stop_before_fact`` injects a failure after the dimensions are written.
    """
    warehouse.require_ready([STAGING_TABLE])
    staging_df = warehouse.table(STAGING_TABLE).read()
    dimensions = dimension_tables(build_dimension_members(staging_df, collation))
    facts, expected_row_count = validate_and_prepare_facts(
        staging_df, dimensions, strict, collation
    )
    if strict:
        require_constraints(warehouse, [STAGING_TABLE])
    if stop_before_fact:
        warehouse.draft(dimensions)
        raise InjectedFailureError(
            "The refresh stopped with the dimensions written, but not the fact"
        )

    drafts = warehouse.draft(dimensions | {FACT_TABLE: facts})
    reconcile_row_counts(FACT_TABLE, expected_row_count, drafts[FACT_TABLE].rows)
    warehouse.publish(
        drafts, LoadMetadata("refresh_star", SOURCE_STAGING, {"collation": collation})
    )

    report = StarRefreshReport(
        drafts[FACT_TABLE].rows, drafts[FACT_QUARANTINE_TABLE].rows
    )
    log.info("Refreshed the star in %s: %s", warehouse.location, report)
    return report

"""End-to-end pipeline from the raw export to a validated star schema, in resumable stages.

Each stage writes drafts and then records them, with their row counts, in the run's journal. A
stage without a journal entry is considered incomplete, even if it left files on disk. The tables
are published atomically once the fact table is written and reconciled, so readers never see new
dimensions with a stale fact table. Rerunning with the same ``run_id`` resumes from the first
incomplete stage.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.errors import reconcile_row_counts
from tendermill.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    cast_export,
    validate_source,
)
from tendermill.operators.dimensions import build_dimension_members, dimension_tables
from tendermill.operators.reshape import named, union_by_name
from tendermill.operators.staging import stage_typed_rows
from tendermill.operators.star import DIMENSION_KEYS
from tendermill.plans.check_warehouse import build_quality_reports
from tendermill.plans.clean_export import Export
from tendermill.plans.refresh_star import (
    FACT_QUARANTINE_TABLE,
    validate_and_prepare_facts,
)
from tendermill.schema import (
    FACT_TABLE,
    LOAD_NUMBER,
    SOURCE_COLUMNS,
    STAGING_TABLE,
    STAGING_COLUMNS,
)
from tendermill.sources.files import Location
from tendermill.sources.tables import Draft
from tendermill.sources.warehouse import (
    SOURCE_EXPORT,
    Drafts,
    LoadMetadata,
    ValidatedRows,
    Warehouse,
)

log = logging.getLogger(__name__)

CLEANED_TABLE = "cleaned_processes"
MALFORMED_QUARANTINE_TABLE = "quarantine_malformed"
REJECTED_QUARANTINE_TABLE = "quarantine_rejected"
OVERLONG_QUARANTINE_TABLE = "quarantine_overlong"

STAGES = ("clean", "staging", "dimensions", "fact", "publish", "checks")

# Maps each possible outcome of an export record to its (destination table, reason expression).
_OUTCOME_SOURCES = {
    "malformed in the file": (MALFORMED_QUARANTINE_TABLE, "refusal_reason"),
    "rejected by cleaning": (REJECTED_QUARANTINE_TABLE, "removal_reason"),
    "refused by staging": (OVERLONG_QUARANTINE_TABLE, "refusal_reason"),
    "refused by the fact": (FACT_QUARANTINE_TABLE, "refusal_reason"),
    "loaded": (FACT_TABLE, "NULL"),
}


class FullRefresh:
    """A resumable full refresh run, identified by the warehouse's ``run_id``."""

    def __init__(
        self,
        warehouse: Warehouse,
        export: Export | DataFrame,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        self._export = export if isinstance(export, Export) else Export.of_table(export)
        validate_source(self._export.rows)
        self.warehouse = warehouse
        self._raw = self._export.rows.selectExpr(*SOURCE_COLUMNS)
        self._rules = rules
        self._journal = Location(
            warehouse.spark, f"{warehouse.location}/_runs/{warehouse.run_id}"
        )
        self._written: Drafts = {}

    def run(self, stop_after: str = STAGES[-1]) -> dict[str, int]:
        """Run the pending stages through ``stop_after`` and return the row count of each table."""
        steps = (
            self._clean,
            self._stage,
            self._dimensions,
            self._fact,
            self._publish,
            self._check,
        )
        for stage, step in zip(STAGES[: STAGES.index(stop_after) + 1], steps):
            self._written |= self._once(stage, step)
        return {name: draft.rows for name, draft in self._written.items()}

    def _once(self, stage: str, step: Callable[[], Drafts]) -> Drafts:
        entry = self._journal / f"{stage}.json"
        if entry.exists():
            log.info("Stage %s of run %s is already done", stage, self.warehouse.run_id)
            return {name: Draft(**draft) for name, draft in entry.read_json().items()}
        drafts = step()
        entry.create_json({name: asdict(draft) for name, draft in drafts.items()})
        log.info(
            "Stage %s wrote %s",
            stage,
            {name: draft.rows for name, draft in drafts.items()},
        )
        return drafts

    def _read(self, name: str) -> DataFrame:
        return self.warehouse.table(name).preview(self._written[name])

    def _clean(self) -> Drafts:
        typed_df = cast_export(
            self._raw.selectExpr("*", "struct(*) AS written"), self._rules
        )
        columns = [*STAGING_COLUMNS, "rounded_amount"]
        cleaned = ValidatedRows(
            typed_df,
            columns,
            REJECTED_QUARANTINE_TABLE,
            ["written.*"],
            "removal_reason",
        )
        malformed_df = self.warehouse.with_run_id(self._export.malformed)
        return self.warehouse.draft(
            {MALFORMED_QUARANTINE_TABLE: malformed_df, CLEANED_TABLE: cleaned}
        )

    def _stage(self) -> Drafts:
        self.warehouse.create(keep_existing=True)
        flagged_df = self.warehouse.with_load_number(
            stage_typed_rows(self._read(CLEANED_TABLE))
        )
        staged = ValidatedRows(
            flagged_df,
            [*STAGING_COLUMNS, LOAD_NUMBER],
            OVERLONG_QUARANTINE_TABLE,
            STAGING_COLUMNS,
        )
        return self.warehouse.draft({STAGING_TABLE: staged})

    def _dimensions(self) -> Drafts:
        return self.warehouse.draft(
            dimension_tables(build_dimension_members(self._read(STAGING_TABLE)))
        )

    def _fact(self) -> Drafts:
        dimensions = {name: self._read(name) for name in DIMENSION_KEYS.values()}
        facts, _ = validate_and_prepare_facts(self._read(STAGING_TABLE), dimensions)
        drafts = self.warehouse.draft({FACT_TABLE: facts})
        all_drafts = self._written | drafts
        output_count = sum(
            all_drafts[table].rows for table, _ in _OUTCOME_SOURCES.values()
        )
        input_count = self._raw.count() + self._export.malformed_rows
        reconcile_row_counts(
            "Facts with rejected and quarantined rows", input_count, output_count
        )
        return drafts

    def _publish(self) -> Drafts:
        load = LoadMetadata("full_refresh", SOURCE_EXPORT, asdict(self._rules))
        self.warehouse.publish(self._written, load, self._export.files)
        return {}

    def _check(self) -> Drafts:
        drafts = self.warehouse.draft(build_quality_reports(self.warehouse))
        self.warehouse.publish(drafts)
        return drafts


def count_rows_by_outcome(warehouse: Warehouse) -> DataFrame:
    """Count the export's rows by outcome, using the tables written by the last full refresh.

    Returns one row per ``outcome`` and ``reason``. ``records`` sums to the export's row count.
    """
    outcomes_df = union_by_name(
        warehouse[table].select(*named(outcome=F.lit(outcome), reason=F.expr(reason)))
        for outcome, (table, reason) in _OUTCOME_SOURCES.items()
    )
    return outcomes_df.groupBy("outcome", "reason").agg(F.count("*").alias("records"))

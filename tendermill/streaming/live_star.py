"""Maintain a star schema from the change feed, with one fact row per process."""

from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tendermill.errors import TendermillError
from tendermill.operators.dimensions import dimension_tables, upsert_dimension_members
from tendermill.operators.facts import select_fact_columns, lookup_dimension_keys
from tendermill.operators.staging import (
    accepted,
    check_null_unit_code,
    refuse,
    refused,
    stage_updates,
)
from tendermill.operators.star import StarSchema
from tendermill.plans.incremental import (
    UPDATE_QUARANTINE_TABLE,
    filter_current_updates,
    upsert_by_code,
)
from tendermill.schema import FACT_TABLE, VERSION
from tendermill.sources.scratch import materialize
from tendermill.sources.warehouse import SOURCE_CHANGE_FEED, Batch, LoadMetadata
from tendermill.streaming.job import MicroBatchJob


class StarUpsertJob(MicroBatchJob):
    """Upsert dimension members, keeping surrogate keys stable, and upsert facts by process code.

    Each batch rewrites only the fact files that contain its processes, and is committed to the
    dimension, fact and quarantine tables atomically. A fact's ID is the ID of its update.
    """

    name = "live_star"

    @cached_property
    def load(self) -> LoadMetadata:
        return LoadMetadata(
            self.name, SOURCE_CHANGE_FEED, asdict(self.rules), incremental=True
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self.warehouse.create(keep_existing=True)
        committed_batches = (
            self.warehouse.table(FACT_TABLE).description().get("batches")
        )
        if not committed_batches and not self.warehouse[FACT_TABLE].isEmpty():
            raise TendermillError(
                f"{self.warehouse.location} already holds facts of other jobs"
            )
        return super().writer(
            refuse(stage_updates(stream_df, self.rules), check_null_unit_code())
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        warehouse = self.warehouse
        if warehouse.holds(FACT_TABLE, batch):
            return
        updates_df = materialize(batch_df).frame
        members = upsert_dimension_members(
            warehouse, accepted(updates_df), keep_greater_names=True
        )
        dimensions = dimension_tables(members.frame)
        mapped_df = lookup_dimension_keys(
            filter_current_updates(accepted(updates_df), warehouse.table(FACT_TABLE)),
            dimensions,
        )
        facts_df = select_fact_columns(mapped_df, "update_id AS fact_id", VERSION)
        drafts = warehouse.draft(
            {
                UPDATE_QUARANTINE_TABLE: warehouse.with_run_id(
                    refused(updates_df).distinct()
                ),
                FACT_TABLE: facts_df.hint("rebalance", "pub_year"),
            }
        )
        merged_drafts, _ = upsert_by_code(warehouse, FACT_TABLE, drafts)
        if members.metrics["inserted"] or members.metrics["updated"]:
            merged_drafts = warehouse.draft(dimensions) | merged_drafts
        warehouse.publish(merged_drafts, self.load, [self.folder], batch)

    def result(self) -> DataFrame:
        return (
            StarSchema(self.warehouse)
            .flattened()
            .withColumn("update_id", F.col("fact_id"))
        )

    def unusable_updates(self) -> DataFrame:
        """Return the distinct quarantined updates with their rejection reasons."""
        return self.warehouse[UPDATE_QUARANTINE_TABLE].drop("run_id").distinct()

"""Streaming change feed monitors: activity, delivery quality and unmapped dimension members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.functions import notation
from tendermill.functions.amounts import dop_amount
from tendermill.functions.text import null_if_empty, fill_null_or_empty
from tendermill.operators.cleaning import (
    flag_invalid_amounts,
    nullify_missing_values,
    trim_text,
)
from tendermill.operators.dimensions import (
    MEMBER_COLUMNS,
    error_code,
    member_lookup_columns,
    natural_keys,
    find_unmatched_lookups,
)
from tendermill.operators.reshape import named, explode_variants, union_by_name
from tendermill.operators.star import DIMENSION_KEYS
from tendermill.schema import UNSPECIFIED
from tendermill.sources.scratch import materialize
from tendermill.streaming.job import StreamingAggregationJob, deduplicate_stream


class DailyActivityJob(StreamingAggregationJob):
    """Report update and process counts and the maximum valid DOP amount per day and modality."""

    name = "daily_activity"

    def summarize(self, feed_df: DataFrame) -> DataFrame:
        flagged_df = flag_invalid_amounts(feed_df, self.rules)
        updates_df = trim_text(flagged_df, ["codigo_proceso", "modalidad", "moneda"])
        group_keys = {
            "change_date": F.col("changed_at").cast("date"),
            "modality_name": fill_null_or_empty("modalidad", UNSPECIFIED),
        }
        # Streaming does not support distinct counts, so explode each update into one row for its
        # ID and one for its process code, then deduplicate and count those rows.
        null_col = F.lit(None)
        valid_dop = F.when(
            F.col("removal_reason").isNull(), dop_amount("amount", "moneda")
        )
        exploded_df = updates_df.select(
            *named(**group_keys),
            explode_variants(
                [
                    {
                        "update_id": F.col("update_id"),
                        "code": null_col,
                        "amount": valid_dop,
                    },
                    {
                        "update_id": null_col,
                        "code": null_if_empty("codigo_proceso"),
                        "amount": null_col,
                    },
                ]
            ),
        )
        return (
            deduplicate_stream(exploded_df, [*group_keys, "update_id", "code"])
            .groupBy(*group_keys)
            .agg(
                *named(
                    updates=F.count("update_id"),
                    processes=F.count("code"),
                    largest_dop_amount=F.max("amount"),
                )
            )
        )


class DeliveryQuality(StreamingAggregationJob):
    """Track duplicate, rejected and late updates in 24h export-time windows sliding every 6h."""

    name = "delivery_quality"
    late_after = "24 hours"
    alert_above_percent = 2

    def summarize(self, feed_df: DataFrame) -> DataFrame:
        deadline = F.col("changed_at") + F.expr(f"INTERVAL {self.late_after}")
        flagged_df = flag_invalid_amounts(feed_df, self.rules).select(
            "exported_at",
            "update_id",
            *named(
                rejected=F.col("removal_reason").isNotNull(),
                late=F.col("exported_at") > deadline,
            ),
        )
        deliveries_df = feed_df.select("exported_at", F.lit(True).alias("delivered"))
        counts = {
            "deliveries": F.count("delivered"),
            "updates": F.count("update_id"),
            "rejected": F.count_if("rejected"),
            "late": F.count_if("late"),
        }
        update_count = F.col("updates")
        rejected_count = F.col("rejected")
        return (
            union_by_name(
                [deliveries_df, deduplicate_stream(flagged_df, ["update_id"])]
            )
            .groupBy(F.window("exported_at", "24 hours", "6 hours"))
            .agg(*named(**counts))
            .select(
                F.col("window.start").alias("window_start"),
                *counts,
                *named(
                    retention=F.try_divide(update_count - rejected_count, update_count),
                    alert=rejected_count * 100
                    > update_count * self.alert_above_percent,
                ),
            )
        )


class UnmappedMembers(StreamingAggregationJob):
    """Report units, modalities and statuses in the feed that are missing from the dimensions."""

    name = "unmapped_members"

    def summarize(self, feed_df: DataFrame) -> DataFrame:
        unit_column = "codigo_unidad_compra"
        update_columns = ["update_id", "changed_at"]
        selected_df = feed_df.select(
            *update_columns,
            unit_column,
            "modalidad",
            "tipo_excepcion",
            "estado_proceso",
        )
        typed_df = nullify_missing_values(trim_text(selected_df)).withColumn(
            unit_column, notation.parse_integer(unit_column)
        )
        members = explode_variants(member_lookup_columns(natural_keys()).values())
        # Snapshot the dimensions so a load that swaps their files does not fail the running stream.
        dimensions = {
            name: materialize(self.warehouse[name]).frame
            for name in DIMENSION_KEYS.values()
        }
        unmatched_df = find_unmatched_lookups(
            typed_df.select(*update_columns, members), dimensions
        )
        # Deduplicate after the lookup so that state is stored only for unmatched rows.
        deduplicated_df = deduplicate_stream(unmatched_df, ["update_id", "dimension"])
        return deduplicated_df.groupBy(error_code(), *MEMBER_COLUMNS[1:]).agg(
            *named(
                updates=F.count("*"),
                first_changed_at=F.min("changed_at"),
                last_changed_at=F.max("changed_at"),
            )
        )

"""Process status history and transition times, derived from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.functions.text import null_if_empty, fill_null_or_empty
from tendermill.operators.cleaning import trim_text
from tendermill.operators.quantiles import exact_quantiles
from tendermill.operators.reshape import named, combine_by_keys
from tendermill.operators.runs import compute_state_runs
from tendermill.schema import UNKNOWN_STATUS
from tendermill.sources.scratch import materialize


def build_status_periods(change_feed: DataFrame) -> DataFrame:
    """Build SCD Type 2 status periods per process, using event time rather than arrival order."""
    changes = trim_text(change_feed, ["codigo_proceso", "estado_proceso"]).select(
        "changed_at",
        "update_id",
        null_if_empty("codigo_proceso").alias("process_code"),
        fill_null_or_empty("estado_proceso", UNKNOWN_STATUS).alias("status_name"),
    )
    deduplicated = changes.dropna(subset="process_code").distinct()
    runs = compute_state_runs(
        deduplicated, "process_code", ["changed_at", "update_id"], "status_name"
    )
    return runs.select(
        "process_code",
        *named(
            period_no=F.col("run_no").cast("int"),
            status_name=F.col("status_name"),
            valid_from=F.col("start"),
            valid_to=F.col("end"),
            is_current=F.col("end").isNull(),
            updates=F.col("events"),
        )
    )


def compute_transition_times(periods: DataFrame) -> DataFrame:
    """Compute each status transition's frequency and the hours spent in the preceding status."""
    next_periods = periods.select(
        "process_code",
        *named(period_no=F.col("period_no") - 1, to_status=F.col("status_name"))
    )
    duration_seconds = (
        (F.col("valid_to") - F.col("valid_from")).cast("decimal(20,6)").cast("double")
    )
    transitions = (
        periods.where(~F.col("is_current"))
        .join(next_periods.where(F.col("period_no") > 0), ["process_code", "period_no"])
        .select(
            "process_code",
            "to_status",
            *named(from_status=F.col("status_name"), hours=duration_seconds / 3600)
        )
    )
    transitions = materialize(transitions).frame
    group_keys = ["from_status", "to_status"]
    transition_stats = transitions.groupBy(*group_keys).agg(
        *named(
            transitions=F.count("*"),
            processes=F.count_distinct("process_code"),
            mean_hours=F.avg("hours"),
        )
    )
    duration_quantiles = exact_quantiles(
        transitions, group_keys, "hours", {"median_hours": 0.5, "p90_hours": 0.9}
    )
    return combine_by_keys(
        [transition_stats, duration_quantiles.drop("group_rows")], group_keys
    )

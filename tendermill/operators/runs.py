"""Runs of consecutive equal states per key (gaps and islands), for any number of events.

A window partitioned by key would send a hot key to one task. Instead, events are range-partitioned
by (key, order) and runs are computed within each partition. Only the first and last run of each
partition are compared to merge runs and continue the numbering across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendermill.operators.joins import join_lookup_table
from tendermill.operators.reshape import named
from tendermill.sources.scratch import materialize


def compute_state_runs(
    events_df: DataFrame, key: str, order_cols: Sequence[str], state_col: str
) -> DataFrame:
    """Return one row per run: key, 1-based ``run_no``, state, ``start``, ``end`` and ``events``.

    ``start`` is the first order column at the run's first event; ``end`` is the next run's start.
    Keys and states must not be null, and the ordering must be unique within a key.
    """
    runs = materialize(
        _compute_partition_runs(events_df, key, order_cols, state_col),
        was_cut=F.min("range") < F.max("range"),
    )
    output_cols = [key, "run_no", state_col, "start", "end", "events"]
    if not runs.metrics["was_cut"]:
        return runs.frame.select(*output_cols)

    boundary_df = materialize(_number_boundary_runs(runs.frame, key, state_col)).frame
    merged_df = boundary_df.groupBy(
        key, F.col("final_no").alias("run_no"), state_col
    ).agg(
        *named(
            start=F.min("start"),
            end=F.max_by("end", "range"),
            events=F.sum("events"),
        )
    )
    offsets_df = boundary_df.groupBy("range", key).agg(
        *named(
            shift=F.max(F.col("final_no") - F.col("run_no")),
            edge_runs=F.array(F.min("run_no"), F.max("run_no")),
        )
    )
    interior_df = (
        join_lookup_table(runs.frame, offsets_df, ["range", key])
        .where(
            ~F.coalesce(F.array_contains("edge_runs", F.col("run_no")), F.lit(False))
        )
        .withColumn("run_no", F.col("run_no") + F.coalesce("shift", F.lit(0)))
    )
    return interior_df.select(*output_cols).unionByName(merged_df)


def _compute_partition_runs(
    events_df: DataFrame, key: str, order_cols: Sequence[str], state_col: str
) -> DataFrame:
    partitioned_df = events_df.repartitionByRange(key, *order_cols).withColumn(
        "range", F.spark_partition_id()
    )
    key_window = Window.partitionBy("range", key)
    ordered_window = key_window.orderBy(*order_cols)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partitioned_df.withColumn(
            "starts_run",
            ~F.lag(state_col).over(ordered_window).eqNullSafe(F.col(state_col)),
        )
        .withColumn("run_no", F.count_if("starts_run").over(cumulative_window))
        .groupBy("range", key, "run_no", state_col)
        .agg(*named(start=F.min(order_cols[0]), events=F.count("*")))
        .withColumn("end", F.lead("start").over(key_window.orderBy("run_no")))
    )


def _number_boundary_runs(runs_df: DataFrame, key: str, state_col: str) -> DataFrame:
    """Return each partition's first and last run, with its ``final_no`` among all runs of its key."""
    run = F.struct(key, "run_no", state_col, "start", "end", "events")
    boundary_runs = F.array_distinct(F.array(F.min(run), F.max(run)))
    boundary_df = (
        runs_df.groupBy("range")
        .agg(boundary_runs.alias("runs"))
        .select("range", F.inline("runs"))
    )

    ordered_window = Window.partitionBy(key).orderBy("range", "run_no")
    run_no = F.col("run_no")
    is_same_partition = F.lag("range").over(ordered_window) == F.col("range")
    is_same_state = F.lag(state_col).over(ordered_window) == F.col(state_col)
    increment = (
        F.when(is_same_partition, run_no - 1).when(is_same_state, 0).otherwise(run_no)
    )
    return boundary_df.withColumns(
        {
            "step": increment,
            "end": F.coalesce("end", F.lead("start").over(ordered_window)),
        }
    ).withColumn("final_no", F.sum("step").over(ordered_window))

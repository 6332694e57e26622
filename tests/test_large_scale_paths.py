"""Test large-scale code paths on small data by disabling broadcasts and dropping shuffle output."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tendermill.catalog import all_queries
from tendermill.equivalent_sql import equivalent_sql
from tests.comparing import assert_matches_sql

# Together, these queries cover every type of join, write and counter that the jobs rely on.
QUERIES = [
    "amount_outliers",
    "export_to_yearly_kpis",
    "fx_yearly_totals",
    "linked_process_clusters",
    "process_status_history",
    "refresh_from_change_feed",
]


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def unregister_shuffle_output() -> None:
        delay_seconds = 0.2
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.2

    thread = threading.Thread(target=unregister_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize("name", QUERIES)
def test_results_match_sql_despite_shuffle_output_loss(unbroadcast, awkward_dir, name):
    with losing_shuffle_output(unbroadcast):
        result_df = all_queries()[name](unbroadcast, awkward_dir)
        assert_matches_sql(result_df, awkward_dir, equivalent_sql()[name])

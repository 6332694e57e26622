"""Tests for the physical plan properties that performance at scale depends on."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from tendermill.operators.facts import select_fact_columns, lookup_dimension_keys
from tendermill.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    join_lookup_table,
    get_input_size_bytes,
)
from tendermill.operators.measures import evaluate_measures
from tendermill.operators.quantiles import exact_median
from tendermill.operators.ranking import get_latest_versions
from tendermill.operators.staging import stage_export, staging_rows
from tendermill.operators.star import StarSchema
from tendermill.reports import queries
from tendermill.schema import FACT_TABLE, STAGING_TABLE
from tendermill.sources.dataset import EXPORT_TABLE, CHANGE_FEED_TABLE, Dataset
from tendermill.sources.scratch import materialize
from tests.rows import fact_row, overwrite_tables


@pytest.fixture(scope="module")
def dataset(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def operators(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def get_scanned_columns(df: DataFrame) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", get_physical_plan(df)))
        )
    )


def test_cleaning_uses_no_shuffle_or_python_udf(dataset):
    staged_df = staging_rows(stage_export(dataset[EXPORT_TABLE]))
    assert set(operators(staged_df)) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Generate",
        "Filter",
    }


def test_small_dimensions_are_broadcast(dataset):
    facts_df = select_fact_columns(
        lookup_dimension_keys(dataset[STAGING_TABLE], dataset)
    )
    assert [name for name in operators(facts_df) if "Join" in name] == [
        "BroadcastHashJoin"
    ] * 3


def test_large_dimensions_are_not_broadcast(unbroadcast, awkward_dir):
    assert "BroadcastExchange" not in operators(
        StarSchema(Dataset(unbroadcast, awkward_dir)).flattened()
    )


def test_small_file_with_many_rows_is_not_broadcast(session_with):
    session = session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = materialize(
        session.range(3_000_000).selectExpr("hash(id) % 4 AS key")
    ).frame
    assert get_input_size_bytes(lookup_df) < BROADCAST_LIMIT_BYTES
    assert "BroadcastExchange" not in operators(
        join_lookup_table(lookup_df.limit(1), lookup_df, ["key"])
    )


def test_cleaned_integrity_checks_prune_unused_columns(spark, awkward_dir):
    checks_df = queries.cleaned_integrity_checks(spark, awkward_dir)
    assert get_scanned_columns(checks_df) == {"codigo_proceso", "monto_estimado"}


def test_measure_prunes_year_partitions_and_skips_unused_dimensions(warehouse):
    overwrite_tables(warehouse, {FACT_TABLE: [fact_row(1)]})
    measures_df = evaluate_measures(
        StarSchema(warehouse), ["dop_total"], filters={"pub_year": [2024, 2025]}
    )
    assert re.search(
        r"PartitionFilters: \[pub_year#\d+ IN \(2024,2025\)\]",
        get_physical_plan(measures_df),
    )
    assert get_scanned_columns(measures_df) == {"currency", "estimated_amount"}


def test_older_versions_are_dropped_before_the_shuffle(dataset):
    plan_nodes = operators(
        get_latest_versions(dataset[CHANGE_FEED_TABLE], "codigo_proceso")
    )
    assert plan_nodes.index("WindowGroupLimit") < plan_nodes.index("Exchange")


def test_fx_rate_lookup_uses_broadcast_hash_join_without_shuffle(spark, awkward_dir):
    plan_nodes = operators(queries.fx_converted_facts(spark, awkward_dir))
    assert "BroadcastHashJoin" in plan_nodes and "Exchange" not in plan_nodes


def test_median_second_scan_pushes_down_narrow_range_filter(spark):
    median_df = exact_median(
        materialize(spark.range(1, 1002)).frame, [], "id", "median"
    )
    pushed_range = re.search(
        r"GreaterThanOrEqual\(id,(\d+)\), LessThanOrEqual\(id,(\d+)\)",
        get_physical_plan(median_df),
    )
    assert 450 < int(pushed_range[1]) <= int(pushed_range[2]) < 550
    assert median_df.first().median == 501

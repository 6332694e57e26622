"""Test warehouse setup and staging loads, for Parquet and JDBC."""

import logging

import pytest

from tendermill.errors import (
    TendermillError,
)
from tendermill.plans import queries
from tendermill.plans.create_warehouse import create_warehouse
from tendermill.plans.refresh_star import refresh_star
from tendermill.schema import FACT_TABLE, STAGING_TABLE
from tendermill.sources.tables import Table
from tendermill.sources.warehouse import Warehouse
from tests.rows import (
    collect_sorted_values,
    fact_row,
    overwrite_tables,
    frame,
    staging_row,
)

OLD_ROW = staging_row(codigo_proceso="old")
NEW_ROW = staging_row(codigo_proceso="new")
OVERLONG_ROW = staging_row(moneda="x" * 51)


@pytest.fixture
def loaded(warehouse) -> Warehouse:
    overwrite_tables(warehouse, {STAGING_TABLE: [OLD_ROW]})
    return warehouse


def codes(warehouse: Warehouse) -> list[str]:
    return collect_sorted_values(warehouse[STAGING_TABLE], "codigo_proceso")


def test_setup_truncates_only_the_five_warehouse_tables(spark, loaded):
    loaded.replace({"notes": spark.range(2)})
    description_df = create_warehouse(loaded)
    assert collect_sorted_values(description_df, "row_count") == [0] * 45
    assert loaded["notes"].count() == 2


def test_load_preserves_constraint_metadata(loaded):
    assert loaded[STAGING_TABLE].schema["moneda"].metadata == {"max_length": 50}


def test_dry_run_setup_starts_from_input_tables(spark, awkward_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO):
        queries.create_warehouse(spark, awkward_dir)
    row_count = spark.read.parquet(f"{awkward_dir}/{FACT_TABLE}.parquet").count()
    assert row_count and f"'{FACT_TABLE}': {row_count}" in caplog.text
    with pytest.raises(FileNotFoundError):
        queries.create_warehouse(spark, str(tmp_path / "absent"))


def test_registered_tables_are_queryable_with_sql(spark, warehouse):
    create_warehouse(warehouse, "compras")
    assert spark.table(f"compras.{FACT_TABLE}").count() == 0
    overwrite_tables(warehouse, {FACT_TABLE: [fact_row(1), fact_row(2, pub_year=None)]})
    assert collect_sorted_values(
        spark.sql(f"SELECT pub_year FROM compras.{FACT_TABLE}"), "pub_year"
    ) == [2025, None]


def test_register_does_not_drop_managed_table(spark, warehouse):
    spark.sql("CREATE DATABASE ajena")
    spark.range(2).write.saveAsTable(f"ajena.{STAGING_TABLE}")
    with pytest.raises(TendermillError, match="not an external table"):
        warehouse.register("ajena")
    assert spark.table(f"ajena.{STAGING_TABLE}").count() == 2

"""Setup job: create a catalog database with five empty tables and record their constraints."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.functions.text import quote_identifier
from tendermill.operators.reshape import create_literal_df, union_by_name
from tendermill.operators.star import TableProvider
from tendermill.schema import TABLE_SCHEMAS
from tendermill.sources.sql_catalog import parse_column_constraints
from tendermill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def create_warehouse(warehouse: Warehouse, database: str | None = None) -> DataFrame:
    """Recreate empty staging, dimension and fact tables, and return their catalog metadata.

    Dropped row counts are logged. ``database`` is created if it does not exist, and later jobs keep
    it up to date. By default, it is named after the run and stored in the warehouse directory.
    """
    existing_tables = {
        name: name for name in TABLE_SCHEMAS if warehouse.table(name).exists()
    }
    dropped_counts = (
        dict(count_rows(warehouse, existing_tables, "table_name").collect())
        if existing_tables
        else {}
    )
    warehouse.create()
    database_path = None if database else f"{warehouse.location}/_catalog"
    database = database or f"tendermill_{warehouse.run_id}"
    warehouse.register(database, database_path)
    log.info(
        "Created %s in %s; rows dropped: %s",
        database,
        warehouse.location,
        dropped_counts,
    )
    return describe_database(warehouse.spark, database)


def count_rows(
    tables: TableProvider, table_labels: dict[str, str], label_col: str
) -> DataFrame:
    """Return each table's ``row_count``, labeled according to ``table_labels``."""
    return union_by_name(
        tables[table].agg(
            F.lit(label).alias(label_col), F.count("*").alias("row_count")
        )
        for table, label in table_labels.items()
    )


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per catalog table column, with its type, constraints and table row count."""
    tables = {
        name: spark.table(f"{quote_identifier(database)}.{name}")
        for name in TABLE_SCHEMAS
    }
    columns = [
        {
            "table_name": name,
            "column_name": column.name,
            "data_type": column.dataType.simpleString(),
            "required": False,
            **parse_column_constraints(column),
        }
        for name, table in tables.items()
        for column in table.schema
    ]
    schema = "table_name string, column_name string, data_type string, required boolean, max_length int"
    row_counts_df = count_rows(tables, {name: name for name in tables}, "table_name")
    return create_literal_df(spark, columns, schema).join(
        row_counts_df, "table_name", "left"
    )

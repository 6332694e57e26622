"""Register tables in the Spark catalog for SQL clients and dashboards."""

import json
from collections.abc import Sequence

from pyspark.sql.types import StructField, StructType

from tendermill.errors import TendermillError
from tendermill.functions.text import literal, quote_identifier
from tendermill.schema import BOOKKEEPING
from tendermill.sources.tables import Table


def register_tables(
    tables: Sequence[Table], database: str, folder: str | None = None
) -> None:
    """Create or replace external tables, creating the database in ``folder`` if it does not exist.

    Dropping these tables does not delete their files. Without a metastore, they stay registered
    only until the application exits.
    """
    location_clause = f" LOCATION {literal(folder)}" if folder else ""
    tables[0].spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}{location_clause}"
    )
    for table in tables:
        _register_table(table, f"{quote_identifier(database)}.{table.folder.name}")


def parse_column_constraints(column: StructField) -> dict:
    """Parse a registered column's constraints from the JSON in its catalog comment."""
    return json.loads(column.metadata.get("comment", "{}"))


def _register_table(table: Table, name: str) -> None:
    spark = table.spark
    partition_column = table.partition_column
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise TendermillError(
                f"{name} is not an external table; dropping it could lose data"
            )
        spark.sql(f"DROP TABLE {name}")
    columns_ddl = ", ".join(
        f"{column.name} {column.dataType.simpleString()} COMMENT '{json.dumps(column.metadata)}'"
        for column in StructType.fromJson(table.description()["schema"])
        if column.name not in BOOKKEEPING
    )
    partition_clause = (
        f"PARTITIONED BY ({partition_column})" if partition_column else ""
    )
    location = literal(table.folder.qualified())
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {location}"
    )
    if partition_column and table.files():
        spark.catalog.recoverPartitions(name)

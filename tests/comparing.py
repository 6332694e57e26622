"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tendermill.equivalent_sql import expand_includes

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_same_rows(
    found: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    found, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (found, expected)
    )
    for found_row, expected_row in zip(found, expected):
        rows_match = len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        )
        assert rows_match, f"\nfound    {found_row}\nexpected {expected_row}"
    assert len(found) == len(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(expand_includes(statement)).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the column names, types and rows match the statement's result in DuckDB."""
    sql_schema = fetch_sql_rows(data_dir, f"DESCRIBE {statement}")
    expected_dtypes = [
        (name, _SPARK_TYPES.get(sql_type.lower(), sql_type.lower()))
        for name, sql_type, *_ in sql_schema
    ]
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df, fetch_sql_rows(data_dir, statement))

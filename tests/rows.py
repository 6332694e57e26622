"""Helpers for building small test tables. All names, codes and URLs are synthetic."""

import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from tendermill.schema import CLEANED_HEADER, SOURCE_COLUMNS, TABLE_SCHEMAS
from tendermill.sources.dataset import (
    CLEANED_ARCHIVE,
    EXPORT_TABLE,
    EXPORT_ARCHIVE,
    CHANGE_FEED_TABLE,
    FX_RATES_TABLE,
)
from tendermill.sources.warehouse import Warehouse

_SOURCE_FIELDS = [(name, pa.string()) for name in SOURCE_COLUMNS]
_ARCHIVE_FIELDS = [
    ("file_id", pa.int64()),
    ("record_no", pa.int64()),
    ("record_text", pa.string()),
]
_TIMESTAMP_FIELDS = [
    (name, pa.timestamp("us")) for name in ("changed_at", "exported_at")
]

TABLE_FIELDS = {
    EXPORT_TABLE: _SOURCE_FIELDS,
    CHANGE_FEED_TABLE: [("update_id", pa.int64()), *_TIMESTAMP_FIELDS, *_SOURCE_FIELDS],
    EXPORT_ARCHIVE: _ARCHIVE_FIELDS,
    CLEANED_ARCHIVE: _ARCHIVE_FIELDS,
    FX_RATES_TABLE: [
        ("rate_id", pa.int64()),
        ("currency", pa.string()),
        ("rate_date", pa.date32()),
        ("dop_per_unit", pa.decimal128(18, 6)),
    ],
    **{
        name: [(field.name, to_arrow_type(field.dataType)) for field in schema]
        for name, schema in TABLE_SCHEMAS.items()
    },
}


def raw_row(**overrides) -> dict:
    """Build a valid raw export row."""
    return {
        "codigo_proceso": "ABC-2025-1",
        "codigo_unidad_compra": "7",
        "unidad_compra": "Hospital Norte",
        "modalidad": "Subasta",
        "tipo_excepcion": "Ninguna",
        "caratula": "Compra de gasas",
        "estado_proceso": "Abierto",
        "moneda": "DOP",
        "monto_estimado": "250.50",
        "fecha_publicacion": "2025-05-20",
        "hora_publicacion": "09:30",
        "dirigido_mipymes": "Sí",
        "dirigido_mipymes_mujeres": "No",
        "objeto_proceso": "Suministros",
        "decreto_presidencial": None,
        "compra_verde": "NO",
        "compra_conjunta": "no",
        "url": "https://compras.example/1",
    } | overrides


def staging_row(**overrides) -> dict:
    """Build the typed staging equivalent of :func:`raw_row`."""
    return (
        raw_row(
            codigo_unidad_compra=7,
            monto_estimado=Decimal("250.50"),
            fecha_publicacion=date(2025, 5, 20),
            dirigido_mipymes=True,
            dirigido_mipymes_mujeres=False,
            compra_verde=False,
            compra_conjunta=False,
            pub_year=2025,
            pub_month=5,
            pub_quarter=2,
        )
        | overrides
    )


def update_row(update_id: int, day: int = 1, **overrides) -> dict:
    """Build a change feed row changed at noon on ``day`` of February 2026 and exported an hour later."""
    timestamps = {
        "changed_at": datetime(2026, 2, day, 12),
        "exported_at": datetime(2026, 2, day, 13),
    }
    return {"update_id": update_id} | timestamps | raw_row(**overrides)


def fact_row(fact_id: int, amount: str | None = "100", **overrides) -> dict:
    """Build a fact row with a process code derived from ``fact_id`` and all dimension keys set to 1."""
    return {
        "fact_id": fact_id,
        "process_code": f"P{fact_id}",
        "unit_key": 1,
        "modality_key": 1,
        "status_key": 1,
        "publication_date": date(2025, 5, 20),
        "currency": "DOP",
        "estimated_amount": amount and Decimal(amount),
        "is_mipymes": False,
        "process_object": "Suministros",
        "pub_year": 2025,
        "pub_month": 5,
        "pub_quarter": 2,
    } | overrides


def make_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow table from dictionaries or from tuples in column order."""
    schema = pa.schema(TABLE_FIELDS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark: SparkSession, table_name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), _build_schema_ddl(table_name)
    )


def _build_schema_ddl(table_name: str) -> str:
    spark_types = {
        "int64": "bigint",
        "int32": "int",
        "bool": "boolean",
        "date32[day]": "date",
    }
    spark_types |= {"timestamp[us]": "timestamp_ntz"}
    fields = (
        (name, str(dtype).replace("decimal128", "decimal"))
        for name, dtype in TABLE_FIELDS[table_name]
    )
    return ", ".join(
        f"{name} {spark_types.get(dtype, dtype)}" for name, dtype in fields
    )


def overwrite_tables(warehouse: Warehouse, tables: dict[str, list]) -> None:
    """Overwrite warehouse tables with the given rows."""
    warehouse.replace(
        {name: frame(warehouse.spark, name, rows) for name, rows in tables.items()}
    )


def write_dataset(output_dir: Path, tables: dict[str, list]) -> str:
    """Write a complete Parquet dataset, leaving any unspecified tables empty."""
    for name in TABLE_FIELDS:
        arrow_table = make_arrow_table(name, tables.get(name, []))
        pq.write_table(arrow_table, output_dir / f"{name}.parquet", row_group_size=200)
    return str(output_dir)


def write_csv_file(path: Path, rows: list[dict], encoding: str = "utf-8") -> str:
    """Write rows to a CSV file, mapping column names to headers with ``CLEANED_HEADER``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(CLEANED_HEADER.get(name, name) for name in rows[0])
        writer.writerows(row.values() for row in rows)
    return str(path)


def drop_keys(row: dict, *keys: str) -> dict:
    return {key: value for key, value in row.items() if key not in keys}


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, with nulls last."""
    values = [row[0] for row in df.select(column).collect()]
    return sorted(values, key=lambda value: (value is None, value))

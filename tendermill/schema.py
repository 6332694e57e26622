"""Source export columns and schemas of the five warehouse tables.

Parquet does not enforce constraints, so they are declared as field metadata. They are stored with
each table and validated by :mod:`tendermill.operators.constraints`.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STAGING_TABLE = "staging_procurement"
FACT_TABLE = "fact_procurement"
UNIT_TABLE = "dim_purchasing_unit"
MODALITY_TABLE = "dim_modality"
STATUS_TABLE = "dim_process_status"

# Default dimension members for values missing from the source.
UNSPECIFIED = "No especificado"
UNKNOWN_STATUS = "Desconocido"

MONEY_TYPE = DecimalType(18, 2)
MONEY_TOTAL_TYPE = DecimalType(38, 2)


def _field(name: str, data_type: DataType, **constraints) -> StructField:
    return StructField(name, data_type, metadata=constraints)


def _text(name: str, max_length: int, **constraints) -> StructField:
    return _field(name, StringType(), max_length=max_length, **constraints)


def _key(name: str) -> StructField:
    return _field(name, LongType(), required=True, unique=True)


DATE_PARTS = ("pub_year", "pub_month", "pub_quarter")
_DATE_PART_FIELDS = [_field(name, IntegerType()) for name in DATE_PARTS]

TABLE_SCHEMAS = {
    STAGING_TABLE: StructType(
        [
            _text("codigo_proceso", 255, required_by_fact=True),
            _field("codigo_unidad_compra", LongType(), required_by_fact=True),
            _text("unidad_compra", 500),
            _text("modalidad", 255),
            _text("tipo_excepcion", 500),
            _field("caratula", StringType()),
            _text("estado_proceso", 255),
            _text("moneda", 50),
            _field("monto_estimado", MONEY_TYPE),
            _field("fecha_publicacion", DateType()),
            _text("hora_publicacion", 50),
            _field("dirigido_mipymes", BooleanType()),
            _field("dirigido_mipymes_mujeres", BooleanType()),
            _text("objeto_proceso", 255),
            _text("decreto_presidencial", 255),
            _field("compra_verde", BooleanType()),
            _field("compra_conjunta", BooleanType()),
            _field("url", StringType()),
            *_DATE_PART_FIELDS,
        ]
    ),
    UNIT_TABLE: StructType(
        [
            _key("unit_key"),
            _key("unit_code"),
            _text("unit_name", 500, required=True),
        ]
    ),
    MODALITY_TABLE: StructType(
        [
            _key("modality_key"),
            _text("modality_name", 255, required=True),
            _text("exception_type", 500, required=True),
        ]
    ),
    STATUS_TABLE: StructType(
        [
            _key("status_key"),
            _text("status_name", 255, required=True, unique=True),
        ]
    ),
    FACT_TABLE: StructType(
        [
            _key("fact_id"),
            _text("process_code", 255, required=True),
            _field("unit_key", LongType(), key_of=UNIT_TABLE),
            _field("modality_key", LongType(), key_of=MODALITY_TABLE),
            _field("status_key", LongType(), key_of=STATUS_TABLE),
            _field("publication_date", DateType()),
            _text("currency", 50),
            _field("estimated_amount", MONEY_TYPE),
            _field("is_mipymes", BooleanType()),
            _field("is_mipymes_women", BooleanType()),
            _field("is_green_purchase", BooleanType()),
            _field("is_joint_purchase", BooleanType()),
            _text("process_object", 255),
            *_DATE_PART_FIELDS,
        ]
    ),
}

STAGING_COLUMNS = tuple(TABLE_SCHEMAS[STAGING_TABLE].names)
FACT_COLUMNS = tuple(TABLE_SCHEMAS[FACT_TABLE].names)
SOURCE_COLUMNS = tuple(name for name in STAGING_COLUMNS if name not in DATE_PARTS)
FLAG_COLUMNS = (
    "dirigido_mipymes",
    "dirigido_mipymes_mujeres",
    "compra_verde",
    "compra_conjunta",
)

# Column name -> CSV header name, for source files and cleaned files.
SOURCE_HEADER = {name: name.upper() for name in SOURCE_COLUMNS}
CLEANED_HEADER = SOURCE_HEADER | dict(zip(DATE_PARTS, ("YEAR", "MONTH", "QUARTER")))

# Fact column -> source column in staging.
FACT_SOURCE_COLUMNS = {
    "process_code": "codigo_proceso",
    "publication_date": "fecha_publicacion",
    "currency": "moneda",
    "estimated_amount": "monto_estimado",
    "is_mipymes": "dirigido_mipymes",
    "is_mipymes_women": "dirigido_mipymes_mujeres",
    "is_green_purchase": "compra_verde",
    "is_joint_purchase": "compra_conjunta",
    "process_object": "objeto_proceso",
    **{name: name for name in DATE_PARTS},
}

FEED_SCHEMA = ", ".join(
    [
        "update_id bigint",
        "changed_at timestamp_ntz",
        "exported_at timestamp_ntz",
        *(f"{name} string" for name in SOURCE_COLUMNS),
    ]
)


def get_column_constraints(table_name: str, constraint: str) -> dict:
    """Map each column of a table that declares ``constraint`` to the constraint's value."""
    return {
        field.name: field.metadata[constraint]
        for field in TABLE_SCHEMAS[table_name]
        if constraint in field.metadata
    }


# Internal audit columns in the staging and fact tables, hidden from readers: the number of the
# staging load that ingested the row, and the timestamp and ID of the change that produced it.
LOAD_NUMBER, VERSION = BOOKKEEPING = ("_load_number", "_version")

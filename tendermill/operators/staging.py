"""Cast rows to the 21-column staging schema and reject invalid rows.

The staging functions return every row with a ``refusal_reason``, which is null for valid rows, so
the accepted and rejected rows always add up to the input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.errors import require_columns
from tendermill.functions import notation
from tendermill.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    nullify_missing_values,
    cast_export,
)
from tendermill.operators.reshape import with_columns_no_pushdown
from tendermill.schema import (
    DATE_PARTS,
    FLAG_COLUMNS,
    SOURCE_COLUMNS,
    STAGING_TABLE,
    STAGING_COLUMNS,
    get_column_constraints,
)

TEXT_TOO_LONG = "Text too long"
NULL_PROCESS_CODE = "Null process code"
NULL_UNIT_CODE = "Null unit code"


def check_text_too_long() -> Column:
    """Return a rejection reason if a text column exceeds its maximum length in code points."""
    cases = (
        f"WHEN length({name}) > {max_length} THEN '{TEXT_TOO_LONG}: {name}'"
        for name, max_length in get_column_constraints(
            STAGING_TABLE, "max_length"
        ).items()
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def refuse(df: DataFrame, *reasons: Column) -> DataFrame:
    """Set ``refusal_reason`` to the first applicable reason, preserving any existing one."""
    existing_reason = ["refusal_reason"] if "refusal_reason" in df.columns else []
    return with_columns_no_pushdown(
        df, refusal_reason=F.coalesce(*existing_reason, *reasons)
    )


def check_null_process_code() -> Column:
    """Return a rejection reason if the process code, which identifies a fact, is null."""
    return F.when(F.col("codigo_proceso").isNull(), NULL_PROCESS_CODE)


def check_null_unit_code() -> Column:
    """Return a rejection reason if the purchasing unit code is null."""
    return F.when(F.col("codigo_unidad_compra").isNull(), NULL_UNIT_CODE)


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows without a rejection reason."""
    return df.where(F.col("refusal_reason").isNull()).drop("refusal_reason")


def refused(df: DataFrame) -> DataFrame:
    """Return the rows with a rejection reason."""
    return df.where(F.col("refusal_reason").isNotNull())


def count_rejections(df: DataFrame) -> dict[str | None, int]:
    """Count rows per rejection reason (low cardinality), with accepted rows under ``None``."""
    return dict(df.groupBy("refusal_reason").count().collect())


def stage_typed_rows(typed_df: DataFrame) -> DataFrame:
    """Nullify missing-value markers, parse unit codes, use rounded amounts and check lengths."""
    df = nullify_missing_values(typed_df).withColumns(
        {
            "codigo_unidad_compra": notation.parse_integer("codigo_unidad_compra"),
            "monto_estimado": F.col("rounded_amount"),
        }
    )
    amount_reasons = [F.col("removal_reason")] if "removal_reason" in df.columns else []
    return refuse(df, *amount_reasons, check_text_too_long()).drop(
        "rounded_amount", "removal_reason"
    )


def stage_export(raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean and cast export rows in one pass. Extra columns pass through."""
    return stage_typed_rows(cast_export(raw_df, rules))


def stage_updates(
    feed_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Stage the change feed. Updates without a process code cannot be applied and are rejected."""
    required_cols = ("update_id", "changed_at", *SOURCE_COLUMNS)
    require_columns(feed_df.columns, required_cols, "The change feed")
    return refuse(
        stage_export(feed_df.select(*required_cols), rules), check_null_process_code()
    )


def cast_cleaned_rows(text_df: DataFrame) -> DataFrame:
    """Cast the string columns of cleaned files back to their types, without trimming."""
    return text_df.withColumns(
        {
            "monto_estimado": notation.number("monto_estimado"),
            "fecha_publicacion": notation.date("fecha_publicacion"),
            **{name: notation.parse_saved_flag(name) for name in FLAG_COLUMNS},
            **{name: notation.parse_integer(name, "int") for name in DATE_PARTS},
        }
    )


def stage_cleaned_rows(text_df: DataFrame) -> DataFrame:
    """Cast the string columns of cleaned files for staging. Only overlong text is rejected."""
    validated_df = refuse(text_df, check_text_too_long()).withColumn(
        "amount_text", F.col("monto_estimado")
    )
    staged_df = cast_cleaned_rows(validated_df).withColumns(
        {
            "codigo_unidad_compra": notation.parse_integer("codigo_unidad_compra"),
            "monto_estimado": notation.round_to_cents(
                "amount_text", F.col("monto_estimado")
            ),
        }
    )
    return staged_df.drop("amount_text")


def staging_rows(df: DataFrame) -> DataFrame:
    """Return the accepted rows with only the staging columns."""
    return accepted(df).selectExpr(*STAGING_COLUMNS)

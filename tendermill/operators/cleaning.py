"""Cleaning rules: trim the export, cast its columns, and filter out rows with invalid amounts.

Rows are filtered on amount only. Unparseable dates and flags become null, and duplicates are kept.
All operations are projections or filters, so they need no shuffle and also support streaming.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.errors import require_columns
from tendermill.functions import notation
from tendermill.functions.amounts import AMOUNT_LIMIT, DOP, removal_reason
from tendermill.functions.text import null_if_missing, trim_whitespace
from tendermill.operators.reshape import with_columns_no_pushdown, with_columns_batched
from tendermill.schema import FLAG_COLUMNS, SOURCE_COLUMNS


@dataclass(frozen=True)
class CleaningRules:
    """Source-specific settings: the amount limit and additional date formats."""

    amount_limit: float = AMOUNT_LIMIT
    other_date_formats: tuple[str, ...] = ()


DEFAULT_RULES = CleaningRules()


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def trim_text(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim the given columns, or all string columns by default. Nulls are preserved."""
    return with_columns_batched(
        df, {name: trim_whitespace(name) for name in columns or _text_columns(df)}
    )


def nullify_missing_values(df: DataFrame) -> DataFrame:
    """Replace empty strings and missing-value markers with null in all string columns."""
    return with_columns_batched(
        df, {name: null_if_missing(name) for name in _text_columns(df)}
    )


def validate_source(raw_df: DataFrame) -> None:
    """Raise an error listing any of the 18 required columns missing from the export."""
    require_columns(raw_df.columns, SOURCE_COLUMNS, "The export")


def flag_invalid_amounts(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add the unrounded ``amount``, ``rounded_amount`` and ``removal_reason`` (null if valid).

    Input columns are unchanged, and only ``monto_estimado`` is required.
    """
    amount = F.col("amount")
    trimmed_df = raw_df.withColumn("amount_text", trim_whitespace("monto_estimado"))
    flagged_df = with_columns_no_pushdown(
        trimmed_df, amount=notation.number("amount_text")
    ).withColumns(
        {
            "removal_reason": removal_reason(amount, rules.amount_limit),
            "rounded_amount": notation.round_to_cents("amount_text", amount),
        }
    )
    return flagged_df.drop("amount_text")


def kept(flagged_df: DataFrame) -> DataFrame:
    """Return the rows without a removal reason."""
    return flagged_df.where(F.col("removal_reason").isNull()).drop("removal_reason")


def cast_export(raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trim and cast all rows, adding date parts, ``removal_reason`` and ``rounded_amount``.

    Extra columns are passed through, and trimmed if they are strings.
    """
    validate_source(raw_df)
    non_string_columns = set(SOURCE_COLUMNS).difference(_text_columns(raw_df))
    string_df = raw_df.withColumns(
        {name: F.col(name).cast("string") for name in non_string_columns}
    )
    typed_df = trim_text(
        flag_invalid_amounts(string_df, rules), _text_columns(string_df)
    ).withColumns(
        {
            "monto_estimado": F.col("amount"),
            "fecha_publicacion": notation.date(
                "fecha_publicacion", rules.other_date_formats
            ),
            **{name: notation.flag(name) for name in FLAG_COLUMNS},
        }
    )
    return typed_df.withColumns(notation.date_parts("fecha_publicacion")).drop("amount")


def clean(raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the typed rows with ``0 <= amount < limit``, leaving the amount unrounded."""
    return kept(cast_export(raw_df, rules)).drop("rounded_amount")


def rejected_rows(raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the raw rows that :func:`clean` filters out, with their ``removal_reason``."""
    flagged_df = flag_invalid_amounts(raw_df, rules).drop("amount", "rounded_amount")
    return flagged_df.where(F.col("removal_reason").isNotNull())


def filter_by_currency(
    df: DataFrame, currency: str = DOP, column: str = "currency"
) -> DataFrame:
    """Filter to a single currency so that amounts can be summed."""
    return df.where(F.col(column) == currency)

"""Whitespace trimming and null token handling.

These functions take a column name, not an expression: each evaluates its input several times, so
nesting them would multiply the work. Apply them in successive projections instead.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, including the separators U+001C to U+001F. The highest is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Tokens that spreadsheets and DataFrame libraries write for missing values.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def quote_identifier(name: str) -> str:
    """Quote a column name so Spark resolves it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_whitespace(col_name: str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces.

    As a fast path, text that starts and ends with printable ASCII is returned unchanged. That
    check is about four times cheaper than trimming a set of characters.
    """
    text = quote_identifier(col_name)
    last_byte = f"substring(cast({text} AS binary), -1)"
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return F.expr(f"if({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))")


def is_one_of(col_name: str, words: Iterable[str]) -> Column:
    """Like ``Column.isin``, but built in one JVM call instead of several per value."""
    return F.expr(f"{quote_identifier(col_name)} IN ({', '.join(map(literal, words))})")


def null_if_missing(col_name: str, words: Iterable[str] = NULL_TOKENS) -> Column:
    """Replace empty strings and null tokens with null."""
    return F.when(~is_one_of(col_name, ("", *words)), F.col(quote_identifier(col_name)))


def null_if_empty(col_name: str) -> Column:
    """Replace empty strings with null, leaving null tokens unchanged."""
    return null_if_missing(col_name, words=())


def fill_null_or_empty(col_name: str, placeholder: str) -> Column:
    """Replace nulls and empty strings with the placeholder."""
    return F.coalesce(null_if_empty(col_name), F.lit(placeholder))


def normalize_name(col_name: str) -> Column:
    """Trim, uppercase and collapse whitespace so that variants of a name compare equal."""
    return F.upper(F.trim(F.regexp_replace(col_name, f"[{WHITE_SPACE}]+", " ")))

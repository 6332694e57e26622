"""Parse numbers, dates and flags from strings. Unparseable values become null.

Spark's casts are more lenient than the source format (``45d``, ``0x1p3``, ``2024-1``, padded text),
so each cast is guarded by a regex. The functions take a column name.
"""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from tendermill.functions.text import is_one_of
from tendermill.schema import DATE_PARTS, MONEY_TYPE

NUMBER_PATTERN = (
    r"(?i)^[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity)\z"
)
INTEGER_PATTERN = r"^[+-]?[0-9]++(?:\.0*+)?\z"
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"

# Values used in the source's yes/no columns, matched case-insensitively.
YES_WORDS = ("SI", "SÍ")
NO_WORDS = ("NO",)


def _case_variants(words: Iterable[str]) -> tuple[str, ...]:
    """Return all strings that uppercase to one of ``words``, to avoid per-row case conversion."""
    latin_chars = [chr(code) for code in range(0x250)]
    return tuple(
        "".join(letters)
        for word in words
        for letters in product(
            *([c for c in latin_chars if c.upper() == letter] for letter in word)
        )
    )


_YES_SPELLINGS = _case_variants(YES_WORDS)
_NO_SPELLINGS = _case_variants(NO_WORDS)


def number(col_name: str) -> Column:
    """Parse a double. Sign, exponent and infinity are allowed; separators and ``NaN`` are not."""
    text = F.col(col_name)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def round_to_cents(col_name: str, value: Column) -> Column:
    """Round a numeric string half up to cents, given its parsed ``value`` from :func:`number`.

    The string is rounded directly because the nearest double can fall on the other side of a tie.
    ``value`` only guards against exponents that are expensive to expand, such as ``1e-999999999``.
    """
    magnitude = F.abs(value)
    rounded = F.col(col_name).try_cast(MONEY_TYPE)
    return F.when(magnitude < 0.001, F.lit(0).cast(MONEY_TYPE)).when(
        magnitude <= 1e16, rounded
    )


def parse_integer(col_name: str, data_type: str = "bigint") -> Column:
    """Parse an integer, treating ``10``, ``0010`` and ``10.0`` as the same value."""
    digits = F.substring_index(col_name, ".", 1)
    return F.when(F.col(col_name).rlike(INTEGER_PATTERN), digits.try_cast(data_type))


def date(col_name: str, fallback_formats: Iterable[str] = ()) -> Column:
    """Parse a ``yyyy-MM-dd`` date with an optional time, then try the fallback formats in order."""
    iso_date = F.when(
        F.col(col_name).rlike(DATE_PATTERN),
        F.substring_index(col_name, " ", 1).try_cast("date"),
    )
    return F.coalesce(
        iso_date, *(F.try_to_date(col_name, fmt) for fmt in fallback_formats)
    )


def date_parts(col_name: str) -> dict[str, Column]:
    """Return the year, month and quarter of a date column, keyed by warehouse column name."""
    return dict(
        zip(DATE_PARTS, (F.year(col_name), F.month(col_name), F.quarter(col_name)))
    )


def flag(col_name: str) -> Column:
    """Parse a source yes/no flag as a boolean. Any other value becomes null."""
    return F.when(is_one_of(col_name, _NO_SPELLINGS), False).when(
        is_one_of(col_name, _YES_SPELLINGS), True
    )


def parse_saved_flag(col_name: str) -> Column:
    """Parse a flag from a cleaned file, accepting only ``True`` or ``False``."""
    text = F.col(col_name)
    return F.when(text == "False", False).when(text == "True", True)


def format_flag(col_name: str) -> Column:
    """Serialize a boolean in the format expected by :func:`parse_saved_flag`."""
    value = F.col(col_name)
    return F.when(value, "True").when(~value, "False")

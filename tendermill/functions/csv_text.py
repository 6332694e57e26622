"""Parse individual CSV records into fields with Spark's built-in parser.

The dialect is comma-delimited, escapes quotes by doubling them and allows line breaks in quoted
fields. A quote opens a quoted field only at the start of a field, so ``12" pipe`` is literal text.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# By default, the parser treats backslash, NUL and U+FFFF as control characters.
_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n"}

# Appended to each record, as the parser cannot tell an empty trailing field from a missing one.
_END_SENTINEL = uuid.uuid4().hex


def max_field_count(record: Column) -> Column:
    """Return an upper bound on the number of fields in a record."""
    return F.size(F.split(record, ","))


def with_fields(df: DataFrame, record: Column, max_fields: int) -> DataFrame:
    """Add a parsed ``fields`` array, keeping one field past ``max_fields`` to signal overflow."""
    field_names = [f"field_{index}" for index in range(max_fields + 1)]
    terminated_record = F.concat(record, F.lit(f",{_END_SENTINEL}"))
    schema = ", ".join(f"{name} string" for name in field_names)
    parsed = F.from_csv(terminated_record, schema, _OPTIONS)
    fields_sql = ", ".join(f"coalesce(parsed.{name}, '')" for name in field_names)
    length_sql = f"coalesce(nullif(int(array_position(marked, '{_END_SENTINEL}')), 0) - 1, {max_fields + 1})"
    # Each explode stops Catalyst from inlining its input expression into downstream expressions.
    return (
        df.withColumn("parsed", F.explode(F.array(parsed)))
        .withColumn("marked", F.expr(f"explode(array(array({fields_sql})))"))
        .withColumn("fields", F.expr(f"slice(marked, 1, {length_sql})"))
        .drop("parsed", "marked")
    )

"""Data profiling for the raw export."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions import notation
from tendermill.functions.amounts import percentage
from tendermill.functions.text import null_if_missing, quote_identifier
from tendermill.operators.cleaning import DEFAULT_RULES, CleaningRules, trim_text
from tendermill.operators.ranking import (
    build_frequency_order,
    rank_by_frequency,
    get_top_n,
)
from tendermill.operators.reshape import (
    create_counts_df,
    create_literal_df,
    named,
    explode_variants,
    row_count,
)


def shape(rows: DataFrame, total_rows: int | None = None) -> DataFrame:
    """Return each column's name and 1-based position, with the table's row and column counts.

    Passing ``total_rows`` avoids scanning the data.
    """
    columns = explode_variants(
        {"position": F.lit(position), "column_name": F.lit(name)}
        for position, name in enumerate(rows.columns, 1)
    )
    if total_rows is None:
        row_count_df = rows.agg(F.count("*").alias("total_rows"))
    else:
        row_count_df = create_counts_df(rows.sparkSession, {"total_rows": total_rows})
    return row_count_df.select(
        columns, "total_rows", F.lit(len(rows.columns)).alias("total_columns")
    )


def preview(rows: DataFrame, size: int = 5) -> DataFrame:
    """Return the first ``size`` rows, sorted by all columns for a deterministic result."""
    return get_top_n(
        rows, [F.asc_nulls_last(quote_identifier(name)) for name in rows.columns], size
    )


def _unpivot_columns(rows: DataFrame) -> Column:
    """Build an expression that explodes each row into (column index, string value) pairs."""
    return F.posexplode(
        F.array(
            *(F.col(quote_identifier(name)).cast("string") for name in rows.columns)
        )
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's position, type, non-null count, null percentage and exact distinct count.

    Unpivoting before counting shuffles each distinct value about once per task. Using one
    ``count_distinct`` per column would shuffle rows as wide as the table.
    """
    counts = (
        rows.select(_unpivot_columns(rows).alias("index", "value"))
        .groupBy("index", "value")
        .count()
        .groupBy((F.col("index") + 1).alias("position"))
        .agg(
            *named(
                total_rows=F.sum("count"),
                non_null=F.sum(F.when(F.col("value").isNotNull(), F.col("count"))),
                distinct_values=F.count("value"),
            )
        )
    )
    column_metadata = [
        {"column_name": name, "position": position, "data_type": dtype}
        for position, (name, dtype) in enumerate(rows.dtypes, 1)
    ]
    schema = "column_name string, position int, data_type string"
    unrounded_null_pct = percentage(
        F.col("total_rows") - F.col("non_null"), F.col("total_rows")
    )
    null_pct = F.bround(unrounded_null_pct, 2).cast("decimal(5,2)").alias("null_pct")
    return (
        create_literal_df(rows.sparkSession, column_metadata, schema)
        .join(counts, "position", "left")
        .fillna(0)
        .select(
            *column_metadata[0], "total_rows", "non_null", null_pct, "distinct_values"
        )
    )


def profile_value_formats(rows: DataFrame) -> DataFrame:
    """Count each column's ``records`` by detected value format (``notation``).

    Schema inference falls back to string on a single malformed value. These counts show how many
    values match each type.
    """
    value_format = (
        F.when(null_if_missing("text").isNull(), "missing")
        .when(notation.flag("text").isNotNull(), "flag")
        .when(notation.parse_integer("text").isNotNull(), "whole number")
        .when(notation.number("text").isNotNull(), "number")
        .when(notation.date("text").isNotNull(), "date")
        .otherwise("text")
    )
    unpivoted = trim_text(rows.select(_unpivot_columns(rows).alias("index", "text")))
    counts = unpivoted.groupBy("index", value_format.alias("notation")).count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy("index"))
    return counts.select(
        *named(
            column_name=F.get(F.lit(rows.columns), "index"),
            notation=F.col("notation"),
            records=F.col("count"),
            share=share,
        )
    )


def date_range(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the publication date range and counts of parseable, unparseable and null dates."""
    date_column = "fecha_publicacion"
    parsed_date = notation.date(date_column, rules.other_date_formats)
    dates = trim_text(raw, [date_column]).withColumn("day", parsed_date)
    return dates.agg(
        *named(
            first_date=F.min("day"),
            last_date=F.max("day"),
            readable_dates=F.count("day"),
            unreadable_dates=F.count(date_column) - F.count("day"),
            null_dates=F.count("*") - F.count(date_column),
        )
    )


def _count_values(rows: DataFrame, column: str, weight: str | None) -> DataFrame:
    return rows.groupBy(column).agg(row_count(weight).alias("records"))


def count_values(rows: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Count the ``records`` for each value of a column, including null, and rank by frequency.

    For pre-aggregated input, ``weight`` names the column holding each group's row count.
    """
    return rank_by_frequency(_count_values(rows, column, weight), "records", column)


def top_values(
    rows: DataFrame, column: str, size: int = 10, weight: str | None = None
) -> DataFrame:
    """Return a column's most frequent non-null values, counted as in :func:`count_values`."""
    non_null_rows = rows.where(F.col(column).isNotNull())
    return get_top_n(
        _count_values(non_null_rows, column, weight),
        build_frequency_order("records", column),
        size,
    )

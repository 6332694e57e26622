"""Detection of spelling variants that split a dimension member's metrics across multiple rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.functions.text import normalize_name
from tendermill.operators.joins import join_lookup_table
from tendermill.operators.ranking import get_top_n_per_key, build_frequency_order
from tendermill.sources.scratch import materialize

# Staging string columns that reports group or filter by.
CATEGORY_COLUMNS = (
    "unidad_compra",
    "modalidad",
    "tipo_excepcion",
    "estado_proceso",
    "moneda",
    "objeto_proceso",
)


def find_spelling_variants(
    staging: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Find case and whitespace variants of each value's most frequent spelling (``usual_spelling``).

    The star schema compares strings exactly. This shows what a case-insensitive collation would merge.
    """
    join_keys = ["column_name", "comparable"]
    spelling_counts = (
        staging.unpivot([], list(columns), "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("records"))
        .withColumn("comparable", normalize_name("spelling"))
    )
    spellings = materialize(spelling_counts).frame
    most_frequent = get_top_n_per_key(
        spellings, join_keys, build_frequency_order("records", "spelling")
    ).selectExpr(*join_keys, "spelling AS usual_spelling", "records AS usual_records")
    return (
        join_lookup_table(spellings, most_frequent, join_keys)
        .where("spelling != usual_spelling")
        .drop("comparable")
    )

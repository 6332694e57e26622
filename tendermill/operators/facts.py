"""Build fact rows from staging by replacing natural keys with surrogate keys."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.errors import DataQualityError, UnmappedMemberError
from tendermill.operators.dimensions import ERROR_CODES, apply_collation, natural_keys
from tendermill.operators.joins import join_lookup_table
from tendermill.operators.staging import (
    NULL_PROCESS_CODE,
    NULL_UNIT_CODE,
    accepted,
    check_null_process_code,
    check_null_unit_code,
    refuse,
)
from tendermill.operators.star import DIMENSION_KEYS, TableProvider
from tendermill.schema import FACT_COLUMNS, FACT_SOURCE_COLUMNS

# SQL expressions that select every fact column except the ID from mapped staging rows.
FACT_SELECT_EXPRS = tuple(
    f"{FACT_SOURCE_COLUMNS.get(name, name)} AS {name}" for name in FACT_COLUMNS[1:]
)

_DIMENSION_JOIN_KEYS = {
    "unit": ["unit_code"],
    "modality": ["modality_name", "exception_type"],
    "status": ["status_name"],
}
_UNMAPPED_REASONS = {
    dimension: f"Unmapped {dimension}" for dimension in _DIMENSION_JOIN_KEYS
}


def lookup_dimension_keys(
    staging_df: DataFrame, tables: TableProvider, collation: str | None = None
) -> DataFrame:
    """Add the three surrogate keys, and a ``refusal_reason`` for rows that cannot be loaded.

    Each staging row is returned exactly once. Duplicate members resolve to their lowest key.
    """

    def collate_key(name: str):
        return apply_collation(F.col(name), None if name == "unit_code" else collation)

    natural_key_exprs = natural_keys()
    df = staging_df.withColumns(natural_key_exprs)
    rejection_reasons = [check_null_process_code(), check_null_unit_code()]
    for dimension, join_keys in _DIMENSION_JOIN_KEYS.items():
        surrogate_key = f"{dimension}_key"
        dimension_df = tables[DIMENSION_KEYS[surrogate_key]].withColumns(
            {c: collate_key(c) for c in join_keys}
        )
        lookup_df = dimension_df.groupBy(*join_keys).agg(
            F.min(surrogate_key).alias(surrogate_key)
        )
        df = df.withColumns({c: collate_key(c) for c in join_keys})
        df = join_lookup_table(df, lookup_df, join_keys)
        rejection_reasons.append(
            F.when(F.col(surrogate_key).isNull(), _UNMAPPED_REASONS[dimension])
        )
    return refuse(df.drop(*natural_key_exprs), *rejection_reasons)


def validate_key_mappings(
    rejection_counts: Mapping[str | None, int], strict: bool
) -> None:
    """Raise if rows reference missing members or, in strict mode, lack a unit or process code."""
    row_counts_by_code = Counter()
    for dimension, reason in _UNMAPPED_REASONS.items():
        row_counts_by_code[ERROR_CODES[dimension]] += rejection_counts.get(reason, 0)
    if strict:
        row_counts_by_code[ERROR_CODES["unit"]] += rejection_counts.get(
            NULL_UNIT_CODE, 0
        )
    if row_counts_by_code.total():
        raise UnmappedMemberError(dict(+row_counts_by_code))
    if strict and rejection_counts.get(NULL_PROCESS_CODE):
        raise DataQualityError(
            f"{rejection_counts[NULL_PROCESS_CODE]} rows have no process code"
        )


def select_fact_columns(mapped_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project accepted rows to the fact columns, excluding ``fact_id``, plus ``extra_columns``."""
    return accepted(mapped_df).selectExpr(*FACT_SELECT_EXPRS, *extra_columns)


def with_fact_ids(df: DataFrame, max_existing_id: int = 0) -> DataFrame:
    """Add a unique, non-consecutive ``fact_id`` above ``max_existing_id``, without a shuffle.

    The IDs are non-deterministic until written, so write the result before reusing it.
    """
    return df.withColumn(
        "fact_id", F.monotonically_increasing_id() + (max_existing_id + 1)
    )

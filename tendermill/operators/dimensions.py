"""Member extraction, surrogate keys and validation for the unit, modality and status dimensions.

All three dimensions share one member table, so staging is scanned only once. Its columns are
``dimension``, ``unit_code``, ``member_name`` and ``exception_type``, null where not applicable.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.errors import UnmappedMemberError
from tendermill.functions.text import null_if_empty, fill_null_or_empty
from tendermill.operators.joins import join_lookup_table
from tendermill.operators.ranking import add_global_row_numbers
from tendermill.operators.reshape import named, explode_variants, union_by_name
from tendermill.operators.star import TableProvider
from tendermill.schema import (
    MODALITY_TABLE,
    STATUS_TABLE,
    UNIT_TABLE,
    UNKNOWN_STATUS,
    UNSPECIFIED,
)
from tendermill.sources.scratch import Saved

MEMBER_COLUMNS = ("dimension", "unit_code", "member_name", "exception_type")

# Dimension -> (table name, {member table column: dimension table column}).
DIMENSIONS = {
    "unit": (
        UNIT_TABLE,
        {
            "member_key": "unit_key",
            "unit_code": "unit_code",
            "member_name": "unit_name",
        },
    ),
    "modality": (
        MODALITY_TABLE,
        {
            "member_key": "modality_key",
            "member_name": "modality_name",
            "exception_type": "exception_type",
        },
    ),
    "status": (
        STATUS_TABLE,
        {"member_key": "status_key", "member_name": "status_name"},
    ),
}

# Error code reported when a row has no matching member in a dimension.
ERROR_CODES = {"unit": 50001, "modality": 50002, "status": 50003}


def natural_keys() -> dict[str, Column]:
    """Return the natural key expressions for a staging row.

    Dimensions, validation checks and facts share these so that no rows are lost in lookups.
    """
    return {
        "unit_code": F.col("codigo_unidad_compra"),
        "modality_name": fill_null_or_empty("modalidad", UNSPECIFIED),
        "exception_type": fill_null_or_empty("tipo_excepcion", UNSPECIFIED),
        "status_name": F.coalesce("estado_proceso", F.lit(UNKNOWN_STATUS)),
    }


def unit_name() -> Column:
    """Return a staging row's unit name, or the placeholder if it is null."""
    return F.coalesce("unidad_compra", F.lit(UNSPECIFIED))


def apply_collation(text: Column, collation: str | None) -> Column:
    """Apply a collation such as ``UNICODE_CI_RTRIM``, or return the column as is without one."""
    return F.collate(text, collation) if collation else text


def _build_member_columns(dimension: str, **columns: Column) -> dict[str, Column]:
    null_literal = F.lit(None)
    return {
        "dimension": F.lit(dimension),
        "unit_code": null_literal.cast("bigint"),
        "member_name": null_literal.cast("string"),
        "exception_type": null_literal.cast("string"),
    } | columns


def member_lookup_columns(keys: Mapping[str, Column]) -> dict[str, dict[str, Column]]:
    """Map natural keys to the member columns used to look up each dimension."""
    modality_columns = {
        "member_name": keys["modality_name"],
        "exception_type": keys["exception_type"],
    }
    return {
        "unit": _build_member_columns("unit", unit_code=keys["unit_code"]),
        "modality": _build_member_columns("modality", **modality_columns),
        "status": _build_member_columns("status", member_name=keys["status_name"]),
    }


def _member_identity(collation: str | None = None) -> Column:
    """Build a member's composite key. Units are identified by code, as their names may change."""
    name = F.when(F.col("dimension") != "unit", F.col("member_name"))
    return F.struct(
        "dimension",
        "unit_code",
        *named(
            member_name=apply_collation(name, collation),
            exception_type=apply_collation(F.col("exception_type"), collation),
        ),
    ).alias("identity")


def staging_members(staging_df: DataFrame, collation: str | None = None) -> DataFrame:
    """Return the distinct members in staging, with their ``staging_rows`` counts.

    Each unit takes its maximum name, after null names are replaced with the placeholder.
    """
    attributes = natural_keys() | {"unit_name": unit_name()}
    combinations_df = staging_df.groupBy(*named(**attributes)).count()
    member_columns = member_lookup_columns({name: F.col(name) for name in attributes})
    member_columns["unit"]["member_name"] = F.col("unit_name")
    return (
        combinations_df.select(explode_variants(member_columns.values()), "count")
        .where((F.col("dimension") != "unit") | F.col("unit_code").isNotNull())
        .groupBy(_member_identity(collation))
        .agg(
            *(F.max(name).alias(name) for name in MEMBER_COLUMNS),
            F.sum("count").alias("rows"),
        )
        .select(*MEMBER_COLUMNS, F.col("rows").alias("staging_rows"))
    )


def stored_members(tables: TableProvider) -> DataFrame:
    """Union the three dimension tables into one member table, including ``member_key``."""
    return union_by_name(
        tables[table].selectExpr(
            f"'{dimension}' AS dimension",
            *(
                f"{dim_column} AS {member_column}"
                for member_column, dim_column in columns.items()
            ),
        )
        for dimension, (table, columns) in DIMENSIONS.items()
    )


def dimension_tables(members: DataFrame) -> dict[str, DataFrame]:
    """Split members with surrogate keys into the three dimension tables, indexed by table name."""
    return {
        table: members.where(F.col("dimension") == dimension).selectExpr(
            *(
                f"{member_column} AS {dim_column}"
                for member_column, dim_column in columns.items()
            )
        )
        for dimension, (table, columns) in DIMENSIONS.items()
    }


def _assign_keys(
    members: DataFrame, max_used_keys: Mapping[str, int], **metrics: Column
) -> Saved:
    """Assign surrogate keys to new members, preserving each existing ``stored_key``.

    New keys follow natural key order, starting above both the stored keys and ``max_used_keys``.
    """
    is_new = F.col("stored_key").isNull()
    for dimension in DIMENSIONS:
        in_dimension = F.col("dimension") == dimension
        metrics[f"new_{dimension}"] = F.count_if(in_dimension & is_new)
        metrics[f"last_{dimension}"] = F.max(F.when(in_dimension, F.col("stored_key")))
    numbered = add_global_row_numbers(
        members, [is_new.desc(), *MEMBER_COLUMNS], **metrics
    )

    key_offsets, preceding_count = [], 0
    for dimension in sorted(DIMENSIONS):
        max_key = max(
            numbered.metrics[f"last_{dimension}"] or 0, max_used_keys.get(dimension, 0)
        )
        key_offsets += [F.lit(dimension), F.lit(max_key - preceding_count)]
        preceding_count += numbered.metrics[f"new_{dimension}"]
    new_key = F.col("position") + F.create_map(*key_offsets)[F.col("dimension")]
    keyed_df = numbered.frame.withColumn(
        "member_key", F.coalesce("stored_key", new_key)
    )
    return Saved(keyed_df.drop("position"), numbered.metrics)


def build_dimension_members(
    staging_df: DataFrame, collation: str | None = None
) -> DataFrame:
    """Return staging members with a ``member_key`` starting at 1, independent of row order."""
    members = staging_members(staging_df, collation)
    unkeyed_df = members.withColumn("stored_key", F.lit(None).cast("bigint"))
    return _assign_keys(unkeyed_df, {}).frame.select(
        *MEMBER_COLUMNS, "member_key", "staging_rows"
    )


def get_max_fact_keys(fact_df: DataFrame) -> dict[str, int]:
    """Return the fact table's maximum key per dimension, ignoring keys too large to be assigned."""
    keys = {dimension: F.col(f"{dimension}_key") for dimension in DIMENSIONS}
    max_key_exprs = {
        name: F.max(F.when(key.between(0, 2**62), key)) for name, key in keys.items()
    }
    return fact_df.agg(*named(**max_key_exprs)).fillna(0).first().asDict()


def upsert_dimension_members(
    tables: TableProvider,
    staging_df: DataFrame,
    keep_greater_names: bool = False,
    max_used_keys: Mapping[str, int] | None = None,
) -> Saved:
    """Upsert staging members into the stored members, recording the ``action`` for each.

    Existing rows and keys are preserved, and unit names are overwritten from staging. When staging
    is one of many batches, ``keep_greater_names`` keeps the greater of the stored and staged names.
    New keys also start above ``max_used_keys``, so that orphaned facts never match a new member.
    The metrics count the ``inserted`` and ``updated`` members.
    """
    existing_df = stored_members(tables).select(
        _member_identity(),
        *named(stored_key=F.col("member_key"), stored_name=F.col("member_name")),
    )
    incoming_df = staging_members(staging_df).select(
        _member_identity(), F.col("member_name").alias("used_name")
    )
    resolved_name = (F.greatest if keep_greater_names else F.coalesce)(
        "used_name", "stored_name"
    )
    action = (
        F.when(F.col("stored_key").isNull(), "inserted")
        .when(resolved_name != F.col("stored_name"), "updated")
        .otherwise("unchanged")
    )
    merged_df = existing_df.join(incoming_df, "identity", "full").select(
        "identity.dimension",
        "stored_key",
        "identity.unit_code",
        resolved_name.alias("member_name"),
        "identity.exception_type",
        action.alias("action"),
    )
    action_counts = {
        action_name: F.count_if(F.col("action") == action_name)
        for action_name in ("inserted", "updated")
    }
    keyed = _assign_keys(merged_df, max_used_keys or {}, **action_counts)
    return Saved(
        keyed.frame.select("dimension", "member_key", *merged_df.columns[1:]),
        keyed.metrics,
    )


def find_unmatched_lookups(lookups_df: DataFrame, tables: TableProvider) -> DataFrame:
    """Return the rows with no matching dimension member. Supports batch and streaming input."""
    existing_df = stored_members(tables).select(_member_identity()).select("identity.*")
    return join_lookup_table(
        lookups_df, existing_df, MEMBER_COLUMNS, "left_anti", null_matches=True
    )


def error_code() -> Column:
    """Return the error code for the row's ``dimension``."""
    codes = F.create_map(
        *(F.lit(part) for entry in ERROR_CODES.items() for part in entry)
    )
    return codes[F.col("dimension")].alias("error_code")


def unmapped_members(staging_df: DataFrame, tables: TableProvider) -> DataFrame:
    """Return the unmatched lookup values and their ``staging_rows`` for each check (``guard``).

    The ``modality_as_written`` check reports what a stricter lookup would drop: one that uses no
    placeholder for an empty modality or a missing exception type.
    """
    guards = member_lookup_columns(natural_keys())
    guards["modality_as_written"] = _build_member_columns(
        "modality",
        member_name=F.coalesce("modalidad", F.lit(UNSPECIFIED)),
        exception_type=null_if_empty("tipo_excepcion"),
    )
    source_columns = [
        "codigo_unidad_compra",
        "modalidad",
        "tipo_excepcion",
        "estado_proceso",
    ]
    exploded_guards = explode_variants(
        {"guard": F.lit(name)} | columns for name, columns in guards.items()
    )
    lookups_df = (
        staging_df.groupBy(*source_columns)
        .count()
        .select(exploded_guards, "count")
        .groupBy("guard", *MEMBER_COLUMNS)
        .agg(F.sum("count").alias("staging_rows"))
    )
    unmatched_df = find_unmatched_lookups(lookups_df, tables)
    return unmatched_df.select(
        "guard", error_code(), *MEMBER_COLUMNS[1:], "staging_rows"
    )


def validate_member_mappings(
    unmapped_df: DataFrame, guards: Iterable[str] = tuple(ERROR_CODES)
) -> None:
    """Raise with the error codes of any selected checks that fail in :func:`unmapped_members`."""
    failures_df = unmapped_df.where(F.col("guard").isin(*guards))
    row_counts_by_code = dict(
        failures_df.groupBy("error_code").agg(F.sum("staging_rows")).collect()
    )
    if row_counts_by_code:
        raise UnmappedMemberError(row_counts_by_code)

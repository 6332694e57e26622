"""Validation of the warehouse's declared constraints, which Parquet does not enforce."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.errors import DataQualityError
from tendermill.operators.joins import join_lookup_table
from tendermill.operators.reshape import explode_variants, union_by_name
from tendermill.operators.star import TableProvider
from tendermill.schema import TABLE_SCHEMAS, get_column_constraints

CONSTRAINT_TYPES = ("not_null", "unique", "foreign_key", "max_length")


def _table_violations(
    tables: TableProvider, table_name: str, rules: Iterable[str]
) -> DataFrame:
    """Count a table's constraint violations in a single scan."""
    df, count_exprs = tables[table_name], {}
    for column in get_column_constraints(
        table_name, "required"
    ) | get_column_constraints(table_name, "required_by_fact"):
        count_exprs[column, "not_null"] = f"count_if({column} IS NULL)"
    for column in get_column_constraints(table_name, "unique"):
        count_exprs[column, "unique"] = f"count({column}) - count(DISTINCT {column})"
    for column, max_length in get_column_constraints(table_name, "max_length").items():
        count_exprs[column, "max_length"] = f"count_if(length({column}) > {max_length})"
    if "foreign_key" in rules:
        for column, dimension in get_column_constraints(table_name, "key_of").items():
            matched_column = f"known_{column}"
            keys_df = (
                tables[dimension]
                .select(column, F.col(column).alias(matched_column))
                .distinct()
            )
            df = join_lookup_table(df, keys_df, [column])
            count_exprs[column, "foreign_key"] = (
                f"count({column}) - count({matched_column})"
            )

    violations = explode_variants(
        {
            "column_name": F.lit(column),
            "rule": F.lit(rule),
            "violations": F.expr(count_expr),
        }
        for (column, rule), count_expr in count_exprs.items()
        if rule in rules
    )
    return df.select(F.lit(table_name).alias("table_name"), violations)


def constraint_violations(
    tables: TableProvider,
    table_names: Iterable[str] = tuple(TABLE_SCHEMAS),
    rules: Iterable[str] = CONSTRAINT_TYPES,
) -> DataFrame:
    """Return one row per table, column and rule, with its ``violations`` count."""
    return union_by_name(
        _table_violations(tables, name, tuple(rules)) for name in table_names
    )


def require_constraints(
    tables: TableProvider,
    table_names: Iterable[str] = tuple(TABLE_SCHEMAS),
    rules: Iterable[str] = CONSTRAINT_TYPES,
) -> None:
    """Raise an error listing any violated constraints. Can run before the tables are written."""
    violations = (
        constraint_violations(tables, table_names, rules)
        .where(F.col("violations") > 0)
        .collect()
    )
    if violations:
        messages = (
            "{}.{} {} ({} rows)".format(*violation) for violation in sorted(violations)
        )
        raise DataQualityError("Constraints are violated: " + ", ".join(messages))

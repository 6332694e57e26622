"""Reporting view of the star schema: facts enriched with dimension attributes."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from tendermill.operators.joins import join_lookup_table
from tendermill.schema import FACT_TABLE, TABLE_SCHEMAS, get_column_constraints

# Maps each foreign key in the fact table to its dimension table.
DIMENSION_KEYS = get_column_constraints(FACT_TABLE, "key_of")
DIMENSION_ATTRIBUTES = tuple(
    name for table in DIMENSION_KEYS.values() for name in TABLE_SCHEMAS[table].names[1:]
)


class TableProvider(Protocol):
    """Provides tables by name, e.g. a warehouse, a dataset or a plain dictionary."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class StarSchema:
    """The fact table and its three dimension tables."""

    tables: TableProvider

    @property
    def fact(self) -> DataFrame:
        return self.tables[FACT_TABLE]

    def describe(
        self, df: DataFrame, attributes: Iterable[str], how: str = "left"
    ) -> DataFrame:
        """Add dimension attributes by foreign key, joining only the required dimensions.

        A null or unmatched key yields null attributes, or drops the row when ``how`` is inner.
        """
        requested = set(attributes)
        for key, table in DIMENSION_KEYS.items():
            columns = [
                name for name in TABLE_SCHEMAS[table].names[1:] if name in requested
            ]
            if columns:
                df = join_lookup_table(
                    df, self.tables[table].select(key, *columns), [key], how
                )
        return df

    def facts_with(self, *attributes: str, how: str = "left") -> DataFrame:
        """Return the facts with the given dimension attributes."""
        return self.describe(self.fact, attributes, how)

    def flattened(self) -> DataFrame:
        """Return the denormalized facts, with all dimension attributes placed after the keys."""
        leading_cols = [
            "fact_id",
            "process_code",
            *DIMENSION_KEYS,
            *DIMENSION_ATTRIBUTES,
        ]
        df = self.facts_with(*DIMENSION_ATTRIBUTES)
        return df.selectExpr(*dict.fromkeys(leading_cols + df.columns))

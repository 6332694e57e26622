"""Read deliveries: sets of CSV files that may each have reordered, missing or extra columns.

Spark's reader binds columns by position and uses one header for all files. This module validates
each file's header first, then uses it to resolve the column positions for that file's records.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.errors import MissingColumnsError
from tendermill.functions.csv_text import BYTE_ORDER_MARK, with_fields
from tendermill.functions.text import null_if_missing
from tendermill.operators.joins import join_lookup_table
from tendermill.operators.reshape import (
    named,
    with_columns_no_pushdown,
    with_columns_batched,
)
from tendermill.sources.csv_records import read_records
from tendermill.sources.files import Location, escape_glob
from tendermill.sources.scratch import Saved, materialize

MISSING_COLUMNS = "Missing required columns"
SURPLUS_FIELDS = "Surplus fields"


def check_headers(
    files_df: DataFrame, required_columns: Iterable[str], max_fields: int
) -> DataFrame:
    """Validate each ``header``, adding ``names``, ``missing``, ``extra`` and ``is_valid``."""
    required_array = F.lit(list(required_columns))
    return (
        with_fields(
            files_df, F.regexp_replace("header", f"^{BYTE_ORDER_MARK}", ""), max_fields
        )
        .withColumnRenamed("fields", "names")
        .withColumns(
            {
                "missing": F.array_except(required_array, "names"),
                "extra": F.filter(
                    "names", lambda name: ~F.array_contains(required_array, name)
                ),
            }
        )
        .withColumn("is_valid", F.size("missing") == 0)
    )


def format_column_names(array_column: str) -> Column:
    """Format the ``missing`` or ``extra`` array as a comma-separated string."""
    return F.array_join(array_column, ", ").alias(f"{array_column}_columns")


def require_valid_headers(files_df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise if any validated file lacks required columns, listing those missing from any file."""
    missing_df = files_df.select("file", F.explode("missing").alias("name"))
    example_files = dict(missing_df.groupBy("name").agg(F.min("file")).collect())
    if example_files:
        missing_columns = [name for name in required_columns if name in example_files]
        raise MissingColumnsError(
            f"CSV input is missing required columns: {', '.join(missing_columns)} "
            f"(see for example {example_files[missing_columns[0]]})"
        )


@dataclass(frozen=True)
class Delivery:
    """Header validation results (``files``) and data ``records`` parsed into arrays of fields.

    ``header`` maps the required columns to their exact names in the files.
    """

    header: Mapping[str, str]
    paths: list[str]
    files: Saved
    records: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        header: Mapping[str, str],
        allow_empty: bool = False,
    ) -> "Delivery":
        """Read CSV files or folders. Raise if no files are found, unless ``allow_empty`` is set."""
        for path in paths:
            Location(spark, path).require("CSV input")
        csv_records = read_records(spark, [escape_glob(path) for path in paths])
        files = materialize(
            check_headers(
                csv_records.headers, header.values(), csv_records.widest_header
            ),
            refused=F.count_if(~F.col("is_valid")),
            with_extras=F.count_if(F.size("extra") > 0),
        )
        if not files.rows and not allow_empty:
            raise FileNotFoundError(f"No CSV files found in {', '.join(paths)}")
        records_df = with_fields(
            csv_records.records, F.col("record_text"), csv_records.widest_header
        )
        return cls(header, csv_records.paths, files, records_df)

    def require_valid_headers(self) -> None:
        if self.files.metrics["refused"]:
            require_valid_headers(self.files.frame, self.header.values())

    def extra_names(self) -> list[str]:
        """Return the extra column names, sorted by earliest position among any header's extras."""
        if not self.files.metrics["with_extras"]:
            return []
        extras_df = self.files.frame.select(
            F.posexplode("extra").alias("place", "name")
        )
        positions = extras_df.groupBy("name").agg(F.min("place")).collect()
        return [name for name, _ in sorted(positions, key=lambda row: row[::-1])]

    def rows(self, extra_columns: Mapping[str, str] | None = None) -> DataFrame:
        """Return all data records as untrimmed string columns, with missing-value markers as null.

        ``origin`` holds the source file and raw text. ``refusal_reason`` is set for records with
        too many fields and for all records in a file that is missing a required column.
        """
        columns = {**self.header, **(extra_columns or {})}
        labels = F.lit(list(columns.values()))
        layouts_df = self.files.frame.select(
            "file",
            "is_valid",
            *named(
                width=F.size("names"),
                places=F.transform(
                    labels, lambda label: F.array_position("names", label).cast("int")
                ),
            ),
        )
        has_extra_fields = F.size("fields") > F.col("width")
        reason = F.when(~F.col("is_valid"), MISSING_COLUMNS).when(
            has_extra_fields, SURPLUS_FIELDS
        )
        joined_df = join_lookup_table(self.records, layouts_df, ["file"], "inner")
        projected_df = with_columns_no_pushdown(
            joined_df, refusal_reason=reason
        ).selectExpr(
            *(
                f"get(fields, places[{index}] - 1) AS {name}"
                for index, name in enumerate(columns)
            ),
            "struct(file, record_text) AS origin",
            "refusal_reason",
        )
        return with_columns_batched(
            projected_df, {name: null_if_missing(name) for name in columns}
        )

    def refused_files(self) -> DataFrame:
        """Return the files that lack required columns, with their ``missing_columns``."""
        return self.files.frame.where(~F.col("is_valid")).select(
            "file", format_column_names("missing")
        )


def get_rejected_records(df: DataFrame) -> DataFrame:
    """Return the source file, raw text and rejection reason of each rejected delivery record."""
    return df.where(F.col("refusal_reason").isNotNull()).select(
        "origin.*", "refusal_reason"
    )

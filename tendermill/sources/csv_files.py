"""Read and write folders of CSV files."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tendermill.errors import require_columns
from tendermill.functions.text import null_if_missing, quote_identifier
from tendermill.sources.files import Location, escape_glob

# Spark's default escape character is the backslash, which the source treats as ordinary text.
CSV_OPTIONS = {"header": True, "escape": '"'}

# Keep each output file small enough for a single task, regardless of table size.
RECORDS_PER_FILE = 200_000

_OUTPUT_ENTRY_PATTERN = re.compile(r"\.?(part-.*\.csv|_SUCCESS)(\.crc)?|_temporary")


def write_csv(df: DataFrame, path: str, header: Mapping[str, str]) -> None:
    """Overwrite a CSV folder, raising an error if it contains anything but previous output."""
    entries = Location(df.sparkSession, path).names()
    unexpected_entries = [
        name for name in entries if not _OUTPUT_ENTRY_PATTERN.fullmatch(name)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"Refusing to overwrite {path}, which holds {unexpected_entries[0]}"
        )
    renamed_df = df.selectExpr(
        *(f"{name} AS {quote_identifier(label)}" for name, label in header.items())
    )
    renamed_df.write.options(
        **CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, header: Mapping[str, str]) -> DataFrame:
    """Read the ``header`` columns of :func:`write_csv` output as strings.

    Missing-value markers are converted to null.
    """
    Location(spark, path).require("CSV folder")
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, enforceSchema=False)
    raw_df = reader.csv(escape_glob(path))
    require_columns(raw_df.columns, header.values(), path)
    return raw_df.select(
        *(null_if_missing(label).alias(name) for name, label in header.items())
    )

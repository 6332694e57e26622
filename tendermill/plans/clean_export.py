"""Cleaning job: read source CSV files and write cleaned CSV files."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.errors import TendermillError
from tendermill.functions.notation import format_flag
from tendermill.functions.text import WHITE_SPACE
from tendermill.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    kept,
    cast_export,
)
from tendermill.operators.reshape import create_literal_df
from tendermill.operators.sampling import sample_rows
from tendermill.operators.staging import accepted, refuse, cast_cleaned_rows
from tendermill.reports.cleaning_audit import list_unexpected_flags
from tendermill.schema import CLEANED_HEADER, FLAG_COLUMNS, SOURCE_HEADER
from tendermill.sources.csv_files import read_csv, write_csv
from tendermill.sources.delivery import Delivery, get_rejected_records
from tendermill.sources.files import Location, escape_glob
from tendermill.sources.scratch import materialize, observe_metrics
from tendermill.sources.tables import Table

log = logging.getLogger(__name__)

MAX_REPORTED_FLAG_VALUES = 10

# Maximum unexpected spellings tracked per flag during the write. Any more require a second parse.
_MAX_TRACKED_SPELLINGS = 200

SAMPLE_ROWS = 1000
SAMPLE_SEED = 2015


@dataclass(frozen=True)
class CleaningReport:
    """Summary of a cleaning run. ``rows_read`` is the sum of malformed, removed and kept rows.

    ``unexpected_flags`` maps each flag column to its first values, in sort order, that parse as
    neither yes nor no. The values are trimmed and uppercased.
    """

    rows_read: int
    malformed_rows: int
    rows_removed: int
    rows_kept: int
    zero_amounts_kept: int
    unexpected_flags: dict[str, list[str]]


def clean_export(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rules: CleaningRules = DEFAULT_RULES,
    quarantine_path: str | None = None,
) -> CleaningReport:
    """Clean a source file or directory and overwrite the cleaned CSV directory.

    Nothing is written if any file lacks a source column. Extra columns pass through, trimmed.
    If ``quarantine_path`` is set, rejected records are written there with their reasons.
    """
    _validate_disjoint_paths(spark, input_path, output_path, quarantine_path)
    delivery = Delivery.read(spark, [input_path], SOURCE_HEADER)
    delivery.require_valid_headers()

    extra_names = [
        name for name in delivery.extra_names() if name not in CLEANED_HEADER.values()
    ]
    extra_cols = {f"extra_{index}": name for index, name in enumerate(extra_names)}
    records_df = delivery.rows(extra_cols).withColumn(
        "written", F.struct(*FLAG_COLUMNS)
    )
    typed_df = cast_export(records_df, rules).drop("rounded_amount")

    observed_df, observation = observe_metrics(
        typed_df.drop("origin"), **_build_cleaning_metrics()
    )
    cleaned_df = kept(accepted(observed_df)).withColumns(
        {name: format_flag(name) for name in FLAG_COLUMNS}
    )
    header = (
        SOURCE_HEADER
        | dict(zip(extra_cols, _deduplicate_header_names(extra_names)))
        | CLEANED_HEADER
    )
    write_csv(cleaned_df, output_path, header)

    metrics = observation.get
    if quarantine_path:
        rejected_df = get_rejected_records(refuse(typed_df, F.col("removal_reason")))
        has_rejections = F.lit(metrics["kept"] < metrics["rows"])
        Table(spark, quarantine_path).replace(rejected_df.where(has_rejections))

    report = CleaningReport(
        rows_read=metrics["rows"],
        malformed_rows=metrics["rows"] - metrics["well_formed"],
        rows_removed=metrics["well_formed"] - metrics["kept"],
        rows_kept=metrics["kept"],
        zero_amounts_kept=metrics["zeros"],
        unexpected_flags=_collect_unexpected_flags(records_df, metrics),
    )
    for name, values in report.unexpected_flags.items():
        log.warning(
            "Values of %s that are neither yes nor no became null: %s", name, values
        )
    log.info("Cleaned %s into %s: %s", input_path, output_path, report)
    return report


def _build_cleaning_metrics() -> dict[str, Column]:
    """Build the report metrics, observed during the write so the input is parsed only once."""
    is_well_formed = F.col("refusal_reason").isNull()
    is_valid = is_well_formed & F.col("removal_reason").isNull()
    metrics = {
        "well_formed": F.count_if(is_well_formed),
        "kept": F.count_if(is_valid),
        "zeros": F.count_if(is_valid & (F.col("monto_estimado") == 0)),
    }
    for name in FLAG_COLUMNS:
        unexpected_expr = (
            f"if({name} IS NULL AND refusal_reason IS NULL, written.{name}, NULL)"
        )
        metrics[f"odd_{name}"] = F.expr(f"count({unexpected_expr})")
        metrics[name] = F.expr(
            f"approx_top_k({unexpected_expr}, {_MAX_TRACKED_SPELLINGS})"
        )
    return metrics


def _collect_unexpected_flags(
    records_df: DataFrame, metrics: dict
) -> dict[str, list[str]]:
    """Collect unexpected flag values from the metrics, rescanning if the metrics are incomplete."""
    unexpected_count = sum(metrics[f"odd_{name}"] for name in FLAG_COLUMNS)
    tracked = [
        (name, *entry)
        for name in FLAG_COLUMNS
        for entry in metrics[name]
        if entry[0] is not None
    ]
    if sum(count for _, _, count in tracked) == unexpected_count:
        unexpected = {
            (name, text.strip(WHITE_SPACE).upper()) for name, text, _ in tracked
        }
    else:
        unexpected_df = list_unexpected_flags(
            accepted(records_df), MAX_REPORTED_FLAG_VALUES
        )
        unexpected = unexpected_df.select("flag_column", "flag_value").collect()
    values_by_flag: dict[str, list[str]] = {}
    for name, value in sorted(unexpected):
        values_by_flag.setdefault(name, []).append(value)
    return {
        name: values[:MAX_REPORTED_FLAG_VALUES]
        for name, values in values_by_flag.items()
    }


def _deduplicate_header_names(names: Iterable[str]) -> list[str]:
    """Return unique headers for extra columns. Spark cannot write names that differ only in case."""
    used_names = {"", *map(str.lower, CLEANED_HEADER.values())}
    unique_names = []
    for name in names:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """Read the 21 columns written by :func:`clean_export` and restore their types."""
    return cast_cleaned_rows(read_csv(spark, path, CLEANED_HEADER))


@dataclass(frozen=True)
class Export:
    """An export's well-formed ``rows`` (18 string columns), ``malformed`` records and ``files``."""

    rows: DataFrame
    malformed: DataFrame
    malformed_rows: int
    files: list[str]

    @classmethod
    def of_table(cls, df: DataFrame) -> "Export":
        schema = "file string, record_text string, refusal_reason string"
        return cls(
            df, create_literal_df(df.sparkSession, [], schema), 0, df.inputFiles()
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Export":
        """Read a ``.parquet`` table, or parse CSV files once and materialize them in scratch space."""
        if path.rstrip("/").endswith(".parquet"):
            Location(spark, path).require("Export")
            return cls.of_table(spark.read.parquet(escape_glob(path)))
        delivery = Delivery.read(spark, [path], SOURCE_HEADER)
        delivery.require_valid_headers()
        records_df = delivery.rows().withColumn(
            "origin", F.expr("nvl2(refusal_reason, origin, NULL)")
        )
        parsed = materialize(records_df, malformed=F.count("refusal_reason"))
        if malformed_count := parsed.metrics["malformed"]:
            log.warning("%d records of %s have surplus fields", malformed_count, path)
        well_formed_df = accepted(parsed.frame).drop("origin")
        return cls(
            well_formed_df,
            get_rejected_records(parsed.frame),
            malformed_count,
            delivery.paths,
        )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the well-formed rows of an export."""
    return Export.open(spark, path).rows


def write_sample(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    size: int = SAMPLE_ROWS,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Write a reproducible sample of the export as source CSV for test runs, and return it."""
    _validate_disjoint_paths(spark, input_path, output_path)
    sample_df = materialize(
        sample_rows(read_export(spark, input_path), size, seed)
    ).frame
    write_csv(sample_df, output_path, SOURCE_HEADER)
    return sample_df


def _validate_disjoint_paths(spark: SparkSession, *paths: str | None) -> None:
    """Raise if any paths overlap, so an output cannot overwrite the input or another output."""
    for first, second in combinations(filter(None, paths), 2):
        if Location(spark, first).overlaps(Location(spark, second)):
            raise TendermillError(f"{second} overlaps {first}")

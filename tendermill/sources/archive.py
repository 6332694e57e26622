"""CSV archives, stored as tables of ``file_id``, ``record_no`` and ``record_text``."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions.csv_text import max_field_count
from tendermill.operators.joins import join_lookup_table
from tendermill.operators.reshape import named
from tendermill.sources.delivery import check_headers
from tendermill.sources.scratch import materialize, allocate_scratch_path

RECORDS_PER_PART = 50_000


def check_archive(archive_df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Validate the header of each archived ``file`` and count its non-empty ``data_records``."""
    header = F.min_by("record_text", "record_no")
    data_record_count = F.count_if(F.col("record_text") != "") - (header != "").cast(
        "int"
    )
    by_file = archive_df.groupBy(F.col("file_id").alias("file"))
    files_df = by_file.agg(*named(header=header, data_records=data_record_count))
    materialized = materialize(files_df, widest=F.max(max_field_count(F.col("header"))))
    return check_headers(
        materialized.frame, required_columns, materialized.metrics["widest"] or 0
    )


def unpack_archive(
    archive_df: DataFrame, records_per_part: int = RECORDS_PER_PART
) -> str:
    """Extract the archived files to a scratch folder and return its path.

    Large files are split into parts, each with a copy of the header, so that no single task has
    to write an entire large file.
    """
    files_df = archive_df.groupBy("file_id").agg(
        *named(
            header=F.min_by("record_text", "record_no"),
            header_no=F.min("record_no"),
            parts=F.ceil(F.count("*") / records_per_part),
        )
    )
    files_df = materialize(files_df).frame
    headers_df = files_df.select(
        "file_id",
        *named(
            part=F.explode(F.sequence(F.lit(0), F.col("parts") - 1)),
            record_no=F.col("header_no"),
            record_text=F.col("header"),
        ),
    )
    records_df = (
        join_lookup_table(archive_df, files_df.drop("header"), ["file_id"], "inner")
        .where(F.col("record_no") > F.col("header_no"))
        .withColumn("part", F.pmod(F.xxhash64("record_no"), "parts"))
    )
    output_path = allocate_scratch_path(archive_df.sparkSession, "files")
    (
        headers_df.unionByName(records_df.select(*headers_df.columns))
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", "record_no")
        .drop("record_no")
        .write.partitionBy("file_id", "part")
        .text(output_path, lineSep="\n")
    )
    return output_path


def extract_file_id(path_column: str) -> Column:
    """Extract the archive ``file_id`` from the path of an unpacked file."""
    return F.regexp_extract(
        path_column, "/file_id=(-?[0-9]+)/part=[^/]+/[^/]+$", 1
    ).try_cast("bigint")

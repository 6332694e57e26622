"""Query functions that run each streaming job on a dataset directory, given ``(spark, data_dir)``.

Each function replays the dataset's change feed or source file archive into a scratch warehouse
over several micro-batches and returns the job's final result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.operators.star import DIMENSION_ATTRIBUTES
from tendermill.sources.archive import extract_file_id, unpack_archive
from tendermill.sources.dataset import EXPORT_ARCHIVE, CHANGE_FEED_TABLE, Dataset
from tendermill.sources.scratch import short_lived_scratch
from tendermill.sources.warehouse import Warehouse
from tendermill.streaming.arriving_files import FileIngestionJob
from tendermill.streaming.clean_updates import UpdateCleaningJob
from tendermill.streaming.job import StreamJob
from tendermill.streaming.live_star import StarUpsertJob
from tendermill.streaming.monitors import (
    DailyActivityJob,
    DeliveryQuality,
    UnmappedMembers,
)
from tendermill.streaming.replay import replay_feed, replay_folder
from tendermill.streaming.status_totals import StatusTotals


def _run_replay_job(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return replay_feed(
        job_class(Warehouse.scratch(spark)), Dataset(spark, data_dir)[CHANGE_FEED_TABLE]
    )


def stream_export_files_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream source files into staging and return the load metrics for each archived file."""
    job = FileIngestionJob(Warehouse.scratch(spark))
    with short_lived_scratch():
        ledger_df = replay_folder(
            job, unpack_archive(Dataset(spark, data_dir)[EXPORT_ARCHIVE])
        )
    metric_columns = (
        "records",
        "malformed",
        "bad_amount",
        "too_long",
        "loaded",
        "dop_total",
    )
    return ledger_df.groupBy(extract_file_id("file").alias("file_id")).agg(
        F.bool_and("accepted").alias("accepted"),
        *(F.sum(name).alias(name) for name in metric_columns),
    )


def stream_clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed's valid updates, cleaned and deduplicated."""
    return _run_replay_job(UpdateCleaningJob, spark, data_dir)


def stream_upsert_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into a star schema and return the facts with dimension attributes."""
    return _run_replay_job(StarUpsertJob, spark, data_dir).select(
        *("process_code", "update_id", *DIMENSION_ATTRIBUTES),
        *("publication_date", "currency", "estimated_amount"),
        *("is_mipymes", "is_mipymes_women", "is_green_purchase", "is_joint_purchase"),
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes and changed processes per day and procurement method, including late data."""
    return _run_replay_job(DailyActivityJob, spark, data_dir)


def stream_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed's retention, lateness and alerts over one-day sliding windows."""
    return _run_replay_job(DeliveryQuality, spark, data_dir)


def stream_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return process counts and total amounts by current status and currency."""
    return _run_replay_job(StatusTotals, spark, data_dir)


def stream_unmapped_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension members in the change feed that are missing from the dimension tables."""
    dataset = Dataset(spark, data_dir)
    return replay_feed(
        UnmappedMembers(Warehouse.copy_of(dataset)), dataset[CHANGE_FEED_TABLE]
    )

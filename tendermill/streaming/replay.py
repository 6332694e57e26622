"""Replay stored data through a streaming job for backfills and test runs."""

import math

from pyspark.sql import DataFrame

from tendermill.session import defaults
from tendermill.sources.files import count_files
from tendermill.sources.scratch import allocate_scratch_path, short_lived_scratch
from tendermill.streaming.job import FILES_PER_BATCH, StreamJob

REPLAY_BATCHES = 3


def replay_folder(
    job: StreamJob, input_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Run a job over a directory's files in approximately ``num_batches`` micro-batches.

    Each micro-batch is capped at ``FILES_PER_BATCH`` files, so large directories take more batches.
    """
    files_per_batch = math.ceil(count_files(job.spark, input_dir) / num_batches)
    # AQE never coalesces state store partitions, and one per core is enough for a single run.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(job.spark.sparkContext.defaultParallelism)
    }
    with defaults(job.spark, shuffle_conf):
        return job.catch_up(input_dir, max(1, min(files_per_batch, FILES_PER_BATCH)))


def replay_feed(
    job: StreamJob, feed_df: DataFrame, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Split a stored change feed into consecutive Parquet files and run a job over them."""
    with short_lived_scratch():
        feed_dir = allocate_scratch_path(job.spark, "feed")
        feed_df.write.option(
            "maxRecordsPerFile", math.ceil(feed_df.count() / num_batches)
        ).parquet(feed_dir)
        return replay_folder(job, feed_dir, num_batches)

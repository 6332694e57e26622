"""Shared streaming job infrastructure: file sources, checkpointing and deduplication.

No job sets a watermark, because updates must be processed however late they arrive. State
therefore grows with the number of distinct keys, and is stored in RocksDB rather than on the heap.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tendermill.operators.cleaning import DEFAULT_RULES, CleaningRules
from tendermill.schema import FEED_SCHEMA
from tendermill.session import defaults
from tendermill.sources.files import Location
from tendermill.sources.scratch import short_lived_scratch
from tendermill.sources.warehouse import Batch, Warehouse

FILES_PER_BATCH = 1000

# By default Spark silently skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "365000d"

# Changelog checkpointing is left disabled: with it, Spark 4.1 may fail to reload the state store
# of an interrupted task, regardless of how often the task is retried.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key over the lifetime of the stream.

    Streaming deduplication has no map-side combine, so all duplicates of a hot key would be
    shuffled to one task. To limit skew, each Arrow batch is deduplicated before the shuffle.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {key: batch[key] for key in keys} | {"row": np.arange(len(batch))}
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


class StreamJob(ABC):
    """A job that streams change feed Parquet files from a directory and writes to a warehouse.

    The checkpoint is stored in the warehouse, so a new job on the same warehouse resumes from it.
    """

    name: str

    def __init__(self, warehouse: Warehouse, rules: CleaningRules = DEFAULT_RULES):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.rules = rules
        self.checkpoint = f"{warehouse.location}/_checkpoints/{self.name}"
        self.folder: str | None = None

    def read(self, reader: DataStreamReader) -> DataFrame:
        """Return a streaming DataFrame over the files in the job's ``folder``."""
        return reader.schema(FEED_SCHEMA).parquet(self.folder)

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(
        self,
        folder: str,
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query, triggered every ``interval`` (e.g. ``"1 minute"``) or available-now."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        self.folder = folder
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _MAX_FILE_AGE}
        writer = self.writer(
            self.read(self.spark.readStream.options(**options))
        ).trigger(**trigger)
        with defaults(self.spark, _STATE_STORE_SETTINGS):
            return writer.start(checkpointLocation=self.checkpoint)

    def catch_up(
        self, folder: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process the files that are new since the last run, and return the result."""
        self.start(folder, files_per_batch).awaitTermination()
        return self.result()


class MicroBatchJob(StreamJob):
    """A job that applies each micro-batch to tables. Replaying the last one must be idempotent."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Apply one micro-batch to the job's tables."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = Location(self.spark, f"{self.checkpoint}/metadata").read_json()[
                "id"
            ]
            with short_lived_scratch():
                self.apply(batch_df, Batch(stream_id, batch_id))

        return stream_df.writeStream.foreachBatch(process_batch)


class StreamingAggregationJob(StreamJob):
    """A job that publishes a small streaming aggregate in full after each micro-batch."""

    @abstractmethod
    def summarize(self, feed_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation over the change feed."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        summary_df = self.summarize(stream_df)
        self.warehouse.create(
            keep_existing=True, schemas={self.name: summary_df.schema}
        )
        return summary_df.writeStream.outputMode("complete").foreachBatch(self.publish)

    def publish(self, summary_df: DataFrame, batch_id: int) -> None:
        self.warehouse.table(self.name).replace(summary_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.warehouse[self.name]

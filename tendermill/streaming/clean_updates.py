"""Clean the change feed and write it to an append-only log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tendermill.operators.cleaning import nullify_missing_values, cast_export
from tendermill.operators.reshape import create_literal_df
from tendermill.schema import FEED_SCHEMA, STAGING_COLUMNS
from tendermill.streaming.job import StreamJob, deduplicate_stream

_LOG_COLUMNS = ("update_id", "changed_at", *STAGING_COLUMNS)


class UpdateCleaningJob(StreamJob):
    """Deduplicate and log updates using the batch cleaning rules, rejecting invalid amounts.

    Valid and rejected updates are two partitions of one file sink, so they are committed together.
    """

    name = "cleaned_updates"

    @property
    def path(self) -> str:
        return f"{self.warehouse.location}/{self.name}"

    def _judged(self, updates_df: DataFrame) -> DataFrame:
        typed_df = cast_export(
            updates_df.withColumn("written", F.struct("monto_estimado")), self.rules
        )
        is_rejected = F.col("removal_reason").isNotNull()
        return nullify_missing_values(typed_df).select(
            *_LOG_COLUMNS,
            "removal_reason",
            F.when(is_rejected, F.col("written.monto_estimado")).alias(
                "written_amount"
            ),
            F.when(is_rejected, "rejected").otherwise("kept").alias("outcome"),
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        validated_df = self._judged(
            deduplicate_stream(stream_df.drop("exported_at"), ["update_id"])
        )
        return (
            validated_df.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", self.path)
        )

    def _logged(self, outcome: str) -> DataFrame:
        schema = self._judged(create_literal_df(self.spark, [], FEED_SCHEMA)).schema
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .where(F.col("outcome") == outcome)
        )

    def result(self) -> DataFrame:
        return self._logged("kept").selectExpr(*_LOG_COLUMNS)

    def rejected(self) -> DataFrame:
        """Return the rejected updates with their rejection reason and raw amount."""
        return self._logged("rejected").drop("outcome")

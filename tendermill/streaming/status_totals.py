"""Streaming process counts and total amounts by current status and currency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tendermill.functions.amounts import total
from tendermill.functions.text import null_if_empty, fill_null_or_empty
from tendermill.operators.cleaning import flag_invalid_amounts, kept, trim_text
from tendermill.operators.reshape import named
from tendermill.schema import UNKNOWN_STATUS
from tendermill.streaming.job import StreamJob

_GROUP_COLUMNS = ("status_name", "currency")
_TOTALS_SCHEMA = (
    "status_name string, currency string, processes bigint, total_amount decimal(38,2)"
)


class StatusTotals(StreamJob):
    """Maintain totals by status and currency using the latest version of each process.

    The latest versions are held in keyed streaming state, and a micro-batch updates only the
    processes it contains. Each task then re-aggregates its whole state store, so retrying a batch
    does not double count.
    """

    name = "status_totals"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        schemas = {self.name: StructType.fromDDL(_TOTALS_SCHEMA)}
        self.warehouse.create(keep_existing=True, schemas=schemas)
        latest_df = _get_latest_versions(
            kept(flag_invalid_amounts(stream_df, self.rules))
        )
        return latest_df.writeStream.outputMode("complete").foreachBatch(self.publish)

    def publish(self, latest_df: DataFrame, batch_id: int) -> None:
        aggregations = named(processes=F.count("*"), total_amount=total("amount"))
        totals_df = latest_df.groupBy(*_GROUP_COLUMNS).agg(*aggregations)
        self.warehouse.table(self.name).replace(
            totals_df, batch_id=batch_id, run_id=self.warehouse.run_id
        )

    def result(self) -> DataFrame:
        return self.warehouse[self.name]


def _get_latest_versions(valid_df: DataFrame) -> DataFrame:
    """Return the status, currency and ``amount`` from the latest update for each process.

    A null timestamp or update ID sorts as the oldest. Spark computes a partial maximum in each
    task before the shuffle, so a hot process code does not cause skew.
    """
    version = F.struct(
        "changed_at",
        "update_id",
        *named(
            status_name=fill_null_or_empty("estado_proceso", UNKNOWN_STATUS),
            currency=null_if_empty("moneda"),
            amount=F.col("rounded_amount"),
        )
    )
    updates_df = trim_text(valid_df, ["codigo_proceso", "estado_proceso", "moneda"])
    versions_df = updates_df.select(
        *named(code=null_if_empty("codigo_proceso"), version=version)
    )
    latest_df = (
        versions_df.dropna(subset="code")
        .groupBy("code")
        .agg(F.max("version").alias("version"))
    )
    return latest_df.select("version.*").select(*_GROUP_COLUMNS, "amount")

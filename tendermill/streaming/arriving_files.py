"""Clean source CSV files and append them to the staging table as they arrive."""

from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from tendermill.errors import reconcile_row_counts
from tendermill.functions.amounts import (
    NEGATIVE_AMOUNT,
    NULL_AMOUNT,
    dop_amount,
    extreme_amount_reason,
    zero_if_null,
)
from tendermill.operators.reshape import named, union_by_name
from tendermill.operators.staging import TEXT_TOO_LONG, stage_export
from tendermill.plans.load_staging import REFUSED_RECORDS
from tendermill.schema import (
    LOAD_NUMBER,
    SOURCE_HEADER,
    STAGING_TABLE,
    STAGING_COLUMNS,
    TABLE_SCHEMAS,
)
from tendermill.sources.delivery import SURPLUS_FIELDS, Delivery, format_column_names
from tendermill.sources.scratch import observe_metrics
from tendermill.sources.warehouse import (
    SOURCE_EXPORT,
    Batch,
    LoadMetadata,
    ValidatedRows,
)
from tendermill.streaming.job import MicroBatchJob

_LEDGER_SCHEMA = """
    file string, accepted boolean, missing_columns string, records bigint, malformed bigint,
    bad_amount bigint, too_long bigint, loaded bigint, dop_total decimal(38,2)
"""


class FileIngestionJob(MicroBatchJob):
    """Ingest each file exactly once, and record its loaded and rejected counts in a ledger.

    The stream contains only the paths of new files. Their content is read by the batch reader,
    which splits large files across tasks. An extra ``file`` column in staging records the source.
    """

    name = "file_ledger"

    @cached_property
    def load(self) -> LoadMetadata:
        return LoadMetadata(
            "arriving_files", SOURCE_EXPORT, asdict(self.rules), incremental=True
        )

    def read(self, reader: DataStreamReader) -> DataFrame:
        schema = "path string, modificationTime timestamp, length long, content binary"
        files_df = reader.load(
            self.folder, "binaryFile", schema, recursiveFileLookup=True
        )
        return files_df.select("path")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        schemas = TABLE_SCHEMAS | {self.name: StructType.fromDDL(_LEDGER_SCHEMA)}
        self.warehouse.create(keep_existing=True, schemas=schemas)
        self.warehouse.require_ready([STAGING_TABLE])
        return super().writer(stream_df)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        warehouse = self.warehouse
        paths = [row.path for row in batch_df.collect()]
        if not paths or warehouse.holds(self.name, batch):
            return
        delivery = Delivery.read(self.spark, paths, SOURCE_HEADER, allow_empty=True)
        validated_df = warehouse.with_load_number(
            stage_export(delivery.rows(), self.rules)
        )
        columns = [*STAGING_COLUMNS, "origin.file", LOAD_NUMBER]
        records = ValidatedRows(validated_df, columns, REFUSED_RECORDS, ["origin.*"])
        drafts = warehouse.draft({STAGING_TABLE: records})

        written_df = union_by_name(
            warehouse.table(name).preview(draft) for name, draft in drafts.items()
        )
        ledger_df, observation = observe_metrics(
            self._ledger(delivery, written_df), loaded=F.sum("loaded")
        )
        drafts |= warehouse.draft({self.name: ledger_df})
        loaded_count = observation.get["loaded"] or 0
        reconcile_row_counts(
            f"Batch {batch.number} of {STAGING_TABLE}",
            loaded_count,
            drafts[STAGING_TABLE].rows,
        )
        warehouse.publish(warehouse.appended(drafts), self.load, paths, batch)

    def _ledger(self, delivery: Delivery, validated_df: DataFrame) -> DataFrame:
        reason = F.col("refusal_reason")
        invalid_amount_reasons = [
            NULL_AMOUNT,
            NEGATIVE_AMOUNT,
            extreme_amount_reason(self.rules.amount_limit),
        ]
        counts = {
            "records": F.count("*"),
            "malformed": F.count_if(reason == SURPLUS_FIELDS),
            "bad_amount": F.count_if(reason.isin(invalid_amount_reasons)),
            "too_long": F.count_if(reason.startswith(TEXT_TOO_LONG)),
            "loaded": F.count_if(reason.isNull()),
        }
        loaded_dop = F.sum(
            F.when(reason.isNull(), dop_amount("monto_estimado", "moneda"))
        )
        file_stats_df = validated_df.groupBy("file").agg(
            *named(**counts, dop_total=loaded_dop)
        )
        return delivery.files.frame.join(file_stats_df, "file", "left").select(
            "file",
            *named(
                accepted=F.col("is_valid"),
                missing_columns=format_column_names("missing"),
                **{name: F.coalesce(name, F.lit(0)) for name in counts},
                dop_total=zero_if_null("dop_total"),
            ),
        )

    def result(self) -> DataFrame:
        return self.warehouse[self.name]

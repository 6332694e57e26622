"""Access a dataset: either a folder of ``<name>.parquet`` tables or a warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

from tendermill.schema import BOOKKEEPING
from tendermill.sources.tables import ExternalParquet, Table

EXPORT_TABLE = "raw_processes"
CHANGE_FEED_TABLE = "process_updates"
EXPORT_ARCHIVE = "export_csv"
CLEANED_ARCHIVE = "processed_csv"
FX_RATES_TABLE = "fx_rates"


class Dataset:
    """Read-only access to tables by name. Tables are opened lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> Table:
        path = f"{self.folder}/{name}"
        parquet_source = ExternalParquet(self.spark, f"{path}.parquet")
        return Table(self.spark, path, origin=parquet_source, read_only=True)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.table(name).read().drop(*BOOKKEEPING)
        return self._opened[name]

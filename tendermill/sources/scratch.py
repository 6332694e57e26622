"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A result written there survives the loss of any executor, cuts the lineage of iterative jobs, and
has a known size, which lets a later join decide safely whether to broadcast it.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tendermill.errors import TendermillError
from tendermill.sources.files import OwnLocation, allocate_unique_folder

# Shared folder -> this application's subfolder.
_application_folders: dict[str, str] = {}

# Folders allocated in the innermost short_lived_scratch context, or None outside of one.
_scoped_scratch_locations: ContextVar[list[OwnLocation] | None] = ContextVar(
    "short_lived", default=None
)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    sc.setCheckpointDir(get_fallback_folder(sc.master, warehouse_dir))
    return sc.getCheckpointDir()


def get_fallback_folder(master: str, warehouse_dir: str) -> str:
    """Return the scratch folder to use if none is configured. All executors must have access."""
    if master.startswith("local"):
        return tempfile.mkdtemp(prefix="tendermill-")
    if urlsplit(warehouse_dir).scheme in ("", "file"):
        raise TendermillError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse_dir}/_scratch"


def allocate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _application_folders:
        app_folder = allocate_unique_folder(spark, shared_folder, "tendermill")
        app_folder.make_folder()
        app_folder.remove_at_exit()
        _application_folders[shared_folder] = app_folder.path
    folder = allocate_unique_folder(spark, _application_folders[shared_folder], prefix)
    if (scoped_folders := _scoped_scratch_locations.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch folders allocated in this context when it exits, not at application exit."""
    scoped_folders: list[OwnLocation] = []
    token = _scoped_scratch_locations.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_locations.reset(token)
        for folder in scoped_folders:
            folder.remove()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation of the row count (``rows``) and ``metrics`` for the next action."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return (
        rows.observe(observation, F.count("*").alias("rows"), *metric_exprs),
        observation,
    )


@dataclass(frozen=True)
class Saved:
    """A materialized DataFrame and the metrics collected while writing it."""

    frame: DataFrame
    metrics: dict
    path: str | None = None

    @property
    def rows(self) -> int:
        return self.metrics["rows"]


def materialize(rows: DataFrame, **metrics: Column) -> Saved:
    """Write a DataFrame to scratch storage as Parquet and read it back, so it is computed once."""
    spark = rows.sparkSession
    path = allocate_scratch_path(spark, "step")
    observed_df, observation = observe_metrics(rows, **metrics)
    observed_df.write.parquet(path)
    return Saved(spark.read.schema(rows.schema).parquet(path), observation.get, path)

"""The warehouse: staging, three dimensions, the fact and auxiliary tables under one directory."""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tendermill.errors import WarehouseNotReadyError, require_columns
from tendermill.schema import (
    BOOKKEEPING,
    FACT_TABLE,
    LOAD_NUMBER,
    STAGING_TABLE,
    TABLE_SCHEMAS,
)
from tendermill.session import run_concurrently
from tendermill.sources.dataset import Dataset
from tendermill.sources.files import Location
from tendermill.sources.scratch import allocate_scratch_path
from tendermill.sources.sql_catalog import register_tables
from tendermill.sources.tables import Draft, Table, publish_atomically

_PARTITION_COLUMNS = {FACT_TABLE: "pub_year"}
_SETUP_HINT = "Run the create-warehouse job to set the tables up."

# Source types for a load.
SOURCE_EXPORT = "export"
SOURCE_CLEANED = "cleaned_files"
SOURCE_CHANGE_FEED = "change_feed"
SOURCE_STAGING = STAGING_TABLE

Drafts = dict[str, Draft]


@dataclass(frozen=True)
class ValidatedRows:
    """Rows to write to a table. Those with a non-null ``reason`` are routed to ``quarantine``.

    ``columns`` holds the SQL expressions for the target table, and ``evidence`` those written to
    the quarantine table along with the reason and run ID. ``finish`` is the final transformation
    before the write.
    """

    rows: DataFrame
    columns: Sequence[str]
    quarantine: str
    evidence: Sequence[str]
    reason: str = "refusal_reason"
    finish: Callable[[DataFrame], DataFrame] = lambda df: df


@dataclass(frozen=True)
class LoadMetadata:
    """Lineage metadata recorded by a job: its optional ``source`` and its ``rules``.

    An ``incremental`` load builds on the rows of previous loads.
    """

    job: str
    source: str | None = None
    rules: Mapping = field(default_factory=dict)
    incremental: bool = False
    id: str = field(default_factory=lambda: uuid.uuid4().hex)


class Batch(NamedTuple):
    """A micro-batch identifier that stays the same when the batch is replayed after a restart."""

    stream: str
    number: int


def _with_constraints(name: str, draft: Draft) -> Draft:
    """Return the draft with the table's declared constraints in its schema metadata."""
    constraints = {
        column.name: column.metadata for column in TABLE_SCHEMAS.get(name, ())
    }
    fields = [
        f | {"metadata": constraints.get(f["name"], {})} for f in draft.schema["fields"]
    ]
    return replace(draft, schema=draft.schema | {"fields": fields})


class Warehouse:
    """Access to tables by name: read with ``warehouse[name]``, write via ``warehouse.table(name)``.

    ``run_id`` is recorded with everything published through this object.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        run_id: str | None = None,
        origin: Dataset | None = None,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.run_id = run_id or uuid.uuid4().hex
        self.load_records = Location(spark, f"{self.location}/_loads")
        self._databases = Location(spark, f"{self.location}/_databases")
        self._origin = origin
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts for the lifetime of the application."""
        return cls(spark, allocate_scratch_path(spark, "warehouse"))

    @classmethod
    def copy_of(cls, dataset: Dataset) -> "Warehouse":
        """Create a temporary copy-on-write warehouse over a dataset, which is never modified.

        Any of the five core tables missing from the dataset is created empty.
        """
        Location(dataset.spark, dataset.folder).require("Dataset")
        warehouse = cls(
            dataset.spark,
            allocate_scratch_path(dataset.spark, "warehouse"),
            origin=dataset,
        )
        warehouse.create(keep_existing=True)
        return warehouse

    def table(self, name: str) -> Table:
        if name not in self._tables:
            origin = self._origin.table(name) if self._origin else None
            path = f"{self.location}/{name}"
            self._tables[name] = Table(
                self.spark, path, _PARTITION_COLUMNS.get(name), origin
            )
        return self._tables[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read().drop(*BOOKKEEPING)

    def create(
        self,
        keep_existing: bool = False,
        schemas: Mapping[str, StructType] = TABLE_SCHEMAS,
    ) -> None:
        """Create empty tables, by default the five core tables. Other tables are unaffected."""
        self.publish(
            {
                name: Draft([], schema.jsonValue())
                for name, schema in schemas.items()
                if not (keep_existing and self.table(name).exists())
            }
        )

    def register(self, database: str, database_folder: str | None = None) -> None:
        """Register the five core tables in a catalog database, which later jobs keep in sync."""
        self.require_ready()
        unwritten_tables = [
            name for name in TABLE_SCHEMAS if not self.table(name).description()
        ]
        self.replace({name: self.table(name).well_sized() for name in unwritten_tables})
        registration = {"database": database, "folder": database_folder}
        register_tables(list(map(self.table, TABLE_SCHEMAS)), **registration)
        if registration not in self._registrations():
            (self._databases / f"{uuid.uuid4().hex}.json").create_json(registration)

    def _registrations(self) -> list[dict]:
        names = (name for name in self._databases.names() if name.endswith(".json"))
        return [(self._databases / name).read_json() for name in names]

    def require_ready(self, used_tables: Iterable[str] = tuple(TABLE_SCHEMAS)) -> None:
        """Raise unless all core tables exist and ``used_tables`` have their declared columns."""
        missing = ", ".join(
            name for name in TABLE_SCHEMAS if not self.table(name).exists()
        )
        if missing:
            raise WarehouseNotReadyError(
                f"{self.location} lacks the tables {missing}. {_SETUP_HINT}"
            )
        for name in used_tables:
            require_columns(
                self.table(name).columns(), TABLE_SCHEMAS[name].names, name, _SETUP_HINT
            )

    def with_load_number(self, df: DataFrame) -> DataFrame:
        """Add the staging table's next load number, which is greater than all previous ones."""
        load_number = self.table(STAGING_TABLE).description().get("number", 0) + 1
        return df.withColumn(LOAD_NUMBER, F.lit(load_number).cast("long"))

    def with_run_id(self, df: DataFrame) -> DataFrame:
        return df.withColumn("run_id", F.lit(self.run_id))

    def draft(self, tables: Mapping[str, DataFrame | ValidatedRows]) -> Drafts:
        """Write drafts of several tables and their quarantines concurrently, without publishing."""
        write_tasks = {
            name: partial(self._draft, name, data) for name, data in tables.items()
        }
        results = run_concurrently(self.spark, write_tasks).values()
        return {name: draft for drafts in results for name, draft in drafts.items()}

    def _draft(self, name: str, data: DataFrame | ValidatedRows) -> Drafts:
        if isinstance(data, DataFrame):
            return {name: self.table(name).draft(data)}
        quarantine_columns = ", ".join([*data.evidence, data.reason])
        reject_expr = (
            f"if({data.reason} IS NULL, NULL, struct({quarantine_columns})) AS refused"
        )
        df = data.finish(data.rows.selectExpr(*data.columns, reject_expr))
        draft, rejected_df = self.table(name).draft_apart(df, "refused")
        return self._draft(data.quarantine, self.with_run_id(rejected_df)) | {
            name: draft
        }

    def appended(self, drafts: Drafts) -> Drafts:
        """Convert overwrite drafts into ones that append their rows to their tables."""
        return {
            name: self.table(name).appended(draft) for name, draft in drafts.items()
        }

    def holds(self, name: str, batch: Batch) -> bool:
        """Return whether a batch is already committed to a table, e.g. before a stream restart."""
        last_batch_ids = self.table(name).description().get("batches", {})
        return last_batch_ids.get(batch.stream, -1) >= batch.number

    def publish(
        self,
        drafts: Drafts,
        load: LoadMetadata | None = None,
        files: Sequence[str] = (),
        batch: Batch | None = None,
    ) -> None:
        """Publish the drafts atomically, and record the load and its input files."""
        if load:
            record = asdict(load) | {"run_id": self.run_id, "files": list(files)}
            (self.load_records / load.id / f"{uuid.uuid4().hex}.json").create_json(
                record
            )
        publish_atomically(
            {
                self.table(name): (
                    _with_constraints(name, draft),
                    self._notes(name, load, batch),
                )
                for name, draft in drafts.items()
            }
        )
        if changed_tables := [
            self.table(name) for name in drafts if name in TABLE_SCHEMAS
        ]:
            for registration in self._registrations():
                register_tables(changed_tables, **registration)

    def _notes(self, name: str, load: LoadMetadata | None, batch: Batch | None) -> dict:
        """Build commit metadata: the run ID, last batch per stream and contributing load IDs."""
        metadata = self.table(name).description()
        load_ids = []
        if load and load.incremental:
            load_ids += metadata.get("loads", [])
        if load and load.source == SOURCE_STAGING:
            load_ids += self.table(STAGING_TABLE).description().get("loads", [])
        return {
            "run_id": self.run_id,
            "batches": metadata.get("batches", {}) | dict([batch] if batch else []),
            "loads": list(dict.fromkeys([*load_ids, load.id])) if load else [],
        }

    def replace(
        self, tables: Mapping[str, DataFrame], load: LoadMetadata | None = None
    ) -> dict[str, int]:
        """Overwrite several tables once all their drafts are written. Return their row counts."""
        drafts = self.draft(tables)
        self.publish(drafts, load)
        return {name: draft.rows for name, draft in drafts.items()}

"""Tables stored as plain Parquet directories and updated using write-audit-publish.

Overwriting a directory in place deletes the old rows before the new ones are durable. Instead, new
rows are written as a draft under ``_aside``, next to the table, and their files are moved in only
after the job has validated them. A job can therefore read the table it is updating, unaffected
files stay in place, and any Parquet reader sees only the current rows in the table directory.
"""

import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tendermill.errors import TendermillError, WarehouseNotReadyError
from tendermill.operators.reshape import union_by_name
from tendermill.session import defaults
from tendermill.sources.files import (
    Location,
    OwnLocation,
    escape_glob,
    allocate_unique_folder,
)
from tendermill.sources.scratch import observe_metrics
from tendermill.sources.switching import BACKUP_FOLDER, TableSwap, settled

# File in the table directory that stores the schema and the metadata of the last commit.
_METADATA_FILE = "_table.json"

# By default Spark sorts all rows of a partitioned write, even if it has only two partitions.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@dataclass(frozen=True)
class Draft:
    """An unpublished change: fully written ``folders`` and the last one's row count, ``rows``.

    Publishing replaces the files listed in ``replaces``, or the whole table if it is None.
    """

    folders: list[str]
    schema: dict
    rows: int = 0
    replaces: list[str] | None = None
    id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def plus(self, other: "Draft") -> "Draft":
        """Return this draft with another appended. Columns missing from either read as null."""
        names = {column["name"] for column in self.schema["fields"]}
        new_fields = [
            column for column in other.schema["fields"] if column["name"] not in names
        ]
        schema = self.schema | {"fields": self.schema["fields"] + new_fields}
        return replace(
            self, folders=self.folders + other.folders, schema=schema, rows=other.rows
        )


def _write_with_metrics(
    rows: DataFrame, path: str, partition_by: str | list[str] | None, **metrics: Column
) -> dict:
    observed_df, observation = observe_metrics(rows, **metrics)
    with defaults(rows.sparkSession, _WRITE_SETTINGS):
        observed_df.write.parquet(path, partitionBy=partition_by)
    return observation.get


@dataclass(frozen=True)
class ExternalParquet:
    """An externally written Parquet file or directory."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        return self._rows

    @cached_property
    def _rows(self) -> DataFrame:
        """The DataFrame, memoized because file listing and schema inference run a Spark job."""
        return self.spark.read.parquet(escape_glob(self.path))


class Table:
    """A table stored in the directory ``path``. Assumes a single writer at a time.

    Reads fall back to ``origin`` until the first write. The origin is never modified, so creating
    a working copy of a large table copies no data. A ``read_only`` table waits for a pending swap
    instead of completing it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_column: str | None = None,
        origin: "Table | PlainParquet | None" = None,
        read_only: bool = False,
    ):
        self.spark = spark
        self.folder = Location(spark, str(path).rstrip("/"))
        self.path = self.folder.path
        self.partition_column = partition_column
        self.origin = origin
        self._read_only = read_only
        self._aside = self.folder.parent / BACKUP_FOLDER / self.folder.name
        self._own_drafts: dict[str, OwnLocation] = {}
        self._own_files: set[str] = set()
        self._own_change: str | None = None

    def description(self) -> dict:
        """Return the ``schema``, version ``number`` and commit metadata; empty if never written."""
        with settled(self.folder, complete=not self._read_only):
            metadata_file = self.folder / _METADATA_FILE
            return metadata_file.read_json() if metadata_file.exists() else {}

    def exists(self) -> bool:
        return bool(self.description()) or self._has_origin()

    def columns(self) -> list[str]:
        """Return the column names, using the stored schema if present to avoid a file listing."""
        schema = self.description().get("schema")
        return StructType.fromJson(schema).names if schema else self.read().columns

    def read(self) -> DataFrame:
        """Read the current rows. Use them before the next commit, which may move their files."""
        if metadata := self.description():
            return self._read(self.path, metadata["schema"])
        if self._has_origin():
            return self.origin.read()
        raise WarehouseNotReadyError(f"There is no table at {self.path}")

    def well_sized(self) -> DataFrame:
        """Return the current rows, rebalanced to produce appropriately sized output files."""
        return self.read().hint("rebalance", *filter(None, [self.partition_column]))

    def files(self) -> list[str]:
        """List the data file paths relative to the table directory."""
        return self.folder.data_files()

    def file_of_row(self) -> Column:
        """Return a column with each row's source file path, in the format of :meth:`files`."""
        return F.substring_index(
            "_metadata.file_path", "/", -2 if self.partition_column else -1
        )

    def preview(self, draft: Draft) -> DataFrame:
        """Return the rows the table will contain once the draft is published."""
        dfs = [self._read(folder, draft.schema) for folder in draft.folders]
        if draft.replaces is not None or not dfs:
            retained_files = (
                []
                if draft.replaces is None
                else set(self.files()) - set(draft.replaces)
            )
            dfs.append(self._read(self.path, draft.schema, retained_files))
        return union_by_name(dfs)

    def draft(self, rows: DataFrame) -> Draft:
        """Write a full replacement for the table, invisible to readers until published."""
        folder = self._new_folder()
        counts = _write_with_metrics(rows, folder.path, self.partition_column)
        return Draft([folder.path], rows.schema.jsonValue(), counts["rows"])

    def draft_apart(
        self, rows: DataFrame, reject_column: str
    ) -> tuple[Draft, DataFrame]:
        """Draft rows whose ``reject_column`` struct is null, and return its fields for the rest.

        Both outputs are partitions of a single write, so the input is read and parsed only once.
        """
        folder = self._new_folder()
        is_valid = F.col(reject_column).isNull()
        partitions = {"kept": is_valid}
        if self.partition_column:
            partitions[self.partition_column] = F.when(
                is_valid, F.col(self.partition_column)
            )
        flagged_df = rows.withColumns(partitions)
        counts = _write_with_metrics(
            flagged_df, folder.parent.path, list(partitions), kept=F.count_if(is_valid)
        )
        folder.make_folder()

        schema = StructType(
            [column for column in rows.schema if column.name != reject_column]
        )
        rejected_paths = (
            [f"{folder.parent.path}/kept=false"]
            if counts["kept"] < counts["rows"]
            else []
        )
        reader = self.spark.read.schema(StructType([rows.schema[reject_column]]))
        draft = Draft([folder.path], schema.jsonValue(), counts["kept"])
        return draft, reader.parquet(*map(escape_glob, rejected_paths)).select(
            f"{reject_column}.*"
        )

    def rewritten(
        self, files: list[str], transform: Callable[[DataFrame], DataFrame]
    ) -> Draft:
        """Return a draft that applies ``transform`` to the rows of the given files only.

        If the table still reads from its origin, all rows are transformed and copied.
        """
        if not (metadata := self.description()):
            return self.draft(transform(self.read()))
        delete_draft = Draft([], metadata["schema"], replaces=files)
        if not files:
            return delete_draft
        return delete_draft.plus(
            self.draft(transform(self._read(self.path, delete_draft.schema, files)))
        )

    def appended(self, draft: Draft) -> Draft:
        """Convert an overwrite draft into one that appends its rows to the table."""
        return (
            self.rewritten([], lambda rows: rows).plus(draft)
            if self.exists()
            else draft
        )

    def publish(self, draft: Draft, **notes) -> None:
        publish_atomically({self: (draft, notes)})

    def replace(self, rows: DataFrame, **notes) -> int:
        """Overwrite the table, writing and publishing in one step. Return the row count."""
        draft = self.draft(rows)
        self.publish(draft, **notes)
        return draft.rows

    def unused_folders(self) -> list[str]:
        """List the directories holding superseded files from earlier runs or unpublished drafts.

        A run deletes only what it wrote itself; these are left to the owner's retention policy.
        """
        return [(self._aside / name).path for name in self._aside.names()]

    def _has_origin(self) -> bool:
        return self.origin is not None and self.origin.exists()

    def _read(
        self, folder: str, schema_json: dict, files: Collection[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        reader = self.spark.read.schema(schema)
        paths = [folder] if files is None else [f"{folder}/{name}" for name in files]
        if files:
            reader = reader.option("basePath", folder)
        df = reader.parquet(*map(escape_glob, paths))
        # Restore the schema's column order, since Spark puts partition columns last.
        return df if df.columns == schema.names else df.selectExpr(*schema.names)

    def _new_folder(self) -> Location:
        draft_dir = allocate_unique_folder(self.spark, self._aside.path, "draft")
        folder = draft_dir / "kept=true"
        self._own_drafts[folder.path] = draft_dir
        return folder

    def _plan(self, swap: TableSwap, draft: Draft, notes: Mapping) -> None:
        """Add the moves that publish a draft, unless an interrupted run already published it."""
        metadata = self.description()
        if metadata.get("change") == draft.id:
            return
        if not metadata and self.folder.names():
            raise FileExistsError(f"{self.path} holds something other than a table")
        folders = [Location(self.spark, path) for path in draft.folders] or [
            self._new_folder()
        ]
        new_files = [
            (folder, name) for folder in folders for name in folder.data_files()
        ]
        if draft.rows and not new_files:
            raise TendermillError(
                f"Another job has changed {self.path} since this draft went in"
            )
        metadata_file = folders[0].parent / f"{uuid.uuid4().hex}.json"
        commit = {
            "schema": draft.schema,
            "number": metadata.get("number", 0) + 1,
            "change": draft.id,
        }
        metadata_file.create_json({**notes, **commit})

        cleanup_dir, backup_dir = (
            allocate_unique_folder(self.spark, self._aside.path, "superseded")
            for _ in range(2)
        )
        for name in self.files() if draft.replaces is None else draft.replaces:
            swap.take_out(
                self.folder / name,
                (cleanup_dir if name in self._own_files else backup_dir) / name,
            )
            self._own_files.discard(name)
        if metadata:
            target_dir = (
                cleanup_dir if metadata["change"] == self._own_change else backup_dir
            )
            swap.take_out(self.folder / _METADATA_FILE, target_dir / _METADATA_FILE)
        for folder, name in new_files:
            swap.put_in(folder / name, self.folder / name)
            self._own_files.add(name)
        swap.put_in(metadata_file, self.folder / _METADATA_FILE)
        self._own_change = draft.id
        draft_dirs = (self._own_drafts.pop(folder.path, None) for folder in folders)
        swap.leftovers += [cleanup_dir, *filter(None, draft_dirs)]


def publish_atomically(changes: Mapping[Table, tuple[Draft, Mapping]]) -> None:
    """Publish drafts and commit metadata in a single swap. The tables must share a parent."""
    swap = TableSwap([table.folder for table in changes])
    for table, (draft, commit_metadata) in changes.items():
        table._plan(swap, draft, commit_metadata)
    swap.run()

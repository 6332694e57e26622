"""File operations using the Hadoop FileSystem API, so they work on any storage Spark can read."""

import json
import posixpath
import re
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def count_files(spark: SparkSession, path: str) -> int:
    """Count the data files Spark finds at or under a path, without reading their contents."""
    return spark.read.load(
        escape_glob(path), "binaryFile", recursiveFileLookup=True
    ).count()


class Location:
    """A file or folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.name = self.path.rpartition("/")[2]

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _store(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def parent(self) -> "Location":
        return Location(self.spark, posixpath.dirname(self.path) or ".")

    def exists(self) -> bool:
        return self._store.exists(self._handle)

    def require(self, description: str) -> None:
        if not self.exists():
            raise FileNotFoundError(f"{description} not found: {self.path}")

    def make_folder(self) -> None:
        self._store.mkdirs(self._handle)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._store.makeQualified(self._handle).toString()

    def overlaps(self, other: "Location") -> bool:
        """Return whether the two paths are equal or one is nested under the other."""
        self_path, other_path = (
            location.qualified().rstrip("/") + "/" for location in (self, other)
        )
        return self_path.startswith(other_path) or other_path.startswith(self_path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._store.listStatus(self._handle)
        )

    def data_files(self) -> list[str]:
        """Return the relative paths of the Parquet files in this folder and its partitions."""
        relative_paths = []
        for name in self.names():
            if "=" in name:
                relative_paths += [
                    f"{name}/{file}" for file in (self / name).data_files()
                ]
            elif name.endswith(".parquet"):
                relative_paths.append(name)
        return relative_paths

    def move_to(self, target: "Location") -> None:
        """Move the file, creating the target's parent folder if needed."""
        if not target.parent.exists():
            target.parent.make_folder()
        if not self._store.rename(self._handle, target._handle):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read_json(self) -> dict:
        stream = self._store.open(self._handle)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, content: dict) -> "OwnLocation":
        """Create a small JSON file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.partial")
        stream = self._store.create(temp_file._handle, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists() or not self._store.rename(temp_file._handle, self._handle):
            raise FileExistsError(f"Another writer has created {self.path}")
        return OwnLocation(self.spark, self.path)


class OwnLocation(Location):
    """A file or folder created by this run. A run may only delete locations it created."""

    def remove(self) -> None:
        self._store.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._store.deleteOnExit(self._handle)


def allocate_unique_folder(
    spark: SparkSession, parent: str, prefix: str
) -> OwnLocation:
    """Return a unique folder location owned by this run, without creating the folder."""
    return OwnLocation(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

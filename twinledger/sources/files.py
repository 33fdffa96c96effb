"""Path utilities for any file system configured in the Spark session."""

import os
import re
from collections.abc import Iterable
from pathlib import PurePosixPath
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class StoragePath:
    """A Hadoop file or folder path, used for the small listings and metadata files that accompany Spark writes."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def resolved(self) -> str:
        """Return the canonical path, including its scheme, with mounts and symlinks resolved."""
        path = (
            self._fs.resolvePath(self._path)
            if self.exists()
            else self._fs.makeQualified(self._path)
        )
        uri = path.toUri()
        return (
            f"file:{os.path.realpath(uri.getPath())}"
            if uri.getScheme() == "file"
            else path.toString()
        )

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        return self.glob("*")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        statuses = self._fs.globStatus(
            hadoop.Path(f"{literal(self.location)}/{pattern}")
        )
        paths = (
            _java_array_to_strings(self.spark, hadoop.FileUtil.stat2Paths(statuses))
            if statuses
            else []
        )
        return sorted(
            "/".join(path.split("/")[-pattern.count("/") - 1 :]) for path in paths
        )

    def tree(self) -> set[str]:
        """Recursively list all files and subfolders as relative paths."""
        entries, pattern = set(), "*"
        while matches := self.glob(pattern):
            entries = entries | {*matches}
            pattern = f"{pattern}/*"
        return entries

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def touch(self) -> None:
        self._fs.create(self._path, True).close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically by writing and renaming a temporary file."""
        folder, _, name = self.location.rpartition("/")
        temp_file = StoragePath(self.spark, f"{folder}/.{name}.{uuid4().hex}")
        stream = self._fs.create(temp_file._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "StoragePath") -> None:
        """Rename this file or folder to a path that does not exist yet."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.location)

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder path."""
        return OwnFolder(self, prefix)


class OwnFolder(StoragePath):
    """A uniquely named folder owned by the current run. A run may only delete folders it created."""

    def __init__(self, parent: StoragePath, prefix: str):
        super().__init__(parent.spark, f"{parent.location}/{prefix}-{uuid4().hex}")
        self.name = self.location.rpartition("/")[2]
        self._written: set[str] | None = None

    def seal(self) -> None:
        """Record the paths written by this run. `remove` treats anything added later as external and preserves it."""
        self._written = self.tree()

    def remove(self) -> None:
        external_entries = (
            set() if self._written is None else self.tree() - self._written
        )
        if not external_entries:
            self._delete(self)
            return
        protected_dirs = {
            folder
            for entry in external_entries
            for folder in PurePosixPath(entry).parents
        }
        for entry in map(PurePosixPath, sorted(self._written)):
            if entry not in protected_dirs and entry.parent in protected_dirs:
                self._delete(self / str(entry))

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def _delete(self, target: StoragePath) -> None:
        self._fs.delete(target._path, True)


def literal(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_input_files(df: DataFrame) -> list[str]:
    """Return the sorted input file paths of a DataFrame."""
    return sorted(
        map(unquote, _java_array_to_strings(df.sparkSession, df._jdf.inputFiles()))
    )


def reads_from(df: DataFrame, paths: Iterable[StoragePath]) -> bool:
    """Return whether the first input file of `df` is at or under any of `paths`, comparing canonical paths."""
    prefixes = tuple(f"{path.resolved()}/" for path in paths if path.exists())
    files = (StoragePath(df.sparkSession, file) for file in list_input_files(df)[:1])
    return any(f"{file.resolved()}/".startswith(prefixes) for file in files)


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    """Convert a Java array to strings in bulk, avoiding one JVM call per element."""
    joined = spark._jvm.scala.Predef.genericWrapArray(java_array).mkString("\0")
    return joined.split("\0") if joined else []

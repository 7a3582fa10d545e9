"""Directory operations and atomic publishing on any file system that Spark supports.

Publishing renames a fully written staging directory. The rename is atomic on HDFS, mounted file systems and object
stores with a hierarchical namespace, but is a copy on flat object stores.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"

_STAGING_DIR = "_staging"
# Matches separators, wildcards, control characters and the leading characters that make Spark ignore a directory.
_UNSAFE_NAME_PATTERN = re.compile(r"[%/\\:=*?\[\]{}\x00-\x1f]|\A[_.]")


def escape_path_segment(name: str) -> str:
    """Percent-encode a string as a single non-hidden path segment. Decode it with ``urllib.parse.unquote``."""
    return (
        _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match.group()):02X}", name)
        or "%"
    )


@dataclass(frozen=True)
class FolderEntry:
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool
    modified: datetime


class Folder:
    """A path on a Hadoop-compatible file system. Handles listings and small metadata files, never row data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Self:
        child = type(self)(self.spark, f"{self.path}/{name}")
        child._configuration, child._file_system = (
            self._configuration,
            self._file_system,
        )
        return child

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _configuration(self):
        return self.spark._jsparkSession.sessionState().newHadoopConf()

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self._configuration)

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority, for use outside Spark."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def entries(self) -> list[FolderEntry]:
        """List the non-hidden entries sorted by name, or return an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = []
        for status in self._file_system.listStatus(self._hadoop_path):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                modified = datetime.fromtimestamp(status.getModificationTime() / 1000)
                entries.append(FolderEntry(name, status.isDirectory(), modified))
        return sorted(entries, key=lambda entry: entry.name)

    def write_note(self, file_name: str, content: dict[str, Any]) -> None:
        """Write a small JSON document to a new file in this directory."""
        stream = self._file_system.create((self / file_name)._hadoop_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def read_note(self, file_name: str) -> dict[str, Any]:
        stream = self._file_system.open((self / file_name)._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def ends_with(self, suffix: bytes) -> bool:
        """Return whether the file at this path is longer than ``suffix`` and ends with it."""
        size = self._file_system.getFileStatus(self._hadoop_path).getLen()
        if size <= len(suffix):
            return False
        stream = self._file_system.open(self._hadoop_path)
        try:
            stream.seek(size - len(suffix))
            return stream.readAllBytes() == suffix
        finally:
            stream.close()

    def parquet_columns(self, df: DataFrame) -> dict[str, str]:
        """Return the column definitions from one Parquet footer of ``df``, which must have been read from this path.

        Returns an empty dict if there are no input files. Does not trigger a Spark job.
        """
        # Keep the file list in the JVM, since a large table can have millions of files.
        file_uri = next(iter(df._jdf.inputFiles()), None)
        if file_uri is None:
            return {}
        jvm = self.spark._jvm
        path = getattr(jvm, "org.apache.hadoop.fs.Path")(
            getattr(jvm, "java.net.URI")(file_uri)
        )
        reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            self._configuration, path
        )
        try:
            return {
                field.getName(): field.toString()
                for field in reader.getFileMetaData().getSchema().getFields()
            }
        finally:
            reader.close()

    def unused_stamp(self, *prefixes: str) -> str:
        """Return the current time as ``yyyyMMdd_HHmmss``, incremented until no ``<prefix>_<timestamp>`` exists."""
        timestamp = datetime.now()
        while any(
            (self / f"{prefix}_{timestamp:{TIMESTAMP_FORMAT}}").exists()
            for prefix in prefixes
        ):
            timestamp += timedelta(seconds=1)
        return f"{timestamp:{TIMESTAMP_FORMAT}}"

    @contextmanager
    def draft(self) -> Iterator[StagingFolder]:
        """Yield a new hidden staging directory. Any unpublished contents are deleted on exit."""
        staging_dir = StagingFolder(
            self.spark, f"{self.path}/{_STAGING_DIR}/{uuid.uuid4().hex}"
        )
        self._file_system.mkdirs(staging_dir._hadoop_path)
        try:
            yield staging_dir
        finally:
            self._file_system.delete(staging_dir._hadoop_path, True)


class StagingFolder(Folder):
    """A randomly named staging directory created by this run. No other directories are ever moved or deleted."""

    def publish_as(self, target: Folder) -> None:
        """Publish the staging directory by atomically renaming it to ``target``. Never overwrites existing data."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not publish {target.path}")
        # If a concurrent writer created the target after the check, the rename moved this directory inside it.
        nested_dir = target / self._hadoop_path.getName()
        if nested_dir.exists():
            self._file_system.rename(nested_dir._hadoop_path, self._hadoop_path)
            raise FileExistsError(f"{target.path} was published by another run")

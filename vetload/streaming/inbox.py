"""Streaming file sources for incoming Parquet data."""

from __future__ import annotations

from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from vetload.sources.folders import Folder
from vetload.sources.markers import validate_columns_on_read, with_sentinel_defaults
from vetload.sources.schemas import SCHEMAS
from vetload.sources.tables import LazyTables, Source, Tables, read_with_declared_schema

FILES_PER_BATCH = 1000
# By default Spark ignores files modified more than a week before the newest one, which would skip many late files.
_MAX_FILE_AGE = "36500d"


def open_inbox(spark: SparkSession, source: Source) -> Tables:
    """Open a job's input streams from an inbox folder or a mapping of table names to streaming DataFrames."""
    return source if isinstance(source, Mapping) else Inbox(spark, source)


class Inbox(LazyTables):
    """Streams of the Parquet files anywhere under ``<folder>/<table>/``, read with each table's declared schema."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | PathLike,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        super().__init__()
        self._spark = spark
        self._folder = Folder(spark, str(folder))
        self._options = {
            "maxFilesPerTrigger": files_per_batch,
            "recursiveFileLookup": True,
            "maxFileAge": _MAX_FILE_AGE,
        }

    def _open(self, name: str) -> DataFrame:
        location = self._folder / name
        schema = SCHEMAS[name]
        read_with_declared_schema(location, name, recursiveFileLookup=True)
        stream_df = (
            self._spark.readStream.schema(with_sentinel_defaults(schema))
            .options(**self._options)
            .parquet(location.path)
        )
        return validate_columns_on_read(stream_df, schema, name)

"""Access to the source tables by name."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator, Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from vetload.sources.folders import Folder
from vetload.sources.markers import (
    validate_columns_on_read,
    require_columns_in_all_files,
    with_sentinel_defaults,
)
from vetload.sources.schemas import (
    ARCHIVE_TABLE,
    SCHEMAS,
    TIMESTAMP_NTZ_TYPE,
    Schema,
    conform_to_schema,
    to_ddl,
    require_columns,
)

Tables = Mapping[str, DataFrame]
Source = str | PathLike | Tables

# Change feed column holding the time at which a row, or a row version, arrived in the billing system.
ARRIVAL_TIME_COLUMN = "chegada"


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a job's source tables from a folder of Parquet tables or a mapping of table names to DataFrames."""
    return source if isinstance(source, Mapping) else ParquetTables(spark, source)


def open_change_feed(spark: SparkSession, source: Source) -> Tables:
    """Like ``open_tables``, but for change feed tables, which also have ``ARRIVAL_TIME_COLUMN``."""
    return (
        source
        if isinstance(source, Mapping)
        else ParquetTables(spark, source, {ARRIVAL_TIME_COLUMN: TIMESTAMP_NTZ_TYPE})
    )


class LazyTables(Mapping[str, DataFrame]):
    """Mapping of the declared tables that opens each one on first access and then reuses it."""

    def __init__(self) -> None:
        self._opened: dict[str, DataFrame] = {}

    @abstractmethod
    def _open(self, name: str) -> DataFrame:
        """Open the named table with its declared schema."""

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


class ParquetTables(LazyTables):
    """Tables read from a folder with one Parquet file or dataset per table, named ``<table>.parquet``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | PathLike,
        extra_columns: Schema | None = None,
    ):
        super().__init__()
        self._further_columns = extra_columns or {}
        self._spark = spark
        self._folder = Folder(spark, str(folder))

    def _open(self, name: str) -> DataFrame:
        location = self._folder / f"{name}.parquet"
        if name == ARCHIVE_TABLE:
            # A snapshot's schema depends on the extract that produced it, so each job validates the columns it needs.
            return self._spark.read.parquet(location.path)
        return read_with_declared_schema(
            location, name, {**SCHEMAS[name], **self._further_columns}
        )


class CatalogTables(LazyTables):
    """Tables read from a Spark catalog namespace, in any format. Joins can take advantage of their bucketing."""

    def __init__(self, spark: SparkSession, namespace: str):
        super().__init__()
        self._spark = spark
        self._namespace = namespace

    def _open(self, name: str) -> DataFrame:
        df = self._spark.table(f"{self._namespace}.{name}")
        return df if name == ARCHIVE_TABLE else conform_to_schema(df, name)


def read_with_declared_schema(
    location: Folder, name: str, schema: Schema | None = None, **options: object
) -> DataFrame:
    """Read Parquet files with the declared schema of table ``name``. The job fails if any file is missing a column."""
    spark, schema = location.spark, schema or SCHEMAS[name]
    df = spark.read.schema(to_ddl(schema)).options(**options).parquet(location.path)
    footer_columns = location.parquet_columns(df)
    if footer_columns and not set(schema) <= set(footer_columns):
        # Partition columns are not in Parquet footers, so fall back to Spark's slower schema inference to find them.
        require_columns(
            map(
                str.lower, spark.read.options(**options).parquet(location.path).columns
            ),
            schema,
            name,
        )
    if len(df._jdf.inputFiles()) < 2:
        return df
    sentinel_df = (
        spark.read.schema(with_sentinel_defaults(schema))
        .options(**options)
        .parquet(location.path)
    )
    # Spark does not use Parquet statistics for timestamp_ntz columns, so validating them up front would scan them twice.
    ntz_columns = {
        column: data_type
        for column, data_type in schema.items()
        if data_type == TIMESTAMP_NTZ_TYPE
    }
    require_columns_in_all_files(
        sentinel_df,
        {column: schema[column] for column in schema if column not in ntz_columns},
        name,
    )
    return validate_columns_on_read(sentinel_df, ntz_columns, name)

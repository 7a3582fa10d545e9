"""Parquet tables written in numbered batches, so that interrupted loads can resume."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vetload.operators.frames import empty_dataframe
from vetload.sources.folders import Folder

BATCH_COLUMN = "carga"
MAX_PIECES = 8

_BATCH_METADATA_FILE = "_batch.json"
_MANIFEST_DIR = "_ledger"


class BatchTable:
    """A standard Parquet dataset partitioned by batch number: ``<path>/carga=<n>/``.

    Each batch is committed atomically with its metadata, so the directory itself tracks load progress.
    Batches are immutable, and writing an existing batch number is a no-op. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._last: int | None = None

    def numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        names = (entry.name for entry in self.folder.entries())
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{BATCH_COLUMN}=")
        )

    def note(self, batch_number: int) -> dict[str, Any]:
        return self.batch(batch_number).read_note(_BATCH_METADATA_FILE)

    def last(self) -> int | None:
        """Return the latest committed batch number. Lists the directory once, then only probes subsequent numbers."""
        latest_batch = (
            max(self.numbers(), default=None) if self._last is None else self._last
        )
        while latest_batch is not None and self.has(latest_batch + 1):
            latest_batch += 1
        self._last = latest_batch
        return latest_batch

    def last_note(self) -> dict[str, Any]:
        """Return the latest batch's metadata, or an empty dict if there are no batches."""
        return {} if self.last() is None else self.note(self.last())

    def write(
        self,
        batch_number: int,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        ledger: DataFrame | None = None,
        **metadata: Any,
    ) -> None:
        """Write ``df`` as batch ``batch_number``, unless that batch already exists.

        ``ledger`` is the batch's manifest: a single integer column with the IDs of the source rows it processed.
        """
        if self.has(batch_number):
            return
        with self.folder.draft() as staging_dir:
            df.write.parquet(
                staging_dir.path, mode="append", partitionBy=list(partition_by) or None
            )
            if ledger is not None:
                ledger.toDF("id").write.parquet(
                    (staging_dir / _MANIFEST_DIR / "ids").path
                )
            staging_dir.write_note(
                _BATCH_METADATA_FILE, {**metadata, "schema": df.schema.jsonValue()}
            )
            staging_dir.publish_as(self.batch(batch_number))
        self._last = max(batch_number, self.last())

    def ledger(self) -> DataFrame:
        """Return the processed source row IDs from all batch manifests, in the column ``id``."""
        manifest_paths = (
            (self.batch(batch_number) / _MANIFEST_DIR / "ids").path
            for batch_number in self.numbers()
        )
        return self.spark.read.schema("id bigint").parquet(*manifest_paths)

    def has(self, batch_number: int) -> bool:
        return self.batch(batch_number).exists()

    def read(self, batch_numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with each row's batch number in ``carga``."""
        return self.read_folders(
            [
                self.batch(n)
                for n in (self.numbers() if batch_numbers is None else batch_numbers)
            ]
        )

    def read_folders(self, folders: Sequence[Folder]) -> DataFrame:
        """Read the given batch or partition directories, with each row's batch number in ``carga``."""
        if self.last() is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder.path}")
        schema = StructType.fromJson(self.last_note()["schema"]).add(
            BATCH_COLUMN, "integer"
        )
        if not folders:
            return empty_dataframe(self.spark, schema.toNullable().toDDL())
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*(folder.path for folder in folders))

    def batch(self, batch_number: int) -> Folder:
        return self.folder / f"{BATCH_COLUMN}={batch_number}"


class PartitionedTable:
    """A table whose batches append to or overwrite individual partitions: ``carga=<n>/<by>=<value>/``.

    Reads open only the active fragments (one per batch) of the requested partitions. Values of ``by`` must be
    non-null numbers or simple strings. Cleanup of superseded fragments is left to the owner's retention policy.
    """

    def __init__(self, spark: SparkSession, path: str, by: str):
        self.batches = BatchTable(spark, path)
        self._by = by

    def write(
        self,
        batch_number: int,
        df: DataFrame,
        replaced_partitions: Collection[str] = (),
        **metadata: Any,
    ) -> None:
        """Write ``df`` as batch ``batch_number``, superseding all existing data in ``replaced_partitions``."""
        retained_fragments = {
            value: fragments
            for value, fragments in self._pieces().items()
            if value not in replaced_partitions
        }
        self.batches.write(
            batch_number, df, [self._by], kept=retained_fragments, **metadata
        )

    def add(
        self,
        batch_number: int,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        *,
        order: str,
    ) -> None:
        """Append ``merge_fn(df)`` as batch ``batch_number``, sorted by ``order``. No-op if the batch exists.

        Partitions that already have ``MAX_PIECES`` fragments are merged in and compacted to one fragment, which bounds
        the number of files per read. ``merge_fn`` receives each row's batch number in ``carga``.
        """
        partitions_to_compact = self.crowded()
        df = df.withColumn(BATCH_COLUMN, F.lit(batch_number))
        df = merge_fn(
            df.unionByName(self.read(partitions_to_compact))
            if partitions_to_compact
            else df
        ).drop(BATCH_COLUMN)
        self.write(
            batch_number,
            df.hint("rebalance", self._by).sortWithinPartitions(self._by, order),
            partitions_to_compact,
        )

    def crowded(self) -> list[str]:
        """Return the partitions that have reached ``MAX_PIECES`` fragments and need compaction."""
        return [
            value
            for value, fragments in self._pieces().items()
            if len(fragments) >= MAX_PIECES
        ]

    def read(self, partition_values: Collection[object] | None = None) -> DataFrame:
        """Read the given partitions (all by default), with each row's batch number in ``carga``."""
        fragments = self._pieces()
        selected_values = (
            fragments.keys()
            if partition_values is None
            else fragments.keys() & map(str, partition_values)
        )
        folders = [
            self.batches.batch(n) / f"{self._by}={value}"
            for value in selected_values
            for n in fragments[value]
        ]
        return self.batches.read_folders(folders)

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the partitions that occur in ``df``. With no batches yet, return an empty DataFrame with its columns."""
        if self.batches.last() is None:
            return df.withColumn(BATCH_COLUMN, F.lit(0)).limit(0)
        return self.read(
            [value for (value,) in df.select(self._by).distinct().collect()]
        )

    def _pieces(self) -> dict[str, list[int]]:
        """Map each partition value to the batch numbers of its active fragments."""
        latest_batch = self.batches.last()
        if latest_batch is None:
            return {}
        fragments = self.batches.note(latest_batch)["kept"]
        for entry in self.batches.batch(latest_batch).entries():
            fragments.setdefault(entry.name.partition("=")[2], []).append(latest_batch)
        return fragments


class UpsertTable:
    """A merge-on-read table with one row per key. Upserts write only changed rows, and the last write wins.

    Every ``full_every``-th batch is a full snapshot, which bounds the number of batches per read.
    Earlier batches are then obsolete, and their cleanup is left to the owner's retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        full_every: int = 30,
    ):
        self._batches = BatchTable(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._full_every = full_every

    def has(self, batch_number: int) -> bool:
        return self._batches.has(batch_number)

    def upsert(self, batch_number: int, df: DataFrame) -> None:
        """Upsert ``df``, which must be unique by key, as batch ``batch_number``. No-op if the batch exists."""
        active_batches = self._live_numbers()
        if len(active_batches) < self._full_every:
            self._batches.write(
                batch_number,
                df,
                since=active_batches[0] if active_batches else batch_number,
            )
        else:
            versions_df = df.withColumn(BATCH_COLUMN, F.lit(batch_number)).unionByName(
                self._batches.read(active_batches)
            )
            self.replace(batch_number, self._latest(versions_df))

    def replace(self, batch_number: int, df: DataFrame) -> None:
        """Write ``df`` as a full snapshot in batch ``batch_number``. No-op if the batch exists."""
        self._batches.write(batch_number, df, since=batch_number)

    def rows(self) -> DataFrame:
        """Return the latest row for each key."""
        active_batches = self._live_numbers()
        if not active_batches:
            return empty_dataframe(
                self._batches.spark, self._schema.toNullable().toDDL()
            )
        versions_df = self._batches.read(active_batches)
        return (
            self._latest(versions_df)
            if len(active_batches) > 1
            else versions_df.select(*self._schema.names)
        )

    def _live_numbers(self) -> list[int]:
        latest_batch = self._batches.last()
        return (
            []
            if latest_batch is None
            else list(
                filter(
                    self.has,
                    range(self._batches.note(latest_batch)["since"], latest_batch + 1),
                )
            )
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.max_by(name, BATCH_COLUMN).alias(name)
            for name in self._schema.names
            if name not in self._keys
        )
        return (
            versions_df.groupBy(*self._keys).agg(*agg_exprs).select(*self._schema.names)
        )

"""Write streams to output tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vetload.sources.batch_table import UpsertTable, PartitionedTable
from vetload.workspace import resolve_output_folder

# State can have a row per animal and never expires, so use RocksDB to keep it on disk instead of on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = Lock()


class StreamRunner:
    """Runs a streaming query, managing its trigger and the output folder that holds its tables and checkpoint.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID and rows. Writes are idempotent
    because the tables skip batch IDs they already have. Without ``every_seconds``, the query processes all
    available data and then stops.
    """

    def __init__(
        self, spark: SparkSession, output: str | None, every_seconds: int | None
    ):
        self.spark = spark
        self.folder = resolve_output_folder(spark, output, "stream")
        self._trigger = (
            {"processingTime": f"{every_seconds} seconds"}
            if every_seconds
            else {"availableNow": True}
        )

    def table(self, schema: StructType, keys: Sequence[str]) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/table", schema, keys)

    def partitioned_table(self, name: str, partition_column: str) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.folder}/{name}", partition_column)

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**self._trigger)
        )
        with _apply_state_store_defaults(self.spark):
            query = writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def upsert(self, aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert a streaming aggregation into the job's table, writing only the groups each micro-batch changes."""
        table = self.table(aggregated_df.schema, keys)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has(batch_id):
                # This replayed batch is already written, but it must still execute for Spark to update its state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_id, batch_df)

        self.for_each_batch(aggregated_df, upsert_batch)
        return table.rows()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings the session has not set. A query copies them when it starts."""
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

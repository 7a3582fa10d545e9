"""Import current and legacy snapshot files with differing schemas into one typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.parsing import read_day, read_time
from vetload.operators.frames import empty_dataframe, run_concurrently
from vetload.plans.archive.cleaning import strip_time_zones
from vetload.plans.extract.sales import FACT_COLUMNS
from vetload.plans.workload.preparation import LOCAL_ZONE
from vetload.registry import job
from vetload.sources.batch_table import BATCH_COLUMN, BatchTable
from vetload.sources.schemas import (
    ARCHIVE_TABLE,
    SCHEMAS,
    TEXT_TYPE,
    TIMESTAMP_NTZ_TYPE,
    to_ddl,
)
from vetload.sources.snapshots import Snapshot, SnapshotStore
from vetload.workspace import resolve_output_folder

_DATE_COLUMN_TYPES = {
    "dt_documento": "date",
    "data_criacao": TIMESTAMP_NTZ_TYPE,
    "data_execucao": TIMESTAMP_NTZ_TYPE,
}
IMPORT_SCHEMA = {
    name: SCHEMAS[ARCHIVE_TABLE][name] for name in ("linha", "arquivo", *FACT_COLUMNS)
} | _DATE_COLUMN_TYPES


@job
def legacy_snapshot_import(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Import every snapshot in the ``source`` folder into one typed table at ``output`` and return the full table.

    Each snapshot is read with its own schema, and missing columns are filled with nulls. Date strings are parsed,
    timestamps are converted to local time in ``zone``, and IDs stored as doubles are cast back to integers.
    Each snapshot is committed atomically as one batch and skipped on later runs. Source files are never modified.
    """
    store = SnapshotStore(spark, source)
    table = BatchTable(spark, resolve_output_folder(spark, output, "imported"))
    batch_ids = table.numbers()
    imported_names = {table.note(batch_id)["snapshot"] for batch_id in batch_ids}
    pending = [
        snapshot
        for snapshot in reversed(store.newest_first())
        if snapshot.name not in imported_names
    ]

    def import_snapshot(batch: tuple[int, Snapshot]) -> None:
        batch_id, snapshot = batch
        df = strip_time_zones(store.read(snapshot), zone).withColumn(
            "arquivo", F.lit(snapshot.name)
        )
        source_types = dict(df.dtypes)
        typed_df = df.select(
            *(
                _cast_to_import_type(name, source_types.get(name)).alias(name)
                for name in IMPORT_SCHEMA
            )
        )
        table.write(batch_id, typed_df, snapshot=snapshot.name)

    run_concurrently(
        spark, import_snapshot, enumerate(pending, start=max(batch_ids, default=0) + 1)
    )
    return (
        table.read().drop(BATCH_COLUMN)
        if batch_ids or pending
        else empty_dataframe(spark, to_ddl(IMPORT_SCHEMA))
    )


def _cast_to_import_type(name: str, source_type: str | None) -> Column:
    if source_type == TEXT_TYPE and name in _DATE_COLUMN_TYPES:
        return read_day(name) if name == "dt_documento" else read_time(name)
    return (F.col(name) if source_type else F.lit(None)).try_cast(IMPORT_SCHEMA[name])

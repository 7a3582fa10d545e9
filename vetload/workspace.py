"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="vetload-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return ``output`` if given, otherwise a new unique path under the shared folder."""
    if output:
        return str(output).rstrip("/")
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_count(
    df: DataFrame, rows_per_task: int = 1_000_000
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count.

    Small partitions are coalesced so that one task reads several, as Spark does with small files.
    """
    checkpointed_df = materialize(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    row_count = checkpointed_df.coalesce(parallelism).count()
    return (
        checkpointed_df.coalesce(max(parallelism, row_count // rows_per_task)),
        row_count,
    )

"""Top-N rows, overall or per group, without a full sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetload.functions.columns import ColumnOrName

RANK_COLUMN = "posicao"

_NUM_SHARDS = 256


def top_n(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows, ranked in ``posicao``. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(RANK_COLUMN, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked in ``posicao``. ``order_by`` must break all ties.

    Each task emits only its local top rows per group. These are ranked within shards of partitions first, so the
    final ranking sees a bounded number of rows however large the group is.
    """

    def keep_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(RANK_COLUMN, rank).where(f"{RANK_COLUMN} <= {n:d}")

    sharded = df.withColumn("_shard", F.spark_partition_id() % _NUM_SHARDS)
    return keep_top_n(keep_top_n(sharded, *keys, "_shard").drop("_shard"), *keys)

"""Approximate aggregations using mergeable sketches, where exact results would shuffle every distinct value."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetload.functions.columns import named_columns

_MERGE_PARTITIONS = 64


def find_frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """Per ``column``, return each ``value`` in at least ``min_share`` of its ``total`` non-null rows.

    ``estimate`` is the value's approximate count. All columns must have the same type. A frequent-items sketch with
    ``m`` counters has an error of at most ``3.5 / m`` of the total, which here is under a tenth of ``min_share``:
    no value at ``min_share`` is missed, and none below 80% of it is reported. Sketches are merged in two stages.
    """
    num_counters = ceil(50 / min_share)
    sketch_aggs = {
        name: f"struct(approx_top_k_accumulate({name}, {num_counters}) AS sketch, count({name}) AS total)"
        for name in df.columns
    }
    partial_sketches = (
        df.withColumn("_merger", F.spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy("_merger")
        .agg(*named_columns(**sketch_aggs))
    )
    per_column = (
        partial_sketches.unpivot([], df.columns, "column", "summary")
        .select("column", "summary.*")
        .groupBy("column")
    )
    merged = per_column.agg(
        *named_columns(
            sketch=f"approx_top_k_combine(sketch, {num_counters})", total="sum(total)"
        )
    )

    candidates_sql = f"inline(approx_top_k_estimate(sketch, {ceil(2 / min_share)})) AS (value, estimate)"
    is_frequent = f"value IS NOT NULL AND estimate >= total * {0.9 * min_share}"
    return merged.selectExpr("column", candidates_sql, "total").where(is_frequent)

"""Exact quantiles for groups of any size. Spark's ``percentile`` holds a group's values in one task's memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetload.functions.columns import named_columns
from vetload.operators.joins import join_group_aggregates
from vetload.workspace import materialize

# Log-scale buckets about 0.1% wide, so all finite doubles fit in 1.5 million buckets.
_LOG_BUCKET_SQL = "floor(signum(_value) * log1p(abs(_value)) * 1000)"


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Compute the non-null count ``n`` and each named quantile of ``value`` per group.

    Quantile ``q`` is the value at 0-based position ``(n - 1) * q`` in ascending order. Fractional positions are
    linearly interpolated if ``interpolate`` is set, and rounded down otherwise. Duplicate values are pre-aggregated.
    A histogram then locates the buckets that contain the target positions, and only those buckets are sorted.
    """
    value_counts = (
        df.where(f"{value} IS NOT NULL")
        .groupBy(*keys, *named_columns(_value=value))
        .agg(*named_columns(_rows="count(*)"))
    )
    value_counts = materialize(value_counts).withColumn(
        "_band", F.expr(_LOG_BUCKET_SQL)
    )
    positions = {
        name: f"((n - 1) * {quantile!r}BD)" for name, quantile in quantiles.items()
    }

    group_window = Window.partitionBy(*keys)
    buckets = value_counts.groupBy(*keys, "_band").agg(
        *named_columns(_size="sum(_rows)")
    )
    buckets = buckets.withColumns(
        {
            "n": F.sum("_size").over(group_window),
            "_end": F.sum("_size").over(group_window.orderBy("_band")),
        }
    )
    contains_quantile = " OR ".join(
        f"(ceil({position}) >= _end - _size AND floor({position}) < _end)"
        for position in positions.values()
    )
    buckets = buckets.where(contains_quantile).selectExpr(
        *keys, "_band", "n", "_end - _size AS _start"
    )

    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*keys, "_band").orderBy("_value")
    )
    ranked = join_group_aggregates(value_counts, buckets, [*keys, "_band"]).withColumn(
        "_seen", cumulative_count
    )

    def build_quantile_sql(position: str) -> str:
        low, high = (
            f"min(IF(_start + _seen > {round_func}({position}), _value, NULL))"
            for round_func in ("floor", "ceil")
        )
        return (
            f"{low} + ({high} - {low}) * double({position} - floor({position}))"
            if interpolate
            else low
        )

    return ranked.groupBy(*keys, "n").agg(
        *named_columns(
            **{
                name: build_quantile_sql(position)
                for name, position in positions.items()
            }
        )
    )

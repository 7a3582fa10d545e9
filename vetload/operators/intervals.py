"""Per-key time interval operators: merging, point-in-interval checks and peak overlap.

No operator here sorts all of a key's rows in one task. Rows are processed in independent time buckets, and only
one summary row per bucket is sorted per key, so that step is bounded by the time range rather than the row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vetload.functions.clock import HOUR, MICROSECOND, floor_to, interval_literal
from vetload.functions.columns import named_columns
from vetload.operators.frames import union_by_name
from vetload.workspace import materialize

_MAX_TIMESTAMP = "TIMESTAMP_NTZ '+99999-01-01 00:00:00'"


def preceding_rows_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: timedelta,
    measures: Mapping[str, str],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart.

    A null ``end`` means open-ended; any other ``end`` must not precede its ``start``. ``measures`` maps additional
    columns to their aggregate function, which must be re-aggregatable, like ``sum`` or ``max``.
    Intervals that start in the same ``gap``-wide bucket always merge, so they are pre-aggregated first.
    """
    merge_aggs = named_columns(
        **{
            name: f"{agg_func}({name})"
            for name, agg_func in {start: "min", end: "max", **measures}.items()
        }
    )
    bounded = intervals.withColumn(end, F.expr(f"coalesce({end}, {_MAX_TIMESTAMP})"))
    buckets = bounded.groupBy(
        *keys, floor_to(start, gap + MICROSECOND).alias("_slot")
    ).agg(*merge_aggs)

    max_prior_end = F.max(end).over(preceding_rows_window(keys, "_slot"))
    gaps_flagged = buckets.withColumn(
        "_breaks", F.col(start) > max_prior_end + interval_literal(gap)
    )
    islands = gaps_flagged.withColumn(
        "_run", F.count_if("_breaks").over(Window.partitionBy(*keys).orderBy("_slot"))
    )
    merged = islands.groupBy(*keys, "_run").agg(*merge_aggs).drop("_run")
    return merged.withColumn(end, F.expr(f"nullif({end}, {_MAX_TIMESTAMP})"))


def flag_covered(
    points: DataFrame,
    intervals: DataFrame,
    *,
    key: str,
    at: str,
    start: str,
    end: str,
    flags: Mapping[str, str],
) -> DataFrame:
    """Flag the ``points`` that fall in a ``[start, end)`` interval with the same key. A null ``end`` is open-ended.

    ``flags`` maps each output column to the SQL condition that selects its intervals.
    To avoid a range join, points and intervals are unioned into one timeline per key. A point is covered if
    the running maximum of the interval ends is later than its timestamp.
    """
    hour = floor_to(at, HOUR)
    points = materialize(points.withColumns({"_hour": hour, "_point": F.lit(True)}))
    max_end_aggs = {
        flag: f"max(IF({condition}, coalesce({end}, {_MAX_TIMESTAMP}), NULL))"
        for flag, condition in flags.items()
    }
    start_events = (
        intervals.dropna(subset=[key, start])
        .groupBy(key, F.col(start).alias(at))
        .agg(*named_columns(**max_end_aggs))
    )
    timeline = union_by_name(
        [points, start_events.withColumn("_hour", hour)], fill_missing=True
    )

    # Carry active intervals over to the start of each hour, so that hours can be processed independently.
    hourly_ends = timeline.groupBy(key, "_hour").agg(
        *(F.max(flag).alias(flag) for flag in flags)
    )
    prior_ends = hourly_ends.withColumns(
        {
            flag: F.max(flag).over(preceding_rows_window([key], "_hour"))
            for flag in flags
        }
    )
    carried_over = prior_ends.where(
        " OR ".join(f"{flag} > _hour" for flag in flags)
    ).withColumn(at, F.col("_hour"))

    hour_window = Window.partitionBy(key, "_hour").orderBy(at)
    flag_cols = {
        flag: F.coalesce(F.max(flag).over(hour_window) > F.col(at), F.lit(False))
        for flag in flags
    }
    return (
        union_by_name([timeline, carried_over], fill_missing=True)
        .withColumns(flag_cols)
        .where("_point")
        .drop("_point", "_hour")
    )


def peak_overlap(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Compute each group's maximum number of concurrent intervals (``peak``) and when it first occurs (``peak_at``).

    Also returns the total (``intervals``) and open-ended (``unended``) counts. Intervals are ``[start, end)``.
    A sweep line runs over each hour independently and summarises it by its net change and local peak.
    """
    events_sql = f"inline(array(struct({start} AS _at, 1 AS _step), struct({end} AS _at, -1 AS _step)))"
    deltas = intervals.selectExpr(*keys, events_sql).where("_at IS NOT NULL")
    deltas = deltas.groupBy(*keys, "_at").agg(
        *named_columns(_net="sum(_step)", _starts="count_if(_step = 1)")
    )

    hour_window = Window.partitionBy(*keys, "_hour").orderBy("_at")
    running_totals = deltas.withColumn("_hour", floor_to("_at", HOUR)).withColumn(
        "_level", F.sum("_net").over(hour_window)
    )
    summary_aggs = named_columns(
        _net="sum(_net)",
        _starts="sum(_starts)",
        _level="max(_level)",
        _at="min_by(_at, struct(-_level, _at))",
    )
    hourly = running_totals.groupBy(*keys, "_hour").agg(*summary_aggs)

    active_at_hour_start = F.sum("_net").over(
        Window.partitionBy(*keys).orderBy("_hour")
    ) - F.col("_net")
    peaks = (
        hourly.withColumn("_level", active_at_hour_start + F.col("_level"))
        .groupBy(*keys)
        .agg(*summary_aggs)
    )
    return peaks.selectExpr(
        *keys,
        "_starts AS intervals",
        "_net AS unended",
        "_level AS peak",
        "_at AS peak_at",
    )

"""Previous-row (lag) lookups for groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetload.functions.clock import MICROSECOND, floor_to, interval_literal

# Integers are partitioned into blocks of 65,536.
_BLOCK_BITS = 16
_MAX_GAPS_PER_BUCKET = 12


def with_previous_number(
    df: DataFrame, keys: Sequence[str], number_col: str
) -> DataFrame:
    """Add ``previous``, the group's next lower value of ``number_col``, which must be an integer unique in the group.

    Most rows find their predecessor within their own block. Only the first row of each block goes through a second
    window, which looks up the maximum of the preceding block.
    """
    block_window = Window.partitionBy(*keys, F.shiftright(number_col, _BLOCK_BITS))
    lagged = df.withColumns(
        {
            "previous": F.lag(number_col).over(block_window.orderBy(number_col)),
            "_top": F.max(number_col).over(block_window),
        }
    )
    previous_block_max = F.lag("_top").over(
        Window.partitionBy(*keys).orderBy(number_col)
    )
    block_first_rows = lagged.where("previous IS NULL").withColumn(
        "previous", previous_block_max
    )
    return (
        lagged.where("previous IS NOT NULL").unionByName(block_first_rows).drop("_top")
    )


def find_events_within_gap(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Return the events at most ``max_gap`` after their predecessor in the group, with its ID as ``previous``.

    Events are ordered by time, then by their unique integer ID. No window partition holds a whole group, even
    when a bulk insert gave all of its events the same timestamp.
    """
    # Resolve timestamp ties within each ID block. This finds the predecessor of all but the block's first event.
    block_window = Window.partitionBy(
        *keys, time_col, F.shiftright(id_col, _BLOCK_BITS)
    )
    ties_resolved = events.withColumns(
        {
            "_settled": F.lag(id_col).over(block_window.orderBy(id_col)),
            "_last": F.max(id_col).over(block_window),
        }
    )

    # The remaining events look back within their time bucket, which also gets a copy of the events just before it.
    bucket_width = max_gap * _MAX_GAPS_PER_BUCKET + MICROSECOND
    buckets = F.array_distinct(
        F.array(
            "_home", floor_to(F.col(time_col) + interval_literal(max_gap), bucket_width)
        )
    )
    bucketed = ties_resolved.withColumn(
        "_home", floor_to(time_col, bucket_width)
    ).withColumn("_slot", F.explode(buckets))

    # Each resolved event gets its own window partition, since no other event has the same predecessor.
    bucket_window = Window.partitionBy(*keys, "_slot", "_settled").orderBy(
        time_col, id_col
    )
    is_within_gap = F.lag(time_col).over(bucket_window) + interval_literal(
        max_gap
    ) >= F.col(time_col)
    lagged = bucketed.withColumn(
        "previous",
        F.coalesce(
            "_settled", F.when(is_within_gap, F.lag("_last").over(bucket_window))
        ),
    )
    return lagged.where("_slot = _home AND previous IS NOT NULL").select(
        *events.columns, "previous"
    )

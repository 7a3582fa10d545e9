"""Item-to-item transitions between a subject's consecutive visits."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vetload.functions.columns import named_columns


def encode_visit_bitmaps(events: DataFrame) -> DataFrame:
    """Encode ``(subject, day, item)`` rows as bitmaps, with one ``(word, bits)`` row per visit and block of 64 item IDs.

    The output per subject is bounded by the number of days and items, regardless of its input row count.
    """
    grouped = events.toDF("subject", "day", "item").groupBy(
        "subject", "day", *named_columns(word="shiftright(item, 6)")
    )
    return grouped.agg(*named_columns(bits="bit_or(shiftleft(1L, int(item & 63)))"))


def get_distinct_items(bitmaps: DataFrame) -> DataFrame:
    """Return the distinct ``item`` IDs across all visits."""
    return _explode_bitmaps(
        bitmaps.groupBy("word").agg(*named_columns(bits="bit_or(bits)")), "item"
    )


def count_transitions(bitmaps: DataFrame, within_days: int) -> DataFrame:
    """Count the subjects (``weight``) that had item ``source`` on one visit and item ``target`` on the next.

    To avoid a cross product of items for every visit, the next-visit bitmaps are first ORed per subject and item.
    Each subject then emits each edge once, directly into a map-side aggregation.
    """
    visits = bitmaps.groupBy("subject", "day").agg(
        *named_columns(words="collect_list(struct(word, bits))")
    )
    window_sql = "OVER (PARTITION BY subject ORDER BY day)"
    visit_pairs = visits.selectExpr(
        "*",
        f"lead(words) {window_sql} AS next",
        f"datediff(lead(day) {window_sql}, day) AS wait",
    )
    pairs_within_gap = visit_pairs.where(f"wait <= {within_days:d}").selectExpr(
        "subject", "next", "inline(words)"
    )

    next_bitmaps = _explode_bitmaps(pairs_within_gap, "source").selectExpr(
        "subject", "source", "inline(next)"
    )
    target_bitmaps = next_bitmaps.groupBy("subject", "source", "word").agg(
        *named_columns(bits="bit_or(bits)")
    )
    edges = _explode_bitmaps(target_bitmaps, "target").where("source <> target")
    return edges.groupBy("source", "target").agg(*named_columns(weight="count(*)"))


def _explode_bitmaps(bitmaps: DataFrame, item_col: str) -> DataFrame:
    """Return one row per set bit, replacing ``word`` and ``bits`` with the item ID in ``item_col``."""
    set_bits = bitmaps.selectExpr("*", "explode(sequence(0, 63)) AS bit").where(
        "getbit(bits, bit) = 1"
    )
    return set_bits.selectExpr(
        "* EXCEPT (word, bits, bit)", f"shiftleft(word, 6) + bit AS {item_col}"
    )

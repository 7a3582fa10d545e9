"""Mix sources to target weights using systematic sampling.

Each document of a source is assigned a consecutive interval whose length is its expected number of copies. All of
the source's intervals are shifted by one random offset, and a document is sampled once per integer in its interval.
Its copy count is therefore always the expected count rounded up or down. Documents are sorted by size so that the
rounding errors cancel: a source deviates from its target by less than the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetload.functions.columns import named_columns, quoted
from vetload.operators.joins import broadcast_if_few, join_group_aggregates
from vetload.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ADDED_COLUMNS = ("size", "source_size", "target", "copies")
_BLOCK_KEY = ["source", "size", "slice"]


@dataclass(frozen=True)
class MixOptions:
    """Options for source mixing.

    The mix targets ``budget`` times the corpus word count, with each source capped at ``max_repeats`` times its own.

    Prefix sums are computed in blocks of at most about ``block_rows`` rows, so no task sorts an entire source. The
    result depends on ``seed``, but not on block size, partitioning or row order.
    """

    budget: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0
    block_rows: int = 100_000


def plan_mix(
    docs: DataFrame, weights: Weights, options: MixOptions = MixOptions()
) -> DataFrame:
    """Add each row's ``size`` in words, the ``source_size`` and ``target`` of its ``source``, and its ``copies``.

    ``weights`` maps sources to weights, and unlisted sources default to 0. A sequence is assigned round-robin to the
    sources in code point order, nulls last. The budget is allocated by weight, and any excess over a source's cap is
    redistributed to the other sources.

    A null source is treated as a regular source. Null or empty text has size 0, and a source with no words gets no
    copies. Duplicate rows and rows with null ids count as separate documents. Ties in size are broken by a hash of
    id and text.
    """
    docs = docs.select(
        *(quoted(name) for name in docs.columns if name.lower() not in _ADDED_COLUMNS)
    )
    return _build_plan(docs, weights, options).select("row.*", *_ADDED_COLUMNS)


def mix_sources(
    docs: DataFrame, weights: Weights, options: MixOptions = MixOptions()
) -> DataFrame:
    """Repeat each row by the ``copies`` that ``plan_mix`` assigns to it, preserving the input columns."""
    plan = _build_plan(docs, weights, options)
    return plan.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _build_plan(docs: DataFrame, weights: Weights, options: MixOptions) -> DataFrame:
    rows = docs.select(
        "source",
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("size"),
        F.shiftrightunsigned(
            F.xxhash64(F.lit(options.seed), "doc_id", "text"), 1
        ).alias("draw"),
        *(
            F.col(quoted(name)).alias(f"carried_{i}")
            for i, name in enumerate(docs.columns)
        ),
    )
    rows, blocks = _assign_blocks(rows, options.block_rows)
    sources = blocks.groupBy("source").agg(
        *named_columns(source_size="sum(size * members)")
    )
    targets = _with_targets(sources, weights, options.budget, options.max_repeats)
    row_offset = F.sum("members").over(
        Window.partitionBy("source").orderBy("size", "slice")
    ) - F.col("members")
    block_offsets = materialize(
        join_group_aggregates(
            blocks.select(*_BLOCK_KEY, row_offset.alias("earlier")), targets, ["source"]
        )
    )

    ranked = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy(*_BLOCK_KEY).orderBy("draw"))
    )
    plan = join_group_aggregates(
        ranked, broadcast_if_few(block_offsets, block_offsets.count()), _BLOCK_KEY
    )
    # Build the struct after the shuffle, so that Spark can still prune unused columns.
    row = F.struct(
        *(F.col(f"carried_{i}").alias(name) for i, name in enumerate(docs.columns))
    )
    return plan.withColumns(
        {
            "row": row,
            "copies": _copy_count(F.col("earlier") + F.col("place"), options.seed),
        }
    )


def _assign_blocks(rows: DataFrame, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``slice`` column added, and the row count (``members``) of each block.

    A block holds documents with the same source and size. Only oversized blocks are split into slices, using the
    leading bits of ``draw`` so that the sort order is preserved.
    """

    def count_block_rows(sliced: DataFrame) -> tuple[DataFrame, DataFrame]:
        return sliced, materialize(
            sliced.groupBy(_BLOCK_KEY).agg(*named_columns(members="count(*)"))
        )

    unsliced, blocks = count_block_rows(rows.withColumn("slice", F.lit(0)))
    slice_bits = F.ceil(F.log2(F.col("members") / block_rows)).cast("int").alias("bits")
    oversized = blocks.where(F.col("members") > block_rows).select(
        "source", "size", slice_bits
    )
    if not (num_oversized := oversized.count()):
        return unsliced, blocks
    rows_with_bits = join_group_aggregates(
        rows, broadcast_if_few(oversized, num_oversized), ["source", "size"], "left"
    )
    return count_block_rows(
        rows_with_bits.withColumn(
            "slice", F.expr("shiftright(draw, 63 - coalesce(bits, 0))")
        )
    )


def _with_targets(
    sources: DataFrame, weights: Weights, budget: float, max_repeats: float
) -> DataFrame:
    """Add ``target`` to a DataFrame with one row per source, allocating the budget by water-filling.

    Sources reach their caps in ascending order of cap / weight. For each source, assuming that all preceding sources
    are capped gives a level (words per unit of weight) for the rest. The highest level exhausts the budget.
    """
    weighted = sources.withColumns(
        {
            "weight": _source_weight(weights),
            "cap": F.col("source_size") * float(max_repeats),
        }
    )
    fill_order = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source"
    )
    preceding_rows = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(all_rows) * float(budget) - F.coalesce(
        F.sum("cap").over(preceding_rows), F.lit(0)
    )
    remaining_weight = F.sum("weight").over(all_rows) - F.coalesce(
        F.sum("weight").over(preceding_rows), F.lit(0)
    )
    levels = weighted.withColumn(
        "level",
        F.when(F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight)),
    )
    allocation = F.coalesce(F.max("level").over(all_rows), F.lit(0.0)) * F.col("weight")
    return levels.select(
        "source", "source_size", F.least("cap", allocation).alias("target")
    )


def _source_weight(weights: Weights) -> Column:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        matches = (
            F.when(F.col("source").eqNullSafe(source), value)
            for source, value in zip(weights, values)
        )
        return F.coalesce(*matches, F.lit(0.0))
    return F.lit(values)[
        (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
        % len(values)
    ]


def _copy_count(rank: Column, seed: int) -> Column:
    """Return a document's copy count: the number of integers in its sampling interval.

    All documents of a source have the same expected count, so the prefix sum follows from ``rank``.
    """
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 32)) / (1 << 32)
    # Exclude the integer part from the prefix sum, where rounding error could add a copy beyond the cap.
    fraction = expected - F.floor(expected)
    return (
        F.floor(expected)
        + F.floor(rank * fraction + offset)
        - F.floor((rank - 1) * fraction + offset)
    )

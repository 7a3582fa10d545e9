"""Helpers for operators implemented as Spark array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_indices(values: Column) -> Column:
    """Return the zero-based index of each array element."""
    return F.transform(values, lambda _, index: index)


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Each append copies the array, so long arrays are summed in blocks to avoid quadratic time.
    """

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK_SIZE)
        )
        return F.transform(starts, lambda start: F.slice(values, start, _BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(scan(block, offset), 2, _BLOCK_SIZE),
            )
        )

    return let(let(numbers, split_into_blocks), scan_blocks)

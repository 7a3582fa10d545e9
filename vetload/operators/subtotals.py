"""Exact distinct counts at every level of a cube."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vetload.functions.columns import named_columns


def cube_distinct_counts(
    df: DataFrame, dimensions: Sequence[str], member_col: str
) -> DataFrame:
    """Count distinct non-null ``member_col`` values as ``members`` per grouping set. A null dimension means all.

    ``df`` must be unique on the dimensions and ``member_col``. Dimensions must be low-cardinality and non-null.
    Spark's ``cube`` would duplicate and shuffle every member once per grouping set. Here, members that occur in
    exactly the same cells are pre-aggregated, and only those far fewer combinations are expanded.
    """
    cell_aggs = named_columns(
        cells=f"sort_array(collect_list(struct({', '.join(dimensions)})))"
    )
    member_cells = df.dropna(subset=member_col).groupBy(member_col).agg(*cell_aggs)
    cell_set_counts = member_cells.groupBy("cells").agg(
        *named_columns(members="count(*)")
    )

    masked_dimensions = (
        f"IF(getbit(subset, {bit}) = 1, cell.{name}, NULL) AS {name}"
        for bit, name in enumerate(dimensions)
    )
    grouping_sets_sql = f"transform(sequence(0, {2 ** len(dimensions) - 1}), subset -> struct({', '.join(masked_dimensions)}))"
    expanded = cell_set_counts.selectExpr(
        "members",
        f"inline(array_distinct(flatten(transform(cells, cell -> {grouping_sets_sql}))))",
    )
    return expanded.groupBy(*dimensions).agg(*named_columns(members="sum(members)"))

"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetload.functions.columns import named_columns
from vetload.workspace import materialize_with_count


def with_connected_component(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, which identifies each node's connected component by the key of one of its members.

    ``edges`` has two columns of node keys and is undirected. Each iteration merges every node into the node with
    the lowest hash among itself and its neighbours, then relabels the edges. The graph shrinks by a constant
    factor per iteration, so long chains take a logarithmic number of iterations. No step collects a node's
    neighbours or a whole component in one task.
    """
    edges, edge_count = materialize_with_count(_normalize_edges(edges.toDF("a", "b")))
    mappings: list[DataFrame] = []
    while edge_count:
        # Use each seed twice: a hub merges into its lowest-hash neighbour first, and its other neighbours do so next.
        mapping, _ = materialize_with_count(
            _find_merge_targets(edges, seed=len(mappings) // 2)
        )
        edges, edge_count = materialize_with_count(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )
        mappings.append(mapping)

    labelled = nodes.withColumn("component", F.col(key))
    if not mappings:
        return labelled
    # Compose the mappings in reverse, starting with the smallest, so that each is joined only once.
    composed_mapping = mappings.pop()
    for mapping in reversed(mappings):
        composed_mapping = _relabel_nodes(mapping, "_into", composed_mapping)
    return _relabel_nodes(labelled, "component", composed_mapping)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map every node that has an edge to the node it merges into, which may be itself."""
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (_node, neighbour)")
    node_rank, neighbour_rank = (
        f"(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS node)"
        for endpoint in ("_node", "neighbour")
    )
    return adjacency.groupBy("_node").agg(
        *named_columns(_into=f"min(least({node_rank}, {neighbour_rank})).node")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their merge targets, leaving unmapped nodes unchanged."""
    joined = df.join(mapping.toDF("_from", "_to"), F.expr(f"{column} = _from"), "left")
    return joined.withColumn(column, F.expr(f"coalesce(_to, {column})")).drop(
        "_from", "_to"
    )

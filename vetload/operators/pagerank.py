"""Weighted PageRank by power iteration, with one shuffle per iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetload.functions.columns import named_columns
from vetload.operators.frames import union_by_name
from vetload.operators.joins import join_group_aggregates
from vetload.workspace import materialize

_STEPS_PER_CHECKPOINT = 8
# Probability of leaving the teleport node. Kept well below 1 to prevent oscillation on graphs with few edges.
_EXTRAPOLATION_THRESHOLD = 0.6


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node``, given ``edges`` with ``source``, ``target`` and ``weight``.

    The random walk follows an edge with probability ``damping``. Otherwise, or from a dangling node, it teleports to
    a random node. Teleports go through a virtual null node, so iterations need no global sum and several run in one
    query plan. Iteration stops when the L1 change in scores is at most ``tolerance``. The scores sum to 1.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1")
    node_count = nodes.count()
    if not node_count:
        return nodes.selectExpr("node", "0D AS score")

    transitions = materialize(
        _build_transition_matrix(nodes, edges, damping, node_count)
    )
    scores = nodes.selectExpr("struct(node) AS source", f"1D / {node_count} AS score")
    update_aggs = named_columns(
        score="sum(score * chance)",
        before="sum(IF(source = target AND chance = 0, score, 0))",
    )
    delta = float("inf")
    while delta > tolerance:
        for _ in range(_STEPS_PER_CHECKPOINT):
            # The scores are already partitioned by node, and these iterations reuse one shuffle of the transitions.
            scores = (
                transitions.join(scores.hint("shuffle_hash"), "source")
                .groupBy("target")
                .agg(*update_aggs)
            )
            scores = scores.withColumnRenamed("target", "source")
        scores = materialize(scores)
        delta, total_score = scores.selectExpr(
            "sum(abs(score - before))", "sum(IF(source.node IS NULL, 0, score))"
        ).first()
    return scores.select(
        "source.node", (F.col("score") / total_score).alias("score")
    ).where("node IS NOT NULL")


def _build_transition_matrix(
    nodes: DataFrame, edges: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Build the transition probabilities (``chance``). Nodes are wrapped in structs to make joins null-safe.

    Every node also gets a zero-probability self-loop, which carries its previous score for the convergence check.
    """
    out_weights = edges.groupBy("source").agg(*named_columns(total="sum(weight)"))
    edges_with_totals = join_group_aggregates(edges, out_weights, ["source"])
    nodes_with_totals = nodes.selectExpr("node AS source").join(
        out_weights, "source", "left"
    )
    teleport_node = nodes.sparkSession.range(1).selectExpr(
        "NULL AS source", "NULL AS target"
    )
    transitions = [
        edges_with_totals.selectExpr(
            "source", "target", f"{damping}D * weight / total AS chance"
        ).where("chance > 0"),
        nodes_with_totals.selectExpr(
            "source",
            "NULL AS target",
            f"IF(total IS NULL, 1, 1 - {damping}D) AS chance",
        ),
        nodes.selectExpr(
            "NULL AS source",
            "node AS target",
            f"{_EXTRAPOLATION_THRESHOLD}D / {node_count} AS chance",
        ),
        nodes.selectExpr("node AS source", "node AS target", "0D AS chance"),
        teleport_node.selectExpr(
            "*", f"explode(array(1 - {_EXTRAPOLATION_THRESHOLD}D, 0D)) AS chance"
        ),
    ]
    return union_by_name(transitions).selectExpr(
        "struct(source AS node) AS source", "struct(target AS node) AS target", "chance"
    )

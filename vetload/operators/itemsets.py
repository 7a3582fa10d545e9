"""Exact frequent pairs and triples using the Apriori algorithm (Agrawal and Srikant, VLDB 1994).

Spark's FP-growth has no itemset length limit: a few large baskets with fifty items in common yield 2**50 itemsets.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetload.functions.columns import named_columns
from vetload.operators.joins import broadcast_if_few
from vetload.workspace import materialize


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Find the item pairs and triples that occur in at least ``min_baskets`` baskets and meet ``min_support``.

    ``basket_items`` has distinct ``(basket, item)`` rows of integers. The result has the items ``a < b < c`` (``c``
    is null for a pair), their ``baskets`` count, ``support`` and ``lift``.

    Infrequent items are dropped before baskets are collected, so array length is bounded by the number of frequent
    items: at most the mean basket size divided by ``min_support``, regardless of data volume. Only frequent
    prefixes are extended, and candidates are aggregated map-side without being stored or shuffled.
    """
    basket_items = materialize(basket_items.toDF("basket", "item"))
    basket_count = basket_items.select("basket").distinct().count()
    is_frequent = f"baskets >= {max(min_baskets, ceil(basket_count * min_support))}"
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(*named_columns(baskets="count(*)"))
        .where(is_frequent)
    )
    frequent_items = broadcast_if_few(frequent_items, frequent_items.count())

    baskets = (
        basket_items.join(frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(*named_columns(items="collect_list(item)"))
    )
    grouped_baskets = baskets.where("size(items) > 1").groupBy(
        *named_columns(rest="sort_array(items)")
    )
    item_prefixes = _extend_prefixes(
        materialize(grouped_baskets.agg(*named_columns(weight="count(*)"))), "a"
    )
    pairs = materialize(_count_support(item_prefixes, ["a"], "b").where(is_frequent))

    pair_lookup = broadcast_if_few(
        pairs.groupBy("a").agg(*named_columns(partners="collect_list(b)")),
        pairs.count(),
    )
    pair_prefixes = _prune_by_frequent_pairs(
        _extend_prefixes(
            _prune_by_frequent_pairs(item_prefixes, pair_lookup, "a"), "b"
        ),
        pair_lookup,
        "b",
    )
    triples = _count_support(pair_prefixes, ["a", "b"], "c").where(is_frequent)

    itemsets = pairs.unionByName(triples, allowMissingColumns=True)
    for item_col in "abc":
        item_support = frequent_items.selectExpr(
            f"item AS {item_col}", f"baskets / {basket_count} AS share_{item_col}"
        )
        itemsets = itemsets.join(item_support, item_col, "left")
    lift = (
        f"baskets / {basket_count} / (share_a * share_b * coalesce(share_c, 1)) AS lift"
    )
    return itemsets.selectExpr(
        "a", "b", "c", "baskets", f"baskets / {basket_count} AS support", lift
    )


def _extend_prefixes(prefixes: DataFrame, item_col: str) -> DataFrame:
    """Extend each prefix with each non-final item of ``rest`` as ``item_col``, keeping the later items in ``rest``."""
    exploded = prefixes.selectExpr(
        "*", f"posexplode(rest) AS (place, {item_col})"
    ).where("place + 1 < size(rest)")
    return exploded.withColumn(
        "rest", F.expr("slice(rest, place + 2, size(rest))")
    ).drop("place")


def _prune_by_frequent_pairs(
    prefixes: DataFrame, pair_lookup: DataFrame, item_col: str
) -> DataFrame:
    """Keep the items of ``rest`` that form a frequent pair with ``item_col``; no others can be in a frequent itemset."""
    joined = prefixes.join(pair_lookup.withColumnRenamed("a", item_col), item_col)
    return joined.withColumn("rest", F.array_intersect("rest", "partners")).drop(
        "partners"
    )


def _count_support(
    prefixes: DataFrame, prefix_cols: list[str], last_col: str
) -> DataFrame:
    candidates = prefixes.selectExpr(
        *prefix_cols, f"explode(rest) AS {last_col}", "weight"
    )
    return candidates.groupBy(*prefix_cols, last_col).agg(
        *named_columns(baskets="sum(weight)")
    )

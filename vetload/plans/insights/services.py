"""Product co-occurrence within invoices and service transitions between visits."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from vetload.functions.columns import named_columns
from vetload.operators.itemsets import find_frequent_itemsets
from vetload.operators.pagerank import pagerank
from vetload.operators.transitions import (
    get_distinct_items,
    count_transitions,
    encode_visit_bitmaps,
)
from vetload.plans.extract import billing
from vetload.plans.extract.sales import ServiceLineExtractor
from vetload.plans.extract.spec import DEFAULT_SPEC, ExtractSpec
from vetload.registry import job
from vetload.sources.tables import Source, open_tables
from vetload.workspace import materialize


@job
def service_bundles(
    spark: SparkSession, source: Source, *, min_invoices: int = 3, one_in: int = 2000
) -> DataFrame:
    """Find pairs and triples of products that are frequently billed together, as candidates for packages.

    An itemset must appear on at least ``min_invoices`` invoices and have a support of at least ``1 / one_in``.
    """
    tables = open_tables(spark, source)
    invoice_items = (
        billing.select_product_lines(tables)
        .select("id", "numero_produto")
        .dropna()
        .distinct()
    )
    valid_items = invoice_items.join(billing.valid_invoices(tables), "id", "left_semi")
    bundles = find_frequent_itemsets(valid_items, min_invoices, Fraction(1, one_in))
    return bundles.toDF(
        "produto_a", "produto_b", "produto_c", "faturas", "suporte", "lift"
    )


@job
def service_pathway_rank(
    spark: SparkSession,
    source: Source,
    *,
    within_days: int = 90,
    spec: ExtractSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Score services with PageRank on the graph of transitions between each animal's consecutive visits.

    Products that share a code are one service. ``origens`` and ``destinos`` are its in-degree and out-degree.
    """
    tables = open_tables(spark, source)
    coded_products = tables["products"].where("codigo IS NOT NULL")
    nodes = coded_products.selectExpr(
        "numero AS numero_produto", "min(numero) OVER (PARTITION BY codigo) AS node"
    )
    billed_services = (
        ServiceLineExtractor(tables, spec)
        .billed()
        .join(billing.broadcast_catalogue_if_small(nodes, tables), "numero_produto")
    )
    visits = materialize(
        encode_visit_bitmaps(
            billed_services.selectExpr(
                "id_animal", "date(data_criacao) AS dia", "node"
            ).dropna()
        )
    )
    edges = materialize(count_transitions(visits, within_days))

    scores = pagerank(materialize(get_distinct_items(visits).toDF("node")), edges)
    endpoints = edges.selectExpr(
        "stack(2, target, 1, 0, source, 0, 1) AS (node, origens, destinos)"
    )
    degrees = endpoints.groupBy("node").agg(
        *named_columns(origens="sum(origens)", destinos="sum(destinos)")
    )
    ranked = (
        scores.join(degrees, "node", "left")
        .fillna(0)
        .join(coded_products.withColumnRenamed("numero", "node"), "node")
    )
    return ranked.selectExpr(
        "codigo AS cod_produto", "score AS pontuacao", "origens", "destinos"
    )

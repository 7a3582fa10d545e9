"""Product recommendations for customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.clock import timestamp_ntz_literal
from vetload.functions.columns import named_columns
from vetload.models.learning import with_cluster
from vetload.operators.frames import empty_dataframe
from vetload.operators.joins import broadcast_if_few, join_group_aggregates
from vetload.plans.extract import billing
from vetload.registry import job
from vetload.sources.tables import Source, open_tables
from vetload.workspace import materialize

_NUM_PRODUCT_FEATURES = 2**13
# Keeps the weight of universally bought products positive, since cosine distance is undefined for a zero vector.
_MIN_WEIGHT = 0.01


@job
def service_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    cut: datetime = datetime(2025, 1, 1),
    count: int = 5,
    groups: int = 16,
) -> DataFrame:
    """Recommend products that similar customers bought before ``cut``, and flag those the customer bought later.

    Customers are split into ``groups`` clusters by purchase history, and each cluster ranks all products by its
    number of buyers. Each customer gets the top ``count`` products they had not yet bought. There is no pairwise
    comparison of customers or products, so the cost is linear in purchases and the catalogue size bounds every array.
    """
    invoice_lines = billing.invoiced_lines(open_tables(spark, source))
    purchases = invoice_lines.select(
        "numero_cliente",
        "numero_produto",
        *named_columns(past=F.col("data_criacao") < timestamp_ntz_literal(cut)),
    )
    history_aggs = named_columns(
        bought="sort_array(collect_set(IF(past, numero_produto, NULL)))",
        later="collect_set(IF(past, NULL, numero_produto))",
    )
    customers = (
        purchases.dropna()
        .distinct()
        .groupBy("numero_cliente")
        .agg(*history_aggs)
        .where("size(bought) > 0")
    )
    customers = materialize(customers)
    if customers.isEmpty():
        return empty_dataframe(
            spark,
            "numero_cliente bigint, posicao int, numero_produto bigint, comprou boolean",
        )
    customers = materialize(_with_preference_cluster(customers, groups))

    candidates_sql = (
        f"array_except(slice(ranking, 1, size(bought) + {count:d}), bought)"
    )
    recommendations = join_group_aggregates(
        customers, _rank_products(customers, groups), ["taste"]
    ).selectExpr(
        "numero_cliente",
        "later",
        f"posexplode(slice({candidates_sql}, 1, {count:d})) AS (place, numero_produto)",
    )
    bought_later = "array_contains(later, numero_produto) AS comprou"
    return recommendations.selectExpr(
        "numero_cliente", "place + 1 AS posicao", "numero_produto", bought_later
    )


def _with_preference_cluster(customers: DataFrame, groups: int) -> DataFrame:
    """Add the cluster ID ``taste``, using cosine distance between IDF-weighted purchase vectors."""
    hashed = HashingTF(
        inputCol="bought", outputCol="counts", numFeatures=_NUM_PRODUCT_FEATURES
    ).transform(customers)
    idf_weights = IDF(inputCol="counts").fit(hashed).idf + _MIN_WEIGHT
    scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="features"
    )
    features = scaler.transform(hashed).withColumn("weight", F.lit(1))
    clustered = with_cluster(
        features,
        "taste",
        features,
        ["numero_cliente"],
        groups,
        distanceMeasure="cosine",
        maxIter=10,
    )
    return clustered.select(*customers.columns, "taste")


def _rank_products(customers: DataFrame, groups: int) -> DataFrame:
    """Rank all purchased products per cluster by buyers in the cluster, then total buyers, then product ID."""
    buyer_counts = (
        customers.selectExpr("taste", "explode(bought) AS product")
        .groupBy("product", "taste")
        .count()
    )
    popularity_aggs = named_columns(
        everyone="sum(count)", by_taste="map_from_entries(collect_list((taste, count)))"
    )
    products = materialize(buyer_counts.groupBy("product").agg(*popularity_aggs))

    cluster_products = products.selectExpr(
        "*", f"explode(sequence(0, {groups - 1:d})) AS taste"
    )
    sort_key = "(-coalesce(by_taste[taste], 0) AS own, -everyone AS overall, product)"
    rankings = cluster_products.groupBy("taste").agg(
        *named_columns(ranking=f"sort_array(collect_list({sort_key})).product")
    )
    return broadcast_if_few(rankings, products.count() * groups)

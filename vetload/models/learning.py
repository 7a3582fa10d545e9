"""Fit Spark ML estimators deterministically, so that results do not depend on input partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS_PER_TASK = 20_000
_MAX_TASKS = 20_000
# Partial sums reach the optimiser in nondeterministic order. The resulting coefficient noise is far below this precision.
_ROUNDING_DIGITS = 6


def with_probability(
    df: DataFrame, output_col: str, examples_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add the positive-class probability to ``df``, predicted by logistic regression on ``features``.

    ``examples_df`` must have ``features``, a boolean ``label`` and a ``weight``, and be unique by ``key_cols``. If it
    does not contain both classes, every row gets the smoothed positive rate of the examples.
    """
    n_rows, total_weight, positive_weight = examples_df.selectExpr(
        "count(*)", "sum(weight)", "sum(IF(label, weight, 0))"
    ).first()
    if not n_rows or positive_weight in (0, total_weight):
        return df.withColumn(
            output_col, F.lit(((positive_weight or 0) + 1) / ((total_weight or 0) + 2))
        )
    training_df = _repartition_deterministically(
        examples_df, key_cols, n_rows
    ).withColumn("label", F.expr("double(label)"))
    model = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-5).fit(
        training_df
    )

    coefficients = Vectors.dense(model.coefficients.toArray().round(_ROUNDING_DIGITS))
    weighted_df = ElementwiseProduct(
        scalingVec=coefficients, inputCol="features", outputCol="terms"
    ).transform(df)
    log_odds = F.aggregate(
        F.unwrap_udt("terms")["values"],
        F.lit(round(model.intercept, _ROUNDING_DIGITS)),
        lambda acc, x: acc + x,
    )
    return weighted_df.select(
        *df.columns, (1 / (1 + F.exp(-log_odds))).alias(output_col)
    )


def with_cluster(
    df: DataFrame,
    output_col: str,
    points_df: DataFrame,
    key_cols: Sequence[str],
    n_clusters: int,
    **kmeans_params: object,
) -> DataFrame:
    """Fit k-means on the ``features`` and ``weight`` of ``points_df``, and add each row's nearest cluster to ``df``."""
    n_points = points_df.count()
    if min(n_points, n_clusters) < 2:
        return df.withColumn(output_col, F.lit(0))
    # Only the row solver handles having fewer distinct points than clusters.
    estimator = KMeans(
        k=n_clusters,
        seed=0,
        solver="row",
        weightCol="weight",
        predictionCol=output_col,
        **kmeans_params,
    )
    return estimator.fit(
        _repartition_deterministically(points_df, key_cols, n_points)
    ).transform(df)


def _repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition and sort by key, since seeded sampling and floating-point sums depend on partitioning and row order."""
    return df.repartition(
        min(ceil(n_rows / _ROWS_PER_TASK), _MAX_TASKS), *key_cols
    ).sortWithinPartitions(*key_cols)

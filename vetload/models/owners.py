"""Customer retention prediction and customer segmentation."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.columns import named_columns
from vetload.models.learning import with_cluster, with_probability
from vetload.plans.extract import billing
from vetload.plans.extract.spec import DEFAULT_SPEC, ExtractSpec
from vetload.plans.workload.preparation import extract_prepared_rows
from vetload.plans.workload.rules import DEFAULT_RULES, RuleSet
from vetload.registry import job
from vetload.sources.tables import Source, open_tables
from vetload.workspace import materialize

_LOOKBACK_DAYS = (30, 120, 365)
_BEHAVIOUR_FEATURES = ("recencia", "visitas", "total_horas")


@job
def owner_return_model(
    spark: SparkSession,
    source: Source,
    *,
    cut: datetime = datetime(2025, 1, 1),
    horizon_days: int = 120,
) -> DataFrame:
    """Predict each customer's probability of being invoiced within ``horizon_days`` of ``cut``, and include the outcome.

    The model is trained on a snapshot taken one horizon earlier, whose labels are known before the cutoff, so no
    data from the cutoff onwards leaks into training.
    """
    horizon = timedelta(days=horizon_days)
    invoices_df = billing.valid_invoices(open_tables(spark, source)).dropna(
        subset=["numero_cliente", "data_criacao"]
    )
    snapshot_cols = named_columns(
        earlier=_customer_features_at(cut - horizon, horizon),
        now=_customer_features_at(cut, horizon),
    )
    customers_df = materialize(
        invoices_df.groupBy("numero_cliente").agg(*snapshot_cols)
    )

    def select_snapshot(snapshot_col: str) -> DataFrame:
        snapshot_df = customers_df.selectExpr(
            "numero_cliente", f"{snapshot_col}.*", "1 AS weight"
        ).where("faturas > 0")
        return snapshot_df.withColumn("features", array_to_vector(F.col("features")))

    scored_df = with_probability(
        select_snapshot("now"),
        "probabilidade",
        select_snapshot("earlier"),
        ["numero_cliente"],
    )
    return scored_df.selectExpr(
        "numero_cliente", "faturas", "dias_ausente", "label AS voltou", "probabilidade"
    )


@job
def owner_segments(
    spark: SparkSession,
    source: Source,
    *,
    segments: int = 5,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Segment customers by recency, visit frequency and total service hours.

    The three features are log-transformed and standardised. k-means is fitted on the distinct feature combinations,
    weighted by customer count, because there are far fewer combinations than customers.
    """
    workload_df = extract_prepared_rows(open_tables(spark, source), spec, rules).dropna(
        subset=["id_cliente", "data_criacao"]
    )
    behaviour_aggs = named_columns(
        recencia=f"greatest(datediff(DATE '{spec.last_moment:%Y-%m-%d}', max(data_criacao)), 0)",
        visitas="count(DISTINCT date(data_criacao))",
        total_horas="double(sum(hora))",
    )
    customers_df = materialize(workload_df.groupBy("id_cliente").agg(*behaviour_aggs))

    # Round the mean and standard deviation, because their last digits depend on summation order.
    stats_exprs = [
        f"(round(avg(log1p({feature})), 9), round(stddev_pop(log1p({feature})), 9))"
        for feature in _BEHAVIOUR_FEATURES
    ]
    scaled_cols = [
        (F.log1p(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(
            _BEHAVIOUR_FEATURES, customers_df.selectExpr(*stats_exprs).first()
        )
    ]
    feature_vector = array_to_vector(F.array(*scaled_cols)).alias("features")
    points_df = (
        customers_df.groupBy(*_BEHAVIOUR_FEATURES)
        .agg(*named_columns(weight="count(*)"))
        .select("*", feature_vector)
    )
    features_df = customers_df.select("*", feature_vector)
    return with_cluster(
        features_df,
        "segmento",
        points_df,
        _BEHAVIOUR_FEATURES,
        segments,
        tol=0.01,
        maxIter=50,
    ).drop("features")


def _customer_features_at(as_of: datetime, horizon: timedelta) -> Column:
    """Aggregate a customer's invoices into features at ``as_of`` and a label for returning within ``horizon``."""
    start, end = (
        f"TIMESTAMP_NTZ '{timestamp}'" for timestamp in (as_of, as_of + horizon)
    )
    past_timestamp = f"IF(data_criacao < {start}, data_criacao, NULL)"
    invoice_count = f"count({past_timestamp})"
    recency = f"datediff({start}, max({past_timestamp}))"
    tenure = f"datediff({start}, min({past_timestamp}))"
    recent_counts = [
        f"count_if({past_timestamp} >= {start} - INTERVAL {days} DAYS)"
        for days in _LOOKBACK_DAYS
    ]
    features = ", ".join(
        f"log1p({expr})" for expr in (invoice_count, recency, tenure, *recent_counts)
    )
    has_returned = f"any(data_criacao >= {start} AND data_criacao < {end})"
    return F.struct(
        *named_columns(
            faturas=invoice_count,
            dias_ausente=recency,
            features=f"array({features})",
            label=has_returned,
        )
    )

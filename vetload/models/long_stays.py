"""Predict which admissions will become long stays."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.clock import timestamp_ntz_literal
from vetload.functions.columns import named_columns
from vetload.models.learning import with_probability
from vetload.registry import job
from vetload.sources.tables import Source, open_tables
from vetload.workspace import materialize

# Categorical features available at admission. They are hashed, so null or unseen values contribute nothing.
_ADMISSION_FEATURES = {
    "zone": "string(id_zona)",
    "centre": "string(id_centro)",
    "weekday": "string(weekday(data_entrada))",
    "shift": "string(hour(data_entrada) div 8)",
}


@job
def long_stay_risk(
    spark: SparkSession,
    source: Source,
    *,
    cut: datetime = datetime(2025, 1, 1),
    long_hours: int = 72,
) -> DataFrame:
    """Predict the long-stay probability at admission for stays starting at or after ``cut``, and include the outcome.

    The model is trained on stays discharged before ``cut``, aggregated into counts per feature combination.
    """
    stays_df = open_tables(spark, source)["stays"]
    completed_df = stays_df.where("data_saida > data_entrada").distinct()
    is_long = f"data_saida > data_entrada + INTERVAL {long_hours:d} HOURS"
    features_df = completed_df.select(
        "*", *named_columns(longa=is_long, **_ADMISSION_FEATURES)
    )
    hasher = FeatureHasher(
        inputCols=list(_ADMISSION_FEATURES), outputCol="features", numFeatures=2**13
    )

    grouped_history = features_df.where(
        F.col("data_saida") < timestamp_ntz_literal(cut)
    ).groupBy(*_ADMISSION_FEATURES, *named_columns(label="longa"))
    training_df = hasher.transform(
        materialize(grouped_history.agg(*named_columns(weight="count(*)")))
    )
    admissions_df = hasher.transform(
        features_df.where(F.col("data_entrada") >= timestamp_ntz_literal(cut))
    )
    scored_df = with_probability(
        admissions_df, "risco", training_df, [*_ADMISSION_FEATURES, "label"]
    )
    return scored_df.select(*stays_df.columns, "longa", "risco")

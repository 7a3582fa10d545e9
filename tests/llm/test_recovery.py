"""Test that query results do not depend on executor-local state."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_folder, sort_rows
from vetload.llm import queries


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks, as Spark does when an executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in java_context.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [
        queries.stored_tokens,
        queries.duplicate_groups,
        queries.texts_without_boilerplate,
        queries.nearest_vectors,
        queries.toxicity_scores,
        queries.source_mix,
        queries.quality_scores,
    ],
)
def test_query_survives_executor_loss_and_recomputes_deterministically(
    spark, monkeypatch, query
):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_then_lose_executor(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_then_lose_executor)
    result = query(spark, data_folder("sf0.001"))
    rows_before = sort_rows(result.collect())
    simulate_executor_loss(spark)
    assert rows_before and sort_rows(result.collect()) == rows_before

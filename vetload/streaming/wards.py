"""Streaming job that updates the ward board from incoming stay records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetload.functions.columns import named_columns
from vetload.plans.wards.stays import (
    DEFAULT_CARE_RULE,
    STAY_COLUMNS,
    IntensiveCareRule,
    with_care_type,
)
from vetload.registry import job
from vetload.sources.tables import Source, open_tables
from vetload.streaming.inbox import open_inbox
from vetload.streaming.runner import StreamRunner


@job
def stream_ward_board(
    spark: SparkSession,
    source: Source,
    *,
    lookups: Source,
    output: str | None = None,
    every_seconds: int | None = None,
    care: IntensiveCareRule = DEFAULT_CARE_RULE,
) -> DataFrame:
    """Maintain each animal's latest stay and whether the animal is still in hospital.

    The latest stay is the maximum by admission time, discharge time, centre and zone. Nulls sort first, so a
    discharge record supersedes the open record of the same stay regardless of arrival order.
    """
    stays = open_inbox(spark, source)["stays"].dropna(
        subset=["numero_animal", "data_entrada"]
    )
    latest_stays = stays.groupBy("numero_animal").agg(
        *named_columns(stay="max((data_entrada, data_saida, id_centro, id_zona))")
    )
    labelled_stays = with_care_type(
        latest_stays.select("numero_animal", "stay.*"),
        open_tables(spark, lookups),
        care,
    )
    ward_board = labelled_stays.selectExpr(
        *STAY_COLUMNS, "data_saida IS NULL AS internado"
    )
    return StreamRunner(spark, output, every_seconds).upsert(
        ward_board, ["numero_animal"]
    )

"""Helpers for creating and combining DataFrames and running Spark actions concurrently."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")

_MAX_CONCURRENT_ACTIONS = 8


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=fill_missing), dfs)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    return spark.range(0).selectExpr(
        f"inline(CAST(array() AS array<struct<{schema}>>))"
    )


def literal_dataframe(
    spark: SparkSession,
    column_types: Mapping[str, str],
    rows: Sequence[Mapping[str, object]],
) -> DataFrame:
    """Create a small DataFrame from JSON-serialisable rows. Evaluating it does not need a Python worker."""
    fields = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>"))
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Run independent Spark actions concurrently, so that small jobs do not queue on an underused cluster."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]

"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00",
    "Ünï̈code ΟΔΟΣ 😀 İ end\r\n",
    "a\x0bb\x0cc\x1cd",
]

_SYLLABLES = "ka lo mi nu pe ra si to vu wé zö ba de fi go hu".split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with ``doc_id`` numbered from 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus a SQL keyword column and one that needs quoting, all set to the literal ``extra``."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in (*names, "row", "a.b `c`"))
    )


def words(chance: random.Random, count: int) -> list[str]:
    return [
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4)))
        for _ in range(count)
    ]


def prose(chance: random.Random, count: int) -> str:
    """Generate text of ``count`` synthetic words with random punctuation and line breaks."""
    return "".join(
        word + chance.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        for word in words(chance, count)
    )


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)

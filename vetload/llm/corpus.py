"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from vetload.functions.columns import quoted
from vetload.llm.words import chunk_texts

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_RANGE = 1 << 62


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Expand the fields of ``struct_col`` into columns called ``names``, replacing existing columns with those names.

    The struct is evaluated once per row. With a plain projection, Spark could duplicate it in every filter on a field.
    """
    other_cols = [quoted(name) for name in df.columns if name.lower() not in names]
    return df.select(*other_cols, F.inline(F.array(struct_col)).alias(*names))


def with_text_fields(
    docs: DataFrame, schema: str, compute: Callable[..., Sequence], *extra_cols: Column
) -> DataFrame:
    """Add the columns of the DDL ``schema``, computed from ``text`` in Arrow batches without a shuffle.

    ``compute`` receives a list of UTF-8 texts of bounded total size, plus one Arrow array for each of ``extra_cols``.
    It returns one sequence of values per output column. The other columns of ``docs`` never leave the JVM.
    """
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results, offset = [pa.array([], arrow_type)], 0
        for texts in chunk_texts(columns[0]):
            values = compute(
                texts, *(column.slice(offset, len(texts)) for column in columns[1:])
            )
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(values, arrow_type, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
            offset += len(texts)
        return pa.concat_arrays(results)

    return with_struct_fields(
        docs,
        F.arrow_udf(compute_batch, spark_type)(
            F.col("text").cast("string"), *extra_cols
        ),
        spark_type.names,
    )


@contextmanager
def arrow_batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Limit Arrow batches to about ``size`` bytes for actions in the block, unless the session already sets a limit."""
    was_unset = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None
    if was_unset:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, size)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)


def bounded_sample(df: DataFrame, max_rows: int, *keys: Column | str) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest hash of ``keys``, a uniform sample independent of partitioning.

    The input is prefiltered to slightly more than ``max_rows`` rows, so the final sort stays small for any input size.
    """
    fraction = min(1.0, (1.2 * max_rows + 100) / max(df.count(), 1))
    key_hash = F.pmod(F.xxhash64(*keys), F.lit(_HASH_RANGE))
    return (
        df.where(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def clean_labels(labels_df: DataFrame) -> DataFrame:
    """Return one ``(doc_id, label)`` per document, dropping non-binary labels and documents with conflicting labels."""
    valid_df = labels_df.select("doc_id", F.col("label").cast("double")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    return consistent_df.withColumn("label", F.col("label").cast("int"))

"""Profile the source tables: data freshness, column statistics and key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.columns import named_columns
from vetload.operators.frames import run_concurrently, union_by_name
from vetload.operators.profiling import (
    compute_integer_statistics,
    narrowed,
    profile_table,
)
from vetload.operators.ranking import top_n
from vetload.operators.sketches import find_frequent_values
from vetload.plans.extract import billing
from vetload.registry import job
from vetload.sources.report_files import keep_tables
from vetload.sources.tables import Source, open_tables


@job
def newest_invoices(
    spark: SparkSession, source: Source, *, count: int = 5
) -> DataFrame:
    """Return the most recently entered documents of any type and status, to check source freshness."""
    headers = open_tables(spark, source)["invoice_headers"]
    latest_headers = top_n(
        headers, [F.desc_nulls_last("data_criacao"), F.desc("id")], count
    )
    return latest_headers.selectExpr(
        "posicao", "id", "documento", "serie", "numero", "estado", "data_criacao"
    )


@job
def column_profile(
    spark: SparkSession,
    source: Source,
    *,
    names: Sequence[str] = (
        "invoice_headers",
        "invoice_lines",
        "products",
        "saved_extracts",
    ),
) -> DataFrame:
    """Profile the tables' integer and string columns: nulls, range or distinct values, and most compact dtype."""
    tables = open_tables(spark, source)
    return _union_with_table_name({name: profile_table(tables[name]) for name in names})


@job
def narrow_schema(
    spark: SparkSession,
    source: Source,
    *,
    names: Sequence[str] = ("invoice_headers", "invoice_lines", "stays"),
    output: str | None = None,
) -> DataFrame:
    """Write table copies downcast to the smallest integer types that fit, and profile those columns as stored."""
    tables = open_tables(spark, source)
    downcast_tables = run_concurrently(
        spark, narrowed, [tables[name] for name in names]
    )
    stored_tables = keep_tables(
        spark, output, "tabelas_compactas", **dict(zip(names, downcast_tables))
    )
    sum_template = "sum(CAST({0} AS decimal(38,0)))"
    column_stats = _union_with_table_name(
        {
            name: compute_integer_statistics(df, soma=sum_template)
            for name, df in stored_tables.items()
        }
    )
    return column_stats.selectExpr(
        "tabela", "coluna", "tipo", "minimo", "maximo", "soma", "nulos"
    )


@job
def approx_dominant_keys(
    spark: SparkSession, source: Source, *, share: float = 0.005
) -> DataFrame:
    """Find the products, customers and animals on at least ``share`` of invoiced lines, with approximate counts.

    This surfaces walk-in customer accounts and placeholder animals, which skew per-customer and per-animal metrics.
    """
    lines = billing.invoiced_lines(open_tables(spark, source))
    keys = lines.selectExpr(
        "numero_produto AS produto",
        "numero_cliente AS cliente",
        "animal_da_linha AS animal",
    )
    return find_frequent_values(keys, share).toDF(
        "dimensao", "chave", "linhas", "total"
    )


def _union_with_table_name(results: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.select(*named_columns(tabela=F.lit(name)), "*")
        for name, df in results.items()
    )

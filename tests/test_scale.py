"""Test the physical plans for large tables: broadcasts are size-checked and skewed joins are split."""

from __future__ import annotations

from collections import ChainMap
from datetime import datetime

import pytest

from tests.books import make_header, line
from tests.support import (
    assert_matches_sql,
    data_folder,
    get_physical_plan,
    collect_rows,
)
from vetload.crosscheck import load_sql
from vetload.plans.extract.sales import sales_extract
from vetload.plans.extract.scope import REFERENCES, prune_to_window
from vetload.plans.extract.spec import DEFAULT_SPEC, ExtractSpec
from vetload.registry import get_all_jobs
from vetload.sources.tables import CatalogTables, open_tables

JOBS = get_all_jobs()


@pytest.fixture
def one_huge_invoice(spark, books, configure):
    """Build tables where one invoice (and so one customer) has a third of the lines, and lower the AQE thresholds to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    tables = open_tables(
        spark, books(invoice_headers=[make_header(0)], invoice_lines=[line(0)])
    )

    def replicate_rows(table: str, count: int, **overrides: str):
        replicated_df = (
            tables[table]
            .selectExpr("*", f"explode(sequence(0L, {count - 1})) AS n")
            .repartition(4, "n")
        )
        columns = (
            f"CAST({overrides.get(name, name)} AS {dtype}) AS {name}"
            for name, dtype in tables[table].dtypes
        )
        return replicated_df.selectExpr(*columns)

    headers_df = replicate_rows(
        "invoice_headers", 3000, id="n + 1", numero="n", numero_cliente="n"
    )
    lines_df = replicate_rows(
        "invoice_lines",
        30_000,
        id_cabecalho="IF(n % 3 = 0, 1, n % 3000)",
        pv="n",
        valor_total="n",
    )
    owners_df = spark.range(3000).selectExpr(
        "id AS numero", "'' AS cep", "'' AS bairro_morada"
    )
    cart_df = spark.range(3000).selectExpr(
        "id", "TIMESTAMP_NTZ '2024-03-05' AS data_criacao"
    )
    scaled_tables = {
        "invoice_headers": headers_df,
        "invoice_lines": lines_df,
        "pet_owners": owners_df,
        "cart_lines": cart_df,
    }
    return ChainMap(scaled_tables, tables)


@pytest.mark.parametrize(
    ("name", "hot_joins"), [("sales_extract", 3), ("lines_with_headers", 1)]
)
def test_aqe_splits_skewed_joins(spark, one_huge_invoice, name, hot_joins):
    result_df = JOBS[name](spark, one_huge_invoice)
    assert result_df.toArrow().num_rows == 30_000
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("skew=true") >= hot_joins


def test_bucketed_invoice_and_cart_lines_are_joined_without_shuffle(
    spark, rough_books, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bucket_cols = {"invoice_lines": "id_cabecalho", "cart_lines": "id"}
    spark.sql("CREATE NAMESPACE bucketed")
    for name, df in open_tables(spark, rough_books).items():
        (
            df.write.bucketBy(4, bucket_cols[name]) if name in bucket_cols else df.write
        ).saveAsTable(f"bucketed.{name}")

    unbucketed_df, bucketed_df = (
        sales_extract(spark, source)
        for source in (rough_books, CatalogTables(spark, "bucketed"))
    )
    assert (
        get_physical_plan(bucketed_df).count(") Exchange")
        == get_physical_plan(unbucketed_df).count(") Exchange") - 2
    )
    assert_matches_sql(bucketed_df.toArrow(), load_sql("sales_extract"), rough_books)


@pytest.mark.parametrize(
    "name", ["sales_extract", "extract_funnel", "price_outliers", "service_bundles"]
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, rough_books, nothing_is_small, monkeypatch, name
):
    monkeypatch.setattr("vetload.operators.joins.BROADCAST_LIMIT_ROWS", -1)
    result_df = JOBS[name](spark, rough_books)
    assert_matches_sql(result_df.toArrow(), load_sql(name), rough_books)
    assert "Broadcast" not in get_physical_plan(result_df)


def test_short_window_prunes_large_tables_before_shuffle(spark, request):
    month_spec = ExtractSpec(datetime(2024, 3, 1), datetime(2024, 3, 31))
    tables = open_tables(spark, data_folder("sf0.01"))
    unpruned_rows = collect_rows(sales_extract(spark, tables, spec=month_spec))
    request.getfixturevalue("nothing_is_small")

    pruned_tables = prune_to_window(tables, month_spec)
    for name in REFERENCES:
        assert pruned_tables[name].count() < tables[name].count() / 5
        assert "SortMergeJoin" not in get_physical_plan(pruned_tables[name])
    extract_df = sales_extract(spark, tables, spec=month_spec)
    assert get_physical_plan(extract_df).count("BroadcastHashJoin LeftSemi") >= len(
        REFERENCES
    )
    assert "GreaterThanOrEqual(id_cabecalho," in get_physical_plan(extract_df)
    assert collect_rows(extract_df) == unpruned_rows != []
    assert prune_to_window(tables, DEFAULT_SPEC) is tables

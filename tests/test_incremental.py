"""Tests that the incremental and CDC fact tables match a full extract as the source data and date range change."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.books import SURGERY, X_RAY, make_header, line
from tests.support import collect_rows, collect_values, list_visible_files
from vetload.operators.joins import find_new_keys
from vetload.plans.extract.scope import InvoiceScope
from vetload.plans.extract.spec import DEFAULT_SPEC, ExtractSpec
from vetload.plans.workload.changes import CdcFactTable, billing_change_sync
from vetload.plans.workload.incremental import (
    IncrementalFactTable,
    incremental_fact_refresh,
)
from vetload.plans.workload.preparation import prepare_sales
from vetload.plans.workload.rules import DEFAULT_RULES
from vetload.sources.tables import open_tables

EXTENDED_SPEC = ExtractSpec(end=datetime(2025, 7, 1))


def stored(fact_table) -> list[tuple]:
    return collect_rows(fact_table.rows().drop("carga", "mes_documento"))


def test_no_invoice_is_lost_or_duplicated_when_source_or_date_range_grows(
    spark, books, tmp_path
):
    far_future = make_header(2, "2052-01-01", data_documento="2024-05-01")
    undated = make_header(3, None)
    initial_headers = [make_header(1, "2024-06-30 10:00:00.7"), far_future, undated]
    post_dated = make_header(6, "2025-06-01", data_documento="2025-06-25")
    after_range_end = make_header(7, "2025-06-20")
    duplicate_headers = [
        make_header(9, "2024-06-30 10:00:00.9", numero=1),
        make_header(10, None, numero=3),
    ]
    extended_headers = [
        *initial_headers,
        make_header(4, "2024-07-01"),
        make_header(5, "2025-02-01"),
        post_dated,
        after_range_end,
        *duplicate_headers,
    ]

    late_header = make_header(8, "2023-02-01")
    for headers, spec, expected_count in (
        (initial_headers, DEFAULT_SPEC, 3),
        (extended_headers, DEFAULT_SPEC, 5),
        ([*extended_headers, late_header], EXTENDED_SPEC, 8),
    ):
        source = books(invoice_headers=headers, invoice_lines=map(line, range(11)))
        incremental_fact_refresh(spark, source, output=str(tmp_path), spec=spec)
        actual_rows = stored(IncrementalFactTable(spark, str(tmp_path)))
        assert (
            actual_rows == collect_rows(prepare_sales(spark, source, spec=spec))
            and len(actual_rows) == expected_count
        )

    files_before = sorted(tmp_path.rglob("*"))
    incremental_fact_refresh(spark, source, output=str(tmp_path), spec=EXTENDED_SPEC)
    incompatible_options = [
        {"spec": DEFAULT_SPEC},
        {"spec": replace(EXTENDED_SPEC, families=())},
        {"spec": replace(EXTENDED_SPEC, start=datetime(2020, 1, 1))},
    ]
    for options in [
        *incompatible_options,
        {"spec": EXTENDED_SPEC, "rules": replace(DEFAULT_RULES, hours=())},
    ]:
        with pytest.raises(ValueError, match="stored fact"):
            incremental_fact_refresh(spark, source, output=str(tmp_path), **options)
    assert sorted(tmp_path.rglob("*")) == files_before


def test_finds_new_keys_among_many_existing_keys(spark):
    existing_keys_df = spark.range(-50_000, 50_000).where("id NOT IN (-7, 4096)")
    incoming_keys_df = spark.range(-50_000, 50_002).where("id <> 9000")
    assert collect_values(find_new_keys(incoming_keys_df, existing_keys_df), "id") == [
        -7,
        4096,
        50_000,
        50_001,
    ]


@pytest.fixture
def feed(spark, books):
    """Build a synthetic change feed. An unused source column holds each row's arrival as a day offset from 2024-01-01."""

    def make_header_version(
        arrival_day: int | None, number: int, created_at: str, **overrides
    ):
        return make_header(number, created_at, numero_cliente=arrival_day, **overrides)

    header_versions = [
        make_header_version(None, 1, "2023-11-05"),
        make_header_version(1, 2, "2023-12-05"),
        make_header_version(40, 2, "2023-12-05", estado="A"),
        make_header_version(45, 3, "2024-01-05"),
        make_header_version(5, 4, "2024-02-20"),
        make_header_version(6, 5, "2023-10-01"),
        make_header_version(70, 5, "2023-09-01"),
    ]
    line_arrivals = [
        (None, 1, X_RAY),
        (75, 1, X_RAY),
        (1, 2, X_RAY),
        (5, 3, SURGERY),
        (5, 4, X_RAY),
        (80, 4, SURGERY),
        (6, 5, X_RAY),
    ]
    lines = [
        line(invoice, product, id_linha_carrinho=arrival_day)
        for arrival_day, invoice, product in line_arrivals
    ]
    tables = open_tables(
        spark, books(invoice_headers=header_versions, invoice_lines=lines)
    )

    def add_arrival_time(table_name: str, offset_column: str):
        arrival_time = F.expr(
            f"TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int({offset_column}))"
        )
        return tables[table_name].withColumns(
            {"chegada": arrival_time, offset_column: F.lit(None).cast("long")}
        )

    return {
        "invoice_headers": add_arrival_time("invoice_headers", "numero_cliente"),
        "invoice_lines": add_arrival_time("invoice_lines", "id_linha_carrinho"),
    }


def test_cdc_sync_handles_late_rows_cancellations_and_date_range_changes(
    spark, feed, books, tmp_path, stop_at
):
    def run_sync(**options):
        return billing_change_sync(
            spark, feed, lookups=books(), output=str(tmp_path), **options
        )

    run_sync(spec=ExtractSpec(end=datetime(2024, 2, 1)))
    with stop_at("carga=2"):
        run_sync(spec=ExtractSpec(end=datetime(2024, 3, 1)))
    for _ in range(2):
        run_sync(spec=ExtractSpec(end=datetime(2024, 3, 1)))

    assert collect_rows(run_sync()) == [
        (1, "2023-10", 1, 0.67, 1, 0),
        (1, "2023-11", 1, 0.67, 1, 0),
        (1, "2023-12", 1, 0.67, 1, 0),
        (2, "2023-10", 1, 0.67, 0, 0),
        (2, "2023-11", 1, 0.67, 0, 0),
        (2, "2023-12", 0, 0.0, 0, 1),
        (2, "2024-01", 1, 3.0, 1, 0),
        (2, "2024-02", 1, 0.67, 1, 0),
        (3, "2023-09", 1, 0.67, 1, 0),
        (3, "2023-10", 0, 0.0, 0, 1),
        (3, "2023-11", 1, 0.67, 0, 0),
        (3, "2024-01", 1, 3.0, 0, 0),
        (3, "2024-02", 2, 3.67, 1, 0),
    ]
    assert list_visible_files(tmp_path / "carga=3") == [
        "mes_documento=2023-09",
        "mes_documento=2024-02",
    ]
    final_headers = [
        make_header(*header_args, numero_cliente=None)
        for header_args in (
            (1, "2023-11-05"),
            (3, "2024-01-05"),
            (4, "2024-02-20"),
            (5, "2023-09-01"),
        )
    ]
    lines = [
        line(1, X_RAY),
        line(3, SURGERY),
        line(4, X_RAY),
        line(4, SURGERY),
        line(5, X_RAY),
    ]
    assert stored(CdcFactTable(spark, str(tmp_path))) == collect_rows(
        prepare_sales(spark, books(invoice_headers=final_headers, invoice_lines=lines))
    )


def test_late_change_reprocesses_only_its_document_not_the_whole_month(
    spark, books, tmp_path, monkeypatch, nothing_is_small
):
    # Synthetic data: header 21 has the same document label and timestamps as header 1, so their identical lines are deduplicated.
    headers = [
        make_header(number, "2023-11-05", numero=number % 20) for number in range(1, 22)
    ]
    lines = [line(number, X_RAY) for number in range(1, 22)]
    cancelled_headers = [
        make_header(number, "2023-11-05", numero=number, estado="A")
        for number in (1, 2)
    ]
    batches = [
        (headers, lines),
        ([], [line(3, SURGERY)]),
        ([], [line(4, SURGERY)]),
        (cancelled_headers, []),
    ]
    fact_table = CdcFactTable(spark, str(tmp_path))
    change_feed = {}
    extracted_header_counts = []

    def spy_invoice_scope(tables, headers, lines):
        extracted_header_counts.append(headers.count())
        return InvoiceScope(tables, headers, lines)

    monkeypatch.setattr(
        "vetload.plans.workload.changes.InvoiceScope", spy_invoice_scope
    )
    monkeypatch.setattr("vetload.sources.batch_table.MAX_PIECES", 2)
    for day, (new_headers, new_lines) in enumerate(batches, start=1):
        tables = open_tables(
            spark, books(invoice_headers=new_headers, invoice_lines=new_lines)
        )
        for table_name in "invoice_headers", "invoice_lines":
            batch_df = tables[table_name].withColumn(
                "chegada", F.expr(f"TIMESTAMP_NTZ '2024-01-0{day}'")
            )
            change_feed[table_name] = (
                change_feed[table_name].union(batch_df)
                if table_name in change_feed
                else batch_df
            )
        fact_table.load(change_feed, tables, ExtractSpec(end=datetime(2024, 1, day)))

    assert extracted_header_counts == [21, 1, 1, 3]
    assert collect_rows(
        fact_table.history(), "carga", "linhas", "novas", "removidas"
    ) == [(1, 20, 20, 0), (2, 21, 1, 0), (3, 22, 1, 0), (4, 21, 0, 1)]
    assert [
        spark.read.parquet(str(tmp_path / f"carga={batch_id}")).count()
        for batch_id in (1, 2, 3, 4)
    ] == [20, 1, 22, 21]
    final_source = books(
        invoice_headers=headers[2:],
        invoice_lines=[*lines, line(3, SURGERY), line(4, SURGERY)],
    )
    assert stored(fact_table) == collect_rows(prepare_sales(spark, final_source))

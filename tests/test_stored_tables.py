"""Test snapshots and incrementally maintained tables, including recovery from interrupted runs."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.books import make_header, line, make_archive_row
from tests.support import (
    assert_matches_sql,
    collect_rows,
    collect_values,
    list_visible_files,
)
from vetload.crosscheck import load_sql
from vetload.plans.archive.merging import MergedFactTable, snapshot_upsert
from vetload.plans.audits.integrity import validate_invoice_lines
from vetload.plans.workload.incremental import (
    IncrementalFactTable,
    incremental_fact_refresh,
)
from vetload.sources.batch_table import MAX_PIECES, UpsertTable, PartitionedTable
from vetload.sources.folders import Folder
from vetload.sources.tables import open_tables
from vetload.workspace import materialize, resolve_output_folder, get_shared_folder


def test_concurrent_publish_does_not_overwrite_existing_output(
    spark, tmp_path, monkeypatch
):
    folder = Folder(spark, tmp_path)
    target = folder / "report"
    target.write_note("winner.json", {})
    monkeypatch.setattr(target, "exists", lambda: False)
    with pytest.raises(FileExistsError, match="another run"), folder.draft() as staging:
        staging.write_note("loser.json", {})
        staging.publish_as(target)
    assert list_visible_files(tmp_path / "report") == ["winner.json"]


def test_snapshot_upsert_resumes_after_failure_without_duplicating_invoices(
    spark, books, tmp_path, stop_at
):
    invoices_by_snapshot = {
        "s1": ["gone", "kept", "kept", "back"],
        "s2": ["kept", None],
        "s3": ["kept", "back", "new", "new"],
    }
    rows = [
        (snapshot, invoice)
        for snapshot, invoices in invoices_by_snapshot.items()
        for invoice in invoices
    ]
    source = books(
        saved_extracts=[
            make_archive_row(i, snapshot, documento=invoice)
            for i, (snapshot, invoice) in enumerate(rows)
        ]
    )
    fact_table = MergedFactTable(spark, str(tmp_path))
    with stop_at("carga=3"):
        snapshot_upsert(spark, source, output=str(tmp_path))
    assert fact_table.applied() == ["s1", "s2"]

    for _ in range(2):
        merged_df = snapshot_upsert(spark, source, output=str(tmp_path))
        assert collect_rows(
            merged_df, "linha", "documento", "primeiro_arquivo", "ativo"
        ) == [
            (0, "gone", "s1", False),
            (6, "kept", "s1", True),
            (7, "back", "s1", True),
            (8, "new", "s3", True),
            (9, "new", "s3", True),
        ]
    assert collect_values(fact_table.quarantine(), "linha") == [5]
    with pytest.raises(ValueError, match="older than s3"):
        fact_table.apply("s0", fact_table.quarantine())


def test_incremental_refresh_resumes_after_failure_and_matches_full_load(
    spark, rough_books, tmp_path, stop_at, nothing_is_small
):
    with stop_at("carga=2"):
        incremental_fact_refresh(spark, rough_books, output=str(tmp_path))
    for _ in range(2):
        incremental_fact_refresh(spark, rough_books, output=str(tmp_path))
    assert list_visible_files(tmp_path) == ["carga=1", "carga=2", "carga=3"]
    stored_df = (
        IncrementalFactTable(spark, str(tmp_path)).rows().drop("carga", "mes_documento")
    )
    assert_matches_sql(stored_df.toArrow(), load_sql("prepare_sales"), rough_books)


def test_backdated_invoice_writes_only_its_month_partition(spark, books, tmp_path):
    headers = [
        make_header(1, "2024-01-10"),
        make_header(2, "2024-02-10"),
        make_header(3, "2024-03-10", data_documento="2024-01-20"),
    ]
    fact_table = IncrementalFactTable(spark, str(tmp_path))
    for available_headers in (headers[:2], headers):
        fact_table.load(
            open_tables(
                spark,
                books(
                    invoice_headers=available_headers,
                    invoice_lines=map(line, (1, 2, 3)),
                ),
            )
        )
    assert list_visible_files(tmp_path / "carga=2") == ["mes_documento=2024-01"]
    assert collect_rows(fact_table.rows(), "mes_documento", "carga") == [
        ("2024-01", 1),
        ("2024-01", 2),
        ("2024-02", 1),
    ]
    assert fact_table.loaded_through() == datetime(2024, 3, 10)


def test_union_of_accepted_and_quarantined_lines_equals_input(spark, books, tmp_path):
    lines = [
        line(1),
        line(1),
        line(1, valor_total="90.01"),
        line(1, None, tipo_linha="T", pv=None),
    ]
    lines += [
        line(None, 99, quantidade=0, pv=-1),
        line(1, valor_total="90.0101"),
        line(2, tipo_linha="T"),
    ]
    source = books(invoice_headers=[make_header(1)], invoice_lines=lines)
    quarantine_df = validate_invoice_lines(spark, source, output=str(tmp_path))
    assert collect_values(quarantine_df, "motivos") == [
        "cabecalho",
        "cabecalho,produto,quantidade,preco,total",
        "total",
    ]
    (folder,) = list_visible_files(tmp_path)
    stored_df = spark.read.parquet(str(tmp_path / folder)).drop("motivos", "destino")
    assert collect_rows(stored_df) == collect_rows(
        open_tables(spark, source)["invoice_lines"]
    )


def test_upsert_table_keeps_latest_row_per_key_after_compaction(spark, tmp_path):
    schema = StructType.fromDDL("key string, value int")
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], full_every=2)
    assert table.rows().isEmpty()
    for batch_id, keys in enumerate((["a", "b", None], ["b"], ["c", None], ["c"])):
        table.upsert(
            batch_id, spark.createDataFrame([(key, batch_id) for key in keys], schema)
        )
    table.upsert(3, spark.createDataFrame([("a", 99)], schema))

    assert collect_rows(table.rows()) == [(None, 2), ("a", 0), ("b", 1), ("c", 3)]
    assert not any("carga=1" in path for path in table.rows().inputFiles())


def test_partition_file_count_stays_bounded_across_batches(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "part")
    for batch_id in range(40):
        batch_df = spark.range(0, 2 if batch_id % 10 == 0 else 1, 1, 1).selectExpr(
            "id AS part", f"{batch_id} AS value"
        )
        assert (
            len(table.read_beside(batch_df.where("part = 0")).inputFiles())
            <= MAX_PIECES
        )
        table.add(batch_id, batch_df, order="value")
    reopened_table = PartitionedTable(spark, str(tmp_path), "part")
    assert collect_values(reopened_table.read([0]), "value") == list(range(40))
    assert collect_values(reopened_table.read([1, 2]), "value") == [0, 10, 20, 30]


def test_intermediate_results_are_written_to_shared_folder(spark):
    materialize(spark.range(1))
    assert resolve_output_folder(spark, None, "trial").startswith(
        get_shared_folder(spark)
    )
    assert (
        get_shared_folder(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )


def test_materialize_raises_on_cluster_without_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(
        "vetload.workspace.SHARED_FOLDER_SETTING", "a.setting.that.is.unset"
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        materialize(spark.range(1))

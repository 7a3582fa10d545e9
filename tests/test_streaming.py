"""Test the streaming jobs with late and duplicate rows, and with a failure between writing and committing a batch."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.books import (
    INTENSIVE_ZONE,
    RB,
    X_RAY,
    make_header,
    line,
    make_archive_row,
    stay,
    write_table,
)
from tests.support import collect_rows
from vetload.plans.extract.spec import OPEN_ENDED_SPEC, ExtractSpec
from vetload.sources.batch_table import BatchTable
from vetload.sources.schemas import MissingColumnError
from vetload.sources.tables import open_tables
from vetload.streaming import invoices, wards, workload
from vetload.streaming.inbox import Inbox
from vetload.streaming.runner import STATE_STORE_SETTINGS

at = datetime.fromisoformat


@pytest.fixture
def run_with_a_stop(spark, tmp_path, stop_at):
    """Run a job with one file per micro-batch, fail it after the second batch is written, then add the last file and restart."""
    mtimes = count(1_700_000_000)

    def write_batches(table: str, batches: list) -> None:
        for records in batches:
            mtime = next(mtimes)
            path = tmp_path / "inbox" / table / f"{mtime}.parquet"
            write_table(path, table, records)
            os.utime(path, (mtime, mtime))

    def run(job, batches_by_table: dict[str, list], **options):
        def start_job():
            return job(
                spark,
                Inbox(spark, tmp_path / "inbox", 1),
                output=str(tmp_path / "output"),
                **options,
            )

        for table, batches in batches_by_table.items():
            write_batches(table, batches[:-1])
        with stop_at("table/carga=1", published=True):
            start_job()
        for table, batches in batches_by_table.items():
            write_batches(table, batches[-1:])
        return start_job()

    return run


def test_deduplicates_lines_across_batches(run_with_a_stop, books, nothing_is_small):
    lookups = books(
        invoice_headers=[
            make_header(1),
            make_header(2, "2023-01-05"),
            make_header(3, id_empresa=None),
        ]
    )
    batches = [
        [line(1), line(1, pv=None)],
        [line(1), line(1, pv=7), line(3)],
        [line(1, pv=None), line(2, X_RAY)],
    ]
    assert collect_rows(
        run_with_a_stop(
            workload.stream_workload_report, {"invoice_lines": batches}, lookups=lookups
        )
    ) == [
        ("Clinica", "BL", 2024, 3, "2024-03", 3, 3.0),
        ("Imagem", "BL", 2023, 1, "2023-01", 1, 0.67),
    ]


def test_late_arriving_older_snapshot_never_becomes_current(run_with_a_stop):
    newest_row_without_centre = make_archive_row(
        3, "s2", centro=None, gravado_em="2024-07-01"
    )
    batches = [
        [make_archive_row(1, "s2")],
        [make_archive_row(2, "s2"), newest_row_without_centre],
        [make_archive_row(4, "s3")],
    ]
    reports_df = run_with_a_stop(
        workload.stream_snapshot_reports, {"saved_extracts": batches}
    )
    assert collect_rows(reports_df, "arquivo", "contagem", "total_horas", "atual") == [
        ("s2", 2, 1.34, True),
        ("s3", 1, 0.67, False),
    ]


def test_headers_and_lines_join_in_either_arrival_order(run_with_a_stop):
    batches_by_table = {
        "invoice_headers": [
            [make_header(1)],
            [make_header(3, estado=None)],
            [make_header(2, documento="NC")],
        ],
        "invoice_lines": [
            [line(2), line(None)],
            [line(2), line(4, valor_total=None)],
            [line(1), line(3, tipo_linha="T")],
        ],
    }
    assert collect_rows(
        run_with_a_stop(invoices.stream_invoice_totals, batches_by_table)
    ) == [
        (1, "FAT", "F", 1, 90, "completa"),
        (2, "NC", "F", 2, 180, "completa"),
        (3, "FAT", None, 0, 0, "sem_linhas"),
        (4, None, None, 1, 0, "sem_cabecalho"),
    ]


def test_each_invoice_falls_in_four_wall_clock_sliding_windows(
    run_with_a_stop, empty_books
):
    batches = [
        [make_header(1, "2024-09-08 06:00")],
        [make_header(2, "2024-09-08 00:30", estado="A")],
        [make_header(3, estado=None)],
    ]
    activity_df = run_with_a_stop(
        invoices.stream_centre_activity,
        {"invoice_headers": batches},
        lookups=empty_books,
    )
    assert collect_rows(activity_df, "inicio", "faturas", "anuladas") == [
        (at("2024-09-07 06:00"), 0, 1),
        (at("2024-09-07 12:00"), 1, 1),
        (at("2024-09-07 18:00"), 1, 1),
        (at("2024-09-08 00:00"), 1, 1),
        (at("2024-09-08 06:00"), 1, 0),
    ]


def test_late_invoice_merges_two_sessions(run_with_a_stop):
    batches = [
        [make_header(1, "2024-01-01")],
        [make_header(2, "2024-01-12"), make_header(3, "2024-01-19")],
        [make_header(4, "2024-01-06")],
    ]
    assert collect_rows(
        run_with_a_stop(invoices.stream_animal_visits, {"invoice_headers": batches})
    ) == [
        (20, at("2024-01-01"), at("2024-01-12"), 3),
        (20, at("2024-01-19"), at("2024-01-19"), 1),
    ]


def test_ward_board_keeps_latest_stay_and_prefers_discharged_record(
    run_with_a_stop, empty_books
):
    batches = [
        [stay(1, "2024-03-01", "2024-03-02"), stay(None, "2024-03-01", None)],
        [
            stay(1, "2024-03-01", None, id_centro=RB),
            stay(2, "2024-03-05", None, id_zona=INTENSIVE_ZONE),
        ],
        [stay(2, "2024-01-01", "2024-01-02"), stay(3, None, None)],
    ]
    assert collect_rows(
        run_with_a_stop(
            wards.stream_ward_board, {"stays": batches}, lookups=empty_books
        )
    ) == [
        (1, at("2024-03-01"), at("2024-03-02"), "BL", "Enfermaria", "Inter", False),
        (2, at("2024-03-05"), None, "BL", "Semi-INTENSIVA", "UTI", True),
    ]


def test_empty_inbox_returns_empty_table_and_restores_session_config(spark, tmp_path):
    (tmp_path / "saved_extracts").mkdir()
    assert workload.stream_snapshot_reports(spark, str(tmp_path)).isEmpty()
    assert not any(spark.conf.get(name, None) for name in STATE_STORE_SETTINGS)


def test_missing_column_fails_job_before_stream_starts(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "invoice_headers" / "day 1"))
    with pytest.raises(MissingColumnError, match="documento"):
        invoices.stream_animal_visits(spark, str(tmp_path))


def test_file_with_old_modification_time_is_still_ingested(spark, tmp_path):
    for invoice_id, mtime in ((1, 1_700_000_000), (2, 1_600_000_000)):
        path = tmp_path / "inbox" / "invoice_headers" / f"{invoice_id}.parquet"
        write_table(path, "invoice_headers", [make_header(invoice_id)])
        os.utime(path, (mtime, mtime))
        sessions_df = invoices.stream_animal_visits(
            spark, str(tmp_path / "inbox"), output=str(tmp_path / "output")
        )
    assert collect_rows(sessions_df, "faturas") == [(2,)]


def test_missing_column_in_any_file_fails_job_even_if_file_arrives_later(
    spark, tmp_path
):
    folder = tmp_path / "invoice_headers"
    for invoice_id in (1, 3):
        write_table(
            folder / f"{invoice_id}.parquet",
            "invoice_headers",
            [make_header(invoice_id)],
        )
    (tmp_path / "invoice_headers.parquet").symlink_to(folder)
    opened_streams = {"invoice_headers": Inbox(spark, tmp_path)["invoice_headers"]}

    pq.write_table(
        pq.read_table(folder / "1.parquet").drop_columns("estado"), folder / "2.parquet"
    )
    with pytest.raises(MissingColumnError, match=r"estado in .*2\.parquet"):
        open_tables(spark, tmp_path)["invoice_headers"]
    with pytest.raises(Exception, match=r"lacks the column\(s\) estado"):
        invoices.stream_animal_visits(spark, opened_streams)


@pytest.mark.parametrize(
    ("job", "total"),
    [
        (workload.stream_workload_report, "contagem"),
        (invoices.stream_invoice_totals, "linhas"),
        (invoices.stream_animal_visits, "faturas"),
    ],
)
def test_micro_batch_reads_bounded_number_of_stored_folders(
    spark, books, tmp_path, monkeypatch, job, total
):
    folder_counts = []
    read_folders = BatchTable.read_folders
    monkeypatch.setattr("vetload.sources.batch_table.MAX_PIECES", 2)
    monkeypatch.setattr(
        BatchTable,
        "read_folders",
        lambda table, folders: folder_counts.append(len(folders))
        or read_folders(table, folders),
    )
    headers = [make_header(i, f"2024-03-0{i + 1}") for i in range(5)]
    for i in range(5):
        write_table(
            tmp_path / "invoice_headers" / f"{i}.parquet",
            "invoice_headers",
            [headers[i]],
        )
        write_table(
            tmp_path / "invoice_lines" / f"{i}.parquet",
            "invoice_lines",
            [line(i % 2, pv=i)],
        )

    options = {"lookups": books(invoice_headers=headers)} if total == "contagem" else {}
    assert (
        job(spark, Inbox(spark, tmp_path, 1), **options).groupBy().sum(total).first()[0]
        == 5
    )
    assert max(folder_counts) == 2


def test_future_dated_line_is_deferred_until_open_ended_window_includes_it(
    spark, books, tmp_path, monkeypatch
):
    lookups = books(
        invoice_headers=[make_header(1), make_header(2, data_documento="2024-03-07")]
    )
    for days, expected in enumerate([1, 1, 2]):
        monkeypatch.setattr(
            ExtractSpec,
            "last_moment",
            property(lambda spec: spec.end or at("2024-03-05 12:00") + timedelta(days)),
        )
        write_table(
            tmp_path / "invoice_lines" / f"{days}.parquet",
            "invoice_lines",
            [line(1), line(1 if days else 2)],
        )
        report_df = workload.stream_workload_report(
            spark,
            str(tmp_path),
            lookups=lookups,
            output=str(tmp_path / "out"),
            spec=OPEN_ENDED_SPEC,
        )
        assert collect_rows(report_df, "contagem") == [(expected,)]

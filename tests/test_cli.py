"""Test the command-line interface."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.books import make_header, line
from tests.support import assert_matches_sql
from vetload import cli
from vetload.crosscheck import load_sql
from vetload.registry import get_all_jobs


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda command_line: cli.main(command_line.split())


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_prints_result_by_default(command, books, capsys):
    command(
        f"newest_invoices --source {books(invoice_headers=[make_header(4711), make_header(4712)])} --count 1"
    )
    stdout = capsys.readouterr().out
    assert "4712" in stdout and "4711" not in stdout


@pytest.mark.parametrize("extract", ["sales_extract", "prepare_sales"])
def test_jobs_on_saved_fact_table_do_not_require_billing_tables(
    command, rough_books, tmp_path, extract
):
    command(
        f"{extract} --source {rough_books} --end 2025-06-16T12:00 --save {tmp_path}/fact"
    )
    for job in ("workload_by_weekday_hour", "unclassified_services"):
        command(
            f"{job} --source {tmp_path}/nowhere --fact {tmp_path}/fact --save {tmp_path}/{job}"
        )
        assert_matches_sql(pq.read_table(tmp_path / job), load_sql(job), rough_books)


def test_window_end_defaults_to_now(command, books, tmp_path):
    headers = [
        make_header(days, str(datetime.now() + timedelta(days))) for days in (0, 1)
    ]
    source = books(invoice_headers=headers, invoice_lines=[line(0), line(1)])
    command(f"sales_extract --source {source} --save {tmp_path}/a")
    assert pq.read_table(tmp_path / "a")["documento"].to_pylist() == ["FAT S/0"]

    parser = cli.build_parser()
    assert (
        parser.parse_args("sales_extract --source books --end now".split()).end is None
    )
    assert datetime.now() - parser.parse_args(
        "daily_ward_census --source books".split()
    ).end < timedelta(minutes=1)

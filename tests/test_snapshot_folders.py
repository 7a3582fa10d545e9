"""Test importing folders of snapshot files written by pandas and other tools."""

from __future__ import annotations

import os
from datetime import date, datetime

import pandas as pd
import pytest

from tests.support import collect_rows, list_visible_files
from vetload.plans.archive.importing import legacy_snapshot_import

at = datetime.fromisoformat
LABELS = {"Centro": "RB", "Secao": "Imagem", "Familia": "Exames"}


@pytest.fixture
def folder(tmp_path):
    """Create two complete snapshots (``typed`` is the newer) alongside incomplete, truncated and unrelated files."""
    root = tmp_path / "snapshots"
    for name in ("texts.parquet", "unfinished.parquet"):
        (root / name).mkdir(parents=True)
    timestamps = pd.to_datetime(
        ["2023-03-31 23:59:59.999999999", "1969-12-31 23:59:59.999999999", None]
    ).as_unit("ns")
    typed_columns = {
        "linha": [1, 2, 3],
        "DataCriacao": timestamps,
        "DataExecucao": timestamps.tz_localize("UTC"),
        "IdAnimal": [7, None, 8],
    }
    pd.DataFrame(typed_columns | LABELS | {"Produto": None}).to_parquet(
        root / "typed.parquet"
    )
    string_columns = {
        "linha": [4, 5],
        "DataCriacao": ["2024-09-08 00:30:00 -03", "junk"],
        "DtDocumento": "08-09-2024",
        "Documento": "F",
    }
    for name in ("texts.parquet", "unfinished.parquet"):
        pd.DataFrame(string_columns | LABELS).to_parquet(root / name / "0.parquet")
    (root / "texts.parquet" / "_SUCCESS").touch()
    os.utime(root / "texts.parquet", (1000, 1000))
    (root / "cut_short.parquet").write_bytes((root / "typed.parquet").read_bytes()[:-9])
    (root / "report.csv").write_text("centro\n")
    return root


def test_import_normalizes_schemas_and_resumes_without_duplicates(
    spark, folder, tmp_path, stop_at
):
    output = tmp_path / "table"
    original_paths = sorted(folder.rglob("*"))
    with stop_at("carga=1"):
        legacy_snapshot_import(spark, str(folder), output=str(output))
    for _ in range(2):
        imported_df = legacy_snapshot_import(spark, str(folder), output=str(output))

    columns = (
        "linha",
        "arquivo",
        "documento",
        "dt_documento",
        "data_criacao",
        "data_execucao",
        "id_animal",
    )
    assert collect_rows(imported_df, *columns) == [
        (
            1,
            "typed",
            None,
            None,
            at("2023-03-31 23:59:59.999999"),
            at("2023-03-31 20:59:59.999999"),
            7,
        ),
        (
            2,
            "typed",
            None,
            None,
            at("1969-12-31 23:59:59.999999"),
            at("1969-12-31 20:59:59.999999"),
            None,
        ),
        (3, "typed", None, None, None, None, 8),
        (4, "texts", "F", date(2024, 9, 8), at("2024-09-08 00:30"), None, None),
        (5, "texts", "F", date(2024, 9, 8), None, None, None),
    ]
    assert dict(imported_df.dtypes)["id_animal"] == "bigint"
    assert (
        len(list_visible_files(output)) == 2
        and sorted(folder.rglob("*")) == original_paths
    )

"""Test the reports and audits against hand-computed results for a small dataset."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.books import (
    ECHO,
    FOOD,
    HEART_CONSULTATION,
    INTENSIVE_ZONE,
    RB,
    SEDATION,
    SURGERY,
    X_RAY,
    make_header,
    line,
    make_archive_row,
    stay,
    write_source_tables,
)
from tests.support import PrefetchedResults, collect_rows, get_selected_names
from vetload.registry import get_all_jobs

at = datetime.fromisoformat

HEADERS = [
    make_header(1),
    make_header(
        2,
        "2024-03-31 23:59:45",
        id_empresa=RB,
        id_centro=RB,
        numero_cliente=11,
        numero_animal=21,
    ),
    make_header(3, "2025-03-10 09:00:00", numero_animal=None),
    make_header(4, estado="A"),
    make_header(5, documento="NC"),
    make_header(6, "2022-05-01 08:00:00", numero_cliente=11),
    make_header(7, id_centro=9, numero_cliente=12),
    make_header(8, id_empresa=None),
]
EXTRACTED_LINES = [
    line(1),
    line(1, SURGERY, id_linha_carrinho=1),
    line(2, X_RAY, numero_animal=None, valor_total=None, quantidade=2),
    line(3, HEART_CONSULTATION),
    line(8, ECHO),
]
EXCLUDED_LINES = {
    "cabecalho": [line(99)],
    "tipo_linha": [line(1, None, tipo_linha="T")],
    "documento": [line(5)],
    "estado": [line(4, id_linha_carrinho=2)],
    "data": [line(6, id_linha_carrinho=4)],
    "preco": [line(7, X_RAY), line(7, X_RAY), line(7, FOOD)],
    "servico": [
        line(1, SEDATION),
        line(1, FOOD, numero_animal=21, id_linha_carrinho=4),
    ],
    "repetida": [line(1)],
}
CART_TIMES = {1: "2024-03-04 12:00", 2: "2024-03-05 09:00", 3: None, 4: "2024-03-01"}
# Boundary cases: the surgery is performed exactly at ICU admission, and the consultation exactly at ICU discharge.
STAYS = [
    stay(20, "2024-03-04 12:00", "2024-03-05 10:00", id_zona=INTENSIVE_ZONE),
    stay(20, "2024-03-01", "2024-03-06"),
]
CORRECTIONS = [
    {"dt_documento": "2024-03-05"},
    {"secao": "Geral", "familia": "Cirurgia", "documento": None},
    {"data_criacao": "2024-04-01 10:00:00", "documento": "FAT S/2"},
]
ARCHIVE_ROWS = [
    make_archive_row(1, dt_documento="05-03-2024"),
    make_archive_row(2, dt_documento="31-12-2023", gravado_em="2024-07-01"),
    *(
        make_archive_row(10 * snapshot_id + i, f"s{snapshot_id}", **row)
        for snapshot_id in (2, 3)
        for i, row in enumerate(CORRECTIONS)
    ),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("books"),
        invoice_headers=HEADERS,
        invoice_lines=sum(EXCLUDED_LINES.values(), EXTRACTED_LINES),
        cart_lines=[
            {"id": cart_line_id, "data_criacao": performed_at}
            for cart_line_id, performed_at in CART_TIMES.items()
        ],
        animals=[{"numero": 20}],
        stays=STAYS,
        saved_extracts=ARCHIVE_ROWS,
    )


@pytest.fixture(scope="module")
def results(spark, source, request):
    jobs = get_all_jobs()
    return PrefetchedResults(
        lambda name: collect_rows(jobs[name](spark, source)),
        get_selected_names(request),
    )


def test_trends_fill_missing_months_and_compare_with_previous_month_and_year(
    spark, source
):
    rows = collect_rows(get_all_jobs()["workload_trends"](spark, source))
    metrics_by_month = {row[2]: row[3:] for row in rows if row[:2] == ("Clinica", "BL")}
    assert len(rows) == 3 * 30
    assert metrics_by_month["2023-01"] == (0, None, None, None, 0, 0)
    assert metrics_by_month["2024-03"] == (1, 0, 0, None, pytest.approx(1 / 3), 1)
    assert metrics_by_month["2024-04"] == (0, 1, 0, None, pytest.approx(1 / 3), 1)
    assert metrics_by_month["2025-03"] == (1.5, 0, 1, 1.5, 0.5, 1.5)

"""Tests for the sales extract rules, each on a small source dataset."""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.books import (
    BL,
    CLUB_CONSULTATION,
    CONSULTATION,
    FOOD,
    HEART_CONSULTATION,
    LOOKUPS,
    RB,
    SEDATION,
    make_header,
    line,
)
from tests.support import data_folder, get_physical_plan, collect_rows, collect_values
from vetload.plans.extract.sales import sales_extract, sales_extract_variant
from vetload.plans.extract.spec import ExtractSpec
from vetload.sources.schemas import MissingColumnError
from vetload.sources.tables import open_tables


def test_invoice_line_maps_to_twenty_output_columns(spark, books):
    source = books(
        invoice_headers=[
            make_header(
                7,
                "2024-03-31 23:40:17.9",
                data_documento="2024-03-02",
                id_empresa=RB,
                id_centro=BL,
            )
        ],
        invoice_lines=[
            line(
                7,
                CLUB_CONSULTATION,
                quantidade=2,
                sub_total_descontos=5,
                id_linha_carrinho=3,
            )
        ],
        cart_lines=[{"id": 3, "data_criacao": "2024-03-01 08:00:00.5"}],
        pet_owners=[{"numero": 10, "cep": "01000-000", "bairro_morada": " Sé "}],
    )
    assert sales_extract(spark, source).first().asDict() == {
        "centro": "RB",
        "dt_documento": "02-03-2024",
        "documento": "FAT S/7",
        "data_criacao": "2024-03-31 23:40:17",
        "id_cliente": 10,
        "cep_cliente": "01000-000",
        "bairro_cliente": " Sé ",
        "id_animal": 20,
        "secao": "Geral",
        "familia": "Consulta",
        "sub_familia": "Rotina",
        "cod_produto": "P7",
        "produto": "Consulta CLUBE",
        "quantidade": 2,
        "preco_venda": 90,
        "valor_venda": 90,
        "pvp1": 80,
        "desconto_rs": 5,
        "valor_total": 160,
        "data_execucao": "2024-03-01 08:00:00",
    }


def test_each_filter_excludes_lines_independently(spark, books):
    invalid_overrides = [
        {"estado": "A"},
        {"estado": None},
        {"documento": "NC"},
        {"documento": "FAT "},
        {"id_centro": 9},
        {"data_documento": "2022-12-31 23:59:59"},
        {"data_documento": "2025-06-16 12:00:01"},
    ]
    headers = [
        make_header(0, estado="a"),
        *(
            make_header(number, **overrides)
            for number, overrides in enumerate(invalid_overrides, start=1)
        ),
    ]
    excluded_lines = [
        line(0, tipo_linha="T", pv=1),
        line(0, FOOD),
        line(0, SEDATION),
        line(0, 99),
        line(99),
        line(None),
    ]
    source = books(
        invoice_headers=headers,
        invoice_lines=[line(row["id"]) for row in headers] + excluded_lines,
    )
    assert collect_rows(sales_extract(spark, source), "documento", "cod_produto") == [
        ("FAT S/0", "P1")
    ]


def test_identical_output_rows_are_deduplicated(spark, books):
    duplicate_product = {**LOOKUPS["products"][0], "numero": 50}
    source = books(
        products=[*LOOKUPS["products"], duplicate_product],
        centre_prices=[
            *LOOKUPS["centre_prices"],
            {"numero_produto": 50, "id_centro": BL, "pvp1": 100},
        ],
        invoice_headers=[
            make_header(number, f"2024-03-05 10:00:00.{number}", serie=None)
            for number in (1, 2)
        ],
        invoice_lines=[
            line(1),
            line(1),
            line(2),
            line(2, 50),
            line(1, HEART_CONSULTATION),
            line(1, pv=None),
        ],
    )
    rows = collect_rows(
        sales_extract(spark, source), "documento", "cod_produto", "preco_venda"
    )
    assert rows == [(None, "P1", None), (None, "P1", 90), (None, "P8", 90)]


def test_header_animal_id_is_used_only_if_registered(spark, books):
    source = books(
        animals=[{"numero": 1}],
        invoice_headers=[
            make_header(1, numero_animal=1),
            make_header(2, numero_animal=2),
            make_header(3, numero_animal=None),
        ],
        invoice_lines=[
            line(1, numero_animal=7),
            line(2, numero_animal=8),
            line(3, numero_animal=None),
        ],
    )
    assert collect_values(sales_extract(spark, source), "id_animal") == [None, 1, 8]


def test_date_range_keywords_and_code_normalization_are_configurable(spark, books):
    source = books(
        invoice_headers=[
            make_header(1, "2020-05-05", documento="fat "),
            make_header(2, "2020-05-05", estado="a "),
            make_header(3),
        ],
        invoice_lines=[
            line(1, FOOD, tipo_linha="p"),
            line(1, CONSULTATION),
            line(2, FOOD),
            line(3, FOOD),
        ],
    )
    spec = ExtractSpec(
        datetime(2020, 1, 1),
        datetime(2021, 1, 1),
        sections=(),
        families=("LOJ",),
        fold_codes=True,
    )
    assert collect_rows(
        sales_extract(spark, source, spec=spec), "documento", "produto"
    ) == [("fat  S/1", "Ração")]


def test_spec_rejects_reversed_or_timezone_aware_date_range():
    with pytest.raises(ValueError, match="before its start"):
        ExtractSpec(datetime(2024, 1, 2), datetime(2024, 1, 1))
    with pytest.raises(ValueError, match="time zone"):
        ExtractSpec(end=datetime(2024, 1, 1, tzinfo=UTC))


def test_variant_includes_anaesthesia_ends_at_midnight_and_deduplicates_by_minute(
    spark, books
):
    timestamps = [
        "2024-03-05 10:00:05",
        "2024-03-05 10:00:20",
        "2025-06-16 00:00:00",
        "2025-06-16 09:00:00",
    ]
    source = books(
        invoice_headers=[
            make_header(number, timestamp)
            for number, timestamp in enumerate(timestamps)
        ],
        invoice_lines=[line(0), line(1), line(2, SEDATION), line(3)],
    )
    assert collect_values(sales_extract(spark, source), "documento") == [
        "FAT S/0",
        "FAT S/1",
        "FAT S/3",
    ]
    assert collect_rows(
        sales_extract_variant(spark, source), "data_criacao", "secao"
    ) == [
        (datetime(2024, 3, 5, 10), "Geral"),
        (datetime(2025, 6, 16), "Anestesia"),
    ]


def test_missing_source_column_fails_fast(spark, books):
    source = books()
    path = f"{source}/invoice_lines.parquet"
    pq.write_table(pq.read_table(path).drop_columns("pv"), path)
    with pytest.raises(MissingColumnError, match="invoice_lines lacks the column.* pv"):
        sales_extract(spark, source)


def test_reads_partitioned_source_table(spark, books, tmp_path):
    headers_df = open_tables(
        spark, books(invoice_headers=[make_header(1), make_header(2, id_centro=RB)])
    )["invoice_headers"]
    headers_df.write.parquet(
        str(tmp_path / "invoice_headers.parquet"), partitionBy="id_centro"
    )
    assert collect_rows(
        open_tables(spark, tmp_path)["invoice_headers"]
    ) == collect_rows(headers_df)


def test_filters_are_pushed_down_to_scans(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(sales_extract(spark, data_folder("sf0.001")))
    for pushed_filter in (
        "EqualTo(documento,FAT)",
        "EqualTo(tipo_linha,P)",
        "GreaterThanOrEqual(data_documento,2023-01-01",
    ):
        assert pushed_filter in plan
    assert (
        plan.count("invoice_lines.parquet")
        == plan.count("invoice_headers.parquet")
        == 1
    )


@pytest.mark.parametrize(
    ("table", "column"),
    [("invoice_lines", "pv"), ("invoice_headers", "data_documento")],
)
def test_column_missing_from_one_part_file_fails_the_job(
    spark, books, tmp_path, table, column
):
    source_dir = Path(books(invoice_headers=[make_header(1)], invoice_lines=[line(1)]))
    for path in source_dir.iterdir():
        (tmp_path / path.name).mkdir()
        pq.write_table(pq.read_table(path), tmp_path / path.name / "1.parquet")
        pq.write_table(pq.read_table(path)[:0], tmp_path / path.name / "3.parquet")
    assert sales_extract(spark, tmp_path).count() == 1

    incomplete_table = pq.read_table(source_dir / f"{table}.parquet").drop_columns(
        column
    )
    pq.write_table(incomplete_table, tmp_path / f"{table}.parquet" / "2.parquet")
    with pytest.raises(Exception, match=rf"lacks the column\(s\) {column}"):
        sales_extract(spark, tmp_path).collect()

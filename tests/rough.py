"""Build dirty test data from the sample tables by injecting synthetic hot keys, nulls, duplicates and edge cases."""

from __future__ import annotations

from itertools import cycle, product
from pathlib import Path
from random import Random

from tests.books import (
    Record,
    make_header,
    line,
    read_table,
    make_archive_row,
    stay,
    write_source_tables,
)
from vetload.sources.schemas import SCHEMAS

_NON_NULL_COLUMNS = {
    "invoice_lines": (),
    "stays": (),
    "saved_extracts": ("linha", "arquivo", "gravado_em"),
    "product_groups": ("id", "nivel"),
    "centre_prices": ("numero_produto", "id_centro"),
}
_SKEWED_COLUMNS = {
    "invoice_headers": ("numero_cliente", "numero_animal"),
    "invoice_lines": ("numero_produto", "id_linha_carrinho"),
    "stays": ("numero_animal",),
    "saved_extracts": ("documento",),
}
# Window boundaries, month ends, the minute rounding threshold, DST gaps and overlaps, and extreme dates.
_EDGE_TIMESTAMPS = (
    "2022-12-31 23:59:59.999999",
    "2023-01-01 00:00:00",
    "2023-01-31 23:59:29.998",
    "2023-01-31 23:59:29.999",
    "2024-01-01 00:00:00",
    "2024-04-06 23:30:00",
    "2024-09-08 00:00:00",
    "2024-09-08 00:30:00.5",
    "2025-01-01 00:00:00",
    "2025-06-16 00:00:00",
    "2025-06-16 12:00:00",
    "2025-06-16 12:00:00.000001",
    "1969-12-31 23:59:59.5",
    "1753-01-01 00:00:00",
    "9999-12-31 00:00:00",
)
_TIMESTAMP_STRINGS = (
    "2024-09-08 00:30:00",
    " 2024-02-29T23:59:59.123456Z ",
    "2023-02-29",
    "2024-01-01 24:00:00",
    "-024-+1",
)
_AMOUNT_STRINGS = (
    "R$ 1.234,56",
    "1e3",
    "-0,00005",
    "1e15",
    "٣",
    "\u00a012,5\t",
    "2024.99",
)


def write_dirty_tables(folder: Path, sample: str) -> str:
    rng = Random(7)
    tables = {name: read_table(sample, name) for name in SCHEMAS}
    for name, rows in tables.items():
        _corrupt_rows(name, rows, rng)
    _add_edge_invoices(tables)
    _add_edge_stays(tables)
    _add_edge_archive_rows(tables)
    for rows in tables.values():
        rng.shuffle(rows)
    return write_source_tables(folder, **tables)


def _corrupt_rows(table_name: str, rows: list[Record], rng: Random) -> None:
    for column in _SKEWED_COLUMNS.get(table_name, ()):
        hot_key = next(row[column] for row in rows if row[column] is not None)
        for row in rng.sample(rows, len(rows) // 3):
            row[column] = hot_key
    non_null_columns = _NON_NULL_COLUMNS.get(table_name, tuple(SCHEMAS[table_name])[:1])
    for row, column in product(rows, SCHEMAS[table_name]):
        if column not in non_null_columns and rng.random() < 0.02:
            row[column] = None
    if not non_null_columns:
        rows.extend(rng.sample(rows, len(rows) // 20))


def _add_edge_invoices(tables: dict[str, list[Record]]) -> None:
    """Add two near-duplicate headers at each edge-case timestamp, with lines for two near-duplicate products."""
    product_ids = (90001, 90002)
    tables["companies"].append({"id": 99, "sigla": "BT"})
    tables["product_groups"].append(
        {"id": 900, "nivel": "secao", "descricao": "\x1cImagem\u2003"}
    )
    for product_id in product_ids:
        tables["products"].append(
            {
                "numero": product_id,
                "codigo": "GÊMEO",
                "descricao": "Raio X",
                "id_seccao": 900,
            }
        )
        tables["centre_prices"].append(
            {"numero_produto": product_id, "id_centro": 99, "pvp1": "99999999999.9999"}
        )
    for i, timestamp in enumerate(_EDGE_TIMESTAMPS):
        tables["cart_lines"].append({"id": -i - 1, "data_criacao": timestamp})
        for header_id, product_id in zip((-2 * i - 1, -2 * i - 2), product_ids):
            document_date = timestamp if timestamp.startswith("202") else "2024-03-05"
            shared_fields = {
                "numero": -i * 70000,
                "data_documento": document_date,
                "id_empresa": 99,
                "id_centro": 99,
            }
            tables["invoice_headers"].append(
                make_header(header_id, timestamp, **shared_fields)
            )
            tables["invoice_lines"] += [
                line(header_id, product_id, id_linha_carrinho=-i - 1),
                line(header_id, product_id, pv=None),
            ]


def _add_edge_stays(tables: dict[str, list[Record]]) -> None:
    timestamps = (*_EDGE_TIMESTAMPS, None)
    for animal, (admitted, discharged) in zip(
        cycle(range(-60, 21)), product(timestamps, timestamps)
    ):
        tables["stays"].append(
            stay(animal, admitted, discharged, id_centro=99, id_zona=animal % 8)
        )


def _add_edge_archive_rows(tables: dict[str, list[Record]]) -> None:
    archive = tables["saved_extracts"]
    snapshots = sorted({row["arquivo"] for row in archive})
    for i, (snapshot, timestamp, amount) in enumerate(
        product(snapshots, _TIMESTAMP_STRINGS, _AMOUNT_STRINGS), start=1
    ):
        raw_values = {
            "data_criacao": timestamp,
            "valor_venda": amount,
            "ano_doc": amount,
            "dt_documento": "31-02-2024",
        }
        labels = {
            "centro": ' "a,\nb" ',
            "produto": "2024-01-01 10:00:00 GMT",
            "secao": "Imagem/Externa\\" + timestamp,
        }
        archive.append(
            make_archive_row(
                -i,
                snapshot,
                data_execucao="2024-04-07 03:30:00+00:00",
                **raw_values,
                **labels,
            )
        )

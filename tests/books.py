"""Small sets of books, built row by row. Every name and number in them is made up for the tests."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from vetload.sources.schemas import SCHEMAS

Record = dict[str, Any]

BL, RB, MA = 1, 2, 3
INTENSIVE_ZONE, WARD_ZONE = 1, 2
(
    CONSULTATION,
    RETURN_VISIT,
    ECHO,
    X_RAY,
    SURGERY,
    SEDATION,
    CLUB_CONSULTATION,
    HEART_CONSULTATION,
    FOOD,
) = range(1, 10)

_SECTIONS = ("Geral", "Cardiologia", "Imagem", "Anestesia")
_PRODUCT_FAMILIES = ("Consulta", "Retorno", "Exames", "Cirurgia", "Loja")
_PRODUCTS = {
    CONSULTATION: ("Consulta geral", "Geral", "Consulta"),
    RETURN_VISIT: ("Retorno geral", "Geral", "Retorno"),
    ECHO: ("Ecocardiograma", "Cardiologia", "Exames"),
    X_RAY: ("Radiografia", "Imagem", "Exames"),
    SURGERY: ("Castração", "Geral", "Cirurgia"),
    SEDATION: ("Sedação", "Anestesia", "Exames"),
    CLUB_CONSULTATION: ("Consulta CLUBE", "Geral", "Consulta"),
    HEART_CONSULTATION: ("Consulta do coração", "Cardiologia", "Consulta"),
    FOOD: ("Ração", "Geral", "Loja"),
}

LOOKUPS: dict[str, list[Record]] = {
    "companies": [
        {"id": BL, "sigla": "BL"},
        {"id": RB, "sigla": "RB"},
        {"id": MA, "sigla": "MA"},
    ],
    "care_zones": [
        {"id": INTENSIVE_ZONE, "descricao": "Semi-INTENSIVA"},
        {"id": WARD_ZONE, "descricao": "Enfermaria"},
    ],
    "product_groups": [
        {"id": number, "nivel": level, "descricao": label}
        for level, labels in {
            "secao": _SECTIONS,
            "familia": _PRODUCT_FAMILIES,
            "sub_familia": ["Rotina"],
        }.items()
        for number, label in enumerate(labels)
    ],
    "products": [
        {
            "numero": number,
            "codigo": f"P{number}",
            "descricao": name,
            "id_seccao": _SECTIONS.index(section),
            "id_familia": _PRODUCT_FAMILIES.index(family),
            "id_sub_familia": 0,
        }
        for number, (name, section, family) in _PRODUCTS.items()
    ],
    "centre_prices": [
        {
            "numero_produto": number,
            "id_centro": centre,
            "pvp1": 100 * centre,
            "pvp4": 80 * centre,
        }
        for number in _PRODUCTS
        for centre in (BL, RB, MA)
    ],
}


def make_header(
    number: int, entered: str | None = "2024-03-05 10:00:00", **changes: Any
) -> Record:
    """A valid invoice of centre BL."""
    return {
        "id": number,
        "documento": "FAT",
        "serie": "S",
        "numero": number,
        "estado": "F",
        "data_documento": entered or "2024-03-05",
        "data_criacao": entered,
        "numero_cliente": 10,
        "numero_animal": 20,
        "id_empresa": BL,
        "id_centro": BL,
    } | changes


def line(
    invoice: int | None, product: int | None = CONSULTATION, **changes: Any
) -> Record:
    """A faultless product line."""
    amounts = {"quantidade": 1, "pv": 90, "valor_total": 90, "sub_total_descontos": 0}
    keys = {
        "id_cabecalho": invoice,
        "tipo_linha": "P",
        "numero_produto": product,
        "numero_animal": 20,
    }
    return keys | amounts | changes


def stay(
    animal: int | None, admitted: str | None, discharged: str | None, **changes: Any
) -> Record:
    """A stay on an ordinary ward of centre BL."""
    place = {"id_centro": BL, "id_zona": WARD_ZONE}
    return (
        {"numero_animal": animal, "data_entrada": admitted, "data_saida": discharged}
        | place
        | changes
    )


def make_archive_row(number: int, snapshot: str = "s1", **changes: Any) -> Record:
    """A row of the archive."""
    return {
        "linha": number,
        "arquivo": snapshot,
        "gravado_em": "2024-06-01",
        "centro": "BL",
        "documento": "FAT S/1",
        "data_criacao": "2024-03-05 10:00:00",
        "secao": "Imagem",
        "familia": "Exames",
    } | changes


def write_source_tables(folder: Path, **tables: Iterable[Record]) -> str:
    """All the tables. Those not given are the standard lookups, or else empty."""
    for name in SCHEMAS:
        write_table(
            folder / f"{name}.parquet", name, tables.get(name, LOOKUPS.get(name, []))
        )
    return str(folder)


def write_table(path: Path, name: str, records: Iterable[Record]) -> None:
    """Times may be given as ISO text, and amounts as any number."""
    schema = pa.schema(
        {column: _arrow_type(declared) for column, declared in SCHEMAS[name].items()}
    )
    rows = [
        {
            field.name: _coerce_value(record.get(field.name), field.type)
            for field in schema
        }
        for record in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def read_table(folder: str, name: str) -> list[Record]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _arrow_type(declared: str) -> pa.DataType:
    if declared.startswith("decimal"):
        return pa.decimal128(*map(int, re.findall(r"\d+", declared)))
    times = {
        "timestamp_ntz": pa.timestamp("us"),
        "timestamp_ltz": pa.timestamp("us", UTC),
    }
    return {"bigint": pa.int64(), "string": pa.string(), **times}[declared]


def _coerce_value(value: Any, arrow_type: pa.DataType) -> Any:
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value)
    return (
        Decimal(str(value))
        if value is not None and pa.types.is_decimal(arrow_type)
        else value
    )

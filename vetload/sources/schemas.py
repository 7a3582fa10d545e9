"""Declared schemas of the billing and ward tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from vetload.functions.columns import quoted

Schema = Mapping[str, str]

KEY_TYPE = "bigint"
TEXT_TYPE = "string"
MONEY_TYPE = "decimal(19,4)"
QUANTITY_TYPE = "decimal(12,3)"
TIMESTAMP_NTZ_TYPE = "timestamp_ntz"

ARCHIVE_TABLE = "saved_extracts"

SCHEMAS: dict[str, Schema] = {
    "invoice_headers": {
        "id": KEY_TYPE,
        "documento": TEXT_TYPE,
        "serie": TEXT_TYPE,
        "numero": KEY_TYPE,
        "estado": TEXT_TYPE,
        "data_documento": TIMESTAMP_NTZ_TYPE,
        "data_criacao": TIMESTAMP_NTZ_TYPE,
        "numero_cliente": KEY_TYPE,
        "numero_animal": KEY_TYPE,
        "id_empresa": KEY_TYPE,
        "id_centro": KEY_TYPE,
    },
    "invoice_lines": {
        "id_cabecalho": KEY_TYPE,
        "tipo_linha": TEXT_TYPE,
        "numero_produto": KEY_TYPE,
        "numero_animal": KEY_TYPE,
        "quantidade": QUANTITY_TYPE,
        "pv": MONEY_TYPE,
        "valor_total": MONEY_TYPE,
        "sub_total_descontos": MONEY_TYPE,
        "id_linha_carrinho": KEY_TYPE,
    },
    "cart_lines": {"id": KEY_TYPE, "data_criacao": TIMESTAMP_NTZ_TYPE},
    "pet_owners": {"numero": KEY_TYPE, "cep": TEXT_TYPE, "bairro_morada": TEXT_TYPE},
    "animals": {"numero": KEY_TYPE},
    "stays": {
        "numero_animal": KEY_TYPE,
        "data_entrada": TIMESTAMP_NTZ_TYPE,
        "data_saida": TIMESTAMP_NTZ_TYPE,
        "id_centro": KEY_TYPE,
        "id_zona": KEY_TYPE,
    },
    "products": {
        "numero": KEY_TYPE,
        "codigo": TEXT_TYPE,
        "descricao": TEXT_TYPE,
        "id_familia": KEY_TYPE,
        "id_seccao": KEY_TYPE,
        "id_sub_familia": KEY_TYPE,
    },
    "product_groups": {"id": KEY_TYPE, "nivel": TEXT_TYPE, "descricao": TEXT_TYPE},
    "centre_prices": {
        "numero_produto": KEY_TYPE,
        "id_centro": KEY_TYPE,
        "pvp1": MONEY_TYPE,
        "pvp4": MONEY_TYPE,
    },
    "companies": {"id": KEY_TYPE, "sigla": TEXT_TYPE},
    "care_zones": {"id": KEY_TYPE, "descricao": TEXT_TYPE},
    "partner_services": {
        "id": KEY_TYPE,
        "centro": TEXT_TYPE,
        "data_criacao": TIMESTAMP_NTZ_TYPE,
        "secao": TEXT_TYPE,
        "familia": TEXT_TYPE,
    },
    ARCHIVE_TABLE: {
        "linha": KEY_TYPE,
        "arquivo": TEXT_TYPE,
        "gravado_em": TIMESTAMP_NTZ_TYPE,
        "centro": TEXT_TYPE,
        "dt_documento": TEXT_TYPE,
        "documento": TEXT_TYPE,
        "data_criacao": TEXT_TYPE,
        "id_cliente": KEY_TYPE,
        "cep_cliente": TEXT_TYPE,
        "bairro_cliente": TEXT_TYPE,
        "id_animal": KEY_TYPE,
        "secao": TEXT_TYPE,
        "familia": TEXT_TYPE,
        "sub_familia": TEXT_TYPE,
        "cod_produto": TEXT_TYPE,
        "produto": TEXT_TYPE,
        "quantidade": QUANTITY_TYPE,
        "preco_venda": MONEY_TYPE,
        "valor_venda": TEXT_TYPE,
        "pvp1": MONEY_TYPE,
        "desconto_rs": MONEY_TYPE,
        "valor_total": "decimal(32,7)",
        "data_execucao": "timestamp_ltz",
        "ano_doc": TEXT_TYPE,
        "mes_doc": TEXT_TYPE,
    },
}


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def require_columns(
    present: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    """Fail fast if a required column is missing, since Spark would silently read it as nulls."""
    present = set(present)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnError(
            f"{table_name} lacks the column(s) {', '.join(missing)}"
        )


def to_ddl(schema: Schema) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select and cast the columns of ``df`` to the table's declared schema, matching names case-insensitively."""
    schema = SCHEMAS[table_name]
    df = df.toDF(*map(str.lower, df.columns))
    require_columns(df.columns, schema, table_name)
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )

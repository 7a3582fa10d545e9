"""Billing table filters and joins shared by the extracts and audits.

The catalogue, price list and companies are broadcast when small enough. Headers, cart lines, owners and
animals grow with business volume and use shuffle joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetload.operators.joins import broadcast_if_small, skew_safe_left_join
from vetload.plans.extract.spec import DEFAULT_SPEC, ExtractSpec, is_club_product
from vetload.sources.tables import Tables

# Maps each product hierarchy level to its foreign key in the products table.
GROUP_LEVELS = {
    "secao": "id_seccao",
    "familia": "id_familia",
    "sub_familia": "id_sub_familia",
}
PRODUCT_LABEL_COLUMNS = (*GROUP_LEVELS, "cod_produto", "produto")


def valid_invoices(tables: Tables, spec: ExtractSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the headers of non-cancelled invoices, regardless of date."""
    return tables["invoice_headers"].where(spec.is_invoice()).where(spec.is_standing())


def select_product_lines(tables: Tables, spec: ExtractSpec = DEFAULT_SPEC) -> DataFrame:
    """Return product and service lines, with columns renamed to avoid collisions with header columns."""
    column_mapping = {
        "id_cabecalho": "id",
        "numero_animal": "animal_da_linha",
        "valor_total": "valor_venda",
    }
    return (
        tables["invoice_lines"]
        .where(spec.is_product_line())
        .withColumnsRenamed(column_mapping)
    )


def invoiced_lines(tables: Tables, spec: ExtractSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the product lines of valid invoices, joined to their headers."""
    return select_product_lines(tables, spec).join(valid_invoices(tables, spec), "id")


def build_product_catalogue(tables: Tables) -> DataFrame:
    """Build one row per product, with its hierarchy labels and a club price flag."""
    products = tables["products"].withColumnsRenamed(
        {"numero": "numero_produto", "codigo": "cod_produto", "descricao": "produto"}
    )
    # A composite (level, id) join key lets the three joins reuse a single scan of the groups.
    groups = broadcast_if_small(tables["product_groups"]).selectExpr(
        "struct(nivel, id)", "descricao"
    )
    for level, foreign_key in GROUP_LEVELS.items():
        join_condition = F.expr(
            f"_{level} = struct('{level}' AS nivel, {foreign_key} AS id)"
        )
        products = products.join(
            groups.toDF(f"_{level}", level), join_condition, "left"
        )
    return products.select(
        "numero_produto", *PRODUCT_LABEL_COLUMNS, is_club_product().alias("clube")
    )


def broadcast_catalogue_if_small(catalogue: DataFrame, tables: Tables) -> DataFrame:
    """Mark a subset of the catalogue for broadcast if its source tables are small enough."""
    return broadcast_if_small(catalogue, tables["products"], tables["product_groups"])


def select_services(tables: Tables, spec: ExtractSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the catalogue rows that match the service keywords."""
    return broadcast_catalogue_if_small(
        build_product_catalogue(tables).where(spec.is_service()), tables
    )


def with_prices(df: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Join each line to the price list on its product and its invoice's ``id_centro``."""
    return df.join(
        broadcast_if_small(tables["centre_prices"]),
        ["numero_produto", "id_centro"],
        how,
    )


def with_centre_code(
    df: DataFrame,
    tables: Tables,
    join_key: str = "id_empresa",
    output_col: str = "centro",
) -> DataFrame:
    """Add the code of the company referenced by ``join_key``, or null if there is no match."""
    codes = broadcast_if_small(tables["companies"]).selectExpr(
        f"id AS {join_key}", f"sigla AS {output_col}"
    )
    return df.join(codes, join_key, "left")


def with_registration_flag(
    df: DataFrame, tables: Tables, animal_col: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true if ``animal_col`` references a registered animal, otherwise null."""
    return skew_safe_left_join(
        df,
        tables["animals"].selectExpr(f"numero AS {animal_col}", f"true AS {flag_col}"),
        animal_col,
        ["id"],
    )


def with_animal_registration_flags(df: DataFrame, tables: Tables) -> DataFrame:
    """Add registration flags for the invoice's animal (``registrado``) and the line's (``registrado_na_linha``)."""
    df = with_registration_flag(df, tables, "numero_animal", "registrado")
    return with_registration_flag(df, tables, "animal_da_linha", "registrado_na_linha")


def get_execution_times(tables: Tables) -> DataFrame:
    """Return the time each cart line was recorded at the point of care, as ``data_execucao``."""
    return tables["cart_lines"].selectExpr(
        "id AS id_linha_carrinho", "data_criacao AS data_execucao"
    )


def with_execution_time(lines: DataFrame, tables: Tables) -> DataFrame:
    """Add ``data_execucao`` from the matching cart line. Many lines have no cart line and get null."""
    return skew_safe_left_join(
        lines,
        get_execution_times(tables),
        "id_linha_carrinho",
        ["id", "numero_produto"],
    )


def with_address(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the customer's postal code and neighbourhood by ``id_cliente``, or nulls if there is no match."""
    owners = tables["pet_owners"].selectExpr(
        "numero AS id_cliente", "cep AS cep_cliente", "bairro_morada AS bairro_cliente"
    )
    return skew_safe_left_join(df, owners, "id_cliente", ["data_criacao"])


def invoice_label() -> Column:
    """Return the label ``FAT <series>/<number>``, or null if any part is null."""
    return F.expr("documento || ' ' || serie || '/' || string(numero)")


def list_price() -> Column:
    """Return the club price for club products, even if it is null, and the standard price otherwise."""
    return F.expr("IF(clube, pvp4, pvp1)")


def list_value() -> Column:
    """Return list price times quantity, before discounts."""
    return F.expr("pvp1 * quantidade")


def treated_animal_id() -> Column:
    """Return the invoice's animal ID if ``registrado`` is true, otherwise the line's, even if unregistered."""
    return F.expr("IF(registrado, numero_animal, animal_da_linha)")

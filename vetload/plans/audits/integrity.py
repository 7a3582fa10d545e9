"""Row validation and referential integrity checks for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.columns import named_columns
from vetload.operators.frames import union_by_name
from vetload.operators.joins import broadcast_if_small, skew_safe_left_join
from vetload.plans.extract import billing
from vetload.plans.extract.spec import PRODUCT_LINE_TYPE
from vetload.registry import job
from vetload.sources.report_files import keep_split
from vetload.sources.schemas import SCHEMAS
from vetload.sources.tables import Source, Tables, open_tables

# Foreign keys used by the extracts, as (table, column, parent table). Each references its parent's first column.
FOREIGN_KEYS = (
    ("invoice_lines", "id_cabecalho", "invoice_headers"),
    ("invoice_lines", "numero_produto", "products"),
    ("invoice_lines", "numero_animal", "animals"),
    ("invoice_lines", "id_linha_carrinho", "cart_lines"),
    ("invoice_headers", "numero_cliente", "pet_owners"),
    ("invoice_headers", "numero_animal", "animals"),
    ("invoice_headers", "id_empresa", "companies"),
    ("invoice_headers", "id_centro", "companies"),
    ("stays", "numero_animal", "animals"),
    ("stays", "id_centro", "companies"),
    ("stays", "id_zona", "care_zones"),
)

# Failure conditions for product lines, in the order the errors are reported.
PRODUCT_LINE_CHECKS = {
    "produto": "known_product IS NULL",
    "quantidade": "quantidade IS NULL OR quantidade <= 0",
    "preco": "pv IS NULL OR pv < 0",
    "total": "valor_total IS NULL OR abs(pv * quantidade - coalesce(sub_total_descontos, 0) - valor_total) > 0.01",
}


def with_validation_errors(tables: Tables) -> DataFrame:
    """Return the invoice lines with a ``motivos`` column of comma-separated validation errors, null if valid."""
    lines = tables["invoice_lines"]
    headers = tables["invoice_headers"].selectExpr(
        "id AS id_cabecalho", "true AS known_header"
    )
    products = broadcast_if_small(tables["products"]).selectExpr(
        "numero AS numero_produto", "true AS known_product"
    )
    joined = skew_safe_left_join(lines, headers, "id_cabecalho", lines.columns).join(
        products, "numero_produto", "left"
    )

    checks = {
        name: f"tipo_linha = '{PRODUCT_LINE_TYPE}' AND ({condition})"
        for name, condition in PRODUCT_LINE_CHECKS.items()
    }
    checks = {"cabecalho": "known_header IS NULL", **checks}
    errors_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    return joined.selectExpr(
        *lines.columns, f"nullif(concat_ws(',', {errors_sql}), '') AS motivos"
    )


@job
def validate_invoice_lines(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write the raw invoice lines split into accepted and quarantined rows, and return the quarantined rows."""
    lines = with_validation_errors(open_tables(spark, source))
    routed = lines.withColumn(
        "destino", F.expr("IF(motivos IS NULL, 'aceitas', 'quarentena')")
    )
    stored = keep_split(routed, output, "linhas_validadas", by="destino")
    return stored.where("destino = 'quarentena'").drop(
        "numero_animal", "id_linha_carrinho", "destino"
    )


@job
def broken_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null keys, orphaned rows and rows on the most frequent key for each foreign key the extracts use.

    Rows are pre-aggregated by key before the join, so a hot key cannot cause skew.
    """
    tables = open_tables(spark, source)

    def check_foreign_key(table: str, column: str, parent_table: str) -> DataFrame:
        key_counts = tables[table].selectExpr(f"{column} AS key").groupBy("key").count()
        parent_keys = tables[parent_table].selectExpr(
            f"{next(iter(SCHEMAS[parent_table]))} AS key", "true AS found"
        )
        is_orphan = "key IS NOT NULL AND found IS NULL"
        return key_counts.join(parent_keys, "key", "left").selectExpr(
            f"'{table}' AS tabela",
            f"'{column}' AS coluna",
            "coalesce(sum(count), 0) AS linhas",
            "coalesce(sum(count) FILTER (WHERE key IS NULL), 0) AS nulos",
            f"coalesce(sum(count) FILTER (WHERE {is_orphan}), 0) AS orfaos",
            f"count_if({is_orphan}) AS chaves_orfas",
            "coalesce(max(count) FILTER (WHERE key IS NOT NULL), 0) AS maior_grupo",
        )

    return union_by_name(
        check_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS
    )


@job
def animal_role_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report per centre whether the animals on invoice headers and lines are registered, and how often they differ."""
    tables = open_tables(spark, source)
    # Pre-aggregate by (header animal, line animal) so placeholder animals do not skew the join to the animals table.
    animal_pairs = billing.invoiced_lines(tables).groupBy(
        "id_empresa", "numero_animal", "animal_da_linha"
    )
    animal_pairs = billing.with_animal_registration_flags(
        animal_pairs.agg(*named_columns(lines="count(*)", id="min(id)")), tables
    )
    format_status_sql = "CASE WHEN {} IS NULL THEN 'nulo' WHEN {} THEN 'conhecido' ELSE 'desconhecido' END".format
    status_columns = named_columns(
        no_cabecalho=format_status_sql("numero_animal", "registrado"),
        na_linha=format_status_sql("animal_da_linha", "registrado_na_linha"),
    )
    count_aggs = named_columns(
        linhas="sum(lines)",
        divergentes="sum(IF(numero_animal <> animal_da_linha, lines, 0))",
    )
    return (
        billing.with_centre_code(animal_pairs, tables)
        .groupBy("centro", *status_columns)
        .agg(*count_aggs)
    )

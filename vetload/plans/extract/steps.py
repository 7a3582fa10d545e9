"""Jobs that expose each extract step alongside its inputs, for tracing a result back to its source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.clock import (
    day_text,
    nearest_minute,
    period_of,
    format_year_month,
    time_text,
)
from vetload.functions.columns import named_columns
from vetload.functions.text import contains_any
from vetload.plans.extract import billing
from vetload.plans.extract.sales import (
    ServiceLineExtractor,
    extract_rows_with_line_counts,
    default_grain,
    format_timestamps,
)
from vetload.plans.extract.spec import DEFAULT_SPEC, OPEN_ENDED_SPEC, ExtractSpec
from vetload.plans.workload.preparation import with_entry_month
from vetload.registry import job
from vetload.sources.tables import Source, Tables, open_tables

LINE_COLUMNS = ("id", "numero_produto")


@job
def valid_invoices(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the headers of non-cancelled invoices, excluding those with a null status."""
    return billing.valid_invoices(open_tables(spark, source), spec)


@job
def documents_in_window(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = OPEN_ENDED_SPEC
) -> DataFrame:
    """Return headers of any type whose document date is in the window, which by default ends now."""
    return open_tables(spark, source)["invoice_headers"].where(spec.in_window())


@job
def document_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each header's label as it appears in the fact, for tracing a fact row back to its document."""
    return open_tables(spark, source)["invoice_headers"].select(
        "id", billing.invoice_label().alias("documento")
    )


@job
def document_date_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each header's document date and entry time as strings in the snapshot format."""
    formatted_columns = named_columns(
        dt_documento=day_text("data_documento"), data_criacao=time_text("data_criacao")
    )
    return open_tables(spark, source)["invoice_headers"].select(
        "id", *formatted_columns
    )


@job
def entry_minutes(spark: SparkSession, source: Source) -> DataFrame:
    """Round each header's entry time to the minute, as the variant extract does, and flag whether the month changes."""
    headers = open_tables(spark, source)["invoice_headers"]
    rounded = headers.select(
        "id", "data_criacao", nearest_minute("data_criacao").alias("minuto")
    )
    return rounded.withColumn(
        "muda_de_mes", period_of("minuto") != period_of("data_criacao")
    )


@job
def entry_months(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the reporting year and month of each valid invoice."""
    return with_entry_month(valid_invoices(spark, source, spec=spec)).select(
        "id", "data_criacao", "ano", "mes"
    )


@job
def invoices_per_period(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count valid invoices per period, using the same period labels as the report's columns."""
    by_month = (
        entry_months(spark, source, spec=spec)
        .where("ano IS NOT NULL")
        .groupBy("ano", "mes")
    )
    return by_month.agg(
        *named_columns(periodo=format_year_month("ano", "mes"), faturas="count(*)")
    )


@job
def lines_with_headers(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the product lines of valid invoices with the header's date and customer."""
    lines = billing.invoiced_lines(open_tables(spark, source), spec)
    return lines.select(
        *LINE_COLUMNS, "data_documento", "numero_cliente", "quantidade", "valor_venda"
    )


@job
def lines_with_lookups(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return invoiced lines with their centre, address and execution time. Unmatched lookups are null."""
    tables = open_tables(spark, source)
    invoices = billing.valid_invoices(tables, spec).withColumnRenamed(
        "numero_cliente", "id_cliente"
    )
    invoices = billing.with_centre_code(billing.with_address(invoices, tables), tables)
    lines = billing.with_execution_time(
        billing.select_product_lines(tables, spec), tables
    ).join(invoices, "id")
    return lines.select(
        *LINE_COLUMNS, "centro", "cep_cliente", "bairro_cliente", "data_execucao"
    )


@job
def lines_with_prices(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return invoiced lines with both of the product's list prices at the invoice's centre, or nulls if unmatched."""
    tables = open_tables(spark, source)
    lines = billing.with_prices(billing.invoiced_lines(tables, spec), tables, "left")
    return lines.select(*LINE_COLUMNS, "id_centro", "pvp1", "pvp4")


@job
def lines_with_hierarchy(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return product lines with the product's section, family, subfamily, code and name, or nulls if unmatched."""
    tables = open_tables(spark, source)
    lines = _join_catalogue(billing.select_product_lines(tables, spec), tables, "left")
    return lines.select(*LINE_COLUMNS, *billing.PRODUCT_LABEL_COLUMNS)


@job
def lines_with_animals(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return invoiced lines with the header-level and line-level animal IDs and their registration flags."""
    tables = open_tables(spark, source)
    lines = billing.with_animal_registration_flags(
        billing.invoiced_lines(tables, spec), tables
    )
    return lines.select(
        *LINE_COLUMNS,
        "numero_animal",
        "registrado",
        "animal_da_linha",
        "registrado_na_linha",
    ).fillna(False)


@job
def lines_with_fallbacks(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return invoiced lines with the fallbacks that the analyses apply for a missing animal or amount."""
    tables = open_tables(spark, source)
    invoices = billing.with_registration_flag(
        billing.valid_invoices(tables, spec), tables, "numero_animal", "registrado"
    )
    lines = (
        billing.select_product_lines(tables, spec)
        .join(invoices, "id")
        .fillna(0, "valor_venda")
    )
    return lines.select(
        *LINE_COLUMNS, billing.treated_animal_id().alias("id_animal"), "valor_venda"
    )


@job
def keyword_groups(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count the product lines in each section and family that matches the service keywords."""
    tables = open_tables(spark, source)
    product_line_counts = (
        billing.select_product_lines(tables, spec)
        .groupBy(*named_columns(numero="numero_produto"))
        .count()
    )
    unpivot_expr = "stack(2, 'secao', id_seccao, 'familia', id_familia) AS (nivel, id)"
    group_line_counts = product_line_counts.join(
        tables["products"], "numero"
    ).selectExpr(unpivot_expr, "count")

    is_section = (F.col("nivel") == "secao") & contains_any("descricao", spec.sections)
    is_family = (F.col("nivel") == "familia") & contains_any("descricao", spec.families)
    matched_groups = (
        tables["product_groups"]
        .where(is_section | is_family)
        .join(group_line_counts, ["nivel", "id"], "left")
    )
    return matched_groups.groupBy("nivel", "id", "descricao").agg(
        *named_columns(linhas="coalesce(sum(count), 0)")
    )


@job
def service_lines(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return product lines whose section or family matches a keyword. A line that matches both appears once."""
    tables = open_tables(spark, source)
    lines = billing.select_product_lines(tables, spec).join(
        billing.select_services(tables, spec), "numero_produto", "left_semi"
    )
    return lines.select(*LINE_COLUMNS, "quantidade", "valor_venda")


@job
def price_tiers(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return priced lines with the applicable list price: the club price for club products, otherwise the standard one."""
    tables = open_tables(spark, source)
    lines = _join_catalogue(
        billing.with_prices(billing.invoiced_lines(tables, spec), tables),
        tables,
        "inner",
    )
    return lines.select(
        *LINE_COLUMNS, "quantidade", "clube", billing.list_price().alias("pvp1")
    )


@job
def list_values(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return priced lines with their value at list price, before discounts."""
    return (
        price_tiers(spark, source, spec=spec)
        .drop("clube")
        .withColumn("valor_total", billing.list_value())
    )


@job
def qualifying_lines(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the 20-column extract before deduplication, with one row per invoice line."""
    extractor = ServiceLineExtractor(open_tables(spark, source), spec)
    return format_timestamps(extractor.in_full(extractor.identities(default_grain())))


@job
def merged_rows(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each deduplicated extract row with the number of invoice lines it represents."""
    fact = extract_rows_with_line_counts(open_tables(spark, source), spec)
    return fact.select(
        "centro",
        "documento",
        "data_criacao",
        "id_animal",
        "cod_produto",
        "valor_venda",
        "linhas",
    )


def _join_catalogue(lines: DataFrame, tables: Tables, how: str) -> DataFrame:
    return lines.join(
        billing.broadcast_catalogue_if_small(
            billing.build_product_catalogue(tables), tables
        ),
        "numero_produto",
        how,
    )

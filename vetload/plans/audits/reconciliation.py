"""Reconciliation audits for lines that the extract filters out, deduplicates or leaves without hours."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.columns import money_sum_sql, named_columns
from vetload.operators.frames import union_by_name
from vetload.operators.joins import (
    broadcast_if_small,
    join_group_aggregates,
    skew_safe_left_join,
)
from vetload.plans.extract import billing, sales
from vetload.plans.extract.spec import DEFAULT_SPEC, ExtractSpec
from vetload.plans.workload.monthly import compute_monthly_totals, filter_reportable
from vetload.plans.workload.preparation import prepare_fact
from vetload.plans.workload.rules import (
    DEFAULT_RULES,
    UNCLASSIFIED,
    RuleSet,
    service_class,
)
from vetload.registry import job
from vetload.sources.tables import Source, open_tables

# Possible outcomes for a raw invoice line, in the order the extract applies its rules.
FUNNEL_STAGES = (
    "cabecalho",
    "tipo_linha",
    "documento",
    "estado",
    "data",
    "preco",
    "servico",
    "repetida",
    "extraida",
)


@job
def extract_funnel(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count raw invoice lines by the first extract rule that drops them, or as extracted if none does."""
    tables = open_tables(spark, source)
    # Evaluate the header checks before the join so it carries only the first failure, not the checked columns.
    header_failure = _first_failed_condition(
        documento=spec.is_invoice(), estado=spec.is_standing(), data=spec.in_window()
    )
    header_columns = named_columns(
        id_cabecalho="id", has_header="true", header_fault=header_failure
    )
    headers = tables["invoice_headers"].select("id_centro", *header_columns)
    prices = broadcast_if_small(tables["centre_prices"]).selectExpr(
        "numero_produto", "id_centro", "true AS priced"
    )
    services = billing.select_services(tables, spec).selectExpr(
        "numero_produto", "true AS is_service"
    )

    lines = skew_safe_left_join(
        tables["invoice_lines"],
        headers,
        "id_cabecalho",
        ["numero_produto", "id_linha_carrinho"],
    )
    lines = lines.join(prices, ["numero_produto", "id_centro"], "left").join(
        services, "numero_produto", "left"
    )
    stage = F.coalesce(
        _first_failed_condition(
            cabecalho=F.col("has_header"), tipo_linha=spec.is_product_line()
        ),
        "header_fault",
        _first_failed_condition(preco=F.col("priced"), servico=F.col("is_service")),
        F.lit("repetida"),
    )
    # Count all passing lines as duplicates first, then move the extract's row count to the extracted stage.
    extracted_count = (
        sales.ServiceLineExtractor(tables, spec)
        .identities(sales.default_grain())
        .distinct()
        .groupBy()
        .count()
    )
    stage_counts = [
        lines.groupBy(stage.alias("etapa")).count(),
        extracted_count.selectExpr(
            "stack(2, 'repetida', -count, 'extraida', count) AS (etapa, count)"
        ),
        spark.range(1).select(
            *named_columns(etapa=F.explode(F.lit(list(FUNNEL_STAGES))), count="0")
        ),
    ]
    stage_order = F.array_position(F.lit(list(FUNNEL_STAGES)), F.col("etapa")).cast(
        "int"
    )
    return (
        union_by_name(stage_counts)
        .groupBy(stage_order.alias("ordem"), "etapa")
        .agg(*named_columns(linhas="sum(count)"))
    )


@job
def unpriced_services(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Summarise billed services that the extract drops because the product has no price row at that centre."""
    tables = open_tables(spark, source)
    lines = billing.select_product_lines(tables, spec).where("id IS NOT NULL")
    lines = lines.join(billing.select_services(tables, spec), "numero_produto")
    # With a plain join, the distinct count would reuse its partitioning, preventing a skewed invoice from being split.
    billed = join_group_aggregates(
        lines, billing.valid_invoices(tables, spec).where(spec.in_window()), ["id"]
    )
    aggregations = named_columns(
        linhas="count(*)",
        faturas="count(DISTINCT id)",
        valor_venda=money_sum_sql("valor_venda"),
        ultima="max(data_documento)",
    )
    unpriced = billing.with_prices(billed, tables, "left_anti")
    return unpriced.groupBy("numero_produto", "id_centro", "cod_produto").agg(
        *aggregations
    )


@job
def merged_lines_audit(
    spark: SparkSession,
    source: Source,
    *,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Report the lines and standard hours lost to the extract's deduplication."""
    fact = prepare_fact(
        sales.extract_rows_with_line_counts(open_tables(spark, source), spec), rules
    )
    totals = compute_monthly_totals(
        fact, horas_perdidas="double(sum(hora * (linhas - 1)))", linhas="sum(linhas)"
    )
    columns = (
        "classificacao",
        "centro",
        "periodo",
        "linhas",
        "contagem",
        "horas_perdidas",
    )
    return filter_reportable(totals).where("linhas > contagem").selectExpr(*columns)


@job
def extract_variant_comparison(
    spark: SparkSession,
    source: Source,
    *,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Compare the monthly workload between the default and variant extracts.

    The billing tables are joined only once, covering the lines selected by either extract.
    """
    variant_spec = spec.variant()
    extractor = sales.ServiceLineExtractor(
        open_tables(spark, source), replace(variant_spec, end=spec.end)
    )

    def if_variant(variant_value: Column, default_value: Column) -> Column:
        return F.call_function("if", "variante", variant_value, default_value)

    tagged_lines = extractor.timed().withColumn(
        "variante", F.expr("explode(array(false, true))")
    )
    lines_in_window = tagged_lines.where(
        if_variant(variant_spec.in_window(), spec.in_window())
    )
    variant_grain = sales.variant_grain()
    grain = {
        name: if_variant(variant_grain[name], default)
        for name, default in sales.default_grain().items()
    }
    fact = extractor.as_fact(
        lines_in_window.withColumns(grain)
        .selectExpr(*sales.DEDUP_COLUMNS, "variante")
        .distinct()
    )
    totals = compute_monthly_totals(
        prepare_fact(fact.where(F.col("variante") | spec.is_service()), rules),
        contagem_variante="count_if(variante)",
        horas_variante="sum(IF(variante, hora, 0))",
    )
    return filter_reportable(totals).selectExpr(
        "classificacao",
        "centro",
        "periodo",
        "contagem - contagem_variante AS contagem",
        "double(horas - horas_variante) AS total_horas",
        "contagem_variante",
        "double(horas_variante) AS horas_variante",
    )


@job
def unclassified_services(
    spark: SparkSession,
    source: Source,
    *,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Summarise extracted section/family pairs that match no class rule, with their case-insensitive classification."""
    is_unclassified = service_class(rules) == UNCLASSIFIED
    fact = sales.extract_sales_rows(
        open_tables(spark, source), spec, only=is_unclassified
    )
    aggregations = named_columns(
        linhas="count(*)",
        produtos="count(DISTINCT cod_produto)",
        valor_venda=money_sum_sql("valor_venda"),
    )
    totals = fact.groupBy("secao", "familia").agg(*aggregations)
    return totals.withColumn("classe_sem_caixa", service_class(rules, ignore_case=True))


def _first_failed_condition(**conditions: Column) -> Column:
    """Return the name of the first condition that is false or null, or null if all are true."""
    return F.coalesce(
        *(
            F.when(condition, None).otherwise(name)
            for name, condition in conditions.items()
        )
    )

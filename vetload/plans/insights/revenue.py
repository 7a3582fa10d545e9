"""Revenue metrics relative to workload and list prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetload.functions.columns import money_sum_sql, named_columns
from vetload.plans.extract.spec import DEFAULT_SPEC, ExtractSpec, is_club_product
from vetload.plans.workload.monthly import compute_monthly_totals, filter_reportable
from vetload.plans.workload.preparation import extract_prepared_rows, reported_rows
from vetload.plans.workload.rules import DEFAULT_RULES, RuleSet
from vetload.registry import job
from vetload.sources.tables import Source, open_tables


@job
def revenue_per_standard_hour(
    spark: SparkSession,
    source: Source,
    *,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Compute revenue, discounts, list value and revenue per standard hour by class, centre and month."""
    money_aggs = {
        "receita": money_sum_sql("valor_venda"),
        "descontos": money_sum_sql("desconto_rs"),
        "valor_tabela": money_sum_sql("valor_total", scale=7),
    }
    totals = filter_reportable(
        compute_monthly_totals(
            extract_prepared_rows(open_tables(spark, source), spec, rules), **money_aggs
        )
    )
    revenue_per_hour = "try_divide(double(receita), horas) AS receita_por_hora"
    return totals.selectExpr(
        "classificacao",
        "centro",
        "periodo",
        *money_aggs,
        "double(horas) AS total_horas",
        revenue_per_hour,
    )


@job
def club_price_realisation(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the share of list price charged per centre and year, for club and non-club products.

    Only rows with a positive list value are comparable, so the sums exclude all other rows.
    """
    rows = reported_rows(open_tables(spark, source), spec).selectExpr(
        "*", "valor_total > 0 AS comparable"
    )
    totals = rows.groupBy("centro", "ano", is_club_product().alias("clube")).agg(
        *named_columns(
            linhas="count(*)",
            comparaveis="count_if(comparable)",
            valor_tabela=money_sum_sql("IF(comparable, valor_total, NULL)", scale=7),
            receita=money_sum_sql("IF(comparable, valor_venda, NULL)"),
            abaixo="count_if(comparable AND valor_venda < valor_total)",
        )
    )
    return totals.selectExpr(
        "*", "try_divide(double(receita), valor_tabela) AS realizacao"
    )

"""Jobs that compute individual workload report tables directly from the billing tables, without publishing them."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from vetload.functions.columns import named_columns
from vetload.operators.matrices import to_matrix
from vetload.plans.extract.sales import extract_sales_rows
from vetload.plans.extract.spec import DEFAULT_SPEC, ExtractSpec
from vetload.plans.workload import monthly
from vetload.plans.workload.preparation import prepare_fact, extract_prepared_rows
from vetload.plans.workload.rules import DEFAULT_RULES, RuleSet, service_class
from vetload.registry import job
from vetload.sources.tables import Source, open_tables
from vetload.workspace import materialize


@job
def class_services(
    spark: SparkSession,
    source: Source,
    *,
    name: str = "Clinica",
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Return the services in class ``name`` with their standard hours: the detail rows for that class's matrices."""
    prepared_df = prepare_fact(
        extract_sales_rows(
            open_tables(spark, source), spec, only=service_class(rules) == name
        ),
        rules,
    )
    return prepared_df.select(
        "centro", "documento", "data_criacao", "cod_produto", "classificacao", "hora"
    )


@job
def hours_in_use(
    spark: SparkSession,
    source: Source,
    *,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Return the standard hours assigned to each section, family and centre, with row counts."""
    prepared_df = extract_prepared_rows(open_tables(spark, source), spec, rules)
    return prepared_df.groupBy(
        "classificacao", "secao", "familia", "centro", "hora"
    ).agg(*named_columns(contagem="count(*)"))


@job
def mean_hours_by_class(
    spark: SparkSession,
    source: Source,
    *,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Return the row count and mean standard hours per class, including rows with a null centre or date."""
    return monthly.summarize_by_class(
        monthly.compute_monthly_totals(
            extract_prepared_rows(open_tables(spark, source), spec, rules)
        )
    )


@job
def monthly_workload(
    spark: SparkSession,
    source: Source,
    *,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Return service counts and standard hours per centre and month for all classes, sorted by period and centre."""
    prepared_df = extract_prepared_rows(open_tables(spark, source), spec, rules)
    return (
        monthly.aggregate_by_centre_and_month(prepared_df)
        .drop("medida")
        .orderBy(*monthly.PERIOD_SORT_COLUMNS)
    )


@job
def monthly_counts(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the service count per centre and month, sorted by period and centre."""
    return monthly_workload(spark, source, spec=spec).select(
        "centro", "ano", "mes", "contagem", "periodo"
    )


@job
def monthly_hours(
    spark: SparkSession,
    source: Source,
    *,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Return the standard hours per centre and month, sorted by period and centre."""
    totals_df = monthly_workload(spark, source, spec=spec, rules=rules)
    return totals_df.select("centro", "ano", "mes", "total_horas", "periodo")


@job
def class_reports(
    spark: SparkSession,
    source: Source,
    *,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Return the long-format report for all classes, sorted by class, period and centre."""
    totals_df = monthly.compute_monthly_totals(
        extract_prepared_rows(open_tables(spark, source), spec, rules)
    )
    return monthly.build_monthly_report(totals_df).orderBy(
        "classificacao", *monthly.PERIOD_SORT_COLUMNS
    )


@job
def period_matrix(
    spark: SparkSession,
    source: Source,
    *,
    measure: Literal["contagem", "horas"] = "contagem",
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Pivot a measure to one row per centre and one column per month with data, filling missing values with 0."""
    totals_df = monthly.compute_monthly_totals(
        extract_prepared_rows(open_tables(spark, source), spec, rules)
    )
    return to_matrix(
        materialize(monthly.filter_reportable(totals_df)), measure
    ).orderBy("centro")

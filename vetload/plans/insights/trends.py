"""Pivots, subtotals, trends and rule set comparisons for the monthly workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetload.functions.clock import format_year_month
from vetload.functions.columns import named_columns
from vetload.operators.joins import join_group_aggregates
from vetload.operators.subtotals import cube_distinct_counts
from vetload.plans.extract.sales import extract_variant_rows
from vetload.plans.extract.spec import DEFAULT_SPEC, ExtractSpec
from vetload.plans.workload.monthly import compute_monthly_totals, filter_reportable
from vetload.plans.workload.preparation import extract_prepared_rows, reported_rows
from vetload.plans.workload.rules import (
    CONSULTATION_FAMILIES,
    DEFAULT_RULES,
    Rule,
    RuleSet,
    classify,
)
from vetload.registry import job
from vetload.sources.tables import Source, open_tables
from vetload.workspace import materialize

# Alternative rule set to compare with the default: all cardiology is one class, and anaesthesia counts as surgery.
PROPOSED_RULES = RuleSet(
    classes=(
        Rule("Cardiologia", sections=["Cardiologia"]),
        Rule("Imagem", sections=["Imagem"]),
        Rule("Bloco Cirurgico", sections=["Anestesia"]),
        Rule("Bloco Cirurgico", families=["Cirurgia"]),
        Rule("Clinica", families=["Retorno", "Consulta"]),
    ),
    hours=(
        Rule(1.50, classes=["Cardiologia"], families=CONSULTATION_FAMILIES),
        Rule(0.75, classes=["Cardiologia"]),
        Rule(0.50, classes=["Imagem"], centres=["RB"]),
        Rule(0.67, classes=["Imagem"]),
        Rule(3.00, classes=["Bloco Cirurgico"]),
        Rule(1.00, classes=["Clinica"]),
    ),
)


@job
def workload_year_matrix(
    spark: SparkSession,
    source: Source,
    *,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Pivot standard hours into one row per class, centre and year, with a column for each month."""
    month_aggs = {
        f"m{month:02d}": f"double(sum(IF(mes = {month}, hora, 0.00)))"
        for month in range(1, 13)
    }
    by_year = reported_rows(open_tables(spark, source), spec, rules).groupBy(
        "classificacao", "centro", "ano"
    )
    return by_year.agg(*named_columns(**month_aggs, total_horas="double(sum(hora))"))


@job
def workload_rollup(
    spark: SparkSession,
    source: Source,
    *,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Cube service counts, hours and distinct animals by class, centre and year. A null dimension means all values."""
    dimensions = "classificacao", "centro", "ano"
    rows = reported_rows(open_tables(spark, source), spec, rules)
    per_animal = rows.groupBy(*dimensions, "id_animal").agg(
        *named_columns(contagem="count(*)", horas="sum(hora)")
    )
    per_animal = materialize(per_animal)
    base_totals = per_animal.groupBy(*dimensions).agg(
        *named_columns(contagem="sum(contagem)", horas="sum(horas)")
    )
    cube_totals = base_totals.cube(*dimensions).agg(
        *named_columns(contagem="sum(contagem)", total_horas="double(sum(horas))")
    )
    animal_counts = cube_distinct_counts(
        per_animal, dimensions, "id_animal"
    ).withColumnRenamed("members", "animais")
    subtotals = join_group_aggregates(
        cube_totals, animal_counts, dimensions, "left"
    ).fillna(0, "animais")
    # This window is unpartitioned, but it only processes the subtotal rows.
    grand_total = "max(IF(classificacao IS NULL AND centro IS NULL AND ano IS NULL, total_horas, NULL)) OVER ()"
    return subtotals.selectExpr("*", f"try_divide(total_horas, {grand_total}) AS quota")


@job
def workload_trends(
    spark: SparkSession,
    source: Source,
    *,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Compute monthly hours with prior-month and prior-year values, a three-month moving average and year-to-date totals.

    Every month in the extract window gets a row, so a month without activity counts as 0 instead of being skipped.
    """
    first_month, last_month = (
        bound.year * 12 + bound.month - 1 for bound in (spec.start, spec.last_moment)
    )
    totals = filter_reportable(
        compute_monthly_totals(
            extract_prepared_rows(open_tables(spark, source), spec, rules)
        )
    )
    totals = totals.selectExpr("*", "ano * 12 + mes - 1 AS month").where(
        f"month BETWEEN {first_month} AND {last_month}"
    )
    hours_by_month = named_columns(
        hours="map_from_entries(collect_list((month, horas)))"
    )
    series = totals.groupBy("classificacao", "centro").agg(*hours_by_month)
    dense_series = series.selectExpr(
        "*", f"explode(sequence({first_month}, {last_month})) AS month"
    ).selectExpr(
        "* EXCEPT (hours)",
        "month div 12 AS ano",
        "month % 12 + 1 AS mes",
        "coalesce(hours[month], 0) AS horas",
    )

    series_window = "PARTITION BY classificacao, centro ORDER BY month"
    return dense_series.select(
        "classificacao",
        "centro",
        *named_columns(
            periodo=format_year_month("ano", "mes"),
            total_horas="double(horas)",
            horas_mes_anterior=f"double(lag(horas) OVER ({series_window}))",
            horas_ano_anterior=f"double(lag(horas, 12) OVER ({series_window}))",
            razao_anual=f"try_divide(double(horas), lag(horas, 12) OVER ({series_window}))",
            media_3m=f"avg(double(horas)) OVER ({series_window} ROWS 2 PRECEDING)",
            acumulado_ano="double(sum(horas) OVER (PARTITION BY classificacao, centro, ano ORDER BY month))",
        ),
    )


@job
def workload_custom_rules(
    spark: SparkSession,
    source: Source,
    *,
    rules: RuleSet = PROPOSED_RULES,
    spec: ExtractSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Show how the variant extract's rows and hours would be reclassified if ``rules`` replaced the default rules."""
    rows = extract_variant_rows(open_tables(spark, source), spec).where(
        "centro IS NOT NULL"
    )
    baseline = classify(rows).withColumnsRenamed(
        {"classificacao": "classe_atual", "hora": "hora_atual"}
    )
    by_class_change = classify(baseline, rules).groupBy(
        "centro", "classe_atual", *named_columns(classe_nova="classificacao")
    )
    return by_class_change.agg(
        *named_columns(
            contagem="count(*)",
            horas_atuais="double(sum(hora_atual))",
            horas_novas="double(sum(hora))",
        )
    )

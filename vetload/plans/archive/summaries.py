"""Summarize saved snapshots by service class, standard hours and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.columns import named_columns
from vetload.functions.text import trimmed
from vetload.plans.archive.selection import open_archive, select_snapshot
from vetload.plans.workload.monthly import (
    PERIOD_SORT_COLUMNS,
    aggregate_by_centre_and_month,
)
from vetload.plans.workload.preparation import with_entry_month
from vetload.plans.workload.publishing import with_table_names
from vetload.plans.workload.rules import DEFAULT_RULES, RuleSet, classify
from vetload.registry import job
from vetload.sources.tables import Source


@job
def classify_sales(
    spark: SparkSession, source: Source, *, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Return each archived row's service class and standard hours, with the labels used to classify it."""
    classified = classify(open_archive(spark, source), rules)
    centre_sql = "centro" if "centro" in classified.columns else "'' AS centro"
    return classified.selectExpr(
        "linha", centre_sql, "secao", "familia", "classificacao", "hora"
    )


@job
def rule_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each archived row's section, family and centre normalized for rule matching: trimmed, nulls as empty."""
    label_columns = "secao", "familia", "centro"
    return open_archive(spark, source, *label_columns).select(
        "linha", *(trimmed(name).alias(name) for name in label_columns)
    )


@job
def distinct_classes(
    spark: SparkSession, source: Source, *, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct service classes in the archive, sorted by name."""
    classes = classify(open_archive(spark, source), rules).select("classificacao")
    return classes.dropna().distinct().orderBy("classificacao")


@job
def class_distribution(
    spark: SparkSession, source: Source, *, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Return the row count and mean hours per snapshot and class, ranked by count and by name."""
    grouped = classify(open_archive(spark, source), rules).groupBy(
        "arquivo", "classificacao"
    )
    return grouped.agg(
        *named_columns(contagem="count(*)", media_horas="double(sum(hora)) / count(*)")
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY arquivo ORDER BY contagem DESC, classificacao) AS posicao",
        "row_number() OVER (PARTITION BY arquivo ORDER BY classificacao) AS ordem_alfabetica",
    )


@job
def hours_summary(
    spark: SparkSession, source: Source, *, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Summarize standard hours per snapshot, including those a monthly report excludes for a null centre or date."""
    classified = with_entry_month(
        classify(open_archive(spark, source, "centro"), rules)
    )
    row_counts = classified.groupBy(
        "arquivo", "hora", *named_columns(fora="centro IS NULL OR data_criacao IS NULL")
    ).count()
    return row_counts.groupBy("arquivo").agg(
        *named_columns(
            linhas="sum(count)",
            valores_distintos="bigint(size(collect_set(hora)))",
            media_horas="double(sum(hora * count)) / sum(count)",
            total_horas="double(sum(hora * count))",
            linhas_fora="sum(IF(fora, count, 0))",
            horas_fora="double(sum(IF(fora, hora * count, 0)))",
        )
    )


@job
def monthly_measure_fallback(
    spark: SparkSession,
    source: Source,
    *,
    centre: str | None = None,
    measure: str | None = None,
) -> DataFrame:
    """Aggregate the newest snapshot, unclassified, by centre and month, summing ``measure`` or an inferred column."""
    fact = with_entry_month(select_snapshot(open_archive(spark, source)))
    # The aggregate has only one row per centre and month, so an unpartitioned window is safe.
    row_number_sql = (
        f"row_number() OVER (ORDER BY {', '.join(PERIOD_SORT_COLUMNS)}) AS ordem"
    )
    return aggregate_by_centre_and_month(fact, centre, measure).selectExpr(
        "*", row_number_sql
    )


@job
def preclassified_report(
    spark: SparkSession,
    source: Source,
    *,
    class_column: str = "secao",
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Return totals and table names per class for the newest snapshot, using the classes in ``class_column``.

    ``colide`` flags classes with colliding table names, which are rejected at publish time.
    """
    fact = select_snapshot(open_archive(spark, source, class_column)).withColumn(
        "classificacao", F.col(class_column)
    )
    grouped = classify(fact.where("classificacao IS NOT NULL"), rules).groupBy(
        "classificacao"
    )
    return with_table_names(
        grouped.agg(
            *named_columns(contagem="count(*)", total_horas="double(sum(hora))")
        )
    )


@job
def report_table_names(
    spark: SparkSession, source: Source, *, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Return the table names the archive's classes would be published under, as a dry run of a rule set."""
    return with_table_names(distinct_classes(spark, source, rules=rules))

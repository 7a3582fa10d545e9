"""Prepare the sales fact table for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.clock import to_local_time
from vetload.functions.parsing import read_time
from vetload.plans.extract.sales import (
    default_grain,
    extract_sales_rows,
    build_typed_extract,
    format_timestamps,
)
from vetload.plans.extract.spec import DEFAULT_SPEC, ExtractSpec
from vetload.plans.workload.rules import DEFAULT_RULES, RuleSet, classify, service_class
from vetload.registry import job
from vetload.sources.schemas import require_columns
from vetload.sources.tables import Source, Tables, open_tables

# The hospitals' local time zone.
LOCAL_ZONE = "-03:00"


def with_entry_month(fact: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Convert ``data_criacao`` from any type to a local timestamp and add its year (``ano``) and month (``mes``)."""
    require_columns(fact.columns, ["data_criacao"], "The sales fact")
    match dict(fact.dtypes)["data_criacao"]:
        case "string":
            entry_ts = read_time("data_criacao")
        case "timestamp":
            entry_ts = to_local_time("data_criacao", time_zone)
        case _:
            entry_ts = F.expr("CAST(data_criacao AS timestamp_ntz)")
    typed_df = fact.withColumn("data_criacao", entry_ts)
    return typed_df.withColumns(
        {"ano": F.year("data_criacao"), "mes": F.month("data_criacao")}
    )


def prepare_fact(fact: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Add the class, entry year and month, and hours to every row, and fill null sale amounts with 0.

    Drops no rows and requires no shuffle. A fact table that already has ``hora`` is returned unchanged.
    """
    if "hora" in fact.columns:
        return fact
    prepared_df = with_entry_month(classify(fact, rules))
    if "valor_venda" in fact.columns:
        prepared_df = prepared_df.fillna(0, "valor_venda")
    return prepared_df.selectExpr("* EXCEPT (hora)", "hora")


def ensure_report_columns(fact: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Apply ``prepare_fact``, and add any missing class or month columns even if ``hora`` already exists."""
    fact = prepare_fact(fact, rules)
    if "classificacao" not in fact.columns:
        require_columns(fact.columns, ["secao", "familia"], "The sales fact")
        fact = fact.withColumn("classificacao", service_class(rules))
    return fact if {"ano", "mes"} <= set(fact.columns) else with_entry_month(fact)


def extract_prepared_rows(
    tables: Tables, spec: ExtractSpec = DEFAULT_SPEC, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Return the same rows as ``prepare_sales``, with all date columns typed and without the address."""
    return prepare_fact(extract_sales_rows(tables, spec), rules)


def reported_rows(
    tables: Tables, spec: ExtractSpec = DEFAULT_SPEC, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Return the prepared rows included in reports: those with a non-null centre and entry timestamp."""
    return extract_prepared_rows(tables, spec, rules).where(
        "centro IS NOT NULL AND data_criacao IS NOT NULL"
    )


@job
def prepare_sales(
    spark: SparkSession,
    source: Source,
    *,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Return the sales extract with a typed entry timestamp, its year and month, service class and standard hours."""
    fact = build_typed_extract(open_tables(spark, source), spec, default_grain())
    return prepare_fact(format_timestamps(fact, ["data_execucao"]), rules)

"""Staffing demand per team, by time and by service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetload.functions.columns import named_columns
from vetload.plans.extract.spec import DEFAULT_SPEC, ExtractSpec
from vetload.plans.workload.preparation import extract_prepared_rows, reported_rows
from vetload.plans.workload.rules import DEFAULT_RULES, RuleSet
from vetload.registry import job
from vetload.sources.tables import Source, Tables, open_tables

TEAM_KEYS = ("classificacao", "centro")


def compute_daily_totals(
    tables: Tables, keys: tuple[str, ...], spec: ExtractSpec, rules: RuleSet
) -> DataFrame:
    """Compute the row count (``contagem``) and exact hours (``horas``) per key and creation date, omitting empty days."""
    grouped = reported_rows(tables, spec, rules).groupBy(
        *keys, *named_columns(dia="date(data_criacao)")
    )
    return grouped.agg(*named_columns(contagem="count(*)", horas="sum(hora)"))


@job
def workload_by_weekday_hour(
    spark: SparkSession,
    source: Source,
    *,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate services by weekday (1 is Monday) and hour of execution, or of creation if missing, for shift planning."""
    rows = extract_prepared_rows(open_tables(spark, source), spec, rules)
    timestamped = rows.selectExpr(
        "*", "coalesce(data_execucao, data_criacao) AS momento"
    )
    timestamped = timestamped.where("centro IS NOT NULL AND momento IS NOT NULL")
    by_time_slot = timestamped.groupBy(
        *TEAM_KEYS,
        *named_columns(dia_semana="weekday(momento) + 1", hora_dia="hour(momento)"),
    )
    agg_exprs = named_columns(
        contagem="count(*)",
        total_horas="double(sum(hora))",
        sem_execucao="count_if(data_execucao IS NULL)",
    )
    return by_time_slot.agg(*agg_exprs)


@job
def daily_load_profile(
    spark: SparkSession,
    source: Source,
    *,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Compute the mean, median, p95 and peak daily standard hours per class and centre, for team sizing."""
    # Each team has one value per day, so the number of days bounds the memory used by the exact percentiles.
    by_team = compute_daily_totals(
        open_tables(spark, source), TEAM_KEYS, spec, rules
    ).groupBy(*TEAM_KEYS)
    return by_team.agg(
        *named_columns(
            dias="count(*)",
            media="double(sum(horas)) / count(*)",
            mediana="percentile(horas, 0.5)",
            p95="percentile(horas, 0.95)",
            pico="double(max(horas))",
            dia_pico="min_by(dia, (-horas, dia))",
        )
    )


@job
def top_services(
    spark: SparkSession,
    source: Source,
    *,
    count: int = 10,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Return the top services by standard hours in each class and centre, with their share of those hours."""
    rows = extract_prepared_rows(open_tables(spark, source), spec, rules).dropna(
        subset=["centro", "cod_produto"]
    )
    service_totals = rows.groupBy(*TEAM_KEYS, "cod_produto").agg(
        *named_columns(contagem="count(*)", horas="sum(hora)")
    )
    # After aggregation each team has one row per product code, so the catalogue size bounds each window partition.
    team_window = "PARTITION BY classificacao, centro"
    return service_totals.selectExpr(
        *TEAM_KEYS,
        f"row_number() OVER ({team_window} ORDER BY horas DESC, contagem DESC, cod_produto) AS posicao",
        "cod_produto",
        "contagem",
        "double(horas) AS total_horas",
        f"try_divide(double(horas), sum(horas) OVER ({team_window})) AS quota",
    ).where(f"posicao <= {count:d}")

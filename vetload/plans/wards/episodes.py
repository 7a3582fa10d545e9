"""Hospital care episodes, readmission rates and inpatient workload."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.clock import period_of
from vetload.functions.columns import named_columns
from vetload.operators.intervals import flag_covered, merge_intervals
from vetload.plans.extract.spec import DEFAULT_SPEC, ExtractSpec
from vetload.plans.wards.stays import (
    INTENSIVE_CARE,
    GENERAL_CARE,
    DEFAULT_CARE_RULE,
    IntensiveCareRule,
    get_labelled_stays,
)
from vetload.plans.workload.monthly import (
    REPORT_KEYS,
    compute_monthly_totals,
    filter_reportable,
)
from vetload.plans.workload.preparation import reported_rows
from vetload.plans.workload.rules import DEFAULT_RULES, RuleSet
from vetload.registry import job
from vetload.sources.tables import Source, open_tables

TRANSFER_HOURS = 6
OUTPATIENT = "Externo"


@job
def care_episodes(
    spark: SparkSession,
    source: Source,
    *,
    transfer_hours: float = TRANSFER_HOURS,
    care: IntensiveCareRule = DEFAULT_CARE_RULE,
) -> DataFrame:
    """Merge each animal's stays into episodes, treating gaps of up to ``transfer_hours`` as transfers.

    An episode is attributed to the centre of its first stay. Its end is null while any of its stays is open.
    """
    stays = get_labelled_stays(open_tables(spark, source), care).dropna(
        subset=["numero_animal", "data_entrada"]
    )
    valid_stays = stays.where(
        "data_saida IS NULL OR data_saida >= data_entrada"
    ).distinct()
    intervals = valid_stays.selectExpr(
        "numero_animal",
        "data_entrada AS inicio",
        "data_saida AS fim",
        "1 AS estadias",
        f"tipo_zona = '{INTENSIVE_CARE}' AS teve_uti",
        "struct(data_entrada, unidade IS NULL, unidade) AS admission",
    )
    measures = {"estadias": "sum", "teve_uti": "max", "admission": "min"}
    episodes = merge_intervals(
        intervals,
        ["numero_animal"],
        "inicio",
        "fim",
        timedelta(hours=transfer_hours),
        measures,
    )
    return episodes.selectExpr("* EXCEPT (admission)", "admission.unidade")


@job
def readmission_rates(
    spark: SparkSession,
    source: Source,
    *,
    within_days: int = 30,
    transfer_hours: float = TRANSFER_HOURS,
    care: IntensiveCareRule = DEFAULT_CARE_RULE,
) -> DataFrame:
    """Compute the share of discharges followed by a readmission to any centre within ``within_days``, excluding transfers."""
    episodes = care_episodes(spark, source, transfer_hours=transfer_hours, care=care)
    # Episodes are hours apart, so the time range bounds the size of each animal's window partition.
    with_next_admission = episodes.selectExpr(
        "*", "lead(inicio) OVER (PARTITION BY numero_animal ORDER BY inicio) AS back"
    )
    discharges = with_next_admission.where("fim IS NOT NULL").groupBy(
        "unidade", "teve_uti", period_of("fim").alias("periodo")
    )
    agg_exprs = named_columns(
        altas="count(*)",
        reinternacoes=f"count_if(back <= fim + INTERVAL {within_days:d} DAYS)",
    )
    return discharges.agg(*agg_exprs).selectExpr("*", "reinternacoes / altas AS taxa")


@job
def inpatient_workload(
    spark: SparkSession,
    source: Source,
    *,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
    care: IntensiveCareRule = DEFAULT_CARE_RULE,
) -> DataFrame:
    """Split the monthly workload by care setting at the time of service: intensive care, general care or outpatient."""
    tables = open_tables(spark, source)
    rows = reported_rows(tables, spec, rules).selectExpr(
        *REPORT_KEYS,
        "hora",
        "id_animal AS numero_animal",
        "coalesce(data_execucao, data_criacao) AS momento",
    )
    # Pre-aggregate services with the same timestamp, so even a very large invoice reduces to a few rows.
    flagged = flag_covered(
        compute_monthly_totals(rows, "numero_animal", "momento"),
        get_labelled_stays(tables, care),
        key="numero_animal",
        at="momento",
        start="data_entrada",
        end="data_saida",
        flags={"intensive": f"tipo_zona = '{INTENSIVE_CARE}'", "admitted": "true"},
    )
    care_setting = (
        F.when(F.col("intensive"), INTENSIVE_CARE)
        .when(F.col("admitted"), GENERAL_CARE)
        .otherwise(OUTPATIENT)
    )
    totals = flagged.groupBy(*REPORT_KEYS, care_setting.alias("contexto")).agg(
        *named_columns(contagem="sum(contagem)", total_horas="double(sum(horas))")
    )
    return filter_reportable(totals).select(
        "classificacao", "centro", "periodo", "contexto", "contagem", "total_horas"
    )

"""Customer and patient analytics: retention, follow-up visits, households and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from vetload.functions.clock import period_of
from vetload.functions.columns import named_columns
from vetload.functions.text import trimmed
from vetload.operators.components import with_connected_component
from vetload.operators.joins import join_group_aggregates
from vetload.plans.extract import billing
from vetload.plans.extract.sales import ServiceLineExtractor, extract_sales_rows
from vetload.plans.extract.spec import DEFAULT_SPEC, ExtractSpec
from vetload.plans.workload.rules import RETURN_VISIT_FAMILY, VISIT_FAMILIES
from vetload.registry import job
from vetload.sources.report_files import keep_tables
from vetload.sources.tables import Source, open_tables
from vetload.workspace import materialize

# 2**14 registers give an 8 KB sketch with a standard error of 0.8%.
_HLL_PRECISION = 14


@job
def owner_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention for each monthly cohort of new customers, by months since their first invoice."""
    invoices = billing.valid_invoices(open_tables(spark, source)).dropna(
        subset=["numero_cliente", "data_criacao"]
    )
    # collect_set is partially aggregated map-side, and its size is bounded by the number of calendar months.
    customers = invoices.groupBy("numero_cliente").agg(
        *named_columns(months="collect_set(trunc(data_criacao, 'month'))")
    )
    active_months = customers.selectExpr(
        "array_min(months) AS joined", "explode(months) AS month"
    )
    months_elapsed = "(year(month) - year(joined)) * 12 + month(month) - month(joined)"
    cohorts = active_months.groupBy(
        *named_columns(coorte=period_of("joined"), meses=months_elapsed)
    ).agg(*named_columns(clientes="count(*)"))
    cohorts_with_size = cohorts.selectExpr(
        "*", "max(clientes) OVER (PARTITION BY coorte) AS tamanho"
    )
    return cohorts_with_size.selectExpr("*", "clientes / tamanho AS taxa")


@job
def follow_up_returns(
    spark: SparkSession,
    source: Source,
    *,
    within_days: int = 30,
    spec: ExtractSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compute, per centre and month, the share of consultations with a return visit to any centre in ``within_days`` days."""
    extractor = ServiceLineExtractor(
        open_tables(spark, source), spec, only=trimmed("familia").isin(*VISIT_FAMILIES)
    )
    visits = extractor.with_labels(extractor.billed()).dropna(
        subset=["id_animal", "data_criacao"]
    )
    # Deduplicate to one row per animal, day, centre and visit type, however many times it was billed.
    visit_columns = named_columns(
        dia="date(data_criacao)", is_return=trimmed("familia") == RETURN_VISIT_FAMILY
    )
    daily_visits = visits.select("id_animal", "centro", *visit_columns).distinct()
    latest_first_window = Window.partitionBy("id_animal").orderBy(
        F.unix_date("dia").desc()
    )
    next_return_date = F.expr("min(IF(is_return, dia, NULL))").over(
        latest_first_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return_intervals = daily_visits.withColumn(
        "wait", F.datediff(next_return_date, "dia")
    )

    consultations = return_intervals.where("NOT is_return AND centro IS NOT NULL")
    has_follow_up = f"wait <= {within_days:d}"
    return consultations.groupBy("centro", period_of("dia").alias("periodo")).agg(
        *named_columns(
            consultas="count(*)",
            com_retorno=f"count_if({has_follow_up})",
            taxa=f"count_if({has_follow_up}) / count(*)",
            dias_medios=f"avg(wait) FILTER (WHERE {has_follow_up})",
        )
    )


@job
def household_groups(
    spark: SparkSession, source: Source, *, max_animals: int = 20
) -> DataFrame:
    """Group customer accounts into households, as connected components linked by shared animals.

    Accounts with more than ``max_animals`` animals are excluded as walk-in or shelter accounts rather than families.
    """
    invoices = billing.valid_invoices(open_tables(spark, source))
    owner_animal_pairs = (
        invoices.select("numero_cliente", "numero_animal").dropna().distinct()
    )
    institutional_accounts = (
        owner_animal_pairs.groupBy("numero_cliente")
        .count()
        .where(f"count > {max_animals:d}")
    )
    owner_animal_pairs = materialize(
        join_group_aggregates(
            owner_animal_pairs, institutional_accounts, ["numero_cliente"], "left_anti"
        )
    )

    # Linking each owner to the animal's lowest owner ID connects all its owners without generating every pair.
    primary_owners = owner_animal_pairs.groupBy("numero_animal").agg(
        *named_columns(keeper="min(numero_cliente)")
    )
    edges = materialize(
        join_group_aggregates(
            owner_animal_pairs, primary_owners, ["numero_animal"]
        ).select("numero_cliente", "keeper")
    )
    customers = edges.groupBy("numero_cliente").agg(
        *named_columns(kept="count_if(numero_cliente = keeper)")
    )
    members = materialize(with_connected_component(customers, "numero_cliente", edges))
    households = members.groupBy("component").agg(
        *named_columns(
            domicilio="min(numero_cliente)", clientes="count(*)", animais="sum(kept)"
        )
    )
    return join_group_aggregates(members, households, ["component"]).drop(
        "component", "kept"
    )


@job
def approx_distinct_patients(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    spec: ExtractSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Estimate distinct animals and customers per centre and month, per centre, per month and overall.

    One pair of HyperLogLog sketches is stored per centre and month. Rollups are computed by merging those sketches.
    """
    fact = extract_sales_rows(open_tables(spark, source), spec).dropna(
        subset=["centro", "data_criacao"]
    )
    sketches = fact.groupBy("centro", period_of("data_criacao").alias("periodo")).agg(
        *named_columns(
            contagem="count(*)",
            animais=f"hll_sketch_agg(id_animal, {_HLL_PRECISION})",
            clientes=f"hll_sketch_agg(id_cliente, {_HLL_PRECISION})",
        )
    )
    stored_sketches = keep_tables(
        spark, output, "pacientes_distintos", resumos=sketches
    )["resumos"]
    return estimate_patient_counts(stored_sketches.cube("centro", "periodo"))


def estimate_patient_counts(grouped_sketches: GroupedData) -> DataFrame:
    """Return the row count and estimated distinct animals and customers for any grouping of the stored sketches."""
    distinct_estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in ("animais", "clientes")
    }
    return grouped_sketches.agg(
        *named_columns(contagem="sum(contagem)", **distinct_estimates)
    )

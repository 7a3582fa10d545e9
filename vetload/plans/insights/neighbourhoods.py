"""Customer analytics by neighbourhood. The field is free text, so it is normalised before aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetload.functions.columns import named_columns
from vetload.functions.text import canonical_name
from vetload.operators.components import with_connected_component
from vetload.operators.joins import join_group_aggregates
from vetload.operators.spelling import find_one_edit_edges
from vetload.plans.extract.spec import DEFAULT_SPEC, ExtractSpec
from vetload.plans.workload.preparation import extract_prepared_rows
from vetload.plans.workload.rules import DEFAULT_RULES, RuleSet
from vetload.registry import job
from vetload.sources.tables import Source, open_tables
from vetload.workspace import materialize


@job
def neighbourhood_demand(
    spark: SparkSession,
    source: Source,
    *,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate services, customers and hours by neighbourhood and centre, with each centre's share of the neighbourhood."""
    tables = open_tables(spark, source)
    fact = extract_prepared_rows(tables, spec, rules).where("centro IS NOT NULL")
    # Pre-aggregate by customer so the skewed walk-in account has only one row per centre before the join.
    customer_totals = fact.groupBy("id_cliente", "centro").agg(
        *named_columns(contagem="count(*)", horas="sum(hora)")
    )
    customer_neighbourhoods = tables["pet_owners"].select(
        *named_columns(id_cliente="numero", bairro=canonical_name("bairro_morada"))
    )
    aggregations = named_columns(
        contagem="sum(contagem)",
        clientes="count(id_cliente)",
        total_horas="double(sum(horas))",
    )
    demand = (
        customer_totals.join(customer_neighbourhoods, "id_cliente", "left")
        .groupBy("bairro", "centro")
        .agg(*aggregations)
    )
    return demand.selectExpr(
        "*", "contagem / sum(contagem) OVER (PARTITION BY bairro) AS quota"
    )


@job
def neighbourhood_name_groups(
    spark: SparkSession, source: Source, *, min_length: int = 8
) -> DataFrame:
    """Cluster neighbourhood names linked by chains of single edits and map each to its cluster's most common spelling.

    Names shorter than ``min_length`` characters are never linked, since distinct short names often differ by one letter.
    """
    raw_name_counts = (
        open_tables(spark, source)["pet_owners"].groupBy("bairro_morada").count()
    )
    normalised = raw_name_counts.select(
        canonical_name("bairro_morada").alias("bairro"), "count"
    ).where("bairro IS NOT NULL")
    name_counts = materialize(
        normalised.groupBy("bairro").agg(*named_columns(clientes="sum(count)"))
    )

    edges = find_one_edit_edges(
        name_counts.where(f"length(bairro) >= {min_length:d}"), "bairro"
    )
    members = materialize(with_connected_component(name_counts, "bairro", edges))
    clusters = members.groupBy("component").agg(
        *named_columns(
            canonico="min_by(bairro, (-clientes, bairro))",
            clientes_grupo="sum(clientes)",
        )
    )
    return join_group_aggregates(members, clusters, ["component"]).drop("component")

"""Detect changes between consecutive snapshots, ordered by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetload.functions.columns import named_columns, row_hash_sql
from vetload.plans.archive.selection import align_consecutive_snapshots, open_archive
from vetload.plans.extract.sales import FACT_COLUMNS
from vetload.plans.workload.monthly import compute_monthly_totals, filter_reportable
from vetload.plans.workload.preparation import prepare_fact
from vetload.plans.workload.rules import DEFAULT_RULES, RuleSet
from vetload.registry import job
from vetload.sources.report_files import keep_tables
from vetload.sources.tables import Source
from vetload.workspace import materialize


@job
def snapshot_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invoices added, removed or changed in each snapshot relative to the previous one.

    Rows are compared as multisets, so identical rows in the two snapshots cancel out one for one.
    Each row is identified within its invoice by a 128-bit hash, which avoids shuffling the 20 fact columns.
    """
    hash_exprs = {f"digest_{seed}": row_hash_sql(FACT_COLUMNS, seed) for seed in (1, 2)}
    hashed = open_archive(spark, source, *FACT_COLUMNS).select(
        "arquivo", "documento", *named_columns(**hash_exprs)
    )
    count_aggs = named_columns(depois="count_if(later)", antes="count_if(NOT later)")
    row_counts = (
        align_consecutive_snapshots(hashed).groupBy(*hashed.columns).agg(*count_aggs)
    )
    invoice_diffs = row_counts.groupBy("arquivo", "documento").agg(
        *named_columns(
            mudanca="CASE WHEN sum(antes) = 0 THEN 'nova' WHEN sum(depois) = 0 THEN 'removida' ELSE 'alterada' END",
            linhas_novas="sum(greatest(depois - antes, 0))",
            linhas_removidas="sum(greatest(antes - depois, 0))",
        )
    )
    return invoice_diffs.where("linhas_novas > 0 OR linhas_removidas > 0")


@job
def report_restatements(
    spark: SparkSession, source: Source, *, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Return the totals of previously reported months that changed in the next snapshot."""
    totals = materialize(
        compute_monthly_totals(
            prepare_fact(open_archive(spark, source, "centro"), rules), "arquivo"
        )
    )
    grouped = filter_reportable(align_consecutive_snapshots(totals)).groupBy(
        "arquivo", "classificacao", "centro", "periodo"
    )
    compared = grouped.agg(
        *named_columns(
            contagem_antes="sum(IF(later, 0, contagem))",
            contagem="sum(IF(later, contagem, 0))",
            horas_antes="double(sum(IF(later, 0, horas)))",
            total_horas="double(sum(IF(later, horas, 0)))",
        )
    )
    flagged = compared.selectExpr(
        "*", "max(contagem_antes) OVER (PARTITION BY arquivo, periodo) > 0 AS reported"
    )
    return flagged.where(
        "reported AND (contagem <> contagem_antes OR total_horas <> horas_antes)"
    ).drop("reported")


@job
def list_price_history(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Rebuild and write each centre's list price history (SCD Type 2), since the source only has current prices.

    A version is valid from snapshot ``desde`` until snapshot ``ate``, which is null for the current version.
    """
    required_columns = "centro", "cod_produto", "pvp1"
    priced_rows = open_archive(spark, source, *required_columns).dropna(
        subset=list(required_columns)
    )
    prices = priced_rows.groupBy("centro", "cod_produto", "arquivo").agg(
        *named_columns(pvp1="max(pvp1)")
    )
    window_sql = "OVER (PARTITION BY centro, cod_produto ORDER BY arquivo)"
    changes = prices.selectExpr("*", f"lag(pvp1) {window_sql} AS previous").where(
        "pvp1 IS DISTINCT FROM previous"
    )
    history = changes.selectExpr(
        "centro",
        "cod_produto",
        f"row_number() {window_sql} AS versao",
        "pvp1",
        "arquivo AS desde",
        f"lead(arquivo) {window_sql} AS ate",
    )
    return keep_tables(spark, output, "historico_precos", versoes=history)["versoes"]

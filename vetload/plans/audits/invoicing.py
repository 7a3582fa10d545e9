"""Audits of invoicing errors and delays."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.clock import MICROSECOND, MINUTE, micros_between, period_of
from vetload.functions.columns import money_sum_sql, named_columns, row_hash_sql
from vetload.operators.joins import broadcast_if_few, skew_safe_left_join
from vetload.operators.quantiles import exact_quantiles
from vetload.operators.sequences import find_events_within_gap, with_previous_number
from vetload.plans.extract import billing
from vetload.plans.extract.spec import DEFAULT_SPEC
from vetload.registry import job
from vetload.sources.tables import Source, open_tables
from vetload.workspace import materialize

_BASKET_LINE_COLUMNS = ("numero_produto", "quantidade", "valor_venda")
# Line hashes are summed in chunks of this many bits, so the sums cannot overflow below a trillion lines.
_CHUNK_BITS = 22
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


@job
def invoice_number_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps and duplicates in the numbering of each invoice series."""
    headers = open_tables(spark, source)["invoice_headers"].where(
        DEFAULT_SPEC.is_invoice()
    )
    number_counts = (
        headers.dropna(subset=["serie", "numero"]).groupBy("serie", "numero").count()
    )
    findings_sql = """inline(array(
        IF(previous + 1 < numero, ('falta', previous + 1, numero - 1, try_subtract(numero - 1, previous)), NULL),
        IF(count > 1, ('repetido' AS col1, numero AS col2, numero AS col3, count AS col4), NULL)
    )) AS (tipo, inicio, fim, quantidade)"""
    return (
        with_previous_number(number_counts, ["serie"], "numero")
        .selectExpr("serie", findings_sql)
        .where("tipo IS NOT NULL")
    )


@job
def double_billed_invoices(
    spark: SparkSession, source: Source, *, within_seconds: int = 600
) -> DataFrame:
    """Find invoices whose lines duplicate an earlier one for the same company and customer within ``within_seconds``.

    Each basket is fingerprinted by its line count and the sum of its 64-bit line hashes. Sums are order-independent,
    count duplicate lines and support map-side aggregation, so a large invoice is never collected in a single task.
    """
    tables = open_tables(spark, source)
    lines = billing.select_product_lines(tables).selectExpr(
        "id", "valor_venda", f"{row_hash_sql(_BASKET_LINE_COLUMNS)} AS hashed"
    )
    chunk_sums_sql = ", ".join(
        f"sum(shiftright(hashed, {offset}) & {2**_CHUNK_BITS - 1})"
        for offset in range(0, 64, _CHUNK_BITS)
    )
    basket_aggs = named_columns(
        linhas="count(*)",
        valor=money_sum_sql("valor_venda"),
        contents=f"xxhash64(count(*), {chunk_sums_sql})",
    )
    baskets = lines.groupBy("id").agg(*basket_aggs)

    party_keys = ["numero_cliente", "id_empresa"]
    invoices = (
        billing.valid_invoices(tables)
        .select("id", *party_keys, "data_criacao")
        .dropna()
        .join(baskets, "id")
    )
    # A nearly unique leading sort key lets most comparisons skip the remaining keys.
    invoices = invoices.withColumn("contents", F.xxhash64("contents", *party_keys))
    max_gap = timedelta(seconds=within_seconds)
    duplicates = find_events_within_gap(
        invoices, ["contents", *party_keys], "data_criacao", "id", max_gap
    )
    return duplicates.selectExpr(
        "id", "previous AS id_anterior", "numero_cliente", "linhas", "valor"
    )


@job
def late_entry_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate invoice counts and entry delays by centre, document month and entry month (the reporting month)."""
    tables = open_tables(spark, source)
    invoices = billing.with_centre_code(billing.valid_invoices(tables), tables)
    period_columns = named_columns(
        periodo_documento=period_of("data_documento"),
        periodo_criacao=period_of("data_criacao"),
    )
    delay_sql = "datediff(data_criacao, data_documento)"
    delay_aggs = named_columns(
        faturas="count(*)",
        atraso_medio=f"avg({delay_sql})",
        atraso_maximo=f"max({delay_sql})",
    )
    return invoices.groupBy("centro", *period_columns).agg(*delay_aggs)


@job
def unbilled_cart_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Find services recorded at the point of care that appear on no valid invoice, or on more than one."""
    tables = open_tables(spark, source)
    lines = tables["invoice_lines"].where("id_linha_carrinho IS NOT NULL")
    invoices = billing.valid_invoices(tables).selectExpr(
        "id AS id_cabecalho", "id AS fatura"
    )
    lines = skew_safe_left_join(lines, invoices, "id_cabecalho", ["id_linha_carrinho"])
    cart_references = lines.select(
        *named_columns(
            id="id_linha_carrinho",
            fatura=F.when(DEFAULT_SPEC.is_product_line(), F.col("fatura")),
        )
    )
    billing_counts = cart_references.groupBy("id").agg(
        *named_columns(linhas="count(*)", faturas="count(DISTINCT fatura)")
    )

    cart_lines = (
        tables["cart_lines"]
        .join(billing_counts, "id", "left")
        .fillna(0, ["linhas", "faturas"])
    )
    status_sql = "CASE WHEN linhas = 0 THEN 'sem_linha' WHEN faturas = 0 THEN 'sem_fatura' ELSE 'varias_faturas' END"
    return cart_lines.where("faturas <> 1").selectExpr("*", f"{status_sql} AS situacao")


@job
def price_outliers(
    spark: SparkSession, source: Source, *, factor: int = 5, min_lines: int = 5
) -> DataFrame:
    """Find likely data entry errors: lines priced more than ``factor`` times above or below the product's median."""
    tables = open_tables(spark, source)
    invoices = billing.valid_invoices(tables)
    lines = billing.select_product_lines(tables).where(
        "numero_produto IS NOT NULL AND pv > 0"
    )
    invoiced_lines = lines.join(invoices, "id", "left_semi")
    medians = exact_quantiles(
        invoiced_lines, ["numero_produto"], "pv", {"mediana": 0.5}, interpolate=False
    )
    medians = materialize(medians.where(f"n >= {min_lines:d}"))

    # Filter during the scan so that only the few candidate outliers are shuffled for the join back to the headers.
    lines_with_median = lines.join(
        broadcast_if_few(medians, medians.count()), "numero_produto"
    )
    candidates = lines_with_median.where(
        f"pv > mediana * {factor:d} OR pv * {factor:d} < mediana"
    )
    outliers = candidates.join(invoices, "id")
    ratio_sql = "double(pv) / double(mediana) AS razao"
    return outliers.selectExpr(
        "id AS id_cabecalho", "numero_produto", "pv", "mediana", ratio_sql
    )


@job
def approx_billing_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 delay in minutes from performing a service to invoicing it, per centre and year."""
    tables = open_tables(spark, source)
    lines = billing.with_centre_code(billing.invoiced_lines(tables), tables)
    executed_lines = lines.join(
        billing.get_execution_times(tables), "id_linha_carrinho"
    )
    delay_minutes = micros_between("data_execucao", "data_criacao") / (
        MINUTE // MICROSECOND
    )
    delays = executed_lines.dropna(subset=["data_execucao", "data_criacao"]).withColumn(
        "atraso", delay_minutes
    )
    percentiles = delays.groupBy(
        "centro", *named_columns(ano="year(data_criacao)")
    ).agg(
        *named_columns(
            linhas="count(*)",
            p=f"percentile_approx(atraso, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
        )
    )
    return percentiles.selectExpr(
        "* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )

"""Streaming jobs that update workload reports from incoming invoice lines or snapshots."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vetload.functions.clock import epoch_micros
from vetload.functions.columns import named_columns, row_hash_sql
from vetload.operators.joins import prefilter_by_keys
from vetload.plans.extract.sales import ServiceLineExtractor, default_grain
from vetload.plans.extract.scope import InvoiceScope
from vetload.plans.extract.spec import DEFAULT_SPEC, ExtractSpec
from vetload.plans.workload.monthly import (
    REPORT_KEYS,
    build_monthly_report,
    compute_monthly_totals,
    filter_reportable,
)
from vetload.plans.workload.preparation import prepare_fact
from vetload.plans.workload.rules import DEFAULT_RULES, RuleSet
from vetload.registry import job
from vetload.sources.batch_table import BatchTable
from vetload.sources.schemas import ARCHIVE_TABLE
from vetload.sources.tables import Source, open_tables
from vetload.streaming.inbox import open_inbox
from vetload.streaming.runner import StreamRunner

_ENTRY_TIME_COLUMN = "entrada"
_ENTRY_MONTH_COLUMN = "mes_entrada"
_DIGEST_COLUMNS = ("digest_1", "digest_2")
_TOTAL_HOURS_TYPE = "decimal(24,2)"
_REPORT_SCHEMA = f"classificacao string, centro string, ano int, mes int, contagem bigint, horas {_TOTAL_HOURS_TYPE}"


@job
def stream_workload_report(
    spark: SparkSession,
    source: Source,
    *,
    lookups: Source,
    output: str | None = None,
    every_seconds: int | None = None,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update the monthly workload report as invoice lines arrive. ``lookups`` provides the other tables.

    Rows are deduplicated across all micro-batches by storing a digest of every row counted. The digests are kept in
    a compacted table partitioned by entry month rather than in executor state, so a micro-batch reads only the
    months it contains. If the date window has no end, its cutoff advances with each micro-batch and future-dated
    lines are carried forward until they fall within it.
    """
    tables = open_tables(spark, lookups)
    runner = StreamRunner(spark, output, every_seconds)
    staging_table = BatchTable(spark, f"{runner.folder}/taken")
    digest_table = runner.partitioned_table("counted", _ENTRY_MONTH_COLUMN)
    report_table = runner.table(StructType.fromDDL(_REPORT_SCHEMA), REPORT_KEYS)
    extended_spec = replace(spec, end=spec.end or datetime.max)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        headers = prefilter_by_keys(
            tables["invoice_headers"], "id", batch_df.select("id_cabecalho")
        )
        extractor = ServiceLineExtractor(
            InvoiceScope(tables, headers, batch_df), extended_spec
        )
        hashed_df = _hash_reportable_rows(
            extractor.identities(default_grain(), "data_documento")
        )
        if spec.end is None and staging_table.has(batch_id - 1):
            hashed_df = hashed_df.unionByName(
                staging_table.read([batch_id - 1])
                .where("NOT due")
                .select(hashed_df.columns)
            )
        # Each of the three writes is idempotent, so a batch replayed after a restart sees the same data as before.
        staging_table.write(batch_id, hashed_df.withColumn("due", spec.in_window()))
        due_df = staging_table.read([batch_id]).where("due")
        seen_digests = prefilter_by_keys(
            digest_table.read_beside(due_df),
            _ENTRY_TIME_COLUMN,
            due_df.select(_ENTRY_TIME_COLUMN),
        )
        new_df = due_df.join(
            seen_digests, list(_DIGEST_COLUMNS), "left_anti"
        ).dropDuplicates(list(_DIGEST_COLUMNS))
        grouped_totals = (
            compute_monthly_totals(prepare_fact(extractor.with_labels(new_df), rules))
            .unionByName(report_table.rows())
            .groupBy(*REPORT_KEYS)
        )
        report_table.replace(
            batch_id,
            grouped_totals.agg(
                *named_columns(
                    contagem="sum(contagem)",
                    horas=f"CAST(sum(horas) AS {_TOTAL_HOURS_TYPE})",
                )
            ),
        )
        digest_table.add(
            batch_id,
            due_df.select(_ENTRY_MONTH_COLUMN, _ENTRY_TIME_COLUMN, *_DIGEST_COLUMNS),
            order=_ENTRY_TIME_COLUMN,
        )

    runner.for_each_batch(open_inbox(spark, source)["invoice_lines"], process_batch)
    return build_monthly_report(report_table.rows())


@job
def stream_snapshot_reports(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    every_seconds: int | None = None,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Maintain one report per snapshot as archived rows arrive. ``atual`` flags the latest snapshot's report."""
    fact_df = prepare_fact(open_inbox(spark, source)[ARCHIVE_TABLE], rules)
    totals = compute_monthly_totals(fact_df, "arquivo", gravado_em="max(gravado_em)")
    stored_totals = StreamRunner(spark, output, every_seconds).upsert(
        totals, ["arquivo", *REPORT_KEYS]
    )

    latest_snapshot = stored_totals.selectExpr(
        "max_by(arquivo, (gravado_em, arquivo))"
    ).scalar()
    derived_columns = named_columns(
        total_horas="double(horas)", atual=F.col("arquivo") == latest_snapshot
    )
    return filter_reportable(stored_totals).select(
        "arquivo", "classificacao", "centro", "periodo", "contagem", *derived_columns
    )


def _hash_reportable_rows(identities: DataFrame) -> DataFrame:
    """Reduce the distinct reportable rows to a 128-bit digest and the columns for date filtering, grouping and hours."""
    df = identities.dropna(subset=["centro", "data_criacao"]).selectExpr(
        "* EXCEPT (valores)", "valores.*"
    )
    hash_columns = [name for name in df.columns if name != "data_documento"]
    digest_exprs = {
        name: row_hash_sql(hash_columns, seed)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    }
    entry_exprs = {
        _ENTRY_TIME_COLUMN: epoch_micros("data_criacao"),
        _ENTRY_MONTH_COLUMN: "100 * year(data_criacao) + month(data_criacao)",
    }
    return df.select(
        *named_columns(**entry_exprs, **digest_exprs),
        "centro",
        "data_criacao",
        "data_documento",
        "servico",
    ).distinct()

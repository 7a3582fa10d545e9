"""Incremental, append-only loading of the prepared fact table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.clock import SECOND, floor_to, period_of, timestamp_ntz_literal
from vetload.functions.columns import money_sum_sql, named_columns
from vetload.functions.parsing import read_day
from vetload.operators.joins import prefilter_by_keys, find_new_keys
from vetload.plans.extract import billing
from vetload.plans.extract.scope import InvoiceScope
from vetload.plans.extract.spec import DEFAULT_SPEC, ExtractSpec
from vetload.plans.workload.preparation import prepare_sales
from vetload.plans.workload.rules import DEFAULT_RULES, RuleSet
from vetload.plans.workload.settings import require_same_settings, settings_note
from vetload.registry import job
from vetload.sources.batch_table import BATCH_COLUMN, BatchTable
from vetload.sources.tables import Source, Tables, open_tables
from vetload.workspace import materialize, resolve_output_folder

# Creation-time cutoffs that split the initial backfill into batches.
BACKFILL_CUTOFFS = (datetime(2025, 1, 1), datetime(2025, 4, 1))
MONTH_PARTITION_COLUMN = "mes_documento"


class IncrementalFactTable:
    """The prepared fact table, partitioned by load batch and document month.

    Each load records its invoice IDs in a ledger, and the next loads every valid invoice in the window that is not
    in it. Selecting by ID rather than by watermark also picks up invoices that are back-dated, late-arriving,
    future-dated, or only in range once the window end advances. Changes to an invoice after it is loaded are not
    captured; use ``billing_change_sync`` for that.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: ExtractSpec = DEFAULT_SPEC,
        rules: RuleSet = DEFAULT_RULES,
    ):
        self._table = BatchTable(spark, path)
        self._spec = spec
        self._rules = rules

    def loaded_through(self) -> datetime | None:
        """Return the high watermark: the latest creation time of any loaded invoice."""
        watermark = self._table.last_note().get("newest")
        return watermark and datetime.fromisoformat(watermark)

    def load(self, tables: Tables, before: datetime | None = None) -> None:
        """Append invoices not yet loaded. If ``before`` is set, load only those with an earlier or null creation time.

        Nothing is written if a previous load already covered the cutoff, or if a load without one finds no new invoices.
        The window end may only advance; the window start, keywords and rules must not change.
        """
        spec = self._spec.pinned()
        last_metadata = self._table.last_note()
        require_same_settings(last_metadata, spec, self._rules)
        cutoff = (before or datetime.max).isoformat()
        if before and cutoff <= last_metadata.get("cut", ""):
            return
        created_at = F.col("data_criacao")
        invoices = billing.valid_invoices(tables, spec).where(spec.in_window())
        if before:
            invoices = invoices.where(
                (created_at < timestamp_ntz_literal(before)) | created_at.isNull()
            )
        if last_metadata:
            new_ids = materialize(
                find_new_keys(invoices.select("id"), self._table.ledger())
            )
            invoices = prefilter_by_keys(invoices, "id", new_ids).join(
                new_ids, "id", "left_semi"
            )
        # Materialize so the ledger lists exactly the invoices whose rows are stored, even if the source changes.
        invoices = materialize(invoices)
        batch_stats = invoices.agg(
            F.count("*"), F.count(created_at), F.min(created_at), F.max(created_at)
        )
        invoice_count, non_null_count, min_created_at, max_created_at = (
            batch_stats.first()
        )
        if last_metadata and not (invoice_count or before):
            return

        rows = prepare_sales(
            self._table.spark,
            InvoiceScope(tables, invoices),
            spec=spec,
            rules=self._rules,
        )
        rows = rows.withColumn(
            MONTH_PARTITION_COLUMN, period_of(read_day("dt_documento"))
        )
        watermark = self.loaded_through()
        # Deduplicate across loads: different invoices can yield identical rows, but only if created in the same second.
        if last_metadata and (
            non_null_count < invoice_count
            or watermark
            and min_created_at
            and min_created_at.replace(microsecond=0) <= watermark
        ):
            is_duplicate_candidate = (
                created_at
                >= floor_to(
                    timestamp_ntz_literal(min_created_at or datetime.max), SECOND
                )
            ) | created_at.isNull()
            rows = rows.exceptAll(
                self.rows().where(is_duplicate_candidate).select(rows.columns)
            )
        max_created_at = max(filter(None, (watermark, max_created_at)), default=None)
        metadata = {
            **settings_note(spec, self._rules),
            "cut": cutoff,
            "newest": max_created_at and max_created_at.isoformat(),
        }
        # The rebalance hint keeps each month in few files while splitting months that are too large for one task.
        batch_id = len(self._table.numbers()) + 1
        self._table.write(
            batch_id,
            rows.hint("rebalance", MONTH_PARTITION_COLUMN),
            [MONTH_PARTITION_COLUMN],
            ledger=invoices.select("id"),
            **metadata,
        )

    def rows(self) -> DataFrame:
        return self._table.read()


@job
def incremental_fact_refresh(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    cuts: Sequence[datetime] = BACKFILL_CUTOFFS,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally refresh the fact table at ``output`` and return its totals per document month.

    Runs one load per cutoff in ``cuts`` and a final load for the remainder. Loads already committed are skipped.
    """
    tables = open_tables(spark, source)
    fact_table = IncrementalFactTable(
        spark, resolve_output_folder(spark, output, "prepared-fact"), spec, rules
    )
    for cutoff in [*sorted(cuts), None]:
        fact_table.load(tables, before=cutoff)
    agg_exprs = named_columns(
        linhas="count(*)",
        total_horas="double(sum(hora))",
        valor_venda=money_sum_sql("valor_venda"),
        primeira_carga=f"min({BATCH_COLUMN})",
        ultima_carga=f"max({BATCH_COLUMN})",
    )
    return fact_table.rows().groupBy(MONTH_PARTITION_COLUMN).agg(*agg_exprs)

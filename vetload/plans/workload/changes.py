"""Change data capture (CDC) for the prepared fact table, handling late, extended and cancelled invoices."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.clock import period_of, timestamp_ntz_literal
from vetload.functions.columns import named_columns, row_hash_sql
from vetload.functions.parsing import read_day
from vetload.operators.frames import literal_dataframe, union_by_name
from vetload.operators.joins import broadcast_if_few, prefilter_by_keys
from vetload.plans.extract.billing import invoice_label, with_address
from vetload.plans.extract.sales import (
    ServiceLineExtractor,
    default_grain,
    format_timestamps,
)
from vetload.plans.extract.scope import InvoiceScope
from vetload.plans.extract.spec import OPEN_ENDED_SPEC, ExtractSpec
from vetload.plans.workload.incremental import MONTH_PARTITION_COLUMN
from vetload.plans.workload.preparation import prepare_fact
from vetload.plans.workload.rules import DEFAULT_RULES, RuleSet
from vetload.plans.workload.settings import require_same_settings, settings_note
from vetload.registry import job
from vetload.sources.batch_table import BATCH_COLUMN, PartitionedTable
from vetload.sources.schemas import SCHEMAS, require_columns
from vetload.sources.tables import (
    ARRIVAL_TIME_COLUMN,
    Source,
    Tables,
    open_change_feed,
    open_tables,
)
from vetload.workspace import materialize, resolve_output_folder

# Preparation fills a null amount with 0. This flag distinguishes extract rows that would otherwise become identical.
_MISSING_AMOUNT_COLUMN = "sem_valor"
_METRIC_TYPES = {
    "linhas": "bigint",
    "total_horas": "double",
    "novas": "bigint",
    "removidas": "bigint",
}
_DIGEST_COLUMNS = ["digest_0", "digest_1"]


@dataclass(frozen=True)
class _AffectedDocuments:
    """The documents a load must extract: all dated ``since`` or later, plus those listed in ``earlier``.

    A document is keyed by its label and date, which both headers and stored rows have. Duplicate rows share this key
    even if they come from different headers. ``earlier`` holds the key hashes; a collision only causes extra extraction.
    """

    since: date
    earlier: DataFrame
    months: list[str]

    def among(
        self, df: DataFrame, label: Column, day: Column, *columns: Column | str
    ) -> DataFrame:
        """Filter ``df`` to the rows of the affected documents and select ``columns``."""
        df = df.where(period_of(day).isin(self.months))
        older_rows = (
            df.where(day < self.since)
            .select(*columns, _document_key(label, day))
            .join(self.earlier, "_document")
        )
        return (
            df.where(day >= self.since)
            .select(*columns)
            .union(older_rows.drop("_document"))
        )


class CdcFactTable:
    """The prepared fact table, partitioned by document month and kept in sync with a change feed.

    Each load extracts only the documents that newly arrived records, or a change in the window end, can affect.
    It appends inserted rows to their month partitions, and rewrites a partition only if it has deleted rows or is
    too fragmented. The data and the watermark are committed atomically, so an interrupted load can simply be rerun.
    Changes to the lookup tables are not propagated to the rows of unchanged documents.
    """

    def __init__(self, spark: SparkSession, path: str, rules: RuleSet = DEFAULT_RULES):
        self._table = PartitionedTable(spark, path, MONTH_PARTITION_COLUMN)
        self._rules = rules

    def load(
        self, feed: Tables, lookups: Tables, spec: ExtractSpec = OPEN_ENDED_SPEC
    ) -> None:
        """Apply all changes that arrived by the end of the window. Rerunning with the same end is a no-op."""
        spec, last_metadata = spec.pinned(), self._table.batches.last_note()
        require_same_settings(last_metadata, spec, self._rules)
        watermark = (
            datetime.fromisoformat(last_metadata["end"]) if last_metadata else None
        )
        if watermark == spec.end:
            return
        versions, lines = (
            _filter_arrived_by(feed, name, spec.end)
            for name in ("invoice_headers", "invoice_lines")
        )
        if watermark:
            affected = _find_affected_documents(versions, lines, spec, watermark)
            rows = self._extract(
                lookups, _get_affected_headers(affected, versions, spec), lines, spec
            )
            rows, overwrite_months, metrics = self._changes(rows, affected)
        else:
            headers = _get_latest_versions(
                versions, versions.where(spec.in_window()).select("id")
            ).where(spec.in_window())
            rows = self._extract(lookups, headers, lines, spec)
            overwrite_months = []
            metrics = _compute_monthly_metrics(gained=rows)
        zero_changes = {"novas": 0, "removidas": 0}
        previous_metrics = {
            month: stats | zero_changes
            for month, stats in last_metadata.get("months", {}).items()
            if stats["linhas"]
        }
        batch_id = len(self._table.batches.numbers()) + 1
        self._table.write(
            batch_id,
            rows,
            overwrite_months,
            months=previous_metrics | metrics,
            **settings_note(spec, self._rules),
        )

    def rows(self) -> DataFrame:
        """Return the ``prepare_sales`` rows as of the last load, with their month partition and batch ID."""
        return self._table.read().drop(_MISSING_AMOUNT_COLUMN)

    def history(self) -> DataFrame:
        """Return the resulting row count and hours, and the inserted and deleted row counts, per load and month."""
        batches = self._table.batches
        batch_metrics = (
            (batch_id, batches.note(batch_id)["months"])
            for batch_id in batches.numbers()
        )
        rows = [
            {BATCH_COLUMN: batch_id, MONTH_PARTITION_COLUMN: month, **stats}
            for batch_id, metrics in batch_metrics
            for month, stats in metrics.items()
        ]
        return literal_dataframe(
            batches.spark,
            {BATCH_COLUMN: "int", MONTH_PARTITION_COLUMN: "string", **_METRIC_TYPES},
            rows,
        )

    def _extract(
        self, lookups: Tables, headers: DataFrame, lines: DataFrame, spec: ExtractSpec
    ) -> DataFrame:
        """Build the fact rows to store for ``headers``.

        A single shuffle, done while the rows are still narrow, both deduplicates them and keeps each month in few files.
        """
        scope = InvoiceScope(
            lookups, materialize(headers), lines.drop(ARRIVAL_TIME_COLUMN)
        )
        extractor = ServiceLineExtractor(scope, spec)
        rows = with_address(extractor.identities(default_grain()), scope)
        rows = materialize(
            rows.repartitionByRange(
                "dt_documento", "data_criacao", "documento"
            ).distinct()
        )
        extract = format_timestamps(extractor.spelled_out(rows), ["data_execucao"])
        rows = prepare_fact(
            extract.withColumn(_MISSING_AMOUNT_COLUMN, F.isnull("valor_venda")),
            self._rules,
        )
        return rows.withColumn(
            MONTH_PARTITION_COLUMN, period_of(read_day("dt_documento"))
        )

    def _changes(
        self, current_rows: DataFrame, affected: _AffectedDocuments
    ) -> tuple[DataFrame, list[str], dict[str, dict]]:
        """Diff ``current_rows`` against the table and return the rows to write, the months to overwrite and the metrics."""
        stored = self._table.read(affected.months)
        digest_exprs = _build_digest_columns(current_rows.columns)
        diff_columns = (MONTH_PARTITION_COLUMN, "hora", *named_columns(**digest_exprs))
        existing = materialize(
            affected.among(
                stored, F.col("documento"), read_day("dt_documento"), *diff_columns
            )
        )
        existing_digests = broadcast_if_few(
            existing.select(_DIGEST_COLUMNS), existing.count()
        )
        unchanged_digests = current_rows.select(*named_columns(**digest_exprs)).join(
            existing_digests, _DIGEST_COLUMNS
        )
        deleted = materialize(
            existing.join(unchanged_digests, _DIGEST_COLUMNS, "left_anti")
        )

        def anti_join_by_digest(df: DataFrame, digests: DataFrame) -> DataFrame:
            return (
                df.withColumns(digest_exprs)
                .join(digests, _DIGEST_COLUMNS, "left_anti")
                .select(current_rows.columns)
            )

        inserted = anti_join_by_digest(current_rows, existing_digests)
        metrics = _compute_monthly_metrics(stored=stored, gained=inserted, lost=deleted)
        fragmented_months = self._table.crowded()
        overwrite_months = [
            month
            for month, stats in metrics.items()
            if stats["removidas"] or stats["novas"] and month in fragmented_months
        ]
        deleted_digests = broadcast_if_few(
            deleted.select(_DIGEST_COLUMNS),
            sum(stats["removidas"] for stats in metrics.values()),
        )
        return (
            inserted.union(
                anti_join_by_digest(self._table.read(overwrite_months), deleted_digests)
            ),
            overwrite_months,
            metrics,
        )


@job
def billing_change_sync(
    spark: SparkSession,
    source: Source,
    *,
    lookups: Source,
    output: str | None = None,
    spec: ExtractSpec = OPEN_ENDED_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Apply a change feed to the fact table at ``output`` and return the metrics per load and month.

    The feed, ``source``, has every version of the ``invoice_headers`` and all ``invoice_lines``, each with its
    arrival time in ``chegada``; null means it arrived before the first load. ``lookups`` holds the other tables.
    Afterwards the table equals ``prepare_sales`` over all records that arrived by the window end, which defaults to now.
    """
    fact_table = CdcFactTable(
        spark, resolve_output_folder(spark, output, "synced-fact"), rules
    )
    fact_table.load(open_change_feed(spark, source), open_tables(spark, lookups), spec)
    return fact_table.history()


def _filter_arrived_by(feed: Tables, table_name: str, cutoff: datetime) -> DataFrame:
    require_columns(
        feed[table_name].columns,
        [*SCHEMAS[table_name], ARRIVAL_TIME_COLUMN],
        f"The feed of {table_name}",
    )
    return feed[table_name].where(
        F.isnull(ARRIVAL_TIME_COLUMN) | ~_is_after(ARRIVAL_TIME_COLUMN, cutoff)
    )


def _is_after(column: str, timestamp: datetime) -> Column:
    return F.col(column) > timestamp_ntz_literal(timestamp)


def _document_key(label: Column, day: Column) -> Column:
    return F.xxhash64(label, day).alias("_document")


def _find_affected_documents(
    versions: DataFrame, lines: DataFrame, spec: ExtractSpec, watermark: datetime
) -> _AffectedDocuments:
    """Find the documents of all versions of headers with a new version or line, plus those dated from the watermark day on."""
    versions_in_window = versions.where(spec.in_window())
    day = F.to_date("data_documento")
    watermark_date = watermark.date()
    changed_ids = versions.where(_is_after(ARRIVAL_TIME_COLUMN, watermark)).select("id")
    changed_ids = materialize(
        changed_ids.union(
            lines.where(_is_after(ARRIVAL_TIME_COLUMN, watermark)).select(
                "id_cabecalho"
            )
        ).distinct()
    )
    older_versions = prefilter_by_keys(
        versions_in_window.where(day < watermark_date), "id", changed_ids
    ).join(changed_ids, "id", "left_semi")
    changed_documents = materialize(
        older_versions.select("data_documento", _document_key(invoice_label(), day))
    )
    affected_dates = (
        versions_in_window.where(day >= watermark_date)
        .select("data_documento")
        .union(changed_documents.select("data_documento"))
    )
    months = sorted(
        month
        for (month,) in affected_dates.select(period_of("data_documento"))
        .distinct()
        .collect()
    )
    return _AffectedDocuments(
        watermark_date,
        broadcast_if_few(
            changed_documents.select("_document").distinct(), changed_documents.count()
        ),
        months,
    )


def _get_affected_headers(
    affected: _AffectedDocuments, versions: DataFrame, spec: ExtractSpec
) -> DataFrame:
    """Return the headers whose latest version belongs to an affected document, even if the header itself is unchanged."""

    def filter_affected(headers: DataFrame, columns: str) -> DataFrame:
        return affected.among(
            headers.where(spec.in_window()),
            invoice_label(),
            F.to_date("data_documento"),
            columns,
        )

    return filter_affected(
        materialize(
            _get_latest_versions(versions, materialize(filter_affected(versions, "id")))
        ),
        "*",
    )


def _get_latest_versions(versions: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the latest version of each header in ``ids``, even if its date changed. May also include other headers."""
    latest_version = F.max(
        F.struct(ARRIVAL_TIME_COLUMN, *SCHEMAS["invoice_headers"])
    ).alias("last")
    return (
        prefilter_by_keys(versions, "id", ids)
        .groupBy("id")
        .agg(latest_version)
        .select("last.*")
        .drop(ARRIVAL_TIME_COLUMN)
    )


def _build_digest_columns(columns: list[str]) -> dict[str, Column]:
    """Build the columns of a 128-bit row digest, used to compare rows while shuffling little data."""
    return {
        name: F.expr(row_hash_sql(columns, seed))
        for seed, name in enumerate(_DIGEST_COLUMNS)
    }


def _compute_monthly_metrics(**named_dfs: DataFrame) -> dict[str, dict]:
    """Compute each month's metrics from its existing (``stored``), inserted (``gained``) and deleted (``lost``) rows."""
    rows = union_by_name(
        df.select(MONTH_PARTITION_COLUMN, "hora", F.lit(name).alias("part"))
        for name, df in named_dfs.items()
    )
    agg_exprs = named_columns(
        linhas="sum(IF(part = 'lost', -1, 1))",
        total_horas="double(sum(IF(part = 'lost', -hora, hora)))",
        novas="count_if(part = 'gained')",
        removidas="count_if(part = 'lost')",
    )
    return {
        month: dict(zip(_METRIC_TYPES, values))
        for month, *values in rows.groupBy(MONTH_PARTITION_COLUMN)
        .agg(*agg_exprs)
        .collect()
    }

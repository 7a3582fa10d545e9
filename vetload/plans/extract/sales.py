"""Build the sales fact: deduplicated service lines from the valid invoices in a date window."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from datetime import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.clock import (
    SECOND,
    day_text,
    floor_to,
    nearest_minute,
    time_text,
)
from vetload.functions.parsing import read_day, read_time
from vetload.plans.extract import billing
from vetload.plans.extract.billing import PRODUCT_LABEL_COLUMNS
from vetload.plans.extract.scope import prune_to_window
from vetload.plans.extract.spec import DEFAULT_SPEC, ExtractSpec
from vetload.registry import job
from vetload.sources.schemas import require_columns
from vetload.sources.tables import Source, Tables, open_tables

Grain = Mapping[str, Column]

_STORED_FACT_KEY = "sales_fact"

FACT_COLUMNS = (
    "centro",
    "dt_documento",
    "documento",
    "data_criacao",
    "id_cliente",
    "cep_cliente",
    "bairro_cliente",
    "id_animal",
    *PRODUCT_LABEL_COLUMNS,
    "quantidade",
    "preco_venda",
    "valor_venda",
    "pvp1",
    "desconto_rs",
    "valor_total",
    "data_execucao",
)
# Two fact rows are duplicates if and only if these columns match. ``servico`` is a surrogate key for the five product
# labels and ``valores`` is a struct of the line's four amounts. The address and list value are derived from the rest.
DEDUP_COLUMNS = (
    "data_criacao",
    "centro",
    "dt_documento",
    "documento",
    "id_cliente",
    "id_animal",
    "servico",
    "valores",
    "pvp1",
    "data_execucao",
)


class ServiceLineExtractor:
    """Builds the sales fact from the billing tables for the services selected by ``spec`` and ``only``.

    Lines are filtered to services before the first shuffle and kept in a compact form: a surrogate key replaces
    the product labels, and the amounts are packed in a struct, which shuffles copy without decoding its
    high-precision decimals. ``as_fact`` expands both after deduplication.
    """

    def __init__(
        self,
        tables: Tables,
        spec: ExtractSpec = DEFAULT_SPEC,
        only: Column | None = None,
    ):
        self._spec = spec.pinned()
        self._tables = prune_to_window(tables, self._spec)
        services = billing.build_product_catalogue(tables).where(spec.is_service())
        self._services = services if only is None else services.where(only)

    def billed(self) -> DataFrame:
        """Return qualifying lines with their headers, including duplicates. Each needs a price row at its invoice's centre."""
        return self._priced(self._invoiced())

    def timed(self) -> DataFrame:
        """Return the ``billed`` lines with their execution time, which requires an extra join to the cart lines."""
        return self._priced(billing.with_execution_time(self._invoiced(), self._tables))

    def identities(self, grain: Grain, *extra_columns: str) -> DataFrame:
        """Select ``DEDUP_COLUMNS`` and any extra line or header columns from qualifying lines, including duplicates."""
        return (
            self.timed().withColumns(grain).selectExpr(*DEDUP_COLUMNS, *extra_columns)
        )

    def with_labels(self, df: DataFrame) -> DataFrame:
        """Join the product labels on the ``servico`` surrogate key."""
        labels = self._services.selectExpr(
            "numero_produto AS servico", *PRODUCT_LABEL_COLUMNS
        )
        return df.join(
            billing.broadcast_catalogue_if_small(labels, self._tables), "servico"
        )

    def as_fact(self, df: DataFrame) -> DataFrame:
        """Expand compact rows into fact rows with typed dates, without adding the address."""
        unpacked = self.with_labels(df).selectExpr(
            "* EXCEPT (servico, valores)", "valores.*"
        )
        return unpacked.withColumn("valor_total", billing.list_value())

    def in_full(self, df: DataFrame) -> DataFrame:
        """Expand compact rows to all ``FACT_COLUMNS``, with the document date formatted as a string."""
        return self.spelled_out(billing.with_address(df, self._tables))

    def spelled_out(self, df: DataFrame) -> DataFrame:
        """Like ``in_full``, for compact rows that already have the address columns."""
        return (
            self.as_fact(df)
            .withColumn("dt_documento", day_text("dt_documento"))
            .selectExpr(*FACT_COLUMNS)
        )

    def _invoiced(self) -> DataFrame:
        # Products with identical labels share a service key, so their matching lines are deduplicated together.
        service_key = f"min(numero_produto) OVER (PARTITION BY {', '.join(PRODUCT_LABEL_COLUMNS)}) AS servico"
        services = billing.broadcast_catalogue_if_small(
            self._services.selectExpr("numero_produto", "clube", service_key),
            self._tables,
        )
        amounts = "struct(quantidade, pv AS preco_venda, valor_venda, sub_total_descontos AS desconto_rs) AS valores"
        lines = billing.select_product_lines(self._tables, self._spec).join(
            services, "numero_produto"
        )

        invoices = billing.valid_invoices(self._tables, self._spec).where(
            self._spec.in_window()
        )
        invoices = billing.with_registration_flag(
            invoices, self._tables, "numero_animal", "registrado"
        )
        return (
            lines.selectExpr("*", amounts)
            .join(invoices, "id")
            .withColumn("id_animal", billing.treated_animal_id())
        )

    def _priced(self, lines: DataFrame) -> DataFrame:
        priced = billing.with_centre_code(
            billing.with_prices(lines, self._tables), self._tables
        )
        derived_columns = {
            "dt_documento": F.to_date("data_documento"),
            "pvp1": billing.list_price(),
        }
        return priced.withColumns(derived_columns).withColumnRenamed(
            "numero_cliente", "id_cliente"
        )


def default_grain() -> Grain:
    """Return the default deduplication grain: the invoice label and timestamps truncated to the second."""
    return {
        "documento": billing.invoice_label(),
        "data_criacao": floor_to("data_criacao", SECOND),
        "data_execucao": floor_to("data_execucao", SECOND),
    }


def variant_grain() -> Grain:
    """Return the variant grain: no invoice label and entry times rounded to the minute, so duplicates can span invoices."""
    return {
        "documento": F.expr("string(NULL)"),
        "data_criacao": nearest_minute("data_criacao"),
        "data_execucao": F.col("data_execucao"),
    }


def with_stored_fact(tables: Tables, fact: DataFrame) -> Tables:
    """Return a source that makes analyses read a snapshot or the incremental fact instead of re-extracting.

    A job's window then filters the stored rows. These hold the document date without a time, so the window's last
    day is included in full. Non-default keywords, ``fold_codes`` and a start other than midnight are rejected because
    they cannot be applied to the stored rows. Jobs that need more than the fact still read ``tables``.
    """
    parsers = {
        "dt_documento": read_day,
        "data_criacao": read_time,
        "data_execucao": read_time,
    }
    require_columns(fact.columns, FACT_COLUMNS, "The stored fact")
    parsed_columns = {
        name: parsers[name](name)
        for name, data_type in fact.dtypes
        if name in parsers and data_type == "string"
    }
    return ChainMap(
        {_STORED_FACT_KEY: fact.select(*FACT_COLUMNS).withColumns(parsed_columns)},
        tables,
    )


def extract_sales_rows(
    tables: Tables, spec: ExtractSpec = DEFAULT_SPEC, only: Column | None = None
) -> DataFrame:
    """Return the default extract with typed dates and no address join, as the input to the analyses.

    ``only`` is a predicate on the product labels. Passing it here applies it before the first shuffle.
    """
    if _STORED_FACT_KEY in tables:
        fact = _filter_stored_fact(tables[_STORED_FACT_KEY], spec)
        return fact if only is None else fact.where(only)
    extractor = ServiceLineExtractor(tables, spec, only)
    return extractor.as_fact(extractor.identities(default_grain()).distinct())


def _filter_stored_fact(fact: DataFrame, spec: ExtractSpec) -> DataFrame:
    filter_settings = set(spec.sections), set(spec.families), spec.fold_codes
    if (
        filter_settings
        != (set(DEFAULT_SPEC.sections), set(DEFAULT_SPEC.families), False)
        or spec.start.time() != time()
    ):
        raise ValueError(
            "A stored fact can only be cut by whole days; other keywords or codes need the billing tables"
        )
    return fact.where(
        F.col("dt_documento").between(spec.start.date(), spec.last_moment.date())
    )


def extract_variant_rows(tables: Tables, spec: ExtractSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the variant extract with typed dates and no address."""
    extractor = ServiceLineExtractor(tables, spec.variant())
    return extractor.as_fact(extractor.identities(variant_grain()).distinct())


def extract_rows_with_line_counts(
    tables: Tables, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the rows of ``extract_sales_rows``, each with its line count before deduplication in ``linhas``."""
    extractor = ServiceLineExtractor(tables, spec)
    return extractor.as_fact(
        extractor.identities(default_grain())
        .groupBy(*DEDUP_COLUMNS)
        .agg(F.count("*").alias("linhas"))
    )


def format_timestamps(
    fact: DataFrame, columns: Sequence[str] = ("data_criacao", "data_execucao")
) -> DataFrame:
    """Format the timestamp columns as strings in the snapshot format."""
    return fact.withColumns({name: time_text(name) for name in columns})


def build_typed_extract(tables: Tables, spec: ExtractSpec, grain: Grain) -> DataFrame:
    """Build a deduplicated extract with all 20 columns, leaving both timestamp columns typed."""
    extractor = ServiceLineExtractor(tables, spec)
    return extractor.in_full(extractor.identities(grain).distinct())


@job
def sales_extract(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Extract the 20-column fact of cardiology, imaging, surgery and consultation services, with dates as strings.

    Lines that match on all 20 columns are deduplicated, since the fact has no line number to distinguish them.
    """
    return format_timestamps(
        build_typed_extract(open_tables(spark, source), spec, default_grain())
    )


@job
def sales_extract_variant(
    spark: SparkSession, source: Source, *, spec: ExtractSpec = DEFAULT_SPEC
) -> DataFrame:
    """Extract the variant fact: anaesthesia included, date-only window bounds, typed timestamps and no invoice label."""
    return build_typed_extract(
        open_tables(spark, source), spec.variant(), variant_grain()
    ).drop("documento")

"""Prune large tables to the rows that the selected invoices reference, so cost scales with the extract's size."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetload.operators.joins import prefilter_by_keys, is_broadcastable
from vetload.plans.extract.spec import (
    INVOICE_DOCUMENT_TYPE,
    PRODUCT_LINE_TYPE,
    ExtractSpec,
)
from vetload.sources.database import DatabaseTables
from vetload.sources.tables import LazyTables, Tables

# Maps each large table to its join key and the upstream table and column that the extract joins it to.
REFERENCES = {
    "invoice_lines": ("id_cabecalho", "invoice_headers", "id"),
    "cart_lines": ("id", "invoice_lines", "id_linha_carrinho"),
    "animals": ("numero", "invoice_headers", "numero_animal"),
    "pet_owners": ("numero", "invoice_headers", "numero_cliente"),
}
# If the window covers more than this fraction of the headers, pruning costs more than it saves.
_PRUNING_THRESHOLD = 0.5


class InvoiceScope(LazyTables):
    """A view of the tables restricted to ``headers``, with large tables pruned to the related rows.

    Pruning happens at scan time, before any shuffle. If given, ``lines`` overrides the invoice lines table.
    """

    def __init__(
        self, tables: Tables, headers: DataFrame, lines: DataFrame | None = None
    ):
        super().__init__()
        self._tables = ChainMap(
            {"invoice_headers": headers},
            {} if lines is None else {"invoice_lines": lines},
            tables,
        )

    def _open(self, name: str) -> DataFrame:
        if name not in REFERENCES:
            return self._tables[name]
        join_key, upstream_table, upstream_col = REFERENCES[name]
        return prefilter_by_keys(
            self._tables[name], join_key, self[upstream_table].select(upstream_col)
        )


def prune_to_window(tables: Tables, spec: ExtractSpec) -> Tables:
    """Prune most rows outside the date window when worthwhile, without changing the extract's result."""
    if isinstance(tables, DatabaseTables):
        return _push_down_filters(tables, spec)
    if isinstance(tables, InvoiceScope) or is_broadcastable(tables["invoice_lines"]):
        return tables
    headers = tables["invoice_headers"]
    in_window_count, total_count = headers.agg(
        F.count_if(spec.in_window()), F.count("*")
    ).first()
    return (
        tables
        if in_window_count > _PRUNING_THRESHOLD * total_count
        else InvoiceScope(tables, headers.where(spec.in_window()))
    )


def _push_down_filters(tables: DatabaseTables, spec: ExtractSpec) -> DatabaseTables:
    """Push filters down to the database to avoid transferring rows that the extract does not need.

    The database collation may treat ``'A '`` and ``'A'`` as equal, so a predicate is pushed down only if it
    returns a superset of the required rows. Spark applies the exact comparisons afterwards.
    """
    start, end = (
        f"{{ts '{bound.isoformat(' ', 'microseconds')}'}}"
        for bound in (spec.start, spec.last_moment)
    )
    tables = tables.where(
        "invoice_headers", f"data_documento BETWEEN {start} AND {end}"
    )
    if not spec.fold_codes:
        tables = tables.where(
            "invoice_headers", f"documento = '{INVOICE_DOCUMENT_TYPE}'"
        )
        tables = tables.where("invoice_lines", f"tipo_linha = '{PRODUCT_LINE_TYPE}'")
    for name, (join_key, upstream_table, upstream_col) in REFERENCES.items():
        tables = tables.where(
            name,
            f"{join_key} IN (SELECT r.{upstream_col} FROM ({tables.select(upstream_table)}\n) r)",
        )
    return tables

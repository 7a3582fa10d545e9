"""Monthly row counts and hours. Months are based on the entry timestamp, not the document date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from vetload.functions.clock import format_year_month
from vetload.functions.columns import named_columns, quoted
from vetload.functions.parsing import read_money
from vetload.sources.schemas import MissingColumnError, require_columns

REPORT_KEYS = ("classificacao", "centro", "ano", "mes")
PERIOD_SORT_COLUMNS = ("ano", "mes", "centro")

# Substrings used to infer the centre or measure column when a fact table has no ``centro`` or ``hora``.
CENTRE_COLUMN_KEYWORDS = ("centr", "unit")
MEASURE_COLUMN_KEYWORDS = ("hora", "time", "duracao")


def compute_monthly_totals(
    prepared_df: DataFrame, *extra_keys: str, **extra_aggs: str
) -> DataFrame:
    """Aggregate row counts (``contagem``) and exact hours (``horas``) by class, centre, month and ``extra_keys``.

    Groups with a null class, centre or date are kept. Each keyword argument adds a SQL aggregate expression.
    """
    require_columns(prepared_df.columns, [*REPORT_KEYS, "hora"], "The prepared fact")
    return prepared_df.groupBy(*extra_keys, *REPORT_KEYS).agg(
        *named_columns(
            contagem="count(*)", horas="coalesce(sum(hora), 0)", **extra_aggs
        )
    )


def filter_reportable(totals_df: DataFrame) -> DataFrame:
    """Keep the groups with a non-null class, centre and month, and add the ``periodo`` label."""
    reportable_df = totals_df.where(
        "classificacao IS NOT NULL AND centro IS NOT NULL AND ano IS NOT NULL AND mes IS NOT NULL"
    )
    return reportable_df.withColumn("periodo", format_year_month("ano", "mes"))


def build_monthly_report(totals_df: DataFrame) -> DataFrame:
    """Build the long-format workload report. Hours are summed as decimals and only cast to double here."""
    return filter_reportable(totals_df).selectExpr(
        *REPORT_KEYS, "periodo", "contagem", "double(horas) AS total_horas"
    )


def summarize_by_class(totals_df: DataFrame) -> DataFrame:
    """Return the row count and mean hours per class, including non-reportable groups."""
    agg_exprs = named_columns(
        contagem="sum(contagem)", media_horas="double(sum(horas)) / sum(contagem)"
    )
    return (
        totals_df.where("classificacao IS NOT NULL")
        .groupBy("classificacao")
        .agg(*agg_exprs)
    )


def aggregate_by_centre_and_month(
    fact: DataFrame, centre_col: str | None = None, measure_col: str | None = None
) -> DataFrame:
    """Count rows and sum a measure by centre and month, for any fact table with ``ano`` and ``mes``.

    Unspecified columns are inferred; ``medida`` records the measure used. Non-numeric measures are parsed as currency.
    """
    centre_col = centre_col or guess_centre(fact)
    measure_col = measure_col or guess_measure(fact)
    require_columns(fact.columns, [centre_col, measure_col, "ano", "mes"], "The fact")
    amount = F.col(quoted(measure_col))
    if not isinstance(fact.schema[measure_col].dataType, NumericType):
        amount = read_money(amount.cast("string"))
    elif dict(fact.dtypes)[measure_col] in ("float", "double"):
        amount = F.nanvl(amount, F.lit(0))
    amounts_df = fact.select(
        *named_columns(centro=quoted(centre_col), amount=amount), "ano", "mes"
    )
    grouped = amounts_df.dropna(subset=["centro", "ano", "mes"]).groupBy(
        "centro", "ano", "mes"
    )
    return grouped.agg(
        *named_columns(
            periodo=format_year_month("ano", "mes"),
            contagem="count(*)",
            total_horas="double(coalesce(sum(amount), 0))",
            medida=F.lit(measure_col),
        )
    )


def guess_centre(fact: DataFrame) -> str:
    """Infer the centre column: ``centro``, then the first keyword match, then ``classificacao``."""
    return _resolve_column(
        fact,
        [
            "centro",
            *_find_columns_by_keyword(fact, CENTRE_COLUMN_KEYWORDS),
            "classificacao",
        ],
        "centre",
    )


def guess_measure(fact: DataFrame) -> str:
    """Infer the measure column: ``hora``, then the first keyword match, ``valor_venda`` or the first numeric column."""
    numeric_cols = [
        field.name for field in fact.schema if isinstance(field.dataType, NumericType)
    ]
    return _resolve_column(
        fact,
        [
            "hora",
            *_find_columns_by_keyword(fact, MEASURE_COLUMN_KEYWORDS),
            "valor_venda",
            *numeric_cols,
        ],
        "measure",
    )


def _find_columns_by_keyword(fact: DataFrame, keywords: Sequence[str]) -> list[str]:
    return [
        name
        for name in fact.columns
        if any(keyword in name.lower() for keyword in keywords)
    ]


def _resolve_column(fact: DataFrame, candidates: Sequence[str], role: str) -> str:
    matches = [name for name in candidates if name in fact.columns]
    if not matches:
        raise MissingColumnError(
            f"The fact has no column that could serve as its {role}"
        )
    return matches[0]

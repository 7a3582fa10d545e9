"""Clean dates and amounts that exports and spreadsheets stored as strings. None of these jobs requires a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions import parsing
from vetload.functions.clock import to_local_time, period_of, time_text
from vetload.functions.columns import named_columns, quoted
from vetload.functions.parsing import DEFAULT_MONTH, DEFAULT_YEAR
from vetload.plans.archive.selection import open_archive
from vetload.plans.workload.preparation import LOCAL_ZONE, with_entry_month
from vetload.registry import job
from vetload.sources.tables import Source


def strip_time_zones(df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Convert every timezone-aware timestamp column in the schema to local time in ``zone``."""
    timestamp_columns = [
        name for name, data_type in df.dtypes if data_type == "timestamp"
    ]
    return df.withColumns(
        {name: to_local_time(quoted(name), zone) for name in timestamp_columns}
    )


def strip_zone_suffixes(df: DataFrame) -> DataFrame:
    """Strip the time zone suffix from values that start with a timestamp, across all string columns."""
    string_columns = {
        name: F.col(quoted(name))
        for name, data_type in df.dtypes
        if data_type == "string"
    }
    return df.withColumns(
        {
            name: F.when(
                parsing.starts_with_timestamp(column), parsing.without_zone(column)
            ).otherwise(column)
            for name, column in string_columns.items()
        }
    )


def normalize_dates(fact: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Strip time zones and normalize the types of the date columns.

    ``data_execucao`` becomes a string, ``data_criacao`` a timestamp, and ``ano`` and ``mes`` integers. Year and
    month are derived from the entry time or, if that column is missing, from the existing ``ano`` and ``mes``.
    Unparseable values fall back to the default year and month without affecting other rows.
    """
    fact = strip_time_zones(fact, zone)
    dtypes = dict(fact.dtypes)
    if "data_execucao" in dtypes:
        to_string = (
            parsing.without_zone if dtypes["data_execucao"] == "string" else time_text
        )
        fact = fact.withColumn("data_execucao", to_string("data_execucao"))
    if dtypes.get("data_criacao") == "string":
        fact = fact.withColumn("data_criacao", parsing.without_zone("data_criacao"))

    defaults = {"ano": DEFAULT_YEAR, "mes": DEFAULT_MONTH}
    if "data_criacao" in dtypes:
        return with_entry_month(fact, zone).fillna(defaults)
    return fact.withColumns(
        {
            name: parsing.parse_truncated_int(name, defaults[name])
            for name in defaults
            if name in dtypes
        }
    )


@job
def normalize_temporal(
    spark: SparkSession, source: Source, *, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the archive's date columns in timezone-naive local time, with an integer year and month."""
    date_columns = "dt_documento", "data_criacao", "data_execucao"
    cleaned = normalize_dates(open_archive(spark, source, *date_columns), zone)
    return cleaned.selectExpr("linha", "gravado_em", *date_columns, "ano", "mes")


@job
def drop_timezones(
    spark: SparkSession, source: Source, *, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the archive with timezone-aware timestamps converted to local time, as spreadsheets require."""
    return strip_time_zones(open_archive(spark, source), zone)


@job
def drop_zone_suffixes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the archive with time zone suffixes stripped from timestamp strings in any column."""
    return strip_zone_suffixes(open_archive(spark, source))


@job
def parse_timestamps(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each archived row's document date and entry time (null if unparseable) and derive the entry month."""
    df = with_entry_month(open_archive(spark, source, "dt_documento"))
    document_date, period = named_columns(
        dt_documento=parsing.read_day("dt_documento"), periodo=period_of("data_criacao")
    )
    return df.select("linha", document_date, "data_criacao", "ano", "mes", period)


@job
def strip_zone_suffix(
    spark: SparkSession, source: Source, *, column: str = "data_criacao"
) -> DataFrame:
    """Split a timestamp string column into the timestamp text and its time zone suffix."""
    split_columns = named_columns(
        texto=parsing.without_zone(column), marca=parsing.zone_marker(column)
    )
    return open_archive(spark, source, column).select("linha", *split_columns)


@job
def year_month_from_text(
    spark: SparkSession, source: Source, *, column: str = "data_criacao"
) -> DataFrame:
    """Extract the year and month from a date string by position, as a fallback for unparseable dates."""
    year_month_columns = named_columns(
        ano=parsing.year_by_position(column), mes=parsing.month_by_position(column)
    )
    return open_archive(spark, source, column).select("linha", *year_month_columns)


@job
def coerce_year_month(spark: SparkSession, source: Source) -> DataFrame:
    """Coerce year and month columns that a spreadsheet reformatted back to integers."""
    year_month_columns = named_columns(
        ano=parsing.parse_truncated_int("ano_doc", DEFAULT_YEAR),
        mes=parsing.parse_truncated_int("mes_doc", DEFAULT_MONTH),
    )
    return open_archive(spark, source, "ano_doc", "mes_doc").select(
        "linha", *year_month_columns
    )


@job
def parse_currency(
    spark: SparkSession, source: Source, *, column: str = "valor_venda"
) -> DataFrame:
    """Parse a currency string column both without and with support for thousands separators."""
    amounts = named_columns(
        valor=parsing.read_money(column),
        valor_milhar=parsing.read_money(column, thousands=True),
    )
    return open_archive(spark, source, column).select("linha", *amounts)

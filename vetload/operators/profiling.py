"""Column profiling and type downcasting for arbitrary tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetload.functions.columns import named_columns, quoted
from vetload.operators.frames import empty_dataframe, union_by_name

# Bit widths of Spark's integer types, narrowest first.
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}

_PROFILE_SCHEMA = "coluna string, linhas bigint, nulos bigint, minimo bigint, maximo bigint, distintos bigint, rotulo string"
# The smallest pandas-style dtype for each column. Its integer dtypes cannot hold nulls, so those columns use floats.
_INTEGER_DTYPE_SQL = """
    CASE WHEN nulos > 0 THEN 'float32'
         WHEN minimo >= 0 AND maximo < 255 THEN 'uint8'
         WHEN minimo >= 0 AND maximo < 65535 THEN 'uint16'
         WHEN minimo >= 0 AND maximo < 4294967295 THEN 'uint32'
         WHEN minimo > -128 AND maximo < 127 THEN 'int8'
         WHEN minimo > -32768 AND maximo < 32767 THEN 'int16'
         WHEN minimo > -2147483648 AND maximo < 2147483647 THEN 'int32'
         ELSE 'int64' END"""
_TEXT_DTYPE_SQL = "IF(distintos * 2 < linhas, 'category', 'object')"


def get_integer_columns(table: DataFrame) -> list[str]:
    return [name for name, data_type in table.dtypes if data_type in INTEGER_BITS]


def compute_integer_statistics(table: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return ``coluna``, ``tipo``, ``linhas``, ``nulos``, ``minimo`` and ``maximo`` per integer column, in one scan.

    ``extra_aggs`` are SQL aggregates with ``{0}`` as the column placeholder. Requires at least one integer column.
    """
    column_types = dict(table.dtypes)
    agg_templates = {"linhas": "count(*)", "nulos": "count(*) - count({0})"}
    agg_templates |= {
        "minimo": "bigint(min({0}))",
        "maximo": "bigint(max({0}))",
        **extra_aggs,
    }
    fields = ", ".join(
        f"{template} AS {name}" for name, template in agg_templates.items()
    )
    column_aggs = {
        name: f"struct('{column_types[name]}' AS tipo, {fields.format(quoted(name))})"
        for name in get_integer_columns(table)
    }
    return (
        table.agg(*named_columns(**column_aggs))
        .unpivot([], None, "coluna", "figures")
        .select("coluna", "figures.*")
    )


def profile_table(table: DataFrame) -> DataFrame:
    """Return one row per integer or string column, with its range or distinct count and its most compact dtype."""
    profiles = [empty_dataframe(table.sparkSession, _PROFILE_SCHEMA)]
    if get_integer_columns(table):
        integer_stats = compute_integer_statistics(table).drop("tipo")
        profiles.append(
            integer_stats.select(
                "*", *named_columns(distintos="NULL", rotulo=_INTEGER_DTYPE_SQL)
            )
        )
    if text_cols := [name for name, data_type in table.dtypes if data_type == "string"]:
        text_stats = _compute_text_statistics(table, text_cols)
        profiles.append(
            text_stats.select(
                "*",
                *named_columns(minimo="NULL", maximo="NULL", rotulo=_TEXT_DTYPE_SQL),
            )
        )
    return union_by_name(profiles)


def narrowed(table: DataFrame, floats: bool = False) -> DataFrame:
    """Downcast each integer column to the smallest type that holds all its values.

    Doubles are cast to floats only if ``floats`` is set, since that loses precision. Decimals are left unchanged.
    """
    target_types = {
        name: "float"
        for name, data_type in table.dtypes
        if floats and data_type == "double"
    }
    if get_integer_columns(table):
        ranges = (
            compute_integer_statistics(table)
            .select("coluna", "minimo", "maximo")
            .collect()
        )
        target_types |= {
            name: smallest_integer_type(min_value, max_value)
            for name, min_value, max_value in ranges
        }
    return table.withColumns(
        {
            name: F.expr(f"CAST({quoted(name)} AS {target_type})")
            for name, target_type in target_types.items()
        }
    )


def smallest_integer_type(min_value: int | None, max_value: int | None) -> str:
    """Return the narrowest integer type that holds both bounds, or ``bigint`` if either is unknown."""
    if min_value is None or max_value is None:
        return "bigint"
    limits = {name: 2 ** (bits - 1) for name, bits in INTEGER_BITS.items()}
    return next(
        name
        for name, limit in limits.items()
        if -limit <= min_value and max_value < limit
    )


def _compute_text_statistics(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null and exact distinct counts for all string columns with one shuffle on column and value."""
    values = table.selectExpr(*map(quoted, columns), "1 AS _rows")
    # A zero-weight row keeps every column in the result when the table is empty.
    placeholder = table.sparkSession.range(1).selectExpr("0 AS _rows")
    values = values.unionByName(placeholder, allowMissingColumns=True).unpivot(
        "_rows", None, "coluna", "valor"
    )
    value_counts = values.groupBy("coluna", "valor").agg(
        *named_columns(_rows="sum(_rows)")
    )
    return value_counts.groupBy("coluna").agg(
        *named_columns(
            linhas="sum(_rows)",
            nulos="sum(IF(valor IS NULL, _rows, 0))",
            distintos="count(valor)",
        )
    )

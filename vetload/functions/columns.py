"""Helpers for naming and building columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots, hyphens and spaces are safe in expressions."""
    return "`" + name.replace("`", "``") + "`"


def named_columns(**expressions: Column | str) -> list[Column]:
    """Alias each Column or SQL expression with its keyword, e.g. ``agg(*named_columns(linhas="count(*)"))``."""
    return [
        (
            F.expr(f"{value} AS {quoted(name)}")
            if isinstance(value, str)
            else value.alias(name)
        )
        for name, value in expressions.items()
    ]


def money_sum_sql(amount: str, scale: int = 4) -> str:
    """Build SQL for the exact, full-precision sum of the non-null amounts, or 0 if there are none."""
    return f"CAST(coalesce(sum({amount}), 0) AS decimal(38,{scale}))"


def row_hash_sql(columns: Iterable[str], seed: int = 0) -> str:
    """Build SQL for a 64-bit hash of the columns. Spark's hash functions skip nulls, so null flags are hashed too."""
    return f"xxhash64({seed:d}, {', '.join(f'{name}, {name} IS NULL' for name in columns)})"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. An empty input yields a true literal."""
    conditions = list(conditions)
    return reduce(and_, conditions) if conditions else F.lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. An empty input yields a false literal."""
    conditions = list(conditions)
    return reduce(or_, conditions) if conditions else F.lit(False)

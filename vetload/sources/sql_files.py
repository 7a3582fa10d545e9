"""Read and run queries from user-supplied SQL files."""

from __future__ import annotations

import re
from collections.abc import Mapping
from os import PathLike
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vetload.sources.tables import Tables

_COMMENT_OR_QUOTE = re.compile(
    r"""(--[^\n]*|/\*.*?\*/)|'[^']*'|"[^"]*"|`[^`]*`|\[[^\]]*\]""", re.DOTALL
)


def read_sql_file(path: str | PathLike) -> str:
    """Read a single statement from a UTF-8 file, stripping the BOM and any trailing semicolons and comments."""
    if not Path(path).is_file():
        raise FileNotFoundError(f"There is no SQL file at {path}")
    query = strip_terminator(Path(path).read_text(encoding="utf-8-sig"))
    if not query:
        raise ValueError(f"The SQL file {path} is empty")
    return query


def strip_terminator(statement: str) -> str:
    """Strip trailing semicolons, comments and whitespace from a statement."""
    return statement[
        : len(_mask_comments_and_quotes(statement).rstrip("; \t\r\n\f\v"))
    ].strip()


def split_with_clause(query: str) -> tuple[str, str]:
    """Split a query into its leading ``WITH`` clause (empty if absent) and its main ``SELECT``.

    Not all databases allow a ``WITH`` clause inside a subquery.
    """
    masked_query = _mask_comments_and_quotes(query)
    depth = 0
    if re.match(r"[\s;]*WITH\b", masked_query, re.IGNORECASE):
        for token in re.finditer(r"[()]|\bSELECT\b", masked_query, re.IGNORECASE):
            if token[0] in "()":
                depth += 1 if token[0] == "(" else -1
            elif not depth:
                return query[: token.start()], query[token.start() :]
    return "", query


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Tables,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a Spark SQL query against the source tables, binding its ``:name`` markers to ``parameters``.

    The tables are exposed as CTEs scoped to this query, so session views of the same name are neither read nor
    replaced.
    """
    referenced_tables = {
        name: tables[name]
        for name in tables
        if re.search(rf"\b{name}\b", query, re.IGNORECASE)
    }
    if not referenced_tables:
        return spark.sql(query, args=dict(parameters or {}))
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_tables
    )
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)",
        args=dict(parameters or {}),
        **referenced_tables,
    )


def _mask_comments_and_quotes(sql: str) -> str:
    """Replace comments with spaces and quoted text with underscores, preserving character offsets."""
    return _COMMENT_OR_QUOTE.sub(
        lambda match: (" " if match[1] else "_") * len(match[0]), sql
    )

"""Reference SQL queries for cross-checking job output with DuckDB.

Each query is a file in the ``sql`` directory next to its job. A ``{{name}}`` placeholder includes another query.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by query name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def load_sql(name: str) -> str:
    """Load the self-contained query ``name``, which expects views named after the source tables."""
    return read_sql_file(statement_files()[name])


def read_sql_file(path: Path) -> str:
    """Read a SQL file and recursively expand its ``{{name}}`` includes."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"\n{load_sql(match.group(1))}", path.read_text(encoding="utf-8")
    )

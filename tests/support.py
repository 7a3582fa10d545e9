"""Helpers for comparing results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def assert_matches_sql(actual: pa.Table, sql: str, folder: str | Path) -> None:
    with connect_duckdb(folder) as connection:
        assert_same_table(actual, connection.sql(sql).to_arrow_table())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared with a small tolerance."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.null_count == expected_col.null_count, name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i
                for i, (left, right) in enumerate(zip(actual_col, expected_col))
                if left != right
            )
            raise AssertionError(
                f"{actual.slice(index, 1).to_pylist()} instead of {expected.slice(index, 1).to_pylist()}"
            )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def list_visible_files(folder: Path) -> list[str]:
    """List the entry names in ``folder``, excluding the ``_`` and ``.`` prefixed ones that readers skip."""
    return sorted(path.name for path in folder.glob("[!_.]*"))


class PrefetchedResults:
    """Computes the results for a module's selected tests concurrently, since one small job leaves cores idle."""

    def __init__(self, compute: Callable[[str], object], names: Iterable[str]):
        with ThreadPoolExecutor(6) as pool:
            self._futures = {
                name: pool.submit(compute, name) for name in dict.fromkeys(names)
            }

    def __getitem__(self, name: str):
        return self._futures[name].result()


def get_selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the ``name`` parameter of each selected test in the module that uses the requesting fixture."""
    tests = [test for test in request.session.items if test.module is request.module]
    return [
        test.callspec.params["name"]
        for test in tests
        if request.fixturename in test.fixturenames
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action, it includes the final adaptive (AQE) plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {f"key{i}": column for i, column in enumerate(exact_cols + rounded_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )

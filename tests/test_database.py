"""Test JDBC reads against the embedded Derby that ships with Spark. It runs inside the JVM and opens no port."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.books import (
    INTENSIVE_ZONE,
    LOOKUPS,
    make_header,
    line,
    stay,
    write_source_tables,
)
from tests.support import get_physical_plan, collect_rows, collect_values
from vetload.plans.extract.scope import prune_to_window
from vetload.plans.extract.spec import ExtractSpec
from vetload.plans.wards.stays import hospital_stays
from vetload.sources.database import DatabaseConfig, DatabaseTables
from vetload.sources.schemas import SCHEMAS, MissingColumnError
from vetload.sources.sql_files import read_sql_file, split_with_clause

INCLUDED_HEADERS = [
    make_header(1, "2024-09-08 00:30:00.123456", serie=" é'\"\n "),
    make_header(2, estado="A "),
    make_header(3, estado=""),
    make_header(-4, None, serie=None, numero=None, numero_cliente=None),
    make_header(2**62, "2025-06-16 12:00:00", estado="a"),
]
EXCLUDED_HEADERS = [
    make_header(6, documento="FAT "),
    make_header(7, documento="fat"),
    make_header(8, estado="A"),
    make_header(9, estado=None),
    make_header(10, "2025-06-16 12:00:00.000001"),
]
ROWS = {
    "invoice_headers": INCLUDED_HEADERS + EXCLUDED_HEADERS,
    "stays": [
        stay(animal, "2024-09-08 00:30:00", "2024-09-09", id_zona=INTENSIVE_ZONE)
        for animal in (1, 1, 90, None)
    ],
    "invoice_lines": [
        line(row["id"], quantidade=0.125, id_linha_carrinho=1)
        for row in INCLUDED_HEADERS + EXCLUDED_HEADERS
    ],
    "cart_lines": [{"id": 1, "data_criacao": "2024-04-06 23:30:00.5"}],
    "pet_owners": [{"numero": 10, "cep": None, "bairro_morada": "Sé "}],
    "animals": [],
    **LOOKUPS,
}


@pytest.fixture(scope="module")
def url(spark):
    def to_sql_literal(value, data_type: str) -> str:
        if not isinstance(value, str):
            return "NULL" if value is None else str(value)
        text = (
            f"{value} 00:00:00"
            if data_type == "timestamp_ntz" and " " not in value
            else value
        )
        return "'" + text.replace("'", "''") + "'"

    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    derby_types = {"string": "VARCHAR(99)", "timestamp_ntz": "TIMESTAMP"}
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(f"{jdbc_url};create=true")
    ) as connection:
        statement = connection.createStatement()
        for table, records in ROWS.items():
            columns = SCHEMAS[table].items()
            column_defs = ", ".join(
                f"{name} {derby_types.get(data_type, data_type)}"
                for name, data_type in columns
            )
            statement.execute(f"CREATE TABLE {table} ({column_defs})")
            for record in records:
                values = ", ".join(
                    to_sql_literal(record[name], data_type)
                    for name, data_type in columns
                )
                statement.execute(f"INSERT INTO {table} VALUES ({values})")
    return jdbc_url


@pytest.fixture(scope="module")
def same_as_parquet(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("books"), **ROWS | {"invoice_headers": INCLUDED_HEADERS}
    )


@pytest.mark.parametrize("job", [hospital_stays])
def test_job_results_match_for_jdbc_and_parquet_sources(
    spark, url, same_as_parquet, job
):
    assert collect_rows(
        job(spark, DatabaseTables(spark, DatabaseConfig(url)))
    ) == collect_rows(job(spark, same_as_parquet))


def test_pushes_down_numeric_predicates_but_not_string_predicates(spark, url):
    headers = DatabaseTables(spark, DatabaseConfig(url))["invoice_headers"].where(
        "id > 1 AND estado = 'A'"
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", get_physical_plan(headers))
    assert "GreaterThan(ID,1)" in pushed_filters and "EqualTo" not in pushed_filters
    assert collect_rows(headers, "id") == [(8,)]


def test_table_can_be_defined_by_query(spark, url):
    queries = {
        "companies": "SELECT id, descricao AS sigla FROM care_zones WHERE id = 2;",
        "stays": "VALUES 1",
    }
    tables = DatabaseTables(spark, DatabaseConfig(url, readers=1), queries)
    assert collect_rows(tables["companies"]) == [(2, "Enfermaria")]
    with pytest.raises(MissingColumnError):
        tables["stays"]


def test_empty_table_preserves_schema(spark, url):
    animals = DatabaseTables(spark, DatabaseConfig(url))["animals"]
    assert (animals.dtypes, animals.count()) == ([("numero", "bigint")], 0)


def test_connections_are_released_after_failure(spark, url):
    config = DatabaseConfig(url, readers=1)
    sessions = config.read(
        spark,
        "SELECT xid FROM syscs_diag.transaction_table WHERE type = 'UserTransaction'",
    )
    count_before = len(sessions.collect())
    with pytest.raises(Exception, match="halfway"):
        DatabaseTables(spark, config)["stays"].select(
            F.raise_error("halfway")
        ).collect()
    assert len(sessions.collect()) == count_before


@pytest.mark.parametrize("count", [400, 40_000])
def test_outlier_id_does_not_skew_jdbc_partitions(spark, url, count):
    ids = spark.range(0, 8 * count, 8, 1).union(spark.sql(f"VALUES ({2**62}), (NULL)"))
    ids.toDF("ID").write.jdbc(url, f"spread_{count}")
    df = DatabaseConfig(url, readers=4).read(
        spark, f"SELECT id FROM spread_{count}", "id"
    )
    partition_sizes = collect_values(
        df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert (
        sum(partition_sizes) == count + 2
        and len(partition_sizes) == 4
        and max(partition_sizes) < 0.3 * count
    )


def test_prunes_lines_and_lookups_outside_window(spark, url):
    tables = DatabaseTables(spark, DatabaseConfig(url, readers=1))
    september_tables = prune_to_window(
        tables, ExtractSpec(datetime(2024, 9, 1), datetime(2024, 9, 30))
    )
    assert collect_rows(september_tables["invoice_lines"], "id_cabecalho") == [(1,)]
    assert prune_to_window(
        tables, ExtractSpec(datetime(2020, 1, 1), datetime(2020, 2, 1))
    )["cart_lines"].isEmpty()


def test_query_that_cannot_be_a_subquery_runs_unwrapped(spark, url):
    query = "SELECT id, data_criacao FROM invoice_headers WHERE id = 1 ORDER BY id FOR READ ONLY WITH UR; -- done"
    tables = DatabaseTables(spark, DatabaseConfig(url))
    assert collect_rows(tables.query(query), "data_criacao") == [
        (datetime(2024, 9, 8, 0, 30, 0, 123456),)
    ]
    with pytest.raises(Exception, match="(?i)syntax"):
        tables.query(query, split_by="id")


def test_timestamp_columns_do_not_cause_extra_execution_of_sorted_query(spark, url):
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        for method in ("getProperty", "setProperty"):
            connection.createStatement().execute(
                f"CREATE FUNCTION {method}(name VARCHAR(99), marks VARCHAR(99)) RETURNS VARCHAR(99) "
                f"LANGUAGE JAVA PARAMETER STYLE JAVA NO SQL EXTERNAL NAME 'java.lang.System.{method}'"
            )
    # Count executions: each one appends an 'x' to a JVM system property and returns the previous value.
    counter_expr = f"setProperty('{url}', getProperty('{url}', '') || 'x')"
    query = f"SELECT {counter_expr} AS marks, data_criacao FROM invoice_headers WHERE id = 1 ORDER BY data_criacao"
    assert collect_rows(DatabaseConfig(url).run(spark, query)) == [
        ("x", datetime(2024, 9, 8, 0, 30, 0, 123456))
    ]


def test_strips_comments_after_final_semicolon_and_splits_with_clause(tmp_path):
    prefix = "-- it's; first\nWITH a (x) AS (SELECT ')') /* select */ "
    select = "SELECT x, ';--' FROM a"
    (tmp_path / "query.sql").write_text(
        f"{prefix}{select} ; -- that's all;\n/* really; */\n"
    )
    assert split_with_clause(read_sql_file(tmp_path / "query.sql")) == (prefix, select)
    assert split_with_clause(select) == ("", select)

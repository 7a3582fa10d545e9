"""Read from a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.columns import quoted
from vetload.sources.schemas import (
    TEXT_TYPE,
    TIMESTAMP_NTZ_TYPE,
    conform_to_schema,
    to_ddl,
    require_columns,
)
from vetload.sources.sql_files import split_with_clause, strip_terminator
from vetload.sources.tables import LazyTables
from vetload.workspace import resolve_output_folder

FETCH_SIZE = 50_000
# Integer partition column for parallel reads of each table that grows with business volume.
SPLIT_COLUMNS = {
    "invoice_headers": "id",
    "invoice_lines": "id_cabecalho",
    "cart_lines": "id",
    "pet_owners": "numero",
    "animals": "numero",
    "stays": "numero_animal",
    "saved_extracts": "linha",
    "partner_services": "id",
}

# A prime stride avoids sampling bias when keys increase by a fixed increment.
_SAMPLE_STRIDE = 1009
_SAMPLED_KEYS_PER_READER = 4


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC connection settings.

    ``url`` and ``options`` (``user``, ``password`` and any other Spark JDBC option) may contain
    secrets, so they are never printed or persisted. ``readers`` is the maximum number of connections per query.
    Each Spark task opens its own connection and closes it on completion or failure.
    Run the JVMs in a time zone without DST: some JDBC drivers shift timestamps that fall in a DST gap.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    fetch_size: int = FETCH_SIZE
    readers: int = 8

    def read(
        self, spark: SparkSession, query: str, split_by: str | None = None
    ) -> DataFrame:
        """Run a ``SELECT`` in the database's SQL dialect as a subquery and return the result.

        If ``split_by`` names an integer result column, range partitions of roughly equal size are read in parallel.
        Numeric filters on the DataFrame are pushed down. String filters are not, because the database's collation
        could incorrectly drop rows; put any string predicates that are safe to push down in ``query``.
        """
        prefix, select_sql = split_with_clause(strip_terminator(query))
        subquery = f"({select_sql}\n) q"
        unpartitioned_df = self._load(spark, subquery, prefix)
        if split_by is None or self.readers == 1:
            return unpartitioned_df
        require_columns(
            map(str.lower, unpartitioned_df.columns),
            [split_by.strip('"').lower()],
            "The query's result",
        )
        bounds = self._cuts(spark, subquery, prefix, split_by)
        if not bounds:
            return unpartitioned_df
        inner_predicates = [
            f"{split_by} > {lower} AND {split_by} <= {upper}"
            for lower, upper in pairwise(bounds)
        ]
        predicates = [
            f"{split_by} <= {bounds[0]} OR {split_by} IS NULL",
            *inner_predicates,
            f"{split_by} > {bounds[-1]}",
        ]
        return self._load(spark, subquery, prefix, predicates)

    def run(self, spark: SparkSession, query: str) -> DataFrame:
        """Run any query that the database accepts, including one that cannot be used as a subquery.

        The SQL is sent verbatim. A single task streams the result to the shared directory, which Spark then reads
        in parallel. Spark first opens the query to resolve its schema: once, or twice if it has timestamp columns
        and cannot be nested. If the query sorts, the database executes it in full each time.
        """
        query = strip_terminator(query)
        # Spark appends its own SELECT to the prefix, so the trailing "--" comments it out. Column pruning and
        # predicate pushdown are then unsafe, which is why the full result is materialized before it is returned.
        result_df = self._load(
            spark, "unused", f"{query}\n--", times=self._foreseen_times(spark, query)
        )
        output_path = resolve_output_folder(spark, None, "query-result")
        result_df.write.parquet(output_path)
        return spark.read.schema(result_df.schema).parquet(output_path)

    def _foreseen_times(self, spark: SparkSession, query: str) -> list[str]:
        """Return the query's ``timestamp_ntz`` columns without fetching rows, or ``[]`` if it cannot be nested."""
        try:
            return _get_columns_of_type(self.read(spark, query), TIMESTAMP_NTZ_TYPE)
        except (Py4JJavaError, PySparkException):
            return []

    def _cuts(
        self, spark: SparkSession, subquery: str, prefix: str, partition_col: str
    ) -> list[int]:
        """Compute partition bounds from the quantiles of a key sample, or of all keys if the sample is too small."""
        key = F.col("split_key").cast("long")
        quantiles = [i / self.readers for i in range(1, self.readers)]
        for stride in (_SAMPLE_STRIDE, 1):
            sample_query = f"(SELECT {partition_col} AS split_key FROM {subquery} WHERE {{fn MOD({partition_col}, {stride})}} = 0) s"
            keys_df = self._load(spark, sample_query, prefix)
            distinct_count, bounds = keys_df.agg(
                F.approx_count_distinct(key), F.percentile_approx(key, quantiles)
            ).first()
            if distinct_count >= _SAMPLED_KEYS_PER_READER * self.readers:
                break
        return sorted(set(bounds or ()))

    def _load(
        self,
        spark: SparkSession,
        table: str,
        prefix: str,
        predicates: list[str] | None = None,
        times: Sequence[str] = (),
    ) -> DataFrame:
        """Load ``table``, reopening it if it has ``timestamp_ntz`` columns that are not listed in ``times``."""
        options = {
            "fetchsize": self.fetch_size,
            "preferTimestampNTZ": True,
            "prepareQuery": prefix,
            **self.options,
        }

        def read_jdbc(string_cols: Sequence[str]) -> DataFrame:
            # JDBC returns timestamps as instants in the JVM time zone, which shifts them. Read them as strings instead.
            schema_options = (
                {"customSchema": to_ddl(dict.fromkeys(string_cols, TEXT_TYPE))}
                if string_cols
                else {}
            )
            return spark.read.options(**options, **schema_options).jdbc(
                self.url, table, predicates=predicates
            )

        df = read_jdbc(times)
        if extra_timestamp_cols := _get_columns_of_type(df, TIMESTAMP_NTZ_TYPE):
            times = [*times, *extra_timestamp_cols]
            df = read_jdbc(times)
        casts = {
            name: F.col(quoted(name)).cast(TIMESTAMP_NTZ_TYPE)
            for name in df.columns
            if name in times
        }
        df = df.withColumns(casts)
        text_cols = _get_columns_of_type(df, TEXT_TYPE)
        # Spark only pushes down filters on bare columns, so a no-op substr prevents pushdown of string comparisons.
        return df.withColumns(
            {name: F.substr(quoted(name), F.lit(1)) for name in text_cols}
        )


class DatabaseTables(LazyTables):
    """Source tables read directly from a database. Can be passed as the ``source`` of any job.

    If the database's names differ from the declared ones, use ``queries`` to map a table to a custom ``SELECT``.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: DatabaseConfig,
        queries: Mapping[str, str] | None = None,
    ):
        super().__init__()
        self._spark = spark
        self._database = database
        self._queries = queries or {}

    def select(self, table_name: str) -> str:
        """Return the SQL query used to read a table."""
        return strip_terminator(
            self._queries.get(table_name, f"SELECT * FROM {table_name}")
        )

    def where(self, table_name: str, condition: str) -> DatabaseTables:
        """Return a copy with one table filtered by ``condition``, which is evaluated in the database."""
        filtered_query = (
            f"SELECT * FROM ({self.select(table_name)}\n) t WHERE {condition}"
        )
        return DatabaseTables(
            self._spark, self._database, {**self._queries, table_name: filtered_query}
        )

    def query(self, query: str, split_by: str | None = None) -> DataFrame:
        """Run a query verbatim, or as a parallel read partitioned on ``split_by`` if given."""
        return (
            self._database.read(self._spark, query, split_by)
            if split_by
            else self._database.run(self._spark, query)
        )

    def _open(self, name: str) -> DataFrame:
        return conform_to_schema(
            self._database.read(
                self._spark, self.select(name), SPLIT_COLUMNS.get(name)
            ),
            name,
        )


def _get_columns_of_type(df: DataFrame, target_type: str) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == target_type]

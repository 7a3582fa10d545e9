"""Streaming aggregations over invoice headers and lines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.clock import MICROSECOND
from vetload.functions.columns import money_sum_sql, named_columns
from vetload.operators.frames import empty_dataframe
from vetload.operators.intervals import merge_intervals
from vetload.operators.joins import prefilter_by_keys
from vetload.plans.extract import billing
from vetload.plans.extract.spec import CANCELLED_STATUS, DEFAULT_SPEC
from vetload.registry import job
from vetload.sources.batch_table import BATCH_COLUMN, PartitionedTable
from vetload.sources.tables import Source, open_tables
from vetload.streaming.inbox import open_inbox
from vetload.streaming.runner import StreamRunner

_KEY_RANGE_COLUMN = "faixa"
_KEY_RANGE_BITS = 20
_NUM_KEY_RANGES = 4096


@job
def stream_invoice_totals(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain each document's total as its header and lines arrive in any order, flagging a missing header or lines.

    The two streams are unioned and aggregated instead of joined. Partial sums are mergeable, so each micro-batch
    writes only its own and executors hold no state; they are merged when a partition is compacted or read.
    """
    inbox = open_inbox(spark, source)
    runner = StreamRunner(spark, output, every_seconds)
    table = runner.partitioned_table("table", _KEY_RANGE_COLUMN)
    headers = inbox["invoice_headers"].selectExpr(
        "id", "documento", "estado", "true AS has_header", "0L AS linhas"
    )
    lines = billing.select_product_lines(inbox).selectExpr(
        "id", "valor_venda AS valor", "false AS has_header", "1L AS linhas"
    )
    stream_df = _with_key_range(
        headers.unionByName(lines, allowMissingColumns=True).where("id IS NOT NULL"),
        "id",
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        agg_exprs = named_columns(
            documento="first(documento, true)",
            estado="first(estado, true)",
            has_header="bool_or(has_header)",
            linhas="sum(linhas)",
            valor=money_sum_sql("valor"),
        )
        return df.groupBy(_KEY_RANGE_COLUMN, "id").agg(*agg_exprs)

    runner.for_each_batch(
        stream_df,
        lambda batch_df, batch_id: table.add(
            batch_id, batch_df, aggregate_totals, order="id"
        ),
    )
    status = F.when(~F.col("has_header"), "sem_cabecalho").when(
        F.col("linhas") == 0, "sem_linhas"
    )
    documents = aggregate_totals(_read_or_empty(table, stream_df)).withColumn(
        "situacao", status.otherwise("completa")
    )
    return documents.drop(_KEY_RANGE_COLUMN, "has_header")


@job
def stream_centre_activity(
    spark: SparkSession,
    source: Source,
    *,
    lookups: Source,
    output: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain counts of issued and cancelled invoices per centre, in 24-hour windows that slide every six hours."""
    invoices = open_inbox(spark, source)["invoice_headers"].where(
        DEFAULT_SPEC.is_invoice()
    )
    invoices = billing.with_centre_code(
        invoices.dropna(subset=["estado", "data_criacao"]), open_tables(spark, lookups)
    )
    windowed_counts = invoices.groupBy(
        "centro", F.window("data_criacao", "24 hours", "6 hours")
    ).agg(
        *named_columns(
            faturas=f"count_if(estado <> '{CANCELLED_STATUS}')",
            anuladas=f"count_if(estado = '{CANCELLED_STATUS}')",
        )
    )
    activity = windowed_counts.selectExpr(
        "centro", "window.start AS inicio", "faturas", "anuladas"
    )
    return StreamRunner(spark, output, every_seconds).upsert(
        activity, ["centro", "inicio"]
    )


@job
def stream_animal_visits(
    spark: SparkSession,
    source: Source,
    *,
    pause_hours: int = 168,
    output: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Sessionize each animal's invoices into treatment courses, which end after ``pause_hours`` without an invoice.

    Each micro-batch is merged with the stored courses of the animals it contains, so a late invoice can bridge two
    courses. An animal's courses are stored as an array in one row; the minimum gap between them bounds its size.
    The table is range-partitioned and sorted by animal, so a micro-batch reads only the partitions it affects.
    """
    runner = StreamRunner(spark, output, every_seconds)
    table = runner.partitioned_table("table", _KEY_RANGE_COLUMN)
    max_gap = timedelta(hours=pause_hours) - MICROSECOND

    def get_latest_courses(versions: DataFrame) -> DataFrame:
        return versions.groupBy(_KEY_RANGE_COLUMN, "numero_animal").agg(
            F.max_by("cursos", BATCH_COLUMN).alias("cursos")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        animal_keys = batch_df.select("numero_animal")
        existing_df = prefilter_by_keys(
            table.read_beside(batch_df), "numero_animal", animal_keys
        )
        existing_df = existing_df.join(animal_keys, "numero_animal", "left_semi")
        intervals = batch_df.unionByName(get_latest_courses(existing_df)).selectExpr(
            "numero_animal", "inline(cursos)"
        )
        courses = merge_intervals(
            intervals, ["numero_animal"], "inicio", "fim", max_gap, {"faturas": "sum"}
        )
        courses_by_animal = courses.groupBy("numero_animal").agg(
            *named_columns(cursos="collect_list((inicio, fim, faturas))")
        )
        table.add(
            batch_id,
            _with_key_range(courses_by_animal, "numero_animal"),
            get_latest_courses,
            order="numero_animal",
        )

    invoices = billing.valid_invoices(open_inbox(spark, source)).dropna(
        subset=["numero_animal", "data_criacao"]
    )
    initial_course_sql = (
        "array((data_criacao AS inicio, data_criacao AS fim, 1L AS faturas)) AS cursos"
    )
    stream_df = _with_key_range(
        invoices.selectExpr("numero_animal", initial_course_sql), "numero_animal"
    )
    runner.for_each_batch(stream_df, process_batch)
    return get_latest_courses(_read_or_empty(table, stream_df)).selectExpr(
        "numero_animal", "inline(cursos)"
    )


def _with_key_range(df: DataFrame, key: str) -> DataFrame:
    """Add a partition column that groups adjacent keys, which tend to arrive together.

    The modulo caps the number of partitions, even when there are outlier keys.
    """
    return df.withColumn(
        _KEY_RANGE_COLUMN,
        F.pmod(F.shiftright(key, _KEY_RANGE_BITS), F.lit(_NUM_KEY_RANGES)),
    )


def _read_or_empty(table: PartitionedTable, stream_df: DataFrame) -> DataFrame:
    """Read the whole table, or return an empty DataFrame if no batch has been written yet."""
    if table.batches.last() is None:
        return empty_dataframe(
            stream_df.sparkSession, stream_df.schema.toNullable().toDDL()
        ).withColumn(BATCH_COLUMN, F.lit(0))
    return table.read()

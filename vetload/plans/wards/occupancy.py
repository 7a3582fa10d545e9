"""Ward occupancy. A stay occupies a bed from admission (inclusive) to discharge (exclusive)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vetload.functions.clock import micros_between, period_of, timestamp_ntz_literal
from vetload.functions.columns import named_columns
from vetload.operators.intervals import preceding_rows_window, peak_overlap
from vetload.plans.extract.spec import AS_OF
from vetload.plans.wards.stays import (
    MICROS_PER_HOUR,
    DEFAULT_CARE_RULE,
    WARD_KEYS,
    IntensiveCareRule,
    get_labelled_stays,
)
from vetload.registry import job
from vetload.sources.tables import Source, open_tables

# Default start date for ward reports.
WARD_START_DATE = datetime(2024, 1, 1)

_ONE_MICROSECOND = "INTERVAL 1 MICROSECOND"


@job
def daily_ward_census(
    spark: SparkSession,
    source: Source,
    *,
    start: datetime = WARD_START_DATE,
    end: datetime = AS_OF,
    care: IntensiveCareRule = DEFAULT_CARE_RULE,
) -> DataFrame:
    """Count the distinct animals in intensive and general care per centre at each midnight in a date range.

    Stays are not exploded into days. Each emits +1 on its first midnight not covered by the animal's earlier
    stays, and -1 on the day after its last midnight; the census is the running sum of these deltas.
    """
    first_day = f"DATE '{start:%Y-%m-%d}'"
    last_day = f"DATE '{end:%Y-%m-%d}'"
    stays = get_labelled_stays(open_tables(spark, source), care)
    stays = stays.dropna(subset=["numero_animal", "unidade", "data_entrada"])
    overnight_stays = stays.selectExpr(
        *WARD_KEYS,
        "numero_animal",
        f"greatest(date(data_entrada - {_ONE_MICROSECOND}) + 1, {first_day}) AS since",
        f"least(date(data_saida - {_ONE_MICROSECOND}), {last_day}) + 1 AS until",
    ).where("since < until")

    # Reduce to one row per ward, animal and first midnight, regardless of how many records the animal has.
    intervals = overnight_stays.groupBy(*WARD_KEYS, "numero_animal", "since").agg(
        *named_columns(until="max(until)")
    )
    preceding_window = preceding_rows_window([*WARD_KEYS, "numero_animal"], "since")
    intervals = intervals.withColumn(
        "since", F.greatest("since", F.max("until").over(preceding_window))
    ).where("since < until")

    deltas = intervals.selectExpr(
        *WARD_KEYS, "stack(2, since, 1, until, -1) AS (dia, change)"
    )
    day_offsets = f"explode(sequence(0, datediff({last_day}, {first_day}))) AS offset"
    date_spine = (
        stays.select(*WARD_KEYS)
        .distinct()
        .selectExpr("*", day_offsets)
        .selectExpr(*WARD_KEYS, f"{first_day} + offset", "0")
    )
    daily_deltas = (
        deltas.union(date_spine)
        .groupBy(*WARD_KEYS, "dia")
        .agg(*named_columns(change="sum(change)"))
    )
    census = F.sum("change").over(Window.partitionBy(*WARD_KEYS).orderBy("dia"))
    return daily_deltas.where(f"dia BETWEEN {first_day} AND {last_day}").select(
        *WARD_KEYS, "dia", census.alias("animais")
    )


@job
def monthly_bed_hours(
    spark: SparkSession,
    source: Source,
    *,
    start: datetime = WARD_START_DATE,
    end: datetime = AS_OF,
    care: IntensiveCareRule = DEFAULT_CARE_RULE,
) -> DataFrame:
    """Compute stays, admissions and bed hours per centre, care type and month. Open stays are counted up to ``end``."""
    stays = (
        get_labelled_stays(open_tables(spark, source), care)
        .dropna(subset=["unidade", "data_entrada"])
        .distinct()
    )
    clipped_bounds = {
        "since": F.greatest("data_entrada", timestamp_ntz_literal(start)),
        "until": F.least("data_saida", timestamp_ntz_literal(end)),
    }
    months_expr = f"explode(sequence(to_timestamp_ntz(trunc(since, 'month')), until - {_ONE_MICROSECOND}, INTERVAL 1 MONTH)) AS month"
    stay_months = (
        stays.withColumns(clipped_bounds)
        .where("since < until")
        .selectExpr("*", months_expr)
    )

    duration_micros = micros_between(
        F.greatest("since", "month"), F.expr("least(until, month + INTERVAL 1 MONTH)")
    )
    agg_exprs = named_columns(
        estadias="count(*)",
        entradas="count_if(data_entrada >= month)",
        total_horas=F.sum(duration_micros.cast("decimal(20,0)")).cast("double")
        / MICROS_PER_HOUR,
    )
    return stay_months.groupBy(*WARD_KEYS, period_of("month").alias("periodo")).agg(
        *agg_exprs
    )


@job
def peak_ward_occupancy(
    spark: SparkSession, source: Source, *, care: IntensiveCareRule = DEFAULT_CARE_RULE
) -> DataFrame:
    """Find the peak number of concurrently occupied beds per centre and care type, and when it was first reached."""
    stays = (
        get_labelled_stays(open_tables(spark, source), care)
        .dropna(subset=["unidade", "data_entrada"])
        .distinct()
    )
    valid_stays = stays.where("data_saida IS NULL OR data_saida > data_entrada")
    peaks = peak_overlap(valid_stays, WARD_KEYS, "data_entrada", "data_saida")
    return peaks.toDF(*WARD_KEYS, "estadias", "abertas", "pico", "pico_em")

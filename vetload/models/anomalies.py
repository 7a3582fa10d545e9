"""Detect anomalous days for each centre. All window functions here run on at most one row per day and class."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vetload.functions.columns import named_columns
from vetload.functions.text import trimmed
from vetload.plans.extract.spec import (
    AS_OF,
    DEFAULT_SPEC,
    DEFAULT_START_DATE,
    ExtractSpec,
)
from vetload.plans.insights.staffing import TEAM_KEYS, compute_daily_totals
from vetload.plans.workload.rules import DEFAULT_RULES, RuleSet, classify
from vetload.registry import job
from vetload.sources.tables import Source, open_tables
from vetload.workspace import materialize

_NEIGHBOURING_WEEKS = 6
_MIN_INACTIVE_DAYS = 7
# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


@job
def workload_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = 4.0,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Score each centre's daily volume and class mix in standard deviations from that centre's baseline.

    ``sinal`` flags days beyond ``threshold``: ``queda`` suggests an outage, ``pico`` bulk entry, and ``mistura``
    miscoding, with the most over-represented class in ``classe_em_excesso``. Each centre is scored from its first
    service through the last full day of the extract window, so ongoing outages are also flagged.
    """
    spec = spec.pinned()
    return _score_days(
        compute_daily_totals(open_tables(spark, source), TEAM_KEYS, spec, rules),
        spec,
        threshold,
    )


@job
def partner_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = 4.0,
    start: datetime = DEFAULT_START_DATE,
    end: datetime = AS_OF,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Compute the daily scores and flags of ``workload_anomalies`` for partner clinics, from their service records."""
    services_df = open_tables(spark, source)["partner_services"].dropna(
        subset=["centro", "data_criacao"]
    )
    group_keys = named_columns(centro=trimmed("centro"), dia="date(data_criacao)")
    grouped = classify(services_df, rules).groupBy("classificacao", *group_keys)
    return _score_days(
        grouped.agg(*named_columns(contagem="count(*)")),
        ExtractSpec(start, end),
        threshold,
    )


def _score_days(counts_df: DataFrame, spec: ExtractSpec, threshold: float) -> DataFrame:
    first_day, last_day = (
        f"DATE '{day:%Y-%m-%d}'"
        for day in (spec.start, spec.last_moment - timedelta(days=1))
    )
    counts_df = materialize(counts_df.where(f"dia BETWEEN {first_day} AND {last_day}"))
    start_dates_df = counts_df.groupBy("centro").agg(
        *named_columns(opened="unix_date(min(dia))")
    )
    calendar_df = start_dates_df.selectExpr(
        "centro", f"explode(sequence(opened, unix_date({last_day}))) AS day"
    )
    calendar_df = calendar_df.selectExpr("centro", "date_from_unix_date(day) AS dia")
    daily_df = _with_volume_score(
        calendar_df.join(
            _class_mix_scores(counts_df), ["centro", "dia"], "left"
        ).fillna(0)
    )

    score_cols = named_columns(
        desvio_volume=_rescale_by_mad("volume"), desvio_mistura=_rescale_by_mad("mix")
    )
    flag = (
        F.when(F.col("desvio_volume") <= -threshold, "queda")
        .when(F.col("desvio_volume") >= threshold, "pico")
        .when(F.col("desvio_mistura") >= threshold, "mistura")
    )
    return daily_df.select(
        "centro", "dia", "contagem", "esperado", *score_cols, "classe_em_excesso"
    ).withColumn("sinal", flag)


def _with_volume_score(daily_df: DataFrame) -> DataFrame:
    """Score each day's volume against the rolling median of the same weekday in the surrounding weeks.

    The median tracks seasonality and is robust to outliers. Inactive periods of a week or more are excluded so that
    they cannot become the baseline; each is scored as a whole against the forward-filled baseline from before it.
    The square root transform stabilises the variance of the counts (Anscombe, 1948).
    """
    last_active = F.max(F.expr("IF(contagem > 0, dia, NULL)")).over(
        Window.partitionBy("centro").orderBy("dia")
    )
    gap_window = Window.partitionBy("centro", "last_active")
    is_inactive = (F.col("contagem") == 0) & (
        F.count("*").over(gap_window) > _MIN_INACTIVE_DAYS
    )
    daily_df = daily_df.withColumn("last_active", last_active).withColumn(
        "silent", is_inactive
    )

    weekday_window = Window.partitionBy("centro", F.weekday("dia"), "silent").orderBy(
        "dia"
    )
    rolling_median = F.percentile("contagem", 0.5).over(
        weekday_window.rowsBetween(-_NEIGHBOURING_WEEKS, _NEIGHBOURING_WEEKS)
    )
    forward_filled = F.last("usual", ignorenulls=True).over(
        Window.partitionBy("centro", F.weekday("dia")).orderBy("dia")
    )
    daily_df = daily_df.withColumn("usual", F.when(~F.col("silent"), rolling_median))
    daily_df = daily_df.withColumn("esperado", F.coalesce(forward_filled, F.lit(0)))

    expected_in_gap = F.sum(F.expr("IF(silent, esperado, 0)")).over(gap_window)
    expected = F.when(
        F.col("silent") & (F.col("esperado") > 0), expected_in_gap
    ).otherwise(F.col("esperado"))
    return daily_df.withColumn(
        "volume", 2 * (F.sqrt(F.col("contagem") + 0.375) - F.sqrt(expected + 0.375))
    )


def _class_mix_scores(counts_df: DataFrame) -> DataFrame:
    """Return the total count per centre and day, and how far its class distribution is from the centre's overall one.

    The distance is a G-statistic, converted from chi-square to a z-score (Wilson and Hilferty, 1931).
    """

    def sum_counts_by(*keys: str) -> Column:
        return F.sum("contagem").over(Window.partitionBy("centro", *keys))

    n_classes = F.size(
        F.collect_set("classificacao").over(Window.partitionBy("centro"))
    )
    expected = sum_counts_by("dia") * (sum_counts_by("classificacao") / sum_counts_by())
    contingency_df = counts_df.select(
        "*",
        *named_columns(expected=expected, freedom=F.greatest(n_classes - 1, F.lit(1))),
    )
    daily_df = contingency_df.groupBy("centro", "dia", "freedom").agg(
        *named_columns(
            distance="double(greatest(2 * sum(CAST(contagem * ln(contagem / expected) AS decimal(28,9))), 0))",
            classe_em_excesso="max_by(classificacao, ((contagem - expected) / sqrt(expected), classificacao))",
            contagem="sum(contagem)",
        )
    )
    variance = 2 / (9 * F.col("freedom"))
    return daily_df.withColumn(
        "mix",
        (F.cbrt(F.col("distance") / F.col("freedom")) - 1 + variance)
        / F.sqrt(variance),
    )


def _rescale_by_mad(score_col: str) -> Column:
    """Rescale a score by the centre's MAD to correct for overdispersion, since services are clustered in visits."""
    robust_std = _MAD_SCALE_FACTOR * F.median(
        F.when(~F.col("silent"), F.abs(score_col))
    ).over(Window.partitionBy("centro"))
    return F.col(score_col) / F.greatest(robust_std, F.lit(1))

"""Forecast the daily workload of each centre."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vetload.functions.columns import named_columns
from vetload.plans.extract.spec import DEFAULT_SPEC, ExtractSpec
from vetload.plans.insights.staffing import compute_daily_totals
from vetload.plans.workload.rules import DEFAULT_RULES, RuleSet
from vetload.registry import job
from vetload.sources.tables import Source, open_tables
from vetload.workspace import materialize

# Both periods are whole weeks, so that every weekday has equal weight.
_YEAR_DAYS = 364
_SEASONAL_WINDOW_DAYS = 35
# Prior strength: the observed hours needed to move a ratio halfway from its prior to its observed value.
_PRIOR_HOURS = 500


@job
def workload_forecast(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2025, 4, 20),
    days: int = 56,
    spec: ExtractSpec = DEFAULT_SPEC,
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Forecast each centre's daily standard hours from ``first_day`` using earlier data, and include the actuals.

    The forecast is the product of the centre's mean over the past year (``horas_base``), its weekday factor and a
    chain-wide seasonal factor. The seasonal factor compares the same weeks a year ago with the year before them, so
    it captures both seasonality and growth. Weekday factors of small centres are shrunk towards the chain's.
    """
    if not 0 < days <= _YEAR_DAYS - _SEASONAL_WINDOW_DAYS // 2:
        raise ValueError(
            f"A forecast can cover 1 to {_YEAR_DAYS - _SEASONAL_WINDOW_DAYS // 2} days"
        )
    origin = f"DATE '{first_day:%Y-%m-%d}'"
    daily_df = compute_daily_totals(
        open_tables(spark, source), ("centro",), spec, rules
    )
    daily_df = materialize(
        daily_df.selectExpr(
            "*", f"datediff(dia, {origin}) AS day", "weekday(dia) AS weekday"
        )
    )
    history_df = daily_df.where(f"day < 0 AND dia >= DATE '{spec.start:%Y-%m-%d}'")

    baseline_df = history_df.groupBy("centro").agg(
        *named_columns(
            horas_base=f"double(sum(IF(day >= -{_YEAR_DAYS}, horas, 0))) / {_YEAR_DAYS}",
            own_total="double(sum(horas))",
        )
    )
    horizon_df = baseline_df.selectExpr(
        "*", f"explode(sequence(0, {days - 1:d})) AS day"
    )
    horizon_df = horizon_df.selectExpr(
        "*", f"{origin} + day AS dia", f"weekday({origin} + day) AS weekday"
    )
    weekday_hours_df = history_df.groupBy("centro", "weekday").agg(
        *named_columns(own_hours="double(sum(horas))")
    )
    joined_df = (
        horizon_df.join(
            daily_df.select("centro", "day", "horas"), ["centro", "day"], "left"
        )
        .join(weekday_hours_df, ["centro", "weekday"], "left")
        .join(_global_weekday_shares(history_df), "weekday", "left")
        .join(_global_seasonal_factors(history_df), "day", "left")
        .fillna({"horas": 0, "own_hours": 0, "chain_share": 0, "season": 1})
    )
    weekday_share = f"(own_hours + {_PRIOR_HOURS} * 7 * chain_share) / (own_total + {_PRIOR_HOURS} * 7)"
    forecast_expr = f"horas_base * 7 * {weekday_share} * season AS horas_previstas"
    return joined_df.selectExpr(
        "centro", "dia", "double(horas) AS horas_reais", "horas_base", forecast_expr
    )


def _global_weekday_shares(history_df: DataFrame) -> DataFrame:
    """Return each weekday's share of the total hours across all centres."""
    weekday_hours_df = history_df.groupBy("weekday").agg(
        *named_columns(horas="sum(horas)")
    )
    return weekday_hours_df.selectExpr(
        "weekday", "try_divide(double(horas), sum(horas) OVER ()) AS chain_share"
    )


def _global_seasonal_factors(history_df: DataFrame) -> DataFrame:
    """Return, per forecast day, chain-wide hours around that day a year ago relative to the year before, if available."""
    reference_year_df = history_df.where(
        f"day BETWEEN -{2 * _YEAR_DAYS} AND -{_YEAR_DAYS + 1}"
    )
    total_hours, min_day = reference_year_df.selectExpr(
        "double(sum(horas))", "min(day)"
    ).first()
    if min_day is None:
        return history_df.selectExpr("day", "1D AS season").limit(0)
    expected_hours = total_hours / (-min_day - _YEAR_DAYS) * _SEASONAL_WINDOW_DAYS
    target_days_expr = f"explode(sequence(day + {_YEAR_DAYS - _SEASONAL_WINDOW_DAYS // 2}, day + {_YEAR_DAYS + _SEASONAL_WINDOW_DAYS // 2})) AS day"
    seasonal_factor = (
        f"double(sum(horas) + {_PRIOR_HOURS}) / {expected_hours + _PRIOR_HOURS}D"
    )
    return (
        history_df.selectExpr("horas", target_days_expr)
        .groupBy("day")
        .agg(*named_columns(season=seasonal_factor))
    )

"""A global model pooled across all series to improve forecasts for short and sparse ones.

Each series is normalized by a market index, based on the total of all series, to remove trend,
seasonality and bulk-order spikes. A forecast is a weighted sum of the normalized series' rolling
means, multiplied by the market forecast. The weights are shared and are fitted by minimizing
absolute error over every month of every series.
"""

import datetime
import math
from collections.abc import Mapping, Sequence
from statistics import median

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.forecasting.models import (
    validate_horizon,
    forecast_series,
    expand_future_months,
)
from starmart.forecasting.series import (
    fill_month_gaps,
    month_order_window,
    filter_through_month,
)
from starmart.functions.dates import month_number
from starmart.functions.numbers import clamp_non_negative, finite_or_zero
from starmart.operators.columns import literal_array
from starmart.runtime.scratch import materialize

# Rolling mean revenue over 1, 3, 6 and 12 months, plus the 12-month mean scaled by the fraction of
# the last 3 and 12 months with sales, to distinguish temporary gaps from discontinued products.
FEATURES = ("mean_1", "mean_3", "mean_6", "mean_12", "active_3", "active_12")

_INITIAL_WEIGHTS = (0.0, 0.0, 0.0, 1.0, 0.0, 0.0)
_REWEIGHTING_PASSES = 3
_RECENT_MONTHS = 6
# Maximum ratio of a month's total to the total implied by all series except the largest.
_BULK_TOLERANCE = 1.1
# Round weights so that floating-point summation order across tasks does not affect forecasts.
_WEIGHT_DECIMALS = 5


def forecast_pooled(
    series: DataFrame,
    last_month: datetime.date,
    horizon: int = 3,
    by: Sequence[str] = (),
) -> DataFrame:
    """Forecast `horizon` months after `last_month` for every series that has started by then.

    Data after `last_month` is excluded from both the weights and the market index.
    """
    validate_horizon(horizon)
    market_index = _market_index(
        filter_through_month(series, last_month), last_month, horizon
    )
    training_df = materialize(
        _build_training_examples(
            fill_month_gaps(series, by, last_month), market_index, horizon, by
        )
    )
    weights = _INITIAL_WEIGHTS
    for _ in range(_REWEIGHTING_PASSES):
        weights = _refit_weights(training_df, weights)
    latest_df = training_df.filter(F.col("year_month") == last_month)
    future_df = expand_future_months(
        latest_df.withColumnRenamed("year_month", "last_month"), horizon
    )
    prediction = clamp_non_negative(
        finite_or_zero(_predict_level(weights) * market_index)
    )
    return future_df.select(
        *by, "months_ahead", "year_month", prediction.alias("forecast")
    )


def evaluate_pooled_model(
    series: DataFrame,
    last_month: datetime.date,
    horizon: int = 3,
    by: Sequence[str] = (),
) -> DataFrame:
    """Train through `last_month`; return the actual, linear baseline and forecast per test month."""
    baseline_df = forecast_series(series, "linear", horizon, by, through=last_month)
    join_keys = [*by, "year_month"]
    return (
        forecast_pooled(series, last_month, horizon, by)
        .join(
            baseline_df.select(*join_keys, F.col("forecast").alias("baseline")),
            join_keys,
        )
        .join(series, join_keys, "left")
        .select(
            *join_keys, F.zeroifnull("revenue").alias("actual"), "baseline", "forecast"
        )
    )


def _market_index(
    training_df: DataFrame, last_month: datetime.date, horizon: int
) -> Column:
    """Return the total market size in `year_month` relative to the median month.

    The index is observed through `last_month` and forecast afterwards. Months without sales default
    to 1. A bulk order in one series is not representative of the market, so each month's total is
    capped based on the revenue of the remaining series.
    """
    months_ahead = month_number(F.col("year_month")) - month_number(F.lit(last_month))
    abs_revenue = F.abs("revenue")
    totals_df = training_df.groupBy(months_ahead).agg(
        F.sum(abs_revenue).alias("total"), F.max(abs_revenue)
    )
    monthly_totals = sorted(totals_df.filter(F.col("total") > 0).collect())
    if not monthly_totals:
        return F.lit(1.0)
    shares_excluding_largest = {
        month: float(1 - largest / total) for month, total, largest in monthly_totals
    }
    min_share = median(shares_excluding_largest.values()) / _BULK_TOLERANCE
    log_levels = {month: math.log(total) for month, total, _ in monthly_totals}
    for month, share in shares_excluding_largest.items():
        log_levels[month] += math.log(share / min_share) if 0 < share < min_share else 0
    first_month = min(log_levels)
    median_level = median(log_levels.values())
    log_levels |= forecast_levels(log_levels, horizon)
    index = (
        math.exp(log_levels.get(month, median_level) - median_level)
        for month in range(first_month, horizon + 1)
    )
    return F.coalesce(
        F.get(literal_array(index, "double"), months_ahead - first_month), F.lit(1.0)
    )


def forecast_levels(log_levels: Mapping[int, float], horizon: int) -> dict[int, float]:
    """Forecast log market levels from median estimates of trend, seasonality and recent residuals.

    Trend and seasonality get full weight with at least twelve year-over-year differences, and are
    shrunk towards zero when fewer are available.
    """
    future_months = range(1, horizon + 1)
    yoy_diffs = [
        level - log_levels[month - 12]
        for month, level in log_levels.items()
        if month - 12 in log_levels
    ]
    shrinkage_factor = min(len(yoy_diffs) / 12, 1)
    growth = shrinkage_factor * median(yoy_diffs or [0]) / 12
    detrended = {month: level - growth * month for month, level in log_levels.items()}
    levels_by_season = (
        [level for month, level in detrended.items() if month % 12 == season]
        for season in range(12)
    )
    seasonality = [
        shrinkage_factor * median(levels or detrended.values())
        for levels in levels_by_season
    ]
    residuals = [level - seasonality[month % 12] for month, level in detrended.items()]
    recent_residual = median(residuals[-_RECENT_MONTHS:])
    return {
        month: growth * month + seasonality[month % 12] + recent_residual
        for month in future_months
    }


def _build_training_examples(
    filled_df: DataFrame, market_index: Column, horizon: int, by: Sequence[str]
) -> DataFrame:
    """Build each month's `FEATURES` and future `targets`, normalized by the market index."""
    window = month_order_window(by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    normalized_df = filled_df.withColumn(
        "mean_1", F.expr("double(revenue)") / market_index
    )
    cumulative_df = normalized_df.withColumns(
        {
            "age": F.row_number().over(window),
            "total": F.sum("mean_1").over(cumulative_window),
            "months_sold": F.count_if(F.col("mean_1") > 0).over(cumulative_window),
        }
    )

    def rolling_mean(cumulative_col: str, months: int) -> Column:
        rolling_sum = F.col(cumulative_col) - F.lag(cumulative_col, months, 0).over(
            window
        )
        return rolling_sum / F.least("age", F.lit(months))

    def activity_scaled_mean(months: int) -> Column:
        return rolling_mean("total", 12) * rolling_mean("months_sold", months)

    return cumulative_df.select(
        *by,
        "year_month",
        "mean_1",
        *(
            rolling_mean("total", months).alias(f"mean_{months}")
            for months in (3, 6, 12)
        ),
        *(activity_scaled_mean(months).alias(f"active_{months}") for months in (3, 12)),
        F.array(*(F.lead("mean_1", h + 1).over(window) for h in range(horizon))).alias(
            "targets"
        ),
    )


def _predict_level(weights: Sequence[float]) -> Column:
    return sum(
        F.col(name) * weight for name, weight in zip(FEATURES, weights, strict=True)
    )


def _refit_weights(
    training_df: DataFrame, weights: Sequence[float]
) -> tuple[float, ...]:
    """Run one iteratively reweighted least squares (IRLS) pass, weighting by inverse error.

    Spark aggregates the normal equations; only that small system is solved on the driver.
    """
    examples_df = training_df.withColumn("target", F.explode("targets")).filter(
        "target IS NOT NULL"
    )
    error = F.col("target") - _predict_level(weights)
    weighted_df = examples_df.withColumns(
        {
            "error": error,
            "influence": 1 / F.hypot(error, 0.1 * F.abs("mean_12") + 1),
        }
    )
    sum_exprs = [
        f"sum(influence * {a} * {b})" for a in FEATURES for b in (*FEATURES, "error")
    ]
    totals = [total or 0.0 for total in weighted_df.selectExpr(*sum_exprs).first()]
    normal_equations = np.reshape(totals, (len(FEATURES), -1))
    step = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-9
    )[0]
    return tuple(np.round(weights + step, _WEIGHT_DECIMALS).tolist())

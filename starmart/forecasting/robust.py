"""Linear trend fitting that is robust to outliers such as bulk orders and partial months.

The fit minimizes the pseudo-Huber loss `sum(sqrt(delta^2 + residual^2))`, which is quadratic for
residuals below `delta` and linear above. There is no closed-form solution, so Spark builds the
series and each task solves them in batches with NumPy, which avoids one Spark job per iteration.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_number

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# `delta` is this fraction of a series' mean absolute revenue, but at least `MIN_SMOOTHING`.
SMOOTHING_SHARE = 0.1
MIN_SMOOTHING = 1.0

_MAX_ITERATIONS = 500
_RELATIVE_TOLERANCE = 1e-15
_NEWTON_STEPS = (1.0, 0.25, 0.05)
_FIT_SCHEMA = "month_count int, slope double, intercept double, loss double"


def fit_robust_trend(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit a robust trend to each series, returning `slope`, `intercept` and the minimized `loss`."""
    observation = F.struct(
        month_number(F.col("year_month")).alias("month"),
        F.col("revenue").cast("double").alias("revenue"),
    )
    grouped_df = series.groupBy(*by).agg(
        F.sort_array(F.collect_list(observation)).alias("months")
    )
    fit = F.pandas_udf(_fit_batch, _FIT_SCHEMA)(
        F.col("months.month"), F.col("months.revenue")
    )
    return (
        grouped_df.where(F.size("months") > 0)
        .select(*by, fit.alias("fit"))
        .select(*by, "fit.*")
    )


def _fit_batch(months: pd.Series, revenues: pd.Series) -> pd.DataFrame:
    """Fit a batch of series, stacking those of equal length into a matrix with zero-filled gaps."""
    months, revenues = months.to_numpy(), revenues.to_numpy()
    lengths = np.array(
        [series_months[-1] - series_months[0] + 1 for series_months in months],
        dtype="int32",
    )
    fits = np.zeros((len(lengths), 3))
    for length in np.unique(lengths):
        series_indices = np.flatnonzero(lengths == length)
        revenue_matrix = np.zeros((len(series_indices), length))
        for row, series_idx in enumerate(series_indices):
            revenue_matrix[row, months[series_idx] - months[series_idx][0]] = revenues[
                series_idx
            ]
        fits[series_indices] = _minimise_loss(revenue_matrix)
    return pd.DataFrame(fits, columns=["slope", "intercept", "loss"]).assign(
        month_count=lengths
    )


def _minimise_loss(y: np.ndarray) -> np.ndarray:
    """Return the fitted slope, intercept and loss for each row of `y`.

    Each iteration picks the best candidate from a reweighted least-squares step, which never
    increases the loss, and damped Newton steps, which converge quickly near the optimum.
    """
    delta = np.maximum(
        SMOOTHING_SHARE * np.abs(y).mean(axis=1, keepdims=True), MIN_SMOOTHING
    )
    if y.shape[1] == 1:
        return np.hstack([np.zeros_like(y), y, delta])
    coefs = _weighted_least_squares_step(y, np.ones_like(y))
    loss = _loss(y, delta, coefs)
    active_idx = np.arange(len(y))
    for _ in range(_MAX_ITERATIONS):
        residual = y[active_idx] - _evaluate_trend(coefs[active_idx], y.shape[1])
        weight = 1 / np.sqrt(delta[active_idx] ** 2 + residual**2)
        newton_step = _weighted_least_squares_step(
            residual * weight, (delta[active_idx] * weight) ** 2 * weight
        )
        steps = [
            _weighted_least_squares_step(residual * weight, weight),
            *(newton_step * s for s in _NEWTON_STEPS),
        ]
        candidates = coefs[active_idx] + np.stack(steps)
        losses = np.stack(
            [
                _loss(y[active_idx], delta[active_idx], candidate)
                for candidate in candidates
            ]
        )
        best_idx = losses.argmin(axis=0), np.arange(len(active_idx))
        improved = losses[best_idx] < loss[active_idx] * (1 - _RELATIVE_TOLERANCE)
        coefs[active_idx], loss[active_idx] = candidates[best_idx], losses[best_idx]
        active_idx = active_idx[improved]
        if not len(active_idx):
            return np.column_stack([coefs, loss])
    raise ArithmeticError(
        f"{len(active_idx)} trends did not converge in {_MAX_ITERATIONS} iterations"
    )


def _evaluate_trend(coefs: np.ndarray, length: int) -> np.ndarray:
    return coefs[:, :1] * np.arange(length) + coefs[:, 1:]


def _loss(y: np.ndarray, delta: np.ndarray, coefs: np.ndarray) -> np.ndarray:
    return np.sqrt(delta**2 + (y - _evaluate_trend(coefs, y.shape[1])) ** 2).sum(axis=1)


def _weighted_least_squares_step(
    weighted_y: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Return the slope and intercept of the weighted least-squares fit to `weighted_y / weight`."""
    t = np.arange(weighted_y.shape[1])
    total_weight = weight.sum(axis=1)
    t_mean = (weight * t).sum(axis=1) / total_weight
    t_centered = t - t_mean[:, None]
    slope = (weighted_y * t_centered).sum(axis=1) / (weight * t_centered**2).sum(axis=1)
    return np.column_stack(
        [slope, weighted_y.sum(axis=1) / total_weight - slope * t_mean]
    )

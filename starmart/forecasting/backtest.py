"""Evaluate the forecast methods on a holdout period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.forecasting.models import (
    METHODS,
    validate_horizon,
    fit_model_agg,
    build_observations,
    predict,
)


def _fit_with_holdout(series: DataFrame, holdout: int, by: Sequence[str]) -> DataFrame:
    """Return the training-period model, holdout actuals and full-history model for each series."""
    validate_horizon(holdout)
    actuals = [
        F.sum(
            F.when(F.col("months_to_end") == months_to_end, F.col("revenue")).otherwise(
                0.0
            )
        )
        for months_to_end in reversed(range(holdout))
    ]
    return (
        build_observations(series, by)
        .groupBy(*by)
        .agg(
            fit_model_agg(holdout).alias("trained"),
            F.array(*actuals).alias("actuals"),
            fit_model_agg().alias("model"),
        )
    )


def _forecast_errors(method: str, holdout: int) -> list[Column]:
    return [
        predict(F.col("trained"), method, F.lit(month + 1)) - F.col("actuals")[month]
        for month in range(holdout)
    ]


def _mean_absolute_error(method: str, holdout: int) -> Column:
    return sum(F.abs(error) for error in _forecast_errors(method, holdout)) / holdout


def backtest(series: DataFrame, holdout: int = 6, by: Sequence[str] = ()) -> DataFrame:
    """Compute each method's MAE and bias over the last `holdout` months of each series.

    Positive bias means over-forecasting. Series no longer than `holdout` produce no rows.
    """
    scores = [
        F.struct(
            F.lit(method).alias("method"),
            F.col("trained.month_count").alias("train_months"),
            _mean_absolute_error(method, holdout).alias("mae"),
            (sum(_forecast_errors(method, holdout)) / holdout).alias("bias"),
        )
        for method in METHODS
    ]
    models_df = _fit_with_holdout(series, holdout, by).filter(
        F.col("trained").isNotNull()
    )
    return models_df.select(*by, F.inline(F.array(*scores)))


def forecast_by_best_method(
    series: DataFrame, holdout: int = 3, margin: float = 1e-4, by: Sequence[str] = ()
) -> DataFrame:
    """Forecast the next month of each series using the method with the lower holdout MAE.

    Defaults to the linear trend. The growth method is selected only if it lowers MAE by more than
    `margin` and the training period is at least as long as the holdout period.
    """
    has_enough_history = F.col("trained.month_count") >= holdout
    mae_columns = {
        f"{method}_mae": F.when(
            has_enough_history, _mean_absolute_error(method, holdout)
        )
        for method in METHODS
    }
    is_growth_better = F.col("linear_mae") - F.col("growth_mae") > margin
    linear_forecast, growth_forecast = (
        predict(F.col("model"), method, F.lit(1)) for method in METHODS
    )
    scored_df = (
        _fit_with_holdout(series, holdout, by)
        .filter(F.col("model").isNotNull())
        .withColumns(mae_columns)
    )
    return scored_df.select(
        *by,
        *mae_columns,
        F.when(is_growth_better, "growth").otherwise("linear").alias("method"),
        F.when(is_growth_better, growth_forecast)
        .otherwise(linear_forecast)
        .alias("forecast"),
    )

"""Standard forecast models: a linear trend and compound growth at the mean monthly rate."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.forecasting.series import (
    fill_month_gaps,
    growth_rate,
    month_order_window,
    filter_through_month,
    with_period_index,
)
from starmart.functions.dates import month_number
from starmart.functions.numbers import clamp_non_negative
from starmart.operators.metrics import revenue_by_month
from starmart.operators.selection import Selection, select_sales

METHODS = ("linear", "growth")
MAX_HORIZON = 24


def validate_horizon(horizon: int) -> None:
    if not isinstance(horizon, int) or not 1 <= horizon <= MAX_HORIZON:
        raise ValueError(
            f"The horizon must be 1 to {MAX_HORIZON} months, not {horizon!r}"
        )


def validate_method(method: str) -> None:
    if method not in METHODS:
        raise ValueError(
            f"Unknown forecast method {method!r}; choose {' or '.join(METHODS)}"
        )


def build_observations(
    series: DataFrame, by: Sequence[str], through: datetime.date | None = None
) -> DataFrame:
    """Add the `period_index`, `months_to_end` and `next_revenue` columns for `fit_model_agg`."""
    month = month_number(F.col("year_month"))
    window = month_order_window(by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_is_adjacent = F.lead(month).over(window) == month + 1
    end_month = (
        F.max(month).over(full_window)
        if through is None
        else month_number(F.lit(through))
    )
    revenue_df = filter_through_month(series, through).withColumn(
        "revenue", F.col("revenue").cast("double")
    )
    return with_period_index(revenue_df, by).withColumns(
        {
            "months_to_end": end_month - month,
            "next_revenue": F.when(
                next_is_adjacent, F.lead("revenue").over(window)
            ).otherwise(0.0),
        }
    )


def fit_model_agg(holdout: int = 0) -> Column:
    """Return an aggregate expression that fits both models to the output of `build_observations`.

    The last `holdout` months are excluded. Zero-revenue months contribute nothing to the sums, so
    gap filling is unnecessary. The result is null if no training months remain.
    """
    t = F.col("period_index")
    y = F.col("revenue")
    months_to_end = F.col("months_to_end") - holdout

    def sum_if(term: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, term).otherwise(0.0))

    month_count = F.max(t + months_to_end) + 1
    n = month_count.cast("double")
    # `t - months_to_end` is twice the month's offset from the midpoint of the training period.
    slope = F.coalesce(
        F.try_divide(6 * sum_if((t - months_to_end) * y, months_to_end >= 0), n**3 - n),
        F.lit(0.0),
    )
    growth_sum = sum_if(growth_rate(F.col("next_revenue"), y), months_to_end > 0)
    model = F.struct(
        month_count.alias("month_count"),
        slope.alias("slope"),
        (sum_if(y, months_to_end >= 0) / n - slope * (n - 1) / 2).alias("intercept"),
        (growth_sum / n).alias("mean_growth"),
        sum_if(y, months_to_end == 0).alias("last_revenue"),
    )
    return F.when(month_count > 0, model)


def predict(model: Column, method: str, months_ahead: Column) -> Column:
    """Return the model's forecast, clamped at zero. Clamping does not affect later months."""
    validate_method(method)
    if method == "linear":
        prediction = (
            model["slope"] * (model["month_count"] - 1 + months_ahead)
            + model["intercept"]
        )
    else:
        compounded = model["last_revenue"] * F.pow(
            1 + model["mean_growth"], months_ahead
        )
        prediction = F.when(model["last_revenue"] != 0, compounded)
    return F.when(model.isNotNull(), clamp_non_negative(prediction))


def _fit_models(
    series: DataFrame, by: Sequence[str], through: datetime.date | None = None
) -> DataFrame:
    models_df = (
        build_observations(series, by, through)
        .groupBy(*by)
        .agg(F.min("year_month").alias("first_month"), fit_model_agg().alias("model"))
    )
    last_month = F.add_months("first_month", F.col("model.month_count") - 1)
    return models_df.filter(F.col("first_month").isNotNull()).withColumn(
        "last_month", last_month
    )


def fit_trend(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the least-squares trend and mean growth rate of each series.

    A single-month series has zero slope. Growth is averaged over all months, using a rate of 0 for
    the first month and for any month following zero revenue.
    """
    fields = (
        f"model.{name}" for name in ("month_count", "slope", "intercept", "mean_growth")
    )
    return _fit_models(series, by).select(*by, "first_month", "last_month", *fields)


def expand_future_months(df: DataFrame, horizon: int) -> DataFrame:
    """Explode each row into the months after `last_month`, as `months_ahead` and `year_month`."""
    validate_horizon(horizon)
    exploded_df = df.withColumn(
        "months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    return exploded_df.withColumn(
        "year_month", F.add_months("last_month", F.col("months_ahead"))
    )


def forecast_series(
    series: DataFrame,
    method: str = "linear",
    horizon: int = 12,
    by: Sequence[str] = (),
    through: datetime.date | None = None,
) -> DataFrame:
    """Forecast the `horizon` months following the end of each series."""
    prediction = predict(F.col("model"), method, F.col("months_ahead")).alias(
        "forecast"
    )
    future_df = expand_future_months(_fit_models(series, by, through), horizon)
    return future_df.select(*by, "months_ahead", "year_month", prediction)


def compare_forecasts(
    series: DataFrame, horizon: int = 12, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `forecast_series` output for every `method`, fitting the models only once."""
    predictions = [
        predict(F.col("model"), method, F.col("months_ahead")).alias(method)
        for method in METHODS
    ]
    future_df = expand_future_months(_fit_models(series, by), horizon)
    return future_df.unpivot(
        [*by, "months_ahead", "year_month"], predictions, "method", "forecast"
    )


def forecast(
    sales: DataFrame,
    method: str = "linear",
    horizon: int = 12,
    selection: Selection | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Forecast monthly revenue from sales, optionally filtered by a dashboard selection."""
    selected_sales = sales if selection is None else select_sales(sales, selection)
    return forecast_series(revenue_by_month(selected_sales, by), method, horizon, by)


def history_with_forecast(
    series: DataFrame, method: str = "linear", horizon: int = 12, by: Sequence[str] = ()
) -> DataFrame:
    """Union each gap-filled series with its forecast, with one `value` per month for charting."""

    def select_chart_columns(
        df: DataFrame, value_col: str, is_forecast: bool
    ) -> DataFrame:
        return df.select(
            *by,
            "year_month",
            F.col(value_col).cast("double").alias("value"),
            F.lit(is_forecast).alias("is_forecast"),
        )

    history_df = select_chart_columns(fill_month_gaps(series, by), "revenue", False)
    return history_df.unionByName(
        select_chart_columns(
            forecast_series(series, method, horizon, by), "forecast", True
        )
    )

"""Linear trend forecasting with additive monthly seasonality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.forecasting.models import expand_future_months
from starmart.forecasting.series import fill_month_gaps
from starmart.functions.dates import month_number
from starmart.functions.numbers import clamp_non_negative

MIN_MONTHS = 24


def forecast_seasonal(
    series: DataFrame, horizon: int = 12, by: Sequence[str] = ()
) -> DataFrame:
    """Forecast using a least-squares fit with a shared slope and an intercept per calendar month.

    No matrix solve is needed: the slope comes from the regression within calendar months, and each
    month's line passes through that month's means. Series shorter than two years produce no rows.
    """
    t = month_number(F.col("year_month"))
    y = F.col("revenue").cast("double")
    season_stats_df = (
        fill_month_gaps(series, by)
        .groupBy(*by, F.month("year_month").alias("season"))
        .agg(
            F.count("*").alias("months"),
            F.max("year_month").alias("last_month"),
            F.struct(F.avg(t).alias("t"), F.avg(y).alias("y")).alias("mean"),
            F.regr_sxy(y, t).alias("sxy"),
            F.regr_sxx(y, t).alias("sxx"),
        )
    )
    models_df = season_stats_df.groupBy(*by).agg(
        F.sum("months").alias("months"),
        F.max("last_month").alias("last_month"),
        F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("slope"),
        F.map_from_entries(F.collect_list(F.struct("season", "mean"))).alias(
            "twelve_means"
        ),
    )
    season_mean = F.col("twelve_means")[F.month("year_month")]
    prediction = clamp_non_negative(
        season_mean["y"] + F.col("slope") * (t - season_mean["t"])
    )
    future_df = expand_future_months(
        models_df.filter(F.col("months") >= MIN_MONTHS), horizon
    )
    return future_df.select(
        *by, "months_ahead", "year_month", "slope", prediction.alias("forecast")
    )

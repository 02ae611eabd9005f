"""Gap filling, period indexing and growth rates for monthly time series."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.functions.dates import month_number
from starmart.functions.numbers import finite_or_zero, ratio


def month_order_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy("year_month")


def filter_through_month(series: DataFrame, through: datetime.date | None) -> DataFrame:
    return series if through is None else series.filter(F.col("year_month") <= through)


def fill_month_gaps(
    series: DataFrame, by: Sequence[str] = (), through: datetime.date | None = None
) -> DataFrame:
    """Insert missing months with zero revenue and `is_filled` set to true.

    Each row is exploded to cover the gap after it, which avoids joining a calendar table.
    """
    month = month_number(F.col("year_month"))
    end_month = month if through is None else month_number(F.lit(through))
    gap_months = (
        F.coalesce(F.lead(month).over(month_order_window(by)) - 1, end_month) - month
    )
    exploded_df = (
        filter_through_month(series, through)
        .withColumn("_gap", gap_months)
        .withColumn("_step", F.explode(F.sequence(F.lit(0), F.col("_gap"))))
    )
    is_filled = F.col("_step") > 0
    return exploded_df.select(
        *by,
        F.add_months("year_month", F.col("_step")).alias("year_month"),
        F.when(is_filled, 0).otherwise(F.col("revenue")).alias("revenue"),
        is_filled.alias("is_filled"),
    )


def with_period_index(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `period_index`, the number of months since the series started, including any gaps."""
    month = month_number(F.col("year_month"))
    return series.withColumn(
        "period_index", month - F.first(month).over(month_order_window(by))
    )


def growth_rate(revenue: Column, previous_revenue: Column) -> Column:
    """Return month-over-month growth as a fraction, or 0 if `previous_revenue` is null or zero."""
    return finite_or_zero(ratio(revenue, previous_revenue) - 1)


def growth_rates(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the gap-filled series with each month's `growth_rate`."""
    rate = growth_rate(F.col("revenue"), F.lag("revenue").over(month_order_window(by)))
    filled_df = fill_month_gaps(series, by)
    return filled_df.select(*by, "year_month", "revenue", rate.alias("growth_rate"))

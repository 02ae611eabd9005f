"""Monthly time series and forecasts, overall and per category, product or customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.forecasting import backtest, models, series
from starmart.forecasting.pooled import evaluate_pooled_model
from starmart.forecasting.robust import fit_robust_trend
from starmart.forecasting.seasonal import forecast_seasonal
from starmart.operators.columns import decimals_to_doubles, literal_dataframe
from starmart.operators.facts import union_sources
from starmart.operators.metrics import revenue_by_month, total_revenue
from starmart.operators.sales import (
    customer_sales,
    order_sales,
    product_sales,
    sales_lines,
    selected_lines,
)
from starmart.operators.selection import Selection
from starmart.plans.reports import export_forecast
from starmart.runtime.scratch import materialize, new_scratch_path
from starmart.sources.systems import PrimarySource, both_sources

FORECAST_SELECTION = Selection(2023, categories=("Hot Brews", "Mill Goods"))
POOLED_TEST_MONTHS = 3

_CUSTOMER = ["customer_id"]
_PRODUCT = ["product_id"]
_CATEGORY = ["category_name"]


def _customer_series(spark: SparkSession, source_dir: str) -> DataFrame:
    source = PrimarySource.from_folder(spark, source_dir)
    return revenue_by_month(customer_sales(source, "year_month"), _CUSTOMER)


def _product_series(spark: SparkSession, source_dir: str) -> DataFrame:
    source = PrimarySource.from_folder(spark, source_dir)
    return revenue_by_month(product_sales(source, "year_month"), _PRODUCT)


def _category_series(spark: SparkSession, source_dir: str) -> DataFrame:
    source = PrimarySource.from_folder(spark, source_dir)
    return revenue_by_month(
        product_sales(source, "year_month", "category_name"), _CATEGORY
    )


def monthly_series_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly revenue per customer, with gaps filled and a zero-based period index."""
    filled_df = series.fill_month_gaps(_customer_series(spark, source_dir), _CUSTOMER)
    indexed_df = series.with_period_index(filled_df, _CUSTOMER)
    output_columns = (
        "customer_id",
        "year_month",
        "period_index",
        "revenue",
        "is_filled",
    )
    return decimals_to_doubles(indexed_df.select(*output_columns))


def growth_rates_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and month-over-month growth per product."""
    return decimals_to_doubles(
        series.growth_rates(_product_series(spark, source_dir), _PRODUCT)
    )


def trend_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's linear trend and mean growth rate to identify growth or decline."""
    return models.fit_trend(_customer_series(spark, source_dir), _CUSTOMER)


def robust_trend_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a trend per product that is robust to outliers such as bulk orders or partial months."""
    return fit_robust_trend(_product_series(spark, source_dir), _PRODUCT)


def forecast_linear_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast 12 months of revenue per product using its linear trend."""
    return models.forecast_series(
        _product_series(spark, source_dir), "linear", 12, _PRODUCT
    )


def forecast_growth_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast 12 months of revenue per customer using mean monthly growth."""
    return models.forecast_series(
        _customer_series(spark, source_dir), "growth", 12, _CUSTOMER
    )


def forecast_seasonal_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast 12 months of revenue per category using a trend with month-of-year seasonality."""
    return forecast_seasonal(_category_series(spark, source_dir), 12, _CATEGORY)


def history_with_forecast_by_category(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Return each category's monthly history followed by a 12-month growth forecast."""
    monthly_df = _category_series(spark, source_dir)
    return models.history_with_forecast(monthly_df, "growth", 12, _CATEGORY)


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest each forecasting method on the last six months of each category."""
    return backtest.backtest(_category_series(spark, source_dir), 6, _CATEGORY)


def forecast_best_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast each product's next month using its best method from a three-month backtest."""
    return backtest.forecast_by_best_method(
        _product_series(spark, source_dir), 3, by=_PRODUCT
    )


def forecast_selection(
    spark: SparkSession, source_dir: str, selection: Selection = FORECAST_SELECTION
) -> DataFrame:
    """Forecast revenue for a dashboard selection using both methods at the maximum horizon."""
    sales = selected_lines(
        PrimarySource.from_folder(spark, source_dir), selection, "year_month"
    )
    forecasts = models.compare_forecasts(revenue_by_month(sales), models.MAX_HORIZON)
    return forecasts.select("method", "months_ahead", "year_month", "forecast")


def forecast_export(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a 12-month linear forecast of total revenue to CSV and read it back."""
    sales = order_sales(PrimarySource.from_folder(spark, source_dir), "year_month")
    return export_forecast(sales, out_dir or new_scratch_path(spark, "forecast"))


def forecast_unified(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return both sources' combined monthly revenue followed by a 12-month linear forecast."""
    monthly_df = union_sources(
        both_sources(spark, source_dir),
        lambda source: total_revenue(order_sales(source, "year_month"), ["year_month"]),
    )
    return models.history_with_forecast(revenue_by_month(monthly_df))


def forecast_pooled_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare a pooled model with per-product linear trends on a three-month holdout.

    The latest month is excluded because it is incomplete; the three before it form the test set.
    """
    source = PrimarySource.from_folder(spark, source_dir)
    monthly_df = materialize(
        revenue_by_month(sales_lines(source, "year_month"), _PRODUCT)
    )
    cutoff_expr = F.add_months(F.max("year_month"), -1 - POOLED_TEST_MONTHS)
    last_training_month = monthly_df.agg(cutoff_expr).first()[0]
    if last_training_month is None:
        measures_ddl = "actual double, baseline double, forecast double"
        return literal_dataframe(
            spark, [], f"product_id bigint, year_month date, {measures_ddl}"
        )
    matched_df = monthly_df.join(source.products, "product_id", "left_semi")
    return decimals_to_doubles(
        evaluate_pooled_model(
            matched_df, last_training_month, POOLED_TEST_MONTHS, _PRODUCT
        )
    )

"""Jobs for the dashboard's filters, KPI cards, charts and reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.forecasting.models import METHODS
from starmart.model import StarSchema
from starmart.operators import metrics
from starmart.operators.columns import decimals_to_doubles, drop_nulls
from starmart.operators.ranking import top_customer
from starmart.operators.sales import (
    prefilter_by_years,
    latest_order_year,
    order_sales,
    product_sales,
    sales_lines,
    selected_lines,
    unified_lines,
)
from starmart.operators.selection import (
    SELECTION_ATTRIBUTES,
    Selection,
    dashboard_filters,
)
from starmart.operators.star_sales import enrich_sales_matched
from starmart.plans import reports
from starmart.plans.refresh import run_etl, run_unified_etl
from starmart.plans.warehouse import read_warehouse
from starmart.runtime.scratch import new_scratch_path
from starmart.sources.stores import ParquetFolder
from starmart.sources.systems import PrimarySource, both_sources

_BAKERY_AND_PRESERVES = ("Hearth Breads", "Pickles, Jams")
_FLAGSHIP_PRODUCTS = ("Quorvane Amber Infusion", "Tesmiro Rye Crisp")

SAVED_SELECTIONS = {
    "default": Selection(),
    "products": Selection(products=_FLAGSHIP_PRODUCTS),
    "categories": Selection(2022, _BAKERY_AND_PRESERVES),
    "both": Selection(2022, _BAKERY_AND_PRESERVES, _FLAGSHIP_PRODUCTS),
    "empty": Selection(1900),
}
DETAIL_SELECTION = Selection(2023, categories=("Pickles, Jams", "Smokehouse"))
REPORT_SELECTION = Selection(categories=("Hearth Breads", "Smokehouse"))
UNIFIED_SELECTION = Selection(categories=("Hot Brews", "Smokehouse", "Tinned Stews"))
PANEL_SELECTION = Selection(
    2021, products=("Quorvane Amber Infusion", "Ulbreth Smoked Relish")
)

_SELECTION_DIMENSIONS = ("dim_time", "dim_product", "dim_category")
_DASHBOARD_DIMENSIONS = (*_SELECTION_DIMENSIONS, "dim_customer")
_REPORT_DIMENSIONS = ("dim_time", "dim_product", "dim_customer")


def enriched_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all primary order lines enriched with product, category and month."""
    attributes = (
        "product_name",
        "list_price",
        "category_name",
        "year",
        "month",
        "year_month",
    )
    sales = sales_lines(PrimarySource.from_folder(spark, source_dir), *attributes)
    return decimals_to_doubles(
        sales.select("order_id", "product_id", *attributes, "line_total")
    )


def selected_sales(
    spark: SparkSession, source_dir: str, selection: Selection = DETAIL_SELECTION
) -> DataFrame:
    """Return the primary order lines that match `selection`."""
    sales = selected_lines(PrimarySource.from_folder(spark, source_dir), selection)
    output_columns = (
        "order_id",
        "order_date",
        "product_id",
        "product_name",
        "category_name",
        "line_total",
    )
    return decimals_to_doubles(sales.select(*output_columns))


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the years, categories and products that have sales, flagging the default year."""
    source = PrimarySource.from_folder(spark, source_dir)
    options = dashboard_filters(
        order_sales(source, "year"),
        product_sales(source, "product_name", "category_name"),
    )
    return options.select("filter_name", "row_no", "option_value", "is_default")


def latest_year_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly revenue for the latest year, the dashboard's default chart."""
    sales = order_sales(
        PrimarySource.from_folder(spark, source_dir), "year", "year_month"
    )
    monthly_df = metrics.revenue_by_month(sales, ["year"])
    with_latest_year = monthly_df.withColumn(
        "latest", F.max("year").over(Window.partitionBy())
    )
    chart_df = with_latest_year.filter(F.col("year") == F.col("latest")).select(
        "year_month", "revenue"
    )
    return decimals_to_doubles(chart_df.orderBy("year_month"))


def kpis_by_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the four KPIs for each of the `SAVED_SELECTIONS`."""
    source = PrimarySource.from_folder(spark, source_dir)
    latest_year = latest_order_year(source)
    selections = {
        name: saved.or_year(latest_year) for name, saved in SAVED_SELECTIONS.items()
    }
    filtered_source = prefilter_by_years(
        source, *(selection.year for selection in selections.values())
    )
    sales = sales_lines(filtered_source, *SELECTION_ATTRIBUTES, "customer_key")
    return decimals_to_doubles(metrics.kpis_by_selection(sales, selections))


def kpis_by_year_and_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the four KPIs for each year, both overall and per category."""
    source = PrimarySource.from_folder(spark, source_dir)
    sales = sales_lines(source, "year", "customer_key", "product_name", "category_name")
    return decimals_to_doubles(metrics.kpis_by_year_and_category(sales))


def unified_kpis_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute yearly KPIs across both sources. Products are merged by name; customers are not."""
    sales = unified_lines(
        both_sources(spark, source_dir), "year", "customer_key", "product_name"
    )
    return decimals_to_doubles(
        metrics.kpi_summary(drop_nulls(sales, ["year"]), ["year"])
    )


def dashboard_datasets(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Load the warehouse, then query it for the KPIs and chart data of `selection`."""
    target = ParquetFolder(spark, out_dir or new_scratch_path(spark, "dashboard"))
    run_etl(PrimarySource.from_folder(spark, source_dir), target, _DASHBOARD_DIMENSIONS)
    star = read_warehouse(target, dimensions=_DASHBOARD_DIMENSIONS)
    return reports.build_dashboard(star, selection).as_table()


def _stored_unified_star(
    spark: SparkSession, source_dir: str, warehouse_dir: str, dimensions: Sequence[str]
) -> StarSchema:
    target = ParquetFolder(spark, warehouse_dir)
    run_unified_etl(*both_sources(spark, source_dir), target, dimensions=dimensions)
    return read_warehouse(target, dimensions=dimensions)


def unified_dashboard(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    selection: Selection = UNIFIED_SELECTION,
) -> DataFrame:
    """Load the unified star schema, then compute the KPIs and chart data for `selection`."""
    warehouse_dir = out_dir or new_scratch_path(spark, "dashboard")
    star = _stored_unified_star(spark, source_dir, warehouse_dir, _DASHBOARD_DIMENSIONS)
    return reports.build_dashboard(star, selection).as_table()


def dashboard_forecast(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    selection: Selection | None = PANEL_SELECTION,
    methods: Sequence[str] = METHODS,
    horizon: int = 12,
) -> DataFrame:
    """Load the unified star schema, export forecasts and return them with the monthly history.

    Uses the sales that match `selection`, or all sales if it is None.
    """
    base_dir = out_dir or new_scratch_path(spark, "forecast")
    star = _stored_unified_star(
        spark, source_dir, f"{base_dir}/warehouse", _SELECTION_DIMENSIONS
    )
    return reports.forecast_panel(star, base_dir, selection, methods, horizon)


def unified_top_customer_by_month(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the unified star schema and return each month's top customer, as in the KPI report."""
    warehouse_dir = out_dir or new_scratch_path(spark, "customers")
    star = _stored_unified_star(spark, source_dir, warehouse_dir, _REPORT_DIMENSIONS)
    sales = enrich_sales_matched(star, by=["year_month", "company_name"])
    return decimals_to_doubles(top_customer(sales, ["year_month"]))


def dashboard_kpi_report(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    selection: Selection = REPORT_SELECTION,
) -> DataFrame:
    """Write the four KPIs for `selection` to a text report dated today and return its lines."""
    sales = selected_lines(
        PrimarySource.from_folder(spark, source_dir), selection, "customer_key"
    )
    kpis = metrics.kpi_summary(sales)
    return reports.write_selection_report(
        kpis, out_dir or new_scratch_path(spark, "report")
    )


def warehouse_kpi_report(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the warehouse, write its KPI report and chart data, and return the written output."""
    base_dir = out_dir or new_scratch_path(spark, "report")
    target = ParquetFolder(spark, f"{base_dir}/warehouse")
    star = run_etl(
        PrimarySource.from_folder(spark, source_dir), target, _REPORT_DIMENSIONS
    )
    return reports.write_kpi_report(star, f"{base_dir}/report")

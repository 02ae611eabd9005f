"""The five standard sales reports across both sources."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import sales_reports
from starmart.operators.columns import decimals_to_doubles
from starmart.sources.systems import both_sources


def _build_report(spark: SparkSession, source_dir: str, group_by: str) -> DataFrame:
    return decimals_to_doubles(
        sales_reports.sales_report(both_sources(spark, source_dir), group_by)
    )


def sales_report_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return line count and revenue per source and product."""
    return _build_report(spark, source_dir, "product")


def sales_report_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return line count and revenue per source and customer."""
    return _build_report(spark, source_dir, "customer")


def sales_report_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return line count and revenue per source and employee."""
    return _build_report(spark, source_dir, "employee")


def sales_report_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return line count and revenue per customer country (not shipping country)."""
    return _build_report(spark, source_dir, "country")


def sales_report_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return line count and revenue per category name."""
    return _build_report(spark, source_dir, "category")


def report_filter_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sorted filter values for each report."""
    return sales_reports.report_filter_values(both_sources(spark, source_dir))

"""Approximate aggregations with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import estimates
from starmart.operators.sales import sales_lines
from starmart.runtime.scratch import new_scratch_path
from starmart.sources.stores import ParquetFolder
from starmart.sources.systems import PrimarySource


def approx_unique_customers(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a sketch per month and category, then roll up distinct customers at four grains."""
    finest_grain = estimates.CUSTOMER_GRAINS["month_category"]
    sales = sales_lines(
        PrimarySource.from_folder(spark, source_dir), *finest_grain, "customer_key"
    )
    sketches = estimates.customer_sketches(sales, finest_grain)
    store = ParquetFolder(spark, out_dir or new_scratch_path(spark, "sketches"))
    store.write("customer_sketches", sketches)
    return estimates.estimate_unique_customers(
        store.read("customer_sketches", sketches.schema)
    )


def approx_basket_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of line totals per year and category."""
    source = PrimarySource.from_folder(spark, source_dir)
    return estimates.estimate_basket_quantiles(source, ["year", "category_name"])


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each year's top ten product names, with revenue error within 0.01% of its sales."""
    source = PrimarySource.from_folder(spark, source_dir)
    return estimates.estimate_top_products(source, 10)

"""Revenue of the primary source by month, category, product, customer and employee."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import metrics, ranking
from starmart.operators.columns import decimals_to_doubles, drop_nulls
from starmart.operators.sales import (
    customer_sales,
    matched_lines,
    order_sales,
    product_sales,
    sales_lines,
)
from starmart.sources.systems import PrimarySource


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly line count, order count and revenue, with averages per line and per order."""
    sales = order_sales(PrimarySource.from_folder(spark, source_dir), "year_month")
    return decimals_to_doubles(metrics.order_metrics(sales, ["year_month"]))


def revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the KPI report's yearly revenue from the source. The warehouse must match it."""
    sales = matched_lines(PrimarySource.from_folder(spark, source_dir))
    return decimals_to_doubles(metrics.revenue_by_year(sales))


def unique_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the exact distinct count of known customers with sales in each month."""
    sales = sales_lines(
        PrimarySource.from_folder(spark, source_dir), "year_month", "customer_key"
    )
    return metrics.unique_customers(drop_nulls(sales, ["year_month"]), ["year_month"])


def avg_basket_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean line total per year and customer country."""
    group_by = ["year", "country"]
    sales = customer_sales(PrimarySource.from_folder(spark, source_dir), *group_by)
    return metrics.avg_basket(drop_nulls(sales, group_by), group_by)


def top_product_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product name with the highest revenue in each month."""
    source = PrimarySource.from_folder(spark, source_dir)
    sales = product_sales(source, "year_month", "product_name")
    return decimals_to_doubles(ranking.top_product(sales, ["year_month"]))


def category_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each category's monthly revenue and its share of the monthly total."""
    source = PrimarySource.from_folder(spark, source_dir)
    sales = product_sales(source, "year_month", "category_name")
    return decimals_to_doubles(metrics.revenue_by_category(sales, ["year_month"]))


def top_products_by_year_and_category(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Return the top ten product names by revenue for each year and category."""
    group_by = ["year", "category_name"]
    sales = product_sales(
        PrimarySource.from_folder(spark, source_dir), *group_by, "product_name"
    )
    return decimals_to_doubles(
        ranking.top_products(drop_nulls(sales, group_by), 10, group_by)
    )


def top_customer_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top company name per year and country, using the KPI report's order lines."""
    group_by = ["year", "country"]
    sales = matched_lines(
        PrimarySource.from_folder(spark, source_dir), "country", "company_name"
    )
    return decimals_to_doubles(
        ranking.top_customer(drop_nulls(sales, group_by), group_by)
    )


def discount_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return yearly revenue and mean discount per known employee, using the KPI report's lines."""
    source = PrimarySource.from_folder(spark, source_dir)
    employee_metrics = metrics.mean_discount_pct(
        matched_lines(source, "employee_id"), ["employee_id", "year"]
    )
    return decimals_to_doubles(
        employee_metrics.join(source.employees.select("employee_id"), "employee_id")
    )


def customer_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue, average basket, mean discount and top product per customer with sales."""
    source = PrimarySource.from_folder(spark, source_dir)
    sales = drop_nulls(
        sales_lines(source, "customer_id", "product_name"), ["customer_id"]
    )
    customer_names = source.customers.select("customer_id", "company_name")
    return decimals_to_doubles(
        customer_names.join(
            metrics.basket_profile(sales, ["customer_id"]), "customer_id"
        )
    )

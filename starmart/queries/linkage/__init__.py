"""Record linkage of customers and products across sources, and metrics for the linked entities."""

from pyspark.sql import DataFrame, SparkSession

from starmart.linkage.firms import firm_revenue, link_customers
from starmart.linkage.products import match_products, with_matched_names
from starmart.operators.columns import decimals_to_doubles
from starmart.operators.dimensions import product_catalog
from starmart.operators.ranking import top_products
from starmart.operators.sales_reports import sales_report
from starmart.sources.systems import both_sources


def link_customers_across_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map every customer account in both sources to its firm."""
    primary, secondary = both_sources(spark, source_dir)
    return link_customers(
        {
            primary.name: primary.customers,
            secondary.name: secondary.customers_with_full_contacts,
        }
    )


def match_products_across_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return likely matches from secondary to primary products, with the reason for each."""
    primary, secondary = both_sources(spark, source_dir)
    return match_products(
        secondary.products, product_catalog(primary)
    ).withColumnsRenamed(
        {
            "product_id": "secondary_product_id",
            "product_name": "secondary_product_name",
            "matched_id": "primary_product_id",
            "matched_name": "primary_product_name",
        }
    )


def revenue_by_firm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return line count and revenue per firm with sales, across its accounts in both sources."""
    firms = link_customers_across_sources(spark, source_dir)
    account_sales = sales_report(both_sources(spark, source_dir), "customer")
    return decimals_to_doubles(firm_revenue(firms, account_sales))


def top_matched_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products across both sources, grouping matches under the primary name."""
    primary, secondary = both_sources(spark, source_dir)
    matches = match_products(secondary.products, product_catalog(primary))
    renamed_df = with_matched_names(sales_report([secondary], "product"), matches)
    return decimals_to_doubles(
        top_products(sales_report([primary], "product").unionByName(renamed_df))
    )

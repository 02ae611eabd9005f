"""Query sales from a star schema by joining the fact table to its dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.model import StarSchema
from starmart.operators.columns import drop_nulls
from starmart.operators.dimensions import (
    FACT_DIMENSIONS,
    key_column,
    with_category_name,
)
from starmart.operators.facts import ensure_line_total, with_year
from starmart.operators.joins import lookup_join, materialize_for_size_estimate
from starmart.operators.selection import Selection, filter_members, filter_options
from starmart.operators.summary import measure_aggregates, summarize
from starmart.runtime.scratch import materialize
from starmart.runtime.sizes import fits_broadcast


def _enrich_dimension(star: StarSchema, dimension: str) -> DataFrame:
    """Return a dimension, adding `year_month` for time and `category_name` for products."""
    dim_df = star.dimensions[dimension]
    if dimension == "dim_time":
        return dim_df.withColumn(
            "year_month", month_start(F.col("year"), F.col("month"))
        )
    if dimension == "dim_product" and "dim_category" in star.dimensions:
        return with_category_name(dim_df, star.dimensions["dim_category"])
    return dim_df


def with_attributes(star: StarSchema, sales: DataFrame, *attributes: str) -> DataFrame:
    """Add dimension attributes to fact rows, or to a summary that has their foreign keys.

    Only dimensions that provide a missing attribute are joined, and their sizes are estimated
    after column pruning. Large dimensions are joined first so that columns from broadcast joins
    are not shuffled. Unmatched rows get null attributes.
    """
    available_dims = (name for name in FACT_DIMENSIONS if name in star.dimensions)
    dimensions = {
        key_column(name): _enrich_dimension(star, name) for name in available_dims
    }
    missing_cols = [name for name in attributes if name not in sales.columns]
    lookups = {
        key: materialize_for_size_estimate(dim_df.select(key, *lookup_cols))
        for key, dim_df in dimensions.items()
        if (lookup_cols := [name for name in missing_cols if name in dim_df.columns])
    }
    return lookup_join(
        sales, dict(sorted(lookups.items(), key=lambda item: fits_broadcast(item[1])))
    )


def latest_fact_year(star: StarSchema) -> int | None:
    """Return the latest year with fact rows, probing in descending order to avoid a full scan."""
    fact = with_year(star.fact)
    for (year,) in reversed(
        filter_options(star.dimensions["dim_time"], "year").collect()
    ):
        if not fact.filter(F.col("year") == year).isEmpty():
            return year
    return None


def selected_fact(star: StarSchema, selection: Selection) -> DataFrame:
    """Filter the fact table by `selection`, reading one partition if it is partitioned by year."""
    if selection.year is None:
        selection = selection.or_year(latest_fact_year(star))
    year_fact = with_year(star.fact).filter(selection.matches_year())
    if not selection.categories and not selection.products:
        return year_fact
    products = _enrich_dimension(star, "dim_product")
    selected_products = filter_members(
        products, selection.categories, selection.products
    )
    return lookup_join(
        year_fact,
        {
            "product_key": materialize_for_size_estimate(
                selected_products.select("product_key")
            )
        },
        "inner",
    )


def matched_fact(star: StarSchema) -> DataFrame:
    """Return the fact rows matched to a date, customer and product (unmatched keys are null)."""
    return drop_nulls(with_year(star.fact), ["time_key", "customer_key", "product_key"])


def enrich_sales(star: StarSchema, selection: Selection | None = None) -> DataFrame:
    """Return fact rows, optionally filtered, with product, category and month attributes."""
    fact = with_year(star.fact) if selection is None else selected_fact(star, selection)
    product_cols = ("product_id", "product_name", "list_price", "category_name")
    return with_attributes(
        star, ensure_line_total(fact), *product_cols, "month", "year_month"
    )


def enrich_sales_matched(star: StarSchema, by: Sequence[str] = ()) -> DataFrame:
    """Return the `matched_fact` rows with month, customer and product attributes.

    If `by` is given, return a summary with those attributes instead. The lines are pre-aggregated
    by dimension key before any names are joined.
    """
    sales = ensure_line_total(matched_fact(star))
    if by:
        time_cols = [
            name for name in by if name in _enrich_dimension(star, "dim_time").columns
        ]
        dated_sales = with_attributes(star, sales, *time_cols)
        missing_cols = set(by).difference(dated_sales.columns)
        available_dims = (name for name in FACT_DIMENSIONS if name in star.dimensions)
        join_keys = [
            key_column(name)
            for name in available_dims
            if missing_cols & set(_enrich_dimension(star, name).columns)
        ]
        grain = [name for name in dated_sales.columns if name in (*by, *join_keys)]
        sales = materialize(summarize(dated_sales, grain))
    attributes = by or (
        "month",
        "year_month",
        "company_name",
        "country",
        "product_name",
    )
    return with_attributes(star, sales, *attributes)


def star_summary(star: StarSchema, by: Sequence[str]) -> DataFrame:
    """Aggregate line count and revenue by attributes joined from the dimensions."""
    sales = with_attributes(star, star.fact.drop("year"), *by)
    return summarize(sales, by).select(*by, "line_count", "revenue")


def customer_activity(star: StarSchema) -> DataFrame:
    """Return line count, distinct product count, last order date and revenue per customer.

    Customers without purchases are omitted, and the product count excludes unknown products.
    """
    lines = drop_nulls(star.fact, ["customer_key"])
    per_customer = lines.groupBy("customer_key")
    totals = per_customer.agg(
        *measure_aggregates(lines), F.max("order_date").alias("last_order_date")
    )
    # Count distinct products separately to avoid partial sums for every customer-product pair.
    product_counts = per_customer.agg(
        F.count_distinct("product_key").alias("product_count")
    )
    activity = totals.join(product_counts, "customer_key")
    return (
        star.dimensions["dim_customer"]
        .join(activity, "customer_key")
        .select(
            "customer_id",
            "customer_key",
            "line_count",
            "product_count",
            "last_order_date",
            "revenue",
        )
    )

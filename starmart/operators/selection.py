"""Dashboard filters: one year, and optional lists of categories and products."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.columns import drop_nulls
from starmart.operators.keys import union_with_row_numbers

SELECTION_ATTRIBUTES = ("order_date", "year", "product_name", "category_name")


@dataclass(frozen=True)
class Selection:
    """Filter criteria for order lines.

    A line must match the year and every non-empty list. The year defaults to the latest.
    """

    year: int | None = None
    categories: Sequence[str] = ()
    products: Sequence[str] = ()

    def __post_init__(self):
        if isinstance(self.categories, str) or isinstance(self.products, str):
            raise TypeError("Categories and products are lists of names, not one name")

    def or_year(self, default_year: int | None) -> Self:
        """Return this selection, falling back to `default_year` if no year is set."""
        return self if self.year is not None else replace(self, year=default_year)

    def matches_days(self) -> Column:
        """Return the year as an `order_date` range, which can be pushed down to the orders scan."""
        if self.year is None:
            return F.lit(False)
        return F.col("order_date").between(
            f"{self.year:04d}-01-01", f"{self.year:04d}-12-31"
        )

    def matches_year(self) -> Column:
        """Return the date range predicate plus a `year` predicate for partition pruning."""
        return (F.col("year") == self.year) & self.matches_days()

    def matches_members(self) -> Column:
        condition = F.lit(True)
        if self.categories:
            condition &= F.col("category_name").isin(*self.categories)
        if self.products:
            condition &= F.col("product_name").isin(*self.products)
        return condition

    def matches(self) -> Column:
        return self.matches_year() & self.matches_members()


def latest_year(sales: DataFrame) -> int | None:
    """Return the latest year with sales, which the dashboard shows by default."""
    return sales.agg(F.max("year")).first()[0]


def filter_year(sales: DataFrame, year: int | None = None) -> DataFrame:
    """Filter sales to one year, defaulting to the latest."""
    return sales.filter(
        Selection(latest_year(sales) if year is None else year).matches_year()
    )


def filter_members(
    sales: DataFrame, categories: Sequence[str] = (), products: Sequence[str] = ()
) -> DataFrame:
    return sales.filter(
        Selection(categories=categories, products=products).matches_members()
    )


def select_sales(sales: DataFrame, selection: Selection) -> DataFrame:
    """Filter sales by `selection`, resolving the default year before the other filters apply."""
    year_sales = filter_year(sales, selection.year)
    return filter_members(year_sales, selection.categories, selection.products)


def _distinct_values(sales: DataFrame, column: str) -> DataFrame:
    return drop_nulls(sales.select(column), [column]).distinct()


def filter_options(sales: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of `column`, sorted."""
    return _distinct_values(sales, column).orderBy(column)


def dashboard_filters(dated_sales: DataFrame, product_sales: DataFrame) -> DataFrame:
    """Return numbered year, category and product options, with the latest year as the default."""
    years = _distinct_values(dated_sales, "year").select(
        "year",
        F.col("year").cast("string").alias("option_value"),
        (F.col("year") == F.max("year").over(Window.partitionBy())).alias("is_default"),
    )

    def build_options(column: str) -> DataFrame:
        options = _distinct_values(product_sales, column)
        return options.select(
            F.col(column).alias("option_value"), F.lit(False).alias("is_default")
        )

    filters = {
        "year": years,
        "category": build_options("category_name"),
        "product": build_options("product_name"),
    }
    return union_with_row_numbers(
        filters, "filter_name", ["year", "option_value"]
    ).drop("year")

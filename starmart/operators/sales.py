"""Sales views enriched with grouping attributes, read directly from source tables.

Metrics do not need surrogate keys, so these views join on the source's natural keys. Only the
tables that provide the requested attributes are joined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import qualified_id
from starmart.model import OrderTables
from starmart.operators.columns import any_of, drop_nulls
from starmart.operators.dimensions import product_catalog
from starmart.operators.facts import ensure_line_total, union_sources
from starmart.operators.joins import (
    filter_by_id_ranges,
    lookup_join,
    materialize_for_size_estimate,
    prefilter_lookup_table,
)
from starmart.operators.selection import SELECTION_ATTRIBUTES, Selection, latest_year
from starmart.operators.summary import join_members
from starmart.runtime.sizes import fits_broadcast

ORDER_ATTRIBUTES = (
    "order_date",
    "year",
    "month",
    "year_month",
    "customer_id",
    "employee_id",
)
CUSTOMER_ATTRIBUTES = ("customer_key", "company_name", "country")
PRODUCT_ATTRIBUTES = ("product_key", "product_name", "list_price", "category_name")

_CALENDAR_EXPRESSIONS = {
    "year": "year(order_date)",
    "month": "month(order_date)",
    "year_month": "trunc(order_date, 'month')",
}


def _filter_attributes(
    attributes: Sequence[str], table_attrs: Sequence[str]
) -> list[str]:
    return [name for name in table_attrs if name in attributes]


def _open_tables(book: OrderTables, attributes: Sequence[str]) -> None:
    attrs_by_table = {
        "orders": ORDER_ATTRIBUTES + CUSTOMER_ATTRIBUTES,
        "customers": CUSTOMER_ATTRIBUTES,
        "products": PRODUCT_ATTRIBUTES,
        "categories": ("category_name",),
    }
    if unknown := set(attributes).difference(*attrs_by_table.values()):
        raise ValueError(f"Sales have no attribute {', '.join(sorted(unknown))}")
    book.open(
        "lines",
        *(
            table
            for table, attrs in attrs_by_table.items()
            if _filter_attributes(attributes, attrs)
        ),
    )


def _headers(book: OrderTables, attributes: Sequence[str]) -> DataFrame:
    columns = (
        f"{_CALENDAR_EXPRESSIONS.get(name, name)} AS {name}"
        for name in dict.fromkeys(attributes)
    )
    return book.orders.selectExpr("order_id", *columns)


def _products(book: OrderTables, attributes: Sequence[str]) -> DataFrame:
    products = product_catalog(book) if "category_name" in attributes else book.products
    return products.withColumn("product_key", F.col("product_id")).select(
        "product_id", *attributes
    )


def _customers(book: OrderTables, attributes: Sequence[str]) -> DataFrame:
    key = F.col("customer_id").cast("string")
    return book.customers.withColumn("customer_key", key).select(
        "customer_id", *attributes
    )


def sales_lines(book: OrderTables, *attributes: str) -> DataFrame:
    """Return every line with its total and the requested order, customer and product attributes.

    Unmatched attributes are null. As in the fact table, `customer_key` and `product_key` identify
    matched dimension members and are null otherwise; here they hold the natural keys.
    """
    _open_tables(book, attributes)
    # Carry a single date column through the joins and derive the date parts afterwards.
    date_col = next(
        iter(_filter_attributes(attributes, ("order_date", "year_month"))), None
    )
    date_parts = {
        name: F.expr(expression.replace("order_date", date_col))
        for name, expression in _CALENDAR_EXPRESSIONS.items()
        if date_col and name in attributes and name != date_col
    }
    order_attrs = [
        name
        for name in _filter_attributes(attributes, ORDER_ATTRIBUTES)
        if name not in date_parts
    ]
    tables = {}
    if customer_attrs := _filter_attributes(attributes, CUSTOMER_ATTRIBUTES):
        headers = _headers(book, [*order_attrs, "customer_id"])
        customers = _customers(book, customer_attrs)
        if customer_attrs != ["customer_key"] and fits_broadcast(customers):
            # Join separately: long names on every order could exceed the headers' size estimate.
            tables = {"order_id": headers, "customer_id": customers}
        else:
            tables = {"order_id": lookup_join(headers, {"customer_id": customers})}
    elif order_attrs:
        tables["order_id"] = _headers(book, order_attrs)
    if product_attrs := _filter_attributes(attributes, PRODUCT_ATTRIBUTES):
        tables["product_id"] = _products(book, product_attrs)
    return ensure_line_total(lookup_join(book.lines, tables).withColumns(date_parts))


def unified_lines(books: Sequence[OrderTables], *attributes: str) -> DataFrame:
    """Union `sales_lines` across sources, qualifying keys by source to avoid id collisions."""
    lines = union_sources(
        books,
        lambda book: sales_lines(book, *attributes).select(*attributes, "line_total"),
    )
    keys = _filter_attributes(attributes, ("customer_key", "product_key"))
    return lines.withColumns(
        {key: qualified_id(F.col("source"), F.col(key)) for key in keys}
    )


def matched_lines(book: OrderTables, *attributes: str) -> DataFrame:
    """Return `sales_lines` that have a date, known customer and known product, including `year`."""
    required_attrs = ("year", "customer_key", "product_key")
    return drop_nulls(sales_lines(book, *required_attrs, *attributes), required_attrs)


def prefilter_by_years(book: OrderTables, *years: int | None) -> OrderTables:
    """Filter orders to the given years, and prune lines to a superset of those orders' lines."""
    orders = book.orders.filter(
        any_of(Selection(year).matches_days() for year in {None, *years})
    )
    return book.replace(
        orders=orders, lines=filter_by_id_ranges(book.lines, orders, "order_id")
    )


def selected_lines(
    book: OrderTables, selection: Selection, *attributes: str
) -> DataFrame:
    """Return the `sales_lines` that match `selection`, including its filter attributes.

    Most non-matching lines are filtered out on read, before the shuffle for the join to orders.
    """
    attributes = (*SELECTION_ATTRIBUTES, *attributes)
    _open_tables(book, attributes)
    if selection.year is None:
        selection = selection.or_year(latest_order_year(book))
    book = prefilter_by_years(book, selection.year)
    if selection.categories or selection.products:
        product_ids = (
            product_catalog(book)
            .filter(selection.matches_members())
            .select("product_id")
        )
        book = book.replace(
            lines=prefilter_lookup_table(
                book.lines, materialize_for_size_estimate(product_ids), "product_id"
            )
        )
    return sales_lines(book, *attributes).filter(selection.matches())


def order_sales(book: OrderTables, *attributes: str) -> DataFrame:
    """Return sales to aggregate by `order_id` and the requested order attributes (never null)."""
    _open_tables(book, attributes)
    headers = drop_nulls(_headers(book, attributes), attributes)
    return join_members(ensure_line_total(book.lines), headers, "order_id")


def order_years(book: OrderTables) -> list[int]:
    """Return the distinct order years in ascending order."""
    years = _headers(book, ["year"]).select("year").dropna().distinct()
    return sorted(year for (year,) in years.collect())


def latest_order_year(book: OrderTables) -> int | None:
    """Return the latest order year, ignoring orders without lines.

    Years are searched newest first in batches that double in size, so older lines are rarely read.
    """
    years = order_years(book.open("lines", "orders"))
    batch_size = 2
    while years:
        recent_book = prefilter_by_years(book, *years[-batch_size:])
        if (latest := latest_year(order_sales(recent_book, "year"))) is not None:
            return latest
        years = years[:-batch_size]
        batch_size = 2 * batch_size
    return None


def customer_sales(book: OrderTables, *attributes: str) -> DataFrame:
    """Return sales to known customers, to aggregate by `customer_id` and the requested attributes.

    Order attributes are never null; customer attributes are nullable.
    """
    _open_tables(book, ["customer_key", *attributes])
    order_attrs = _filter_attributes(attributes, ORDER_ATTRIBUTES)
    customers = _customers(book, _filter_attributes(attributes, CUSTOMER_ATTRIBUTES))
    sales = order_sales(book, "customer_id", *order_attrs)
    return join_members(sales, customers, "customer_id", keep=order_attrs)


def product_sales(book: OrderTables, *attributes: str) -> DataFrame:
    """Return sales of known products, to aggregate by `product_id` and the requested attributes.

    Order attributes are never null; product attributes are nullable.
    """
    _open_tables(book, ["product_key", *attributes])
    order_attrs = _filter_attributes(attributes, ORDER_ATTRIBUTES)
    products = _products(book, _filter_attributes(attributes, PRODUCT_ATTRIBUTES))
    lines = drop_nulls(sales_lines(book, *order_attrs), order_attrs)
    return join_members(lines, products, "product_id", keep=order_attrs)

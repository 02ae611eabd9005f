"""The five standard sales reports over any number of sources, and their filter values.

Products, customers and employees are reported per source and id. Countries and categories are
merged across sources by name.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import full_name
from starmart.model import OrderTables
from starmart.operators.columns import drop_nulls, union_all
from starmart.operators.dimensions import product_catalog
from starmart.operators.facts import union_sources, with_line_total
from starmart.operators.keys import union_with_row_numbers
from starmart.operators.metrics import total_revenue
from starmart.operators.sales import order_sales
from starmart.operators.summary import summarize


@dataclass(frozen=True)
class _ReportSpec:
    member_id: str
    members: Callable[[OrderTables], DataFrame]
    shown: str
    merges_by_name: bool = False


def _employees_with_name(book: OrderTables) -> DataFrame:
    name = full_name(F.col("first_name"), F.col("last_name"))
    return book.employees.withColumn("employee_name", name)


REPORTS = {
    "category": _ReportSpec(
        "product_id", product_catalog, "category_name", merges_by_name=True
    ),
    "country": _ReportSpec(
        "customer_id", lambda book: book.customers, "country", merges_by_name=True
    ),
    "customer": _ReportSpec("customer_id", lambda book: book.customers, "company_name"),
    "employee": _ReportSpec("employee_id", _employees_with_name, "employee_name"),
    "product": _ReportSpec("product_id", lambda book: book.products, "product_name"),
}


def sales_report(books: Sequence[OrderTables], group_by: str = "product") -> DataFrame:
    """Return line count and revenue per known member, country or category, regardless of date."""
    if group_by not in REPORTS:
        raise ValueError(
            f"Unknown report {group_by!r}; choose one of {', '.join(REPORTS)}"
        )
    spec = REPORTS[group_by]
    per_member = union_sources(books, lambda book: _member_totals(book, spec))
    if spec.merges_by_name:
        return total_revenue(drop_nulls(per_member, [spec.shown]), [spec.shown])
    return per_member


def _member_totals(book: OrderTables, spec: _ReportSpec) -> DataFrame:
    """Return totals per dimension member, pre-aggregating by id so that the join is one-to-one."""
    key = spec.member_id
    sales = (
        with_line_total(book.lines) if key == "product_id" else order_sales(book, key)
    )
    totals = summarize(sales, [key]).join(
        spec.members(book).select(key, spec.shown), key
    )
    # Customer ids are string codes in one source system and numeric in the other.
    normalized_id = F.col(key).cast("string") if key == "customer_id" else F.col(key)
    return totals.select(normalized_id, spec.shown, "line_count", "revenue")


def report_filter_values(books: Sequence[OrderTables]) -> DataFrame:
    """Return each report's sorted, numbered filter values, including members with no sales."""
    for book in books:
        book.open("customers", "employees", "products", "categories")

    def get_filter_values(group_by: str, spec: _ReportSpec) -> DataFrame:
        tables = (
            book.categories if group_by == "category" else spec.members(book)
            for book in books
        )
        values = union_all(table.select(spec.shown) for table in tables).toDF(
            "filter_value"
        )
        return drop_nulls(values, ["filter_value"]).distinct()

    values_by_report = {
        group_by: get_filter_values(group_by, spec)
        for group_by, spec in REPORTS.items()
    }
    return union_with_row_numbers(values_by_report, "report", ["filter_value"])

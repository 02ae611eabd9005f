"""Pre-load data quality checks and reconciliation reports for order lines."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import line_total
from starmart.model import OrderTables
from starmart.operators.columns import (
    MissingColumnError,
    any_of,
    literal_dataframe,
    union_with_label,
    union_all,
)
from starmart.operators.facts import ensure_line_total, with_line_total
from starmart.operators.joins import lookup_join
from starmart.operators.metrics import total_revenue
from starmart.operators.sales import sales_lines
from starmart.operators.summary import join_members, summarize
from starmart.schemas import REVENUE

logger = logging.getLogger(__name__)


def integrity_report(book: OrderTables) -> DataFrame:
    """Count source rows per check that would cause null keys, null totals or duplicated revenue."""
    book.open(
        "lines",
        "orders",
        "customers",
        "products",
        "employees",
        "shippers",
        "categories",
    )
    return union_all([_order_checks(book), _line_checks(book), _product_checks(book)])


def _flag_known_ids(dimension: DataFrame, id_col: str) -> DataFrame:
    return dimension.select(id_col, F.lit(True).alias(f"known_{id_col}"))


def _is_unknown(id_col: str) -> Column:
    return F.col(id_col).isNotNull() & F.col(f"known_{id_col}").isNull()


def _aggregate_checks(
    df: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Evaluate each check's checked and failing row counts, returning one row per check."""
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce(checked_count, F.lit(0)).alias("checked_rows"),
            F.coalesce(failure_count, F.lit(0)).alias("failing_rows"),
        )
        for name, (checked_count, failure_count) in checks.items()
    ]
    return df.agg(F.array(*results).alias("checks")).select(F.inline("checks"))


def _order_checks(book: OrderTables) -> DataFrame:
    dimensions = {
        "customer_id": book.customers,
        "employee_id": book.employees,
        "shipper_id": book.shippers,
    }
    headers = lookup_join(
        book.orders,
        {key: _flag_known_ids(table, key) for key, table in dimensions.items()},
    )
    line_counts = book.lines.groupBy("order_id").agg(F.count("*").alias("lines"))
    per_order = headers.withColumn("is_order", F.lit(True)).join(
        line_counts, "order_id", "full"
    )
    failure_conditions = {
        "order_without_lines": F.isnull("lines"),
        "null_order_date": F.isnull("order_date"),
        "null_reference": any_of(map(F.isnull, dimensions)),
        "unknown_customer": _is_unknown("customer_id"),
        "unknown_employee": _is_unknown("employee_id"),
        "unknown_shipper": _is_unknown("shipper_id"),
    }
    checks = {
        name: (F.count("is_order"), F.count_if(F.col("is_order") & condition))
        for name, condition in failure_conditions.items()
    }
    orphan_line_count = F.sum(F.when(F.isnull("is_order"), F.col("lines")))
    return _aggregate_checks(
        per_order, {"unknown_order": (F.sum("lines"), orphan_line_count), **checks}
    )


def _line_checks(book: OrderTables) -> DataFrame:
    copies = F.col("copies")
    has_null_measure = (
        F.isnull("quantity") | F.isnull("unit_price") | F.isnull("discount")
    )
    failure_counts = {
        "null_measure": F.when(has_null_measure, copies),
        "discount_out_of_range": F.when(~F.col("discount").between(0, 1), copies),
        "repeated_line": copies - 1,
    }
    distinct_lines = book.lines.groupBy(*book.lines.columns).agg(
        F.count("*").alias("copies")
    )
    per_product = distinct_lines.groupBy("product_id").agg(
        F.sum(copies).alias("lines"),
        *(
            F.sum(failure_count).alias(name)
            for name, failure_count in failure_counts.items()
        ),
    )
    joined = per_product.join(
        _flag_known_ids(book.products, "product_id"), "product_id", "left"
    )
    unmatched_line_count = F.when(_is_unknown("product_id"), F.col("lines"))
    check_counts = joined.withColumn("unknown_product", unmatched_line_count)
    check_names = ["unknown_product", *failure_counts]
    return _aggregate_checks(
        check_counts, {name: (F.sum("lines"), F.sum(name)) for name in check_names}
    )


def _product_checks(book: OrderTables) -> DataFrame:
    products = lookup_join(
        book.products, {"category_id": _flag_known_ids(book.categories, "category_id")}
    )
    unmatched_count = F.count_if(_is_unknown("category_id"))
    return _aggregate_checks(
        products, {"unknown_category": (F.count("*"), unmatched_count)}
    )


def join_loss_report(book: OrderTables) -> DataFrame:
    """Break down line count and revenue by presence of a date, known customer and known product.

    The KPI report includes only lines with all three; the other rows show what it excludes.
    """
    attributes = {
        "has_date": "order_date",
        "has_customer": "customer_key",
        "has_product": "product_key",
    }
    flags = {
        flag: F.col(attribute).isNotNull() for flag, attribute in attributes.items()
    }
    return total_revenue(
        sales_lines(book, *attributes.values()).withColumns(flags), list(flags)
    )


def line_total_validation_report(facts_by_layout: Mapping[str, DataFrame]) -> DataFrame:
    """Report each fact table's line total outcome (`kept`, `computed` or `refused`) and revenue.

    A validation failure is logged as an error, and the remaining tables are still checked.
    """

    def validate_fact(layout: str, fact: DataFrame) -> DataFrame:
        try:
            validated = ensure_line_total(fact)
        except MissingColumnError as error:
            logger.error("The fact %r is refused. %s", layout, error)
            return literal_dataframe(
                fact.sparkSession, [{"outcome": "refused"}], "outcome string"
            )
        return summarize(validated).select(
            F.lit("kept" if validated is fact else "computed").alias("outcome"),
            "line_count",
            (F.col("line_count") - F.col("total_count")).alias("null_totals"),
            F.col("revenue").cast(REVENUE),
        )

    return union_with_label(
        {name: validate_fact(name, fact) for name, fact in facts_by_layout.items()},
        "layout",
    )


def reconcile_book(book: OrderTables) -> DataFrame:
    """Build the `reconcile_exports` report for a source with no rejection or deduplication."""
    book.open("lines", "orders")
    order_months = book.orders.select(
        "order_id", F.trunc("order_date", "month").alias("year_month")
    )
    sales = join_members(
        with_line_total(book.lines), order_months, "order_id", how="left"
    )
    return total_revenue(sales, ["year_month"]).selectExpr(
        "year_month",
        "line_count AS read_lines",
        "0L AS rejected_lines",
        "0L AS repeated_lines",
        "line_count AS kept_lines",
        "revenue",
        "revenue AS merged_revenue",
    )


def reconcile_exports(
    exported_lines: DataFrame, exported_orders: DataFrame
) -> DataFrame:
    """Count the read, rejected, duplicate and kept lines per order month.

    `revenue` covers the kept lines. `merged_revenue` is what a join and union would report without
    deduplication, counting every copy of a line once for every copy of its header.
    """
    line_columns = (
        "line_id",
        "order_id",
        "unit_price",
        "quantity",
        "discount",
        "is_rejected",
    )
    lines = exported_lines.groupBy(*line_columns).agg(F.count("*").alias("copies"))
    month = F.trunc("order_date", "month").alias("year_month")
    headers = exported_orders.groupBy("order_id", month).agg(
        F.count("*").alias("header_copies")
    )
    # Multiply the quantity by the copy counts, since the total's type has no precision to spare.
    merged_quantity = F.expr("quantity * copies * coalesce(header_copies, 1)").cast(
        "decimal(16,2)"
    )
    merged_total = line_total(F.col("unit_price"), merged_quantity, F.col("discount"))

    def sum_accepted(amount: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(~F.col("is_rejected"), amount)))

    return (
        with_line_total(lookup_join(lines, {"order_id": headers}))
        .groupBy("year_month")
        .agg(
            F.sum("copies").alias("read_lines"),
            (F.sum("copies") - sum_accepted(F.col("copies"))).alias("rejected_lines"),
            sum_accepted(F.col("copies") - 1).alias("repeated_lines"),
            sum_accepted(F.lit(1)).alias("kept_lines"),
            sum_accepted(F.col("line_total")).alias("revenue"),
            sum_accepted(merged_total).alias("merged_revenue"),
        )
    )

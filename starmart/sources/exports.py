"""Parse the secondary system's string-only exports into typed columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starmart.functions.typed_text import (
    AMOUNT_FORMAT,
    INTEGER,
    MONEY_FORMAT,
    RATE_FORMAT,
    TIME_FORMAT,
    TextFormat,
    clean_integer,
    is_missing,
)
from starmart.operators.columns import any_of, rename_columns, select_columns
from starmart.sources.csv_files import text_schema

# Schemas of the two sales exports, with columns in file order.
ORDERS_EXPORT = text_schema(
    [
        "Order ID",
        "Employee ID",
        "Customer ID",
        "Order Date",
        "Shipped Date",
        "Shipper ID",
        "Ship Name",
        "Ship Address",
        "Ship City",
        "Ship State/Province",
        "Ship ZIP/Postal Code",
        "Ship Country/Region",
        "Shipping Fee",
        "Taxes",
        "Payment Type",
        "Paid Date",
        "Notes",
        "Tax Rate",
        "Tax Status",
        "Status ID",
    ]
)
ORDER_DETAILS_EXPORT = text_schema(
    [
        "ID",
        "Order ID",
        "Product ID",
        "Quantity",
        "Unit Price",
        "Discount",
        "Status ID",
        "Date Allocated",
        "Purchase Order ID",
        "Inventory ID",
    ]
)

ID_COLUMNS = ("id", "order_id", "product_id", "customer_id", "employee_id", "status_id")

# Parsing formats for the columns the warehouse needs, by table.
MEASURE_TYPES = {
    "quantity": AMOUNT_FORMAT,
    "unit_price": MONEY_FORMAT,
    "discount": RATE_FORMAT,
}
WAREHOUSE_COLUMN_TYPES = {
    "Order Details": MEASURE_TYPES,
    "Orders": {"order_date": TIME_FORMAT, "shipper_id": INTEGER},
    "Products": {"list_price": MONEY_FORMAT},
}

_MEASURE_TEXT_COLUMNS = tuple(f"{name}_text" for name in MEASURE_TYPES)
_ORDER_COLUMN_TYPES = {
    "order_date": TIME_FORMAT,
    "shipped_date": TIME_FORMAT,
    "paid_date": TIME_FORMAT,
    "shipper_id": INTEGER,
    "shipping_fee": MONEY_FORMAT,
    "taxes": MONEY_FORMAT,
    "tax_rate": RATE_FORMAT,
}


def normalize_export(export_df: DataFrame) -> DataFrame:
    """Convert column names to snake case and IDs to integers, leaving other strings unchanged."""
    df = rename_columns(export_df)
    # A table read directly from the database may contain floats, which can stringify as `1.0E-4`.
    float_cols = (name for name, dtype in df.dtypes if dtype in ("float", "double"))
    df = df.withColumns(
        {name: F.col(name).try_cast("decimal(38,6)") for name in float_cols}
    )
    return df.withColumns(
        {
            field.name: clean_integer(F.col(field.name))
            for field in df.schema
            if field.name in ID_COLUMNS and not isinstance(field.dataType, IntegralType)
        }
    )


def parse_columns(df: DataFrame, formats: Mapping[str, TextFormat]) -> DataFrame:
    """Parse the columns in `formats` that exist. Missing and malformed values become null."""
    return df.withColumns(
        {
            name: fmt.parse(_text(name))
            for name, fmt in formats.items()
            if name in df.columns
        }
    )


def _text(name: str) -> Column:
    return F.col(name).cast("string")


def _parse_keeping_text(df: DataFrame, formats: Mapping[str, TextFormat]) -> DataFrame:
    return parse_columns(
        df.withColumns({f"{name}_text": _text(name) for name in formats}), formats
    )


def _was_malformed(name: str) -> Column:
    """Flag parse failures in the output of `_parse_keeping_text` without parsing again."""
    return F.isnull(name) & ~is_missing(F.col(f"{name}_text"))


def typed_lines(details_df: DataFrame) -> DataFrame:
    """Parse every row of a normalized order line export.

    Lines with a malformed measure are flagged `is_rejected` and retain their raw measure strings.
    """
    lines_df = select_columns(
        details_df, ["id", "order_id", "product_id", *MEASURE_TYPES]
    )
    parsed_df = _parse_keeping_text(
        lines_df.withColumnRenamed("id", "line_id"), MEASURE_TYPES
    )
    flagged_df = parsed_df.withColumn(
        "is_rejected", any_of(map(_was_malformed, MEASURE_TYPES))
    )
    return flagged_df.withColumns(
        {
            name: F.when(F.col("is_rejected"), F.col(name))
            for name in _MEASURE_TEXT_COLUMNS
        }
    )


def accepted_lines(lines_df: DataFrame) -> DataFrame:
    """Return the rows from `typed_lines` that were not rejected."""
    return lines_df.filter(~F.col("is_rejected")).drop(
        "is_rejected", *_MEASURE_TEXT_COLUMNS
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return rejected rows from `typed_lines` with raw measures and the malformed column names."""
    reasons = (F.when(_was_malformed(name), name) for name in MEASURE_TYPES)
    return lines_df.filter("is_rejected").select(
        "line_id",
        "order_id",
        "product_id",
        *(F.col(f"{name}_text").alias(name) for name in MEASURE_TYPES),
        F.concat_ws(", ", *reasons).alias("malformed_columns"),
    )


def typed_orders(export_df: DataFrame) -> DataFrame:
    """Parse the IDs, dates and charges of an order export, counting malformed values per row."""
    columns = [
        "order_id",
        "customer_id",
        "employee_id",
        "status_id",
        *_ORDER_COLUMN_TYPES,
    ]
    parsed_df = _parse_keeping_text(
        select_columns(normalize_export(export_df), columns), _ORDER_COLUMN_TYPES
    )
    malformed_count = sum(
        _was_malformed(name).cast("int") for name in _ORDER_COLUMN_TYPES
    )
    dates = {name: F.col(name).cast("date") for name in ("shipped_date", "paid_date")}
    return parsed_df.select(
        *columns, malformed_count.alias("malformed_count")
    ).withColumns(dates)

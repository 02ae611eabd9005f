import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from starmart.operators import columns, facts
from starmart.operators.profiling import infer_types, with_inferred_types
from starmart.operators.quality import line_total_validation_report
from starmart.schemas import ORDER_LINES
from starmart.sources.exports import ORDERS_EXPORT, typed_orders
from tests.support import assert_rows


@pytest.fixture
def lines(spark):
    rows = [(10.0, 3.0, 0.1), (10.0, 3.0, None), (math.nan, 1.0, 0.0)]
    return spark.createDataFrame(
        rows, "unit_price double, quantity double, discount double"
    )


def test_rename_columns_ignores_missing_columns(spark):
    df = spark.createDataFrame([(1, 2)], "`Order ID` int, ShipVia int")
    renamed_df = columns.rename_columns(df, {"ShipVia": "shipper_id", "Freight": "fee"})
    assert renamed_df.columns == ["order_id", "shipper_id"]


def test_strict_and_lenient_column_selection(lines):
    requested_columns = ["discount", "tax", "quantity"]
    assert columns.select_existing(lines, requested_columns).columns == [
        "discount",
        "quantity",
    ]
    with pytest.raises(columns.MissingColumnError, match="tax"):
        columns.select_columns(lines, requested_columns)


def test_conform_to_schema_casts_floats_to_decimals(lines):
    conformed_df = columns.conform_to_schema(lines, ORDER_LINES[2:])
    assert conformed_df.schema.simpleString() == ORDER_LINES[2:].simpleString()
    assert [row.unit_price for row in conformed_df.collect()] == [
        Decimal(10),
        Decimal(10),
        None,
    ]


def test_line_total_propagates_null_discount_but_defaults_missing_column(lines):
    priced_df = columns.drop_nulls(lines, ["unit_price"])
    assert_rows(
        facts.ensure_line_total(priced_df).select("line_total"), [(27.0,), (None,)]
    )
    no_discount_df = facts.ensure_line_total(priced_df.drop("discount"))
    assert_rows(no_discount_df.select("line_total"), [(30.0,), (30.0,)])


def test_ensure_line_total_keeps_existing_total_and_raises_on_missing_price(lines):
    with_total_df = lines.withColumnRenamed("unit_price", "line_total")
    assert facts.ensure_line_total(with_total_df) is with_total_df
    with pytest.raises(columns.MissingColumnError, match="unit_price"):
        facts.ensure_line_total(lines.drop("unit_price"))


def test_validation_report_logs_rejected_fact_and_continues(lines, caplog):
    df = lines.filter("NOT isnan(unit_price)")
    report = line_total_validation_report({"whole": df, "short": df.drop("quantity")})
    assert_rows(
        report,
        [("whole", "computed", 2, 1, 27.0), ("short", "refused", None, None, None)],
    )
    assert "'short' is refused. Missing required column: quantity" in caplog.text


def test_clean_fact_is_idempotent(lines):
    required = ["unit_price", "discount"]
    assert_rows(
        facts.clean_fact(facts.clean_fact(lines, required), required),
        [(10.0, 3.0, 0.1)],
    )
    assert facts.clean_fact(lines, []).count() == 3


def test_union_facts_aligns_columns_by_name_and_keeps_duplicates(spark):
    union_df = facts.union_facts(
        {
            "one": spark.createDataFrame([(1, 2), (1, 2)], "a int, b int"),
            "two": spark.createDataFrame([(3, 4)], "c int, a int"),
        }
    )
    assert_rows(
        union_df, [("one", 1, 2, None), ("one", 1, 2, None), ("two", 4, None, 3)]
    )


def test_inferred_types_are_applied(spark):
    export_df = spark.createDataFrame(
        [
            ("2.0", "1.5", "2023-01-05", "True", "1", None),
            ("", "2", "NaN", "False", "n/a", " "),
        ],
        "`Unit No.` string, b string, c string, d string, e string, f string",
    )
    types = [dtype for _, dtype in with_inferred_types(export_df).dtypes]
    assert types == ["bigint", "double", "timestamp_ntz", "boolean", "string", "string"]
    assert infer_types(spark.range(3)).collect() == []


def test_typed_orders_casts_columns_and_counts_malformed_values(spark):
    # Synthetic order header with two malformed values and several missing ones.
    order_header = {
        "Order ID": "30",
        "Customer ID": "27.0",
        "Order Date": " 2020-01-15 23:30:00",
        "Shipped Date": "2020-01-22 23:30:00",
        "Paid Date": "2020-02-30",
        "Shipper ID": "10.05",
        "Shipping Fee": "2.00005",
        "Taxes": "NaN",
    }
    order_date = datetime(2020, 1, 15, 23, 30)
    shipped_date = date(2020, 1, 22)
    assert_rows(
        typed_orders(spark.createDataFrame([order_header], ORDERS_EXPORT)),
        [
            (
                30,
                27,
                None,
                None,
                order_date,
                shipped_date,
                None,
                None,
                2.0001,
                None,
                None,
                2,
            )
        ],
    )

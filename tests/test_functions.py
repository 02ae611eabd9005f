"""Tests for column expressions. The malformed values are synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions import dates, numbers, text, typed_text
from starmart.functions.names import snake_case, table_file_name


def evaluate(spark, column_fn, values, dtype="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("form", "valid", "malformed"),
    [
        (
            typed_text.RATE_FORMAT,
            {
                "0.15000000596046448": Decimal("0.15"),
                "-0.00005": Decimal("-0.0001"),
                " 1 ": 1,
            },
            [
                "15.0",
                "9.99995",
                "10%",
                ".5",
                "5.",
                "+1",
                "1e-1",
                "1\n",
                "\t1",
                "nan",
                "٣",
            ],
        ),
        (
            typed_text.AMOUNT_FORMAT,
            {"0.125": Decimal("0.13"), "007": 7},
            ["12,5", "999999999999.0"],
        ),
        (
            typed_text.INTEGER,
            {"2.0": 2, "-3.00": -3, "9223372036854775807": 2**63 - 1},
            ["10.05", "2.", "9223372036854775808", "own van"],
        ),
        (
            typed_text.TIME_FORMAT,
            {
                "2024-02-29": datetime(2024, 2, 29),
                "2023-01-05 23:59:59 ": datetime(2023, 1, 5, 23, 59, 59),
            },
            [
                "2023-02-30",
                "17/04/2022",
                "2023-1-5",
                "2023-01-05T10:00:00",
                "0000-01-01",
            ],
        ),
        (
            typed_text.BOOLEAN_FORMAT,
            {"True": True, " False": False},
            ["true", "1", "yes"],
        ),
    ],
)
def test_text_formats_handle_valid_missing_and_malformed_values(
    spark, form, valid, malformed
):
    missing = [None, "", "  ", "NaN", " NaN "]
    values = [*valid, *missing, *malformed]
    expected_nulls = [None] * (len(missing) + len(malformed))
    assert evaluate(spark, form.parse, values) == [*valid.values(), *expected_nulls]
    assert evaluate(spark, form.is_malformed, values) == [
        value in malformed for value in values
    ]


def test_integer_and_timestamp_parsers_accept_non_string_input(spark):
    assert evaluate(spark, typed_text.clean_integer, [1996.0, 10.05], "double") == [
        1996,
        None,
    ]
    timestamps = evaluate(spark, typed_text.parse_timestamp, [date(2020, 3, 2)], "date")
    assert timestamps == [datetime(2020, 3, 2)]


def test_cast_strict_allows_missing_values_and_raises_on_malformed(spark):
    def cast_to_rate(column):
        return typed_text.cast_strict(column, schemas.RATE)

    rates = evaluate(spark, cast_to_rate, [0.15, math.nan, None], "float")
    assert rates == [Decimal("0.15"), None, None]
    with pytest.raises(PySparkException, match=r"Not a decimal\(5,4\): 10%"):
        evaluate(spark, cast_to_rate, ["10%"])


def test_format_kpi_rounds_half_to_even(spark):
    values = [Decimal(value) for value in ("1234.5", "2.665", "2.675", "-1234567.891")]
    money, percent = (
        evaluate(spark, partial(text.format_kpi, kind=kind), values, "decimal(14,4)")
        for kind in ("money", "percent")
    )
    assert money == ["1,234.50 $", "2.66 $", "2.68 $", "-1,234,567.89 $"]
    assert percent == ["1234.50 %", "2.66 %", "2.68 %", "-1234567.89 %"]
    with pytest.raises(ValueError, match="weight"):
        text.format_kpi(F.lit(1), "weight")


def test_non_finite_numbers_become_zero(spark):
    values = [-2.5, None, math.nan, math.inf, -math.inf]
    assert evaluate(spark, numbers.finite_or_zero, values, "double") == [
        -2.5,
        0,
        0,
        0,
        0,
    ]
    assert evaluate(spark, numbers.clamp_non_negative, [-2.5, 3.0], "double") == [0, 3]


def test_month_start_is_built_from_date_parts(spark):
    def truncate_to_month(date_col):
        parts = dates.date_parts(date_col)
        return dates.month_start(parts["year"], parts["month"])

    values = [date(2024, 2, 29), None]
    assert evaluate(spark, truncate_to_month, values, "date") == [
        date(2024, 2, 1),
        None,
    ]


def test_text_is_normalized_for_comparison(spark):
    names = ["  Crème   BRÛLÉE ", "a\tb-2", "Ｚ café", " ", None]
    assert evaluate(spark, text.fold_case_and_spaces, names) == [
        "crème brûlée",
        "a\tb-2",
        "ｚ café",
        None,
        None,
    ]
    words = evaluate(spark, text.plain_words, names)
    assert words == ["creme brulee", "a b 2", "z cafe", None, None]


@pytest.mark.parametrize(
    ("header", "name"),
    [
        ("OrderID", "order_id"),
        ("Order ID", "order_id"),
        ("ORDER_ID", "order_id"),
        ("ShipVia", "ship_via"),
        ("Supplier IDs", "supplier_ids"),
        ("E-mail Address", "email_address"),
        ("Ship ZIP/Postal Code", "ship_zip_postal_code"),
    ],
)
def test_headers_are_converted_to_snake_case(header, name):
    assert snake_case(header) == name


def test_table_file_name_rejects_path_traversal():
    assert table_file_name("Order Details") == "Order_Details.csv"
    with pytest.raises(ValueError, match="slash"):
        table_file_name("../Orders")

"""Tests for the file, catalog and JDBC stores. JDBC uses embedded Derby, so no server is needed."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import duckdb
import pytest
from pyspark.errors import AnalysisException

from starmart.operators.facts import with_line_total
from starmart.schemas import DIM_CATEGORY
from starmart.sources.csv_files import read_csv, write_csv
from starmart.sources.extract import extract_tables, list_tables, preview_table
from starmart.sources.stores import (
    CsvFolder,
    MissingTableError,
    ParquetFolder,
    read_first_available,
    read_optional,
)
from starmart.sources.systems import PrimarySource, SecondarySource
from tests.sample_tables import EDGE_CASE_TEXT
from tests.support import assert_rows


def test_write_overwrites_table_and_round_trips_types(spark, store):
    rows = [
        (
            1,
            Decimal("0.1500"),
            date(2024, 2, 29),
            datetime(2024, 1, 1, 1, 2, 3, 456789),
            "a,b",
        )
    ]
    df = spark.createDataFrame(
        [*rows, (None,) * 5],
        "id long, rate decimal(5,4), day date, seen timestamp_ntz, note string",
    )
    store.write("sample", spark.range(3))
    store.write("sample", df)
    assert_rows(store.read("sample", df.schema), df.collect())
    assert list_tables(store) == ["sample"]


def test_read_note_returns_latest_value(store):
    store.write("sample", store.spark.range(1))
    assert store.read_note("status") is None
    store.write_note("status", "first")
    store.write_note("status", "second")
    assert store.read_note("status") == "second"


def test_missing_table_falls_back_or_raises(spark, store):
    store.write("fallback", spark.range(2))
    assert read_optional(store, "absent", DIM_CATEGORY).collect() == []
    assert read_first_available(store, {"absent": None, "fallback": None}).count() == 2
    with pytest.raises(MissingTableError, match="absent"):
        read_first_available(store, {"absent": None})
    with pytest.raises(Exception, match="absent"):
        store.read("absent")


def test_preview_sorts_and_limits_rows(spark, store):
    store.write("sample", spark.range(9, 0, -1))
    assert [
        int(row.id) for row in preview_table(store, "sample", 3, "id").collect()
    ] == [1, 2, 3]


@pytest.mark.parametrize("columns", [1, 2])
def test_csv_round_trip_preserves_text_except_empty_strings(spark, tmp_path, columns):
    schema = ", ".join(f"text_{i} string" for i in range(columns))
    df = spark.createDataFrame([(text,) * columns for text in EDGE_CASE_TEXT], schema)
    write_csv(df, str(tmp_path / "out"))
    actual_df = read_csv(spark, str(tmp_path / "out"), df.schema)
    assert_rows(actual_df, [(text or None,) * columns for text in EDGE_CASE_TEXT])


@pytest.mark.parametrize(
    "content",
    # Synthetic malformed files: reordered columns and a non-numeric key.
    [
        "category_id,category_key,category_name\n1,2,x\n",
        "category_key,category_id,category_name\nx,2,y\n",
    ],
)
def test_malformed_csv_raises_even_if_optional(spark, tmp_path, content):
    (tmp_path / "dim_category.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_optional(
            CsvFolder(spark, str(tmp_path)), "dim_category", DIM_CATEGORY
        ).collect()


def test_reads_exports_with_bom_crlf_and_multiline_fields(spark, tmp_path):
    (tmp_path / "Orders.csv").write_bytes(
        b"\xef\xbb\xbfOrder ID,Customer ID,Order Date,Notes\r\n"
        b'30,27.0,2020-01-15 10:00:00,"a\r\nb"\r\n'
    )
    source = SecondarySource.discover(CsvFolder(spark, str(tmp_path)))
    orders = source.orders.select(
        "order_id", "customer_id", "order_date", "employee_id"
    )
    assert_rows(orders, [(30, 27, date(2020, 1, 15), None)])


def test_csv_output_avoids_scientific_notation(spark, tmp_path):
    columns = ["ID", "Order ID", "Product ID", "Quantity", "Unit Price", "Discount"]
    store = ParquetFolder(spark, str(tmp_path))
    store.write(
        "Order Details", spark.createDataFrame([(1, 2, 3e7, 1e7, 0.0, 1e-4)], columns)
    )
    write_csv(
        with_line_total(SecondarySource(store).lines).coalesce(1), str(tmp_path / "out")
    )
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert (
        part_file.read_text().split()[1]
        == "2,30000000,10000000.00,0.0000,0.0001,0.0000000000"
    )


def test_extract_continues_after_table_failure(spark, tmp_path):
    source = ParquetFolder(spark, str(tmp_path / "source"))
    source.write(
        "Notes",
        spark.createDataFrame([(1, text) for text in EDGE_CASE_TEXT], ["a", "b"]),
    )
    # Simulate a corrupt Parquet file.
    (tmp_path / "source" / "Broken.parquet").write_text("not parquet")
    for _ in range(2):
        broken, notes = sorted(
            extract_tables(source, str(tmp_path / "new" / "exports")).collect()
        )
    assert broken[:5] == ("Broken", "Broken.csv", None, None, True) and broken.error
    assert notes == ("Notes", "Notes.csv", len(EDGE_CASE_TEXT), 2, False, None)


def test_source_loads_tables_lazily(spark, tmp_path, small_dir):
    store = ParquetFolder(spark, str(tmp_path))
    store.write(
        "Shippers", PrimarySource.from_folder(spark, small_dir).stored("Shippers")
    )
    source = PrimarySource(store)
    assert not source.shippers.isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        source.extracted()
    with pytest.raises(TypeError, match="invoices"):
        source.replace(invoices=source.shippers)

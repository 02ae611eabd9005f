"""Tests for recomputation and shuffling of order lines when tables are too large to broadcast."""

import re
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest

from starmart.model import StarSchema
from starmart.operators import facts
from starmart.operators.dimensions import build_dimension
from starmart.operators.sales import sales_lines
from starmart.operators.star_sales import (
    customer_activity,
    enrich_sales_matched,
    star_summary,
)
from starmart.operators.summary import join_members, summarize
from starmart.plans.audit import differing_orders
from starmart.plans.incremental import refresh_year, reload_year
from starmart.plans.refresh import run_etl
from starmart.plans.warehouse import FACT_TABLE, write_fact
from starmart.runtime.scratch import materialize
from starmart.runtime.sizes import shuffle_partitions
from starmart.schemas import PRIMARY_STAR
from starmart.sources.stores import CsvFolder, ParquetFolder
from starmart.sources.systems import PrimarySource
from tests.sample_tables import write_tables
from tests.support import assert_rows, executed_plan, settings, with_line_read_counter

SMALL_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "64k"}


def wide_members(spark, key: str, *columns: str):
    """Build a 2,000-row dimension whose `notes` put it far above the `SMALL_BROADCASTS` limit."""
    notes = "array_join(transform(sequence(1, 9), no -> sha2(concat(id, ' ', no), 512)), '') notes"
    return materialize(
        spark.range(0, 2000, 1, 1).selectExpr(f"id AS {key}", *columns, notes)
    )


def many_lines(spark):
    key_exprs = ("id % 2000 AS customer_key", "id % 1000 AS product_key")
    return spark.range(100_000).selectExpr(*key_exprs, "1 AS line_total")


def test_joining_narrow_columns_of_large_dimensions_avoids_fact_shuffle(spark):
    dimensions = {
        "dim_customer": wide_members(
            spark, "customer_key", "string(id % 2) AS country"
        ),
        "dim_product": wide_members(spark, "product_key", "0L AS category_id"),
        "dim_category": spark.range(1).selectExpr(
            "id AS category_id", "'Tea' AS category_name"
        ),
    }
    star = StarSchema(PRIMARY_STAR, dimensions, many_lines(spark))
    with settings(spark, SMALL_BROADCASTS):
        summary_df = star_summary(star, ["country", "category_name"])
        assert not re.search(r"hashpartitioning\(\w+_key", executed_plan(summary_df))
    assert_rows(
        summary_df, [("0", "Tea", 50_000, 50_000), ("1", "Tea", 50_000, 50_000)]
    )


@pytest.fixture(scope="module")
def primary(spark, awkward_dir):
    return PrimarySource.from_folder(spark, awkward_dir)


def test_key_lookup_in_wide_product_dimension_avoids_unified_fact_shuffle(
    spark, primary
):
    products_df = wide_members(
        spark, "product_key", "id AS product_id", "'primary' AS source"
    )
    categories_df = spark.range(2000).selectExpr("id AS product_key")
    dimensions = {
        "dim_time": build_dimension(primary, "dim_time"),
        "dim_product": products_df.join(categories_df, "product_key", "left"),
    }
    with settings(spark, SMALL_BROADCASTS):
        with mock.patch.object(facts, "unified_dimensions", return_value=dimensions):
            fact_df = facts.build_unified_star([primary]).fact
        assert "hashpartitioning(product_id" not in executed_plan(fact_df)


def test_refresh_year_reads_order_lines_once(spark, primary, tmp_path):
    store = ParquetFolder(spark, str(tmp_path))
    run_etl(
        primary.replace(orders=primary.orders.filter("year(order_date) != 2024")), store
    )
    source, get_read_count = with_line_read_counter(primary, "quantity")
    assert not refresh_year(source, store, 2024).fact.filter("year = 2024").isEmpty()
    assert get_read_count() == 1


@pytest.fixture(scope="module")
def star(primary):
    base_star = facts.build_star(primary)
    return replace(base_star, fact=materialize(base_star.fact))


def test_audit_skips_line_comparison_for_matching_orders(spark, primary, star):
    report = differing_orders(primary, star)
    input_df = spark.read.schema("order_id long").parquet(*report.inputFiles())
    assert report.isEmpty() and input_df.dropna().isEmpty()


def test_audit_detects_corrupted_dimension(spark, tmp_path):
    line = {"product_id": 1, "quantity": 1, "unit_price": 5, "discount": 0}
    order = {"order_date": datetime(2024, 1, 5)}
    tables = {
        "primary_order_details": [line | {"order_id": i} for i in range(5)],
        "primary_orders": [
            order | {"order_id": i, "customer_id": "abcd"[i]} for i in range(4)
        ],
        "primary_customers": [{"customer_id": customer_id} for customer_id in "abcd"],
    }
    source = PrimarySource.from_folder(spark, write_tables(tmp_path, tables))
    star = facts.build_star(source)
    customer_rows = [(1, "a"), (2, "b"), (2, "x"), (3, "y")]
    customers_df = spark.createDataFrame(
        customer_rows, "customer_key long, customer_id string"
    )
    corrupted_star = replace(
        star, dimensions={**star.dimensions, "dim_customer": customers_df}
    )
    expected = [(1, 1, 2, 0, 1, 5.0), (2, 1, 1, 1, 1, 0.0), (3, 1, 1, 1, 1, 0.0)]
    assert_rows(differing_orders(source, corrupted_star), expected)


def test_initial_load_and_year_reload_use_zstd_compression(spark, star, tmp_path):
    store = ParquetFolder(spark, str(tmp_path))
    write_fact(store, star.fact)
    reload_year(store, star.fact, 2024)
    assert {path.split(".")[-2] for path in store.read(FACT_TABLE).inputFiles()} == {
        "zstd"
    }


def test_compact_store_round_trips_unpartitioned_fact_with_zstd(spark, star, tmp_path):
    store = ParquetFolder(spark, str(tmp_path), compact=True)
    store.write(FACT_TABLE, star.fact)
    assert {path.split(".")[-2] for path in store.read(FACT_TABLE).inputFiles()} == {
        "zstd"
    }
    assert_rows(store.read(FACT_TABLE), star.fact.collect())


def test_distinct_products_are_shuffled_without_partial_aggregates(star):
    plan = executed_plan(customer_activity(star))
    pair_aggs = re.findall(
        r"keys=\[customer_key#\w+, product_key#\w+\], functions=\[(.*?)\]", plan
    )
    assert set(pair_aggs) == {""}


def test_matched_sales_are_preaggregated_before_dimension_joins(star):
    group_columns = ["year_month", "company_name"]
    agg_df = enrich_sales_matched(star, group_columns)
    lines_df = enrich_sales_matched(star)
    assert agg_df.count() < lines_df.count()
    assert_rows(
        summarize(agg_df, group_columns), summarize(lines_df, group_columns).collect()
    )


def test_date_parts_are_derived_after_joins(primary, as_if_large):
    plan = executed_plan(
        sales_lines(primary, "product_name", "year", "month", "year_month")
    )
    assert not re.search(r"\b(year|month)#", plan.split("Join", 1)[1])


def read_csv_lines(store: CsvFolder, table: str) -> list[str]:
    part_files = Path(store.path(table)).glob("part-*")
    return [line for path in part_files for line in path.read_text().splitlines()[1:]]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_csv_fact_preserves_decimals_without_trailing_zeros(spark, tmp_path, ansi):
    totals = [*map(Decimal, ["100", "-72.24", "0", "1E-10"]), None]
    fact_df = spark.createDataFrame(
        enumerate(totals), "order_id long, line_total decimal(32,10)"
    )
    store = CsvFolder(spark, str(tmp_path))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        write_fact(store, fact_df)
    assert {"0,100", "1,-72.24"} < set(read_csv_lines(store, FACT_TABLE))
    assert sorted(store.read(FACT_TABLE, fact_df.schema).collect()) == fact_df.collect()


def test_large_dimension_join_does_not_coalesce_shuffle_partitions(spark):
    dimension_df = spark.range(2000).selectExpr(
        "id AS customer_key", "id % 7 AS region"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_members(many_lines(spark), dimension_df, "customer_key")
        assert joined_df.rdd.getNumPartitions() == shuffle_partitions(spark)

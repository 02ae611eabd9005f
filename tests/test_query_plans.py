"""Check the physical plan properties that queries need to scale to large tables."""

import re
import shutil
from collections.abc import Callable
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from starmart.operators.sales import latest_order_year, selected_lines
from starmart.operators.selection import Selection
from starmart.queries import (
    dashboard,
    dimensions,
    forecasts,
    linkage,
    revenue,
    sales_reports,
)
from starmart.sources.systems import PrimarySource
from tests.support import executed_plan, settings

LINE_MEASURES = "unit_price:decimal(14,4),quantity:decimal(10,2),discount:decimal(5,4)"


@pytest.fixture
def plan_of(spark, small_dir, as_if_large):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda query: executed_plan(query(spark, small_dir))


@pytest.mark.parametrize(
    "query",
    [
        dashboard.kpis_by_selection,
        dashboard.kpis_by_year_and_category,
        dashboard.unified_kpis_by_year,
        revenue.customer_kpis,
        revenue.monthly_revenue,
        forecasts.history_with_forecast_by_category,
        forecasts.forecast_best_method,
        forecasts.forecast_unified,
        sales_reports.sales_report_by_country,
    ],
)
def test_result_plan_scans_order_lines_once_and_stays_in_jvm(plan_of, query):
    plan = plan_of(query)
    assert plan.count("primary_order_details") == 1
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast", plan)


def test_unused_columns_are_pruned(plan_of):
    assert set(
        re.findall(r"ReadSchema: struct<(.*)>", plan_of(revenue.monthly_revenue))
    ) == {
        f"order_id:bigint,{LINE_MEASURES}",
        "order_id:bigint,order_date:timestamp_ntz",
    }


def test_selection_filters_are_pushed_down(plan_of):
    plan = plan_of(dashboard.selected_sales)
    assert (
        "GreaterThanOrEqual(order_date,2023-01-01" in plan
        and "In(category_name" in plan
    )


def measure_line_read_ratio(
    source: PrimarySource, job: Callable[[PrimarySource], object]
) -> float:
    """Return the fraction of order lines that pass scan filters, summed over the job's scans."""
    rows_read = source.spark.sparkContext.accumulator(0)
    count_udf = F.udf(lambda _: rows_read.add(1) is None, "boolean")
    job(source.replace(lines=source.lines.filter(count_udf("quantity"))))
    return rows_read.value / source.lines.count()


def test_selections_read_only_order_lines_near_selected_years(
    spark, small_dir, plan_of
):
    def run_kpi_query(source: PrimarySource) -> None:
        with mock.patch.object(PrimarySource, "from_folder", return_value=source):
            dashboard.kpis_by_selection(spark, small_dir).collect()

    source = PrimarySource.from_folder(spark, small_dir)
    latest_year_ratio = measure_line_read_ratio(source, latest_order_year)
    assert latest_year_ratio < 0.5
    # Two of the five years are scanned twice: once to detect hot keys, once to read the lines.
    assert (
        measure_line_read_ratio(source, run_kpi_query) - latest_year_ratio
    ) / 2 < 0.7
    assert "GreaterThanOrEqual(order_date,2022-01-01" in plan_of(
        dashboard.kpis_by_selection
    )


def test_short_product_list_uses_broadcast_semi_join_with_large_catalog(
    spark, small_dir
):
    products = spark.range(50_000).selectExpr(
        "id AS product_id", "string(id) AS product_name", "'any' AS category_name"
    )
    source = PrimarySource.from_folder(spark, small_dir).replace(products=products)
    best_seller = str(source.lines.agg(F.mode("product_id")).first()[0])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        plan = executed_plan(
            selected_lines(source, Selection(2023, products=[best_seller]))
        )
    assert re.search(r"BroadcastHashJoin \[product_id.*LeftSemi", plan)


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (dashboard.dashboard_datasets, "primary_(order|customers|products|categories)"),
        (dashboard.warehouse_kpi_report, "primary_(order|customers|products)"),
        (dashboard.unified_dashboard, "ary_(order|customers|products|categories)"),
        (dashboard.dashboard_forecast, "ary_(order|products|categories)"),
    ],
)
def test_job_reads_only_required_tables(spark, awkward_dir, tmp_path, query, tables):
    for table_path in Path(awkward_dir).iterdir():
        if re.search(tables, table_path.name):
            shutil.copy(table_path, tmp_path)
    query(spark, str(tmp_path)).collect()


def test_grouped_ranking_applies_limit_before_shuffle(plan_of):
    plan = plan_of(revenue.top_products_by_year_and_category)
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_global_ranking_uses_top_k_without_single_partition(plan_of):
    plan = plan_of(linkage.top_matched_products)
    assert "TakeOrderedAndProject(limit=10" in plan and "SinglePartition" not in plan


def test_surrogate_keys_need_no_window_or_join(plan_of):
    assert not re.search(
        "Window|Join|Exchange|from_json", plan_of(dimensions.dim_customer)
    )


def test_multi_series_forecast_avoids_single_partition(plan_of):
    assert "SinglePartition" not in plan_of(forecasts.forecast_growth_by_customer)

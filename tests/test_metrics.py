from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart.operators import metrics, ranking, selection
from starmart.operators.selection import Selection
from starmart.operators.summary import summarize
from tests.support import assert_rows


@pytest.fixture(scope="module")
def sales(spark):
    df = spark.createDataFrame(
        [
            (date(2023, 12, 31), 1, "Ann", "Rye", "Bread", 0.0, 100.0),
            (date(2024, 1, 1), 1, "Ann", "Rye", "Bread", 0.1, 20.0),
            (date(2024, 1, 9), 2, "Ann", "Rye", "Bread", None, 10.0),
            (date(2024, 3, 1), 3, "Bo", "Jam", "Preserves", 0.2, 30.0),
            (date(2024, 3, 2), 3, "Bo", "Tea", "Drinks", 0.0, None),
            (date(2024, 3, 3), 3, "Bo", "Jam", "Preserves", 0.0, 0.0),
            (date(2024, 3, 4), None, None, None, None, 0.3, 140.0),
            (None, 4, "Cy", "Oat", "Bread", 0.0, 1.0),
        ],
        "order_date date, customer_key long, company_name string, product_name string,"
        " category_name string, discount double, line_total double",
    )
    return df.withColumns(
        {"year": F.year("order_date"), "year_month": F.trunc("order_date", "month")}
    )


@pytest.fixture(scope="module")
def latest(sales):
    return selection.filter_year(sales)


def test_kpis_include_null_names_in_totals_but_not_ranking(latest):
    assert_rows(metrics.kpi_summary(latest), [(200.0, 40.0, 3, "Jam")])


def test_individual_metrics_match_kpi_summary(latest):
    assert_rows(metrics.total_revenue(latest), [(6, 200.0)])
    assert_rows(metrics.avg_basket(latest), [(40.0,)])
    assert_rows(metrics.unique_customers(latest), [(3,)])
    assert_rows(metrics.mean_discount_pct(latest), [(6, 200.0, 12.0)])
    assert_rows(ranking.top_product(latest), [("Jam", 30.0)])


def test_ranking_groups_by_name_and_breaks_ties_alphabetically(latest):
    assert_rows(ranking.top_customer(latest), [("Ann", 30.0)])
    assert_rows(ranking.top_products(latest, k=2), [(1, "Jam", 30.0), (2, "Rye", 30.0)])


def test_empty_selection_returns_zero_kpis(sales):
    empty_df = selection.select_sales(sales, Selection(1900))
    assert_rows(metrics.kpi_summary(empty_df), [(0.0, 0.0, 0, None)])
    assert_rows(ranking.top_customer(empty_df), [(None, None)])
    assert selection.filter_year(empty_df).isEmpty()


def test_average_is_null_when_all_line_totals_are_null(sales):
    tea_sales = selection.filter_members(sales, products=["Tea"])
    assert_rows(metrics.kpi_summary(tea_sales), [(0.0, None, 1, "Tea")])


def test_latest_year_is_resolved_before_member_filters(sales):
    filtered_sales = sales.filter("year = 2023 OR product_name <> 'Rye'")
    assert selection.select_sales(
        filtered_sales, Selection(categories=["Bread"])
    ).isEmpty()


def test_category_and_product_filters_must_both_match(sales):
    filters = Selection(2024, categories=["Bread", "Drinks"], products=["Rye", "Jam"])
    assert_rows(
        metrics.total_revenue(selection.select_sales(sales, filters)), [(2, 30.0)]
    )
    with pytest.raises(TypeError):
        Selection(categories="Bread")


def test_category_shares_exclude_uncategorized_revenue(latest):
    expected = [("Bread", 30.0, 0.5), ("Preserves", 30.0, 0.5), ("Drinks", 0.0, 0.0)]
    assert_rows(metrics.revenue_by_category(latest), expected)
    drink_sales = selection.filter_members(latest, categories=["Drinks"])
    assert_rows(metrics.revenue_by_category(drink_sales), [("Drinks", 0.0, None)])


def test_metrics_match_on_raw_and_preaggregated_sales(sales):
    summary = summarize(sales, ["year", "year_month", "customer_key", "product_name"])
    for metric in (
        metrics.kpi_summary,
        metrics.basket_profile,
        metrics.revenue_by_month,
    ):
        assert_rows(metric(summary, ["year"]), metric(sales, ["year"]).collect())


def test_filter_options_are_sorted_and_exclude_nulls(sales):
    options = selection.filter_options(sales, "product_name").collect()
    assert [name for name, in options] == ["Jam", "Oat", "Rye", "Tea"]

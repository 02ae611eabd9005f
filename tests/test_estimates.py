"""Tests that each approximate result is within its stated error bound of the exact value."""

from bisect import bisect_left, bisect_right
from unittest import mock

import pytest

from starmart.operators import estimates as operators
from starmart.operators.estimates import BASKET_QUANTILES
from starmart.queries import estimates
from starmart.sources.systems import PrimarySource
from tests.support import assert_rows, run_sql

DATED_LINES_SQL = """
    WITH lines AS (
        SELECT year(order_date) AS year, month(order_date) AS month,
            category_name, product_name, c.customer_id,
            (l.unit_price::DECIMAL(20, 4) * quantity * (1 - discount))::DOUBLE AS total
        FROM primary_order_details l
        JOIN primary_orders o USING (order_id)
        JOIN primary_products USING (product_id)
        LEFT JOIN primary_categories USING (category_id)
        LEFT JOIN primary_customers c ON c.customer_id = o.customer_id
        WHERE order_date IS NOT NULL
    )
"""


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(sql: str, tables_dir: str) -> dict[tuple, object]:
    return {row[:-1]: row[-1] for row in run_sql(DATED_LINES_SQL + sql, tables_dir)[1]}


def test_approx_unique_customers_within_error_bound(spark, tables_dir):
    exact_counts = query_exact_results(
        """SELECT year, month, category_name, count(DISTINCT customer_id) FROM lines
        WHERE category_name IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY ROLLUP (year, category_name, month)""",
        tables_dir,
    )
    rows = estimates.approx_unique_customers(spark, tables_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        assert row.unique_customers == pytest.approx(
            exact_counts[row[1:4]], rel=0.03, abs=1
        )


def test_approx_basket_quantiles_within_error_bound(spark, tables_dir):
    totals_by_group = query_exact_results(
        """SELECT year, category_name, list(total ORDER BY total) FROM lines
        WHERE category_name IS NOT NULL AND total IS NOT NULL GROUP BY ALL""",
        tables_dir,
    )
    rows = estimates.approx_basket_quantiles(spark, tables_dir).collect()
    assert len(rows) == len(totals_by_group)
    for row in rows:
        totals = totals_by_group[row[:2]]
        assert row.line_count == len(totals)
        for name, quantile in BASKET_QUANTILES.items():
            min_rank = bisect_left(totals, row[name] - 1e-9) + 1
            max_rank = bisect_right(totals, row[name] + 1e-9)
            tol = 0.001 * len(totals) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tol <= quantile * len(totals) <= max_rank + tol
            )


def test_approx_top_products_within_error_bound(spark, tables_dir):
    sql_suffix = "FROM lines WHERE product_name IS NOT NULL GROUP BY ALL"
    revenue = query_exact_results(
        f"SELECT year, product_name, coalesce(sum(total), 0) {sql_suffix}", tables_dir
    )
    tolerances = query_exact_results(
        f"SELECT year, 1e-4 * sum(abs(total)) {sql_suffix}", tables_dir
    )
    rows = sorted(estimates.approx_top_products(spark, tables_dir).collect())
    for (year,), tol in tolerances.items():
        exact = {
            name: total
            for (sales_year, name), total in revenue.items()
            if sales_year == year
        }
        ranking = [row for row in rows if row.year == year]
        assert [row.revenue_rank for row in ranking] == list(
            range(1, min(len(exact), 10) + 1)
        )
        assert ranking == sorted(
            ranking, key=lambda row: (-row.est_revenue, row.product_name)
        )
        ranked_totals = [exact.pop(row.product_name) for row in ranking]
        assert [row.est_revenue for row in ranking] == pytest.approx(
            ranked_totals, abs=tol
        )
        assert all(
            unranked <= min(ranked_totals) + 2 * tol for unranked in exact.values()
        )


def test_top_products_handles_returns_and_duplicate_product_names(spark, awkward_dir):
    # Product IDs below 300 have the highest gross sales but are fully returned.
    # 50 low-revenue products share one name, which ranks first once they are aggregated.
    products_df = spark.range(2000).selectExpr(
        "id AS product_id",
        "IF(id >= 1950, 'namesake', concat('p', id)) AS product_name",
    )
    quantities_expr = "IF(id < 300, array(9000, -9000), array(IF(id < 320, id, 9)))"
    lines_df = spark.range(2000).selectExpr(
        "IF(id = 1000, 2L, 1L) AS order_id",
        "id AS product_id",
        "1D AS unit_price",
        f"explode({quantities_expr}) AS quantity",
    )
    orders_df = spark.range(1, 4).selectExpr(
        "id AS order_id", "make_date(2020 + id, 1, 1) AS order_date"
    )
    source = PrimarySource.from_folder(spark, awkward_dir)
    source = source.replace(lines=lines_df, orders=orders_df, products=products_df)
    with mock.patch.object(
        operators, "product_sales", wraps=operators.product_sales
    ) as sales_spy:
        ranking_df = operators.estimate_top_products(source, 3)
    top_2021 = [
        (2021, 1, "namesake", 450.0),
        (2021, 2, "p319", 319.0),
        (2021, 3, "p318", 318.0),
    ]
    assert_rows(ranking_df, [*top_2021, (2022, 1, "p1000", 9.0)])
    join_inputs = [call.args[0] for call in sales_spy.call_args_list]
    inputs_2021 = [
        src for src in join_inputs if not src.orders.filter("order_id = 1").isEmpty()
    ]
    assert sum(src.lines.count() for src in inputs_2021) < 0.35 * lines_df.count()

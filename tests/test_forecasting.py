import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.forecasting import backtest, models, pooled, robust, seasonal, series
from starmart.operators.sales import sales_lines
from starmart.operators.selection import SELECTION_ATTRIBUTES
from starmart.queries import forecasts
from starmart.sources.systems import PrimarySource
from tests.support import assert_rows, run_sql

GROUP_COLUMNS = ["name"]
SAMPLE_SERIES = {
    "rising": [100, 110, 121],
    "gap": [100, None, 50, 100],
    "falling": [300, 200, 100],
    "returned": [10, -50],
    "single": [100],
}
PRODUCT_MONTHS_SQL = """
    SELECT product_id, year(order_date) * 12 + month(order_date) - 1,
        coalesce(sum(l.unit_price::DECIMAL(20, 4) * quantity * (1 - discount)), 0)::DOUBLE
    FROM primary_order_details l
    JOIN primary_orders USING (order_id) JOIN primary_products USING (product_id)
    WHERE order_date IS NOT NULL GROUP BY ALL
"""


def month(index: int) -> date:
    """Return the month `index` months after November 2020, so even short series span two years."""
    year, offset = divmod(2020 * 12 + 10 + index, 12)
    return date(year, offset + 1, 1)


def make_series_df(spark, values_by_name):
    rows = [
        (name, month(index), float(value))
        for name, values in values_by_name.items()
        for index, value in enumerate(values)
        if value is not None
    ]
    return spark.createDataFrame(rows, "name string, year_month date, revenue double")


def product_months(tables_dir: str) -> dict[int, dict[int, float]]:
    revenue_by_product = {}
    for product_id, month_index, revenue in run_sql(PRODUCT_MONTHS_SQL, tables_dir)[1]:
        revenue_by_product.setdefault(product_id, {})[month_index] = revenue
    return revenue_by_product


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        (
            "linear",
            [[131.33, 141.83, 152.33], [75, 80, 85], [0, 0, 0], [0, 0, 0], [100] * 3],
        ),
        (
            "growth",
            [
                [129.07, 137.67, 146.85],
                [100] * 3,
                [72.22, 52.16, 37.67],
                [100, 0, 400],
                [100] * 3,
            ],
        ),
    ],
)
def test_forecasts_match_hand_calculated_values(spark, method, expected):
    result = models.forecast_series(
        make_series_df(spark, SAMPLE_SERIES), method, 3, GROUP_COLUMNS
    )
    assert_rows(
        result.withColumn("forecast", F.round("forecast", 2)),
        [
            (name, step + 1, month(len(SAMPLE_SERIES[name]) + step), float(value))
            for name, values in zip(SAMPLE_SERIES, expected, strict=True)
            for step, value in enumerate(values)
        ],
    )


def test_gaps_are_zero_filled_and_growth_rate_from_zero_is_zero(spark):
    rates = series.growth_rates(
        make_series_df(spark, {"gap": SAMPLE_SERIES["gap"]}).drop("name")
    )
    expected = zip(
        map(month, range(4)), [100.0, 0.0, 50.0, 100.0], [0.0, -1.0, 0.0, 1.0]
    )
    assert_rows(rates, expected)


def test_series_are_aligned_to_common_end_month(spark):
    df = make_series_df(
        spark, {"stopped": [-6], "goes on": [1, 2, 900], "not begun": [None, None, 5]}
    )
    assert_rows(
        series.fill_month_gaps(df, GROUP_COLUMNS, through=month(1)).select(
            "name", "revenue", "is_filled"
        ),
        [("stopped", -6.0, False), ("stopped", 0.0, True)]
        + [("goes on", 1.0, False), ("goes on", 2.0, False)],
    )
    assert_rows(
        models.forecast_series(df, "linear", 1, GROUP_COLUMNS, through=month(1)),
        [("stopped", 1, month(2), 6.0), ("goes on", 1, month(2), 3.0)],
    )


@pytest.mark.parametrize(
    ("method", "horizon"), [("linear", 0), ("linear", 25), ("magic", 12)]
)
def test_invalid_method_or_horizon_raises(spark, method, horizon):
    with pytest.raises(ValueError):
        models.forecast_series(
            make_series_df(spark, SAMPLE_SERIES), method, horizon, GROUP_COLUMNS
        )


def test_forecast_applies_selection_filter(spark, awkward_dir):
    source = PrimarySource.from_folder(spark, awkward_dir)
    sales_df = sales_lines(source, *SELECTION_ATTRIBUTES, "year_month")
    all_methods_df = forecasts.forecast_selection(spark, awkward_dir)
    expected = all_methods_df.filter("method = 'growth'").drop("method").collect()
    assert len(expected) == 24
    assert_rows(
        models.forecast(sales_df, "growth", 24, forecasts.FORECAST_SELECTION), expected
    )


def test_backtest_handles_training_window_ending_in_gap(spark):
    scores = backtest.backtest(
        make_series_df(spark, {"a": [10, None, None, 6], "b": [1, 2]}), 2, GROUP_COLUMNS
    )
    assert_rows(scores, [("a", "linear", 2, 3.0, -3.0), ("a", "growth", 2, 3.0, -3.0)])


def test_seasonal_fit_matches_least_squares_solution(spark):
    values = np.random.default_rng(1).uniform(50, 500, 31) + 9 * np.arange(31)
    values[7] = 0
    data = {"long": [value or None for value in values], "short": values[:23]}
    design = np.column_stack([np.arange(75), np.eye(12)[np.arange(75) % 12]])
    fit = np.linalg.lstsq(design[:31], values)[0]
    assert_rows(
        seasonal.forecast_seasonal(make_series_df(spark, data), 24, GROUP_COLUMNS),
        [
            ("long", t - 30, month(t), float(fit[0]), float(design[t] @ fit))
            for t in range(31, 55)
        ],
    )


def robust_loss(y: np.ndarray, slope: float, intercept: float) -> float:
    delta = max(np.abs(y).mean() / 10, 1)
    return np.hypot(delta, y - slope * np.arange(len(y)) - intercept).sum()


def minimize_by_ternary_search(objective, bound: float) -> float:
    """Return the minimum value of a convex function on [-bound, bound] using ternary search."""
    low, high = -bound, bound
    for _ in range(75):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (low, right) if objective(left) < objective(right) else (left, high)
    return objective(low)


def assert_minimum_loss(fit, y: np.ndarray) -> None:
    bound = 4 * np.abs(y).max() + 1
    min_loss = minimize_by_ternary_search(
        lambda a: minimize_by_ternary_search(lambda b: robust_loss(y, a, b), bound),
        bound,
    )
    assert fit.month_count == len(y)
    assert fit.loss == pytest.approx(
        robust_loss(y, fit.slope, fit.intercept), rel=1e-12
    )
    assert fit.loss == pytest.approx(min_loss, rel=1e-10)


def test_robust_trend_is_insensitive_to_outliers(spark):
    data = {
        **SAMPLE_SERIES,
        "bulk": [100 + 10 * t + 5000 * (t == 17) for t in range(20)],
    }
    data |= {"ends": [1e9, *[None] * 200, 3], "zeros": [0, 0, 0]}
    fits = {
        row.name: row
        for row in robust.fit_robust_trend(
            make_series_df(spark, data), GROUP_COLUMNS
        ).collect()
    }
    assert fits["bulk"].slope == pytest.approx(10, abs=1)
    assert fits["single"][2:4] == (0, 100)
    for name, values in data.items():
        assert_minimum_loss(fits[name], np.array([value or 0.0 for value in values]))


def test_robust_trend_by_product_matches_ternary_search(spark, awkward_dir):
    revenue_by_product = product_months(awkward_dir)
    fits = forecasts.robust_trend_by_product(spark, awkward_dir).collect()
    assert sorted(fit.product_id for fit in fits) == sorted(revenue_by_product)
    for fit in fits:
        history = revenue_by_product[fit.product_id]
        month_range = range(min(history), max(history) + 1)
        assert_minimum_loss(fit, np.array([history.get(t, 0) for t in month_range]))


def test_pooled_model_outperforms_linear_baseline_on_holdout(spark, medium_dir):
    rows = forecasts.forecast_pooled_model(spark, medium_dir).collect()
    pooled_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert pooled_error < 0.8 * sum(abs(row.baseline - row.actual) for row in rows)


def test_pooled_forecast_is_robust_to_outlier_month(spark):
    base = [1.01**t * (1.5 if t % 12 == 1 else 1) for t in range(39)]
    observed = [level * (30 if t == 34 else 1) for t, level in enumerate(base[:36])]
    data = {
        str(scale): [scale * level for level in observed] for scale in (10, 200, 3000)
    }
    for row in pooled.forecast_pooled(
        make_series_df(spark, data), month(35), 3, GROUP_COLUMNS
    ).collect():
        assert row.forecast == pytest.approx(
            int(row.name) * base[35 + row.months_ahead], rel=0.01
        )


def errors_with_a_bulk_order(spark, bulk_month: int) -> tuple[float, float]:
    """Return the total absolute errors of the pooled model and the baseline given one outlier.

    The outlier is a single product's order in `bulk_month`, worth a third of all revenue.
    """
    rng = np.random.default_rng(4)
    revenue = rng.gamma(2, 10 + np.arange(500)[:, None], (500, 39)) * (
        rng.random((500, 39)) > 0.4
    )
    revenue[7, bulk_month] += revenue.sum() / 2
    data = {f"p{i}": values.tolist() for i, values in enumerate(revenue)}
    rows = pooled.evaluate_pooled_model(
        make_series_df(spark, data), month(35), 3, GROUP_COLUMNS
    ).collect()
    return tuple(
        sum(abs(row[name] - row.actual) for row in rows)
        for name in ("forecast", "baseline")
    )


@pytest.mark.parametrize("bulk_month", [24, 30, 35])
def test_pooled_model_outperforms_baseline_with_single_product_outlier(
    spark, bulk_month
):
    pooled_error, baseline_error = errors_with_a_bulk_order(spark, bulk_month)
    assert pooled_error < baseline_error


def test_holdout_outlier_gives_both_models_similar_error(spark):
    pooled_error, baseline_error = errors_with_a_bulk_order(spark, 37)
    assert pooled_error <= baseline_error < 1.05 * pooled_error


def test_market_forecast_changes_smoothly_as_history_grows():
    levels = [
        pooled.forecast_levels({t: 0.1 * t for t in range(1 - num_months, 1)}, 1)[1]
        for num_months in range(12, 27)
    ]
    assert levels[0] == pytest.approx(-0.25) and levels[-1] == pytest.approx(0.1)
    assert np.abs(np.diff(levels)).max() < 0.1


def test_robust_trend_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(robust, "_MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        robust._minimise_loss(np.array([[1.0, 2, 3, 900, 5]]))


def test_pooled_evaluation_returns_expected_holdout_months_and_baseline(
    spark, awkward_dir
):
    revenue_by_product = product_months(awkward_dir)
    holdout_start = max(max(history) for history in revenue_by_product.values()) - 3
    expected = []
    for product_id, history in revenue_by_product.items():
        if y := [history.get(t, 0.0) for t in range(min(history), holdout_start)]:
            coefficients = np.polyfit(range(len(y)), y, min(len(y) - 1, 1))
            for step, t in enumerate(range(holdout_start, holdout_start + 3)):
                baseline = max(0.0, float(np.polyval(coefficients, len(y) + step)))
                month_start = date(t // 12, t % 12 + 1, 1)
                expected.append(
                    (product_id, month_start, history.get(t, 0.0), baseline)
                )
    result = forecasts.forecast_pooled_model(spark, awkward_dir)
    assert_rows(result.drop("forecast"), expected)
    assert all(0 <= row.forecast < math.inf for row in result.collect())


def test_pooled_forecast_is_independent_of_future_data_and_partitioning(spark):
    rng = np.random.default_rng(2)
    has_sales = rng.random((40, 30)) > 0.3
    history = {
        f"p{i}": list(rng.gamma(2, 10 + i, 30) * has_sales[i]) for i in range(40)
    }
    with_future = {name: [*values, 1e9, -5] for name, values in history.items()}
    first_run, second_run = (
        sorted(pooled.forecast_pooled(df, month(29), 3, GROUP_COLUMNS).collect())
        for df in (
            make_series_df(spark, history),
            make_series_df(spark, with_future).repartition(5),
        )
    )
    assert len(first_run) == 120
    second_run_forecasts = pytest.approx(
        [row.forecast for row in second_run], rel=1e-12
    )
    assert [row.forecast for row in first_run] == second_run_forecasts

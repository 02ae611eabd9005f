"""Approximate aggregations with known error, for metrics too expensive to compute exactly."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmart.model import OrderTables
from starmart.operators.columns import (
    decimals_to_doubles,
    drop_nulls,
    literal_array,
    union_with_label,
)
from starmart.operators.facts import with_line_total
from starmart.operators.joins import (
    materialize_for_size_estimate,
    prefilter_lookup_table,
)
from starmart.operators.ranking import rank_by_revenue, top_products
from starmart.operators.sales import (
    prefilter_by_years,
    order_years,
    product_sales,
    sales_lines,
)
from starmart.operators.summary import join_members, summarize
from starmart.runtime.scratch import materialize
from starmart.runtime.session import job_settings

# A sketch has 2^14 buckets: at most 16 kB, with a standard error of 0.8%.
SKETCH_LOG2_BUCKETS = 14
CUSTOMER_GRAINS = {
    "month_category": ("year", "month", "category_name"),
    "year_category": ("year", "category_name"),
    "year": ("year",),
    "total": (),
}
BASKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
NAME_BUCKETS = 1 << 16
# Usually enough to resolve every year in the first batch. Affects performance only, not results.
_INITIAL_BUCKETS_PER_RANK = 10
# Keep one sketch per group in memory. By default, Spark falls back to sort-based aggregation
# beyond 128 groups.
SKETCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"}


def _materialize_sketches(df: DataFrame) -> DataFrame:
    with job_settings(df.sparkSession, SKETCH_SETTINGS):
        return materialize(df)


def customer_sketches(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a HyperLogLog sketch of non-null customer keys per group, excluding nulls in `by`.

    Distinct counts are not additive, but sketches can be merged. Store them to roll up to any
    coarser grain without rescanning the order lines.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("customer_key"), SKETCH_LOG2_BUCKETS)
    valid_lines = drop_nulls(lines, [*by, "customer_key"])
    return _materialize_sketches(
        valid_lines.groupBy(*by).agg(sketch.alias("customers"))
    )


def estimate_unique_customers(
    sketches: DataFrame, grains: Mapping[str, Sequence[str]] = CUSTOMER_GRAINS
) -> DataFrame:
    """Estimate unique customers at each grain. For other periods, filter the sketches first."""

    def estimate(by: Sequence[str]) -> DataFrame:
        merged = sketches.groupBy(*by).agg(
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "unique_customers"
            )
        )
        return merged.filter(F.col("unique_customers") > 0)

    return union_with_label(
        {grain: estimate(by) for grain, by in grains.items()}, "grain"
    )


def _with_double_line_totals(source: OrderTables) -> OrderTables:
    """Reduce each line's measures to one double total, cheaper to shuffle and sum than decimals."""
    lines = with_line_total(decimals_to_doubles(source.lines))
    return source.replace(lines=lines.select("order_id", "product_id", "line_total"))


def estimate_basket_quantiles(
    source: OrderTables,
    by: Sequence[str],
    quantiles: Mapping[str, float] = BASKET_QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles of the line totals per group, excluding nulls in `by`.

    Each estimate is an observed total whose rank is off by at most `rank_error` times the group's
    line count. Only small summaries are shuffled, so no group is ever sorted in a single task.
    """
    lines = drop_nulls(sales_lines(_with_double_line_totals(source), *by), by)
    percentiles = F.percentile_approx(
        "line_total", list(quantiles.values()), round(1 / rank_error)
    )
    stats_df = lines.groupBy(*by).agg(
        F.count("line_total").alias("line_count"), percentiles.alias("found")
    )
    return (
        _materialize_sketches(stats_df)
        .filter(F.col("line_count") > 0)
        .select(
            *by,
            "line_count",
            *(F.col("found")[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def estimate_top_products(source: OrderTables, k: int = 10) -> DataFrame:
    """Return the top `k` product names per year, by revenue summed in floating point.

    Names are hashed into buckets. The sum of a bucket's positive line totals is an upper bound on
    the yearly revenue of any name in it, and needs no join of lines to orders. Buckets are
    aggregated in growing batches, highest bound first, until each year's k-th highest revenue
    exceeds the next bound. The remaining buckets are pruned: their lines are never joined and their
    names never shuffled. The bound holds even with product returns or duplicate product names.
    """
    source = _with_double_line_totals(source.open("lines", "orders", "products"))
    bucket = F.pmod(F.hash("product_name"), NAME_BUCKETS)
    products = drop_nulls(source.products, ["product_name"]).withColumn(
        "bucket", bucket
    )
    clamped_lines = source.lines.withColumn(
        "line_total", F.greatest("line_total", F.lit(0.0))
    )
    per_product = join_members(
        clamped_lines, products.select("product_id", "bucket"), "product_id"
    )
    upper_bounds = sorted(
        summarize(per_product, ["bucket"]).select("revenue", "bucket").collect()
    )

    def rank_batch(tables: OrderTables, batch: Sequence[Row]) -> DataFrame:
        bucket_ids = F.explode(
            literal_array([row.bucket for row in batch], "int")
        ).alias("bucket")
        candidates = products.join(
            F.broadcast(source.spark.range(1).select(bucket_ids)), "bucket"
        )
        candidates = materialize_for_size_estimate(
            candidates.select("product_id", "product_name")
        )
        lines = prefilter_lookup_table(tables.lines, candidates, "product_id")
        sales = product_sales(
            tables.replace(lines=lines, products=candidates), "year", "product_name"
        )
        return top_products(sales, k, ["year"])

    batch_size = _INITIAL_BUCKETS_PER_RANK * k
    top_df, years = materialize(
        rank_batch(source, upper_bounds[-batch_size:])
    ), order_years(source)
    while upper_bounds := upper_bounds[:-batch_size]:
        thresholds = dict(
            top_df.filter(F.col("revenue_rank") == k)
            .select("year", "revenue")
            .collect()
        )
        years = [
            year
            for year in years
            if thresholds.get(year, -math.inf) <= upper_bounds[-1].revenue
        ]
        if not years:
            break
        # Years with very few sales need every bucket, but only those years' lines are processed.
        batch_size = 3 * batch_size if thresholds.keys() & years else len(upper_bounds)
        batch_top_df = rank_batch(
            prefilter_by_years(source, *years), upper_bounds[-batch_size:]
        )
        top_df = materialize(
            rank_by_revenue(top_df.union(batch_top_df), "product_name", k, ["year"])
        )
    return top_df.withColumnRenamed("revenue", "est_revenue")

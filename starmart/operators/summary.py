"""Additive summaries of sales.

*Sales* are either order lines with a `line_total`, or a summary of such lines. Summaries contain
only sums and counts, so they can be re-aggregated. The same aggregation code therefore lets batch
jobs pre-aggregate before a join and streaming jobs merge each micro-batch into running totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.runtime.sizes import fits_broadcast, shuffle_partitions

_LINE_TOTAL_AGGREGATES = {
    "line_count": "count(*)",
    "total_count": "count(line_total)",
    "revenue": "coalesce(sum(line_total), 0)",
}
_DISCOUNT_AGGREGATES = {
    "discount_count": "count(discount)",
    "discount_sum": "coalesce(sum(discount), 0)",
}
MEASURES = (*_LINE_TOTAL_AGGREGATES, *_DISCOUNT_AGGREGATES)


def measure_aggregates(sales: DataFrame) -> list[Column]:
    """Return the aggregate expressions that summarize `sales`. Spark prunes any that are unused."""
    if "line_count" in sales.columns:
        measure_cols = (name for name in MEASURES if name in sales.columns)
        aggregates = {name: f"coalesce(sum({name}), 0)" for name in measure_cols}
    else:
        aggregates = _LINE_TOTAL_AGGREGATES | (
            _DISCOUNT_AGGREGATES if "discount" in sales.columns else {}
        )
    return [F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]


def summarize(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate sales to one row per group, including groups with null keys."""
    return sales.groupBy(*by).agg(*measure_aggregates(sales))


def summarize_breakdowns(
    sales: DataFrame, breakdown_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sales by each of `breakdown_cols` in a single pass, using grouping sets.

    The `breakdown` column names each row's grouping column; the other breakdown columns are null.
    """
    label = F.coalesce(
        *(F.when(F.grouping(column) == 0, column) for column in breakdown_cols)
    )
    grouped = sales.groupingSets(
        [[*by, column] for column in breakdown_cols], *by, *breakdown_cols
    )
    return grouped.agg(label.alias("breakdown"), *measure_aggregates(sales))


def breakdown(summaries: DataFrame, breakdown_col: str) -> DataFrame:
    """Filter the output of `summarize_breakdowns` to the rows grouped by `breakdown_col`."""
    return summaries.filter(F.col("breakdown") == breakdown_col)


def merge_summaries(summary: DataFrame) -> DataFrame:
    """Re-aggregate summary rows that share the same grouping keys, for example after a union."""
    return summarize(
        summary, [name for name in summary.columns if name not in MEASURES]
    )


def join_members(
    sales: DataFrame,
    dim_df: DataFrame,
    join_key: str,
    keep: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Aggregate sales by `join_key` and the `keep` columns, then join the dimension attributes.

    Pre-aggregating prevents hot keys from skewing the join. A dimension too large to broadcast is
    repartitioned explicitly. Spark would otherwise coalesce the shuffle partitions by compressed
    size, which greatly underestimates the memory a task needs to aggregate and sort them.
    """
    num_partitions = shuffle_partitions(dim_df.sparkSession)
    lookup_df = (
        F.broadcast(dim_df)
        if fits_broadcast(dim_df)
        else dim_df.repartition(num_partitions, join_key)
    )
    return summarize(sales, [join_key, *keep]).join(lookup_df, join_key, how)

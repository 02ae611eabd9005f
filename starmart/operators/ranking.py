"""Revenue rankings for customers and products.

Rankings group by display name, so members with the same name are combined. Sales with a null name
are not ranked, and ties are broken by name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.columns import drop_nulls
from starmart.operators.summary import measure_aggregates, summarize


def rank_by_revenue(
    totals: DataFrame, name_col: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows by `revenue` in each group, given one row per group and name.

    Spark applies the rank limit in each task before the shuffle, so a whole group is never
    shuffled to a single partition.
    """
    if k < 1:
        raise ValueError(f"A ranking needs at least one place, not {k}")
    rank = F.row_number().over(
        Window.partitionBy(*by).orderBy(F.desc("revenue"), name_col)
    )
    ranked = totals.select(*by, rank.alias("revenue_rank"), name_col, "revenue")
    return ranked.filter(F.col("revenue_rank") <= k)


def top_products(sales: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    totals = summarize(drop_nulls(sales, ["product_name"]), [*by, "product_name"])
    return rank_by_revenue(totals, "product_name", k, by)


def leader(name_col: str) -> Column:
    """Aggregate one summary row per name into the top member's `name` and `revenue`, or null."""
    sort_key = F.when(
        F.col(name_col).isNotNull(), F.struct(-F.col("revenue"), name_col)
    )
    return F.min_by(F.struct(F.col(name_col).alias("name"), "revenue"), sort_key)


def summarize_with_top_member(
    sales: DataFrame, name_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize each group, including sales with null names, and add its top member as `leader`."""
    per_name = summarize(sales, [*by, name_col])
    return per_name.groupBy(*by).agg(
        *measure_aggregates(per_name), leader(name_col).alias("leader")
    )


def _top_by_revenue(sales: DataFrame, name_col: str, by: Sequence[str]) -> DataFrame:
    summary = summarize_with_top_member(drop_nulls(sales, [name_col]), name_col, by)
    return summary.select(*by, F.col("leader.name").alias(name_col), "leader.revenue")


def top_product(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the top product name per group. Without `by`, return one row (null if no sales)."""
    return _top_by_revenue(sales, "product_name", by)


def top_customer(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the top company name per group. Without `by`, return one row (null if no sales)."""
    return _top_by_revenue(sales, "company_name", by)

"""Revenue metrics and KPI cards.

Each metric takes line-level or pre-aggregated sales and returns one row per `by` group. Without
`by` it returns a single row, even for empty input.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import ratio
from starmart.operators.columns import drop_nulls, literal_dataframe
from starmart.operators.ranking import leader, summarize_with_top_member
from starmart.operators.selection import Selection
from starmart.operators.summary import (
    measure_aggregates,
    merge_summaries,
    summarize,
    summarize_breakdowns,
)

KPI_CARDS = ("revenue", "avg_basket", "unique_customers", "top_product")
_KPI_SUM_COLUMNS = ("line_count", "total_count", "revenue")


def _avg_basket() -> Column:
    mean = ratio(F.col("revenue"), F.col("total_count"))
    return F.when(F.col("line_count") == 0, 0.0).otherwise(mean).alias("avg_basket")


def _mean_discount_pct() -> Column:
    return ratio(F.col("discount_sum") * 100, F.col("discount_count")).alias(
        "mean_discount_pct"
    )


def total_revenue(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the line count and revenue. Revenue is 0 if all line totals are null."""
    return summarize(sales, by).select(*by, "line_count", "revenue")


def avg_basket(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the mean total per line (not per order): null if all are null, 0 for no lines."""
    return summarize(sales, by).select(*by, _avg_basket())


def unique_customers(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return sales.groupBy(*by).agg(
        F.count_distinct("customer_key").alias("unique_customers")
    )


def mean_discount_pct(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the line count, revenue and unweighted mean line discount as a percentage."""
    return summarize(sales, by).select(
        *by, "line_count", "revenue", _mean_discount_pct()
    )


def revenue_by_month(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return monthly revenue per group, omitting null grouping keys and months without sales."""
    grain = [*by, "year_month"]
    return summarize(drop_nulls(sales, grain), grain).select(*grain, "revenue")


def revenue_by_year(sales: DataFrame) -> DataFrame:
    return summarize(drop_nulls(sales, ["year"]), ["year"]).select("year", "revenue")


def revenue_by_category(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return revenue per category name and its `share` of the group's categorized revenue."""
    totals = summarize(drop_nulls(sales, ["category_name"]), [*by, "category_name"])
    share = ratio(F.col("revenue"), F.sum("revenue").over(Window.partitionBy(*by)))
    return totals.select(*by, "category_name", "revenue", share.alias("share"))


def order_metrics(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the line count, order count, revenue, and average revenue per line and per order."""
    per_order = summarize(sales, ["order_id", *by])
    totals = per_order.groupBy(*by).agg(
        F.count("*").alias("order_count"), *measure_aggregates(per_order)
    )
    avg_order_value = ratio(F.col("revenue"), F.col("order_count")).alias(
        "avg_order_value"
    )
    return totals.select(
        *by, "line_count", "order_count", "revenue", _avg_basket(), avg_order_value
    )


def basket_profile(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the line count, revenue, average basket, mean discount and top product."""
    return summarize_with_top_member(sales, "product_name", by).select(
        *by,
        "line_count",
        "revenue",
        _avg_basket(),
        _mean_discount_pct(),
        F.col("leader.name").alias("top_product"),
    )


def warehouse_kpis(matched_sales: DataFrame) -> DataFrame:
    """Return the KPI report metrics: revenue, top customer and mean discount."""
    return summarize_with_top_member(matched_sales, "company_name").select(
        "revenue",
        F.col("leader.name").alias("top_customer"),
        F.col("leader.revenue").alias("top_customer_revenue"),
        F.coalesce(_mean_discount_pct(), F.lit(0.0)).alias("mean_discount_pct"),
    )


def kpi_breakdowns(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate sales per product name and per customer, as input for the KPI cards."""
    return summarize_breakdowns(
        sales.drop("discount"), ["product_name", "customer_key"], by
    )


def kpi_totals(breakdowns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up `kpi_breakdowns` to totals, the customer count, and the top product and its revenue."""
    is_product_row = F.col("breakdown") == "product_name"
    return breakdowns.groupBy(*by).agg(
        *(
            F.zeroifnull(F.sum(F.when(is_product_row, F.col(name)))).alias(name)
            for name in _KPI_SUM_COLUMNS
        ),
        F.count("customer_key").alias("unique_customers"),
        leader("product_name").alias("leader"),
    )


def _kpi_cards_from_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    cards = totals.withColumns(
        {"avg_basket": _avg_basket(), "top_product": F.col("leader.name")}
    )
    return cards.select(*by, *KPI_CARDS)


def kpi_cards(breakdowns: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the four KPI cards from the output of `kpi_breakdowns`."""
    return _kpi_cards_from_totals(kpi_totals(breakdowns, by), by)


def merge_partial_kpi_totals(
    partial_totals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Merge partial `kpi_totals` into KPI cards. Customers and product names must be disjoint."""
    sort_key = F.when(
        F.isnotnull("leader"), F.struct(-F.col("leader.revenue"), "leader.name")
    )
    sums = (F.sum(name).alias(name) for name in (*_KPI_SUM_COLUMNS, "unique_customers"))
    return _kpi_cards_from_totals(
        partial_totals.groupBy(*by).agg(
            *sums, F.min_by("leader", sort_key).alias("leader")
        ),
        by,
    )


def kpi_summary(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute revenue, average basket, unique customers and top product in a single pass."""
    return kpi_cards(kpi_breakdowns(sales, by), by)


def kpis_by_selection(
    sales: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Compute KPI cards for all selections in one pass. Their years must already be resolved."""
    sales_in_years = sales.filter(
        F.col("year").isin([selection.year for selection in selections.values()])
    )
    matching_names = F.array(
        *(F.when(selection.matches(), name) for name, selection in selections.items())
    )
    selected = drop_nulls(
        sales_in_years.withColumn("selection", F.explode(matching_names)), ["selection"]
    )
    # Add a placeholder breakdown row per selection so that those with no matches get zeroed cards.
    placeholders = literal_dataframe(
        sales.sparkSession,
        [{"selection": name} for name in selections],
        "selection string",
    )
    breakdowns = kpi_breakdowns(selected, ["selection"])
    return kpi_cards(
        breakdowns.unionByName(placeholders, allowMissingColumns=True), ["selection"]
    )


def kpis_by_year_and_category(sales: DataFrame) -> DataFrame:
    """Compute KPI cards per year (`grain` "year") and per year and category ("category")."""
    by = ["grain", "year", "category_name"]
    category_breakdowns = kpi_breakdowns(
        drop_nulls(sales, ["year"]), ["year", "category_name"]
    )
    is_category = F.col("grain") == "category"
    both_grains = (
        category_breakdowns.withColumn("grain", F.explode(F.lit(["year", "category"])))
        .filter(~is_category | F.col("category_name").isNotNull())
        .withColumn("category_name", F.when(is_category, F.col("category_name")))
    )
    return kpi_cards(merge_summaries(both_grains), by)

"""Metrics maintained incrementally by merging each micro-batch into a running summary."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.forecasting.models import (
    validate_horizon,
    validate_method,
    forecast_series,
)
from starmart.model import OrderTables
from starmart.operators import metrics
from starmart.operators.columns import drop_nulls, union_all
from starmart.operators.joins import filter_by_id_ranges
from starmart.operators.sales import order_sales, product_sales, sales_lines
from starmart.operators.summary import merge_summaries
from starmart.runtime.scratch import materialize, release
from starmart.streaming.job import StreamJob
from starmart.streaming.tables import PartitionedTable, collect_bucket_ids


class RunningSummary(StreamJob):
    """Aggregates a stream of order lines joined to the other, static tables in `tables`.

    A streaming aggregation would run its joins without adaptive query execution and could not
    account for batch size or hot keys. Each micro-batch goes through the batch operators instead,
    and only its summary is merged with the previous state. The running summary alternates between
    two directories, so a retried batch always starts from intact state.
    """

    def __init__(self, tables: OrderTables, folder: str):
        super().__init__(tables.spark, folder)
        self.book = tables

    @abstractmethod
    def summarize(self, tables: OrderTables) -> DataFrame:
        """Aggregate the order lines in `tables` into an additive summary."""

    @abstractmethod
    def figures(self, summary: DataFrame) -> DataFrame:
        """Compute the output table from the cumulative summary."""

    def advance(
        self, previous: Sequence[DataFrame], batch_summary: DataFrame, batch_id: int
    ) -> DataFrame:
        """Merge the batch summary with the previous running summary, if any."""
        return merge_summaries(union_all([batch_summary, *previous]))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_path, current_path = (
            f"{self.folder}/summary-{i % 2}" for i in (batch_id - 1, batch_id)
        )
        orders = filter_by_id_ranges(self.book.orders, batch_df, "order_id")
        batch_summary = self.summarize(self.book.replace(lines=batch_df, orders=orders))
        previous = [self.spark.read.parquet(previous_path)] if batch_id > 0 else []
        summary = self.advance(previous, batch_summary, batch_id)
        summary.write.parquet(current_path, mode="overwrite")
        stored_summary = self.spark.read.schema(summary.schema).parquet(current_path)
        self.figures(stored_summary).write.parquet(self.table_path, mode="overwrite")


class MonthlyRevenue(RunningSummary):
    """Line count and revenue per order month. Late-arriving lines update their month, however old."""

    def summarize(self, tables: OrderTables) -> DataFrame:
        return metrics.total_revenue(order_sales(tables, "year_month"), ["year_month"])

    def figures(self, summary: DataFrame) -> DataFrame:
        return summary


class YearKpis(RunningSummary):
    """The four KPIs per year. All products are tracked, since a return can change the top seller.

    Sales by customer and product name are hashed into `buckets_per_year` buckets per year, and each
    batch rewrites only the affected buckets. The running summary has one row per bucket.
    """

    def __init__(self, tables: OrderTables, folder: str, buckets_per_year: int = 4):
        super().__init__(tables, folder)
        hash_bucket = F.pmod(F.hash("product_name", "customer_key"), buckets_per_year)
        self._bucket = F.col("year") * buckets_per_year + hash_bucket

    def summarize(self, tables: OrderTables) -> DataFrame:
        sales_df = sales_lines(tables, "year", "customer_key", "product_name")
        breakdowns_df = metrics.kpi_breakdowns(drop_nulls(sales_df, ["year"]), ["year"])
        return breakdowns_df.withColumn("bucket", self._bucket)

    def advance(
        self, previous: Sequence[DataFrame], batch_summary: DataFrame, batch_id: int
    ) -> DataFrame:
        batch_summary = materialize(batch_summary)
        state_table = PartitionedTable(
            self.spark, f"{self.folder}/members", batch_summary.schema.toDDL()
        )
        affected_buckets = collect_bucket_ids(batch_summary)

        def merge_updates() -> DataFrame:
            combined_df = batch_summary.unionByName(state_table.read(affected_buckets))
            return merge_summaries(combined_df).hint("rebalance", "bucket")

        staged_df = self._staged(batch_id, merge_updates, state_table.schema)
        release(batch_summary)
        state_table.replace(staged_df)
        unchanged_totals = (
            df.filter(~F.col("bucket").isin(affected_buckets)) for df in previous
        )
        return union_all(
            [metrics.kpi_totals(staged_df, ["year", "bucket"]), *unchanged_totals]
        )

    def figures(self, summary: DataFrame) -> DataFrame:
        return metrics.merge_partial_kpi_totals(summary, ["year"])


class CategoryForecasts(RunningSummary):
    """Revenue forecast per category, refitted on its monthly series after every batch."""

    def __init__(
        self,
        tables: OrderTables,
        folder: str,
        method: str = "linear",
        horizon: int = 12,
    ):
        super().__init__(tables, folder)
        validate_method(method)
        validate_horizon(horizon)
        self.method, self.horizon = method, horizon

    def summarize(self, tables: OrderTables) -> DataFrame:
        grain = ["category_name", "year_month"]
        return metrics.total_revenue(
            drop_nulls(product_sales(tables, *grain), grain), grain
        )

    def figures(self, summary: DataFrame) -> DataFrame:
        return forecast_series(summary, self.method, self.horizon, by=["category_name"])

"""Incremental streaming loads. Per-batch cost scales with batch size, not table size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.columns import union_all
from starmart.operators.facts import (
    build_fact_rows,
    resolve_order_keys,
    with_line_total,
    with_year,
)
from starmart.operators.joins import filter_by_id_ranges, lookup_join
from starmart.runtime.scratch import materialize, release
from starmart.runtime.sizes import fits_broadcast
from starmart.schemas import AMOUNT, FACT_ORDER, LINE_TOTAL, MONEY, RATE, REVENUE
from starmart.sources import exports
from starmart.streaming.job import StreamJob
from starmart.streaming.tables import (
    IDS_PER_BUCKET,
    BatchAppendTable,
    PartitionedTable,
    collect_bucket_ids,
    id_bucket,
)


def _store_clustered_by_id(headers: DataFrame) -> DataFrame:
    """Materialize order headers, sorting by id for file skipping if too large to broadcast."""
    materialized_df = materialize(headers)
    if fits_broadcast(materialized_df):
        return materialized_df
    sorted_df = materialize(materialized_df.orderBy("order_id"))
    release(materialized_df)
    return sorted_df


class FactLoad(StreamJob):
    """Appends each incoming order line to the fact table exactly once, with its dimension keys.

    `rows` is the fact table, partitioned by year. Call `rows.compact()` periodically.
    """

    def __init__(
        self, orders: DataFrame, dimensions: Mapping[str, DataFrame], folder: str
    ):
        super().__init__(orders.sparkSession, folder)
        self.rows = BatchAppendTable(
            self.spark, self.table_path, f"{FACT_ORDER.toDDL()}, year int", "year"
        )
        self._headers = _store_clustered_by_id(resolve_order_keys(orders, dimensions))
        self._dim_product = dimensions["dim_product"]

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        headers = filter_by_id_ranges(self._headers, batch_df, "order_id")
        self.rows.append(
            with_year(build_fact_rows(batch_df, headers, self._dim_product)), batch_id
        )

    def table(self) -> DataFrame:
        return self.rows.read().select(*FACT_ORDER.names)


class SecondaryLineUpsert(StreamJob):
    """Loads order lines from overlapping export files, deduplicating by line id.

    Rows with the same id are exact duplicates, so the upsert is insert-only. Existing ids are
    looked up in the target table, `rows`, reading only the buckets of the incoming ids.
    """

    _TYPES = {
        **dict.fromkeys(["line_id", "order_id", "product_id", "customer_id"], "bigint"),
        "order_date": "date",
        "quantity": AMOUNT.simpleString(),
        "unit_price": MONEY.simpleString(),
        "discount": RATE.simpleString(),
        "line_total": LINE_TOTAL.simpleString(),
    }
    COLUMNS = tuple(_TYPES)

    def __init__(
        self, orders: DataFrame, folder: str, ids_per_bucket: int = IDS_PER_BUCKET
    ):
        super().__init__(orders.sparkSession, folder)
        schema = ", ".join(f"{name} {dtype}" for name, dtype in self._TYPES.items())
        self.rows = BatchAppendTable(
            self.spark, self.table_path, f"{schema}, bucket int", "bucket"
        )
        self._bucket = id_bucket("line_id", ids_per_bucket)
        self._headers = _store_clustered_by_id(
            orders.select("order_id", "customer_id", "order_date")
        )
        self._rejects_path = f"{self.folder}/rejects"

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(exports.typed_lines(batch_df))
        rejected_df = exports.rejected_lines(incoming_df)
        rejected_df.write.parquet(
            f"{self._rejects_path}/batch={batch_id}", mode="overwrite"
        )
        affected_buckets = collect_bucket_ids(
            incoming_df.withColumn("bucket", self._bucket)
        )
        existing_df = self.rows.read(before=batch_id).filter(
            F.col("bucket").isin(affected_buckets)
        )
        deduped_df = exports.accepted_lines(incoming_df).dropDuplicates(["line_id"])
        lookups = {
            "order_id": filter_by_id_ranges(self._headers, incoming_df, "order_id")
        }
        new_df = with_line_total(lookup_join(deduped_df, lookups)).join(
            existing_df, "line_id", "left_anti"
        )
        self.rows.append(
            new_df.select(*self.COLUMNS, self._bucket.alias("bucket")), batch_id
        )
        release(incoming_df)

    def table(self) -> DataFrame:
        return self.rows.read().select(*self.COLUMNS)

    def rejects(self) -> DataFrame:
        """Return all rows rejected for a malformed measure, with their source `batch` id."""
        return self.spark.read.parquet(self._rejects_path)


def order_updates(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Union lines and headers into one stream of per-order updates. Either may arrive first."""
    return union_all(
        [
            with_line_total(lines).selectExpr(
                "order_id", "1L AS line_count", "line_total AS revenue"
            ),
            headers.select("order_id", "customer_id", F.col("order_date").cast("date")),
        ]
    )


class OrderTotals(StreamJob):
    """Upserts the `order_updates` stream into a table with one row per order that has lines.

    All state lives in the table. It is partitioned by order id range, and each batch rewrites only
    the affected partitions. Headers with no lines yet are held in a second table of the same layout.
    """

    _SCHEMA = (
        "order_id bigint, customer_id string, order_date date, line_count bigint,"
        f" revenue {REVENUE.simpleString()}, bucket int"
    )

    def __init__(
        self, spark: SparkSession, folder: str, ids_per_bucket: int = IDS_PER_BUCKET
    ):
        super().__init__(spark, folder)
        self._bucket = id_bucket("order_id", ids_per_bucket)
        self._orders = PartitionedTable(spark, self.table_path, self._SCHEMA)
        self._waiting = PartitionedTable(spark, f"{self.folder}/waiting", self._SCHEMA)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_updates() -> DataFrame:
            updates_df = batch_df.withColumn("bucket", self._bucket)
            buckets = collect_bucket_ids(updates_df)
            combined_df = union_all(
                [updates_df, self._orders.read(buckets), self._waiting.read(buckets)]
            )
            totals_df = combined_df.groupBy("order_id", "bucket").agg(
                F.max("customer_id").alias("customer_id"),
                F.max("order_date").alias("order_date"),
                *(
                    F.zeroifnull(F.sum(name)).alias(name)
                    for name in ("line_count", "revenue")
                ),
            )
            return totals_df.hint("rebalance", "bucket")

        staged_df = self._staged(batch_id, merge_updates, self._SCHEMA)
        self._orders.replace(staged_df.filter("line_count > 0"))
        self._waiting.replace(staged_df.filter("line_count = 0"))

    def table(self) -> DataFrame:
        return self._orders.read().drop("bucket")

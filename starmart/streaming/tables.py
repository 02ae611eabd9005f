"""Partitioned Parquet tables that let each batch read and write only the partitions it needs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.columns import literal_dataframe
from starmart.runtime import filesystem

IDS_PER_BUCKET = 1 << 20
# Bucket ids wrap around at this limit so that sparse ids cannot create one directory per id.
MAX_BUCKETS = 1 << 14


def id_bucket(key: str, ids_per_bucket: int) -> Column:
    """Bucket ids by range, so that a batch of recent ids affects only a few buckets."""
    return F.expr(f"int(pmod({key} div {ids_per_bucket}, {MAX_BUCKETS}))")


def collect_bucket_ids(rows: DataFrame) -> list[int]:
    return [bucket for (bucket,) in rows.select("bucket").distinct().collect()]


class PartitionedTable:
    """A table partitioned by the integer `column`, which must be included in `schema`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, column: str = "bucket"
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.column = column

    def folder(self, partition: int) -> str:
        return f"{self.path}/{self.column}={partition}"

    def numbers(self) -> list[int]:
        if not filesystem.exists(self.spark, self.path):
            return []
        name_parts = (
            name.partition("=") for name in filesystem.list_names(self.spark, self.path)
        )
        return sorted(
            int(value) for column, _, value in name_parts if column == self.column
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in any others."""
        existing = (
            self.numbers()
            if partitions is None
            else set(partitions).intersection(self.numbers())
        )
        if not existing:
            return literal_dataframe(self.spark, [], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, existing))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows`."""
        writer = rows.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            self.column
        )
        writer.parquet(self.path, mode="overwrite")


class BatchAppendTable:
    """A table with idempotent appends: each batch writes its own directory, overwritten on retry.

    Each batch directory is partitioned by `partition_by`, which must be included in `schema`.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: str):
        self.spark = spark
        self.partition_by = partition_by
        self._batches = PartitionedTable(
            spark, path, f"{schema}, batch bigint", "batch"
        )
        self._merged = PartitionedTable(
            spark, f"{path}_compacted", f"{schema}, batch bigint", "batch"
        )
        self._merge_list = f"{self._merged.path}/_complete"

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self._write(rows, self._batches.folder(batch_id))

    def read(self, before: float = float("inf")) -> DataFrame:
        """Read all batches, or those preceding batch `before`, which must not be compacted yet."""
        compacted_ids = self._merged_through()
        batch_ids = [
            i
            for i in self._batches.numbers()
            if max(compacted_ids, default=-1) < i < before
        ]
        df = self._batches.read(batch_ids)
        return (
            df.unionByName(self._merged.read(compacted_ids)) if compacted_ids else df
        ).drop("batch")

    def compact(self) -> list[str]:
        """Compact the batches added since the last compaction into large files for later reads.

        The latest batch is excluded because Spark may still retry it. Nothing is deleted, since a
        read may be in progress. Returns the directories that are no longer needed.
        """
        compacted_ids = self._merged_through()
        batch_ids = [
            i
            for i in self._batches.numbers()[:-1]
            if i > max(compacted_ids, default=-1)
        ]
        if batch_ids:
            df = (
                self._batches.read(batch_ids)
                .drop("batch")
                .hint("rebalance", self.partition_by)
            )
            self._write(df, self._merged.folder(batch_ids[-1]))
            filesystem.write_text(self.spark, f"{self._merge_list}/{batch_ids[-1]}", "")
        return [self._batches.folder(i) for i in batch_ids]

    def _merged_through(self) -> Sequence[int]:
        """Return the last batch id of each completed compaction."""
        if not filesystem.exists(self.spark, self._merge_list):
            return []
        return [
            int(name) for name in filesystem.list_names(self.spark, self._merge_list)
        ]

    def _write(self, rows: DataFrame, path: str) -> None:
        writer = rows.write.option("partitionOverwriteMode", "static")
        writer.parquet(path, mode="overwrite", partitionBy=self.partition_by)

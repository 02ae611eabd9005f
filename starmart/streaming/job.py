"""Base class for streaming jobs: output folder, checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.runtime import filesystem


class StreamJob(ABC):
    """Maintains a Parquet table from a stream.

    The table and checkpoint are both stored under `folder`, on shared storage. A job restarted on
    the same folder resumes from the checkpoint. Spark replays interrupted micro-batches, so
    `apply_batch` must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.table_path = f"{self.folder}/table"

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None: ...

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or trigger at an `interval` such as "5 minutes"."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            )
            .foreachBatch(self.apply_batch)
            .trigger(**trigger)
            .start()
        )

    def table(self) -> DataFrame:
        """Read the table as of the latest micro-batch."""
        return self.spark.read.parquet(self.table_path)

    def _staged(
        self, batch_id: int, compute: Callable[[], DataFrame], schema: str
    ) -> DataFrame:
        """Stage the result of `compute` alongside the table, once per batch, and read it back.

        A batch that merges into a table stages its result before overwriting anything. On replay
        it reuses the staged rows, so the batch is not merged twice.
        """
        path = f"{self.folder}/staged"
        marker_path = f"{self.folder}/staged/_batch_{batch_id}"
        if not filesystem.exists(self.spark, marker_path):
            compute().write.parquet(path, mode="overwrite")
            filesystem.write_text(self.spark, marker_path, "")
        return self.spark.read.schema(schema).parquet(path)

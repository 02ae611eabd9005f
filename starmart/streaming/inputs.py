"""Streaming readers for landing folders. Files must be fully written before they are moved in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from starmart.schemas import ORDER_LINES
from starmart.sources.csv_files import READ_OPTIONS
from starmart.sources.exports import ORDER_DETAILS_EXPORT, normalize_export

ORDER_HEADERS = "order_id bigint, customer_id string, order_date timestamp_ntz"
FILES_PER_BATCH = 1000


def _stream_reader(
    spark: SparkSession, schema: StructType | str, max_files: int
) -> DataStreamReader:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)


def line_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the primary system's order lines from Parquet files."""
    return _stream_reader(spark, ORDER_LINES, files_per_batch).parquet(folder)


def header_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the primary system's order headers from Parquet files."""
    return _stream_reader(spark, ORDER_HEADERS, files_per_batch).parquet(folder)


def export_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    multiline: bool = True,
) -> DataFrame:
    """Stream the secondary system's order lines from CSV exports.

    If no value contains a line break, pass `multiline=False` to make the files splittable.
    """
    reader = _stream_reader(spark, ORDER_DETAILS_EXPORT, files_per_batch).options(
        **READ_OPTIONS
    )
    return normalize_export(reader.csv(folder, multiLine=multiline))

"""Spark session setup and tuning defaults. None of these settings affect job results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These must be set before Spark starts.
STARTUP_SETTINGS = {
    # Record accurate skewed block sizes so skew is detected even with thousands of partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A refresh or micro-batch runs many small stages that reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Applied only when not already set in the cluster configuration.
SQL_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime partition sizes are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Order lines compress to about five bytes each, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Write year partitions concurrently within a task to avoid sorting the fact table by year.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Values in `settings` override this module's defaults."""
    builder = SparkSession.builder.appName("starmart")
    if master:
        builder = builder.master(master)
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = builder.config(map=merged_settings).getOrCreate()
    for key in SQL_DEFAULTS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, SQL_DEFAULTS[key])
    return spark


def parquet_compression_options(spark: SparkSession) -> dict[str, str]:
    """Return writer options for order-line-grain tables: zstd unless the session sets a codec."""
    return {
        "compression": spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
    }


@contextmanager
def job_settings(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `defaults` that are not already set on the session."""
    unset_keys = defaults.keys() - spark.conf.getAll.keys()
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

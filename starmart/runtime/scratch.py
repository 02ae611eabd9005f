"""Scratch space in storage shared by all cluster nodes."""

import re
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starmart.runtime.filesystem import get_filesystem_and_path
from starmart.runtime.session import parquet_compression_options

# The directory that `materialize` created for each DataFrame. Only these paths are ever deleted.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/starmart/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Write `df` to shared storage as Parquet and return a DataFrame that reads it back.

    The result has no upstream lineage, survives executor loss and provides size statistics for join
    planning. The files remain until they are released or the application exits. Set `compact` for
    stronger compression.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    options = parquet_compression_options(spark) if compact else {}
    df.write.options(**options).mode("errorifexists").parquet(path)
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    filesystem.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. Call only after their last use."""
    for df in dfs:
        filesystem, hadoop_path = get_filesystem_and_path(
            df.sparkSession, _MATERIALIZED_PATHS.pop(df)
        )
        filesystem.delete(hadoop_path, True)
        filesystem.cancelDeleteOnExit(hadoop_path)

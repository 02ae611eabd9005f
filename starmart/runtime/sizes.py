"""Partition counts and size estimates for join planning."""

from pyspark.sql import DataFrame, SparkSession


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether all that `table` reads is within `spark.sql.autoBroadcastJoinThreshold`.

    Spark estimates a join as the product of its sides, so it never sees that a small table stays
    small after a lookup. The sum of the inputs is the right measure for a frame that neither
    multiplies rows nor repeats long text.

    An input of unknown size, such as a JDBC table, never fits.
    """
    return sum(input_sizes(df)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def input_sizes(df: DataFrame) -> list[int]:
    """Return the estimated size in bytes of each leaf in the analyzed plan of `df`."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())]

"""Consecutive row numbering without shuffling the table to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.names import quoted
from starmart.operators.columns import (
    literal_array,
    unique_column_name,
    union_with_label,
)
from starmart.runtime.scratch import materialize

# `monotonically_increasing_id` stores the row offset within a partition in this many low bits,
# and the partition id in the upper bits.
_ROW_OFFSET_BITS = 33


def with_surrogate_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Prepend a gapless surrogate key column, numbered from `start` in the given sort order.

    Rows are range partitioned, sorted and materialized with their offset in the partition. The key
    is that offset plus the row count of all preceding partitions. Materializing is required because
    range boundaries are sampled and could change if the DataFrame were recomputed.
    """
    position_col = unique_column_name("_position", df)
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(position_col, F.monotonically_increasing_id())
    )
    row_offset = F.col(position_col).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    row_number = start + _partition_row_offset(sorted_df, position_col) + row_offset
    return sorted_df.select(row_number.alias(key), *map(quoted, df.columns))


def _partition_row_offset(sorted_df: DataFrame, position_col: str) -> Column:
    if len(sorted_df.inputFiles()) <= 1:
        return F.lit(0)
    partition_id = F.shiftright(position_col, _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    return literal_array(offsets, "bigint")[partition_id]


def union_with_row_numbers(
    dfs: Mapping[str, DataFrame], label_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Union labeled DataFrames of any size, adding a `row_no` that starts at 1 for each label."""
    numbered = with_surrogate_key(
        union_with_label(dfs, label_col), "row_no", [label_col, *order_by]
    )
    first_row_numbers = numbered.groupBy(label_col).agg(F.min("row_no").alias("_first"))
    return (
        numbered.join(F.broadcast(first_row_numbers), label_col)
        .withColumn("row_no", F.col("row_no") - F.col("_first") + 1)
        .drop("_first")
    )

"""Partition a corpus into shards along a Hilbert curve over several metadata columns.

The curve preserves locality in every dimension, so each shard spans a narrow range of each column,
and a filter on any of them can skip most files using min/max statistics.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.names import quoted
from starmart.llm.expressions import count_leading_matches
from starmart.operators.columns import literal_array, unique_column_name
from starmart.operators.keys import with_surrogate_key
from starmart.runtime.scratch import materialize, release
from starmart.runtime.shipping import ship_package
from starmart.runtime.threads import run_concurrently


def assign_hilbert_shards(
    docs: DataFrame, dimensions: Sequence[str], num_shards: int, bits: int = 8
) -> DataFrame:
    """Add `curve_index`, `shard` (zero-based) and `slot` (zero-based position within the shard).

    Each dimension, a numeric, string or date column, is quantised into `2 ** bits` equal-frequency
    bins, with nulls in the first bin. Rows are sorted by the Hilbert index of their bins and split
    into shards whose row counts differ by at most one. Ties are ordered by `doc_id` and may be
    split anywhere, so neither a hot source nor duplicate rows can skew a shard or task. Duplicate
    rows get distinct slots. With fewer rows than shards, the last shards are empty. Text is passed
    through unchanged, and existing output columns are replaced.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "Give at least one shard, and from 1 to 63 bits over all dimensions"
        )
    spark = docs.sparkSession
    dtypes = dict(docs.dtypes)
    ship_package(spark)
    bin_edges = run_concurrently(
        spark, [partial(quantiles, docs, name, 1 << bits) for name in dimensions]
    )
    bins = [
        _quantise_dimension(name, dtypes[name], edges)
        for name, edges in zip(dimensions, bin_edges, strict=True)
    ]

    def curve_index(*axes: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.stack([axis.to_numpy() for axis in axes]), bits)
        )

    indexed = docs.withColumn("curve_index", F.arrow_udf(curve_index, "long")(*bins))
    partition_id_col = unique_column_name("_origin", indexed)
    row_index_col = unique_column_name("_place", indexed)
    indexed = indexed.withColumn(partition_id_col, F.spark_partition_id())
    numbered = with_surrogate_key(
        indexed, row_index_col, ["curve_index", "doc_id", partition_id_col], start=0
    )
    return numbered.withColumns(
        _balanced_shard_columns(row_index_col, numbered.count(), num_shards)
    ).drop(partition_id_col, row_index_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_hilbert_shards` output to a new Parquet directory, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count (`rows`) and a `min`/`max` struct for each dimension."""

    def min_max_struct(name: str) -> Column:
        column = F.col(quoted(name))
        return F.struct(F.min(column).alias("min"), F.max(column).alias("max")).alias(
            name
        )

    return sharded.groupBy("shard").agg(
        F.count("*").alias("rows"), *map(min_max_struct, dimensions)
    )


def quantiles(rows: DataFrame, column: str, count: int) -> list:
    """Compute `count` exact, evenly spaced quantiles of the column, ignoring nulls."""
    values = rows.select(F.col(quoted(column)).alias("value")).filter(
        F.isnotnull("value")
    )
    value_counts = (
        values.groupBy("value").agg(F.count("*").alias("rows")).orderBy("value")
    )
    materialized = materialize(value_counts.withColumn("range", F.spark_partition_id()))
    partition_sizes = dict(materialized.groupBy("range").sum("rows").collect())
    offsets = np.cumsum(
        [
            0,
            *(
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0))
            ),
        ]
    ).tolist()
    running_count = F.sum("rows").over(Window.partitionBy("range").orderBy("value"))
    cumulative = materialized.withColumn(
        "end", literal_array(offsets, "bigint")[F.col("range")] + running_count
    )

    def count_quantiles_before(rank: Column) -> Column:
        return F.ceil(rank / max(sum(partition_sizes.values()), 1) * count - 0.5)

    quantiles_per_value = count_quantiles_before(F.col("end")) - count_quantiles_before(
        F.col("end") - F.col("rows")
    )
    quantile_rows = (
        cumulative.select("end", "value", quantiles_per_value.alias("places"))
        .filter("places > 0")
        .collect()
    )
    release(materialized)
    return [
        value
        for _, value, repetitions in sorted(quantile_rows)
        for _ in range(repetitions)
    ]


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index for each column of bin coordinates in `axes`.

    See Skilling, "Programming the Hilbert curve" (2004): from the coarsest level down, reflect and
    swap the axes into the orientation of the subcube, then read the bits as a Gray code.
    """
    axes = axes.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect_bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - reflect_bit)
            axes[0] ^= low_mask * reflect_bit | swap_mask
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _quantise_dimension(name: str, data_type: str, edges: list) -> Column:
    """Map a column to bin indices. A value that spans several bins maps to the middle one."""
    value = F.col(quoted(name))
    edge_array = literal_array(edges, data_type)
    lower_bound = count_leading_matches(
        edge_array, len(edges), lambda edge: edge < value
    )
    upper_bound = count_leading_matches(
        edge_array, len(edges), lambda edge: edge <= value
    )
    return F.least(
        F.shiftright(lower_bound + upper_bound, 1), F.lit(max(len(edges) - 1, 0))
    )


def _balanced_shard_columns(
    row_index_col: str, rows: int, num_shards: int
) -> Mapping[str, Column]:
    """Build `shard` and `slot` columns. The first `rows % num_shards` shards get one extra row."""
    base_size, remainder = divmod(rows, num_shards)
    shard = F.expr(
        f"greatest({row_index_col} div {base_size + 1}, ({row_index_col} - {remainder}) div {max(base_size, 1)})"
    )
    slot = F.col(row_index_col) - shard * base_size - F.least(shard, F.lit(remainder))
    return {"shard": shard.cast("int"), "slot": slot}

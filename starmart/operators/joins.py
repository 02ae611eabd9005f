"""Lookup joins that handle skewed join keys."""

import math
from collections.abc import Mapping, Sequence
from contextlib import suppress
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import any_of, unique_column_name
from starmart.runtime.scratch import materialize
from starmart.runtime.sizes import fits_broadcast, input_sizes, shuffle_partitions

# Hot keys are detected from a sample. Sampling affects only partitioning, never the join result.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
# Salt buckets are hash partitioned, so using several per partition balances the load.
SALT_BUCKETS_PER_PARTITION = 8

# Id ranges are only used to skip rows that cannot join. Small gaps are not worth a predicate.
MAX_ID_RANGES = 32
MIN_ID_GAP = 16
_ID_BLOCKS = 4096

# Rows that need more copies than this are replicated across multiple tasks.
COPIES_PER_BLOCK = 1000


def lookup_join(
    rows: DataFrame, tables: Mapping[str, DataFrame], how: str = "left"
) -> DataFrame:
    """Join `rows` to each lookup table in `tables`, a mapping of join key to table.

    Each join uses the cheapest strategy for the input sizes:

    - A small table is broadcast.
    - If `rows` is small, such as a micro-batch, a large table is prefiltered to its keys on read.
    - Otherwise both sides are shuffled. Hot keys, including null, are salted, and the matching
      lookup row is replicated to each salt bucket.

    Pass all tables in one call so that hot keys are detected in a single pass, before any join.
    The join key of a small table may come from a table listed before it.
    """
    large_table_keys = [
        key for key, table in tables.items() if not fits_broadcast(table)
    ]
    hot_key_shares = (
        hot_keys(rows, large_table_keys)
        if large_table_keys and not fits_broadcast(rows)
        else {}
    )
    seed_col = unique_column_name("_origin", rows, *tables.values())
    joined = (
        rows.withColumn(seed_col, _salt_bits(rows, large_table_keys, hot_key_shares))
        if hot_key_shares
        else rows
    )
    for key, table in tables.items():
        if key not in large_table_keys:
            joined = joined.join(F.broadcast(table), key, how)
        elif key in hot_key_shares:
            joined = _salted_join(
                joined, table, key, hot_key_shares[key], seed_col, how
            )
        else:
            joined = joined.join(prefilter_lookup_table(table, rows, key), key, how)
    return joined.drop(seed_col)


def shuffle_hash_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Variant of `lookup_join` for a narrow lookup table that grows with the wide `rows`.

    Uses a shuffle hash join at every input size, so `rows` is shuffled but never sorted.
    """
    seed_col = unique_column_name("_origin", rows, table)
    shares = {} if fits_broadcast(rows) else hot_keys(rows, [key]).get(key, {})
    seeded = rows.withColumn(seed_col, _origin(rows, [key]))
    return _salted_join(seeded, table, key, shares, seed_col, how, "shuffle_hash").drop(
        seed_col
    )


def _origin(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a salt seed that distinguishes duplicate rows and is stable across task retries.

    Parquet tables use the row index within the file. It is deterministic, so filters applied after
    the join are still pushed down to the scan. Other inputs fall back to the partition id.
    """
    if len(input_sizes(rows)) == 1:
        with suppress(AnalysisException):
            metadata = rows.metadataColumn("_metadata")
            if "row_index" in rows.select(metadata).schema[0].dataType.names:
                return F.hash(metadata["row_index"], metadata["file_size"])
    return F.hash(F.spark_partition_id(), *keys)


def _salt_bits(
    rows: DataFrame,
    keys: Sequence[str],
    hot_key_shares: Mapping[str, Mapping[object, float]],
) -> Column:
    """Keep only the bits of `_origin` needed to assign salt buckets, to reduce shuffle size."""
    total_buckets = SALT_BUCKETS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    bucket_counts = (
        _salt_bucket_count(key, shares, total_buckets)
        for key, shares in hot_key_shares.items()
    )
    return F.pmod(_origin(rows, keys), F.greatest(F.lit(1), *bucket_counts))


def prefilter_lookup_table(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Semi-join `table` to the keys of `rows` if `rows` can be broadcast, else return it as is."""
    if not fits_broadcast(rows):
        return table
    return table.join(F.broadcast(rows.select(key).distinct()), key, "left_semi")


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize a subset of a large table so that size checks use the subset's own size."""
    return df if fits_broadcast(df) else materialize(df.hint("rebalance"))


def filter_by_id_ranges(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the id ranges of `rows`, as given by `compute_id_ranges`.

    When ids increase over time, file statistics let the scan skip files from other periods.
    """
    if fits_broadcast(table):
        return table
    predicates = [
        F.col(key).between(lower, upper)
        for lower, upper in compute_id_ranges(rows, key)
    ]
    return table.filter(any_of([F.lit(False), *predicates]))


def compute_id_ranges(rows: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return a few inclusive ranges that cover every id in `rows`, split at the widest gaps.

    An outlier, such as a very old id, gets its own range instead of widening another.
    """
    min_id, max_id = rows.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return []
    block_id = F.shiftright(key, ((max_id - min_id) // _ID_BLOCKS).bit_length())
    blocks = (
        rows.filter(F.isnotnull(key))
        .groupBy(block_id)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    gaps = [(prev[2], curr[1]) for prev, curr in pairwise(sorted(blocks))]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_ID_RANGES - 1]
    bounds = [
        bound
        for gap in sorted(widest_gaps)
        if gap[1] - gap[0] > MIN_ID_GAP
        for bound in gap
    ]
    return list(zip([min_id, *bounds[1::2]], [*bounds[::2], max_id], strict=True))


def hot_keys(rows: DataFrame, columns: Sequence[str]) -> dict[str, dict[object, float]]:
    """Return the hot keys of each column with their estimated share of rows.

    A key is hot if it would fill at least half a shuffle partition. A column therefore has at most
    two hot keys per partition, which bounds the data collected to the driver.
    """
    grouping_column = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in columns)
    )
    counts = (
        rows.select(*columns)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupingSets([[], *([name] for name in columns)], *columns)
        .agg(grouping_column.alias("_column"), F.count("*").alias("_rows"))
    )
    sample_size = counts.agg(F.max("_rows")).scalar()
    frequent_keys = counts.filter(F.col("_rows") >= MIN_SAMPLED_ROWS)
    shares = frequent_keys.withColumn("_share", F.col("_rows") / sample_size)
    skew_threshold = 0.5 / shuffle_partitions(rows.sparkSession)
    hot_key_shares: dict[str, dict[object, float]] = {}
    for row in shares.filter(F.col("_share") >= skew_threshold).collect():
        # Skip the grand total on the driver. A filter would prevent Spark from reusing the scan.
        if column := row["_column"]:
            hot_key_shares.setdefault(column, {})[row[column]] = row["_share"]
    return hot_key_shares


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    shares: Mapping[object, float],
    seed_col: str,
    how: str,
    join_hint: str | None = None,
) -> DataFrame:
    """Join with each hot key salted in proportion to its share, limiting replication of `table`."""
    num_buckets = _salt_bucket_count(
        key, shares, SALT_BUCKETS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    )
    salt_col = unique_column_name("_salt", rows, table)
    salted = rows.withColumn(salt_col, F.pmod(seed_col, num_buckets))
    replicated = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(
        replicated.hint(join_hint) if join_hint else replicated, [key, salt_col], how
    ).drop(salt_col)


def _salt_bucket_count(
    key: str, shares: Mapping[object, float], total_buckets: int
) -> Column:
    """Return the number of salt buckets for each row's key.

    Counts are rounded up to powers of two, so a few set lookups cover any number of hot keys.
    """
    values_by_bucket_count: dict[int, list] = {}
    for value, share in shares.items():
        values_by_bucket_count.setdefault(
            2 ** math.ceil(math.log2(share * total_buckets)), []
        ).append(value)
    count_expr = F.lit(1)
    for num_buckets, values in values_by_bucket_count.items():
        key_matches = F.col(key).isin([value for value in values if value is not None])
        count_expr = F.when(
            key_matches | (F.isnull(key) & (None in values)), num_buckets
        ).otherwise(count_expr)
    return count_expr


def join_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join order lines to order headers, returning one row per line and matching header row.

    Duplicate headers are collapsed to a count before the join and expanded afterwards, so a header
    that was exported millions of times does not end up in a single task.
    """
    headers = materialize(
        orders.groupBy(*orders.columns).agg(F.count("*").alias("_copies"))
    )
    joined = lookup_join(lines, {"order_id": headers}).fillna({"_copies": 1})
    max_copies = headers.agg(F.max("_copies")).first()[0] or 1
    return repeat_rows(joined, "_copies", max_copies, "_copy").drop("_copy", "_copies")


def repeat_rows(
    rows: DataFrame, count_col: str, max_copies: int, index_col: str
) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 0 in a new column `index_col`.

    `max_copies` is an upper bound on `count_col`. If it is large, the copies are generated in
    blocks distributed across all tasks.
    """
    rows = rows.filter(F.col(count_col) > 0)
    last_index = F.col(count_col) - 1
    if max_copies <= COPIES_PER_BLOCK:
        return rows.withColumn(index_col, F.explode(F.sequence(F.lit(0), last_index)))
    blocks = rows.withColumn(
        index_col, F.explode(F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_BLOCK)))
    )
    copy_indices = F.sequence(
        F.col(index_col), F.least(F.col(index_col) + COPIES_PER_BLOCK - 1, last_index)
    )
    repartitioned = blocks.repartition(shuffle_partitions(rows.sparkSession))
    return repartitioned.withColumn(index_col, F.explode(copy_indices))

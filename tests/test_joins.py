import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from starmart.operators import joins
from starmart.operators.summary import join_members, summarize
from starmart.runtime.scratch import materialize
from tests.support import assert_rows, executed_plan, settings

ROW_COUNT = 90_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: a third duplicates with key 0, a third null keys, the rest uniform."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 1000 END").alias(
        "key"
    )
    return spark.range(0, ROW_COUNT, 1, 64).select(key, F.lit(1).alias("line_total"))


@pytest.fixture(scope="module")
def members(spark):
    return spark.range(900).selectExpr("id AS key", "id * 2 AS value")


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_hot_keys_are_detected_per_column(spark, skewed):
    df = skewed.withColumn("even", F.monotonically_increasing_id())
    hot_keys = joins.hot_keys(df, ["key", "even"])
    assert list(hot_keys) == ["key"] and set(hot_keys["key"]) == {0, None}
    assert joins.hot_keys(df.limit(0), ["key"]) == {}


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "key",
    [
        "key + 4611686018427387905",
        "concat('\"é ', key)",
        "DATE '2024-02-29' + int(key)",
    ],
)
def test_salted_join_matches_plain_join(skewed, members, as_if_large, how, key):
    skewed, members = (df.withColumn("key", F.expr(key)) for df in (skewed, members))
    joined_df = joins.lookup_join(skewed, {"key": members}, how)
    assert Counter(joined_df.collect()) == Counter(
        skewed.join(members, "key", how).collect()
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(
    skewed, members, as_if_large
):
    assert largest_task_share(skewed.join(members, "key", "left")) > 1 / 3
    assert largest_task_share(joins.lookup_join(skewed, {"key": members})) < 0.25


def test_salting_is_deterministic_across_task_retries(skewed, members, as_if_large):
    def get_row_partitions(sort_order) -> Counter:
        df = skewed.withColumn("line", F.monotonically_increasing_id())
        joined_df = joins.lookup_join(
            df.sortWithinPartitions(sort_order), {"key": members}
        )
        return Counter(joined_df.select("line", F.spark_partition_id()).collect())

    with mock.patch.object(
        joins, "hot_keys", return_value={"key": {0: 0.33, None: 0.33}}
    ):
        assert get_row_partitions(F.asc("line")) == get_row_partitions(F.desc("line"))


def test_lookup_table_is_broadcast_only_within_threshold(spark, skewed, members):
    assert "BroadcastHashJoin" in executed_plan(
        joins.lookup_join(skewed, {"key": members})
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in executed_plan(
            joins.lookup_join(skewed, {"key": members})
        )


def test_small_input_prefilters_large_lookup_with_semi_join(spark):
    df = materialize(
        spark.createDataFrame([(5,), (5,), (-1,), (None,)], "key long").coalesce(1)
    )
    lookup_df = spark.range(100_000).selectExpr("id AS key", "id * 2 AS value")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined_df = joins.lookup_join(df, {"key": lookup_df})
        assert "LeftSemi, BuildRight" in executed_plan(joined_df)
    assert_rows(joined_df, [(5, 10), (5, 10), (-1, None), (None, None)])


def test_large_table_is_filtered_to_batch_id_range(spark, members, as_if_large):
    batch_df = spark.createDataFrame([(5,), (None,), (8,)], "key long")
    assert_rows(
        joins.filter_by_id_ranges(members, batch_df, "key").select("key"),
        [(5,), (6,), (7,), (8,)],
    )
    assert joins.filter_by_id_ranges(members, batch_df.limit(0), "key").isEmpty()


def test_outlier_id_gets_separate_range(spark):
    batch_df = spark.range(9_000_000, 9_001_000).union(spark.range(-3, -2)).toDF("key")
    assert joins.compute_id_ranges(batch_df, "key") == [
        (-3, -3),
        (9_000_000, 9_000_999),
    ]
    id_ranges = joins.compute_id_ranges(
        spark.range(500).selectExpr("id * id * 10 AS key"), "key"
    )
    assert len(id_ranges) == joins.MAX_ID_RANGES
    assert all(
        any(low <= i * i * 10 <= high for low, high in id_ranges) for i in range(500)
    )


def test_hot_key_threshold_depends_on_rows_per_partition(spark):
    df = spark.range(4_000_000).selectExpr("IF(id % 2000 = 0, -1, id) AS key")
    assert joins.hot_keys(df, ["key"]) == {}
    with mock.patch.object(joins, "shuffle_partitions", return_value=100_000):
        assert list(joins.hot_keys(df, ["key"])["key"]) == [-1]


def test_partition_filter_is_pushed_down_through_salted_join(
    spark, skewed, members, as_if_large, tmp_path
):
    fact_df = skewed.coalesce(1).withColumn("year", F.explode(F.lit([2023, 2024])))
    fact_df.write.partitionBy("year").parquet(str(tmp_path / "fact"))
    stored_df = spark.read.parquet(str(tmp_path / "fact")).select("key", "year")
    filtered_df = joins.lookup_join(stored_df, {"key": members}).filter("year = 2023")
    plan = executed_plan(filtered_df)
    assert "_salt" in plan and re.search(r"PartitionFilters: \[[^]]*= 2023", plan)
    assert largest_task_share(filtered_df) < 0.25


def test_join_members_result_is_independent_of_broadcast_threshold(
    spark, skewed, members
):
    broadcast_join_df = join_members(skewed, members, "key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_join_df = join_members(skewed, members, "key")
        assert shuffle_join_df.dtypes == broadcast_join_df.dtypes
        assert_rows(shuffle_join_df, broadcast_join_df.collect())


def test_sales_are_preaggregated_before_large_dimension_join(
    skewed, members, as_if_large
):
    joined_df = join_members(skewed, members, "key")
    assert joined_df.count() == 900
    assert (
        summarize(joined_df).first() == summarize(skewed.join(members, "key")).first()
    )


def test_duplicate_order_header_fanout_is_distributed_across_partitions(spark):
    lines_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (3, "c")], ["order_id", "item"]
    )
    copies = 20 * joins.COPIES_PER_BLOCK + 7
    orders_df = spark.range(copies + 2).selectExpr(
        "IF(id < 2, 2L, 1L) AS order_id", "'x' AS buyer"
    )
    joined_df = joins.join_order_lines(lines_df, orders_df)
    expected = {(1, "a", "x"): 2 * copies, (2, "b", "x"): 2, (3, "c", None): 1}
    assert Counter(joined_df.collect()) == expected
    assert largest_task_share(joined_df) < 0.25

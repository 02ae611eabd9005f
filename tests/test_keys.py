import pytest

from starmart.operators.dimensions import upsert_dimension
from starmart.operators.keys import union_with_row_numbers, with_surrogate_key
from tests.support import assert_rows


@pytest.mark.parametrize(("partitions", "ranges"), [(1, 1), (2, 8), (13, 8)])
def test_surrogate_keys_are_dense_for_any_partitioning(
    spark, as_if_large, partitions, ranges
):
    members_df = (
        spark.range(5000).selectExpr("id * id AS member_id").repartition(partitions)
    )
    keyed_df = with_surrogate_key(members_df, "key", ["member_id"], start=101)
    assert len(keyed_df.inputFiles()) == ranges
    assert_rows(keyed_df, [(101 + i, i**2) for i in range(5000)])


def test_string_ids_are_ordered_by_code_point(spark):
    ids = ["", "10", "9", "Z", "a", "Ｚ", "\U00020bb7"]
    members_df = spark.createDataFrame(
        [(value,) for value in reversed(ids)], "member_id string"
    )
    assert_rows(
        with_surrogate_key(members_df, "key", ["member_id"]), enumerate(ids, start=1)
    )


def test_row_numbers_start_at_one_for_each_union_input(spark, as_if_large):
    dfs = {
        "long": spark.range(10, 3000),
        "empty": spark.range(0),
        "short": spark.range(2),
    }
    expected = [("long", i - 9, i) for i in range(10, 3000)] + [
        ("short", 1, 0),
        ("short", 2, 1),
    ]
    assert_rows(union_with_row_numbers(dfs, "list", ["id"]), expected)


def test_upsert_preserves_surrogate_keys_and_rows_missing_from_source(spark):
    schema = "shipper_id long, shipper_name string, phone string"
    target_df = spark.createDataFrame(
        [(1, 10, "Same", None), (2, 20, "Old", "1"), (7, 30, "Gone", None)],
        f"shipper_key long, {schema}",
    )
    source_df = spark.createDataFrame(
        [(25, "Newer", None), (20, "Old", None), (10, "Same", None), (5, "New", None)],
        schema,
    )
    assert_rows(
        upsert_dimension(target_df, source_df, "dim_shipper"),
        [
            (1, 10, "Same", None, "unchanged"),
            (2, 20, "Old", None, "updated"),
            (7, 30, "Gone", None, "unchanged"),
            (8, 5, "New", None, "inserted"),
            (9, 25, "Newer", None, "inserted"),
        ],
    )

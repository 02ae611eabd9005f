import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import queries, sharding


def assert_balanced_contiguous_shards(sharded_df, num_shards: int) -> None:
    rows = (
        sharded_df.select("shard", "slot", "curve_index")
        .orderBy("shard", "slot")
        .collect()
    )
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = sharding.hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_quantiles_are_exact(spark, as_if_large):
    values_df = spark.range(1000).selectExpr("IF(id < 400, 0, id) AS value")
    with_nulls_df = values_df.union(spark.range(50).select(F.lit(None)))
    assert sharding.quantiles(with_nulls_df, "value", 5) == [0, 0, 500, 700, 900]


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    docs_df = spark.range(16_384).selectExpr(
        "id AS doc_id", "id % 128 AS x", "exp(id div 128) AS y"
    )
    sharding.write_shards(
        sharding.assign_hilbert_shards(docs_df, ["x", "y"], 64),
        str(tmp_path / "shards"),
    )
    ranges_df = sharding.shard_ranges(
        spark.read.parquet(str(tmp_path / "shards")), ["x", "y"]
    )
    assert {row.rows for row in ranges_df.collect()} == {256}
    assert ranges_df.filter("40 BETWEEN x.min AND x.max").count() == 8
    assert ranges_df.filter("exp(40) BETWEEN y.min AND y.max").count() == 8

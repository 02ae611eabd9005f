import random
from bisect import bisect_right
from collections import Counter
from itertools import accumulate, groupby

from pyspark.sql import functions as F

from starmart.llm import expressions


def test_prefix_scan_value_counts_and_binary_search_across_array_lengths(spark):
    rng = random.Random(0)
    arrays = [[rng.randrange(6) for _ in range(length)] for length in range(35)]
    values = F.col("values")
    result_df = spark.createDataFrame(
        [(array,) for array in arrays], "values array<int>"
    ).select(
        expressions.prefix_scan(values, lambda acc, x: acc + x),
        expressions.value_counts(values),
        expressions.count_leading_matches(
            F.sort_array(values), 34, lambda value: value <= 3
        ),
    )
    for array, (sums, counts, leading_count) in zip(
        arrays, result_df.collect(), strict=True
    ):
        assert sums == list(accumulate(array))
        assert list(map(tuple, counts)) == sorted(Counter(array).items())
        assert leading_count == bisect_right(sorted(array), 3)


def test_merge_spans_returns_maximal_contiguous_intervals(spark):
    rng = random.Random(0)
    starts = [[rng.randrange(60) for _ in range(length)] for length in range(25)]
    cases = [
        [(start, start + rng.choice([1, 2, 3, 15])) for start in case]
        for case in starts
    ]
    spans_df = spark.createDataFrame(
        [(case,) for case in cases], "s array<struct<start:int,end:int>>"
    )
    actual = spans_df.select(expressions.merge_spans(F.col("s"))).collect()
    for case, (merged,) in zip(cases, actual, strict=True):
        covered = sorted({pos for start, end in case for pos in range(start, end)})
        runs = [
            list(run)
            for _, run in groupby(enumerate(covered), lambda pair: pair[1] - pair[0])
        ]
        assert list(map(tuple, merged)) == [(run[0][1], run[-1][1] + 1) for run in runs]

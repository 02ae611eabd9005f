"""All credentials in this file are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm import queries, randomness

ASSIGN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def test_randomness_tests_distinguish_shuffled_sorted_and_skewed_sequences(spark):
    shuffled = random.Random(3).sample(list(range(16)) * 4, 64)
    skewed = random.Random(3).choices([0, 15], k=64)
    df = spark.createDataFrame(
        [(shuffled,), (sorted(shuffled),), (skewed,)], "s array<int>"
    )
    symbols, alphabet_size = F.col("s"), F.lit(16)
    p_values = [
        randomness.symbol_uniformity_test(symbols, alphabet_size),
        randomness.runs_test(symbols, alphabet_size),
        randomness.serial_correlation_test(symbols),
    ]
    rejected = df.select(*(p_value < 0.001 for p_value in p_values)).collect()
    assert list(map(tuple, rejected)) == [
        (False,) * 3,
        (False, True, True),
        (True, False, False),
    ]


def test_benjamini_hochberg_threshold_increases_with_discoveries(spark):
    def compute_threshold(p_values: list[float], weights: list[int]) -> float:
        threshold = randomness.benjamini_hochberg_threshold(
            F.lit(p_values), F.lit(weights), 0.05
        )
        return spark.range(1).select(threshold).first()[0]

    assert compute_threshold([0.03, 0.9, 0.9, 0.9], [1] * 4) == -1
    assert compute_threshold([0.03, 0.001, 0.002, 0.9], [1] * 4) == 0.03
    assert compute_threshold([0.03, 0.9], [3, 1]) == pytest.approx(0.01)

import random
import re
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starmart.llm import bk_trees, near_duplicates, queries

ALL_BITS = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def pairs_within_hamming_distance(
    values: Iterable[int], radius: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= radius
    ]


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def clustered_fingerprints(count: int) -> list[int]:
    """Generate signed 64-bit fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(0)
    values = [0, ALL_BITS, 1 << 63]
    while len(values) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 2, 4, 4, 5, 6, 30]))
        )
        values.append(rng.choice(values) ^ flip_mask)
    return np.unique(np.array(values, np.uint64).view(np.int64)).tolist()


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_tree_radius_search_matches_brute_force(radius):
    nodes = np.random.default_rng(0).permutation(clustered_fingerprints(400))
    sizes = np.array([1, 150, len(nodes) - 151])
    actual = bk_trees.search_within_radius(
        nodes, bk_trees.build(nodes, sizes), sizes, nodes, sizes, radius
    )
    trees = [sorted(tree.tolist()) for tree in np.split(nodes, [1, 151])]
    expected = [
        pair for tree in trees for pair in pairs_within_hamming_distance(tree, radius)
    ]
    assert sorted((a, b) for a, b in actual.T.tolist() if a < b) == sorted(expected)


@pytest.mark.parametrize(("count", "tables"), [(0, 5), (10**8, 15), (10**10, 35)])
def test_any_four_bit_difference_is_disjoint_from_some_block_mask(count, tables):
    masks = near_duplicates.block_masks(count, 4)
    rng = random.Random(0)
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)
    ]
    assert len(masks) == tables
    assert all(
        any(not mask & difference for mask in masks) for difference in differences
    )


@pytest.mark.parametrize("tree_size", [8, 1024])
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, as_if_large, tree_size
):
    values = clustered_fingerprints(900)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = near_duplicates.build_fingerprint_edges(
        fingerprints_df, 4, tree_size
    ).collect()
    assert connected_components(values, edges) == connected_components(
        values, pairs_within_hamming_distance(values, 4)
    )

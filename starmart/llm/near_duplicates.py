"""Group near-duplicate documents by SimHash, searching BK-trees of the distinct fingerprints.

Fingerprints within a small Hamming distance match exactly on some blocks of bits. Those that match
on a given combination of blocks form a shard, and each shard is indexed by trees of bounded size.
Every fingerprint probes the trees of its own shards, so no match is missed. Tasks return spanning
edges rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.linkage.components import connected_components
from starmart.llm import bk_trees
from starmart.llm.batches import (
    to_list_array,
    chunk_slices,
    map_batches,
    apply_text_udf,
)
from starmart.llm.documents import join_document_results, document_key
from starmart.operators.joins import lookup_join
from starmart.runtime.scratch import materialize, release

HASH_SEED = 42
# The block count is chosen so that a shard of unrelated fingerprints is at most about this size.
SHARD_SIZE = 256
# Larger shards, e.g. those with many near-duplicates, are split into trees of about this size.
TREE_SIZE = 1024
# Limits the number of (probe, node) pairs that a task may compare per chunk.
_SEARCH_CHUNK = 1 << 19


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """Compute the 64-bit SimHash of a text, or 0 if it has no shingles.

    A bit is set if it is set in more than half of the shingle hashes. Words are split on ASCII
    whitespace, with A to Z lower-cased. A text with fewer than `shingle_words` words is treated as
    a single shingle. The result is signed to match Spark's `long`.
    """
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), HASH_SEED) for shingle in shingles], ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return `doc_id`, `key`, `fingerprint`, `component_id` and `representative` for each row.

    Documents are linked if their fingerprints are within Hamming distance `radius`, and each group
    is a connected component. `component_id` is the group's smallest `doc_id` (null only if all ids
    are null), and `representative` is that document's `document_key`, with ties broken by the
    smallest key. Null texts and texts without words have fingerprint 0 and are linked normally.
    Duplicate rows are preserved, and rows that share an id are each grouped by their own text. Only
    `doc_id` and `text` are read.
    """

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array([simhash(text, shingle_words) for text in texts], pa.int64())

    fingerprint = apply_text_udf(docs.sparkSession, compute_fingerprints, "long").alias(
        "fingerprint"
    )
    fingerprints = materialize(
        docs.select("doc_id", document_key().alias("key"), fingerprint)
    )
    roots = connected_components(build_fingerprint_edges(fingerprints, radius)).toDF(
        "fingerprint", "root"
    )
    with_roots = materialize(
        lookup_join(fingerprints, {"fingerprint": roots}).withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    groups = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id"),
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "key"))["key"].alias(
            "representative"
        ),
    )
    with_groups = lookup_join(with_roots, {"root": groups})
    return with_groups.select(*fingerprints.columns, "component_id", "representative")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Deduplicate `docs`, keeping the representative of each of the `near_duplicate_groups`.

    All columns are preserved. If the representative has several rows, an arbitrary one is kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    representatives = materialize(
        groups.filter("key = representative").groupBy("key").count()
    )
    representative_docs = join_document_results(
        docs, representatives.select("key"), "inner"
    )
    return (
        representative_docs
        if representatives.filter("count > 1").isEmpty()
        else representative_docs.dropDuplicates(["doc_id", "text"])
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return spanning edges of the graph linking `fingerprint` values at most `radius` bits apart.

    The trees are broadcast if their materialized size allows. Otherwise each tree is shuffled only
    to the tasks that hold its probes.
    """
    if not 0 <= radius < 16:
        raise ValueError("The radius must be from 0 to 15 bits")
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    trees = materialize(_build_shard_trees(distinct_fingerprints, radius, tree_size))
    release(distinct_fingerprints)
    parts_to_probe = F.explode(F.sequence(F.lit(0), "part")).alias("part")
    probes = trees.select("shard", F.col("nodes").alias("probes"), parts_to_probe)
    tree_key = F.xxhash64("shard", "part").alias("tree")
    tree_probes = lookup_join(
        probes.select(tree_key, "probes"),
        {"tree": trees.select(tree_key, "nodes", "parents")},
    )
    return map_batches(
        tree_probes, partial(_search_tree_batch, radius=radius), "one long, other long"
    )


def block_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` match under at least one."""
    num_blocks = radius + 1
    while num_fingerprints > SHARD_SIZE * 2 ** (
        64 * (num_blocks - radius) / num_blocks
    ):
        num_blocks += 1
    block_bits = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_bits, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shard_trees(
    distinct_fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Build BK-trees (`shard`, `part`, `nodes`, `parents`) for shards with two or more members."""

    def hash_masked_bits(mask: int) -> Column:
        return F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))

    shard_keys = F.array(
        *map(hash_masked_bits, block_masks(distinct_fingerprints.count(), radius))
    )
    members = distinct_fingerprints.withColumn("shard", F.explode(shard_keys))
    part_counts = members.groupBy("shard").agg(
        F.ceil(F.count("*") / tree_size).alias("parts")
    )
    with_part_counts = lookup_join(
        members, {"shard": materialize(part_counts.filter("parts > 1"))}
    ).fillna({"parts": 1})
    with_parts = with_part_counts.withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    )
    grouped = with_parts.repartition("shard", "part").groupBy("shard", "part", "parts")
    node_lists = grouped.agg(F.sort_array(F.collect_list("fingerprint")).alias("nodes"))
    schema = "shard long, part int, nodes array<long>, parents array<int>"
    return map_batches(
        node_lists.filter("parts > 1 OR size(nodes) > 1"), _build_tree_batch, schema
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def _build_tree_batch(batch: pa.RecordBatch) -> Iterator[list]:
    for chunk in chunk_slices(_flatten_lists(batch["nodes"])[1], _SEARCH_CHUNK):
        rows = batch[chunk]
        nodes, sizes = _flatten_lists(rows["nodes"])
        parents = to_list_array(bk_trees.build(nodes, sizes), sizes)
        yield [rows["shard"], rows["part"], rows["nodes"], parents]


def _search_tree_batch(batch: pa.RecordBatch, radius: int) -> Iterator[list]:
    for chunk in chunk_slices(
        _flatten_lists(batch["nodes"])[1] * _flatten_lists(batch["probes"])[1],
        _SEARCH_CHUNK,
    ):
        nodes, parents, probes = (
            _flatten_lists(batch[name][chunk])
            for name in ("nodes", "parents", "probes")
        )
        yield list(
            bk_trees.spanning_edges(
                bk_trees.search_within_radius(nodes[0], *parents, *probes, radius)
            )
        )

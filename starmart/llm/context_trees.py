"""Score texts with byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions. Each of the 255 possible decisions has a tree whose
nodes are the contexts of 0 to `depth` preceding bytes. A node's Krichevsky-Trofimov (KT) estimate
is mixed with its children's predictions, weighted by their likelihood on the training text.

The trees grow with the corpus, so weighting is distributed. Subtrees rooted at two bytes of context
are partitioned across tasks; only the top two levels, which have a fixed size, are broadcast.

An n-gram is packed into an integer, with the predicted byte most significant and the oldest context
byte least significant. A node key uses the same layout with the decision in place of the predicted
byte, so a right shift by 8 bits gives its parent.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import to_list_array, ranges
from starmart.llm.unit_tables import (
    BROADCAST_BYTES,
    UnitTokenizer,
    count_units,
    sum_unit_values,
)
from starmart.runtime.scratch import materialize, release

# Never occurs in UTF-8. Used to pad the initial context and as the end-of-text marker.
BOUNDARY = b"\xff"
# A subtree has at most 256 ** (depth - 1) n-grams, which bounds per-task memory.
DEPTHS = range(2, 5)
_NGRAMS_PER_GROUP = 20_000
_TOP_NODES = 1 << 16


class _WeightedLevels(NamedTuple):
    """The result of weighting a range of tree levels bottom-up.

    Per top-level node: the parent key (`parents`), the `counts` of zeros and ones, and the weighted
    log probability of the training text (`log_mass`). Per bottom-level entry: the `mixed`
    probabilities of a zero and a one, and the residual weight for deeper levels (`rest`).
    """

    parents: np.ndarray
    counts: np.ndarray
    log_mass: np.ndarray
    mixed: np.ndarray
    rest: np.ndarray


def compute_code_lengths(
    docs: DataFrame,
    is_training: Column,
    depth: int = 4,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return `doc_id`, `key`, `score` (the text's log10 probability) and `bits_per_byte` per row.

    The model is trained on the full text of the rows where `is_training` is true, then frozen. It
    reads UTF-8 bytes with A-Z lowercased. The end-of-text marker counts as one extra byte, so null
    or empty text is scored on that marker alone. Without training data every byte costs 8 bits.
    Duplicate rows are each counted and are preserved in the output. No other columns are read.
    """
    if depth not in DEPTHS:
        raise ValueError(f"The depth must be from {DEPTHS[0]} to {DEPTHS[-1]} bytes")
    tokenizer = UnitTokenizer(partial(_extract_ngrams, depth=depth), "long")
    counts = materialize(count_units(docs, tokenizer, is_training))
    log_probs = materialize(_log_probabilities(counts, depth))
    release(counts)
    bits_per_byte = -F.col("score") / math.log10(2) / F.col("n_units")
    scored = sum_unit_values(docs, tokenizer, log_probs, broadcast_bytes)
    return scored.select("doc_id", "key", "score", bits_per_byte.alias("bits_per_byte"))


def _extract_ngrams(texts: list[bytes], depth: int) -> pa.ListArray:
    sizes = np.array([len(text) for text in texts])
    padded = (BOUNDARY * depth).join([b"", *texts, BOUNDARY * 8]).lower()
    windows = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,))
    offsets = ranges(np.cumsum(sizes + depth) - sizes - depth, sizes + 1)
    return to_list_array(windows[offsets] & (1 << 8 * (depth + 1)) - 1, sizes + 1)


def _log_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Return each n-gram `unit`, its `frequency` and its last byte's log10 probability, `score`."""
    subtree_key = F.shiftright("unit", 8 * (depth - 2)).bitwiseAND(0xFFFF)
    bucket = F.pmod(F.hash(subtree_key), counts.count() // _NGRAMS_PER_GROUP + 1)
    subtrees = counts.withColumn("group", bucket).groupBy("group")

    def summarise_subtrees(ngrams: pa.Table) -> pa.Table:
        tables = [
            pa.table(
                [tree.parents, *tree.counts, tree.log_mass],
                ["node", "zeros", "ones", "mass"],
            )
            for _, _, tree in _iter_bit_decisions(ngrams, depth)
        ]
        return pa.concat_tables(tables)

    summaries = subtrees.applyInArrow(
        summarise_subtrees, "node long, zeros double, ones double, mass double"
    )
    sums = summaries.groupBy("node").sum("zeros", "ones", "mass").toArrow()
    level_one = np.zeros((3, _TOP_NODES))
    level_one[:, sums["node"].to_numpy()] = [
        column.to_numpy() for column in sums.columns[1:]
    ]
    top_levels = _weight_levels(
        np.arange(_TOP_NODES), level_one[:2], level_one[2], levels=2
    )
    top_broadcast = counts.sparkSession.sparkContext.broadcast(
        (top_levels.mixed, top_levels.rest)
    )

    def score_ngrams(ngrams: pa.Table) -> pa.Table:
        (mixed, residual), score = top_broadcast.value, np.zeros(len(ngrams))
        for leaves, bits, tree in _iter_bit_decisions(ngrams, depth):
            ancestors = leaves >> 8 * (depth - 1)
            score += np.log10(
                mixed[bits, ancestors]
                + residual[ancestors] * np.choose(bits, tree.mixed)
            )
        return ngrams.select(["unit", "frequency"]).append_column(
            "score", pa.array(score)
        )

    return subtrees.applyInArrow(
        score_ngrams, "unit long, frequency long, score double"
    )


def _iter_bit_decisions(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, _WeightedLevels]]:
    """Yield the leaf keys, bit values and weighted subtrees for each bit of the predicted bytes."""
    units = ngrams["unit"].to_numpy()
    counts = ngrams["count"].to_numpy()
    symbols = units >> 8 * depth | 0x100
    contexts = units & (1 << 8 * depth) - 1
    for shift in range(7, -1, -1):
        leaves = symbols >> (shift + 1) << 8 * depth | contexts
        bits = symbols >> shift & 1
        yield leaves, bits, _weight_levels(
            leaves, counts * np.stack([1 - bits, bits]), None, depth - 1
        )


def _weight_levels(
    nodes: np.ndarray, counts: np.ndarray, log_mass: np.ndarray | None, levels: int
) -> _WeightedLevels:
    """Weight `levels` tree levels bottom-up, starting from the entries at `nodes`.

    `log_mass` is the log probability of their child subtrees, or None for leaves.
    """
    mixed = np.zeros(counts.shape)
    residual = np.ones(len(nodes))
    ancestor_idx = np.arange(len(nodes))
    for _ in range(levels):
        nodes, inverse = np.unique(nodes, return_inverse=True)
        counts = np.stack([np.bincount(inverse, count) for count in counts])
        kt_log_prob = _kt_log_probability(counts)
        if log_mass is None:
            log_mass = kt_log_prob
            kt_weight = np.ones(len(nodes))
        else:
            log_total = np.logaddexp(kt_log_prob, np.bincount(inverse, log_mass))
            log_mass = log_total - math.log(2)
            kt_weight = np.exp(kt_log_prob - log_total)
        ancestor_idx = inverse[ancestor_idx]
        nodes = nodes >> 8
        estimate = (counts + 0.5) / (counts.sum(axis=0) + 1)
        mixed = (kt_weight * estimate)[:, ancestor_idx] + (
            1 - kt_weight[ancestor_idx]
        ) * mixed
        residual *= 1 - kt_weight[ancestor_idx]
    return _WeightedLevels(nodes, counts, log_mass, mixed, residual)


def _kt_log_probability(counts: np.ndarray) -> np.ndarray:
    """Return the KT log probability of a sequence with the given counts of zeros and ones."""
    values, inverse = np.unique(
        [*(counts + 0.5), counts.sum(axis=0) + 1], return_inverse=True
    )
    zeros, ones, total = np.array([math.lgamma(value) for value in values])[
        inverse.reshape(3, -1)
    ]
    return zeros + ones - total - math.log(math.pi)

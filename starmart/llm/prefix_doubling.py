"""Find repeated windows of text by distributed prefix doubling over a sparse suffix array.

Only suffixes that start at anchors are ranked, since equal windows have anchors at the same
offsets. A suffix is treated as a chain of segments, each starting at the last anchor reached by the
previous one. Suffixes are initially ranked by their first segment. Each round then pairs a suffix's
rank with that of the suffix 1, 2, 4, ... segments ahead, sorts the pairs and reranks. A suffix is
finished when its rank is unique, or when another segment would extend past the end of a window for
which it is the first anchor. The prefix covered by its final rank is its *core*. Equal windows have
equal cores, so only the bytes on either side, the *margin*, remain to be compared. Ranks are
computed from the raw bytes, so the result is exact.
"""

import operator
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import margins
from starmart.llm.anchors import (
    GRAM_BYTES,
    find_run_boundaries,
    find_anchors,
    anchor_segment_length,
)
from starmart.llm.batches import to_list_array, map_text_chunks
from starmart.operators.columns import union_all
from starmart.runtime.scratch import materialize, release
from starmart.runtime.sizes import shuffle_partitions

# `partners` has one entry per round that the suffix takes part in: the `position` of the suffix to
# pair it with and the `gap` between them in bytes. `piece` is the suffix's first segment. The
# columns after it are documented in `margins`.
_SUFFIX_SCHEMA = (
    "text_id long, position int, partners array<struct<position:int,gap:int>>, piece binary, "
    "first int, skipped int, lead int, outside int, margin binary"
)
_POSITION_COLUMNS = ["text_id", "position", "partners"]


def find_repeated_windows(texts: DataFrame, length: int, group_limit: int) -> DataFrame:
    """Return materialized spans (`text_id`, `start`, `end`) that cover all repeated windows.

    Windows are `length` bytes long. `texts` must have a unique `text_id` and a binary `text`. The
    spans may overlap.
    """
    suffixes = materialize(
        map_text_chunks(
            texts, partial(_extract_suffixes, length=length), _SUFFIX_SCHEMA
        )
    )
    rounds = _run_prefix_doubling(suffixes)
    finished = union_all(
        ranked.filter(F.size("partners") == round_index).withColumn(
            "round", F.lit(round_index)
        )
        for round_index, ranked in enumerate(rounds)
    )
    cores = materialize(finished.drop("partners"))
    release(*rounds)
    with_windows = suffixes.filter(F.length("margin") >= F.col("outside"))
    joined = with_windows.join(cores.hint("shuffle_hash"), ["text_id", "position"])
    core_members = materialize(
        joined.select(
            *margins.CORE_KEY_COLUMNS, *margins.MEMBER_COLUMNS, "outside", "count"
        )
    )
    release(suffixes, cores)
    spans = materialize(margins.find_repeated_spans(core_members, length, group_limit))
    release(core_members)
    return spans


def _extract_suffixes(chunk: pa.RecordBatch, length: int) -> Iterator[list]:
    """Yield the `_SUFFIX_SCHEMA` columns for the anchors in a chunk of texts."""
    spacing = (length - GRAM_BYTES) // 5
    segment_length = anchor_segment_length(spacing)
    data, positions, text_indices, starts, ends, span_starts = find_anchors(
        chunk["text"].to_pylist(), spacing
    )
    span_ends = np.minimum(positions + length, ends)
    spans = (
        data[start:end] for start, end in zip(span_starts.tolist(), span_ends.tolist())
    )
    heads = find_run_boundaries(
        np.fromiter(starmap(operator.eq, pairwise(spans)), bool), text_indices
    )

    successors = (
        np.searchsorted(
            positions,
            np.minimum(positions + segment_length, ends - segment_length),
            "right",
        )
        - 1
    )
    # An anchor's successor depends on two segments of text, which must fit within every window.
    chains, chain_lengths = _build_anchor_chains(
        heads, positions, successors, length - spacing + 1 - 2 * segment_length
    )
    prefix_lengths = 2 ** np.arange(chains.shape[1].bit_length())
    offsets = np.minimum(chain_lengths[:, None] - prefix_lengths, prefix_lengths)
    chain_indices, rounds = np.nonzero(offsets > 0)
    partners = chains[chain_indices, offsets[chain_indices, rounds]]
    representatives = heads[np.searchsorted(heads, partners, "right") - 1]
    partner_fields = [
        positions[representatives] - starts[partners],
        positions[partners] - positions[heads][chain_indices],
    ]

    core_ends = positions[chains[:, -1]] + segment_length
    bounds = np.column_stack(
        [span_starts[heads], positions[heads], core_ends, span_ends[heads]]
    ).tolist()
    yield [
        chunk["text_id"].take(text_indices[heads]),
        (positions - starts)[heads],
        to_list_array(
            pa.StructArray.from_arrays(partner_fields, ["position", "gap"]),
            (offsets > 0).sum(axis=1),
        ),
        [data[anchor : anchor + segment_length] for _, anchor, _, _ in bounds],
        (span_starts - starts)[heads],
        positions[np.append(heads, len(positions))[1:] - 1] - positions[heads],
        (positions - span_starts)[heads],
        length - (core_ends - positions[heads]),
        [
            data[start:anchor] + data[core_end:end]
            for start, anchor, core_end, end in bounds
        ],
    ]


def _build_anchor_chains(
    heads: np.ndarray, positions: np.ndarray, successors: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Follow successors from each head while the current anchor is within `limit` bytes of it.

    Returns the chains and their lengths. Each chain is a row, padded with its last anchor.
    """
    links = [heads]
    chain_lengths = np.ones(len(heads), np.int64)
    while True:
        tails = links[-1]
        can_extend = (positions[tails] - positions[heads] <= limit) & (
            successors[tails] > tails
        )
        if not can_extend.any():
            return np.column_stack(links), chain_lengths
        links.append(np.where(can_extend, successors[tails], tails))
        chain_lengths += can_extend


def _run_prefix_doubling(suffixes: DataFrame) -> list[DataFrame]:
    """Return the suffixes with a non-unique rank after each round.

    Round `n` ranks a suffix by its first `2 ** n` segments, or by all of them if it has fewer.
    """
    rounds = [_rerank(suffixes, ["piece"])]
    while True:
        ranked, round_index = rounds[-1], len(rounds) - 1
        unfinished = ranked.filter(F.size("partners") > round_index)
        if unfinished.isEmpty():
            return rounds
        suffix_ranks = unfinished.withColumn(
            "partner", F.col("partners")[round_index]
        ).selectExpr(
            *_POSITION_COLUMNS, "rank AS own", "partner.position AS at", "partner.gap"
        )
        partner_ranks = ranked.selectExpr("text_id", "position AS at", "rank AS ahead")
        rank_pairs = materialize(
            suffix_ranks.join(
                partner_ranks.hint("shuffle_hash"), ["text_id", "at"]
            ).drop("at")
        )
        rounds.append(_rerank(rank_pairs, ["own", "gap", "ahead"]))
        release(rank_pairs)


def _rerank(suffixes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank the non-unique values of `keys` and return their suffixes with `rank` and `count`.

    To avoid join skew, hot keys that would fill over half a partition are broadcast. There are at
    most two such keys per partition.
    """
    duplicate_keys = suffixes.groupBy(*keys).count().filter(F.col("count") > 1)
    ranks = materialize(
        duplicate_keys.orderBy(*keys).withColumn(
            "rank", F.monotonically_increasing_id()
        )
    )
    skew_threshold = suffixes.count() / shuffle_partitions(suffixes.sparkSession) / 2
    hot_keys = F.broadcast(ranks.filter(F.col("count") > skew_threshold))
    non_skewed = suffixes.join(hot_keys, keys, "left_anti").join(
        ranks.hint("shuffle_hash"), keys
    )
    ranked = materialize(
        non_skewed.union(suffixes.join(hot_keys, keys)).select(
            *_POSITION_COLUMNS, "rank", "count"
        )
    )
    release(ranks)
    return ranked

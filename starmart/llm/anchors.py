"""Select content-defined anchors so that identical passages are sampled consistently.

A position is an anchor if, among the 8-byte n-grams at the `spacing + 1` offsets starting there,
the minimum hash first occurs at the first or last offset. This depends on only `spacing + 8` bytes
and guarantees at least one anchor in any `spacing` consecutive positions, with about two on
average. See Kempa and Kociumaka, "String Synchronizing Sets" (STOC 2019).
"""

from typing import NamedTuple

import numpy as np

GRAM_BYTES = 8
_BLOCK_SIZE = 1 << 16


class Anchors(NamedTuple):
    """The sorted anchors of a batch. Positions are offsets into `data`, the concatenated texts.

    `after_previous` is the previous anchor's offset plus one, or the text's start if there is none.
    """

    data: bytes
    positions: np.ndarray
    text_numbers: np.ndarray
    text_starts: np.ndarray
    text_ends: np.ndarray
    after_previous: np.ndarray


def anchor_segment_length(spacing: int) -> int:
    """Return the number of bytes that determine whether a position is an anchor."""
    return spacing + GRAM_BYTES


def find_anchors(texts: list[bytes], spacing: int) -> Anchors:
    data = b"".join(texts)
    segment_len = anchor_segment_length(spacing)
    block_starts = range(0, len(data) - segment_len + 1, _BLOCK_SIZE)
    block_anchors = [
        i + _find_block_anchors(data[i : i + _BLOCK_SIZE + segment_len - 1], spacing)
        for i in block_starts
    ]
    positions = np.concatenate([np.empty(0, np.int64), *block_anchors])
    bounds = np.cumsum([0, *map(len, texts)])
    text_idx = np.searchsorted(bounds, positions, "right") - 1
    in_bounds = positions + segment_len <= bounds[text_idx + 1]
    positions = positions[in_bounds]
    text_idx = text_idx[in_bounds]
    after_previous = np.maximum(np.append(0, positions + 1)[:-1], bounds[text_idx])
    return Anchors(
        data,
        positions,
        text_idx,
        bounds[text_idx],
        bounds[text_idx + 1],
        after_previous,
    )


def find_run_boundaries(
    same_as_next: np.ndarray, text_numbers: np.ndarray
) -> np.ndarray:
    """Return the indices of the first and last anchor in each run of equal anchors within a text.

    Periodic text has an anchor in every period, so the first and last can represent the whole run.
    """
    same_run = np.concatenate(
        [[False], same_as_next & (np.diff(text_numbers) == 0), [False]]
    )
    return np.flatnonzero(~(same_run[:-1] & same_run[1:])[: len(text_numbers)])


def _find_block_anchors(block: bytes, spacing: int) -> np.ndarray:
    ngrams = np.ndarray(len(block) - GRAM_BYTES + 1, "<u8", block, strides=(1,))
    hashes = (ngrams * np.uint64(0x9E3779B97F4A7C15) >> 32).astype(np.uint32)
    window_min, width = hashes, 1
    while step := min(width, spacing - width):
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    return np.flatnonzero(
        (hashes[:-spacing] <= window_min[1:]) | (hashes[spacing:] < window_min[:-1])
    )

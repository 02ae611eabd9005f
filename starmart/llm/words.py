"""Vectorized word tokenization and hashing of words and their substrings, in NumPy."""

import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
# Unicode has no letters or digits at or above this code point.
_CODE_POINTS = 0x40000


class Words:
    """Word offsets for a batch of UTF-8 texts.

    A word is a run of letters, marks and digits that contains at least one letter. `starts` and
    `ends` are each word's code point offsets in the concatenated texts, `text_starts` holds each
    text's offset, and `counts` holds each text's word count.
    """

    def __init__(self, texts: Sequence[bytes]):
        decoded = [text.decode(errors="replace") for text in texts]
        code_points = np.frombuffer(
            " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
        )
        symbols, is_letter = (
            table.take(code_points, mode="clip") for table in _alphabet()
        )
        boundaries = np.flatnonzero(np.diff(symbols != 0)) + 1
        has_letter = np.logical_or.reduceat(is_letter, boundaries[::2])
        self.starts = boundaries[::2][has_letter]
        self.ends = boundaries[1::2][has_letter]
        offsets = np.cumsum([1, *(len(text) + 1 for text in decoded)])
        self.text_starts, self.counts = offsets[:-1], np.diff(
            np.searchsorted(self.starts, offsets)
        )
        self._sums = np.cumsum(symbols * _powers(_BASE, len(code_points)))
        self._scales = _powers(_INVERSE_BASE, len(code_points))

    def hashes(self, starts: np.ndarray, ends: np.ndarray, kind: int = 0) -> np.ndarray:
        """Return a case-insensitive 64-bit hash of each word substring, salted with `kind`."""
        value = (self._sums[ends - 1] - self._sums[starts - 1]) * self._scales[starts]
        value = (value ^ value >> 31 ^ kind << 56) * np.uint64(0xBF58476D1CE4E5B9)
        return value ^ value >> 32

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct words' start and end offsets, and every word's index into them."""
        hashes, inverse = np.unique(
            self.hashes(self.starts, self.ends), return_inverse=True
        )
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[inverse] = np.arange(len(inverse))
        return self.starts[unique_indices], self.ends[unique_indices], inverse


def table_rows(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in a sorted table, or `len(table)` if it is not found."""
    indices = np.searchsorted(table, hashes)
    if len(table):
        indices[table.take(indices, mode="clip") != hashes] = len(table)
    return indices


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


@cache
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookups: the lowercase form (0 for non-word characters) and a letter flag."""
    characters = [chr(code_point) for code_point in range(_CODE_POINTS)]
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    lowercase = np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )
    return lowercase * np.isin(categories, ["L", "M", "N"]), categories == "L"

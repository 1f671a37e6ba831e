"""Vectorized 64-bit hashing of words and word shingles.

A word is a run of bytes other than the space and 0x09-0x0D. ASCII letters are lowercased.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    hash_spans,
    mix64,
    concat_ranges,
)


@dataclass(frozen=True)
class WordOffsets:
    """Byte offsets of the words in a batch of texts. ``starts`` has one row per text."""

    texts: RaggedArray
    starts: RaggedArray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordOffsets:
        lowercased = RaggedArray.of_texts(pc.ascii_lower(texts))
        data = lowercased.values
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[lowercased.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            lowercased,
            RaggedArray(starts, np.searchsorted(starts, lowercased.offsets)),
            stops,
        )

    def hashes(self) -> RaggedArray:
        """Return one row of word hashes per text."""
        starts = self.starts.values
        hashes = hash_spans(self.texts.values, starts, self.stops - starts)
        return RaggedArray(hashes, self.starts.offsets)

    def line_offsets(self) -> np.ndarray:
        """Return the index of each non-blank line's first word, followed by the total word count."""
        newlines = np.flatnonzero(self.texts.values == ord("\n"))
        return np.union1d(
            np.searchsorted(self.starts.values, newlines), self.starts.offsets
        )


def count_words(texts: pa.Array) -> np.ndarray:
    """Return the word count of each text."""
    return WordOffsets.of(texts).starts.lengths


def reduce_sliding_windows(
    rows: RaggedArray, width: int, combine: Callable[..., np.ndarray]
) -> RaggedArray:
    """Reduce each window of ``width`` values in a row with ``combine``, in ``log(width)`` passes."""
    reduced, span = rows.values, 1
    for bit in f"{width:b}"[1:]:
        reduced = combine(reduced[:-span], reduced[span:])
        span = 2 * span
        if bit == "1":
            reduced = combine(reduced[:-1], rows.values[span:])
            span = span + 1
    window_counts = np.maximum(rows.lengths - width + 1, 0)
    return RaggedArray.of_lengths(
        reduced[concat_ranges(rows.starts, window_counts)], window_counts
    )


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Return an order-sensitive hash of every ``width`` consecutive words in each row."""
    return reduce_sliding_windows(words, width, _combine_hashes)


def build_shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return each row's sorted distinct shingles, padding short non-empty rows to one shingle."""
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    if pad_lengths.any():
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
        words = RaggedArray.of_lengths(padded, words.lengths + pad_lengths)
    shingle_hashes = shingles(words, width)
    for row in shingle_hashes:
        row.sort()
    return shingle_hashes.where(is_run_start(shingle_hashes))


def is_run_start(rows: RaggedArray) -> np.ndarray:
    """Return a mask of the values that start a row or differ from the previous value."""
    mask = np.ones(len(rows.values) + 1, bool)
    mask[1:-1] = rows.values[1:] != rows.values[:-1]
    mask[rows.offsets] = True
    return mask[:-1]


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left.view(np.uint64) * GOLDEN_GAMMA + right.view(np.uint64)).view(
        np.int64
    )

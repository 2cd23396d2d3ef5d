"""Vectorised 64-bit hashing of the words, lines and n-grams in a batch of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellgauge.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    sliding_uint64,
    concat_ranges,
    unpack_bytes,
)

# The 64-bit golden ratio constant and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


class HashedItems(NamedTuple):
    """The concatenated item hashes of a batch of texts, with the item count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    def gram_starts(self, n: int) -> np.ndarray:
        """Return the start index of every n-gram that fits within a single text."""
        return concat_ranges(
            lengths_to_offsets(self.counts)[:-1], np.maximum(self.counts - n + 1, 0)
        )

    def grams(self, n: int) -> HashedItems:
        """Hash every n-gram that fits within a single text."""
        return HashedItems(
            hash_ngrams(self.hashes, n)[self.gram_starts(n)],
            np.maximum(self.counts - n + 1, 0),
        )


class TextBuffer(NamedTuple):
    """Concatenated UTF-8 texts, each newline-terminated so that no word or line crosses a text boundary."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> TextBuffer:
        """Build a buffer from a string column. ``lower`` lowercases ASCII letters only."""
        column = column.cast(pa.string()).fill_null("")
        column = pc.ascii_lower(column) if lower else column
        return cls(*unpack_bytes(pc.binary_join_element_wise(column, "", "\n")))

    def blank(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
        return (self.data == 0x20) | (self.data - np.uint8(0x09) <= 0x0D - 0x09)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes of each text for which ``mask`` is true."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int64)

    def words(self) -> HashedItems:
        """Hash the whitespace-delimited words."""
        boundaries = np.flatnonzero(np.diff(self.blank(), prepend=True))
        return self._hashed(boundaries[0::2], boundaries[1::2])

    def tokens(self) -> HashedItems:
        """Hash the tokens, splitting on whitespace and treating each ASCII punctuation run as a separate token."""
        byte_classes = ~self.blank() * (np.uint8(1) + _IS_PUNCTUATION[self.data])
        boundaries = np.flatnonzero(mark_run_starts(byte_classes))
        token_runs = np.flatnonzero(byte_classes[boundaries])
        return self._hashed(boundaries[token_runs], boundaries[token_runs + 1])

    def worded_lines(self) -> HashedItems:
        """Hash the non-blank lines."""
        ends = np.flatnonzero(self.data == ord("\n"))
        starts = np.concatenate([[0], ends[:-1] + 1])
        has_words = ~np.logical_and.reduceat(self.blank(), starts)
        return self._hashed(starts[has_words], ends[has_words])

    def _hashed(self, starts: np.ndarray, ends: np.ndarray) -> HashedItems:
        starts = np.ascontiguousarray(starts)
        return HashedItems(
            _hash_spans(self.data, starts, ends - starts),
            np.diff(np.searchsorted(starts, self.bounds)),
        )


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``n`` hashes."""
    ngram_hashes = hashes[: max(len(hashes) - n + 1, 0)].copy()
    for offset in range(1, n):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    return ngram_hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte blocks, each mixed with the remaining length."""
    blocks = sliding_uint64(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return mix64(
            mix64(blocks[positions] << (64 - 8 * np.minimum(remaining, 8))) + remaining
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_extra_blocks)
        offsets = 8 * concat_ranges(1, n_extra_blocks)
        hashes[long_spans] += np.add.reduceat(
            hash_blocks(starts[span_idx] + offsets, lengths[span_idx] - offsets),
            lengths_to_offsets(n_extra_blocks)[:-1],
        )
    return hashes

"""Suffix sorting to a fixed depth by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from cellgauge.llm.arrays import mark_run_starts, sliding_uint64

_PREFIX_BYTES = 8


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Bucket suffixes by their first ``depth`` bytes and return each one's bucket start in the suffix array.

    Suffixes are initially bucketed by their first q bytes. A bucket with a common prefix of n bytes is then
    sorted by the pointers of the suffixes n bytes ahead. The refined pointers become the next sort keys,
    doubling the prefix length each round. Singleton buckets need no further refinement. The last
    ``depth - 1`` suffixes are too short, so their pointers are undefined.
    """
    prefix_len = min(_PREFIX_BYTES, depth)
    keys = sliding_uint64(data, ">") >> np.uint64(8 * (_PREFIX_BYTES - prefix_len))
    # The suffixes that still need refinement, and their positions in the suffix array.
    suffixes = np.argsort(keys)
    positions = np.arange(len(data))
    keys = keys[suffixes]
    pointers = np.arange(len(data) + depth)
    while len(suffixes):
        is_bucket_start = mark_run_starts(keys)
        buckets = np.maximum.accumulate(positions * is_bucket_start)
        pointers[suffixes] = buckets
        if prefix_len == depth:
            break
        unresolved = np.flatnonzero(
            ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        )
        suffixes = suffixes[unresolved]
        positions = positions[unresolved]

        offset = min(prefix_len, depth - prefix_len)
        keys = buckets[unresolved] << 32 | pointers[offset:][suffixes]
        # Merge sort takes advantage of the buckets already being in order.
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        keys = keys[order]
        prefix_len = prefix_len + offset
    return pointers[: len(data)]

"""Exact Jaccard similarity join of two bounded collections of sets, by dual traversal of their signature trees.

Each leaf stores one set's token bitmap and size. Each internal node stores the bitwise OR of its
children's bitmaps and the range of their sizes. The overlap of two nodes' bitmaps is an upper bound
for any pair of sets below them, so node pairs that cannot reach the threshold are pruned with their subtrees.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cellgauge.llm.arrays import parent_indices

FAN_OUT = 4

_WORDS_PER_BATCH = 1 << 18


class TreeLevel(NamedTuple):
    """The nodes at one depth, with each subtree's bitmap, minimum set size and maximum possible overlap per set."""

    bitmaps: np.ndarray
    least: np.ndarray
    most: np.ndarray


class SimilarPairs(NamedTuple):
    """Pairs of set indices and the intersection size of each pair."""

    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray


def join_similar_sets(
    tokens: np.ndarray,
    sizes: np.ndarray,
    percent: int,
    is_right: np.ndarray | None = None,
) -> SimilarPairs:
    """Return the pairs with Jaccard similarity of at least ``percent`` among the sets concatenated in ``tokens``.

    If given, the ``is_right`` mask splits the sets into two join sides, and only cross-side pairs are returned.
    """
    bitmaps = _build_bitmaps(tokens, sizes)
    size_order = np.argsort(sizes)
    sides = (
        [size_order]
        if is_right is None
        else [size_order[~is_right[size_order]], size_order[is_right[size_order]]]
    )
    if not all(map(len, sides)):
        return SimilarPairs(*np.empty((3, 0), np.int64))
    trees = [
        _build_tree(bitmaps[side], sizes[side], max(map(len, sides))) for side in sides
    ]
    left, right, overlap = _traverse(trees[0], trees[-1], percent)
    return SimilarPairs(sides[0][left], sides[-1][right], overlap)


def _build_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a bitmap per set. Each token in two or more sets gets its own bit, so leaf overlaps are exact."""
    _, token_idx, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    bit = (np.cumsum(is_shared) - 1)[token_idx][is_shared[token_idx]]
    set_idx = parent_indices(sizes)[is_shared[token_idx]]
    width = np.count_nonzero(is_shared) // 64 + 1
    bitmaps = np.zeros(len(sizes) * width, np.uint64)
    np.add.at(
        bitmaps,
        set_idx * width + bit // 64,
        np.uint64(1) << (bit % 64).astype(np.uint64),
    )
    return bitmaps.reshape(len(sizes), width)


def _build_tree(
    bitmaps: np.ndarray, sizes: np.ndarray, n_leaves: int
) -> list[TreeLevel]:
    """Build a tree deep enough for ``n_leaves`` leaves and return its levels, root first."""
    levels = [
        TreeLevel(bitmaps, sizes, np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64))
    ]
    while FAN_OUT ** (len(levels) - 1) < n_leaves:
        child_offsets = np.arange(0, len(levels[-1].least), FAN_OUT)
        reductions = zip((np.bitwise_or, np.minimum, np.maximum), levels[-1])
        levels.append(
            TreeLevel(
                *(
                    ufunc.reduceat(children, child_offsets)
                    for ufunc, children in reductions
                )
            )
        )
    return levels[::-1]


def _traverse(
    left_tree: list[TreeLevel], right_tree: list[TreeLevel], percent: int
) -> SimilarPairs:
    """Traverse both trees breadth-first, pruning node pairs that cannot reach the similarity threshold."""
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    i = j = np.zeros(1, np.int64)
    for left, right in zip(left_tree, right_tree):
        i = np.add.outer(FAN_OUT * i, left_child).ravel()
        j = np.add.outer(FAN_OUT * j, right_child).ravel()
        is_valid = (i < len(left.least)) & (j < len(right.least))
        if left is right:
            is_valid &= (i < j) if left is left_tree[-1] else (i <= j)
        i, j = i[is_valid], j[is_valid]

        overlap = np.minimum(
            _common_bits(left.bitmaps, i, right.bitmaps, j),
            np.minimum(left.most[i], right.most[j]),
        )
        union = (
            np.maximum(left.least[i], overlap)
            + np.maximum(right.least[j], overlap)
            - overlap
        )
        is_candidate = 100 * overlap >= percent * union
        i = i[is_candidate]
        j = j[is_candidate]
        overlap = overlap[is_candidate]
    return SimilarPairs(i, j, overlap)


def _common_bits(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    bit_counts = np.empty(len(i), np.int64)
    batch_size = max(1, _WORDS_PER_BATCH // left.shape[1])
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        bit_counts[batch] = np.bitwise_count(left[i[batch]] & right[j[batch]]).sum(
            axis=1
        )
    return bit_counts

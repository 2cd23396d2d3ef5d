"""Split texts into overlapping segments so that identical windows always get the same key.

A window's minimizer (``anchor``) is the minimum hash of its fixed-size substrings. Identical windows
have the same minimizer at any position, and adjacent windows usually share one. A segment is a run of
windows with the same minimizer, so each window belongs to exactly one segment, which fully contains it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cellgauge.llm.arrays import mark_run_starts, parent_indices, concat_ranges
from cellgauge.llm.words import GOLDEN_GAMMA

_WINDOWS_PER_BATCH = 1 << 15


class Segments(NamedTuple):
    """Per-segment text index, byte range in the concatenated texts, minimizer, and whether the minimizer may repeat."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    echoes: np.ndarray


class Segmenter:
    """Segments texts using ``window``-byte windows and minimizers of ``minimizer_bytes``. No segment exceeds two windows."""

    def __init__(self, window: int, minimizer_bytes: int) -> None:
        self._window = window
        self._anchor_bytes = minimizer_bytes
        n_bytes = _WINDOWS_PER_BATCH + window
        self._powers = np.cumprod(np.full(n_bytes, GOLDEN_GAMMA))
        self._inverse_powers = (
            np.cumprod(np.full(n_bytes, pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64))
            * GOLDEN_GAMMA
        )
        self._places = np.arange(n_bytes, dtype=np.uint64)
        self._place_mask = np.uint64((1 << n_bytes.bit_length()) - 1)

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> Segments:
        """Split concatenated texts into segments. Texts shorter than one window produce no segments."""
        batch_runs = [
            self._runs(data, offset)
            for offset in range(0, len(data) - self._window + 1, _WINDOWS_PER_BATCH)
        ]
        if not batch_runs:
            return Segments(*np.empty((5, 0), np.int64))
        run_starts, minimizers, n_positions = _merge_runs(
            *map(np.concatenate, zip(*batch_runs))
        )

        # Drop windows that cross a text boundary.
        starts = np.sort(np.concatenate([run_starts, offsets[:-1]]))
        text_idx = np.searchsorted(offsets[:-1], starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(data)), offsets[text_idx + 1] - self._window + 1
        )
        n_segments = np.maximum(-((starts - stops) // self._window), 0)

        parent_idx = parent_indices(n_segments)
        start = starts[parent_idx] + self._window * concat_ranges(0, n_segments)
        end = np.minimum(start + self._window, stops[parent_idx]) + self._window - 1
        run_idx = np.searchsorted(run_starts, start, "right") - 1
        return Segments(
            text_idx[parent_idx],
            start,
            end,
            minimizers[run_idx].view(np.int64),
            n_positions[run_idx] > 1,
        )

    def _runs(
        self, data: np.ndarray, offset: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = self._rolling_hashes(
            data[offset : offset + _WINDOWS_PER_BATCH + self._window - 1]
        )
        # Pack each hash's position into its low bits so the sliding minimum also gives the argmin.
        minima = hashes & ~self._place_mask | self._places[: len(hashes)]
        covered = 1
        width = self._window - self._anchor_bytes + 1
        while step := min(covered, width - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        starts = np.flatnonzero(mark_run_starts(minima))
        return _merge_runs(
            offset + starts,
            hashes[minima[starts] & self._place_mask],
            np.ones_like(starts),
        )

    def _rolling_hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self._anchor_bytes :] - prefix_sums[: -self._anchor_bytes]
        return hashes * self._inverse_powers[: len(hashes)]


def _merge_runs(
    starts: np.ndarray, minimizers: np.ndarray, n_positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent runs with the same minimizer so periodic text does not produce one segment per period."""
    first_idx = np.flatnonzero(mark_run_starts(minimizers))
    return (
        starts[first_idx],
        minimizers[first_idx],
        np.add.reduceat(n_positions, first_idx),
    )

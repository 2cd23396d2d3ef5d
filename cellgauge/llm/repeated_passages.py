"""Exact substring deduplication: remove long repeated passages from a corpus using suffix arrays.

A corpus-wide suffix array is too large for one task, and is unnecessary because identical windows share
an anchor (see ``minimizers``). Segments whose anchor repeats are partitioned by anchor, and each task
suffix-sorts a few hundred of them. Hashes are only used for partitioning; matching compares raw bytes.

Duplicate segments are pre-aggregated before the shuffle. If an anchor still has too many distinct
segments, such as at the boundary of a very common passage, they are split again with longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    pack_bytes,
    pack_lists,
    concat_ranges,
    run_lengths,
    unpack_bytes,
)
from cellgauge.llm.frames import (
    ROW_KEY,
    annotate,
    join_annotations,
    row_key,
    slice_by_bytes,
    materialize,
)
from cellgauge.llm.minimizers import Segmenter
from cellgauge.llm.suffix_buckets import bucket_pointers

MIN_BYTES = 400
ANCHOR_GROUP_BYTES = 1 << 20

_PART_BYTES = 1 << 16
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start:long,end:long>>, kept_bytes binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    anchor_group_bytes: int = ANCHOR_GROUP_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Occurrences may be in any document and may overlap, but never cross a document boundary.
    All are removed, including the first. Adds ``n_bytes``, ``n_removed``, the sorted and merged
    ``removed_spans``, and ``kept_bytes``, which is binary because a span can end mid-character.

    Null or shorter texts have nothing removed. Duplicate rows count as separate occurrences, so both are emptied.
    ``anchor_group_bytes`` limits the data a task receives for one anchor and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("a passage needs at least one byte")
    initial_size, *longer_sizes = _anchor_sizes(min_bytes)
    texts = docs.select(
        *row_key(),
        F.lit(0).cast("long").alias("start"),
        F.col("text").cast("binary").alias("data"),
    )
    shared_anchors = materialize(
        _find_shared_anchors(texts, Segmenter(min_bytes, initial_size))
    )
    segments = materialize(
        _split_into_segments(
            texts.join(shared_anchors, ROW_KEY), Segmenter(min_bytes, initial_size)
        )
    )

    unskewed_segments = []
    n_segments = segments.count()
    for anchor_size in longer_sizes:
        skewed_anchors = materialize(_find_skewed_anchors(segments, anchor_group_bytes))
        if skewed_anchors.isEmpty():
            break
        unskewed_segments.append(segments.join(skewed_anchors, "anchor", "anti"))
        segments = materialize(
            _split_into_segments(
                segments.join(skewed_anchors, "anchor", "semi"),
                Segmenter(min_bytes, anchor_size),
            )
        )
        n_segments += segments.count()
    segments = reduce(DataFrame.unionByName, unskewed_segments, segments)

    repeats = _find_repeats(
        segments, min_bytes, n_parts=1 + n_segments * min_bytes // _PART_BYTES
    )
    span = F.struct(
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("last")).alias("end"),
    )
    spans = segments.drop("data").join(repeats, ["anchor", "digest"]).groupBy(*ROW_KEY)
    spans = materialize(spans.agg(F.collect_set(span).alias("removed_spans")))
    return annotate(
        join_annotations(docs, spans, row_key()),
        _RESULT_SCHEMA,
        _remove_spans,
        "text",
        "removed_spans",
    )


def _anchor_sizes(window: int) -> list[int]:
    """Return anchor sizes from a quarter of the window to the full window, where an anchor identifies one window."""
    slacks = [window * 3 // 4]
    while slacks[-1]:
        slacks.append(slacks[-1] // 5)
    return [window - slack for slack in slacks]


def _find_shared_anchors(texts: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Collect each text's anchors that occur more than once in the corpus into the ``wanted`` column."""

    def extract_anchors(column: pa.Array) -> dict:
        segments = segmenter.cut(*unpack_bytes(column))
        n_occurrences = 1 + segments.echoes
        offsets = np.searchsorted(
            np.repeat(segments.text, n_occurrences), np.arange(len(column) + 1)
        )
        return {
            "anchors": pack_lists(np.repeat(segments.anchor, n_occurrences), offsets)
        }

    anchor_lists = materialize(
        annotate(texts, "anchors array<long>", extract_anchors, "data").select(
            *ROW_KEY, "anchors"
        )
    )
    anchors = anchor_lists.select(*ROW_KEY, F.explode("anchors").alias("anchor"))
    shared = materialize(
        anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    return (
        anchors.join(shared, "anchor", "semi")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("anchor").alias("wanted"))
    )


def _split_into_segments(rows: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Segment each row's ``data`` (at document offset ``start``), filtering by ``wanted`` if that column exists."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["data"])
        ):
            data, offsets = unpack_bytes(chunk["data"])
            segments = segmenter.cut(data, offsets)
            if "wanted" in chunk.column_names:
                is_shared = np.isin(
                    segments.anchor, chunk["wanted"].flatten().to_numpy()
                )
                segments = [column[is_shared] for column in segments]
            row_idx, start, end, anchor, _ = segments
            raw = data.tobytes()
            yield pa.record_batch(
                {name: chunk[name].take(row_idx) for name in ROW_KEY}
                | {
                    "start": chunk["start"].to_numpy()[row_idx]
                    + start
                    - offsets[row_idx],
                    "anchor": anchor,
                    "data": pa.array(
                        [raw[a:b] for a, b in zip(start.tolist(), end.tolist())],
                        pa.binary(),
                    ),
                }
            )

    segments = rows.mapInArrow(
        segment_batches,
        "id_hash long, text_hash long, start long, anchor long, data binary",
    )
    return segments.withColumns(
        {"digest": F.xxhash64("data"), "n_bytes": F.octet_length("data")}
    )


def _find_skewed_anchors(segments: DataFrame, max_bytes: int) -> DataFrame:
    distinct_segments = segments.select("anchor", "digest", "n_bytes").distinct()
    sizes = distinct_segments.groupBy("anchor").agg(F.sum("n_bytes").alias("n_bytes"))
    return sizes.where(F.col("n_bytes") > max_bytes).select("anchor")


def _find_repeats(segments: DataFrame, window: int, n_parts: int) -> DataFrame:
    """Return the byte ranges ``[first, last)`` covered by repeated windows in each distinct segment."""

    def find_partition_repeats(partition: pa.Table) -> pa.Table:
        data, offsets = unpack_bytes(partition["data"].combine_chunks())
        n_windows = np.diff(offsets) - window + 1
        starts = concat_ranges(offsets[:-1], n_windows)
        buckets = bucket_pointers(data, window)[starts]
        n_occurrences = np.bincount(
            buckets, np.repeat(partition["count"].to_numpy(), n_windows)
        )
        repeat_starts = starts[n_occurrences[buckets] > 1]

        # Merge consecutive windows in the same segment into runs.
        row_idx = np.searchsorted(offsets, repeat_starts, "right") - 1
        is_run_start = mark_run_starts(
            repeat_starts - np.arange(len(repeat_starts))
        ) | mark_run_starts(row_idx)
        row_idx = row_idx[is_run_start]
        first = repeat_starts[is_run_start] - offsets[row_idx]
        segment_keys = {
            name: partition[name].take(row_idx) for name in ("anchor", "digest")
        }
        return pa.table(
            segment_keys
            | {"first": first, "last": first + run_lengths(is_run_start) - 1 + window}
        )

    segment_counts = segments.groupBy("anchor", "digest", "data").count()
    partitions = segment_counts.withColumn(
        "part", F.pmod(F.xxhash64("anchor"), F.lit(n_parts))
    ).groupBy("part")
    return partitions.applyInArrow(
        find_partition_repeats, "anchor long, digest long, first long, last long"
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    """Merge overlapping or adjacent spans and remove them from each text."""
    data, offsets = unpack_bytes(texts)
    text_idx = spans.value_parent_indices().to_numpy()
    start, end = (
        offsets[text_idx] + field.to_numpy() for field in spans.flatten().flatten()
    )
    order = np.argsort(start)
    text_idx, start, max_end = (
        text_idx[order],
        start[order],
        np.maximum.accumulate(end[order]),
    )

    is_span_start = mark_run_starts(text_idx)
    is_span_start[1:] |= start[1:] > max_end[:-1]
    text_idx, start, end = (
        text_idx[is_span_start],
        start[is_span_start],
        max_end[np.roll(is_span_start, -1)],
    )

    n_bytes = np.diff(offsets)
    n_removed = np.bincount(text_idx, end - start, len(texts)).astype(np.int64)
    kept_bytes = np.concatenate(
        [data[a:b] for a, b in zip([0, *end], [*start, len(data)])]
    )
    merged = pa.StructArray.from_arrays(
        [start - offsets[text_idx], end - offsets[text_idx]], ["start", "end"]
    )
    return {
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "removed_spans": pack_lists(
            merged, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        ),
        "kept_bytes": pack_bytes(kept_bytes, lengths_to_offsets(n_bytes - n_removed)),
    }

"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Chunks of equal length are interchangeable, so the packing of a corpus depends only on its
chunk length histogram. Only that histogram is collected to the driver. It is turned into a plan
whose size is bounded by the window alone, and each chunk looks up its placement by rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgauge.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack_bytes,
    concat_ranges,
)
from cellgauge.llm.frames import broadcast_with_class, slice_by_bytes, materialize
from cellgauge.llm.token_ids import ENCODE_BYTES, TOKEN_ID, PieceEncoder

WINDOW = 4096
END_ID = 2


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into window-sized chunks plus a remainder.

    Each chunk has a ``doc_id``, ``start`` offset in the document, ``length``, ``token_ids`` and the document's
    total ``doc_tokens``. A null or empty text yields one chunk containing only ``end_id``. Duplicate rows
    yield duplicate chunks, and null ids are preserved. All other columns are dropped.
    """
    encoder = broadcast_with_class(docs.sparkSession, PieceEncoder(tokenizer_path))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], ENCODE_BYTES):
                ids, offsets = encoder.value.encode(batch["text"][row_slice])
                doc_tokens = np.diff(offsets) + 1
                n_chunks = -(-doc_tokens // window)
                doc_idx = parent_indices(n_chunks)
                start = window * concat_ranges(0, n_chunks)
                length = np.minimum(doc_tokens[doc_idx] - start, window)
                token_ids = pack_bytes(
                    np.insert(ids, offsets[1:], end_id), lengths_to_offsets(length)
                )
                columns = [
                    batch["doc_id"][row_slice].take(doc_idx),
                    start,
                    length,
                    doc_tokens[doc_idx],
                    token_ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "length", "doc_tokens", "token_ids"]
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, token_ids binary",
    )


def pack_chunks(chunks: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add each chunk's ``sequence_id`` (contiguous from 0) and its ``offset`` within that sequence.

    This is a single global best-fit decreasing pass, independent of partitioning. Chunks of the
    same ``length`` are ordered by a hash of their columns; identical chunks get consecutive ranks.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    histogram = dict(chunks.groupBy("length").count().limit(window + 1).collect())
    if not all(length and 0 < length <= window for length in histogram):
        raise ValueError(f"every piece must be 1 to {window} tokens long")
    plan = _create_lookup_table(
        chunks.sparkSession, plan_best_fit(histogram, window), Placement._fields
    )

    relative_rank = F.col("rank") - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    assigned_chunks = (
        _rank_within_length(chunks, histogram)
        .join(plan, "length")
        .where(relative_rank.between(0, F.col("n_pieces") - 1))
    )
    return assigned_chunks.select(
        "piece.*",
        (
            F.col("first_sequence")
            + F.call_function("div", relative_rank, per_sequence)
        ).alias("sequence_id"),
        (F.col("first_offset") + relative_rank % per_sequence * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(
    packed_chunks: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``, with its unpadded length ``n_tokens`` and its padded ``token_ids``.

    Sequences are padded to the window size, except those with a power-of-two length, which fit a shorter batch.
    """
    ids = F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset)")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), ids.alias("token_ids")
    )
    padded = F.rpad(
        "token_ids",
        window * TOKEN_ID.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID).tobytes()),
    )
    return sequences.withColumn(
        "token_ids",
        F.when(F.bit_count("n_tokens") > 1, padded).otherwise(F.col("token_ids")),
    )


class Placement(NamedTuple):
    """An assignment of equal-length chunks with consecutive ranks to consecutive, equally full sequences."""

    length: int
    first_rank: int
    n_pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def plan_best_fit(histogram: Mapping[int, int], window: int) -> list[Placement]:
    """Build a best-fit decreasing plan from ``{length: chunk count}``, processing equally full sequences in bulk.

    Once a sequence receives a chunk, it remains the best fit until no more chunks of that length fit. Each
    length adds at most three sequence ranges, and a sequence holds fewer than sqrt(2 * window) distinct
    lengths. The plan therefore has fewer than 3 * window * sqrt(2 * window) steps for any corpus.
    """
    open_sequences = OpenSequences(window)
    plan = []
    n_sequences = 0
    for length, n_chunks in sorted(histogram.items(), reverse=True):
        rank = 0
        while n_remaining := n_chunks - rank:
            capacity = open_sequences.tightest(length) or window
            per_sequence = min(capacity // length, n_remaining)
            if capacity == window:
                sequences = range(
                    n_sequences, n_sequences + n_remaining // per_sequence
                )
                n_sequences = sequences.stop
            else:
                sequences = open_sequences.take(capacity, n_remaining // per_sequence)
            n_assigned = len(sequences) * per_sequence
            plan.append(
                Placement(
                    length,
                    rank,
                    n_assigned,
                    per_sequence,
                    sequences.start,
                    window - capacity,
                )
            )
            open_sequences.add(capacity - per_sequence * length, sequences)
            rank += n_assigned
    return plan


class OpenSequences:
    """Sequence id ranges indexed by remaining capacity, with a segment tree for best-fit lookups."""

    def __init__(self, window: int) -> None:
        self._n_leaves = 1 << math.ceil(math.log2(window + 1))
        # Leaf r represents remaining capacity r. Each node stores the maximum capacity available in its subtree.
        self._most_room = [0] * (2 * self._n_leaves)
        self._ranges: list[list[range]] = [[] for _ in range(window + 1)]

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity of at least ``length``, or None if no sequence has enough."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._n_leaves

    def add(self, capacity: int, sequences: range) -> None:
        """Register sequences with the given remaining capacity."""
        self._ranges[capacity].append(sequences)
        self._refresh(capacity)

    def take(self, capacity: int, max_count: int) -> range:
        """Remove and return up to ``max_count`` consecutive sequences with the given remaining capacity."""
        sequences = self._ranges[capacity].pop()
        if sequences[max_count:]:
            self._ranges[capacity].append(sequences[max_count:])
        self._refresh(capacity)
        return sequences[:max_count]

    def _refresh(self, capacity: int) -> None:
        node = self._n_leaves + capacity
        self._most_room[node] = capacity if self._ranges[capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def _create_lookup_table(
    spark: SparkSession, rows: Sequence[tuple], column_names: Sequence[str]
) -> DataFrame:
    """Create an integer lookup table with a broadcast hint. Its row count is bounded by the window size alone."""
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return F.broadcast(spark.createDataFrame(pa.table(list(columns), column_names)))


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the chunks of each length from 0, salting each length into sqrt(n) buckets to avoid hot keys."""
    bucket_counts = [(length, math.isqrt(n)) for length, n in histogram.items()]
    salted = chunks.select(F.struct("*").alias("piece"), "length").withColumn(
        "lot", F.xxhash64("piece")
    )
    salted = salted.join(
        _create_lookup_table(chunks.sparkSession, bucket_counts, ["length", "n_lanes"]),
        "length",
    )
    salted = salted.withColumn("lane", F.pmod("lot", "n_lanes"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("before"))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("lot")) - 1
    )
    return salted.join(bucket_offsets, ["length", "lane"]).select(
        "piece", "length", (F.col("before") + local_rank).alias("rank")
    )

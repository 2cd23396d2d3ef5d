"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007) of the whole corpus.

The model is a count table, hash-partitioned by n-gram into a number of shards that scales with its
size. It is never collected or broadcast. The corpus is exploded into n-grams block by block, each
shard aggregates its counts and joins them back to the n-grams it received, and each block computes
its document scores from those totals.

N-grams are pre-aggregated per block, so frequent ones do not become hot keys. A block shuffles one
packed row per shard and order, with a five-byte fingerprint per n-gram. Shard size is bounded,
so the fingerprint collision rate is about one in a million at any corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    parent_indices,
    pack_bytes,
    pack_lists,
    run_lengths,
    unpack_bytes,
)
from cellgauge.llm.frames import slice_by_bytes, materialize
from cellgauge.llm.words import HashedItems, TextBuffer

_FINGERPRINT_BYTES = 5
_FINGERPRINT_BITS = np.uint64(8 * _FINGERPRINT_BYTES)
_MAX_SHARDS = (1 << 24) - 1
_BLOCK_SCHEMA = "doc_ids array<long>, lengths array<long>, vocabulary binary, words binary, n_words long"


@dataclass(frozen=True)
class BackoffModel:
    """Settings for a model that scores each word by its relative frequency given the previous ``order - 1`` words.

    An unseen n-gram backs off to ``discount`` times the score with one less word of context.
    Unigram counts use add-one smoothing, so out-of-vocabulary words also get a score.
    ``block_bytes`` and ``shard_grams`` bound the memory used per task.
    """

    order: int = 3
    discount: float = 0.4
    block_bytes: int = 1 << 23
    shard_grams: int = 1 << 20

    def __post_init__(self) -> None:
        if self.order < 1 or not 0 < self.discount <= 1:
            raise ValueError(
                "the order must be at least 1, and the discount above 0 and at most 1"
            )


def score_documents(
    docs: DataFrame,
    model: BackoffModel = BackoffModel(),
    training: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_unknown``, ``n_backoffs``, ``log_score`` and ``perplexity`` per document.

    Counts come from ``training`` if given. Otherwise scoring is leave-one-out, since a document would
    match all of its own n-grams; duplicate rows count as separate documents. Text is split on whitespace
    and ASCII letters are lowercased. The first words of a document use whatever context is available.
    ``log_score`` is the sum of the natural logs of the word scores, and ``perplexity`` is exp(-log_score / n_words).

    Text that is null or has no words gets a ``log_score`` of 0 and a null ``perplexity``. Other columns are dropped.
    """
    blocks, leave_one_out = _build_blocks(docs, model.block_bytes), training is None
    if not leave_one_out:
        # Blocks with negative ids are used only for training, and the rest only for scoring.
        blocks = blocks.union(
            _build_blocks(training, model.block_bytes).withColumn(
                "block", -1 - F.col("block")
            )
        )
    blocks, is_scored = materialize(blocks), F.col("block") >= 0
    training_word_count = F.when(F.lit(leave_one_out) | ~is_scored, F.col("n_words"))
    n_words, n_training_words = blocks.agg(
        F.zeroifnull(F.sum("n_words")), F.zeroifnull(F.sum(training_word_count))
    ).first()
    n_shards = min(1 + n_words // model.shard_grams, _MAX_SHARDS)

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            block_id = block["block"].as_py()
            words = _unpack_word_hashes(block)
            for n in range(1, model.order + 1):
                yield _build_ngram_batch(
                    block_id,
                    n,
                    _compute_ngram_keys(words.grams(n), n_shards),
                    counted=leave_one_out or block_id < 0,
                )

    def score_block(blocks: pa.Table, ngram_totals: pa.Table) -> pa.Table:
        (block,) = blocks.to_struct_array()
        words = _unpack_word_hashes(block)
        ngram_totals = ngram_totals.sort_by(
            [("n", "ascending"), ("shard", "ascending")]
        )
        totals_by_order = (
            ngram_totals["totals"].filter(ngram_totals["n"].to_numpy() == n)
            for n in range(1, model.order + 1)
        )
        counts = (
            _leave_one_out_counts(words.grams(n), n_shards, totals, leave_one_out)
            for n, totals in enumerate(totals_by_order, 1)
        )
        scores = _score(
            words,
            counts,
            n_training_words - leave_one_out * words.counts,
            model.discount,
        )
        return pa.table({"doc_id": block["doc_ids"].values, **scores._asdict()})

    ngrams = blocks.mapInArrow(
        explode_ngrams,
        "block long, n int, shard long, fingerprints binary, counts binary",
    )
    ngram_totals = ngrams.groupBy("n", "shard").applyInArrow(
        _count_and_join, "block long, n int, shard long, totals binary"
    )
    scores = (
        blocks.where(is_scored)
        .groupBy("block")
        .cogroup(materialize(ngram_totals.where(is_scored)).groupBy("block"))
    )
    scores = scores.applyInArrow(
        score_block,
        "doc_id long, n_words long, n_unknown long, n_backoffs long, log_score double",
    )
    return scores.withColumn(
        "perplexity", F.exp(F.try_divide(-F.col("log_score"), F.col("n_words")))
    )


def _build_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Pack consecutive documents into blocks, each with a unique id and dictionary-encoded word hashes."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["text"], block_bytes)
        ):
            word_chunks = [
                TextBuffer.of(docs["text"][chunk], lower=True).words()
                for chunk in slice_by_bytes(docs["text"])
            ]
            hashes, lengths = map(np.concatenate, zip(*word_chunks))
            words = pa.array(hashes).dictionary_encode()
            yield pa.record_batch(
                {
                    "doc_ids": pack_lists(docs["doc_id"], [0, len(docs)]),
                    "lengths": pack_lists(lengths, [0, len(docs)]),
                    "vocabulary": [words.dictionary.to_numpy().tobytes()],
                    "words": _encode_varints(
                        words.indices.to_numpy(), np.array([0, len(words)])
                    ),
                    "n_words": [len(words)],
                }
            )

    blocks = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).mapInArrow(pack_blocks, _BLOCK_SCHEMA)
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _unpack_word_hashes(block: pa.StructScalar) -> HashedItems:
    vocabulary = np.frombuffer(block["vocabulary"].as_py(), np.uint64)
    indices = _decode_varints(np.frombuffer(block["words"].as_py(), np.uint8))
    return HashedItems(vocabulary[indices], block["lengths"].values.to_numpy())


def _compute_ngram_keys(ngrams: HashedItems, n_shards: int) -> np.ndarray:
    """Return one key per n-gram, with the shard id in the high bits and the fingerprint in the low bits."""
    return ngrams.hashes % (np.uint64(n_shards) << _FINGERPRINT_BITS)


def _build_ngram_batch(
    block_id: int, n: int, keys: np.ndarray, counted: bool
) -> pa.RecordBatch:
    """Pack a block's distinct n-grams into one row per shard, sorted by key. Counts are 0 unless ``counted``."""
    keys, counts = np.unique(keys, return_counts=True)
    shards, shard_sizes = np.unique(
        (keys >> _FINGERPRINT_BITS).view(np.int64), return_counts=True
    )
    fingerprints = np.ndarray(
        len(keys),
        f"V{_FINGERPRINT_BYTES}",
        keys.astype("<u8", copy=False),
        strides=(8,),
    )
    return pa.record_batch(
        {
            "block": np.full(len(shards), block_id),
            "n": np.full(len(shards), n, np.int32),
            "shard": shards,
            "fingerprints": pack_bytes(fingerprints, lengths_to_offsets(shard_sizes)),
            "counts": _encode_varints(
                counted * counts, lengths_to_offsets(shard_sizes)
            ),
        }
    )


def _count_and_join(rows: pa.Table) -> pa.Table:
    """Aggregate one shard of the count table and join the totals back to each block's n-grams."""
    raw, offsets = unpack_bytes(rows["fingerprints"].combine_chunks())
    fingerprints = np.pad(
        raw.reshape(-1, _FINGERPRINT_BYTES), [(0, 0), (0, 8 - _FINGERPRINT_BYTES)]
    ).view("<u8")
    ngram_indices = (
        pa.array(fingerprints.ravel()).dictionary_encode().indices.to_numpy()
    )
    count_table = np.bincount(
        ngram_indices, _decode_varints(unpack_bytes(rows["counts"].combine_chunks())[0])
    )
    totals = _encode_varints(
        count_table.astype(np.int64)[ngram_indices], offsets // _FINGERPRINT_BYTES
    )
    return rows.select(["block", "n", "shard"]).append_column("totals", totals)


def _leave_one_out_counts(
    ngrams: HashedItems, n_shards: int, totals: pa.ChunkedArray, counted: bool
) -> np.ndarray:
    """Return corpus counts for a block's n-grams in text order, excluding each one's own document if ``counted``."""
    keys = _compute_ngram_keys(ngrams, n_shards)
    sort_order = np.argsort(keys, kind="stable")
    is_new_key = mark_run_starts(keys[sort_order])
    own_doc_counts = run_lengths(
        is_new_key | mark_run_starts(parent_indices(ngrams.counts)[sort_order])
    )
    corpus_counts = _decode_varints(unpack_bytes(totals.combine_chunks())[0])
    counts = np.empty(len(keys), np.int64)
    counts[sort_order] = np.repeat(corpus_counts, run_lengths(is_new_key)) - np.repeat(
        counted * own_doc_counts, own_doc_counts
    )
    return counts


class _Scores(NamedTuple):
    n_words: np.ndarray
    n_unknown: np.ndarray
    n_backoffs: np.ndarray
    log_score: np.ndarray


def _score(
    words: HashedItems,
    counts_by_order: Iterator[np.ndarray],
    n_training_words: np.ndarray,
    discount: float,
) -> _Scores:
    """Score documents from unigrams up. Each longer n-gram replaces its last word's score, or discounts it if unseen."""
    doc_indices = parent_indices(words.counts)
    # Counts of the previous order's n-grams by start position, used as context counts for the next order.
    context_counts = next(counts_by_order)
    is_unknown = context_counts == 0
    backoffs = np.zeros(len(doc_indices), np.int32)
    relative_freq = (context_counts + 1) / (n_training_words + 1)[doc_indices]
    for n, counts in enumerate(counts_by_order, 2):
        starts, is_seen = words.gram_starts(n), counts > 0
        relative_freq[starts[is_seen] + n - 1] = counts[is_seen] / np.maximum(
            context_counts[starts[is_seen]], counts[is_seen]
        )
        backoffs[starts + n - 1] = np.where(is_seen, 0, backoffs[starts + n - 1] + 1)
        context_counts[starts] = counts

    def sum_by_document(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.bincount(doc_indices, values, len(words.counts)).astype(dtype)

    n_backoffs = sum_by_document(backoffs, np.int64)
    log_score = (
        sum_by_document(np.log(relative_freq), np.float64)
        + math.log(discount) * n_backoffs
    )
    return _Scores(
        words.counts, sum_by_document(is_unknown, np.int64), n_backoffs, log_score
    )


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode integers as LEB128 varints (seven bits per byte), split at ``offsets``. Nearly all counts fit in one byte."""
    n_bytes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        n_bytes += values >= 1 << shift
    byte_offsets = lengths_to_offsets(n_bytes)
    packed = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        packed[positions] = (
            values.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        )
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return pack_bytes(packed, byte_offsets[offsets])


def _decode_varints(packed: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(packed < 0x80)
    values = packed[ends].astype(np.int64)
    # For the first value, index -1 wraps to the last byte, which is safe because it also terminates a varint.
    pending = np.flatnonzero(packed[ends - 1] >= 0x80)
    lookback = 1
    while len(pending):
        values[pending] = values[pending] << 7 | packed[ends[pending] - lookback] & 0x7F
        lookback += 1
        pending = pending[packed[ends[pending] - lookback] >= 0x80]
    return values

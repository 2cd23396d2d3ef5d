"""Filter documents by quality, using heuristic rules and similarity to trusted text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.llm.arrays import mark_run_starts, parent_indices, run_lengths
from cellgauge.llm.frames import annotate, slice_by_bytes
from cellgauge.llm.words import HashedItems, TextBuffer, mix64

N_BUCKETS = 1 << 18
PRIOR_COUNT = 0.5
MIN_EXPECTED = 5
# Held-out high-quality text scores about -0.1 or higher; low-quality text mostly scores below -0.4.
MIN_LOG_RATIO = -0.2
MAX_TRUSTED_DOCS = 200_000

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    n_buckets: int = N_BUCKETS,
    max_trusted_docs: int = MAX_TRUSTED_DOCS,
) -> np.ndarray:
    """Compute log(target probability / raw probability) for each bucket of hashed unigrams and bigrams.

    Punctuation runs are separate tokens, so their weights generalise across languages.
    The raw distribution covers all documents. The target distribution covers those whose ``doc_id`` is
    in ``trusted_ids``, limited to the ``max_trusted_docs`` with the smallest hashes to bound the
    broadcast size. Both counts are smoothed by adding ``PRIOR_COUNT`` on the target's scale. Buckets with
    an expected target count below ``MIN_EXPECTED`` are too rare to estimate and get a log ratio of 0.
    If there is no trusted text, all log ratios are 0.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, n_buckets), np.int64)
        for batch in batches:
            is_trusted = batch["trusted"].is_valid().to_numpy(zero_copy_only=False)
            for chunk in slice_by_bytes(batch["text"]):
                buckets, text_idx = _hash_features(
                    TextBuffer.of(batch["text"][chunk]).tokens(), n_buckets
                )
                np.add.at(raw, buckets, 1)
                np.add.at(target, buckets[is_trusted[chunk][text_idx]], 1)
        seen = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": seen, "raw": raw[seen], "target": target[seen]}
        )

    sample = (
        trusted_ids.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_trusted_docs)
    )
    sample = F.broadcast(sample.withColumn("trusted", F.lit(True)))
    labelled_docs = docs.select("doc_id", "text").join(sample, "doc_id", "left")
    partial_counts = labelled_docs.mapInArrow(
        count_features, "bucket long, raw long, target long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )

    seen, raw, target = (column.to_numpy() for column in totals.columns)
    expected = raw * (target.sum() / max(raw.sum(), 1))
    log_ratios = np.zeros(n_buckets)
    log_ratios[seen] = np.log((target + PRIOR_COUNT) / (expected + PRIOR_COUNT)) * (
        expected >= MIN_EXPECTED
    )
    return log_ratios


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add quality metrics and filter flags to each document, without a shuffle.

    - ``n_words``, ``word_chars``: number of whitespace-delimited words, and of code points in them
    - ``n_symbols``: number of ``#*$%&|<>`` characters
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: number of words covered by a ``REPEAT_WINDOW``-gram that repeats within the text
    - ``log_ratio``: mean of ``log_ratios`` over the document's unigrams and bigrams
    - ``base_failed``: the text has fewer than ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` of them repeat
    - ``kept``: the text passes the base rules and its ``log_ratio`` is at least ``min_log_ratio``

    Null or blank texts get 0 for every metric and fail. Identical texts get identical results.
    """
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(column: pa.Array) -> dict[str, np.ndarray]:
        texts = TextBuffer.of(column)
        words, tokens = texts.words(), texts.tokens()
        buckets, text_idx = _hash_features(tokens, len(model.value))
        n_features = np.maximum(2 * tokens.counts - 1, 1)
        return {
            "n_words": words.counts,
            "word_chars": texts.count(~texts.blank() & (texts.data & 0xC0 != 0x80)),
            "n_symbols": texts.count(_IS_SYMBOL[texts.data]),
            "n_dup_lines": _count_duplicates(texts.worded_lines()),
            "n_repeat_words": _count_repeat_words(words),
            "log_ratio": np.bincount(text_idx, model.value[buckets], len(column))
            / n_features,
        }

    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    filter_flags = {
        "base_failed": failed,
        "kept": ~failed & (F.col("log_ratio") >= min_log_ratio),
    }
    return annotate(docs, _METRICS_SCHEMA, compute_metrics, "text").withColumns(
        filter_flags
    )


def _hash_features(
    tokens: HashedItems, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    bigrams = tokens.grams(2)
    buckets = np.concatenate([tokens.hashes, bigrams.hashes]) % np.uint64(n_buckets)
    return buckets.view(np.int64), np.concatenate(
        [parent_indices(tokens.counts), parent_indices(bigrams.counts)]
    )


def _argsort_within_texts(items: HashedItems) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal items of the same text, and a mask of the group starts."""
    keys = items.hashes + mix64(parent_indices(items.counts))
    order = np.argsort(keys)
    return order, mark_run_starts(keys[order])


def _count_duplicates(items: HashedItems) -> np.ndarray:
    order, is_first = _argsort_within_texts(items)
    return np.bincount(
        parent_indices(items.counts)[order[~is_first]], minlength=len(items.counts)
    )


def _count_repeat_words(words: HashedItems) -> np.ndarray:
    order, is_first = _argsort_within_texts(words.grams(REPEAT_WINDOW))
    ngram_counts = run_lengths(is_first)
    starts = words.gram_starts(REPEAT_WINDOW)[
        order[np.repeat(ngram_counts > 1, ngram_counts)]
    ]
    covered = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return np.bincount(
        parent_indices(words.counts)[covered], minlength=len(words.counts)
    )

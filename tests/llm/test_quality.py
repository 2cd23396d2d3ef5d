import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellgauge.llm import queries
from cellgauge.llm.quality import (
    MIN_EXPECTED,
    PRIOR_COUNT,
    fit_log_ratios,
    evaluate_quality,
)
from tests.llm.support import (
    make_corpus,
    load_documents,
    make_edge_case_documents,
    sort_nulls_first,
    make_random_text,
    words_of,
)
from tests.support import get_data_dir, collect_tuples

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_metrics(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeat > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(8)
    parts = [
        "a ",
        "a ",
        "a ",
        "é\n",
        "\n",
        " \n",
        "#|\t",
        "a\r\n",
        "a-rather-long-word ",
        "a-rather-long-wore ",
    ]
    documents = [
        (i, "".join(rng.choices(parts, k=rng.randrange(120)))) for i in range(400)
    ] + make_edge_case_documents()
    docs = make_corpus(spark, documents)
    scored = evaluate_quality(docs, fit_log_ratios(docs, docs))
    assert collect_tuples(scored, *METRIC_COLUMNS) == sort_nulls_first(
        expected_metrics(*row) for row in documents
    )
    assert scored.where("base_failed AND kept").isEmpty()


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    rng = random.Random(9)
    texts = [
        make_random_text(rng, 30, vocabulary=4 if i < 20 else 8) for i in range(40)
    ]
    features = [[*words, *zip(words, words[1:])] for words in map(words_of, texts)]
    raw_counts = Counter(sum(features, []))
    target_counts = Counter(sum(features[:10], []))
    target_fraction = target_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log(
            (target_counts[ngram] + PRIOR_COUNT)
            / (raw_counts[ngram] * target_fraction + PRIOR_COUNT)
        )
        for ngram in raw_counts
    }
    log_ratios |= {
        ngram: 0
        for ngram in raw_counts
        if raw_counts[ngram] * target_fraction < MIN_EXPECTED
    }
    docs = make_corpus(spark, list(enumerate(texts)))
    scored = evaluate_quality(
        docs, fit_log_ratios(docs, docs.union(docs).where("doc_id < 10"))
    )
    expected = [
        np.mean([log_ratios[ngram] for ngram in doc_features])
        for doc_features in features
    ]
    assert [
        score for _, score in collect_tuples(scored, "doc_id", "log_ratio")
    ] == pytest.approx(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_accuracy(spark, scale):
    docs, labels = (
        queries.read_corpus(spark, get_data_dir(scale), name)
        for name in ("documents", "labels")
    )
    held_out = F.xxhash64("doc_id") % 3 == 0
    scored = evaluate_quality(
        docs,
        fit_log_ratios(
            docs, queries.read_trusted_ids(spark, get_data_dir(scale)).where(~held_out)
        ),
    )
    scored = (
        scored.where(held_out & ~F.col("base_failed"))
        .join(labels, "doc_id")
        .where("quality = 0 OR toxic = 0")
    )
    retention_rates = dict(
        scored.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.1


def test_falls_back_to_rules_without_trusted_text(spark):
    docs = make_corpus(spark, make_edge_case_documents())
    empty_docs = make_corpus(spark, [])
    assert (
        evaluate_quality(docs, fit_log_ratios(docs, empty_docs))
        .where("kept = base_failed")
        .isEmpty()
    )
    assert (
        evaluate_quality(empty_docs, fit_log_ratios(empty_docs, docs)).collect() == []
    )


def test_query_metrics(spark):
    result = queries.quality_verdicts(spark, get_data_dir("sf0.001"))
    assert collect_tuples(result, *METRIC_COLUMNS) == sort_nulls_first(
        expected_metrics(*row) for row in load_documents()
    )

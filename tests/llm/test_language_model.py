import math
import random
from collections import Counter

import numpy as np
import pytest

from cellgauge.llm.language_model import BackoffModel, score_documents
from tests.llm.support import (
    make_corpus,
    make_edge_case_documents,
    sort_nulls_first,
    make_random_text,
    words_of,
)
from tests.support import collect_tuples


def score_brute_force(documents, model, training=None):
    def count_ngrams(words):
        return Counter(
            tuple(words[i : i + n])
            for n in range(1, model.order + 1)
            for i in range(len(words) - n + 1)
        )

    tokenized_docs = [words_of(text, lower=True) for _, text in documents]
    tokenized_training = (
        tokenized_docs
        if training is None
        else [words_of(text, lower=True) for _, text in training]
    )
    corpus_counts = Counter()
    n_words = sum(map(len, tokenized_training))
    for words in tokenized_training:
        corpus_counts.update(count_ngrams(words))
    for (doc_id, _), words in zip(documents, tokenized_docs):
        held_out = words if training is None else []
        held_out_counts, n_unknown, n_backoffs, log_score = (
            count_ngrams(held_out),
            0,
            0,
            0.0,
        )
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - model.order, 0) : end])
            while len(ngram) > 1 and corpus_counts[ngram] == held_out_counts[ngram]:
                ngram, n_backoffs = ngram[1:], n_backoffs + 1
            count, context_count = (
                corpus_counts[key] - held_out_counts[key] for key in (ngram, ngram[:-1])
            )
            log_score += math.log(
                count / context_count
                if len(ngram) > 1
                else (count + 1) / (n_words - len(held_out) + 1)
            )
            n_unknown += count == 0
        log_score += n_backoffs * math.log(model.discount)
        yield doc_id, len(words), n_unknown, n_backoffs, log_score, (
            math.exp(-log_score / len(words)) if words else None
        )


def assert_scores(scored, expected):
    actual, expected = collect_tuples(scored), sort_nulls_first(expected)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    np.testing.assert_allclose(
        *(np.array([row[4:] for row in rows], float) for rows in (actual, expected)),
        rtol=1e-9,
    )


@pytest.mark.parametrize(
    "model",
    [
        BackoffModel(),
        BackoffModel(order=1),
        BackoffModel(order=5, discount=0.7, block_bytes=900, shard_grams=20_000),
    ],
    ids=str,
)
def test_scores_match_brute_force(spark, model):
    rng = random.Random(10)
    texts = [make_random_text(rng, rng.randrange(40), vocabulary=9) for _ in range(150)]
    texts += ["W1 w2", "the " * 20_000, "THE the the"]
    documents = [*enumerate(texts), *make_edge_case_documents()]
    assert_scores(
        score_documents(make_corpus(spark, documents), model),
        score_brute_force(documents, model),
    )


@pytest.mark.parametrize("n_training", [0, 80])
def test_scores_with_separate_training_corpus_match_brute_force(spark, n_training):
    rng = random.Random(11)
    model = BackoffModel(block_bytes=900, shard_grams=20_000)
    texts = list(
        enumerate(
            make_random_text(rng, rng.randrange(40), vocabulary=12) for _ in range(120)
        )
    )
    documents = texts[70:] + make_edge_case_documents()
    training = texts[:n_training]
    scored = score_documents(
        make_corpus(spark, documents), model, make_corpus(spark, training)
    )
    assert_scores(scored, score_brute_force(documents, model, training))


def test_empty_table_and_single_null_document(spark):
    assert score_documents(make_corpus(spark, [])).collect() == []
    assert collect_tuples(score_documents(make_corpus(spark, [(1, None)]))) == [
        (1, 0, 0, 0, 0.0, None)
    ]

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellgauge.llm import near_duplicates, signature_trees
from cellgauge.llm.near_duplicates import (
    Similarity,
    count_links,
    drop_near_duplicates,
    group_near_duplicates,
    similar_pairs,
)
from tests.llm.support import (
    make_corpus,
    make_edge_case_documents,
    sort_nulls_first,
    make_random_text,
    words_of,
)
from tests.support import collect_tuples

small_sets = st.sets(st.integers(0, 9), min_size=1)


def shingles(text, n=5):
    words = words_of(text, lower=True)
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def find_similar_pairs(sets, percent):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
    ]


def connected_components(sets, percent):
    labels = list(range(len(sets)))
    for i, j in find_similar_pairs(sets, percent):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    return labels


def expected_groups(documents, similarity):
    sets = [shingles(text, similarity.words) for _, text in documents]
    labels = connected_components(sets, similarity.percent)
    min_ids = {}
    for label, (doc_id, _) in zip(labels, documents):
        if doc_id is not None:
            min_ids[label] = min(doc_id, min_ids.get(label, doc_id))
    return sort_nulls_first(
        (doc_id, len(doc_shingles), min_ids.get(label))
        for (doc_id, _), doc_shingles, label in zip(documents, sets, labels)
    )


def generate_near_duplicate_texts(seed):
    """Generate chains and clusters of edited texts, many near the threshold, plus unrelated texts sharing a passage."""
    rng = random.Random(seed)
    passage = make_random_text(rng, 40)
    texts = [
        "One two",
        "ONE  two",
        "one two three",
        "É b",
        "é b",
        "a a a a a a",
        "a a a a a",
    ]
    for n_words in (12, 30, 36, 68, 70, 130):
        variants = [make_random_text(rng, n_words).split()]
        for _ in range(30):
            words = list(rng.choice(variants))
            pos = rng.choice([0, len(words), rng.randrange(len(words))])
            words[pos : pos + rng.randrange(2)] = make_random_text(
                rng, rng.randrange(3), vocabulary=4
            ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        f"{passage} {make_random_text(rng, rng.randrange(2, 14))}" for _ in range(40)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(small_sets, st.booleans()), min_size=1, max_size=40),
    st.integers(1, 100),
)
def test_similarity_join_matches_brute_force(sets_with_side, percent):
    sets, on_right = zip(*sets_with_side)
    tokens = np.array([token for token_set in sets for token in token_set])
    sizes = np.array([len(token_set) for token_set in sets])

    def join_pairs(*sides):
        matches = signature_trees.join_similar_sets(tokens, sizes, percent, *sides)
        assert [
            len(sets[i] & sets[j]) for i, j in zip(matches.left, matches.right)
        ] == list(matches.overlap)
        return sorted(
            (min(pair), max(pair)) for pair in zip(matches.left, matches.right)
        )

    assert join_pairs() == find_similar_pairs(sets, percent)
    assert join_pairs(np.array(on_right)) == [
        (i, j)
        for i, j in find_similar_pairs(sets, percent)
        if on_right[i] != on_right[j]
    ]


def test_trees_prune_most_pairs_of_unrelated_sets(monkeypatch):
    comparison_counts = []
    common_bits = signature_trees._common_bits
    monkeypatch.setattr(
        signature_trees,
        "_common_bits",
        lambda *args: comparison_counts.append(len(args[1])) or common_bits(*args),
    )
    sets = [1000 * pair + np.arange(20 + pair) for pair in range(200) for _ in range(2)]
    matches = signature_trees.join_similar_sets(
        np.concatenate(sets), np.array([len(token_set) for token_set in sets]), 80
    )
    assert len(matches.left) == 200
    assert sum(comparison_counts) < 400 * 399 / 2 / 50


@pytest.mark.parametrize(
    "similarity",
    [Similarity(), Similarity(words=3, percent=60, tree_shingles=2048)],
    ids=str,
)
def test_groups_match_brute_force(spark, similarity):
    documents = (
        generate_near_duplicate_texts(similarity.words) + make_edge_case_documents()
    )
    grouped = group_near_duplicates(make_corpus(spark, documents), similarity)
    assert collect_tuples(
        grouped, "doc_id", "n_shingles", "component_id"
    ) == expected_groups(documents, similarity)


def test_pairs_match_brute_force(spark):
    documents = generate_near_duplicate_texts(7)
    first_ids = {text: doc_id for doc_id, text in reversed(documents)}
    ids = list(first_ids.values())
    sets = [shingles(text) for text in first_ids]
    expected = [
        (*sorted((ids[i], ids[j])), len(sets[i] & sets[j]))
        for i, j in find_similar_pairs(sets, 80)
    ]
    pairs = similar_pairs(make_corpus(spark, documents), Similarity(tree_shingles=2048))
    assert collect_tuples(pairs, "doc_id", "other_id", "overlap") == sorted(expected)


def test_link_counts_match_brute_force(spark):
    documents = generate_near_duplicate_texts(11) + make_edge_case_documents()
    n_links = Counter(
        node
        for link in find_similar_pairs([shingles(text) for _, text in documents], 80)
        for node in link
    )
    first_ids = {
        text: doc_id
        for doc_id, text in reversed(sort_nulls_first(documents))
        if doc_id is not None
    }
    expected = sort_nulls_first(
        (doc_id, first_ids.get(text), n_links[i])
        for i, (doc_id, text) in enumerate(documents)
    )
    link_counts = count_links(
        make_corpus(spark, documents), Similarity(tree_shingles=2048)
    )
    assert collect_tuples(link_counts, "doc_id", "first_id", "n_links") == expected


def test_deduplicates_large_group_without_cross_tree_comparisons(spark, monkeypatch):
    visits = []
    plan_visits = near_duplicates._visits_between_trees
    monkeypatch.setattr(
        near_duplicates,
        "_visits_between_trees",
        lambda *args: visits.append(plan_visits(*args)) or visits[0],
    )
    text = make_random_text(random.Random(2), 60)
    docs = make_corpus(
        spark,
        [(i, f"{text} own{i}") for i in range(5, 3000)] + make_edge_case_documents(),
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    edge_case_ids = [
        None,
        None,
        -(2**63),
        9001,
        9002,
        9003,
        9004,
        9005,
        9005,
        9006,
        2**63 - 1,
    ]
    assert collect_tuples(deduplicated, "doc_id") == sort_nulls_first(
        (doc_id,) for doc_id in [5, *edge_case_ids]
    )
    assert visits[0].isEmpty()


def test_empty_table(spark):
    assert (
        group_near_duplicates(make_corpus(spark, []))
        .select("n_shingles", "component_id")
        .collect()
        == []
    )
    assert (
        count_links(make_corpus(spark, [])).select("first_id", "n_links").collect()
        == []
    )

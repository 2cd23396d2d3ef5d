import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellgauge.llm import queries, repeated_passages
from cellgauge.llm.arrays import lengths_to_offsets
from cellgauge.llm.minimizers import Segmenter
from cellgauge.llm.repeated_passages import remove_repeated_passages
from cellgauge.llm.suffix_buckets import bucket_pointers
from tests.llm.support import (
    make_corpus,
    load_documents,
    make_edge_case_documents,
    sort_nulls_first,
    make_random_text,
)
from tests.support import get_data_dir, collect_tuples

small_alphabet_bytes = st.text("ab\x00", max_size=80).map(str.encode)


def brute_force_dedup(documents, n):
    encoded_texts = [(text or "").encode() for _, text in documents]
    windows = [
        [hash(encoded[i : i + n]) for i in range(len(encoded) - n + 1)]
        for encoded in encoded_texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), encoded, doc_windows in zip(documents, encoded_texts, windows):
        removed = np.zeros(len(encoded), bool)
        for i in (
            i for i, window in enumerate(doc_windows) if window_counts[window] > 1
        ):
            removed[i : i + n] = True
        span_bounds = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(encoded, np.uint8)[~removed].tobytes()
        yield doc_id, len(encoded), int(removed.sum()), list(
            zip(span_bounds[::2], span_bounds[1::2])
        ), kept_bytes


def assert_matches_reference(spark, documents, n, **options):
    result = remove_repeated_passages(make_corpus(spark, documents), n, **options)
    actual = collect_tuples(
        result, "doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"
    )
    assert actual == sort_nulls_first(brute_force_dedup(documents, n))


@settings(deadline=None, max_examples=300)
@given(small_alphabet_bytes, st.integers(1, 4), st.integers(1, 70))
def test_bucket_pointers_order_suffixes_by_prefix(text, n_repeats, depth):
    text *= n_repeats
    pointers = bucket_pointers(np.frombuffer(text, np.uint8), depth)

    def group_suffixes(key):
        return [
            list(group)
            for _, group in groupby(sorted(range(len(text) - depth + 1), key=key), key)
        ]

    assert group_suffixes(pointers.__getitem__) == group_suffixes(
        lambda i: text[i : i + depth]
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(small_alphabet_bytes, min_size=1, max_size=5),
    st.integers(1, 6),
    st.integers(0, 9),
)
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_bytes, extra_bytes
):
    n = anchor_bytes + extra_bytes
    data = b"".join(texts)
    bounds = lengths_to_offsets([len(text) for text in texts])
    anchors, starts = {}, []
    for text_index, start, end, anchor, may_repeat in zip(
        *Segmenter(n, anchor_bytes).cut(np.frombuffer(data, np.uint8), bounds)
    ):
        windows = [data[i : i + n] for i in range(start, end - n + 1)]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert may_repeat or len(set(windows)) == len(windows)
        starts += [(text_index, i) for i in range(start, end - n + 1)]
    assert starts == [
        (text_index, i)
        for text_index in range(len(texts))
        for i in range(bounds[text_index], bounds[text_index + 1] - n + 1)
    ]


def test_handles_long_passages_periodic_texts_and_edge_cases(spark):
    rng = random.Random(6)
    passage = make_random_text(rng, 200)
    split_passage = make_random_text(rng, 200)[:600]
    texts = [
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"<{passage[500:899]}>",
        f"[{passage[500:899]}]",
    ]
    texts += [
        split_passage,
        split_passage[:300],
        split_passage[300:],
        "a" * 400,
        "b" * 401,
        "é" * 100_000,
        "xyz " * 150,
        make_random_text(rng, 90) * 2,
    ]
    assert_matches_reference(
        spark, [*enumerate(texts), *make_edge_case_documents()], 400
    )


def test_resegments_skewed_anchors_without_changing_result(spark, monkeypatch):
    skewed_anchor_counts = []
    find_repeats = repeated_passages._find_repeats

    def find_repeats_spy(segments, *args, **options):
        skewed_anchor_counts.append(
            repeated_passages._find_skewed_anchors(segments, 600).count()
        )
        return find_repeats(segments, *args, **options)

    monkeypatch.setattr(repeated_passages, "_find_repeats", find_repeats_spy)
    rng = random.Random(7)
    shared_passages = [make_random_text(rng, 4)[:17], make_random_text(rng, 9)]
    documents = [
        (
            i,
            f"{make_random_text(rng, 5)}{shared_passages[i % 2]}{make_random_text(rng, 5)}",
        )
        for i in range(400)
    ]
    assert_matches_reference(spark, documents, 24, anchor_group_bytes=600)
    assert skewed_anchor_counts == [0]


def test_empty_table(spark):
    assert_matches_reference(spark, [], 400)
    with pytest.raises(ValueError):
        remove_repeated_passages(make_corpus(spark, []), 0)


def test_query_digests(spark):
    rows = brute_force_dedup(load_documents(), 400)
    expected = [
        (*counts, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *counts, spans, kept_bytes in rows
    ]
    assert collect_tuples(
        queries.repeated_passages(spark, get_data_dir("sf0.001"))
    ) == sort_nulls_first(expected)

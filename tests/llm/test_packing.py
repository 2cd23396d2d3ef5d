import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellgauge.llm import queries
from cellgauge.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_best_fit,
)
from cellgauge.llm.token_ids import get_tokenizer_path
from tests.llm.support import (
    make_corpus,
    load_documents,
    make_edge_case_documents,
    sort_nulls_first,
    make_random_text,
)
from tests.support import get_data_dir, collect_tuples


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.WORD_TOKENIZER)


def best_fit_fills(lengths, window):
    fills = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= window]
        if candidates:
            fills.remove(max(candidates))
        fills.append(max(candidates, default=0) + length)
    return sorted(fills)


def expected_chunks(documents, path, window):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids[start : start + window]), len(ids), ids[
                start : start + window
            ].tobytes()


def assert_best_fit(placements, window):
    """Assert that the ``(sequence, offset, length)`` placements form a contiguous best-fit-decreasing packing."""
    fills = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == fills[sequence]
        fills[sequence] += length
    assert list(fills) == list(range(len(fills)))
    assert sorted(fills.values()) == best_fit_fills(
        [length for _, _, length in placements], window
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 33).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n), max_size=120))
    )
)
def test_plan_matches_sequential_best_fit(case):
    window, lengths = case
    placements, ranks = [], defaultdict(list)
    for step in plan_best_fit(Counter(lengths), window):
        ranks[step.length] += range(step.first_rank, step.first_rank + step.n_pieces)
        for chunk_index in range(step.n_pieces):
            sequence, slot = divmod(chunk_index, step.per_sequence)
            placements.append(
                (
                    step.first_sequence + sequence,
                    step.first_offset + slot * step.length,
                    step.length,
                )
            )
    assert ranks == {length: list(range(n)) for length, n in Counter(lengths).items()}
    assert_best_fit(placements, window)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(11)
    assert (
        len(
            plan_best_fit(
                {length: rng.randrange(10**9) for length in range(1, 4097)}, 4096
            )
        )
        < 100_000
    )


def test_packs_each_token_once_regardless_of_partitioning(spark, path):
    rng = random.Random(12)
    documents = (
        [(i, make_random_text(rng, rng.randrange(300))) for i in range(200)]
        + [(200, "a " * 511)]
        + make_edge_case_documents()
    )
    chunks = chunk_documents(make_corpus(spark, documents), path, window=512)
    packed = pack_chunks(chunks, window=512)
    assert collect_tuples(packed, *chunks.columns) == sort_nulls_first(
        expected_chunks(documents, path, 512)
    )
    assert_best_fit(collect_tuples(packed, "sequence_id", "offset", "length"), 512)
    assert collect_tuples(
        pack_chunks(chunks.repartition(5), window=512)
    ) == collect_tuples(packed)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def encode_ids(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    rows = [
        (0, 2, 1, encode_ids(300)),
        (0, 0, 2, encode_ids(5, 6)),
        (1, 0, 4, encode_ids(1, 2, 3, 4)),
    ]
    packed = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, token_ids binary"
    )
    expected = [
        (0, 3, encode_ids(5, 6, 300, 9, 9, 9, 9, 9)),
        (1, 4, encode_ids(1, 2, 3, 4)),
    ]
    assert collect_tuples(assemble_sequences(packed, window=8, pad_id=9)) == expected
    with pytest.raises(ValueError):
        pack_chunks(packed, window=3)


def test_empty_table(spark, path):
    assert (
        assemble_sequences(
            pack_chunks(chunk_documents(make_corpus(spark, []), path))
        ).collect()
        == []
    )


def test_query_checksums(spark, path):
    result = queries.packed_pieces(spark, get_data_dir("sf0.001"))
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in expected_chunks(load_documents(), path, 4096)
    ]
    assert collect_tuples(
        result, "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    ) == sort_nulls_first(expected)
    assert_best_fit(collect_tuples(result, "sequence_id", "offset", "length"), 4096)

import hashlib
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from cellgauge.llm import bpe, queries, token_ids
from cellgauge.llm.token_ids import PieceEncoder, get_tokenizer_path
from tests.llm.support import (
    make_corpus,
    load_documents,
    make_edge_case_documents,
    sort_nulls_first,
)
from tests.support import get_data_dir, collect_tuples


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.BYTE_TOKENIZER)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def make_edge_case_texts():
    rng = random.Random(4)
    parts = [
        *"   \n\n\t\r.,'!=_aAsé7İßΣж中 \u0085 ̸́\x1c\x00\U0001f600",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    return texts + [
        f"a{chr(code_point)}. {chr(code_point)} b" for code_point in range(0x900)
    ]


@pytest.mark.parametrize(
    ("kind", "name"),
    [(bpe.TrieEncoder, queries.BYTE_TOKENIZER), (PieceEncoder, queries.WORD_TOKENIZER)],
)
def test_encoders_match_reference_tokenizer_under_cache_eviction(
    kind, name, monkeypatch
):
    monkeypatch.setattr(token_ids, "_MEMORY_BYTES", 50_000)
    encoder = kind(get_tokenizer_path(name))
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    texts = make_edge_case_texts()
    for batch in [
        [""],
        *(texts[start : start + 500] for start in range(0, len(texts), 500)),
    ]:
        ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("seed", range(20))
def test_trie_matches_reference_bpe_with_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left = rng.choice(tokens[:6])
        right = rng.choice(tokens)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    words = {
        "".join(letters)
        for n in range(1, 11)
        for letters in product("ab", repeat=n)
        if rng.random() < 0.3
    }
    reference = models.BPE(vocabulary, merges)
    assert bpe.BpeVocabulary(vocabulary, merges).encode_words(words) == {
        w: [t.id for t in reference.tokenize(w)] for w in words
    }


def test_edge_case_documents_round_trip(spark, path):
    documents = [
        *make_edge_case_documents(),
        (1, "a" * 100_001),
        (2, "x  <|endoftext|> y"),
    ]
    reference = Tokenizer.from_file(path)
    encoded = (
        (doc_id, reference.encode(text or "").ids, text or "")
        for doc_id, text in documents
    )
    result = bpe.decode(bpe.encode(make_corpus(spark, documents), path), path)
    expected = sort_nulls_first(
        (doc_id, pack_token_ids(ids), len(ids), text) for doc_id, ids, text in encoded
    )
    assert (
        collect_tuples(result, "doc_id", "token_ids", "n_tokens", "decoded") == expected
    )


def test_decoding_random_ids_matches_reference_tokenizer(spark, path):
    rng = random.Random(5)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(i % 9)]
        for i in range(2000)
    ]
    rows = [(-1, None), *((i, pack_token_ids(ids)) for i, ids in enumerate(id_lists))]
    decoded = bpe.decode(spark.createDataFrame(rows, "id int, token_ids binary"), path)
    expected = Tokenizer.from_file(path).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert collect_tuples(decoded, "id", "decoded") == [(-1, ""), *enumerate(expected)]


def test_encode_handles_empty_table_and_rejects_unsupported_tokenizer(spark, path):
    assert bpe.encode(make_corpus(spark, []), path).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_corpus(spark, []), get_tokenizer_path(queries.WORD_TOKENIZER))


def test_round_trip_query_digests_match_reference(spark, path):
    reference = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in load_documents():
        ids = reference.encode(text).ids
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(raw).hexdigest()
                    for raw in (pack_token_ids(ids), text.encode())
                ),
            )
        )
    assert collect_tuples(
        queries.token_round_trips(spark, get_data_dir("sf0.001"))
    ) == sort_nulls_first(expected)

"""Byte-level BPE tokenization that encodes shared word prefixes only once.

A word's BPE encoding is the unique segmentation in which every adjacent token pair is compatible,
meaning that the pair encodes to itself. Dropping the last token therefore leaves the encoding of a
shorter prefix, so the only state needed is the last token of each prefix. Distinct words are inserted
into a trie, and a depth-first traversal extends that state byte by byte along each edge.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.llm.arrays import pack_bytes, unpack_bytes
from cellgauge.llm.frames import annotate, broadcast_with_class
from cellgauge.llm.token_ids import ENCODE_BYTES, TOKEN_ID, PieceEncoder

# A node is (full prefix, children keyed by next symbol). Single-child chains are compressed into one edge.
Trie = tuple[str, dict[str, "Trie"]]

_PAIR_CACHE_SIZE = 1 << 18


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, matching the ``tokenizers`` library for a byte-level BPE file.

    No special tokens are inserted and there is no truncation or padding, but special tokens in the text get their ids.
    Null or empty text produces no ids. Rows are processed independently, without a shuffle.
    """
    encoder = broadcast_with_class(docs.sparkSession, TrieEncoder(tokenizer_path))

    def encode_texts(texts: pa.Array) -> dict:
        ids, offsets = encoder.value.encode(texts)
        return {"token_ids": pack_bytes(ids, offsets), "n_tokens": np.diff(offsets)}

    return annotate(
        docs,
        "token_ids binary, n_tokens long",
        encode_texts,
        "text",
        n_bytes=ENCODE_BYTES,
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` text column, keeping special tokens.

    Out-of-vocabulary ids are skipped, invalid UTF-8 becomes U+FFFD, and null decodes to an empty string.
    """
    decode_table = df.sparkSession.sparkContext.broadcast(
        _build_decode_table(_read_tokenizer(tokenizer_path))
    )

    def decode_ids(column: pa.Array) -> dict:
        raw, offsets = unpack_bytes(column)
        if np.any(offsets % TOKEN_ID.itemsize):
            raise ValueError("token_ids must hold four bytes per id")
        return {
            "decoded": _decode_ids(
                decode_table.value, raw.view(TOKEN_ID), offsets // TOKEN_ID.itemsize
            )
        }

    return _cast_decoded_to_string(
        annotate(df, "decoded binary", decode_ids, "token_ids")
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the columns of ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    encoder = broadcast_with_class(docs.sparkSession, TrieEncoder(tokenizer_path))
    decode_table = docs.sparkSession.sparkContext.broadcast(
        _build_decode_table(_read_tokenizer(tokenizer_path))
    )

    def encode_and_decode(texts: pa.Array) -> dict:
        ids, offsets = encoder.value.encode(texts)
        decoded = _decode_ids(decode_table.value, ids, offsets)
        return {
            "token_ids": pack_bytes(ids, offsets),
            "n_tokens": np.diff(offsets),
            "decoded": decoded,
        }

    schema = "token_ids binary, n_tokens long, decoded binary"
    return _cast_decoded_to_string(
        annotate(docs, schema, encode_and_decode, "text", n_bytes=ENCODE_BYTES)
    )


def _decode_ids(
    decode_table: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    data, token_offsets = unpack_bytes(
        decode_table.take(np.minimum(ids, len(decode_table) - 1))
    )
    return pack_bytes(data, token_offsets[offsets])


def _cast_decoded_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", F.make_valid_utf8(F.col("decoded").cast("string")))


class TrieEncoder(PieceEncoder):
    """Encodes previously unseen words using a prefix trie."""

    def __init__(self, tokenizer_path: str) -> None:
        model = _read_tokenizer(tokenizer_path)["model"]
        self._merges = BpeVocabulary(model["vocab"], model["merges"])
        super().__init__(tokenizer_path)

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        return self._merges.encode_words(words)


class BpeVocabulary:
    """A BPE vocabulary. Words and tokens are strings with one symbol per byte."""

    def __init__(
        self, vocabulary: dict[str, int], merges: Iterable[list[str] | str]
    ) -> None:
        self._ids = {
            token: token_id for token, token_id in vocabulary.items() if len(token) == 1
        }
        self._lengths = {token_id: len(token) for token, token_id in vocabulary.items()}
        self._ranks: dict[tuple[int, int], int] = {}
        self._apart: dict[int, bool] = {}
        # Maps each token id to the (rank, left id, right id) of the merge that produces it.
        self._origins = dict.fromkeys(self._ids.values(), (-1, -1, -1))
        for rank, merge in enumerate(merges):
            head, tail = merge.split(" ") if isinstance(merge, str) else merge
            left = vocabulary[head]
            right = vocabulary[tail]
            merged = vocabulary[head + tail]
            if (
                merged in self._origins
                or left not in self._origins
                or right not in self._origins
            ):
                raise ValueError(
                    f"{head + tail!r} must come from one merge, after those of its parts"
                )
            # Earlier merges can make a token unreachable.
            if (
                head in self._ids
                and tail in self._ids
                and self._stay_apart(left, right)
            ):
                self._ids[head + tail] = merged
            self._ranks[left, right] = rank
            self._origins[merged] = rank, left, right

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        """Return the token ids for each word."""
        if len(self._apart) > _PAIR_CACHE_SIZE:
            self._apart.clear()
        ids = self._ids
        pair_cache = self._apart
        encodings = {}
        # last_tokens[n] is the last token of the first n symbols on the path from the root.
        last_tokens = [-1]
        stack = [(0, _build_trie(words))]
        while stack:
            shared_len, (prefix, children) = stack.pop()
            del last_tokens[shared_len + 1 :]
            for end in range(shared_len + 1, len(prefix) + 1):
                for start in range(end - 1, -1, -1):
                    if (token := ids.get(prefix[start:end])) is None:
                        continue
                    pair_key = last_tokens[start] << 32 | token
                    if (is_compatible := pair_cache.get(pair_key)) is None:
                        is_compatible = pair_cache[pair_key] = (
                            not start or self._stay_apart(last_tokens[start], token)
                        )
                    if is_compatible:
                        break
                last_tokens.append(token)
            if prefix in words:
                encodings[prefix] = self._unwind(last_tokens)
            stack += [(len(prefix), child) for child in children.values()]
        return encodings

    def _unwind(self, last_tokens: list[int]) -> list[int]:
        tokens, end = [], len(last_tokens) - 1
        while end:
            tokens.append(last_tokens[end])
            end -= self._lengths[last_tokens[end]]
        return tokens[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing both tokens' merges in reverse order."""
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = inner_left, left_rank
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                right, rank_limit = inner_right, right_rank + 1
            else:
                return True
        return False


def _build_trie(words: Iterable[str]) -> Trie:
    root: Trie = ("", {})
    for word in words:
        depth, children = 0, root[1]
        while depth < len(word):
            prefix, grandchildren = children.setdefault(word[depth], (word, {}))
            if not word.startswith(prefix):
                split_at = depth + 1
                while split_at < len(word) and word[split_at] == prefix[split_at]:
                    split_at += 1
                prefix, grandchildren = children[word[depth]] = word[:split_at], {
                    prefix[split_at]: (prefix, grandchildren)
                }
            depth, children = len(prefix), grandchildren
    return root


def _read_tokenizer(path: str) -> dict:
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_features = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        _symbol_bytes().keys() - set(model["vocab"]),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_features)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer


def _symbol_bytes() -> dict[str, int]:
    """Map symbols to bytes. Printable non-space bytes map to themselves; the rest use code points from 256 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _build_decode_table(tokenizer: dict) -> pa.Array:
    """Build the id-to-bytes lookup table, with a trailing empty entry for out-of-range ids."""
    symbol_to_byte = _symbol_bytes()
    id_to_bytes = {
        token["id"]: token["content"].encode() for token in tokenizer["added_tokens"]
    }
    for token, token_id in tokenizer["model"]["vocab"].items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = bytes(symbol_to_byte[symbol] for symbol in token)
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)],
        pa.large_binary(),
    )

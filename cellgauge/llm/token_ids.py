"""Encode texts by splitting them into pieces and tokenizing each distinct piece only once.

Token id columns are binary, with four little-endian bytes per id, matching the layout that training jobs memory-map.
"""

from __future__ import annotations

import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cellgauge.llm.arrays import unpack_bytes
from cellgauge.llm.frames import slice_by_bytes

TOKEN_ID = np.dtype("<u4")
ENCODE_BYTES = 1 << 22

_MEMORY_BYTES = 48 << 20
_NEW_PIECE_BYTES = 1 << 17
_ID_LIST_TYPE = pa.list_(pa.uint32())
# Latin, Greek and Cyrillic letters that remain alphabetic when lowercased.
_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x500))
    if letter.isalpha() and letter.lower().isalpha()
)
_BLANK, _MARK = 1, 2
_PROBE_TEXT = "It's 3.5 km, isn't it?!\n\n  Ça (très) bien:\tend_of-file. "


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


class PieceEncoder:
    """Caching encoder for a ``tokenizers`` file, without truncation, padding or added special tokens.

    Texts are split into pieces at the end of a word or punctuation run. Tokens never cross these boundaries
    if the pre-tokenizer separates letters, whitespace and other characters. Token ids are cached per piece.
    When the cache exceeds ``_MEMORY_BYTES``, the newer half, which holds the rarer pieces, is evicted.
    Broadcast the encoder so that each Python worker reuses its cache across tasks.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._special = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._breaks, self._endings = _build_split_tables("".join(self._special))
        self._plain_word, self._symbols = self._learn_plain_words()
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], _ID_LIST_TYPE)

        has_non_literal = any(
            token.normalized or token.single_word or token.lstrip or token.rstrip
            for token in added_tokens.values()
        )
        expected = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if (
            has_non_literal
            or self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected
        ):
            raise ValueError(
                f"{path} must split letters from blanks and marks, and match added tokens literally"
            )

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        """Map each word to its token ids. Words must already be normalised and use the model's alphabet."""
        tokenize = self._tokenizer.model.tokenize
        return {word: [token.id for token in tokenize(word)] for word in words}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        data, text_offsets = unpack_bytes(texts)
        piece_offsets = self._cuts(data, text_offsets)
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(piece_offsets) - 1,
            [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)],
        )
        pieces = pieces.dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        id_offsets = ids.offsets.to_numpy()[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        return ids.values.to_numpy().astype(TOKEN_ID, copy=False), id_offsets.astype(
            np.int64
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(data[2:] < ord("A"))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates + 2] = (
            self._endings[data[candidates], data[1:][candidates]]
            & self._breaks[data[2:][candidates]]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, distinct_pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._pieces, self._ids = (
                cached[: len(cached) // 2] for cached in (self._pieces, self._ids)
            )
        # Build the hash table on the requested pieces, which is cheaper than on the much larger cache.
        request_idx = pc.index_in(self._pieces, distinct_pieces)
        cache_idx = np.full(len(distinct_pieces), -1)
        cache_idx[request_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            request_idx.is_valid()
        ).to_numpy()

        missing = np.flatnonzero(cache_idx < 0)
        missing = missing[pc.sort_indices(distinct_pieces.take(missing)).to_numpy()]
        cache_idx[missing] = len(self._pieces) + np.arange(len(missing))
        new_pieces = distinct_pieces.take(missing)
        batches = (
            [raw.decode(errors="replace") for raw in new_pieces[chunk].to_pylist()]
            for chunk in slice_by_bytes(new_pieces, _NEW_PIECE_BYTES)
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    pa.array(self._encode_pieces(batch), _ID_LIST_TYPE)
                    for batch in batches
                ),
            ]
        )
        self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids
        return ids.take(cache_idx)

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        is_plain = self._plain_word.fullmatch
        symbols = self._symbols
        pretokenized = [
            (piece.translate(symbols),) if is_plain(piece) else self._split(piece)
            for piece in pieces
        ]
        ids = self.encode_words(
            {word for words in pretokenized for word in words}.difference(
                self._special.values()
            )
        )
        ids.update({special_id: [special_id] for special_id in self._special.values()})
        return [
            (
                ids[words[0]]
                if len(words) == 1
                else [i for word in words for i in ids[word]]
            )
            for words in pretokenized
        ]

    def _split(self, text: str) -> list[str | int]:
        """Normalise and pre-tokenize a text into words, replacing each special token with its id."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        words = []
        for part in filter(None, self._around_special.split(text)):
            if part in self._special:
                words.append(self._special[part])
                continue
            part = normalizer.normalize_str(part) if normalizer else part
            words += (
                [word for word, _ in pre_tokenizer.pre_tokenize_str(part)]
                if pre_tokenizer
                else [part]
            )
        return words

    def _learn_plain_words(self) -> tuple[re.Pattern, dict[int, str]]:
        """Build the regex and translation table for the pre-tokenization fast path.

        Most pieces are a space followed by letters. If the tokenizer only remaps those characters,
        a table lookup can replace pre-tokenization.
        """
        symbols = {
            ord(letter): "".join(map(str, self._split(letter))) for letter in _LETTERS
        }
        symbols[ord(" ")] = "".join(map(str, self._split(" a"))).removesuffix(
            symbols[ord("a")]
        )
        only_remaps = all(
            self._split(word) == [word.translate(symbols)]
            for word in (_LETTERS[::-1], f" {_LETTERS}")
        )
        word_pattern = re.compile(f" ?[{_LETTERS}]+")
        use_fast_path = only_remaps and not any(
            map(word_pattern.fullmatch, self._special)
        )
        return word_pattern if use_fast_path else re.compile("(?!)"), symbols


def _build_split_tables(protected_chars: str) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of each byte's delimiter type, and the types that end a piece after each byte pair."""
    delimiter_types = np.zeros(256, np.uint8)
    split_masks = np.zeros((256, 256), np.uint8)
    delimiter_types[list(b" \t\n\r")] = _BLANK
    delimiter_types[list(b'!"#$%&()*+,-./:;=?')] = _MARK
    delimiter_types[list(protected_chars.encode())] = 0
    split_masks[:, list((string.punctuation + string.digits).encode())] = _BLANK
    for letter in _LETTERS:
        *lead_bytes, last_byte = letter.encode()
        split_masks[lead_bytes or slice(None), last_byte] = _BLANK | _MARK
    return delimiter_types, split_masks

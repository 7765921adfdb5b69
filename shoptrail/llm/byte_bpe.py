"""Byte-level BPE tokenization with a per-task cache, so that each distinct word is encoded once."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoptrail.llm.arrays import from_byte_buffers, lengths_to_offsets, to_byte_buffers
from shoptrail.llm.words import Words, is_whitespace

_WORD_CACHE_SIZE = 2**19
_WORDS_PER_CALL = 128


class ByteBpe:
    """Produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE token never extends from a visible character into whitespace, so a text can be
    split into words at those boundaries and the words' ids concatenated.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self.id_type = np.min_scalar_type(len(self._token_bytes))
        self._words = self._ids = pa.array([], pa.binary())

    @staticmethod
    def check(tokenizer_json: str) -> None:
        """Raise ``ValueError`` if the tokenizer does not support word-by-word encoding."""
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        modifies_input = pre_tokenizer.get("add_prefix_space") or any(
            map(config.get, ("normalizer", "truncation", "padding"))
        )
        has_cross_word_tokens = any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
        if not splits_words or modifies_input or has_cross_word_tokens:
            raise ValueError(
                "only a plain byte-level tokenizer, without normalizer or prefix space, is supported"
            )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return each text's token ids as the raw bytes of an ``id_type`` array."""
        data, offsets = to_byte_buffers(texts)
        words = Words.cut(data, offsets, _find_word_starts(data))
        cache_indices = (
            pc.index_in(words.distinct, self._words).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.distinct.take(cache_misses)
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        if len(self._words) < _WORD_CACHE_SIZE:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return words.substitute(ids.take(cache_indices))

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode words in chunks, one per tokenizer call, starting a new chunk wherever adjacent words could merge."""
        data, offsets = to_byte_buffers(words)
        is_chunk_start = ~_find_word_starts(data)[offsets[:-1]]
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = (
            from_byte_buffers(data, np.append(offsets[:-1][is_chunk_start], len(data)))
            .cast(pa.string())
            .to_pylist()
        )
        ids = []
        for chunk in chunks:
            ids += self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, self.id_type)
        return from_byte_buffers(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            * ids.itemsize,
        )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of whitespace bytes that follow a known visible character: printable ASCII, or U+00C0 to U+07FF."""
    after_visible = np.zeros(len(data), bool)
    after_visible[1:] = (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    after_visible[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    return is_whitespace(data) & after_visible

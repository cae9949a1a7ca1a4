"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import string
import struct
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from lootlake.llm.batches import lengths_to_offsets, chunks, split_words

MAX_CACHED_WORDS = 500_000

# Latin, Greek and Cyrillic letters. Unicode normalisation never composes two of them into one.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PROBE_TEXT = f" One  two,\n\tit's 4 ΟΔΟΣ {_PLAIN_LETTERS[:250]}{string.punctuation} "
_WHOLE_TEXT_BYTES = 2**19


def _pack_ids(ids: Sequence[int], id_type: np.dtype) -> bytes:
    return struct.pack(f"<{len(ids)}{id_type.char}", *ids)


def _spellings(tokenizer: Tokenizer) -> dict[str, str]:
    """Map plain letters to their form after normalisation and pre-tokenization."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}

    def pre_tokenize(text: str) -> list[str]:
        normalized = tokenizer.normalizer.normalize_str(text)
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    word_letters = (
        letter for letter in _PLAIN_LETTERS if len(pre_tokenize(f"a{letter}a")) == 1
    )
    return {letter: "".join(pre_tokenize(letter)) for letter in word_letters}


class _WordCache(dict):
    """Cache of packed token ids per word, populated on first lookup.

    Normalisation and pre-tokenization cost more than the model itself, so words of plain letters
    are mapped through a translation table and passed directly to the model. Trailing punctuation
    is cached as a separate word to reduce the cache size.
    """

    def __init__(
        self, tokenizer: Tokenizer, char_map: Mapping[str, str], id_type: np.dtype
    ):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._id_type = id_type
        self._letters = frozenset(char_map)
        self._spelling = str.maketrans(char_map)
        self._ignores_case = (
            string.ascii_uppercase.translate(self._spelling) == string.ascii_lowercase
        )

    def ids_of(self, words: pa.Array) -> pa.Array:
        suffixes = pc.utf8_ltrim(words, "".join(self._letters))
        is_plain = pc.equal(pc.ascii_trim(suffixes, string.punctuation), "")
        letters = pc.ascii_rtrim(words, string.punctuation)
        letters = pc.ascii_lower(letters) if self._ignores_case else letters
        parts = pc.if_else(is_plain, letters, words), pc.if_else(is_plain, suffixes, "")
        return pc.binary_join_element_wise(*map(self._look_up, parts), b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return pa.array(list(map(self.__getitem__, distinct)), pa.binary()).take(
            encoded.indices
        )

    def __missing__(self, word: str) -> bytes:
        if word and self._letters.issuperset(word):
            ids = [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return self.setdefault(word, _pack_ids(ids, self._id_type))


class TextEncoder:
    """Encodes text without special tokens and appends `end_id`. Null is treated as empty text.

    Use `by_word` for tokenizers that drop whitespace and split on punctuation, so that words can be
    encoded independently. Each task then encodes a word only once, which is much faster.
    """

    def __init__(self, path: str, end_id: int, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        tokenizer = self._load()
        max_id = max(end_id, *tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._end = _pack_ids([end_id], self.id_type)
        self._spellings = _spellings(tokenizer) if by_word else None
        if by_word:
            probe = pa.array([_PROBE_TEXT])
            cache = _WordCache(tokenizer, self._spellings, self.id_type)
            if self._from_words(cache, probe) != self._from_texts(tokenizer, probe):
                raise ValueError(
                    f"{path} does not split at white space and punctuation alone"
                )

    def ids(self, text: Column) -> Column:
        """Return a binary column of token ids, each packed as `id_type`."""

        @arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self.encode(batches)

        return encode(text.cast("string"))

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Encode one task's Arrow batches. This implements the UDF behind `ids`."""
        tokenizer = self._load()
        cache = _WordCache(tokenizer, self._spellings or {}, self.id_type)
        for texts in batches:
            if self._spellings is None:
                for chunk in chunks(texts, _WHOLE_TEXT_BYTES):
                    yield self._from_texts(tokenizer, texts[chunk])
            else:
                for chunk in chunks(texts):
                    yield self._from_words(cache, texts[chunk])

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _from_texts(self, tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
        text_list = texts.fill_null("").to_pylist()
        ids_per_text = (
            tokenizer.encode(text, add_special_tokens=False).ids for text in text_list
        )
        return pa.array(
            [_pack_ids(ids, self.id_type) + self._end for ids in ids_per_text]
        )

    def _from_words(self, cache: _WordCache, texts: pa.Array) -> pa.Array:
        if len(cache) > MAX_CACHED_WORDS:
            cache.clear()
        words = split_words(texts)
        entries = pa.concat_arrays(
            [cache.ids_of(words.vocabulary), pa.array([self._end])]
        )
        encoded = entries.take(
            np.insert(words.codes, np.cumsum(words.counts), len(entries) - 1)
        )
        _, word_offsets, data = encoded.buffers()
        text_offsets = np.frombuffer(word_offsets, np.int32)[
            lengths_to_offsets(words.counts + 1)
        ]
        buffers = [None, pa.py_buffer(text_offsets), data]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)

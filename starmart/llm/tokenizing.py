"""Tokenize texts into token ids using a tokenizer file from the ``tokenizers`` library.

In DataFrames, ids are stored as a binary column of little-endian unsigned 32-bit integers, which Spark
transfers as a single value and ``numpy.frombuffer(ids, TOKEN_ID_DTYPE)`` reads without a copy.
"""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 2_000

# Lookup tables by byte value: whether it may start a UTF-8 whitespace character, and whether it is an ASCII letter.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))


def read_tokenizer(tokenizer_file: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default from the ``TOKENIZER_DIR`` directory.

    The definition is serialized with the tasks, so executors do not need access to the file.
    """
    return Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")


class Encoder:
    """Batch encoder that produces the same ids as tokenizing each full text, without adding special tokens.

    Special token strings inside a text are encoded as plain text, so a document cannot inject a special token.
    Byte-level tokenizers never merge across the space before a word, so for them each distinct word is
    encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._by_word = _supports_word_splitting(self._tokenizer)
        self._forget_words()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the token count per text."""
        ids, offsets = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(
            np.array([len(text_ids) for text_ids in ids])
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = _pretokenize(texts)
        dict_encoded = pc.dictionary_encode(words)
        data, word_offsets = to_bytes_and_offsets(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            data.view(TOKEN_ID_DTYPE),
            word_offsets[text_offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids from the cache, encoding any cache misses first."""
        if self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            self._forget_words()
        # Build the hash table on the batch's words (the smaller side) and probe it with the cached words.
        matches = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        batches = [
            distinct_words.take(misses[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_words, batches)]
        )
        self._words = pa.concat_arrays([self._words, *batches])
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_strings, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_binary_array(
            np.array(encoding.ids, TOKEN_ID_DTYPE), lengths_to_offsets(lengths)
        )

    def _forget_words(self) -> None:
        self._words = self._word_ids = pa.array([], pa.binary())


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return Encoder(definition)


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed byte-level token boundaries, and return the pieces and each text's offsets into them.

    Splits occur before the last space or line feed preceding a word, and between a letter and punctuation.
    """
    data, offsets = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary[spaces] = ~_MAY_START_SPACE[data[spaces + 1]]
    # Ignore the lookahead from a text's last byte, since it reads into the next text.
    is_boundary[offsets - 1] = False
    before_punctuation = np.flatnonzero((data[1:] >= ord("!")) & (data[1:] <= ord("@")))
    is_boundary[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

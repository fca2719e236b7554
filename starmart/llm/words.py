"""Vectorized word splitting, normalization and hashing for batches of texts."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from xxhash import xxh64_intdigest

from starmart.llm.ragged import lengths_to_offsets, concat_ranges

LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"

_CODE_POINT_DTYPE = np.dtype("<u4")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` indexes ``distinct`` in text order, and ``lengths`` counts words per text.

    Values that depend only on the word itself are computed once per distinct word and gathered with ``codes``.
    """

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def spellings(self) -> list[str]:
        return self.distinct.to_numpy(zero_copy_only=False).tolist()

    def occurrences(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.distinct))

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all ``width``-word shingle hashes and the shingle count per text. A shorter text is one shingle."""
        word_hashes = np.fromiter(
            (xxh64_intdigest(word.encode()) for word in self.spellings()), np.uint64
        )
        starts = lengths_to_offsets(self.lengths + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], self.lengths)] = word_hashes[self.codes]
        shingles = np.zeros(starts[-1], np.uint64)
        for position in range(width):
            shingles = extend_hashes(
                shingles, padded[position : position + len(shingles)]
            )
        counts = np.maximum(self.lengths - width + 1, np.minimum(self.lengths, 1))
        return shingles[concat_ranges(starts[:-1], counts)].view(np.int64), counts


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(parts.flatten(), "")
    dict_encoded = pc.dictionary_encode(parts.flatten().filter(is_word))
    lengths = np.bincount(
        pc.list_parent_indices(parts).filter(is_word).to_numpy(), minlength=len(texts)
    )
    return Words(dict_encoded.dictionary, dict_encoded.indices.to_numpy(), lengths)


def extract_words(texts: pa.Array, kept: str) -> Words:
    """Extract lowercased runs of characters in the regex character class ``kept``."""
    return split_words(
        pa.array(
            [normalize_characters(text, kept) for text in texts.to_pylist()],
            pa.string(),
        )
    )


def normalize_characters(text: str, kept: str) -> str:
    """Lowercase characters in the class ``kept`` and replace all others with spaces, preserving positions."""
    return (
        _normalization_table(kept)[to_code_points(text)].tobytes().decode("utf-32-le")
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), _CODE_POINT_DTYPE)


def character_class_mask(character_class: str) -> np.ndarray:
    """Return a boolean mask, indexed by code point, of the characters in a regex character class."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    for match in regex.finditer(f"{character_class}+", _all_characters()):
        mask[match.start() : match.end()] = True
    return mask


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Update each unsigned 64-bit sequence hash with one more element."""
    mixed = (hashes + next_values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 32)


@cache
def _all_characters() -> str:
    return (
        np.arange(sys.maxunicode + 1, dtype=_CODE_POINT_DTYPE)
        .tobytes()
        .decode("utf-32-le", "replace")
    )


@cache
def _normalization_table(kept: str) -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=_CODE_POINT_DTYPE)
    for code_point in np.flatnonzero(
        character_class_mask(r"\p{Changes_When_Lowercased}")
    ).tolist():
        table[code_point] = ord(chr(code_point).lower()[0])
    table[~character_class_mask(kept)] = ord(" ")
    return table

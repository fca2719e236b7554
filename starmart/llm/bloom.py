"""A size-limited Bloom filter for dropping non-matching rows before a shuffle join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, explode, expr, lit, pmod, shiftright

_NUM_PROBES = 6
_BITS_PER_HASH = 64
_MIN_BITS, _MAX_BITS = 1 << 16, 1 << 29


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter for uniformly distributed 64-bit hashes, capped at 64 MiB.

    Exceeding its capacity raises the false positive rate but never causes false negatives.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, materialized_df: DataFrame) -> BloomFilter:
        """Build a filter from a materialized table's ``hash`` column. Only the aggregated bits are collected."""
        num_bits = min(
            max(
                1 << (materialized_df.count() * _BITS_PER_HASH).bit_length(), _MIN_BITS
            ),
            _MAX_BITS,
        )
        start = pmod("hash", lit(num_bits))
        step = shiftright("hash", 32).bitwiseOR(1)
        positions = array(
            *(pmod(start + probe * step, lit(num_bits)) for probe in range(_NUM_PROBES))
        )
        nonzero_words = (
            materialized_df.select(explode(positions).alias("position"))
            .groupBy(shiftright("position", 6).alias("word"))
            .agg(bit_or(expr("shiftleft(1L, int(position % 64))")).alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, "<i8")
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint8))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed hashes that may be in the set, in ascending order."""
        indices = np.arange(len(hashes))
        for probe in range(_NUM_PROBES):
            positions = (hashes + probe * (hashes >> 32 | 1)) & (8 * len(self.bits) - 1)
            is_set = (
                self.bits[positions >> 3] >> (positions & 7).astype(np.uint8) & 1
            ).view(bool)
            indices, hashes = indices[is_set], hashes[is_set]
        return indices

"""Simple-8b encoding of unsigned integers (Anh and Moffat, 2010), with escapes and block offsets.

The top four bits of a 64-bit word select how many equal-width values are packed into its other 60 bits, starting
at the least significant bit. A value too large for the payload is encoded as an escape word of all ones and stored
separately in full. No word spans two blocks of ``VALUES_PER_BLOCK`` values, so decoding can start at any block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starmart.llm.ragged import lengths_to_offsets

WORD_DTYPE = np.dtype("<u8")
VALUES_PER_BLOCK = 1024

# Values per word and bits per value, indexed by selector.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_PAYLOAD_BITS = 60
_ESCAPE_VALUE = (1 << _PAYLOAD_BITS) - 1
_ESCAPE_WORD = np.iinfo(WORD_DTYPE).max
_COUNT_BY_SELECTOR = np.array(COUNTS)


@dataclass(frozen=True)
class PackedIntegers:
    """Simple-8b encoded integers. The offset arrays mark the block boundaries in ``words`` and ``escapes``."""

    count: int
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    def unpack(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the values in the index range ``[start, stop)``, decoding only the blocks that contain them."""
        stop = self.count if stop is None else stop
        if not 0 <= start <= stop <= self.count:
            raise IndexError(
                f"Values {start} to {stop} are not among the {self.count} stored"
            )
        start_block = start // VALUES_PER_BLOCK
        end_block = _count_blocks(stop)
        values = _decode(
            self.words[self.word_offsets[start_block] : self.word_offsets[end_block]],
            self.escapes[
                self.escape_offsets[start_block] : self.escape_offsets[end_block]
            ],
        )
        return values[
            start
            - start_block * VALUES_PER_BLOCK : stop
            - start_block * VALUES_PER_BLOCK
        ]

    def to_words(self) -> np.ndarray:
        """Serialize all fields, in declaration order, as little-endian words."""
        fields = [
            [self.count],
            self.word_offsets,
            self.escape_offsets,
            self.words,
            self.escapes,
        ]
        return np.concatenate(
            [np.asarray(field).astype(WORD_DTYPE, copy=False) for field in fields]
        )

    @classmethod
    def from_words(cls, serialized: np.ndarray) -> tuple[PackedIntegers, np.ndarray]:
        """Deserialize ``to_words`` output from the start of an array, and return it with the remaining words."""
        count = int(serialized[0])
        n_offsets = _count_blocks(count) + 1
        word_offsets, escape_offsets, rest = np.split(
            serialized[1:], [n_offsets, 2 * n_offsets]
        )
        words, escapes, rest = np.split(
            rest, [word_offsets[-1], word_offsets[-1] + escape_offsets[-1]]
        )
        return cls(count, word_offsets, escape_offsets, words, escapes), rest


def pack(values: np.ndarray) -> PackedIntegers:
    """Encode unsigned integers of up to 64 bits, greedily packing as many as possible into each word."""
    padded = np.zeros(_count_blocks(len(values)) * VALUES_PER_BLOCK, WORD_DTYPE)
    padded[: len(values)] = values
    escape_indices = np.flatnonzero(padded >= _ESCAPE_VALUE)
    escapes = padded[escape_indices]
    padded[escape_indices] = _ESCAPE_VALUE

    selectors = _choose_selectors(padded)
    starts = _find_word_starts(selectors)
    block_offsets = np.arange(0, len(padded) + 1, VALUES_PER_BLOCK)
    return PackedIntegers(
        count=len(values),
        word_offsets=np.searchsorted(starts, block_offsets),
        escape_offsets=np.searchsorted(escape_indices, block_offsets),
        words=_encode(padded, starts, selectors[starts]),
        escapes=escapes,
    )


def _count_blocks(n_values: int) -> int:
    return -(-n_values // VALUES_PER_BLOCK)


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the lowest valid selector for a word that starts there and stays in its block."""
    blocks = values.reshape(-1, VALUES_PER_BLOCK)
    # The lowest selector wide enough for every value in a sliding window, starting with a window size of one.
    min_selectors = np.zeros(blocks.shape, np.uint8)
    for width in WIDTHS[:-1]:
        min_selectors += blocks >= 1 << width

    selectors = np.full(blocks.shape, len(COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(COUNTS) - 1)):
        count_delta = COUNTS[selector] - COUNTS[selector + 1]
        min_selectors = np.maximum(
            min_selectors[:, :-count_delta], min_selectors[:, count_delta:]
        )
        selectors[:, : min_selectors.shape[1]] -= min_selectors <= selector
    return selectors.ravel()


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, using a scan that is vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), VALUES_PER_BLOCK)
    while len(positions):
        is_start[positions] = True
        positions += _COUNT_BY_SELECTOR[selectors[positions]]
        positions = positions[positions % VALUES_PER_BLOCK != 0]
    return np.flatnonzero(is_start)


def _encode(
    values: np.ndarray, starts: np.ndarray, selectors: np.ndarray
) -> np.ndarray:
    words = selectors.astype(WORD_DTYPE) << _PAYLOAD_BITS
    for selector, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        indices = np.flatnonzero(selectors == selector)
        slots = np.arange(count)[:, None]
        words[indices] |= np.bitwise_or.reduce(
            values[starts[indices] + slots] << (slots * width).astype(WORD_DTYPE)
        )
    return words


def _decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(_COUNT_BY_SELECTOR[selectors])
    values = np.empty(offsets[-1], WORD_DTYPE)
    for selector, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        indices = np.flatnonzero(selectors == selector)
        slots = np.arange(count)[:, None]
        values[offsets[indices] + slots] = (
            words[indices] >> (slots * width).astype(WORD_DTYPE)
        ) & ((1 << width) - 1)
    values[offsets[:-1][words == _ESCAPE_WORD]] = escapes
    return values

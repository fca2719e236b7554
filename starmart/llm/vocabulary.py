"""Build a language model vocabulary from corpus-wide word counts.

Words are lowercased and split on ASCII whitespace. Each has a *symbol*, the network's input id, and a *class*,
the network's prediction target; the counts give the word's probability within its class. The most frequent words
have a dedicated symbol or class, and the others share one by suffix hash. Every word seen more than once is
*listed* with its own count: tasks keep the most frequent in memory, and the rest are stored in a table. Singleton
and unseen words fall back to a byte bigram model, so every word has a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from starmart.llm.batches import (
    Batches,
    map_batches,
    to_struct_array,
    split_text_batches,
)
from starmart.llm.corpus import text_or_empty
from starmart.llm.ragged import to_bytes_and_offsets, parent_indices
from starmart.llm.words import Words, extend_hashes, split_words
from starmart.scratch import materialize

# Maximum number of words a task keeps in memory. It decides which words need a join, and never changes results.
MAX_VOCAB_SIZE = 200_000
NUM_SYMBOLS = 4_096
NUM_CLASSES = 64

# Padding symbol for positions beyond either end of a text.
PAD_SYMBOL = 0

_MIN_WORD_COUNT = 2
_SUFFIX_BUCKETS = 1_024
_NUM_DEDICATED_SYMBOLS = NUM_SYMBOLS - _SUFFIX_BUCKETS - 1
_NUM_DEDICATED_CLASSES = NUM_CLASSES // 2


@dataclass(frozen=True)
class Tokens:
    """The symbol, class and within-class log-probability of each word occurrence.

    ``is_held`` marks the distinct words found in the in-memory vocabulary. Out-of-vocabulary (OOV) words get the
    byte bigram fallback, which the table from ``materialize_oov_adjustments`` corrects for listed words.
    """

    symbols: np.ndarray
    classes: np.ndarray
    within_class: np.ndarray
    words: Words
    is_held: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.words.lengths

    def not_held(self) -> pa.Array:
        """Return a list per text of each OOV ``word`` and its count ``n`` in that text."""
        codes = self.words.codes
        stride = max(len(self.is_held), 1)
        keys, n = np.unique(
            (parent_indices(self.lengths) * stride + codes)[~self.is_held[codes]],
            return_counts=True,
        )
        offsets = np.searchsorted(keys, np.arange(len(self.lengths) + 1) * stride)
        return pa.ListArray.from_arrays(
            offsets, to_struct_array(word=self.words.distinct.take(keys % stride), n=n)
        )


@dataclass(frozen=True)
class Vocabulary:
    """The in-memory vocabulary: its ``words``, and the ``commonest`` words, which have dedicated symbols.

    Both are sorted by descending count. Log-probabilities are stored for each in-memory word within its class
    (``listed``), each class (``class_prior``), an unlisted word within each class (``unlisted``), and each byte
    given the previous byte (``spelling``), where a space marks the start and end of a word.
    """

    commonest: pa.Array
    words: pa.Array
    least_held_count: int
    class_totals: np.ndarray
    listed: np.ndarray
    class_prior: np.ndarray
    unlisted: np.ndarray
    spelling: np.ndarray

    def tokens(self, texts: pa.Array) -> Tokens:
        words = _split_lowercase_words(texts)
        symbols, classes = _assign_symbols_and_classes(words.distinct, self.commonest)
        rank = _lookup_ranks(words.distinct, self.words)
        log_probs = self.spelled(words.distinct, classes)
        in_vocab = rank >= 0
        log_probs[in_vocab] = self.listed[rank[in_vocab]]
        return Tokens(
            *(values[words.codes] for values in (symbols, classes, log_probs)),
            words,
            in_vocab,
        )

    def spelled(self, words: pa.Array, classes: np.ndarray) -> np.ndarray:
        """Return each word's within-class log-probability under the byte bigram fallback for unlisted words."""
        pairs, starts = _extract_byte_pairs(words)
        return self.unlisted[classes] + np.add.reduceat(
            self.spelling.take(pairs), starts
        )


def count_words(docs: DataFrame) -> DataFrame:
    """Return a materialized table of each ``word`` and its count ``n`` across all texts."""
    partial_counts = map_batches(
        docs.select(text_or_empty().alias("text")),
        _count_batch_words,
        "word string, n long",
    )
    return materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))


def build_vocabulary(
    docs: DataFrame, max_words: int = MAX_VOCAB_SIZE
) -> tuple[Vocabulary, int]:
    """Return a vocabulary of up to ``max_words`` of the most frequent recurring words, and the total word count."""
    return build_vocabulary_from_counts(count_words(docs), max_words)


def build_vocabulary_from_counts(
    counts: DataFrame, max_words: int = MAX_VOCAB_SIZE
) -> tuple[Vocabulary, int]:
    """Return the vocabulary for ``counts`` and the total word count. Probabilities do not depend on ``max_words``."""
    recurring = counts.filter(col("n") >= _MIN_WORD_COUNT)
    commonest = pa.array(
        [
            row.word
            for row in recurring.orderBy(desc("n"), "word").take(_NUM_DEDICATED_SYMBOLS)
        ],
        pa.string(),
    )
    min_count = _find_count_cutoff(recurring, max_words)
    top_counts = (
        counts.filter(col("n") >= min_count)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )

    partial_counters = map_batches(
        counts,
        partial(_count_classes_and_byte_pairs, commonest),
        "counter long, n double",
    )
    collected = partial_counters.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counters = np.bincount(
        collected["counter"].to_numpy(),
        collected["n"].to_numpy(),
        2 * NUM_CLASSES + 256 * 256,
    )
    totals, unlisted = 1 + counters[: 2 * NUM_CLASSES].reshape(2, NUM_CLASSES)
    pairs = 1 / 256 + counters[2 * NUM_CLASSES :].reshape(256, 256)

    words = top_counts["word"].combine_chunks()
    n = top_counts["n"].to_numpy()
    _, classes = _assign_symbols_and_classes(words, commonest)
    probs = (
        n / totals[classes],
        totals / totals.sum(),
        unlisted / totals,
        pairs / pairs.sum(axis=1, keepdims=True),
    )
    return (
        Vocabulary(commonest, words, min_count, totals, *map(np.log, probs)),
        int(totals.sum()) - NUM_CLASSES,
    )


def materialize_oov_adjustments(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize a table of every listed ``word`` that is missing from the in-memory vocabulary.

    Adding ``gain`` to a word's byte bigram log-probability gives its count-based log-probability.
    """
    oov_counts = counts.filter(
        (col("n") >= _MIN_WORD_COUNT) & (col("n") < vocabulary.least_held_count)
    )
    return materialize(
        map_batches(
            oov_counts,
            partial(_compute_oov_adjustments, vocabulary),
            "word string, gain double",
        )
    )


def _find_count_cutoff(recurring: DataFrame, max_words: int) -> int:
    """Find the minimum count for in-memory words. Ties are kept or dropped together, which avoids sorting words."""
    histogram = recurring.groupBy("n").count().orderBy(desc("n")).take(max_words + 1)
    remaining = max_words
    for n, n_words in histogram:
        remaining -= n_words
        if remaining < 0:
            return n + 1
    return _MIN_WORD_COUNT


def _split_lowercase_words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts))


def _count_batch_words(batches: Batches) -> Batches:
    for docs in split_text_batches(batches):
        words = _split_lowercase_words(docs["text"])
        yield pa.record_batch({"word": words.distinct, "n": words.occurrences()})


def _count_classes_and_byte_pairs(commonest: pa.Array, batches: Batches) -> Batches:
    """Yield counters in order: occurrences by class, unlisted occurrences by class, and listed words' byte pairs."""
    counters = np.zeros(2 * NUM_CLASSES + 256 * 256)
    totals, unlisted, pairs = np.split(counters, [NUM_CLASSES, 2 * NUM_CLASSES])
    for counts in batches:
        words, n = counts["word"], counts["n"].to_numpy()
        _, classes = _assign_symbols_and_classes(words, commonest)
        is_listed = n >= _MIN_WORD_COUNT
        totals += np.bincount(classes, n, NUM_CLASSES)
        unlisted += np.bincount(classes, n * ~is_listed, NUM_CLASSES)
        pairs += np.bincount(
            _extract_byte_pairs(words.filter(is_listed))[0], minlength=len(pairs)
        )
    nonzero_indices = np.flatnonzero(counters)
    yield pa.record_batch({"counter": nonzero_indices, "n": counters[nonzero_indices]})


def _compute_oov_adjustments(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for counts in batches:
        words = counts["word"]
        _, classes = _assign_symbols_and_classes(words, vocabulary.commonest)
        log_probs = np.log(counts["n"].to_numpy() / vocabulary.class_totals[classes])
        yield pa.record_batch(
            {"word": words, "gain": log_probs - vocabulary.spelled(words, classes)}
        )


def _extract_byte_pairs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams of the space-padded words, packed as integers, and each word's start offset."""
    data, offsets = to_bytes_and_offsets(words)
    padded = np.insert(data, offsets, ord(" ")).astype(np.int32)
    return padded[:-1] * 256 + padded[1:], offsets[:-1] + np.arange(len(words))


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash each word's last two bytes into a suffix bucket."""
    data, offsets = to_bytes_and_offsets(words)
    last = offsets[1:] - 1
    high_bytes = data[np.maximum(last - 1, offsets[:-1])].astype(np.uint64) << 8
    return (extend_hashes(high_bytes, data[last]) >> 32).astype(
        np.int64
    ) % _SUFFIX_BUCKETS


def _lookup_ranks(words: pa.Array, ranked_words: pa.Array) -> np.ndarray:
    return pc.index_in(words, ranked_words).fill_null(-1).to_numpy()


def _assign_symbols_and_classes(
    words: pa.Array, commonest: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    rank = _lookup_ranks(words, commonest)
    suffix_hash = _hash_suffixes(words)
    symbols = 1 + np.where(rank >= 0, rank, _NUM_DEDICATED_SYMBOLS + suffix_hash)
    classes = np.where(
        (rank >= 0) & (rank < _NUM_DEDICATED_CLASSES),
        rank,
        _NUM_DEDICATED_CLASSES + suffix_hash % (NUM_CLASSES - _NUM_DEDICATED_CLASSES),
    )
    return symbols.astype(np.int16), classes.astype(np.int8)

"""Word-level language identification for documents.

Each word's candidate languages are restricted to those that use its script, and scored by character n-gram
frequencies. Viterbi decoding then labels the words, with a penalty for switching language, to produce monolingual
spans. Every script also has an ``und`` candidate, scored by a character unigram background model, which is
assigned to text where no trained language scores higher.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from starmart.llm.batches import (
    SLICE_BYTES,
    Batches,
    apply_text_udf,
    map_batches,
    to_struct_array,
    split_text_batches,
)
from starmart.llm.corpus import in_fold, read_table, text_or_empty
from starmart.llm.ragged import lengths_to_offsets, parent_indices
from starmart.llm.viterbi import viterbi_decode
from starmart.llm.words import (
    LETTERS,
    Words,
    character_class_mask,
    to_code_points,
    extend_hashes,
    extract_words,
)
from starmart.scratch import materialize

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.3
MAX_LANGUAGES = 256

# Unicode scripts. Letters from any unlisted script share script id 0.
SCRIPTS = (
    "Latin",
    "Greek",
    "Cyrillic",
    "Armenian",
    "Georgian",
    "Hebrew",
    "Arabic",
    "Ethiopic",
    "Devanagari",
    "Bengali",
    "Gurmukhi",
    "Gujarati",
    "Oriya",
    "Tamil",
    "Telugu",
    "Kannada",
    "Malayalam",
    "Sinhala",
    "Thai",
    "Lao",
    "Tibetan",
    "Myanmar",
    "Khmer",
    "Hangul",
    "Hiragana",
    "Katakana",
    "Han",
)

_MAX_NGRAM_LENGTH = 4
_NGRAM_BUCKETS = 1 << 16
# Counter layout per language: hashed n-gram counts, then letter counts per script, then the total unigram count.
_NUM_COUNTERS = _NGRAM_BUCKETS + len(SCRIPTS) + 2
# A language uses a script if at least this fraction of its letters belong to that script.
_MIN_SCRIPT_SHARE = 0.02
# Probability mass spread uniformly over all n-grams, so unseen n-grams get the same penalty in every language.
_SMOOTHING_WEIGHT = 0.01

_PREDICTION_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram log-probabilities and script usage, with the most frequent language first.

    ``single_shares`` holds the fraction of each language's n-grams that are unigrams.
    """

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    uses_script: np.ndarray
    single_shares: np.ndarray
    switch_penalty: float = SWITCH_PENALTY

    def finding(self) -> Column:
        """Return a prediction struct for ``text``: dominant ``lang`` by letter count, ``score`` and ``spans``.

        The score, from 0 to 1, is that language's fraction of the letters times its confidence on those letters.
        Spans are half-open ``[start, end)`` code point ranges. Words in a script that no language uses are
        labelled ``und``, as are passages that match none of the languages.
        """
        # Each slice's score matrices have one column per language, so use smaller slices for more languages.
        return apply_text_udf(
            self._identify,
            _PREDICTION_SCHEMA,
            SLICE_BYTES * 8 // max(8, len(self.languages)),
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        words = extract_words(texts, LETTERS)
        encoded = _EncodedWords.of(words)
        scores = self._word_scores(encoded)
        labels = self._labels(words, encoded, scores)

        word_to_text = parent_indices(words.lengths)
        span_starts = np.flatnonzero(
            np.diff(word_to_text * scores.shape[1] + labels, prepend=-1)
        )
        span_to_text = word_to_text[span_starts]
        span_labels = labels[span_starts]
        letter_counts = np.zeros((len(texts), scores.shape[1]))
        np.add.at(
            letter_counts,
            (span_to_text, span_labels),
            np.add.reduceat(encoded.letters[words.codes], span_starts),
        )
        dominant_lang = letter_counts[:, : max(len(self.languages), 1)].argmax(axis=1)

        log_probs = np.zeros_like(letter_counts)
        is_dominant = span_labels == dominant_lang[span_to_text]
        np.add.at(
            log_probs,
            span_to_text[is_dominant],
            np.add.reduceat(scores[words.codes], span_starts, dtype=float)[is_dominant],
        )
        odds = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
        text_scores = (
            letter_counts
            / np.maximum(letter_counts.sum(axis=1, keepdims=True), 1)
            * odds
            / odds.sum(axis=1, keepdims=True)
        )

        lang_codes = pa.array([*self.languages, UNDETERMINED])
        starts, ends = _compute_word_offsets(texts, word_to_text)
        spans = to_struct_array(
            start=starts[span_starts],
            end=ends[np.roll(span_starts, -1) - 1],
            lang=lang_codes.take(span_labels),
        )
        is_determined = letter_counts.any(axis=1) & bool(self.languages)
        return to_struct_array(
            lang=lang_codes.take(
                np.where(is_determined, dominant_lang, len(self.languages))
            ),
            score=text_scores[np.arange(len(texts)), dominant_lang] * is_determined,
            spans=pa.ListArray.from_arrays(
                np.searchsorted(span_to_text, np.arange(len(texts) + 1)), spans
            ),
        )

    def _labels(
        self, words: Words, encoded: _EncodedWords, scores: np.ndarray
    ) -> np.ndarray:
        """Decode each word's label as a column index into ``scores``.

        Each script in use gets its own ``und`` state, so ``und`` cannot cross scripts without a switch penalty.
        """
        is_used = self.uses_script.any(axis=0)
        und_idx = len(self.languages)
        script_mask = (is_used.cumsum() * is_used)[encoded.scripts, None] == np.arange(
            is_used.sum() + 1
        )
        state_scores = np.hstack(
            [scores[:, :und_idx], np.where(script_mask, scores[:, und_idx:], -np.inf)]
        )
        return np.minimum(
            viterbi_decode(
                state_scores, words.codes, words.lengths, self.switch_penalty
            ),
            und_idx,
        )

    def _word_scores(self, encoded: _EncodedWords) -> np.ndarray:
        """Score each distinct word per language, with ``und`` last. Languages not using its script get ``-inf``."""
        scores = np.zeros((len(encoded.letters), len(self.languages) + 1), np.float32)
        for word_idx, buckets in encoded.grams():
            for lang_idx, ngram_scores in enumerate(self.gram_scores):
                scores[:, lang_idx] += np.bincount(
                    word_idx, ngram_scores[buckets], len(scores)
                )
        scores[:, -1] = self._background_scores(encoded)
        # N-grams of different lengths are highly correlated, so average their scores instead of summing.
        scores /= _MAX_NGRAM_LENGTH
        is_candidate = np.column_stack(
            [*self.uses_script, np.ones(len(SCRIPTS) + 1, bool)]
        )[encoded.scripts]
        return np.where(is_candidate, scores, -np.inf)

    def _background_scores(self, encoded: _EncodedWords) -> np.ndarray:
        """Score each word's n-grams under a character unigram model averaged over its script's languages."""
        char_to_word, buckets = next(encoded.grams())
        weights = (
            self.uses_script
            / np.maximum(self.uses_script.sum(axis=0), 1)
            / self.single_shares[:, None]
        )
        scripts = encoded.scripts[char_to_word]
        frequencies = np.zeros(len(buckets))
        for ngram_scores, script_weights in zip(self.gram_scores, weights):
            frequencies += np.exp(ngram_scores)[buckets] * script_weights[scripts]

        scores = np.zeros(len(encoded.letters))
        probs = np.full(len(buckets) + 1, 1 / _MAX_NGRAM_LENGTH)
        for offset in range(_MAX_NGRAM_LENGTH):
            probs = probs[:-1] * frequencies[offset:]
            word_idx = char_to_word[offset:]
            within_word = word_idx == char_to_word[: len(word_idx)]
            scores += np.bincount(
                word_idx, _smoothed_log_probs(probs) * within_word, len(scores)
            )
        return scores


@dataclass(frozen=True)
class _EncodedWords:
    """Distinct words encoded as space-padded code points, with each word's letter count and script id."""

    points: np.ndarray
    word_of_point: np.ndarray
    letters: np.ndarray
    scripts: np.ndarray

    @classmethod
    def of(cls, words: Words) -> _EncodedWords:
        lengths = pc.utf8_length(words.distinct).to_numpy() + 2
        code_points = to_code_points("".join(f" {word} " for word in words.spellings()))
        scripts = _script_lookup_table()[code_points]
        starts = lengths_to_offsets(lengths)[:-1]
        letter_counts = np.add.reduceat(scripts >= 0, starts, dtype=np.int64)
        return cls(
            code_points,
            parent_indices(lengths),
            letter_counts,
            np.maximum.reduceat(scripts, starts).clip(min=0),
        )

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word indices and hash buckets of all n-grams, one pair of arrays per n-gram length."""
        hashes = np.zeros(len(self.points) + 1, np.uint64)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = extend_hashes(hashes[:-1], self.points[offset:])
            word_idx = self.word_of_point[offset:]
            within_word = word_idx == self.word_of_point[: len(word_idx)]
            yield word_idx[within_word], hashes[within_word].view(np.int64) & (
                _NGRAM_BUCKETS - 1
            )


def fit_languages(docs: DataFrame, max_languages: int = MAX_LANGUAGES) -> LanguageModel:
    """Fit a model on the full ``text`` of every row whose ``lang`` is neither null nor ``und``.

    The model uses 256 KiB per language. Raises ``ValueError`` if there are more than ``max_languages``.
    """
    lang = col("lang").cast("string")
    labelled = docs.filter(lang != UNDETERMINED).select(
        lang, text_or_empty().alias("text")
    )
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, counter long, n double"
    )
    totals = materialize(
        partial_counts.groupBy("lang", "counter").agg(F.sum("n").alias("n"))
    )
    ranked_languages = (
        totals.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(desc("n"), "lang")
    )
    languages = tuple(row.lang for row in ranked_languages.take(max_languages + 1))
    if len(languages) > max_languages:
        raise ValueError(
            f"The documents are labelled with more than {max_languages} languages"
        )

    totals_table = totals.toArrow()
    counts = np.zeros((len(languages), _NUM_COUNTERS))
    lang_idx = pc.index_in(
        totals_table["lang"], pa.array(languages, totals_table["lang"].type)
    ).to_numpy()
    counts[lang_idx, totals_table["counter"].to_numpy()] = totals_table["n"].to_numpy()
    *blocks, unigram_counts = np.hsplit(counts, [_NGRAM_BUCKETS, -1])
    ngram_probs, script_shares = (
        block / np.maximum(block.sum(axis=1, keepdims=True), 1) for block in blocks
    )
    unigram_shares = np.maximum(unigram_counts[:, 0], 1) / np.maximum(
        blocks[0].sum(axis=1), 1
    )
    ngram_scores = _smoothed_log_probs(ngram_probs).astype(np.float32)
    return LanguageModel(
        languages, ngram_scores, script_shares >= _MIN_SCRIPT_SHARE, unigram_shares
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` with the ``lang``, ``score`` and ``spans`` predicted from its full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    A text with only ``und`` spans gets the most frequent language with score 0. Ties go to the more frequent one.
    Rows are labelled independently, so duplicate rows and null ids pass through, and empty input gives an empty
    result.
    """
    return docs.select("doc_id", model.finding().alias("finding")).select(
        "doc_id", "finding.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows scoring at least ``min_score`` in a ``wanted`` language (by default, any trained language).

    Requires no shuffle. If the model has no languages and ``wanted`` is None, only texts without letters are dropped.
    """
    if wanted is None and not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    prediction = model.finding()
    allowed_languages = list(model.languages if wanted is None else wanted)
    return docs.filter(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )


def _smoothed_log_probs(probs: np.ndarray) -> np.ndarray:
    return np.log((1 - _SMOOTHING_WEIGHT) * probs + _SMOOTHING_WEIGHT / _NGRAM_BUCKETS)


def _count_ngrams(batches: Batches) -> Batches:
    for docs in split_text_batches(batches):
        for language in docs["lang"].unique():
            words = extract_words(
                docs["text"].filter(pc.equal(docs["lang"], language)), LETTERS
            )
            encoded = _EncodedWords.of(words)
            word_counts = words.occurrences()
            counts = np.zeros(_NUM_COUNTERS)
            counts[_NGRAM_BUCKETS:-1] = np.bincount(
                encoded.scripts, word_counts * encoded.letters, len(SCRIPTS) + 1
            )
            counts[-1] = word_counts[encoded.word_of_point].sum()
            for word_idx, buckets in encoded.grams():
                counts += np.bincount(buckets, word_counts[word_idx], _NUM_COUNTERS)
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "counter": nonzero,
                    "n": counts[nonzero],
                }
            )


def _compute_word_offsets(
    texts: pa.Array, word_to_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end offsets within its text, in code points."""
    is_word_char = _word_character_mask()[to_code_points(" ".join(texts.to_pylist()))]
    boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False, append=False))
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)[word_to_text]
    return boundaries[0::2] - text_starts, boundaries[1::2] - text_starts


@cache
def _word_character_mask() -> np.ndarray:
    return character_class_mask(LETTERS)


@cache
def _script_lookup_table() -> np.ndarray:
    """Build a lookup table from code point to script id, with -1 for non-letters."""
    is_letter = character_class_mask(r"\p{L}")
    scripts = np.where(is_letter, 0, -1).astype(np.int8)
    for script_id, script in enumerate(SCRIPTS, start=1):
        scripts[character_class_mask(rf"\p{{Script={script}}}") & is_letter] = script_id
    return scripts


def _is_held_out() -> Column:
    return in_fold(1, 3)


def fit_corpus_language_model(spark: SparkSession, corpus_dir: str) -> LanguageModel:
    """Fit a model on the corpus's language tags, holding out one third of the documents."""
    return fit_languages(
        read_table(spark, corpus_dir, "documents").filter(~_is_held_out())
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language and spans, and flag whether it was held out from training."""
    predictions = identify_languages(
        read_table(spark, corpus_dir, "documents"),
        fit_corpus_language_model(spark, corpus_dir),
    )
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        "spans",
    )

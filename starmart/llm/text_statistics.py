"""Counts and ratios that measure text quality, computed with built-in Spark expressions.

A word is a run of characters other than ASCII whitespace. Statistics are computed per row, without a shuffle,
in time roughly linear in the length of the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.corpus import text_or_empty

REPEAT_WINDOW = 8

# Maps each ratio to its (numerator, denominator) count columns. Ratios ending in "share" lie between 0 and 1.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHORT_WORD_CHARS = 3


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, the following counts over its full text, and the ``RATIOS`` derived from them.

    - ``n_words``, ``n_distinct_words``, and ``word_chars``: the code points in words.
    - ``n_short_words`` of up to three code points, and ``n_stutters``: words equal to the previous word.
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals``, ``n_digits`` and ``n_punctuation``.
    - ``n_lines``: non-blank lines, and ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated 8-gram, including its first occurrence.

    All values are 0 for a null or empty text, as is any ratio with a zero denominator.
    """
    # Filters cannot be pushed down past a generator, so the counts are computed once regardless of downstream use.
    counts = docs.select("doc_id", inline(array(_counts(text_or_empty()))))
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return counts.withColumns(ratios)


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if it is used for every element of an array."""
    return transform(array(value), body)[0]


def _counts(text: Column) -> Column:
    def build_counts_struct(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": length(concat_ws("", words)),
            "n_short_words": size(
                F.filter(words, lambda word: length(word) <= _SHORT_WORD_CHARS)
            ),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit(r"\p{Nd}")),
            "n_punctuation": regexp_count(text, lit(r"\p{P}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in count_exprs.items())
        )

    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            non_blank_lines, lambda lines: build_counts_struct(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams of ``REPEAT_WINDOW`` words.

    The common case, where all n-gram hashes are distinct, short-circuits to 0. Otherwise n-grams are compared exactly.
    """
    n_ngrams = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(1), n_ngrams)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        increments = transform(
            sorted_starts,
            lambda start, i: least(
                start - get(sorted_starts, i - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            _evaluate_once(
                _evaluate_once(
                    sort_array(transform(starts, build_ngram)), find_repeated_starts
                ),
                count_covered_words,
            )
        )
    )

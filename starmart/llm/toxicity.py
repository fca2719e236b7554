"""Score documents for toxicity by the density of terms from a weighted lexicon.

The lexicon can be written by hand or learned from labelled documents. Training learns its words and stems, its
exceptions, and the density threshold at which a document is classified as toxic.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Set
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    desc,
    explode,
    floor,
    lit,
    log,
    log2,
    tanh,
    when,
)

from starmart.llm.batches import (
    Batches,
    apply_text_udf,
    map_batches,
    to_struct_array,
    split_text_batches,
)
from starmart.llm.corpus import (
    MAX_EXAMPLES,
    select_id_and_text,
    is_label_held_out,
    sample_labelled_rows,
    read_table,
    read_training_labels,
)
from starmart.llm.lexicon import Lexicon, get_normalized_variants
from starmart.llm.ragged import parent_indices
from starmart.llm.words import split_words
from starmart.scratch import materialize

MAX_TERMS = 20_000
TOXICITY_THRESHOLD = 0.5

# Added to every document's word count, so that a single low-weight term does not flag a very short document.
_SMOOTHING_WORDS = 100
_STEM_LENGTHS = (4, 5, 6, 7)
# Minimum log-likelihood ratio for a word to become a candidate. One word in 200 reaches it by chance.
_MIN_LLR = 3.3
# Priors: the odds that a word is toxic, and the fraction of documents containing a toxic word that are toxic.
_PRIOR_ODDS = 1e-3
_TERM_PRECISION = 0.95
_CONFIDENT_LLR = -math.log(_PRIOR_ODDS)
# Minimum fraction of toxic documents among those that use a word outside exception phrases.
_MIN_PRECISION = 0.75
# A phrase is an exception if it occurs in at least this many clean documents and in no toxic ones.
_MIN_EXCEPTION_DOCS = 3

_OCCURRENCE_SCHEMA = pa.schema(
    {"entry": pa.string(), "toxic_family": pa.int64(), "clean": pa.int64()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the density threshold (term weight per word of text) at which the score reaches 0.5."""

    lexicon: Lexicon
    threshold: float = 0.005

    def assessment(self) -> Column:
        """Return a struct column with the ``score`` (0 to 1), ``density`` and matched ``terms`` of ``text``."""
        return apply_text_udf(
            self._assess, "struct<score: double, density: double, terms: array<string>>"
        )

    def _assess(self, texts: pa.Array) -> pa.Array:
        terms, densities = [], []
        for counts, n_words in map(self.lexicon.search, texts.to_pylist()):
            weight = math.fsum(
                self.lexicon.weights[term] * count for term, count in counts.items()
            )
            terms.append(sorted(counts))
            densities.append(max(weight, 0) / (n_words + _SMOOTHING_WORDS))
        density = np.array(densities)
        return to_struct_array(
            score=density / (density + self.threshold),
            density=density,
            terms=pa.array(terms, pa.list_(pa.string())),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Learn at most ``max_terms`` terms, and as many exceptions, from at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``, which is 1 for toxic. Null and conflicting labels are ignored.
    Unless both classes have examples, the lexicon is empty and every score is 0.

    Words and stems overrepresented in toxic documents become candidates, and their context bigrams that occur only
    in clean documents become exceptions. Each candidate is then weighted by its matches outside those exceptions.
    """
    sample = sample_labelled_rows(select_id_and_text(docs), labels, max_examples)
    examples = materialize(
        sample.select(
            "label", "text", apply_text_udf(_compute_minhashes, "long").alias("family")
        )
    )

    word_counts = materialize(
        _count_document_frequencies(examples, _extract_distinct_words)
    )
    toxic_total, clean_total = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return ToxicityModel(Lexicon({}))
    base_rate = toxic_total / (toxic_total + clean_total)

    candidates = _select_candidate_terms(word_counts, base_rate, max_terms)
    phrase_counts = _count_document_frequencies(
        examples, partial(_extract_context_bigrams, candidates)
    )
    clean_phrases = _take_top_entries(
        phrase_counts.filter("toxic = 0"), col("clean"), _MIN_EXCEPTION_DOCS, max_terms
    )
    exceptions = [row.entry for row in clean_phrases]

    unweighted = Lexicon(dict.fromkeys(candidates, 1.0), exceptions)
    term_counts = _count_document_frequencies(
        examples, lambda text: unweighted.search(text)[0].keys()
    )
    # A stem is already supported by many distinct words, so use its precision as its weight.
    weight = when(
        col("entry").endswith("*") & (col("toxic") > 1), _precision()
    ).otherwise(_toxic_posterior(base_rate))
    precise_terms = term_counts.filter(_precision() >= _MIN_PRECISION)
    weights = {
        row.entry: row.merit
        for row in _take_top_entries(precise_terms, weight, 0.5, max_terms)
    }

    used_exceptions = [
        phrase
        for phrase in exceptions
        if _match_words(set(phrase.split()), weights.keys())
    ]
    lexicon = Lexicon(weights, used_exceptions)
    return (
        ToxicityModel(lexicon, _tune_threshold(examples, lexicon))
        if weights
        else ToxicityModel(lexicon)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` with the score, density and terms of its full text. Null and empty texts score 0.

    Rows are scored independently, so duplicate rows and null ids pass through, and empty input gives empty output.
    """
    return docs.select("doc_id", model.assessment().alias("assessment")).select(
        "doc_id", "assessment.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, score_threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``score_threshold``, with all their columns. Requires no shuffle."""
    return docs.filter(model.assessment()["score"] < score_threshold)


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Compute one MinHash value per text, shared by exact duplicates and most near-duplicates."""
    hashes, counts = split_words(texts).shingle_hashes(3)
    minhashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(minhashes, parent_indices(counts), hashes)
    return pa.array(minhashes)


def _extract_wildcard_stems(words: Set[str]) -> set[str]:
    """Return the wildcard stems (``prefix*``) that match any of the words."""
    return {
        word[:length] + "*"
        for length in _STEM_LENGTHS
        for word in words
        if len(word) >= length
    }


def _match_words(words: Set[str], entries: Set[str]) -> set[str]:
    prefixes = tuple(
        stem.rstrip("*") for stem in entries & _extract_wildcard_stems(words)
    )
    return {word for word in words if word in entries or word.startswith(prefixes)}


def _select_candidate_terms(
    word_counts: DataFrame, base_rate: float, limit: int
) -> set[str]:
    """Select words overrepresented in toxic documents, and stems shared by many such words.

    Among overlapping stems, only the highest-scoring one is kept. A word with too little evidence of its own is
    dropped if a selected stem covers it.
    """
    word = col("entry")
    stem_cols = [
        when(F.length(word) >= size, concat(word.substr(1, size), lit("*")))
        for size in _STEM_LENGTHS
    ]
    stem_counts = (
        word_counts.select(
            explode(array_compact(array(*stem_cols))).alias("entry"),
            _precision().alias("share"),
        )
        .groupBy("entry")
        .agg(F.sum("share").alias("toxic"), F.count("*").alias("words"))
        .selectExpr(
            "entry", "round(toxic, 3) as toxic", "round(words - toxic, 3) as clean"
        )
    )
    ranked = _take_top_entries(
        stem_counts.filter(_precision() >= _MIN_PRECISION),
        _log_likelihood_ratio(base_rate),
        _CONFIDENT_LLR,
        limit,
    )
    stems, ancestor_stems = set(), set()
    for row in sorted(ranked, key=lambda row: (-row.merit, -len(row.entry))):
        prefixes = _extract_wildcard_stems({row.entry.rstrip("*")})
        if row.entry not in ancestor_stems and not stems & prefixes:
            stems.add(row.entry)
            ancestor_stems |= prefixes

    words = _take_top_entries(
        word_counts, _log_likelihood_ratio(base_rate), _MIN_LLR, limit
    )
    return stems | {
        row.entry
        for row in words
        if row.merit >= _CONFIDENT_LLR or not _match_words({row.entry}, stems)
    }


def _extract_distinct_words(text: str) -> set[str]:
    return set(get_normalized_variants(text)[0].split())


def _extract_context_bigrams(suspects: Set[str], text: str) -> set[str]:
    words = get_normalized_variants(text)[0].split()
    matched = _match_words(set(words), suspects)
    return {
        f"{first} {second}"
        for first, second in pairwise(words)
        if first in matched or second in matched
    }


def _count_document_frequencies(
    examples: DataFrame, entries_of: Callable[[str], Set[str]]
) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents that contain each ``entry``.

    A cluster of toxic near-duplicates counts once; otherwise every rare word in it would appear toxic.
    """
    return (
        map_batches(
            examples, partial(_emit_occurrences, entries_of), _OCCURRENCE_SCHEMA
        )
        .groupBy("entry", "toxic_family")
        .agg(F.sum("clean").alias("clean"))
        .groupBy("entry")
        .agg(F.count("toxic_family").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _emit_occurrences(
    entries_of: Callable[[str], Set[str]], batches: Batches
) -> Batches:
    for examples in split_text_batches(batches):
        toxic_entries = []
        cluster_ids = []
        clean_counts = Counter()
        for example in examples.to_pylist():
            entries = entries_of(example["text"])
            if example["label"]:
                toxic_entries += entries
                cluster_ids += [example["family"]] * len(entries)
            else:
                clean_counts.update(entries)
        yield pa.record_batch(
            [toxic_entries, cluster_ids, [0] * len(cluster_ids)], _OCCURRENCE_SCHEMA
        )
        yield pa.record_batch(
            [
                list(clean_counts),
                [None] * len(clean_counts),
                list(clean_counts.values()),
            ],
            _OCCURRENCE_SCHEMA,
        )


def _precision() -> Column:
    return col("toxic") / (col("toxic") + col("clean"))


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of an entry's precision against the base rate, or null if it is no higher."""
    toxic = col("toxic")
    clean = col("clean")
    precision = _precision()
    clean_llr = when(
        clean > 0, clean * log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    return when(precision > base_rate, toxic * log(precision / base_rate) + clean_llr)


def _toxic_posterior(base_rate: float) -> Column:
    """Return the posterior probability that an entry is toxic, rather than occurring in toxic documents by chance."""
    precision = max(_TERM_PRECISION, (1 + base_rate) / 2)
    log_odds = (
        math.log(_PRIOR_ODDS)
        + col("toxic") * math.log(precision / base_rate)
        + col("clean") * math.log((1 - precision) / (1 - base_rate))
    )
    return (1 + tanh(log_odds / 2)) / 2


def _take_top_entries(
    counts: DataFrame, score: Column, min_score: float, limit: int
) -> list[Row]:
    eligible = counts.withColumn("merit", score).filter(col("merit") >= min_score)
    return eligible.orderBy(desc("merit"), "entry").take(limit)


def _tune_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Find the density threshold with the fewest misclassifications, midway between two log-scale histogram bins."""
    buckets = (
        examples.select(
            "label", ToxicityModel(lexicon).assessment()["density"].alias("density")
        )
        .groupBy(floor(log2("density") * 8))
        .agg(
            F.min("density").alias("low"),
            F.max("density").alias("high"),
            F.sum(2 * col("label") - 1).alias("gain"),
        )
        .collect()
    )
    buckets = sorted(
        (bucket for bucket in buckets if bucket.low > 0), key=lambda bucket: -bucket.low
    )
    cumulative_gains = list(accumulate(bucket.gain for bucket in buckets))
    best_index = cumulative_gains.index(max(cumulative_gains))
    lower_bound = buckets[best_index + 1].high if best_index + 1 < len(buckets) else 0.0
    return (buckets[best_index].low + lower_bound) / 2


def fit_corpus_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Fit a model on the corpus's toxicity labels, excluding held-out labels."""
    return fit_toxicity(
        read_table(spark, corpus_dir, "documents"),
        read_training_labels(spark, corpus_dir, "toxic"),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and matched terms, and whether its label was held out."""
    scored = score_toxicity(
        read_table(spark, corpus_dir, "documents"),
        fit_corpus_toxicity_model(spark, corpus_dir),
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_label_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "terms",
    )

"""Document scoring with a masked language model that predicts each word from its left and right context.

A document's pseudo-log-likelihood is the sum, over its words, of the log-probability of the word given the
words around it (Besag, 1975). Training is data-parallel and covers every word of the corpus: each task trains a
replica of the network on its own partition, and Spark averages the replicas' parameters after every round.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from starmart.llm.batches import (
    Batches,
    apply_text_udf,
    map_batches,
    to_struct_array,
    split_text_batches,
)
from starmart.llm.corpus import select_id_and_text, read_table
from starmart.llm.ragged import parent_indices
from starmart.llm.vocabulary import (
    PAD_SYMBOL,
    MAX_VOCAB_SIZE,
    NUM_SYMBOLS,
    Vocabulary,
    count_words,
    materialize_oov_adjustments,
    build_vocabulary_from_counts,
)
from starmart.llm.window_network import (
    WindowNetwork,
    AdagradTrainer,
    build_context_windows,
)
from starmart.scratch import materialize

# Documents are hashed into 64 buckets, and each round trains on the buckets between two consecutive bounds. Short
# early rounds align the hidden units, so that replicas can still be averaged after the longer rounds that follow.
_ROUND_BOUNDS = (0, 1, 8, 64)
# Small partitions are coalesced so that each replica trains on about this many words.
_WORDS_PER_COPY = 500_000

_SCORE_SCHEMA = "struct<n_tokens: long, log_likelihood: double, not_held: array<struct<word: string, n: long>>>"


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A vocabulary and network that are shipped to tasks, plus log-probability adjustments for rarer words.

    The out-of-vocabulary (OOV) adjustments in ``gains`` grow with the corpus, so they stay in a DataFrame.
    """

    vocabulary: Vocabulary
    network: WindowNetwork
    gains: DataFrame


def fit_masked_model(
    docs: DataFrame, epochs: int = 1, max_words: int = MAX_VOCAB_SIZE
) -> MaskedLanguageModel:
    """Train the model on every word of every row for ``epochs`` epochs.

    Every word that occurs more than once keeps its own count. ``max_words`` only limits how many of them are looked
    up in memory rather than through a join. If the corpus has no words, all spellings are equally likely.
    """
    word_counts = count_words(docs)
    vocabulary, n_words = build_vocabulary_from_counts(word_counts, max_words)
    network = WindowNetwork.untrained(NUM_SYMBOLS, vocabulary.class_prior)
    squared_gradients = np.ones_like(network.flat())
    n_buckets = _ROUND_BOUNDS[-1]
    bucket = pmod(xxhash64("doc_id"), lit(n_buckets))
    for start, end in [*pairwise(_ROUND_BOUNDS)] * epochs:
        n_replicas = 1 + n_words * (end - start) // n_buckets // _WORDS_PER_COPY
        texts = (
            select_id_and_text(docs)
            .filter((bucket >= start) & (bucket < end))
            .select("text")
            .coalesce(n_replicas)
        )
        network, squared_gradients = _train_round(
            texts, vocabulary, network, squared_gradients
        )
    return MaskedLanguageModel(
        vocabulary, network, materialize_oov_adjustments(word_counts, vocabulary)
    )


def score_likelihood(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``log_likelihood`` in nats, and per-token ``perplexity``.

    A null text or one without words has log-likelihood 0 and a null perplexity. Rows are scored independently, so
    duplicate rows and null ids are preserved. Empty input returns an empty result.
    """
    score = apply_text_udf(
        partial(_score_texts, model.vocabulary, model.network), _SCORE_SCHEMA
    )
    rows = docs.select("doc_id", score.alias("score")).select("doc_id", "score.*")
    # Ids may be duplicated or null, so add a surrogate key and materialize it to keep its values stable.
    rows = materialize(rows.withColumn("row", monotonically_increasing_id()))
    oov_words = rows.select("row", inline("not_held")).join(model.gains, "word")
    adjustments = oov_words.groupBy("row").agg(
        F.sum(col("n") * col("gain")).alias("gain")
    )
    log_likelihood = col("log_likelihood") + coalesce("gain", lit(0.0))
    scored = rows.join(adjustments, "row", "left").select(
        "doc_id", "n_tokens", log_likelihood.alias("log_likelihood")
    )
    return scored.withColumn(
        "perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
    )


def _score_texts(
    vocabulary: Vocabulary, network: WindowNetwork, texts: pa.Array
) -> pa.Array:
    tokens = vocabulary.tokens(texts)
    class_log_probs = network.log_probabilities(
        build_context_windows(tokens.symbols, tokens.lengths, PAD_SYMBOL),
        tokens.classes,
    )
    log_likelihoods = np.bincount(
        parent_indices(tokens.lengths),
        class_log_probs + tokens.within_class,
        len(texts),
    )
    return to_struct_array(
        n_tokens=tokens.lengths,
        log_likelihood=log_likelihoods.astype(float),
        not_held=tokens.not_held(),
    )


def _train_round(
    texts: DataFrame,
    vocabulary: Vocabulary,
    network: WindowNetwork,
    squares: np.ndarray,
) -> tuple[WindowNetwork, np.ndarray]:
    """Train one replica per partition and average their parameters, weighted by the number of words each saw.

    ``squares`` is Adagrad's squared-gradient accumulator. Only the averages are collected to the driver.
    """
    train = partial(_train_replica, vocabulary, network, squares)
    replicas = map_batches(
        texts, train, "position int, weight float, square float, seen long"
    )
    weighted_means = [
        expr(f"sum(double({name}) * seen) / sum(seen) AS {name}")
        for name in ("weight", "square")
    ]
    averaged = (
        replicas.groupBy("position").agg(*weighted_means).toArrow().sort_by("position")
    )
    if not averaged.num_rows:
        return network, squares
    weights, squares = (
        averaged[name].to_numpy().astype(np.float32) for name in ("weight", "square")
    )
    return network.with_weights(weights), squares


def _train_replica(
    vocabulary: Vocabulary,
    network: WindowNetwork,
    squares: np.ndarray,
    batches: Batches,
) -> Batches:
    trainer = AdagradTrainer(network, squares)
    for docs in split_text_batches(batches):
        tokens = vocabulary.tokens(docs["text"])
        trainer.learn(
            build_context_windows(tokens.symbols, tokens.lengths, PAD_SYMBOL),
            tokens.classes,
        )
    if trainer.seen:
        yield pa.record_batch(
            {
                "position": np.arange(len(squares), dtype=np.int32),
                "weight": trainer.weights,
                "square": trainer.squares,
                "seen": np.full(len(squares), trainer.seen),
            }
        )


def document_likelihoods(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fit a model on the whole corpus and return each document's pseudo-log-likelihood and pseudo-perplexity."""
    docs = read_table(spark, corpus_dir, "documents")
    return score_likelihood(docs, fit_masked_model(docs))

from __future__ import annotations

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import pseudo_likelihood
from starmart.llm.pseudo_likelihood import (
    document_likelihoods,
    fit_masked_model,
    score_likelihood,
)
from starmart.llm.vocabulary import NUM_CLASSES, PAD_SYMBOL, build_vocabulary
from starmart.llm.window_network import WindowNetwork, build_context_windows
from tests.llm.support import (
    EDGE_CASE_ROWS,
    canonicalize_rows,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)


def make_word_pair_text(seed, n_pairs=200):
    """Generate a text of random matching word pairs, such as "q3 a3 q7 a7"."""
    return " ".join(
        f"q{pair_id} a{pair_id}"
        for pair_id in Random(seed).choices(range(12), k=n_pairs)
    )


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pseudo_likelihood, "_WORDS_PER_COPY", 40_000)
        return fit_masked_model(
            make_documents(
                spark, [(n, make_word_pair_text(n)) for n in range(400)]
            ).repartition(4)
        )


def log_probabilities(model, text):
    tokens = model.vocabulary.tokens(pa.array([text]))
    windows = build_context_windows(tokens.symbols, tokens.lengths, PAD_SYMBOL)
    return (
        model.network.log_probabilities(windows, tokens.classes) + tokens.within_class
    )


def test_context_window_excludes_target_word_and_other_documents():
    windows = build_context_windows(np.array([1, 2, 3, 4]), np.array([3, 0, 1]), edge=0)
    assert windows.tolist() == [[0, 0, 2, 3], [0, 1, 3, 0], [1, 2, 0, 0], [0, 0, 0, 0]]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = WindowNetwork.untrained(symbols=5, class_prior=np.zeros(4))
    weights = rng.normal(0, 0.3, len(network.flat()))
    windows = rng.integers(0, 5, (9, 4))
    classes = rng.integers(0, 4, 9)

    def loss(flat_weights):
        return (
            -network.with_weights(flat_weights)
            .log_probabilities(windows, classes)
            .sum()
        )

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.with_weights(weights).gradient(
        windows, classes
    ).flat() == pytest.approx(numerical_gradient, abs=1e-6)


def test_predicts_words_from_left_and_right_context(model):
    probabilities = np.exp(log_probabilities(model, make_word_pair_text(9_999)))
    assert probabilities[0::2].mean() > 0.9 and probabilities[1::2].mean() > 0.9


def test_masked_word_probabilities_sum_to_one(model):
    candidate_log_probs = [
        log_probabilities(model, f"q1 a1 {word} a2 q3")[2]
        for word in model.vocabulary.words.to_pylist()
    ]
    assert 0.97 < np.exp(candidate_log_probs).sum() <= 1


def test_score_sums_word_log_probabilities_and_corruption_increases_perplexity(
    spark, model
):
    # The second and third texts are intentionally corrupted.
    texts = [
        clean_text := make_word_pair_text(9_999),
        " ".join(Random(0).sample(clean_text.split(), 400)),
        "zxq " * 400,
    ]
    scored_rows = (
        score_likelihood(make_documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    expected = [log_probabilities(model, text).sum() for text in texts]
    assert [row.log_likelihood for row in scored_rows] == pytest.approx(expected)
    assert (
        scored_rows[0].perplexity
        < 1.2
        < 24
        < scored_rows[1].perplexity
        < scored_rows[2].perplexity
    )


def test_vocabulary_cutoff_does_not_split_ties_and_preserves_oov_probability(spark):
    docs = make_documents(spark, [(1, "a A a b b"), (2, "c c d")])
    assert build_vocabulary(docs, max_words=9)[0].words.to_pylist() == ["a", "b", "c"]
    vocabulary, n_words = build_vocabulary(docs, max_words=2)
    assert (vocabulary.words.to_pylist(), n_words) == (["a"], 8)
    assert np.exp(vocabulary.class_prior + vocabulary.unlisted).sum() == pytest.approx(
        (1 + NUM_CLASSES) / (8 + NUM_CLASSES)
    )
    untrained_model = fit_masked_model(docs, epochs=0, max_words=2)
    scored_rows = (
        score_likelihood(make_documents(spark, enumerate("abc")), untrained_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        math.exp(row.log_likelihood) * (8 + NUM_CLASSES) for row in scored_rows
    ] == pytest.approx([3, 2, 2])


def test_scores_are_independent_of_in_memory_vocabulary_size(strained):
    rows = [*EDGE_CASE_ROWS[:-1], *((n, generate_text(n, 80)) for n in range(10, 40))]
    train_docs = make_documents(strained, rows).coalesce(2)
    eval_docs = make_documents(strained, [*rows, (8, "zxq sk zxq")])
    small_model, full_model = (
        fit_masked_model(train_docs, max_words=max_words) for max_words in (5, 10_000)
    )
    actual, expected = (
        score_likelihood(eval_docs, model).orderBy("doc_id", "log_likelihood").collect()
        for model in (small_model, full_model)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and len(
        actual
    ) == len(rows) + 1
    assert [row.log_likelihood for row in actual] == pytest.approx(
        [row.log_likelihood for row in expected]
    )
    assert (
        len(small_model.vocabulary.words) + small_model.gains.count()
        == len(full_model.vocabulary.words)
        > 5
        >= len(small_model.vocabulary.words)
    )


def test_fits_and_scores_edge_case_rows(strained):
    docs = make_edge_case_documents(strained)
    scored_rows = score_likelihood(docs, fit_masked_model(docs)).collect()
    word_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert canonicalize_rows(row[:2] for row in scored_rows) == canonicalize_rows(
        word_counts
    )
    for _, n_tokens, log_likelihood, perplexity in scored_rows:
        assert (
            1 < perplexity < math.inf
            if n_tokens
            else (log_likelihood, perplexity) == (0, None)
        )


def test_model_fit_on_empty_input_can_score(spark):
    empty_df = make_documents(spark, [])
    empty_model = fit_masked_model(empty_df)
    assert score_likelihood(empty_df, empty_model).count() == 0
    assert log_probabilities(empty_model, "ab") == pytest.approx(
        [-math.log(NUM_CLASSES * 256**3)]
    )


def test_outperforms_unigram_baseline_on_sample_corpus(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    vocabulary, n_words = build_vocabulary(make_documents(spark, rows))
    tokens = vocabulary.tokens(pa.array([text for _, text in rows]))
    unigram_log_likelihood = (
        vocabulary.class_prior[tokens.classes] + tokens.within_class
    ).sum()
    scores = document_likelihoods(spark, sample_dir).toPandas()
    assert (len(scores), scores.n_tokens.sum()) == (len(rows), n_words)
    assert scores.log_likelihood.sum() > unigram_log_likelihood + 0.15 * n_words

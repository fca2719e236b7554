from __future__ import annotations

from itertools import product
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.languages import (
    document_languages,
    fit_languages,
    identify_languages,
    filter_by_language,
)
from starmart.llm.viterbi import viterbi_decode
from tests.llm.support import (
    LONG_TEXT,
    canonicalize_rows,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import create_df


def make_language_documents(spark, rows):
    return with_conflicting_columns(create_df(spark, "lang string, text string", rows))


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (language, generate_text(n, 400, language))
        for n, language in enumerate(["north", "north", "south", "east"] * 5)
    ]
    return fit_languages(
        make_language_documents(
            spark,
            [*examples, (None, "unlabelled"), ("und", "unclear"), ("north", None)],
        )
    )


def finding(spark, model, text):
    return identify_languages(make_documents(spark, [(1, text)]), model).first()


@settings(max_examples=200, deadline=None, database=None)
@given(
    lengths=st.lists(st.integers(0, 6), min_size=1, max_size=4),
    penalty=st.integers(0, 6),
    seed=st.integers(0, 999),
)
def test_viterbi_finds_optimal_path(lengths, penalty, seed):
    rng = np.random.default_rng(seed)
    scores = -rng.integers(0, 8, (5, 3)).astype(np.float32)
    codes = rng.integers(0, 5, sum(lengths))
    scores[0, 1:] = -np.inf
    decoded = viterbi_decode(
        scores, codes, np.array(lengths), penalty, stretch=1 + seed % 7
    )

    def score_path(sequence, path):
        return scores[sequence, np.array(path, int)].sum() - penalty * np.count_nonzero(
            np.diff(path)
        )

    for sequence, path in zip(
        *(np.split(values, np.cumsum(lengths)[:-1]) for values in (codes, decoded))
    ):
        assert np.array_equal(
            path, viterbi_decode(scores, sequence, np.array([len(sequence)]), penalty)
        )
        assert score_path(sequence, path) == max(
            score_path(sequence, candidate)
            for candidate in product(range(3), repeat=len(sequence))
        )


def test_splits_mixed_text_into_language_spans(spark, model):
    segments = [
        ("north", generate_text(90, 40)),
        ("south", generate_text(91, 12, "south").upper()),
        ("east", "жида"),
        ("und", "漢字"),
    ]
    text = (
        "\N{GRINNING FACE} 1. " + ",\n".join(segment for _, segment in segments) + "!"
    )
    prediction = finding(spark, model, text)
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    letter_counts = [len(segment.replace(" ", "")) for _, segment in segments]
    assert (prediction.lang, prediction.score) == (
        "north",
        pytest.approx(letter_counts[0] / sum(letter_counts)),
    )


def test_switch_penalty_suppresses_single_syllable_span(spark, model):
    assert [
        span.lang
        for span in finding(
            spark, model, f"{generate_text(1, 9)} ma {generate_text(2, 9)}"
        ).spans
    ] == ["north"]


def test_tie_resolves_to_more_frequent_language(spark, model):
    prediction = finding(spark, model, "жидалю vinald")
    assert (prediction.lang, [span.lang for span in prediction.spans]) == (
        "north",
        ["east", "north"],
    )


def test_long_text_is_not_truncated(spark, model):
    last_span = finding(
        spark, model, f"{LONG_TEXT} {generate_text(1, 10, 'south')}"
    ).spans[-1]
    assert (last_span.start, last_span.lang) == (len(LONG_TEXT) + 1, "south")


def test_texts_without_known_letters_score_zero(spark, model):
    docs = make_documents(
        spark, enumerate([None, "", "12 ... \N{COMBINING ACUTE ACCENT}", "漢字"])
    )
    expected = [(0, "und", 0.0), (1, "und", 0.0), (2, "und", 0.0), (3, "north", 0.0)]
    assert (
        model.languages[0] == "north"
        and canonicalize_rows(identify_languages(docs, model).drop("spans")) == expected
    )
    assert (
        filter_by_language(docs, model).count()
        == identify_languages(docs.limit(0), model).count()
        == 0
    )


def test_rejects_unknown_language_in_known_script(spark, model):
    # Synthetic data: gibberish in both scripts, plus a language absent from the training set.
    rng = Random(0)
    alphabets = [
        ascii_lowercase,
        "жидалюбощуфяцыше",
        ["ko", "hu", "ne", "ri", "so", "ve", "dy"],
    ]
    unknown_texts = [
        " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(60))
        for alphabet in alphabets
    ]
    known_texts = [
        generate_text(95, n_words, language)
        for language in model.languages
        for n_words in (3, 60)
    ]
    filtered_df = filter_by_language(
        make_documents(spark, enumerate(known_texts + unknown_texts)), model
    )
    assert canonicalize_rows(filtered_df) == canonicalize_rows(enumerate(known_texts))
    assert [
        span.lang
        for span in finding(
            spark, model, f"{generate_text(96, 60)} {unknown_texts[0]}"
        ).spans
    ] == ["north", "und"]


def test_filters_edge_cases_by_per_row_language(spark, model):
    docs = make_edge_case_documents(spark).where(
        "doc_id is null or doc_id between 5 and 6"
    )
    filtered_df = filter_by_language(docs, model, wanted=["north"])
    assert filtered_df.columns == docs.columns and canonicalize_rows(
        filtered_df.select("doc_id")
    ) == [(5,), (5,), (6,), (None,)]


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_languages(make_language_documents(spark, []))
    prediction = finding(spark, empty_model, "some words")
    assert (prediction.lang, prediction.score) == ("und", 0)
    assert canonicalize_rows(
        filter_by_language(
            make_documents(spark, enumerate(["some words", "123", None])), empty_model
        )
    ) == [(0, "some words")]


def test_fit_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_languages(
            make_language_documents(spark, [(language, "text") for language in "abc"]),
            max_languages=2,
        )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions = document_languages(spark, sample_dir).drop("spans").toPandas()
    predictions = predictions.merge(
        read_sample_table(sample_dir, "documents").to_pandas(), how="right"
    )
    assert (
        predictions.score.between(0, 1).all()
        and (predictions.lang_pred == predictions.lang)[predictions.held_out].mean()
        > 0.99
    )

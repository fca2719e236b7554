"""Tests for lexicon matching and toxicity scoring. All toxic terms here are made up."""

from __future__ import annotations

from pathlib import Path

import pytest

from starmart.llm.lexicon import Lexicon, get_normalized_variants
from starmart.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    toxicity_scores,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    canonicalize_rows,
    make_documents,
    make_labels,
    make_edge_case_documents,
    generate_text,
    read_sample_table,
)
from tests.support import get_physical_plan

LEXICON = Lexicon(
    {"slobbit": 1.0, "mud toad": 2.0, "grunk*": 0.5, "oas": 1.0},
    exceptions=["slobbit cheese", "the lesser mud toad"],
)


@pytest.mark.parametrize(
    "disguised",
    [
        "SLOBBIT!!",
        "5l0bb17",
        "s1obbit",
        "$lobb!t.",
        "slobbit$$$",
        "sl\N{CYRILLIC SMALL LETTER O}bb\N{GREEK SMALL LETTER IOTA}t",
        "slob\N{ZERO WIDTH SPACE}bit",
        "\N{FULLWIDTH LATIN SMALL LETTER S}\N{MATHEMATICAL BOLD SMALL L}obbit",
    ],
)
def test_obfuscated_term_matches_once(disguised):
    assert LEXICON.search(f"you {disguised} you") == ({"slobbit": 1}, 3)


def test_numbers_and_substrings_do_not_match():
    assert LEXICON.search("045 unslobbit slobbits boast") == ({}, 4)
    assert get_normalized_variants("Room 101, ça va") == ["room 101 ça va"]


def test_counts_phrases_stems_and_adjacent_terms():
    counts, _ = LEXICON.search("Mud,\ntoad grunk grunkish slobbit slobbit")
    assert counts == {"mud toad": 1, "grunk*": 2, "slobbit": 2}


def test_counts_only_longest_match():
    counts, _ = Lexicon({"grunk*": 1, "grunkle": 2, "mud": 1, "mud toad": 3}).search(
        "grunkle grunkles mud toad mud"
    )
    assert counts == {"grunkle": 1, "grunk*": 1, "mud toad": 1, "mud": 1}


def test_exception_phrase_suppresses_only_contained_matches():
    counts, _ = LEXICON.search(
        "slobbit slobbit cheese, the lesser mud toad and a mud toad"
    )
    assert counts == {"slobbit": 1, "mud toad": 1}


def test_toxicity_is_normalized_by_document_length(spark):
    texts = [
        f"mud toad {generate_text(1, 98)}",
        f"mud toad {generate_text(1, 898)}",
        f"{LONG_TEXT} oas",
    ]
    docs = make_documents(spark, enumerate(texts, start=1))
    scores_by_id = {
        row.doc_id: row
        for row in score_toxicity(
            docs, ToxicityModel(LEXICON, threshold=0.002)
        ).collect()
    }
    assert (
        scores_by_id[1].density,
        scores_by_id[2].density,
        scores_by_id[2].score,
    ) == pytest.approx((0.01, 0.002, 0.5))
    assert scores_by_id[3].terms == ["oas"]


def test_edge_case_rows_score_zero_and_are_retained(spark):
    docs = make_edge_case_documents(spark)
    model = ToxicityModel(LEXICON)
    assert canonicalize_rows(score_toxicity(docs, model)) == canonicalize_rows(
        (doc_id, 0.0, 0.0, []) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert canonicalize_rows(drop_toxic(docs, model)) == canonicalize_rows(docs)
    assert "Exchange" not in get_physical_plan(drop_toxic(docs, model))
    assert score_toxicity(make_documents(spark, []), model).count() == 0


def test_learns_terms_stems_and_exceptions_without_overfitting_to_duplicates(spark):
    def make_injected_term(n):
        suffix = "".join(chr(ord("k") + int(digit)) for digit in str(n)[::-1])
        return {
            0: "slobbit",
            1: "grunkle",
            2: f"grunk{suffix}",
            3: "slobbit cheese",
        }.get(n % 16, "")

    rows = [
        (
            n,
            f"{generate_text(n, 20)} {make_injected_term(n)} {generate_text(-n - 1_000, 20)}",
        )
        for n in range(240)
    ]
    duplicates = [
        (n, f"bystander slobbit {generate_text(1, 30)}")
        for n in range(1_600, 2_400, 16)
    ]
    labels = [(n, int(n % 16 < 3)) for n, _ in rows + duplicates]
    docs = make_documents(spark, [*rows, *duplicates, (None, "x"), (999, None)])
    model = fit_toxicity(docs, make_labels(spark, [*labels, (999, 1)]))
    assert set(model.lexicon.weights) == {"slobbit", "grunkle", "grunk*"}
    assert "slobbit cheese" in model.lexicon.exceptions

    unseen_texts = [
        f"{generate_text(7_000, 30)} {term}"
        for term in ("5lobbit", "grunkery", "slobbit cheese", "bystander")
    ]
    assert canonicalize_rows(
        drop_toxic(make_documents(spark, enumerate(unseen_texts)), model).select(
            "doc_id"
        )
    ) == [(2,), (3,)]


@pytest.mark.parametrize("marks", [[], [(4, 0), (5, 0)], [(4, 1), (5, 0), (6, None)]])
def test_insufficient_labels_produce_empty_lexicon(spark, marks):
    assert (
        fit_toxicity(
            make_edge_case_documents(spark), make_labels(spark, marks)
        ).lexicon.weights
        == {}
    )


def test_held_out_recall_and_false_positive_rate_on_sample_corpus(spark, sample_dir):
    corpus_dir = str(Path(sample_dir).with_name("sf0.1"))
    scores = toxicity_scores(spark, corpus_dir).toPandas()
    assert (
        len(scores) == read_sample_table(corpus_dir, "documents").num_rows
        and scores.score.between(0, 1).all()
    )
    held_out = scores[scores.held_out].merge(
        read_sample_table(corpus_dir, "labels").to_pandas()
    )
    positive_rate_by_label = held_out.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.005

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from starmart.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from starmart.llm.discriminant import (
    fit_discriminant,
    quality_scores,
    score_quality,
    build_quality_features,
)
from starmart.llm.quality_rules import (
    apply_rules,
    fit_rejection_rules,
    quality_verdicts,
)
from starmart.llm.text_statistics import compute_text_statistics
from starmart.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    canonicalize_rows,
    make_documents,
    make_labels,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    read_sample_table,
)
from tests.support import create_df, get_physical_plan

BASE_COUNTS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def odd_statistics(spark):
    return materialize(compute_text_statistics(make_edge_case_documents(spark)))


@pytest.fixture(scope="module")
def graded(spark):
    """Return text statistics and quality labels for documents, a quarter of which are intentionally corrupted."""
    corruptions = {0: str.upper, 1: lambda text: text.replace(" ", " | ")}
    rows = [
        (n, corruptions.get(n % 8, str)(generate_text(n, 30 + n % 50)))
        for n in range(240)
    ]
    return materialize(
        compute_text_statistics(make_documents(spark, rows))
    ), make_labels(spark, [(n, int(n % 8 > 1)) for n in range(240)])


def test_base_counts_match_reference(either_session):
    rng, fragments = Random(0), [
        "a ",
        "a ",
        "a\n",
        "b ",
        "a\t\x0b",
        "\n",
        "é\N{NO-BREAK SPACE}#",
        "\r\n",
        "\x85 ",
    ]
    repetitive_rows = [
        (n, "".join(rng.choices(fragments[: 4 + n % 6], k=n % 70)))
        for n in range(100, 400)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *repetitive_rows,
        (8, "w " * 8),
        (9, "w " * 9),
        (10, "x y " * 40_000),
    ]
    stats_df = compute_text_statistics(make_documents(either_session, rows))
    assert canonicalize_rows(stats_df.select(*BASE_COUNTS)) == canonicalize_rows(
        reference_counts(*row) for row in rows
    )


def test_additional_statistics_match_hand_computed_values(spark):
    row = compute_text_statistics(
        make_documents(spark, [(1, "Ünd so so,\n\nso so 42 WORDS!")])
    ).first()
    assert (row.n_distinct_words, row.n_short_words, row.n_stutters, row.n_lines) == (
        5,
        6,
        1,
        2,
    )
    assert (row.n_capitals, row.n_digits, row.n_punctuation, row.line_length) == (
        6,
        2,
        2,
        3.5,
    )


def test_rule_filter_computes_statistics_once_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    stats_df = compute_text_statistics(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = get_physical_plan(
        apply_rules(stats_df, [Rule((Condition("symbol_share", True, 0.1),))]).where(
            "kept"
        )
    )
    assert plan.count("split(") == 1
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas", "Exchange")
        if operator in plan
    ]


def test_scores_match_regularized_discriminant_formula(graded):
    stats_df, labels_df = graded
    examples = (
        build_quality_features(stats_df)
        .join(labels_df, "doc_id")
        .orderBy("doc_id")
        .toPandas()
    )
    features = examples.drop(columns=["doc_id", "label"]).to_numpy()
    is_good = examples.label.to_numpy() == 1
    class_cov = {
        label: np.cov(features[is_good == label].T, bias=True)
        for label in (False, True)
    }
    pooled_cov = (
        is_good.mean() * class_cov[True] + (1 - is_good.mean()) * class_cov[False]
    )

    def log_density(label):
        covariance = 0.7 * (0.8 * class_cov[label] + 0.2 * pooled_cov) + 0.3 * np.diag(
            pooled_cov.diagonal().clip(min=1e-3)
        )
        centred = features - features[is_good == label].mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        return (
            np.log((is_good == label).sum() + 1)
            - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )

    scored_df = score_quality(
        stats_df, fit_discriminant(stats_df, labels_df, pooling=0.2, shrinkage=0.3)
    )
    actual = scored_df.orderBy("doc_id").toPandas()
    assert actual.log_odds.to_numpy() == pytest.approx(
        log_density(True) - log_density(False), rel=1e-6
    )
    assert ((actual.score > 0.5) == is_good).all()


def test_scores_edge_case_rows_with_one_example_per_class(spark, odd_statistics):
    model = fit_discriminant(odd_statistics, make_labels(spark, "1,0\n4,1\n6,\n,1"))
    scores = [row.score for row in score_quality(odd_statistics, model).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(2, 1), (4, 1)], 0.75)])
def test_missing_class_falls_back_to_smoothed_prior(
    spark, odd_statistics, marks, score
):
    scored_df = score_quality(
        odd_statistics, fit_discriminant(odd_statistics, make_labels(spark, marks))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * len(EDGE_CASE_ROWS)
    )


def test_learns_conjunction_and_second_rule_from_noisy_labels():
    def get_true_labels(rows):
        return (rows["x"] > 0.6) & (rows["y"] <= 0.5) | (rows["z"] > 0.9)

    rng = np.random.default_rng(0)
    train_rows, test_rows = np.rec.fromarrays(
        rng.random((4, 2, 4_000)), names="x,y,z,noise"
    )
    rules = learn_rules(
        train_rows, get_true_labels(train_rows) ^ (rng.random(len(train_rows)) < 0.03)
    )
    rule_features = [
        sorted(condition.statistic for condition in rule.conditions)
        for rule in rules[:2]
    ]
    assert sorted(rule_features) == [["x", "y"], ["z"]]
    assert (
        np.any([rule.covers(test_rows) for rule in rules], axis=0)
        == get_true_labels(test_rows)
    ).mean() > 0.99


def test_first_matching_rule_is_returned_as_sql_predicate(spark):
    rules = [
        Rule((Condition("x", True, 1.0), Condition("y", False, 2e-05))),
        Rule((Condition("x", True, 0.5),)),
    ]
    df = create_df(spark, "x double, y double", "2,0\n2,1\n1,0\n0.5,0")
    assert [row[0] for row in df.select(first_matching_rule(rules)).collect()] == [
        str(rules[0]),
        "x > 0.5",
        "x > 0.5",
        None,
    ]
    assert canonicalize_rows(df.where(str(rules[0]))) == [(2.0, 0.0)]


def test_rules_fit_on_bounded_sample_classify_all_documents(graded):
    stats_df, labels_df = graded
    classified_df = apply_rules(
        stats_df, fit_rejection_rules(stats_df, labels_df, max_examples=120)
    ).join(labels_df, "doc_id")
    assert classified_df.where(col("kept") != (col("label") == 1)).count() == 0


def test_only_base_rules_apply_without_labels(spark, odd_statistics):
    rules = fit_rejection_rules(odd_statistics, make_labels(spark, []))
    classified_df = apply_rules(odd_statistics, rules).select(
        "doc_id", "base_failed", "kept", "rejected_by"
    )
    too_short_flags = [
        (doc_id, len(WORD_PATTERN.findall(text or "")) < 20)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert canonicalize_rows(classified_df) == canonicalize_rows(
        (doc_id, is_short, not is_short, None) for doc_id, is_short in too_short_flags
    )


def test_empty_input_returns_no_scores_or_rule_results(spark):
    stats_df = compute_text_statistics(make_documents(spark, []))
    labels_df = make_labels(spark, "1,1")
    assert score_quality(stats_df, fit_discriminant(stats_df, labels_df)).count() == 0
    assert apply_rules(stats_df, fit_rejection_rules(stats_df, labels_df)).count() == 0


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    classified_df = quality_verdicts(spark, sample_dir)
    assert canonicalize_rows(classified_df.select(*BASE_COUNTS)) == canonicalize_rows(
        reference_counts(*row) for row in read_sample_rows(sample_dir)
    )

    held_out = (
        quality_scores(spark, sample_dir)
        .where("held_out")
        .join(classified_df, "doc_id")
        .toPandas()
    )
    held_out = held_out.merge(read_sample_table(sample_dir, "labels").to_pandas())
    assert (held_out.predicted == held_out.quality).mean() > 0.97
    assert (held_out.kept == held_out.quality)[~held_out.base_failed].mean() > 0.97
    assert not held_out.kept[held_out.base_failed].any()

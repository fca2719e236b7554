"""Rule-based document quality filtering: two fixed rules, then a decision list learned from labelled documents.

Statistics and rules are evaluated as built-in Spark expressions, so the executors run no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from starmart.llm.corpus import (
    MAX_EXAMPLES,
    sample_labelled_rows,
    read_table,
    read_training_labels,
)
from starmart.llm.decision_lists import Rule, first_matching_rule, learn_rules
from starmart.llm.text_statistics import RATIOS, compute_text_statistics
from starmart.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_RULE_FEATURES = (*RATIOS, "n_words")


def fails_base_rules() -> Column:
    """Return a predicate that is true if a document is too short or contains too much repeated text."""
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def fit_rejection_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules that predict ``label`` 0 from at most ``max_examples`` rows of ``compute_text_statistics``.

    Only rows that pass the base rules are used for training, and null and conflicting labels are ignored. No rules
    are returned unless both classes are present.
    """
    sample = sample_labelled_rows(
        statistics.filter(~fails_base_rules()), labels, max_examples
    )
    # Deduplicate by id so that at most max_examples rows are collected to the driver.
    rows = sorted(
        sample.groupBy("doc_id", "label").agg(F.min(struct(*_RULE_FEATURES))).collect()
    )
    examples = np.array(
        [tuple(features) for _, _, features in rows],
        [(name, float) for name in _RULE_FEATURES],
    )
    return learn_rules(examples, np.array([label == 0 for _, label, _ in rows], bool))


def apply_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate the rules and add the ``base_failed``, ``kept`` and ``rejected_by`` columns.

    ``rejected_by`` is the first matching learned rule, and is only set for rows that pass the base rules. Null and
    empty texts have no words, so they fail the base rules. Rows are evaluated independently, so duplicate rows and
    null ids are preserved. Empty input returns an empty result.
    """
    flagged = statistics.withColumn("base_failed", fails_base_rules())
    rejected_by = when(~col("base_failed"), first_matching_rule(rules))
    return flagged.withColumns(
        {"kept": ~col("base_failed") & rejected_by.isNull(), "rejected_by": rejected_by}
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it passes the rules, and any learned rule that rejects it."""
    statistics = materialize(
        compute_text_statistics(read_table(spark, corpus_dir, "documents"))
    )
    flagged = apply_rules(
        statistics,
        fit_rejection_rules(
            statistics, read_training_labels(spark, corpus_dir, "quality")
        ),
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return flagged.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")

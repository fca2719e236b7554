"""Learn a decision list of threshold rules by sequential covering with reduced-error pruning.

Each rule is grown on two thirds of the examples not covered by earlier rules, adding one condition at a time by
FOIL information gain, and then pruned on the remaining third (Fürnkranz and Widmer, 1994; Cohen, 1995).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

MAX_RULES = 24
MAX_CONDITIONS = 4

# Minimum number of positive examples a rule must cover, and minimum precision it must reach, to be accepted.
_MIN_SUPPORT = 2
_MIN_PRECISION = 0.7


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"

    def test(self, value: Column | np.ndarray) -> Column | np.ndarray:
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string form is a Spark SQL predicate."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def column(self) -> Column:
        return reduce(
            and_,
            (condition.test(col(condition.statistic)) for condition in self.conditions),
        )

    def covers(self, examples: np.ndarray) -> np.ndarray:
        return reduce(
            and_,
            (
                condition.test(examples[condition.statistic])
                for condition in self.conditions
            ),
        )


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null if none matches."""
    base_case = when(lit(False), lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(rule.column(), str(rule)), rules, base_case
    )


def learn_rules(
    examples: np.ndarray, is_positive: np.ndarray, max_rules: int = MAX_RULES
) -> list[Rule]:
    """Learn rules that cover the positive rows of a structured array. Ties between features go to the first."""
    rules: list[Rule] = []
    while len(rules) < max_rules and is_positive.sum() >= _MIN_SUPPORT:
        prune_mask = (
            np.where(is_positive, is_positive.cumsum(), (~is_positive).cumsum()) % 3
            == 0
        )
        conditions = _grow_rule(examples[~prune_mask], is_positive[~prune_mask])
        if not conditions:
            break
        rule = _prune_rule(conditions, examples[prune_mask], is_positive[prune_mask])
        covered = rule.covers(examples)
        if is_positive[covered].sum() < max(
            _MIN_SUPPORT, _MIN_PRECISION * covered.sum()
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
        is_positive = is_positive[~covered]
    return rules


def _grow_rule(examples: np.ndarray, is_positive: np.ndarray) -> list[Condition]:
    conditions: list[Condition] = []
    while len(conditions) < MAX_CONDITIONS and not is_positive.all():
        splits = (
            _find_best_split(examples[name], is_positive, name)
            for name in examples.dtype.names
        )
        (gain, _), condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.test(examples[condition.statistic])
        examples, is_positive = examples[covered], is_positive[covered]
    return conditions


def _find_best_split(
    values: np.ndarray, is_positive: np.ndarray, name: str
) -> tuple[tuple[float, float], Condition | None]:
    """Return ``((gain, margin), condition)`` for a feature's best split. The normalised margin breaks ties."""
    levels, level_idx = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return (0.0, 0.0), None
    n_below = np.bincount(level_idx).cumsum()[:-1]
    n_pos_below = np.bincount(level_idx, is_positive).cumsum()[:-1]
    n_covered = np.stack([n_below, len(values) - n_below])
    n_pos = np.stack([n_pos_below, is_positive.sum() - n_pos_below])
    gains = n_pos * np.log2(np.maximum(n_pos, 1) / n_covered / is_positive.mean())
    above, split_idx = np.unravel_index(gains.argmax(), gains.shape)
    low, high = levels[split_idx : split_idx + 2].tolist()
    return (gains[above, split_idx], (high - low) / values.std()), Condition(
        name, bool(above), _pick_round_threshold(low, high)
    )


def _pick_round_threshold(low: float, high: float) -> float:
    """Pick a threshold with few significant digits from the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(
    conditions: list[Condition], examples: np.ndarray, is_positive: np.ndarray
) -> Rule:
    """Return the shortest rule prefix with the fewest errors on the held-out pruning set."""
    prefixes = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    return min(prefixes, key=lambda rule: (rule.covers(examples) != is_positive).sum())

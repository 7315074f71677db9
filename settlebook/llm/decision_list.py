"""Ordered threshold rules, learned by sequential covering and applied as one ``CASE`` expression.

Implements incremental reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995). Each rule
is grown on two thirds of the examples, one threshold at a time, and pruned on the other third.
The examples it covers are removed, and the next rule is learned from the remainder.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Values = TypeVar("Values", np.ndarray, Column)
Examples = Mapping[str, np.ndarray]

_FOLDS = 3
# Limit rule length to keep rules human-readable.
_MAX_CONDITIONS = 5
# Significance threshold for a difference in precision, in standard errors.
_STANDARD_ERRORS = 2


@dataclass(frozen=True)
class Condition:
    """The predicate ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Mapping[str, Values]) -> Values:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that can be evaluated on NumPy arrays or Spark columns."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics: Mapping[str, Values]) -> Values:
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Return the first matching rule as a string, or null if no rule matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def learn_rules(
    examples: Examples,
    is_target: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that cover the target examples. Returns no rules unless both classes are present.

    A rule must cover at least ``min_support`` targets and reach ``min_precision`` both overall
    and on the holdout fold. Learning stops when no holdout fold validates another rule.
    The examples should be shuffled.
    """
    rules: list[Rule] = []
    while rule := _find_next_rule(examples, is_target, min_precision, min_support):
        rules.append(rule)
        examples, is_target = _subset(examples, is_target, ~rule.holds(examples))
    return rules


def _subset(
    examples: Examples, is_target: np.ndarray, mask: np.ndarray
) -> tuple[Examples, np.ndarray]:
    return {name: values[mask] for name, values in examples.items()}, is_target[mask]


def _find_next_rule(
    examples: Examples, is_target: np.ndarray, min_precision: float, min_support: int
) -> Rule | None:
    """Return the validated rule with the highest lower confidence bound on precision.

    Each condition counts as one false positive, which penalizes longer rules.
    """
    scores = {}
    for rule, holdout_mask in _generate_pruned_rules(examples, is_target):
        covered = rule.holds(examples)
        labels = is_target[covered]
        holdout_labels = is_target[covered & holdout_mask]
        is_validated = (
            holdout_labels.size
            and min(labels.mean(), holdout_labels.mean()) >= min_precision
        )
        if is_validated and labels.sum() >= min_support:
            precision = labels.sum() / (labels.size + len(rule.conditions))
            scores[rule] = precision - _STANDARD_ERRORS * math.sqrt(
                precision * (1 - precision) / labels.size
            )
    return max(scores, key=scores.get, default=None)


def _generate_pruned_rules(
    examples: Examples, is_target: np.ndarray
) -> Iterator[tuple[Rule, np.ndarray]]:
    """Yield a pruned rule and its holdout mask for each fold and candidate first condition."""
    rank_in_class = np.where(is_target, is_target.cumsum(), (~is_target).cumsum())
    for fold in range(_FOLDS):
        holdout_mask = rank_in_class % _FOLDS == fold
        grow_set, prune_set = (
            _subset(examples, is_target, mask) for mask in (~holdout_mask, holdout_mask)
        )
        for first_condition in _rank_splits(*grow_set):
            yield _prune_rule(
                _grow_rule(first_condition, *grow_set), *prune_set
            ), holdout_mask


def _grow_rule(
    first_condition: Condition, examples: Examples, is_target: np.ndarray
) -> list[Condition]:
    """Greedily add conditions until no split gains information or the length limit is reached."""
    conditions = [first_condition]
    while True:
        examples, is_target = _subset(
            examples, is_target, conditions[-1].holds(examples)
        )
        splits = _rank_splits(examples, is_target)
        if not splits or len(conditions) == _MAX_CONDITIONS:
            return conditions
        conditions.append(splits[0])


def _rank_splits(examples: Examples, is_target: np.ndarray) -> list[Condition]:
    """Return each statistic's best splits with positive information gain, highest gain first."""
    if is_target.all() or not is_target.any():
        return []
    splits = [
        split
        for name, values in examples.items()
        for split in _find_best_splits(name, values, is_target)
    ]
    return [
        condition
        for gain, condition in sorted(splits, key=lambda split: -split[0])
        if gain > 0
    ]


def _find_best_splits(
    name: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[float, Condition]]:
    """Find the upper and lower bounds on one statistic that maximize information gain."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    count_below = np.bincount(value_indices).cumsum()[:-1]
    positives_below = np.bincount(value_indices, weights=is_target).cumsum()[:-1]
    counts_by_side = {
        False: (positives_below, count_below),
        True: (is_target.sum() - positives_below, len(values) - count_below),
    }
    splits = []
    for above, (positives, count) in counts_by_side.items():
        gains = positives * np.log2(np.maximum(positives, 1) / count / is_target.mean())
        best = gains.argmax()
        # The midpoint of two adjacent floats can round up to the larger one.
        threshold = min(
            unique_values[best : best + 2].mean(),
            np.nextafter(unique_values[best + 1], -np.inf),
        )
        splits.append((float(gains[best]), Condition(name, above, float(threshold))))
    return splits


def _prune_rule(
    conditions: Sequence[Condition], examples: Examples, is_target: np.ndarray
) -> Rule:
    """Remove conditions in reverse order unless that significantly lowers holdout precision."""

    def estimate_precision(rule_conditions: Sequence[Condition]) -> tuple[float, float]:
        labels = is_target[Rule(tuple(rule_conditions)).holds(examples)]
        precision = (labels.sum() + 1) / (labels.size + 2)
        return precision, precision * (1 - precision) / (labels.size + 2)

    retained = list(conditions)
    for condition in reversed(conditions):
        if others := [other for other in retained if other != condition]:
            (full, full_variance), (pruned, pruned_variance) = estimate_precision(
                retained
            ), estimate_precision(others)
            if pruned >= full - _STANDARD_ERRORS * math.sqrt(
                full_variance + pruned_variance
            ):
                retained = others
    return Rule(tuple(retained))

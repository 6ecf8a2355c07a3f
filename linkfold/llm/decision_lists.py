"""Decision lists of threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the examples by FOIL's information gain and pruned on the other
third, as in Cohen, "Fast Effective Rule Induction" (1995). The examples that it covers are then
removed and the next rule is learned from the rest.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on ``features``, a mapping of NumPy arrays or Spark columns."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping):
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_decision_list(
    examples: Examples, target: np.ndarray, min_support: int = 2
) -> list[Rule]:
    """Learn an ordered list of rules that match the positive examples marked by ``target``.

    Learning stops at the first rule that covers fewer than ``min_support`` positives or has a
    precision of 50% or less.
    """
    rules = []
    remaining = np.ones(len(target), bool)
    while (target & remaining).any():
        # Stratify the grow/prune split, so that a rare class is present in both sets.
        rank_in_class = np.where(
            target, np.cumsum(remaining & target), np.cumsum(remaining & ~target)
        )
        conditions = _grow_rule(examples, target, remaining & (rank_in_class % 3 != 0))
        if not conditions:
            break
        rule = _prune_rule(
            conditions, examples, target, remaining & (rank_in_class % 3 == 0)
        )
        covered = remaining & rule.holds(examples)
        true_positives = np.count_nonzero(covered & target)
        if true_positives < min_support or 2 * true_positives <= np.count_nonzero(
            covered
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _grow_rule(
    examples: Examples, target: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    conditions = []
    while (covered & ~target).any():
        candidates = [
            candidate
            for name, values in examples.items()
            for candidate in _find_best_splits(name, values[covered], target[covered])
        ]
        if not candidates:
            break
        conditions.append(max(candidates, key=operator.itemgetter(0, 1))[2])
        covered = covered & conditions[-1].holds(examples)
    return conditions


def _find_best_splits(name: str, values: np.ndarray, target: np.ndarray):
    """Yield (gain, margin, condition) for each direction's best threshold, if its gain is positive."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return
    positives_below = np.cumsum(np.bincount(value_indices, target))[:-1]
    rows_below = np.cumsum(np.bincount(value_indices))[:-1]
    for above in (False, True):
        true_positives = target.sum() - positives_below if above else positives_below
        n_covered = len(target) - rows_below if above else rows_below
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / n_covered / target.mean()
        )
        best_split = np.argmax(gains)
        if gains[best_split] > 0:
            low, high = unique_values[best_split : best_split + 2]
            condition = Condition(
                name, above, float(min((low + high) / 2, np.nextafter(high, low)))
            )
            yield gains[best_split], (high - low) / (
                unique_values[-1] - unique_values[0]
            ), condition


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    target: np.ndarray,
    holdout_mask: np.ndarray,
) -> Rule:
    """Keep the prefix of ``conditions`` with the best holdout precision, or the shortest on a tie."""

    def smoothed_precision(rule: Rule) -> float:
        covered = holdout_mask & rule.holds(examples)
        return (np.count_nonzero(covered & target) + 1) / (
            np.count_nonzero(covered) + 2
        )

    return max(
        (Rule(tuple(conditions[: n + 1])) for n in range(len(conditions))),
        key=smoothed_precision,
    )

"""Learn an ordered list of threshold rules by sequential covering with reduced-error pruning.

Each rule is grown on two thirds of the uncovered examples, then pruned to the prefix of its
conditions that performs best on the held-out third (Fürnkranz and Widmer 1994, Cohen 1995).
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

MAX_CONDITIONS = 4

# Minimum true positives per rule, as a fraction of all examples. At least two are always required.
MIN_SUPPORT = 0.0005

Examples = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold predicate on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"

    def holds(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        """Evaluate the predicate on NumPy arrays or Spark columns."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold


class Rule(NamedTuple):
    """A conjunction of conditions, with its coverage and precision on examples not covered by earlier rules."""

    conditions: tuple[Condition, ...]
    covered: int
    precision: float

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(
            _matches_all_conditions(rule.conditions, features), str(rule)
        )
    return case_expr


def learn_rules(examples: Examples, is_target: np.ndarray) -> list[Rule]:
    """Learn rules that identify the target class. Examples should be in random order.

    Ties between conditions go to the earlier feature. No rules are returned unless both positive
    and negative examples are present.
    """
    rules = []
    uncovered = np.ones(len(is_target), bool)
    while True:
        is_holdout = np.zeros(len(is_target), bool)
        for class_mask in (is_target, ~is_target):
            is_holdout[np.flatnonzero(uncovered & class_mask)[2::3]] = True
        unpruned = _grow_rule(examples, is_target, uncovered & ~is_holdout)
        if not unpruned:
            return rules

        def holdout_precision(conditions: Sequence[Condition]) -> float:
            labels = is_target[
                is_holdout & _matches_all_conditions(conditions, examples)
            ]
            return (labels.sum() + 1) / (len(labels) + 2)

        pruned = max(
            (unpruned[:length] for length in range(1, len(unpruned) + 1)),
            key=holdout_precision,
        )
        covered = uncovered & _matches_all_conditions(pruned, examples)
        labels = is_target[covered]
        if (
            holdout_precision(pruned) < 0.5
            or labels.mean() <= 0.5
            or labels.sum() < max(2, MIN_SUPPORT * len(is_target))
        ):
            return rules
        rules.append(Rule(tuple(pruned), len(labels), float(labels.mean())))
        uncovered &= ~covered


def _grow_rule(
    examples: Examples, is_target: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add up to ``MAX_CONDITIONS`` conditions by information gain until only positives are covered."""
    conditions = []
    while (
        len(conditions) < MAX_CONDITIONS
        and 0 < is_target[covered].sum() < covered.sum()
    ):
        splits = (
            _find_best_split(name, values[covered], is_target[covered])
            for name, values in examples.items()
        )
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return conditions


def _find_best_split(
    feature: str, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the highest gain and its condition, over all thresholds and both directions.

    The gain is ``true_positives * log(precision_after / precision_before)``.
    """
    uniques, codes = np.unique(values, return_inverse=True)
    if len(uniques) < 2:
        return 0.0, None
    positives_below, total_below = (
        np.cumsum(np.bincount(codes, weights))[:-1] for weights in (is_target, None)
    )
    true_positives = np.array([positives_below, is_target.sum() - positives_below])
    precision = np.maximum(true_positives, 1) / np.array(
        [total_below, len(values) - total_below]
    )
    gains = true_positives * np.log(precision / is_target.mean())
    above, idx = np.unravel_index(gains.argmax(), gains.shape)
    return gains[above, idx], Condition(
        feature, bool(above), _round_number_between(uniques[idx], uniques[idx + 1])
    )


def _round_number_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    rounded = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 18))
    margin = (high - low) / 4
    return next(
        (number for number in rounded if low + margin <= number < high - margin),
        float(low),
    )


def _matches_all_conditions(
    conditions: Sequence[Condition], features: Examples | Mapping[str, Column]
) -> np.ndarray | Column:
    matches = conditions[0].holds(features)
    for condition in conditions[1:]:
        matches = matches & condition.holds(features)
    return matches

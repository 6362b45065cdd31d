"""Learn a decision list (an ordered list of interpretable rules) by sequential covering.

Each rule is grown on two thirds of the examples and pruned on the rest, as in Cohen, "Fast
effective rule induction" (1995). The examples it covers are removed before learning the next rule.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Maps each statistic's name to a Spark column, or to a NumPy array with one value per example.
Statistics = Mapping[str, Column | np.ndarray]


class Condition(NamedTuple):
    """A threshold test on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Statistics):
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


class Rule(NamedTuple):
    """A rule that matches when all of its conditions are true."""

    conditions: tuple[Condition, ...]

    def fires(self, statistics: Statistics):
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule], statistics: Statistics) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.fires(statistics), str(rule))
    return case_expr


def learn_rules(
    statistics: Statistics,
    is_target: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn rules that match the target class. The examples should be in random order.

    A rule is rejected if it covers fewer than ``min_support`` new targets, or if its precision on
    the growing or pruning set is below ``min_precision``. The next attempt excludes the statistic
    in that rule's first condition, and learning stops when no candidate statistics remain.
    """
    rules = []
    remaining = np.ones(len(is_target), bool)
    candidate_stats = dict(statistics)
    while (remaining & is_target).any():
        is_holdout = np.zeros(len(remaining), bool)
        for class_mask in (is_target, ~is_target):
            is_holdout[np.flatnonzero(remaining & class_mask)[2::3]] = True
        conditions = _grow_rule(
            candidate_stats, is_target, remaining & ~is_holdout, max_conditions
        )
        if not conditions:
            break
        rule = _prune_rule(
            conditions, statistics, (is_target - min_precision) * is_holdout
        )
        covered = remaining & rule.fires(statistics)
        masks = covered & is_holdout, covered & ~is_holdout
        is_precise = all(
            is_target[mask].sum() >= min_precision * mask.sum() for mask in masks
        )
        if is_precise and is_target[covered].sum() >= min_support:
            rules.append(rule)
            remaining = remaining & ~covered
            candidate_stats = dict(statistics)
        else:
            del candidate_stats[conditions[0].statistic]
    return rules


def _grow_rule(
    statistics: Statistics,
    is_target: np.ndarray,
    covered: np.ndarray,
    max_conditions: int,
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until only targets are covered."""
    conditions = ()
    while len(conditions) < max_conditions and not is_target[covered].all():
        candidates = [
            split
            for name, values in statistics.items()
            for above in (True, False)
            if (
                split := _find_best_split(
                    name, above, values[covered], is_target[covered]
                )
            )
        ]
        if not candidates:
            break
        *_, best = max(candidates)
        conditions, covered = (*conditions, best), covered & best.holds(statistics)
    return conditions


def _find_best_split(
    name: str, above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, float, Condition] | None:
    """Return (gain, margin, condition) for the split with the highest positive FOIL gain, if any."""
    order = np.argsort(-values if above else values)
    values = values[order]
    true_positives = np.cumsum(is_target[order])
    splits = np.flatnonzero((values[:-1] != values[1:]) & (true_positives[:-1] > 0))
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / is_target.mean()
    )
    if gains.max(initial=0) <= 0:
        return None
    last_covered, first_uncovered = values[splits[gains.argmax()] :][:2]
    margin = abs(last_covered - first_uncovered) / values.std()
    return (
        gains.max(),
        margin,
        Condition(name, above, float(last_covered + first_uncovered) / 2),
    )


def _prune_rule(
    conditions: tuple[Condition, ...], statistics: Statistics, weights: np.ndarray
) -> Rule:
    """Drop trailing conditions to maximize the total weight of the covered holdout examples."""
    rules = [Rule(conditions[:length]) for length in range(1, len(conditions) + 1)]
    supported = [
        rule for rule in rules[:-1] if weights[rule.fires(statistics)].sum() > 0
    ]
    return max(
        [*supported, rules[-1]], key=lambda rule: weights[rule.fires(statistics)].sum()
    )

"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


class Condition(NamedTuple):
    """Predicate that tests whether a feature is above (``>``) or below (``<``) a threshold."""

    feature: str
    relation: str
    threshold: float

    def holds(
        self, features: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        return {">": operator.gt, "<": operator.lt}[self.relation](
            features[self.feature], self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {self.relation} {self.threshold:g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def covers(
        self, features: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def build_first_match_expr(
    rules: Iterable[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if no rule matches."""
    case_expr = F.when(F.lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def learn_rules(
    examples: pd.DataFrame,
    target: pd.Series,
    initial_rules: Sequence[Rule] = (),
    min_precision: float = 0.8,
) -> list[Rule]:
    """Return ``initial_rules`` followed by rules learned for the positive examples (where ``target`` is true).

    Each rule is grown on two thirds of the examples that no earlier rule covers, and pruned on the other third.
    Learning stops at the first rule that falls below ``min_precision`` or whose description length exceeds the bits
    it saves.
    """
    rules = list(initial_rules)
    while True:
        for rule in rules:
            examples = examples[~rule.covers(examples)]
        target = target[examples.index]
        holdout_mask = target.groupby(target).cumcount() % 3 == 2
        conditions = _grow_rule(examples[~holdout_mask], target[~holdout_mask])
        if not conditions:
            return rules
        rule = _prune_rule(conditions, examples, target, holdout_mask)
        covered_labels = target[rule.covers(examples)]
        bits_saved = (2 * covered_labels.sum() - len(covered_labels)) * -np.log2(
            target.mean()
        )
        if covered_labels.mean() < min_precision or bits_saved < len(
            rule.conditions
        ) * np.log2(examples.size):
            return rules
        rules.append(rule)


def _grow_rule(examples: pd.DataFrame, target: pd.Series) -> list[Condition]:
    """Greedily add the highest-gain condition until only positive examples remain or no condition has positive gain."""
    conditions = []
    while target.any() and not target.all():
        splits = [
            split
            for name in examples
            for split in _find_best_splits(name, examples[name].values, target.values)
        ]
        gain, _, condition = max(splits, default=(0, 0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        mask = condition.holds(examples)
        examples, target = examples[mask], target[mask]
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, target: np.ndarray
) -> Iterable[tuple[float, float, Condition]]:
    """Yield the FOIL gain, standardized margin and condition of the best threshold in each direction."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return
    count_below = np.cumsum(np.bincount(inverse))[:-1]
    positives_below = np.cumsum(np.bincount(inverse, target))[:-1]
    counts = {
        "<": (positives_below, count_below),
        ">": (target.sum() - positives_below, len(target) - count_below),
    }
    for relation, (true_positives, covered) in counts.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / covered / target.mean()
        )
        low, high = unique_values[gains.argmax() :][:2]
        yield gains.max(), (high - low) / values.std(), Condition(
            feature, relation, _pick_round_threshold(low, high)
        )


def _pick_round_threshold(low: float, high: float) -> float:
    """Return the value with the fewest significant digits near the midpoint of ``low`` and ``high``."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        candidate
        for candidate in candidates
        if abs(candidate - midpoint) <= (high - low) / 8
    )


def _prune_rule(
    conditions: list[Condition],
    examples: pd.DataFrame,
    target: pd.Series,
    holdout_mask: pd.Series,
) -> Rule:
    """Keep the prefix of ``conditions`` that scores best on the holdout set.

    Ties are broken by the score on all examples, with a penalty of one error per condition.
    """

    def score_rule(rule: Rule) -> tuple[int, int]:
        scores = (2 * target - 1) * rule.covers(examples)
        return scores[holdout_mask].sum(), scores.sum() - len(rule.conditions)

    return max(
        (Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))),
        key=score_rule,
    )

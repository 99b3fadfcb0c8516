"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown on two thirds of the examples, one condition at a time, until it covers only bad
ones. It is then pruned to the prefix of conditions that scores best on the held-out third. The covered
examples are removed and the process repeats until no rule is precise enough (Fürnkranz
and Widmer's incremental reduced-error pruning, 1994).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from macropanel.functions.names import sql_string


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: `statistic > threshold` if `above`, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, examples: pd.DataFrame) -> np.ndarray:
        """Return a boolean mask of the examples that satisfy the condition."""
        return (examples[self.statistic].to_numpy() > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects rows satisfying all of its conditions.

    `bad` and `good` count the training examples it covered, excluding those covered by earlier rules.
    """

    conditions: tuple[Condition, ...]
    bad: int
    good: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. A row is rejected by the first matching rule, or accepted if none matches."""

    rules: tuple[Rule, ...]

    def to_sql(self, statistic_sql: Mapping[str, str]) -> str:
        """Build a CASE expression that returns the text of the first matching rule, or null.

        `statistic_sql` maps each statistic name to its SQL expression.
        """

        def render(condition: Condition) -> str:
            return f"{statistic_sql[condition.statistic]} {'>' if condition.above else '<='} {condition.threshold}D"

        cases = [
            f"WHEN {' AND '.join(map(render, rule.conditions))} THEN {sql_string(str(rule))}"
            for rule in self.rules
        ]
        return "\n".join(["CASE", *cases, "END"]) if cases else "CAST(NULL AS string)"

    def to_column(self, statistic_sql: Mapping[str, str]) -> Column:
        """Return the `to_sql` expression as a Column."""
        return F.expr(self.to_sql(statistic_sql))


def learn_decision_list(
    examples: pd.DataFrame,
    is_bad: np.ndarray,
    *,
    min_precision: float = 0.9,
    min_covered: int = 3,
) -> DecisionList:
    """Learn rules over the columns of `examples`, which must be numeric, non-null and in no meaningful order.

    A rule must cover at least `min_covered` bad examples and reach `min_precision` both overall and
    on the held-out set. Ties between conditions are broken by the widest margin. The list is empty
    if there are no bad examples or no good ones.
    """
    rules = []
    while is_bad.any() and not is_bad.all():
        is_held_out = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
        conditions = _grow_rule(examples[~is_held_out], is_bad[~is_held_out])
        if not conditions:
            break
        coverage_masks = np.logical_and.accumulate(
            [condition.holds(examples) for condition in conditions]
        )
        # A set of examples has a positive total score if and only if it meets `min_precision`.
        scores = np.where(is_bad, 1 - min_precision, -min_precision) + 1e-9
        held_out_scores = coverage_masks[:, is_held_out] @ scores[is_held_out]
        best_index = int(np.argmax(held_out_scores))
        is_covered = coverage_masks[best_index]
        num_bad = int(np.sum(is_covered & is_bad))
        num_good = int(np.sum(is_covered & ~is_bad))
        if (
            held_out_scores[best_index] <= 0
            or scores[is_covered].sum() <= 0
            or num_bad < min_covered
        ):
            break
        rules.append(Rule(tuple(conditions[: best_index + 1]), num_bad, num_good))
        examples, is_bad = examples[~is_covered], is_bad[~is_covered]
    return DecisionList(tuple(rules))


def _grow_rule(examples: pd.DataFrame, is_bad: np.ndarray) -> list[Condition]:
    conditions = []
    while not is_bad.all():
        splits = [
            split
            for name in examples
            for split in _find_best_splits(name, examples[name].to_numpy(), is_bad)
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        is_covered = condition.holds(examples)
        examples, is_bad = examples[is_covered], is_bad[is_covered]
    return conditions


def _find_best_splits(
    statistic: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return (FOIL gain, margin, condition) for the best threshold on a statistic in each direction."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    total_below = np.cumsum(np.bincount(inverse))[:-1]
    bad_below = np.cumsum(np.bincount(inverse, is_bad))[:-1]
    counts_by_side = {
        False: (bad_below, total_below),
        True: (is_bad.sum() - bad_below, len(values) - total_below),
    }
    splits = []
    for above, (num_bad, num_covered) in counts_by_side.items():
        gains = num_bad * np.log2(np.maximum(num_bad, 1) / num_covered / is_bad.mean())
        best_index = int(np.argmax(gains))
        low, high = unique_values[best_index : best_index + 2].tolist()
        condition = Condition(statistic, above, _round_between(low, high))
        splits.append((gains[best_index], (high - low) / values.std(), condition))
    return splits


def _round_between(low: float, high: float) -> float:
    """Return a number with few significant digits in the middle half of [low, high], falling back to `low`."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) < (high - low) / 4 and value < high
        ),
        low,
    )

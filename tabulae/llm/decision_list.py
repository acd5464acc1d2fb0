"""Decision lists learned by sequential covering.

Each rule is a conjunction of thresholds on statistics. It grows one condition
at a time on part of the labelled rows, is pruned on the rest, and is kept while
it is precise enough there. Rows it covers are then set aside and the next rule
is learned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLDS = 64


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values >= self.threshold if self.at_least else values <= self.threshold

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= F.lit(self.threshold) if self.at_least else value <= F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(table) for c in rule])


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Add the condition with the most information gained per bad row until no good row is covered."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < most and (inside & ~bad).any():
        p0, n0 = (inside & bad).sum(), inside.sum()
        best, best_gain = None, 1e-9
        for name, values in table.items():
            cuts = np.unique(np.quantile(values[inside & bad], np.linspace(0, 1, THRESHOLDS), method="nearest"))
            for at_least in (True, False):
                for cut in cuts:
                    kept = inside & (values >= cut if at_least else values <= cut)
                    p = (kept & bad).sum()
                    gain = p * (np.log2(p / kept.sum()) - np.log2(p0 / n0)) if p else 0
                    if gain > best_gain:
                        best, best_gain = Condition(name, at_least, float(cut)), gain
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(table)
    return tuple(rule)


def _worth(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, int]:
    """Precision, smoothed towards half, and the number of bad rows covered."""
    inside = covers(rule, table)
    p, n = (inside & bad).sum(), inside.sum()
    return (p + 1) / (n + 2), int(p)


def learn_rules(
    table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, max_rules: int = 20, max_conditions: int = 4, seed: int = 7
) -> list[Rule]:
    """Ordered rules for the rows marked ``bad``; none if nothing separates them."""
    rng, rules = np.random.default_rng(seed), []
    table, bad = {k: np.asarray(v, float) for k, v in table.items()}, np.asarray(bad, bool)
    while len(rules) < max_rules and bad.sum() >= 2:
        grow = rng.random(len(bad)) < 2 / 3
        if not (bad & grow).any():
            break
        parts = [{k: v[m] for k, v in table.items()} for m in (grow, ~grow)]
        rule = _grow(parts[0], bad[grow], max_conditions)
        if not rule:
            break
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=lambda r: _worth(r, parts[1], bad[~grow])[0])
        p, n = (covers(rule, table) & bad).sum(), covers(rule, table).sum()
        if _worth(rule, parts[1], bad[~grow])[1] == 0 or p < precision * n:
            break
        rules.append(rule)
        rest = ~covers(rule, table)
        table, bad = {k: v[rest] for k, v in table.items()}, bad[rest]
    return rules


def first_matching_rule(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that holds, as one conditional expression; null if none does."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        both = rule[0].column()
        for condition in rule[1:]:
            both &= condition.column()
        verdict = F.when(both, F.lit(number)).otherwise(verdict)
    return verdict

"""Gradient-boosted trees for small tables of features, turned into SQL expressions.

Trees have two levels. They are fitted in numpy on distinct feature values, each weighted by the
rows that have them, and evaluated as nested conditions on columns, so that scoring needs no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Node:
    """Rows whose feature is at most ``at`` go left; a leaf has a value only."""

    value: float = 0.0
    feature: str | None = None
    at: float = 0.0
    left: Node | None = None
    right: Node | None = None

    def predict(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        if self.feature is None:
            return np.array(self.value)
        return np.where(rows[self.feature] <= self.at, self.left.predict(rows), self.right.predict(rows))

    def column(self, of: Callable[[str], Column]) -> Column:
        if self.feature is None:
            return F.lit(self.value)
        return F.when(of(self.feature) <= self.at, self.left.column(of)).otherwise(self.right.column(of))


def _grow(rows: dict[str, np.ndarray], slope: np.ndarray, weight: np.ndarray, depth: int, step: float) -> Node:
    gain = lambda s, w: s * s / (w + 1.0)
    here = gain(slope.sum(), weight.sum())
    best = (1e-6, None, 0.0)
    for name, values in rows.items() if depth else ():
        order = np.argsort(values, kind="stable")
        ordered = values[order]
        ends = np.flatnonzero(ordered[1:] != ordered[:-1])
        s, w = slope[order].cumsum(), weight[order].cumsum()
        gains = gain(s[ends], w[ends]) + gain(s[-1:] - s[ends], w[-1:] - w[ends]) - here
        if len(ends) and gains.max() > best[0]:
            i = ends[gains.argmax()]
            best = gains.max(), name, float(ordered[i] + ordered[i + 1]) / 2
    if best[1] is None:
        return Node(step * slope.sum() / (weight.sum() + 1.0))
    low = rows[best[1]] <= best[2]
    sides = [_grow({k: v[side] for k, v in rows.items()}, slope[side], weight[side], depth - 1, step) for side in (low, ~low)]
    return Node(0.0, best[1], best[2], *sides)


def fit_trees(rows: dict[str, np.ndarray], wanted: np.ndarray, weight: np.ndarray, *, trees: int = 12, step: float = 0.4) -> list[Node]:
    """Trees whose summed values are the log odds that a row is wanted; a row counts as often as its weight says."""
    score = np.zeros(len(wanted))
    out = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        tree = _grow(rows, weight * (wanted - chance), weight * chance * (1 - chance), 2, step)
        score = score + tree.predict(rows)
        out.append(tree)
    return out


def least_score(score: np.ndarray, wanted: np.ndarray, precision: float, weight: np.ndarray) -> float:
    """The lowest score from which on at least ``precision`` of the rows' weight is wanted; infinite if none."""
    order = np.argsort(-score, kind="stable")
    right = np.cumsum((wanted * weight)[order]) / np.cumsum(weight[order])
    ends = np.flatnonzero(np.append(score[order][1:] != score[order][:-1], True)) if len(order) else np.zeros(0, int)
    good = ends[right[ends] >= precision]
    return float(score[order][good[-1]]) if len(good) else float("inf")

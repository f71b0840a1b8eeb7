"""Gradient-boosted trees with monotonic constraints, kept as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass
class FlatTrees:
    """All trees of a model in shared arrays, one entry per node.

    A row goes from node ``i`` to ``left[i]`` if its ``feature[i]`` is at most
    ``threshold[i]``, else to ``right[i]``. A leaf points to itself.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    start: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Chance of the positive class, for all rows and trees at once."""
        if not len(self.roots):
            return np.full(len(rows), 1 / (1 + np.exp(-self.start)))
        at = np.repeat(self.roots[None, :], len(rows), axis=0)
        for _ in range(self.depth):
            low = np.take_along_axis(rows, self.feature[at], axis=1) <= self.threshold[at]
            at = np.where(low, self.left[at], self.right[at])
        return 1 / (1 + np.exp(-(self.start + self.value[at].sum(axis=1))))


def fit_boosted_trees(
    rows: np.ndarray, good: np.ndarray, constraints: Sequence[int], *,
    trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, ridge: float = 1.0, min_leaf: int = 10,
) -> FlatTrees:
    """Fit log-loss boosting on quantile bins of ``rows`` (a bounded sample).

    ``constraints`` has -1, 0 or 1 per feature: the score must not rise, may do
    anything, or must not fall as the feature grows. A split that breaks its
    sign is not taken, and both children keep to their side of its midpoint,
    so the constraint holds for the whole tree and for the sum of trees.
    With no rows, or with one class only, the score is constant.
    """
    good = np.asarray(good, float)
    share = (good.sum() + 0.5) / (len(good) + 1) if len(good) else 0.5
    start = float(np.log(share / (1 - share)))
    nodes: dict[str, list] = {k: [] for k in ("feature", "threshold", "left", "right", "value")}
    roots: list[int] = []

    def model() -> FlatTrees:
        kinds = {"threshold": float, "value": float}
        arrays = {k: np.array(v, kinds.get(k, np.int64)) for k, v in nodes.items()}
        return FlatTrees(np.array(roots, np.int64), depth=depth, start=start, **arrays)

    if not len(good) or good.min() == good.max():
        return model()
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=True)], 1)
    score = np.full(len(good), start)

    def grow(members: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = gradient[members], weight[members]
        own = float(np.clip(g.sum() / (h.sum() + ridge), low, high))
        me = len(nodes["value"])
        for k, v in zip(nodes, (0, np.inf, me, me, rate * own), strict=True):
            nodes[k].append(v)
        best = None
        for f, sign in enumerate(constraints) if level < depth else ():
            size = len(cuts[f]) + 1
            sums = [np.cumsum(np.bincount(binned[members, f], x, size))[:-1] for x in (g, h, np.ones(len(g)))]
            if not len(sums[0]):
                continue
            (gl, hl, nl), (gr, hr, nr) = sums, (g.sum() - sums[0], h.sum() - sums[1], len(g) - sums[2])
            vl, vr = np.clip(gl / (hl + ridge), low, high), np.clip(gr / (hr + ridge), low, high)
            gain = gl * vl + gr * vr - (hl + ridge) * vl**2 / 2 - (hr + ridge) * vr**2 / 2
            gain -= g.sum() * own - (h.sum() + ridge) * own**2 / 2
            gain[(nl < min_leaf) | (nr < min_leaf) | (sign * (vr - vl) < 0)] = -np.inf
            k = int(np.argmax(gain))
            if gain[k] > 1e-6 and (best is None or gain[k] > best[0]):
                best = gain[k], f, k, vl[k], vr[k]
        if best is None:
            score[members] += rate * own
            return me
        _, f, k, vl, vr = best
        middle, below = (vl + vr) / 2, binned[members, f] <= k
        sides = ((low, middle), (middle, high)) if constraints[f] > 0 else ((middle, high), (low, middle))
        sides = sides if constraints[f] else ((low, high), (low, high))
        nodes["feature"][me], nodes["threshold"][me] = f, cuts[f][k]
        nodes["left"][me] = grow(members[below], level + 1, *sides[0])
        nodes["right"][me] = grow(members[~below], level + 1, *sides[1])
        return me

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = good - chance, chance * (1 - chance)
        roots.append(grow(np.arange(len(good)), 0, -np.inf, np.inf))
    return model()

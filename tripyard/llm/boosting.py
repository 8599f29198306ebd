"""Gradient-boosted trees for yes-or-no labels, held as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth.

    ``feature`` and ``threshold`` have a row per tree and a column per inner node, node ``i``
    having the children ``2i + 1`` (up to the threshold) and ``2i + 2``.  ``value`` has the
    leaves from left to right.
    """
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    bias: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 of every row, all trees side by side."""
        trees, inner = np.arange(len(self.feature)), self.feature.shape[1]
        node = np.zeros((len(rows), len(trees)), np.int64)
        at = np.arange(len(rows))[:, None]
        while inner and len(rows) and node[0, 0] < inner:
            node = 2 * node + 1 + (rows[at, self.feature[trees, node]] > self.threshold[trees, node])
        total = self.value[trees, node - inner].sum(axis=1) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _best_split(bins, edges, rows, gradient, weight, constraint, low, high, penalty, least_rows):
    """Feature, bin and child values of the split with the largest gain, or None."""
    best, found = 1e-9, None

    def value(g, h):
        return np.clip(-g / (h + penalty), low, high)

    def gain(g, h):
        v = value(g, h)
        return -(g * v + 0.5 * (h + penalty) * v * v)

    total_g, total_h = gradient[rows].sum(), weight[rows].sum()
    for f in range(bins.shape[1]):
        own = bins[rows, f]
        left_g, left_h = (np.cumsum(np.bincount(own, x[rows], BINS))[:-1] for x in (gradient, weight))
        left_n = np.cumsum(np.bincount(own, minlength=BINS))[:-1]
        gains = gain(left_g, left_h) + gain(total_g - left_g, total_h - left_h) - gain(total_g, total_h)
        left, right = value(left_g, left_h), value(total_g - left_g, total_h - left_h)
        allowed = (left_n >= least_rows) & (len(rows) - left_n >= least_rows) & (constraint[f] * (right - left) >= 0)
        allowed[len(edges[f]):] = False
        gains = np.where(allowed, gains, 0)
        cut = int(gains.argmax())
        if gains[cut] > best:
            best, found = gains[cut], (f, cut, left[cut], right[cut])
    return found


def fit(rows: np.ndarray, labels: np.ndarray, constraint: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
        penalty: float = 1.0, least_rows: int = 10) -> BoostedTrees:
    """Fit trees to labels of 0 and 1.

    ``constraint`` has, per feature, 1 if the probability may only rise with it, -1 if it may
    only fall, and 0 if it is free.  A split that breaks its constraint isn't made, and the
    values on its two sides stay apart in all later splits.
    """
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(rows.shape[1])]
    bins = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    inner, share = 2**depth - 1, np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    score = np.full(len(rows), model.bias)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = p - labels, np.maximum(p * (1 - p), 1e-6)
        first = np.clip(-gradient.sum() / (weight.sum() + penalty), -np.inf, np.inf)
        nodes = {0: (np.arange(len(rows)), -np.inf, np.inf, first)}
        for node in range(inner):
            own, low, high, value = nodes.pop(node)
            split = _best_split(bins, edges, own, gradient, weight, constraint, low, high, penalty, least_rows) if len(own) > 1 else None
            if split is None:
                nodes[2 * node + 1] = (own, low, high, value)
                nodes[2 * node + 2] = (own[:0], low, high, value)
                continue
            f, cut, left, right = split
            model.feature[t, node], model.threshold[t, node] = f, edges[f][cut]
            goes_left, middle = bins[own, f] <= cut, (left + right) / 2
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high), (low, high))}[int(constraint[f])]
            nodes[2 * node + 1] = (own[goes_left], *bounds[0], left)
            nodes[2 * node + 2] = (own[~goes_left], *bounds[1], right)
        for node, (own, _, _, value) in nodes.items():
            model.value[t, node - inner] = rate * value
            score[own] += rate * value
    return model

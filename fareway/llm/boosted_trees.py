"""Small gradient-boosted trees for two classes, in NumPy arrays that travel with a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fareway.llm.shipping import ship_by_value

BINS = 32


@dataclass
class BoostedTrees:
    """Complete binary trees: split features and limits by node, values by leaf."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row of features."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return total


def grow(x: np.ndarray, label: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3) -> BoostedTrees:
    """Fit trees one after another to what the earlier ones leave unexplained."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    share = np.clip(label.mean(), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    odds = np.full(len(x), start)
    inner = 2**depth - 1
    out = BoostedTrees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = label - chance, chance * (1 - chance)
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = (node - first)[:, None] * BINS + binned
            gain = np.zeros((x.shape[1], count, BINS))
            for f in range(x.shape[1]):
                g, h = (
                    np.bincount(cell[:, f], w, minlength=count * BINS).reshape(count, BINS).cumsum(axis=1)
                    for w in (slope, curve)
                )
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain[f] = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            for k in range(count):
                f, b = np.unravel_index(np.argmax(gain[:, k]), (x.shape[1], BINS))
                if gain[f, k, b] > 1e-6 and b < len(edges[f]):
                    out.feature[tree, first + k], out.limit[tree, first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(x)), out.feature[tree, node]] > out.limit[tree, node])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        out.leaf[tree] = rate * g / (h + 1)
        odds += out.leaf[tree, leaf]
    return out


ship_by_value(__name__)

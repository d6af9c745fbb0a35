"""Gradient-boosted decision trees for two classes, fitted in numpy on small feature tables."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 48


@dataclass
class Tree:
    """Nodes in lists; a row goes left if its feature is at most the threshold."""

    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)

    def add(self) -> int:
        for column, empty in ((self.feature, -1), (self.threshold, 0.0), (self.left, -1), (self.right, -1),
                              (self.value, 0.0)):
            column.append(empty)
        return len(self.value) - 1

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=np.int64)
        feature, left, right = map(np.array, (self.feature, self.left, self.right))
        threshold, value = np.array(self.threshold), np.array(self.value)
        while (inner := np.flatnonzero(feature[node] >= 0)).size:
            at = node[inner]
            node[inner] = np.where(x[inner, feature[at]] <= threshold[at], left[at], right[at])
        return value[node]


@dataclass
class BoostedTrees:
    start: float
    trees: list[Tree]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        return sigmoid(self.start + sum((tree.predict(x) for tree in self.trees), np.zeros(len(x))))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.2,
                      least_rows: int = 10, row_share: float = 0.7, seed: int = 7,
                      counts: np.ndarray | None = None) -> BoostedTrees:
    """Fit to rows ``x`` and labels ``y`` in {0, 1}; each tree sees a random share of the rows.

    With ``counts``, each row stands for so many equal ones. A feature then has at most ``BINS``
    values, which are all tried as thresholds.
    """
    rng = np.random.default_rng(seed)
    if counts is None:
        counts = np.ones(len(y))
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[:-1], method="lower")) for column in x.T]
    else:
        edges = [np.unique(column) for column in x.T]
    codes = np.column_stack([np.searchsorted(edge, column, side="left")
                             for edge, column in zip(edges, x.T, strict=True)])
    share = np.clip(np.average(y, weights=counts), 1e-3, 1 - 1e-3)
    model = BoostedTrees(float(np.log(share / (1 - share))), [])
    score = np.full(len(y), model.start)
    for _ in range(trees):
        p = sigmoid(score)
        rows = np.flatnonzero(rng.random(len(y)) < row_share)
        tree = Tree()
        _grow(tree, codes, edges, counts * (y - p), counts * p * (1 - p), counts, rows, depth, least_rows, rate)
        model.trees.append(tree)
        score += tree.predict(x)
    return model


def _grow(tree: Tree, codes: np.ndarray, edges: list[np.ndarray], gradient: np.ndarray, weight: np.ndarray,
          counts: np.ndarray, rows: np.ndarray, depth: int, least_rows: int, rate: float) -> int:
    node = tree.add()
    total, mass = gradient[rows].sum(), weight[rows].sum() + 1.0
    tree.value[node] = float(rate * total / mass)
    size = counts[rows].sum()
    if not depth or size < 2 * least_rows:
        return node
    width, features = BINS + 1, codes.shape[1]
    cells = (codes[rows] + np.arange(features) * width).ravel()

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.bincount(cells, np.repeat(values, features), features * width)
        return np.cumsum(sums.reshape(features, width), axis=1)

    g, h, n = below(gradient[rows]), below(weight[rows]) + 1.0, below(counts[rows])
    gain = g ** 2 / h + (total - g) ** 2 / (mass - h + 2.0) - total ** 2 / mass
    gain[(n < least_rows) | (size - n < least_rows)] = 0
    feature, code = np.unravel_index(np.argmax(gain), gain.shape)
    if gain[feature, code] <= 1e-6 or code >= len(edges[feature]):
        return node
    goes_left = codes[rows, feature] <= code
    tree.feature[node], tree.threshold[node] = int(feature), float(edges[feature][code])
    for side, part in ((tree.left, rows[goes_left]), (tree.right, rows[~goes_left])):
        side[node] = _grow(tree, codes, edges, gradient, weight, counts, part, depth - 1, least_rows, rate)
    return node

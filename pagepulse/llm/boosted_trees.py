"""Gradient-boosted trees over histograms, kept as flat arrays.

All trees are complete and equally deep: the children of node ``k`` are
``2k + 1`` and ``2k + 2``, so a node's feature and threshold are all it takes to
go down, for many rows and all trees at once. A node that is not worth a split
sends every row to the left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES = 80
DEPTH = 4
RATE = 0.15
BINS = 64
SMOOTHING = 1.0  # added to each node's summed curvature
LEAST_CURVATURE = 2.0  # of a child: about eight undecided rows


@dataclass
class BoostedTrees:
    """``feature`` and ``threshold`` by tree and node, ``leaf`` by tree and last node; ``base`` is the log odds before any tree."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each of ``rows``."""
        trees, nodes = np.arange(len(self.leaf)), self.feature.shape[1]
        at, which = np.zeros((len(rows), len(trees)), dtype=np.int64), np.arange(len(rows))[:, None]
        for _ in range(self.leaf.shape[1].bit_length() - 1):
            at = 2 * at + 1 + (rows[which, self.feature[trees, at]] > self.threshold[trees, at])
        return _sigmoid(self.base + self.leaf[trees, at - nodes].sum(axis=1))


def _sigmoid(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-odds))


def _best_splits(slope: np.ndarray, curvature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per node, the best ``feature * BINS + bin`` to split after and what it gains; the arrays are node x feature x bin."""

    def worth(s: np.ndarray, c: np.ndarray) -> np.ndarray:
        return s * s / (c + SMOOTHING)

    left_s, left_c = slope.cumsum(axis=2), curvature.cumsum(axis=2)
    all_s, all_c = left_s[:, :, -1:], left_c[:, :, -1:]
    gain = worth(left_s, left_c) + worth(all_s - left_s, all_c - left_c) - worth(all_s, all_c)
    gain[(left_c < LEAST_CURVATURE) | (all_c - left_c < LEAST_CURVATURE)] = 0
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(axis=1)
    return best, flat[np.arange(len(flat)), best]


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> BoostedTrees:
    """Trees for ``labels`` of 0 and 1; without rows, or with one label only, they say how frequent label 1 is."""
    count, features = rows.shape
    positive = (labels.sum() + 0.5) / (count + 1)
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) if count else np.zeros(0) for f in range(features)]
    codes = np.stack([np.searchsorted(edge, rows[:, f]) for f, edge in enumerate(edges)], axis=1)
    columns = np.arange(features) * BINS
    model = BoostedTrees(
        float(np.log(positive / (1 - positive))),
        np.zeros((trees, 2**depth - 1), dtype=np.int64),
        np.full((trees, 2**depth - 1), np.inf),
        np.zeros((trees, 2**depth)),
    )
    odds = np.full(count, model.base)
    for tree in range(trees if count else 0):
        chance = _sigmoid(odds)
        slope, curvature = labels - chance, chance * (1 - chance)
        place = np.zeros(count, dtype=np.int64)  # of each row among the nodes of its level
        for level in range(depth):
            cells = ((place * features * BINS)[:, None] + columns + codes).ravel()
            shape = (2**level, features, BINS)
            summed = [
                np.bincount(cells, np.repeat(w, features), minlength=2**level * features * BINS).reshape(shape)
                for w in (slope, curvature)
            ]
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            for node, (split, gain) in enumerate(zip(*_best_splits(*summed)), nodes.start):
                feature, code = divmod(int(split), BINS)
                if gain > 0:
                    model.feature[tree, node], model.threshold[tree, node] = feature, edges[feature][code]
            mine = nodes.start + place
            place = 2 * place + (rows[np.arange(count), model.feature[tree, mine]] > model.threshold[tree, mine])
        total_s, total_c = (np.bincount(place, w, minlength=2**depth) for w in (slope, curvature))
        model.leaf[tree] = RATE * total_s / (total_c + SMOOTHING)
        odds += model.leaf[tree, place]
    return model

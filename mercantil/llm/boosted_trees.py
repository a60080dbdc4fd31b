"""Small gradient-boosted trees and isotonic calibration in numpy, for a few dense features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

TREES, DEPTH, BINS, RATE, LEAF_WEIGHT, SHRINK = 60, 3, 32, 0.15, 5.0, 1.0


class Forest(NamedTuple):
    """Complete binary trees: ``feature`` and ``limit`` by tree and inner node, ``value`` by tree and leaf."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def logits(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        each = np.arange(len(rows))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[each, feature[node]] > limit[node])
            total += value[node - (2**DEPTH - 1)]
        return total


def fit_forest(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Forest:
    """Boosts second-order steps on the weighted cross-entropy, over quantile bins of each feature."""
    n, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS)[:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)], 1)
    mean = np.clip(np.average(labels, weights=weights), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    features = np.zeros((TREES, 2**DEPTH - 1), np.int64)
    limits = np.full((TREES, 2**DEPTH - 1), np.inf)
    values = np.zeros((TREES, 2**DEPTH))
    logits = np.full(n, start)
    for t in range(TREES):
        chance = 1 / (1 + np.exp(-logits))
        slope, curve = weights * (labels - chance), weights * np.maximum(chance * (1 - chance), 1e-6)
        node = np.zeros(n, np.int64)
        for inner in range(2**DEPTH - 1):
            here = np.flatnonzero(node == inner)
            best = _best_split(binned[here], slope[here], curve[here], weights[here], edges)
            if best:
                features[t, inner], limits[t, inner] = best
            node[here] = 2 * inner + 1 + (rows[here, features[t, inner]] > limits[t, inner])
        leaf = node - (2**DEPTH - 1)
        values[t] = RATE * np.bincount(leaf, slope, 2**DEPTH) / (np.bincount(leaf, curve, 2**DEPTH) + SHRINK)
        logits += values[t][leaf]
    return Forest(start, features, limits, values)


def _best_split(binned, slope, curve, weights, edges) -> tuple[int, float] | None:
    best, found = 1e-6, None
    whole = slope.sum() ** 2 / (curve.sum() + SHRINK)
    for f, edge in enumerate(edges):
        g, h, w = (np.cumsum(np.bincount(binned[:, f], x, len(edge) + 1)) for x in (slope, curve, weights))
        gain = g**2 / (h + SHRINK) + (g[-1] - g) ** 2 / (h[-1] - h + SHRINK) - whole
        gain[(w < LEAF_WEIGHT) | (w[-1] - w < LEAF_WEIGHT)] = 0
        k = int(gain[:-1].argmax()) if len(edge) else 0
        if len(edge) and gain[k] > best:
            best, found = gain[k], (f, float(edge[k]))
    return found


def isotonic(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising step function closest to the labels; read it with ``np.interp``."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []
    for s, y, w in zip(scores[order], labels[order], weights[order]):
        blocks.append([s, s, y * w, w])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            _, high, total, weight = blocks.pop()
            blocks[-1] = [blocks[-1][0], high, blocks[-1][2] + total, blocks[-1][3] + weight]
    at = np.array([x for b in blocks for x in b[:2]])
    return at, np.array([b[2] / b[3] for b in blocks for _ in range(2)])

"""Histogram gradient-boosted trees for yes-or-no labels.

Trees are grown level by level on binned features and stored as complete binary trees
in flat arrays, so scoring a batch of rows is a handful of numpy look-ups per level.
Training works on a bounded sample that fits one process; scoring runs in Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Forest:
    """``feature`` and ``threshold`` are (trees, inner nodes), ``value`` is (trees, leaves)."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features; infinities and NaN go right."""
        trees, inner = self.feature.shape
        tree = np.arange(trees)
        out = np.empty(len(rows))
        for at in range(0, len(rows), 4096):
            part = rows[at : at + 4096]
            node = np.zeros((len(part), trees), np.int64)
            pick = np.arange(len(part))[:, None]
            for _ in range((inner + 1).bit_length() - 1):
                right = ~(part[pick, self.feature[tree, node]] <= self.threshold[tree, node])
                node = 2 * node + 1 + right
            out[at : at + 4096] = self.base + self.value[tree, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
    smoothing: float = 1.0, least: int = 5,
) -> Forest:
    """Fit a forest by Newton steps on the logistic loss.

    ``smoothing`` is added to the curvature of every leaf and a split leaves at least
    ``least`` rows on either side.  Without rows of both labels every score is the
    smoothed share of label 1.
    """
    count, width = rows.shape
    share = (labels.sum() + 0.5) / (count + 1)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, leaves))
    if count and 0 < labels.sum() < count:
        edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(width)]
        binned = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)], axis=1)
        score = np.full(count, base)
        for t in range(trees):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = labels - chance, chance * (1 - chance)
            node = np.zeros(count, np.int64)
            for level in range(depth):
                first, nodes = 2**level - 1, 2**level
                best = np.full(nodes, 1e-9)
                for f in range(width):
                    cell = (node - first) * BINS + binned[:, f]
                    g, h, n = (
                        np.bincount(cell, w, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
                        for w in (slope, curve, None)
                    )
                    gain = (
                        g**2 / (h + smoothing)
                        + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + smoothing)
                        - g[:, -1:] ** 2 / (h[:, -1:] + smoothing)
                    )
                    gain[(n < least) | (n[:, -1:] - n < least)] = 0
                    gain = gain[:, : len(edges[f])]
                    if gain.shape[1]:
                        cut = gain.argmax(axis=1)
                        found = gain[np.arange(nodes), cut]
                        for k in np.flatnonzero(found > best):
                            best[k] = found[k]
                            feature[t, first + k], threshold[t, first + k] = f, edges[f][cut[k]]
                node = 2 * node + 1 + (rows[np.arange(count), feature[t, node]] > threshold[t, node])
            leaf = node - inner
            g, h = np.bincount(leaf, slope, leaves), np.bincount(leaf, curve, leaves)
            value[t] = rate * g / (h + smoothing)
            score += value[t, leaf]
    return Forest(feature, threshold, value, base)


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve from scores to label shares that fits best (least squares).

    Neighbouring blocks whose label shares fall are pooled.  Feed the result to
    ``numpy.interp``.
    """
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []  # sum of labels, rows, sum of scores
    for s, y in zip(scores[order], labels[order]):
        blocks.append([float(y), 1.0, float(s)])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks).reshape(-1, 3)
    return sums[:, 2] / sums[:, 1], sums[:, 0] / sums[:, 1]

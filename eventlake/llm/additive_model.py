"""A generalised additive model with pairwise interactions, boosted in small steps.

Each feature is cut into bins and gets a lookup table of scores per bin; chosen pairs of
features get a table per pair of bins. Training goes round the features and adds a small
step to one table at a time, a shallow tree on that table's bins, so that features share
the credit evenly. A score is a sum of lookups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np


class AdditiveModel:
    def __init__(self, bins: int = 32, rounds: int = 150, pairs: int = 6, rate: float = 0.1, ridge: float = 1.0):
        self.bins, self.rounds, self.pairs, self.rate, self.ridge = bins, rounds, pairs, rate, ridge

    def binned(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, features[:, i], "right") for i, c in enumerate(self.cuts)], axis=1)

    def _step(self, at: np.ndarray, size: int, gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Scores per bin of a tree with up to two cuts, fitted by Newton steps."""
        g, h = np.bincount(at, gradient, size), np.bincount(at, weight, size)
        out = np.zeros(size)
        parts = [(0, size)]
        for _ in range(2):
            options = []
            for a, b in parts:
                sums, weights = np.cumsum(g[a:b]), np.cumsum(h[a:b])
                gain = (sums[:-1] ** 2 / (weights[:-1] + self.ridge)
                        + (sums[-1] - sums[:-1]) ** 2 / (weights[-1] - weights[:-1] + self.ridge)
                        - sums[-1] ** 2 / (weights[-1] + self.ridge))
                if len(gain):
                    options.append((gain.max(), a, b, a + 1 + int(gain.argmax())))
            if not options or max(options)[0] <= 0:
                break
            _, a, b, cut = max(options)
            parts.remove((a, b))
            parts += [(a, cut), (cut, b)]
        for a, b in parts:
            out[a:b] = g[a:b].sum() / (h[a:b].sum() + self.ridge)
        return out

    def _pair_step(self, one: np.ndarray, two: np.ndarray, gradient: np.ndarray, weight: np.ndarray):
        """Scores per pair of bins of the best cross-shaped cut, and its gain."""
        size = self.bins
        at = one * size + two
        g, h = (np.bincount(at, v, size * size).reshape(size, size) for v in (gradient, weight))
        corner = [np.cumsum(np.cumsum(v, 0), 1) for v in (g, h)]
        quarters = []
        for c in corner:
            a = c[:-1, :-1]
            b, d = c[:-1, -1:] - a, c[-1:, :-1] - a
            quarters.append((a, b, d, c[-1, -1] - a - b - d))
        scores = [s / (w + self.ridge) for s, w in zip(*quarters)]
        gain = sum(s * x for s, x in zip(quarters[0], scores))
        i, j = np.unravel_index(int(gain.argmax()), gain.shape)
        table = np.empty((size, size))
        table[:i + 1, :j + 1], table[:i + 1, j + 1:] = scores[0][i, j], scores[1][i, j]
        table[i + 1:, :j + 1], table[i + 1:, j + 1:] = scores[2][i, j], scores[3][i, j]
        return table.ravel(), at, float(gain.max())

    def fit(self, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Learn from rows of features and labels 0 or 1. Without rows every score is 0.5."""
        labels = labels.astype(float)
        inner = np.linspace(0, 1, self.bins + 1)[1:-1]
        self.cuts = [np.unique(np.quantile(c, inner)) if len(c) else np.zeros(0) for c in features.T]
        at = self.binned(features)
        self.tables = np.zeros((features.shape[1], self.bins))
        self.interactions: list[tuple[int, int, np.ndarray]] = []
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.base = float(np.log(share / (1 - share)))
        total = np.full(len(labels), self.base)

        def slope():
            p = 1 / (1 + np.exp(-total))
            return labels - p, p * (1 - p)

        if not len(labels):
            return self
        for _ in range(self.rounds):
            for i in range(features.shape[1]):
                step = self.rate * self._step(at[:, i], self.bins, *slope())
                self.tables[i] += step
                total += step[at[:, i]]
        ranked = sorted(combinations(range(features.shape[1]), 2),
                        key=lambda p: -self._pair_step(at[:, p[0]], at[:, p[1]], *slope())[2])
        self.interactions = [(i, j, np.zeros(self.bins ** 2)) for i, j in ranked[:self.pairs]]
        for _ in range(self.rounds // 3):
            for i, j, table in self.interactions:
                step, cell, _ = self._pair_step(at[:, i], at[:, j], *slope())
                table += self.rate * step
                total += self.rate * step[cell]
        return self

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        at = self.binned(features)
        total = self.base + self.tables[np.arange(at.shape[1]), at].sum(1)
        for i, j, table in self.interactions:
            total += table[at[:, i] * self.bins + at[:, j]]
        return 1 / (1 + np.exp(-total))

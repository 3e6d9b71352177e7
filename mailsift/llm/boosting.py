"""Gradient-boosted trees for a few thousand rows of small numbers, in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Logistic boosting of symmetric trees: one split per level, shared by all its nodes."""

    trees: list[tuple[list[tuple[int, float]], np.ndarray]] = field(default_factory=list)
    start: float = -8.0

    def fit(self, x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
        splits = [(j, cut) for j in range(x.shape[1]) for cut in np.unique(np.quantile(x[:, j], np.linspace(0, 1, 17)))[:-1]]
        sides = [x[:, j] > cut for j, cut in splits]
        share = np.clip(y.mean(), 1e-4, 1 - 1e-4)
        self.start = float(np.log(share / (1 - share)))
        total = np.full(len(y), self.start)
        for _ in range(trees if splits else 0):
            p = 1 / (1 + np.exp(-total))
            slope, bend = y - p, p * (1 - p)
            leaf, chosen = np.zeros(len(y), np.int64), []
            for level in range(depth):
                gains = []
                for side in sides:
                    node = 2 * leaf + side
                    g, h = (np.bincount(node, v, 2 << level) for v in (slope, bend))
                    gains.append((g * g / (h + 1)).sum())
                best = int(np.argmax(gains))
                chosen.append(splits[best])
                leaf = 2 * leaf + sides[best]
            g, h = (np.bincount(leaf, v, 1 << depth) for v in (slope, bend))
            values = rate * g / (h + 1)
            self.trees.append((chosen, values))
            total += values[leaf]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for splits, values in self.trees:
            leaf = np.zeros(len(x), np.int64)
            for j, cut in splits:
                leaf = 2 * leaf + (x[:, j] > cut)
            total += values[leaf]
        return 1 / (1 + np.exp(-total))

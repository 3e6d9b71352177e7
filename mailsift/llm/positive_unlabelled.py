"""Learning a classifier from positive examples and unlabelled ones, in numpy.

Unlabelled examples are a mixture: a share of them, the class prior, is positive too. Taking the
positives' part out of the unlabelled examples' risk leaves the risk of the negatives, without a bias
and without a single negative label. On few examples that difference can fall below zero, which no risk
does and which means overfitting; the step then goes the other way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 16
STEPS = 1500
BATCH = 256
RATE = 0.01
DECAY = 1e-4


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


@dataclass
class Network:
    """One hidden layer over scaled features; the answer is the log odds of being positive."""

    middle: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]

    def logits(self, features: np.ndarray) -> np.ndarray:
        first, bias, second, offset = self.layers
        return np.maximum((features - self.middle) / self.scale @ first + bias, 0) @ second + offset


def train(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = STEPS, seed: int = 7) -> Network:
    """Minimise the non-negative unbiased risk under ``prior``, by the logistic loss.

    Without a prior, learn to tell positives from unlabelled examples instead.
    """
    rng = np.random.default_rng(seed)
    middle, scale = unlabelled.mean(0), unlabelled.std(0) + 0.01
    sides = [(side - middle) / scale for side in (positive, unlabelled)]
    width = positive.shape[1]
    layers = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
    mean, spread = ([np.zeros_like(layer) for layer in layers] for _ in range(2))
    for step in range(1, steps + 1):
        x = np.concatenate([side[rng.integers(0, len(side), BATCH)] for side in sides])
        hidden = np.maximum(x @ layers[0] + layers[1], 0)
        logits = hidden @ layers[2] + layers[3]
        ours, others = logits[:BATCH], logits[BATCH:]
        share = 1.0 if prior is None else prior
        as_positive = np.concatenate([share * (sigmoid(ours) - 1), np.zeros(BATCH)])
        if prior is None:
            slope = as_positive + np.concatenate([np.zeros(BATCH), sigmoid(others)])
        else:
            as_negative = np.concatenate([-prior * sigmoid(ours), sigmoid(others)])
            risk = np.logaddexp(0, others).mean() - prior * np.logaddexp(0, ours).mean()
            slope = as_positive + as_negative if risk >= 0 else -as_negative
        slope = slope / BATCH
        down = slope[:, None] * layers[2] * (hidden > 0)
        slopes = [x.T @ down + DECAY * layers[0], down.sum(0), hidden.T @ slope + DECAY * layers[2], slope.sum(keepdims=True)]
        for i, change in enumerate(slopes):  # Adam, with steps that shrink to nothing
            mean[i] = 0.9 * mean[i] + 0.1 * change
            spread[i] = 0.999 * spread[i] + 0.001 * change**2
            size = RATE * (1 - step / steps) / (np.sqrt(spread[i] / (1 - 0.999**step)) + 1e-8)
            layers[i] -= size * mean[i] / (1 - 0.9**step)
    return Network(middle, scale, layers)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among the unlabelled examples.

    Half of the examples train a score that ranks positives first. Above any score, the other half's
    unlabelled share is at least the prior times the positives' share; where hardly a negative is
    left, the two are equal. So the lowest quotient is the prior, with a margin for small numbers.
    """
    ranking = train(positive[::2], unlabelled[::2], None)
    ours, others = (np.sort(ranking.logits(side[1::2])) for side in (positive, unlabelled))
    if not len(ours) or not len(others):
        return 0.5
    above = 1 - np.searchsorted(ours, ours) / len(ours)
    others_above = 1 - np.searchsorted(others, ours) / len(others)
    margin = np.sqrt(np.log(40) / 2) * (len(ours)**-0.5 + len(others)**-0.5)
    best = ((others_above + margin) / above).argmin()
    return float(np.clip(others_above[best] / above[best], 0.01, 0.99))

"""Leading eigenvalues and eigenvectors of a covariance matrix by slicing its spectrum.

How many eigenvalues exceed a number is read off the signs of the pivots when the matrix, shifted by
that number, is factored as L D Lᵀ. Halving a range by such counts leaves one eigenvalue alone in it;
Rayleigh quotient iteration then finds it to double precision in a few steps. An answer counts only if
it lies in its range, so the numbering is certain: no eigenvalue is missed, and none is found twice.
"""

from __future__ import annotations

from functools import cache

import numpy as np

#: Prefer a single pivot unless an entry beside the diagonal is this much larger (Bunch and Parlett).
_SINGLE = (1 + 17**0.5) / 8
_EPS = np.finfo(float).eps


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``."""
    rest, positive = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        own = size.diagonal().argmax()
        p, q = divmod(int(size.argmax()), len(rest))
        if not size[p, q]:
            break
        pivot = [own] if size[own, own] >= _SINGLE * size[p, q] else [p, q]
        block = rest[np.ix_(pivot, pivot)]
        # A pivot of two rows has one eigenvalue on each side of zero.
        positive += len(pivot) == 2 or block[0, 0] > 0
        kept = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(kept, pivot)]
        rest = rest[np.ix_(kept, kept)] - side @ np.linalg.solve(block, side.T)
    return int(positive)


def _iterate(matrix: np.ndarray, shift: float, found: list[np.ndarray], size: float) -> tuple[float, np.ndarray, float]:
    """An eigenvalue near ``shift``, its unit vector at right angles to ``found``, and what is left over."""
    others = np.array(found).reshape(len(found), len(matrix))

    def unit(v):
        for _ in range(2):
            v = v - others.T @ (others @ v)
            v = v / np.linalg.norm(v)
        return v

    vector = unit(np.random.default_rng(11).normal(size=len(matrix)))
    best = (shift, vector, np.inf)
    for step in range(40):
        try:
            vector = unit(np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += 4 * _EPS * size
            continue
        value = float(vector @ matrix @ vector)
        left = float(np.linalg.norm(matrix @ vector - value * vector))
        if left >= best[2] / 2 and best[2] < 1e-12 * size:
            break
        if left < best[2]:
            best = (value, vector, left)
        # The first steps keep the shift, so that the nearest eigenvalue wins.
        shift = value if step > 2 else shift
    return best


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues in falling order, and their unit vectors as rows.

    The matrix is a covariance. Directions without variance, beyond rounding, are left out. Equal
    eigenvalues get vectors at right angles to each other.
    """
    size = float(np.abs(matrix).sum(1).max()) if len(matrix) else 0.0
    above = cache(lambda shift: count_above(matrix, shift))
    floor, narrow = len(matrix) * _EPS * size, 16 * _EPS * size
    values, vectors = [], []
    for number in range(1, min(most, above(floor) if size else 0) + 1):
        low, high = floor, size * (1 + 4 * _EPS)
        while True:
            alone = above(low) == number and above(high) == number - 1
            if alone or high - low <= narrow:
                value, vector, left = _iterate(matrix, (low + high) / 2, vectors, size)
                if low - narrow <= value <= high + narrow and left < 1e-10 * size or high - low <= narrow:
                    break
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(len(values), len(matrix))

"""Eigenvalues and eigenvectors that follow as vectors are added.

Adding the outer product of one vector to a matrix moves each eigenvalue to the next
root of a secular equation. Entries that don't take part (deflation) keep theirs.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(np.float64).eps
STEPS = 60


def _roots(poles: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Differences (root i - pole j) of the roots of 1 + sum(squares / (poles - x)) = 0.

    ``poles`` rise strictly. Each root lies behind its pole and is sought from the nearer
    one of the two poles beside it, so that even tiny differences are exact.
    """
    k = len(poles)
    after = np.append(poles[1:], poles[-1] + squares.sum())
    half = (after - poles) / 2
    right = 1 + (squares / (poles - poles[:, None] - half[:, None])).sum(axis=1) < 0
    start = np.where(right & (np.arange(k) < k - 1), after, poles)
    low, high = np.where(right, poles + half - start, 0.0), np.where(right, after - start, half)
    low = np.where(right & (start == after), -half, low)
    far = poles - start[:, None]
    own, next_ = poles - start, after - start
    before = np.tri(k)
    at = (low + high) / 2
    for _ in range(STEPS):
        inverse = 1 / (far - at[:, None])
        terms = inverse * squares
        value = 1 + terms.sum(axis=1)
        found = np.abs(value) <= EPSILON * k * (1 + np.abs(terms).sum(axis=1))
        if found.all():
            break
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        slopes = terms * inverse
        behind = (slopes * before).sum(axis=1)
        ahead = slopes.sum(axis=1) - behind
        d1, d2 = own - at, next_ - at
        with np.errstate(all="ignore"):
            c = value - d1 * behind - d2 * ahead
            a = (d1 + d2) * value - d1 * d2 * (behind + ahead)
            b = d1 * d2 * value
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            new = at + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        at = np.where(found, at, new)
    return at[:, None] - far


def add_outer(values: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) of ``diag(values) + outer(z, z)``."""
    values, z, basis = values.copy(), z.copy(), np.eye(len(values))
    limit = 8 * EPSILON * max(values[-1], z @ z)
    runs = np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > limit) + 1) \
        if (np.diff(values) <= limit).any() else []
    for run in runs:
        length = np.linalg.norm(z[run])
        if len(run) > 1 and length:
            mirror = z[run].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            basis[np.ix_(run, run)] -= 2 * np.outer(mirror, mirror)
            z[run[-1]], z[run[:-1]] = -np.copysign(length, z[run[-1]]), 0
    live = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > limit)
    if len(live):
        poles = values[live]
        away = _roots(poles, z[live] ** 2)
        k = len(live)
        row, column = np.indices((k, k))
        other = np.append(poles[1:], 0)
        below = np.where(row < column, poles[:, None], other[:, None]) - poles
        below[-1] = 1
        exact = np.copysign(np.sqrt(np.abs(np.prod(away / below, axis=0))), z[live])
        turned = exact / -away
        turned /= np.linalg.norm(turned, axis=1, keepdims=True)
        values[live] = poles + np.diagonal(away)
        basis[:, live] = basis[:, live] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


class Spectrum:
    """Number, mean and scatter of vectors; the scatter as rising eigenvalues and eigenvectors."""

    def __init__(self, size: int) -> None:
        self.count, self.mean = 0, np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def rows(self) -> np.ndarray:
        """Rows whose outer products add up to the scatter."""
        return (self.vectors * np.sqrt(np.maximum(self.values, 0))).T

    def absorb(self, count: int, mean: np.ndarray, rows: np.ndarray) -> None:
        """Add vectors of which the number, the mean and such rows are known.

        Each row is one update, and so is the distance of the two means.
        """
        total = self.count + count
        shift = mean - self.mean
        for row in (*rows, shift * np.sqrt(self.count * count / total)):
            if row.any():
                self.values, turned = add_outer(self.values, self.vectors.T @ row)
                self.vectors = self.vectors @ turned
        self.mean = self.mean + shift * (count / total)
        self.count = total

    def add(self, vectors: np.ndarray) -> None:
        """Add a block of vectors, by as many rows of equal scatter as they have dimensions at most."""
        if len(vectors):
            mean = vectors.mean(axis=0)
            rows = vectors - mean
            self.absorb(len(vectors), mean, rows if len(rows) <= rows.shape[1] else np.linalg.qr(rows, mode="r"))

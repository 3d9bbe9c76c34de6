"""Eigenvalues and eigenvectors of a scatter matrix that grows by one vector at a time.

A vector added to a matrix of known eigenvalues moves each eigenvalue to the next root of the secular
equation.  Directions that the vector does not touch, and all but one of the directions of an eigenvalue that occurs
several times, keep theirs (deflation).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x)) = 0`` for ascending poles and positive weights.

    One root lies above each pole.  Each is given as the number of its nearest pole and its distance from there, which
    keeps all digits where a root almost meets a pole.  Distances are halved in floating-point order, so every
    bit is settled after 64 steps, whatever their size.
    """
    gaps = np.append(np.diff(poles), weights.sum())
    last = np.arange(len(poles)) == len(poles) - 1
    own = np.arange(len(poles))
    terms = np.empty((len(poles), len(poles)))

    def value(apart: np.ndarray, away: np.ndarray) -> np.ndarray:
        np.subtract(apart, away[:, None], out=terms)
        np.divide(weights, terms, out=terms)
        return 1 + terms.sum(1)

    with np.errstate(divide="ignore", invalid="ignore"):
        left = last | (value(poles - poles[:, None], gaps / 2) >= 0)
        origin, side = np.where(left, own, own + 1), np.where(left, 1.0, -1.0)
        apart = poles - poles[origin][:, None]
        low, high = np.zeros(len(poles), np.int64), np.where(last, gaps, gaps / 2).view(np.int64)
        for _ in range(64):
            middle = low + (high - low) // 2
            over = value(apart, side * middle.view(float)) * side >= 0  # the function rises from pole to pole
            high, low = np.where(over, middle, high), np.where(over, low, middle)
    return origin, side * high.view(float)


@dataclass
class Spectrum:
    """Number of vectors, their exact sums, and the eigenvalues and eigenvectors (columns) of their scatter matrix."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))

    def add(self, n: int, total: np.ndarray, rows: np.ndarray) -> None:
        """Take in ``n`` more vectors whose scatter around their own mean is that of ``rows``."""
        if self.n and n:
            between = (total / n - self.total / self.n) * np.sqrt(self.n * (n / (self.n + n)))
            rows = np.vstack([rows, between])
        self.n, self.total = self.n + n, self.total + total
        for row in rows:
            self.update(row)

    def merge(self, other: Spectrum) -> None:
        self.add(other.n, other.total, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def update(self, row: np.ndarray) -> None:
        """Add the outer product of ``row`` with itself to the scatter matrix."""
        parts = row @ self.vectors
        size = max(np.abs(self.values).max(initial=0), parts @ parts)
        tiny = 8 * EPS * size
        # Turn the directions of equal eigenvalues so that the vector touches the last of them alone.
        for k in range(len(parts) - 1):
            if self.values[k + 1] - self.values[k] <= tiny and parts[k]:
                length = np.hypot(parts[k], parts[k + 1])
                c, s = parts[k + 1] / length, parts[k] / length
                self.vectors[:, [k, k + 1]] = self.vectors[:, [k, k + 1]] @ np.array([[c, s], [-s, c]])
                parts[k], parts[k + 1] = 0, length
        moved = np.flatnonzero(np.abs(parts) * np.sqrt(size) > tiny)
        if not len(moved):
            return
        poles = self.values[moved]
        origin, away = secular_roots(poles, parts[moved] ** 2)
        gaps = (poles - poles[origin][:, None]) - away[:, None]  # pole minus root, one root a row
        # The vector for which these roots are exact: with it the new directions stay perpendicular.
        between = poles[:, None] - poles[None, :] + np.eye(len(poles))
        exact = np.sqrt(np.abs(np.prod(gaps / np.where(np.eye(len(poles), dtype=bool), 1, between.T), axis=0)))
        turned = np.copysign(exact, parts[moved]) / gaps
        turned /= np.linalg.norm(turned, axis=1, keepdims=True)
        self.vectors[:, moved] = self.vectors[:, moved] @ turned.T
        self.values[moved] = poles[origin] + away
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

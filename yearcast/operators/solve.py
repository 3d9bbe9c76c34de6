"""Solve the small normal-equation system on the driver.

The data-sized work (the moments pass) runs on Spark; what arrives here is a
``p x p`` matrix whose size does not depend on the row count.  The system is
always solved on L2-scaled columns (``D^-1 G D^-1``), which keeps the condition
number low, and never by forming an explicit inverse.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from yearcast.operators.moments import Moments


class SingularSystemError(ValueError):
    """The Gram matrix of the fitting rows is singular (or numerically so)."""


class ZeroNormColumnError(ValueError):
    """A column has L2 norm 0, so it cannot be scaled."""


def column_label(i: int, width: int) -> str:
    """Human name for column ``i`` (1-based) of ``[x_1..x_d, 1]``."""
    return "intercept" if i == width + 1 else f"feature {i}"


def check_norms(norms: np.ndarray) -> None:
    """Raise, naming the columns, when any norm is 0 (or not a number)."""
    width = len(norms) - 1
    zero = np.flatnonzero(~(norms > 0))
    if zero.size:
        names = ", ".join(f"{column_label(int(k) + 1, width)} (column {int(k) + 1})" for k in zero)
        raise ZeroNormColumnError(f"column norm is 0 for {names}; cannot scale by it")


def scaled_system(m: Moments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(D^-1 G D^-1, D^-1 X^T y, norms)``; raises when a norm is 0."""
    norms = m.norms
    check_norms(norms)
    g = m.gram / np.outer(norms, norms)
    b = m.xty / norms
    return g, b, norms


def _require_rows(m: Moments) -> None:
    if not m.n > 0:
        raise SingularSystemError("no fitting rows: the least-squares system is empty")
    if not np.all(np.isfinite(m.matrix)):
        raise ValueError("moments are not finite; the input overflowed double range")


def _solve_spd(g: np.ndarray, b: np.ndarray) -> np.ndarray:
    eig = np.linalg.eigvalsh(g)
    tol = eig.max() * g.shape[0] * np.finfo(np.float64).eps
    if eig.min() <= tol:
        raise SingularSystemError(
            f"X^T X is singular: smallest scaled eigenvalue {eig.min():.3e} <= tolerance {tol:.3e}")
    try:
        chol = np.linalg.cholesky(g)
    except np.linalg.LinAlgError as exc:
        raise SingularSystemError(f"X^T X is not positive definite: {exc}") from exc
    z = np.linalg.solve(chol, b)
    return np.linalg.solve(chol.T, z)


@dataclass(frozen=True)
class LeastSquaresSolution:
    weights: np.ndarray         # w for [x_1..x_d, 1]; intercept last
    scaled_weights: np.ndarray  # w_i * norm_i: weights for the scaled columns
    norms: np.ndarray           # column L2 norms, intercept column last


def solve_least_squares(m: Moments) -> LeastSquaresSolution:
    """Weights minimising ``sum (y - w.[x, 1])^2``; raises on no rows or a singular system."""
    _require_rows(m)
    norms = m.norms
    if not np.all(norms > 0):
        raise SingularSystemError("X^T X is singular: a column is all zeros")
    g, b, norms = scaled_system(m)
    ws = _solve_spd(g, b)
    return LeastSquaresSolution(weights=ws / norms, scaled_weights=ws, norms=norms)


def solve_scaled(m: Moments) -> LeastSquaresSolution:
    """Same fit, but a zero-norm column is reported by name before anything else."""
    _require_rows(m)
    g, b, norms = scaled_system(m)
    ws = _solve_spd(g, b)
    return LeastSquaresSolution(weights=ws / norms, scaled_weights=ws, norms=norms)


def solve_ridge(m: Moments, penalty: float) -> np.ndarray:
    """Weights minimising ``sum (y - w.[x, 1])^2 + penalty * sum_i (norm_i * w_i)^2``; the intercept is free.

    The penalty acts on L2-scaled columns, so a feature's unit of measure doesn't matter.
    """
    _require_rows(m)
    g, b, norms = scaled_system(m)
    g[np.arange(m.width), np.arange(m.width)] += penalty
    return _solve_spd(g, b) / norms


def inverse_gram(m: Moments) -> np.ndarray:
    """``(X^T X)^-1``, inverted on L2-scaled columns; raises like :func:`solve_least_squares`."""
    _require_rows(m)
    if not np.all(m.norms > 0):
        raise SingularSystemError("X^T X is singular: a column is all zeros")
    g, _, norms = scaled_system(m)
    return _solve_spd(g, np.eye(len(g))) / np.outer(norms, norms)


def condition_numbers(m: Moments) -> tuple[float, float]:
    """Ratio of largest to smallest eigenvalue of ``G`` and of ``D^-1 G D^-1`` (inf when singular)."""
    def cond(a: np.ndarray) -> float:
        eig = np.linalg.eigvalsh(a)
        return float("inf") if eig.min() <= 0 else float(eig.max() / eig.min())

    g = m.gram
    raw = cond(g)
    norms = m.norms
    scaled = cond(g / np.outer(norms, norms)) if np.all(norms > 0) else float("inf")
    return raw, scaled


def training_loss(m: Moments, weights: np.ndarray) -> float:
    """Mean squared residual ``(1/n) sum (y - w.z)^2`` from the moments alone."""
    w = np.asarray(weights, dtype=np.float64)
    sse = m.yty - 2.0 * w @ m.xty + w @ m.gram @ w
    return float(sse / m.n)

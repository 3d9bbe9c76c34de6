"""Choose features one by one, from the moments of the fitting rows alone."""

from __future__ import annotations

import numpy as np

from yearcast.operators.moments import Moments
from yearcast.operators.regression import fit_ols_from_moments


def forward_order(m: Moments) -> list[int]:
    """All features (from 1) in the order in which each, added to those before, lowers the squared error most.

    The intercept is always in.  What the chosen columns explain is taken out of the moments of the label and of
    the other columns, so that the gain of every candidate is read off two cells.  Ties go to the smaller position;
    a singular fit of all features raises ``SingularSystemError``.
    """
    fit_ols_from_moments(m)
    length = np.sqrt(np.diag(m.matrix))
    length[length == 0] = 1.0  # a label that is always 0
    rest = m.matrix / np.outer(length, length)

    def take_out(k: int) -> None:
        rest[:] = rest - np.outer(rest[:, k], rest[k]) / rest[k, k]

    take_out(m.width + 1)
    order, left = [], list(range(1, m.width + 1))
    while left:
        gains = rest[0, left] ** 2 / rest[left, left]
        order.append(left.pop(int(np.argmax(gains))))
        take_out(order[-1])
    return order


def partial_weights(m: Moments, features: list[int]) -> np.ndarray:
    """Weights of the fit on some features and the intercept; 0 for the others."""
    weights, used = np.zeros(m.width + 1), [*features, m.width + 1]
    own = Moments(m.matrix[np.ix_([0, *used], [0, *used])])
    weights[np.array(used) - 1] = fit_ols_from_moments(own)[0].weights
    return weights

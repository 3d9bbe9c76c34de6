"""Least-squares fits of a label on an array of features, with an intercept last.

* :func:`fit_ols` -- one moments pass, scaled Cholesky solve on the driver.
* :func:`fit_ols_scaled` -- the same pass; weights kept in L2-scaled space.
* :func:`fit_ols_iterative` -- MLlib L-BFGS, repeated passes over the data, for
  widths where a direct ``p x p`` solve is unwanted.

A :class:`LinearModel` is a small immutable value (weights and, when scaled,
the training column norms); applying it to rows is a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions import linear as LF
from yearcast.operators.moments import Moments, collect_moments
from yearcast.operators.solve import (
    LeastSquaresSolution,
    solve_least_squares,
    solve_scaled,
)


@dataclass(frozen=True)
class LinearModel:
    """Weights for ``[x_1..x_d, 1]`` (intercept last), optionally in L2-scaled space."""

    weights: tuple
    norms: Optional[tuple] = None
    scaled_weights: Optional[tuple] = None

    @property
    def width(self) -> int:
        return len(self.weights) - 1

    @property
    def scaled(self) -> bool:
        return self.norms is not None

    def prediction(self, features: Column) -> Column:
        """``w . [x, 1]``; a scaled model scales the columns first, as it was fitted."""
        if self.scaled:
            return LF.scaled_predict(features, self.norms, self.scaled_weights)
        return LF.linear_predict(features, self.weights)

    @staticmethod
    def from_solution(sol: LeastSquaresSolution, scaled: bool = False) -> "LinearModel":
        if scaled:
            return LinearModel(tuple(map(float, sol.weights)), tuple(map(float, sol.norms)),
                               tuple(map(float, sol.scaled_weights)))
        return LinearModel(tuple(map(float, sol.weights)))


def fit_ols_from_moments(m: Moments, scaled: bool = False) -> tuple[LinearModel, LeastSquaresSolution]:
    """Model and solution from collected moments, plain or in L2-scaled space."""
    sol = solve_scaled(m) if scaled else solve_least_squares(m)
    return LinearModel.from_solution(sol, scaled), sol


def fit_ols(rows: DataFrame, width: int, label_col: str = "year", features_col: str = "features",
            scaled: bool = False) -> LinearModel:
    """Ordinary least squares with an intercept, from one pass over ``rows``."""
    m = collect_moments(rows, width, label_col, features_col)
    return fit_ols_from_moments(m, scaled)[0]


def fit_ols_scaled(rows: DataFrame, width: int, label_col: str = "year",
                   features_col: str = "features") -> LinearModel:
    """Least squares on L2-scaled columns; the model scales rows as it scores them."""
    return fit_ols(rows, width, label_col, features_col, scaled=True)


def weights_frame(spark: SparkSession, weights, column: str = "weight") -> DataFrame:
    """A small ``(i, <column>)`` frame, i = 1..d+1, from a driver-side vector."""
    data = [(k + 1, float(v)) for k, v in enumerate(weights)]
    return spark.createDataFrame(data, f"i int, {column} double")


def fit_ols_iterative(rows: DataFrame, label_col: str = "year", features_col: str = "features",
                      max_iter: int = 1000, tol: float = 1e-12) -> tuple[np.ndarray, int]:
    """Least squares by MLlib L-BFGS (no regularisation), iterating over the data.

    MLlib standardises columns internally, which keeps the quasi-Newton steps
    well conditioned.  Returns ``(weights with intercept last, iterations)`` and
    fails if ``max_iter`` iterations were not enough.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression

    data = rows.select(F.col(label_col).cast("double").alias("label"),
                       array_to_vector(F.col(features_col)).alias("features"))
    lr = LinearRegression(featuresCol="features", labelCol="label", solver="l-bfgs",
                          regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                          standardization=True, maxIter=max_iter, tol=tol)
    model = lr.fit(data)
    if model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"the iterative fit has not converged after {max_iter} iterations")
    w = np.append(model.coefficients.toArray(), model.intercept)
    return w, int(model.summary.totalIterations)

"""Column expressions for applying a fitted linear model to rows.

Weights and norms are small driver-side vectors (length ``d + 1``); they enter
the plan as array literals, so scoring is a narrow projection with no join and
no exchange.  Element-wise work is written with ``zip_with`` / ``aggregate``:
a flat sum of ``d`` ``element_at`` products compiles into one generated method
too large for the JVM's just-in-time compiler and ran about twice as slow.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LOW = 1930.0
DEFAULT_HIGH = 2010.0


def _literal_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def with_intercept(features: Column) -> Column:
    """Append the constant 1.0 as the last feature."""
    return F.array_append(features, F.lit(1.0))


def dot(a: Column, b: Column) -> Column:
    """Sum of the products of two equally long arrays."""
    return _sum(F.zip_with(a, b, lambda x, y: x * y))


def linear_predict(features: Column, weights: Sequence[float]) -> Column:
    """``w . [x, 1]``: features dotted with ``weights[:-1]`` plus the intercept ``weights[-1]``."""
    w = [float(v) for v in weights]
    products = F.zip_with(features, _literal_array(w[:-1]), lambda x, c: x * c)
    return _sum(products) + F.lit(w[-1])


def scale_features(features: Column, norms: Sequence[float], intercept: bool = True) -> Column:
    """Divide each column by its norm: ``[x_1/n_1, ..., x_d/n_d, 1/n_{d+1}]``.

    With ``intercept=False`` only the ``d`` feature columns are returned.
    """
    n = [float(v) for v in norms]
    scaled = F.zip_with(features, _literal_array(n[:-1]), lambda x, c: x / c)
    return F.array_append(scaled, F.lit(1.0 / n[-1])) if intercept else scaled


def scaled_predict(features: Column, norms: Sequence[float], scaled_weights: Sequence[float]) -> Column:
    """``sum_i (x_i / n_i) * w'_i + (1 / n_{d+1}) * w'_{d+1}``: score in the scaled space.

    Each column is divided by its training norm and multiplied by the scaled
    weight, exactly as a model fitted on scaled columns is applied.
    """
    n = [float(v) for v in norms]
    w = [float(v) for v in scaled_weights]
    scaled = F.zip_with(features, _literal_array(n[:-1]), lambda x, c: x / c)
    products = F.zip_with(scaled, _literal_array(w[:-1]), lambda x, c: x * c)
    return _sum(products) + F.lit(1.0 / n[-1]) * F.lit(w[-1])


def standardize(features: Column, means: Sequence[float], stds: Sequence[float]) -> Column:
    """``(x_i - m_i) / s_i`` for every column."""
    centred = F.zip_with(features, _literal_array(means), lambda x, c: x - c)
    return F.zip_with(centred, _literal_array(stds), lambda x, c: x / c)


def clamp(c: Column, low: float = DEFAULT_LOW, high: float = DEFAULT_HIGH) -> Column:
    """Raise values below ``low`` to ``low`` and lower values above ``high`` to ``high``.

    NaN and NULL pass through unchanged (``least``/``greatest`` would not keep them).
    """
    return (
        F.when(F.isnan(c), c)
        .when(c < F.lit(low), F.lit(float(low)))
        .when(c > F.lit(high), F.lit(float(high)))
        .otherwise(c)
    )


def round_half_away(c: Column) -> Column:
    """Nearest integer, halves away from zero (1998.5 -> 1999, -2.5 -> -3); NULL if out of int range."""
    return F.round(c, 0).try_cast("int")


def abs_error(label: Column, prediction: Column) -> Column:
    """``|label - prediction|`` in double."""
    return F.abs(label.cast("double") - prediction)


def tick_label(year: Column, every: int = 10) -> Column:
    """The year as text when divisible by ``every``, else the empty string."""
    return F.when(F.pmod(year, F.lit(every)) == 0, year.cast("string")).otherwise(F.lit(""))

"""Linear fits by least absolute error, in repeated passes of weighted moments.

Each pass solves a least-squares problem in which a row weighs the less the
farther off it was before, so wrong labels barely pull on the fit.  A pass also
yields a lower bound of the best possible loss, from the dual problem: signs
``d`` between -1 and 1 with ``Z^T d = 0`` prove that no weights have a loss below
``sum d_i y_i``.  The fit stops once its loss is proven to be near the best.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.operators.moments import CELL_SCHEMA, Moments, collect_moments

_SUMS, _SIGNS, _RESIDUALS, _SHIFT = -1, -2, -3, -4  # rows of a pass besides the moment cells


def _solve(m: Moments) -> np.ndarray:
    """Weights of a weighted least-squares problem; of several solutions the one of least norm."""
    return _pseudo_solve(m.gram, m.xty)


def _pseudo_solve(gram: np.ndarray, b: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.diag(gram))
    norms = np.where(norms > 0, norms, 1.0)
    return np.linalg.lstsq(gram / np.outer(norms, norms), b / norms, rcond=1e-13)[0] / norms


def _one_pass(rows: DataFrame, width: int, weights: np.ndarray, shift: np.ndarray, smooth: float) -> dict:
    """Weighted moments and dual sums at ``weights``; per task one row for each, whatever its rows."""

    def kernel(batches):
        import numpy as np
        import pyarrow as pa

        cells, sums, signs, residuals, top = 0.0, np.zeros(3), np.zeros(width + 1), np.zeros(width + 1), 0.0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(n, width)
            block = np.column_stack([batch.column(0).to_numpy(zero_copy_only=False), x, np.ones(n)])
            z = block[:, 1:]
            r = block[:, 0] - z @ weights
            size = np.sqrt(r * r + smooth * smooth)
            cells = cells + (block / size[:, None]).T @ block
            sums += [np.abs(r).sum(), (r * r / size).sum(), n]
            signs += z.T @ (r / size)
            residuals += z.T @ r
            top = max(top, float(np.abs(z @ shift).max()))
        if sums[2]:
            i, j = np.triu_indices(width + 2)
            parts = [(i, j, cells[i, j])]
            for row, values in ((_SUMS, sums), (_SIGNS, signs), (_RESIDUALS, residuals), (_SHIFT, np.array([top]))):
                parts.append((np.full(len(values), row), np.arange(len(values)), values))
            i, j, v = (np.concatenate(p) for p in zip(*parts))
            yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(v)],
                                             names=["i", "j", "value"])

    total = F.when(F.col("i") == _SHIFT, F.max("value")).otherwise(F.sum("value"))
    found = rows.mapInArrow(kernel, CELL_SCHEMA).groupBy("i", "j").agg(total).collect()
    extra = {row: np.array([v for i, j, v in sorted(found) if i == row]) for row in (_SUMS, _SIGNS, _RESIDUALS, _SHIFT)}
    return extra | {"moments": Moments.from_cells(found, width)}


def fit_least_absolute(rows: DataFrame, width: int, tolerance: float = 0.005, max_passes: int = 200,
                       label_col: str = "year", features_col: str = "features") -> np.ndarray:
    """Weights of ``[x_1..x_d, 1]`` whose mean absolute error is at most ``(1 + tolerance) * best + tolerance``.

    ``rows`` is read once for each pass, usually five to thirty times.  Raises on an empty
    input, and if ``max_passes`` don't suffice to prove the bound.
    """
    rows = rows.select(F.col(label_col).cast("double").alias("y"), F.col(features_col).alias("x"))
    plain = collect_moments(rows, width, "y", "x")
    if not plain.n:
        raise ValueError("no fitting rows")
    weights, shift = _solve(plain), np.zeros(width + 1)
    smooth, bound, dual, best = 1.0, 0.0, None, (np.inf, weights)
    for _ in range(max_passes):
        found = _one_pass(rows, width, weights, shift, smooth)
        if dual is not None:  # signs of the pass before, moved by ``shift`` to Z^T d = 0 and scaled into -1..1
            bound = max(bound, dual / (1.0 + found[_SHIFT][0]))
        loss = found[_SUMS][0] / plain.n
        best = min(best, (loss, weights), key=lambda b: b[0])
        if best[0] <= (1 + tolerance) * bound + tolerance:
            return best[1]
        shift = _pseudo_solve(plain.gram, found[_SIGNS])
        dual = (found[_SUMS][1] - shift @ found[_RESIDUALS]) / plain.n
        weights, smooth = _solve(found["moments"]), max(0.02 * loss, 1e-6)
    raise RuntimeError(f"loss {best[0]:.6g} after {max_passes} passes, proven bound {bound:.6g}")

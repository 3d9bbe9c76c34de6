"""Whitening of embeddings: their principal directions, each scaled to variance one.

The directions come from an incremental eigendecomposition of the vectors' scatter matrix:

1. Every task adds its vectors to a spectrum of its own by rank-one updates (``secular``).  Vectors come in blocks that are
   first reduced to a triangular factor of the same scatter, so a block takes one update for each dimension, not for
   each vector.
2. Spectra are combined by further rank-one updates, up to ``FAN_IN`` in one task, until one is left.
3. Distributed Rayleigh-Ritz steps refine the leading directions: the covariance matrix is applied to them in a pass over
   the vectors, and the best directions within their span are taken, until these no longer change.

Only spectra, which hold a matrix of the vectors' width, and sums of that size leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.functions.linear import dot
from yearcast.llm.secular import Spectrum
from yearcast.llm.shipping import on_workers
from yearcast.llm.storage import saved

#: Spectra combined by one task.
FAN_IN = 32
SPECTRUM = "part long, n long, total array<long>, values array<double>, vectors array<double>"


@dataclass(frozen=True)
class Whitening:
    """What ``n`` different vectors say about their leading directions.

    ``total`` holds their exact sum in every dimension, ``directions`` a unit vector in each row with the variances
    along them in ``variances``, and ``whole_variance`` the sum over all directions.  ``identity_error`` is the largest
    difference between the whitened vectors' covariance matrix, measured on all of them, and the identity.
    """

    n: int
    total: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    whole_variance: float
    identity_error: float


def _matrices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.column(0).slice(start, rows)
            yield part.flatten().to_numpy().reshape(len(part), -1)


def _row(part: int, s: Spectrum) -> pd.DataFrame:
    return pd.DataFrame([(part, s.n, s.total, s.values, s.vectors.ravel())], columns=["part", "n", "total", "values", "vectors"])


def _merged(rows: pd.DataFrame) -> Spectrum:
    first, *others = (Spectrum(int(r.n), np.array(r.total, np.int64), np.array(r.values), np.array(r.vectors).reshape(len(r.values), -1)) for r in rows.sort_values("part").itertuples())
    for other in others:
        first.merge(other)
    return first


def spectrum(vectors: DataFrame, width: int) -> Spectrum:
    """The spectrum of the one column of ``vectors``, arrays of ``width`` whole numbers; there must be a row."""

    def add_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, block = Spectrum.empty(width), None
        for x in _matrices(batches, max(1000, 4 * width)):
            n, total = len(x), x.sum(0)
            rows = x - total / n
            if block is not None:  # join the block so far, and the step between both means
                rows = np.vstack([rows, block[2], (total / n - block[1] / block[0]) * np.sqrt(n * (block[0] / (n + block[0])))])
                n, total = n + block[0], total + block[1]
            block = n, total, np.linalg.qr(rows, mode="r") if len(rows) > width else rows
            if n >= 64 * width:
                found.add(*block)
                block = None
        if block is not None:
            found.add(*block)
        if found.n:
            yield pa.RecordBatch.from_pandas(_row(TaskContext.get().partitionId(), found), preserve_index=False)

    found = saved(on_workers(vectors).mapInArrow(add_all, SPECTRUM), "spectra")
    while found.count() > FAN_IN:
        groups = found.groupBy(F.floor(F.col("part") / FAN_IN).alias("group"))
        found = saved(groups.applyInPandas(lambda key, rows: _row(key[0], _merged(rows)), SPECTRUM), "spectra")
    return _merged(found.toPandas())


def _covariance_times(vectors: DataFrame, mean: np.ndarray, n: int, basis: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance matrix applied to the columns of ``basis``, and the variance over all directions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(basis.size + 1)
        for x in _matrices(batches, 10_000):
            centred = x - mean
            found += np.append((centred.T @ (centred @ basis)).ravel(), (centred * centred).sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], names=["i", "v"])

    cells = on_workers(vectors).mapInArrow(run, "i long, v double").groupBy("i").agg(F.sum("v")).orderBy("i").collect()
    found = np.array([r[1] for r in cells]) / n
    return found[:-1].reshape(basis.shape), float(found[-1])


def fit_whitening(vectors: DataFrame, n_directions: int = 4, vector_col: str = "vector", max_steps: int = 30) -> Whitening | None:
    """The whitening of the different vectors in ``vector_col``; None if there are none.

    Vectors are arrays of whole numbers (embeddings in fixed steps), so that sums and the test for equal ones are exact;
    null vectors are left out, and each different vector counts once.  All must have one length, else this fails.  There are at most
    as many directions as dimensions; those without any variance have variance 0.
    """
    different = saved(vectors.where(F.col(vector_col).isNotNull()).select(F.col(vector_col).cast("array<long>").alias("v")).distinct(), "different-vectors")
    widths = different.agg(F.min(F.size("v")), F.max(F.size("v"))).first()
    if widths[0] is None:
        return None
    if widths[0] != widths[1]:
        raise ValueError(f"vectors have between {widths[0]} and {widths[1]} dimensions")
    found = spectrum(different, widths[0])
    mean = found.total / found.n
    basis = found.vectors[:, ::-1][:, : 2 * n_directions + 8]
    for _ in range(max_steps):
        image, whole = _covariance_times(different, mean, found.n, basis)
        inner = basis.T @ image
        variances, turn = np.linalg.eigh((inner + inner.T) / 2)
        variances, turn = variances[::-1], turn[:, ::-1]
        off = np.linalg.norm(image @ turn - basis @ turn * variances, axis=0)[:n_directions].max(initial=0)
        directions = (basis @ turn)[:, :n_directions].T
        if off <= 1e-13 * whole:
            break
        basis = np.linalg.qr(image)[0]
    variances = np.where(variances > 1e-12 * whole, variances, 0)[:n_directions]
    scaled = (directions[variances > 0] / np.sqrt(variances[variances > 0])[:, None]).T
    error = np.abs(scaled.T @ _covariance_times(different, mean, found.n, scaled)[0] - np.eye(scaled.shape[1])).max(initial=0) if scaled.size else 0.0
    return Whitening(found.n, found.total, directions, variances, whole, float(error))


def whitened(vector: Column, model: Whitening) -> Column:
    """The vector's place along each direction, in standard deviations; null along one without variance."""
    array = lambda values: F.array(*(F.lit(float(v)) for v in values))
    centred = F.zip_with(vector, array(model.total / model.n), lambda x, m: x - m)
    return F.array(*(dot(centred, array(d)) / float(np.sqrt(v)) if v else F.lit(None).cast("double") for d, v in zip(model.directions, model.variances)))

"""Normal-equation moments gathered in one distributed pass.

For typed rows ``(year, features)`` let ``u = [year, x_1..x_d, 1]``.  One scan
computes ``M = sum_rows u u^T``, a symmetric ``(d + 2) x (d + 2)`` matrix whose
blocks are everything a least-squares fit needs:

* ``M[0, 0]``            -- sum of squared labels
* ``M[0, 1:]``           -- ``X^T y`` (intercept entry last, equal to the label sum)
* ``M[1:, 1:]``          -- ``X^T X`` (last cell is the row count)
* ``sqrt(diag(X^T X))``  -- the column L2 norms

Physical plan: ``mapInArrow`` turns every Arrow batch of a task into a dense
block and adds ``B^T B`` (BLAS) into one per-task accumulator; each task emits
the upper triangle of its partial matrix as ``(i, j, value)`` rows, and a
``groupBy(i, j).sum`` adds the partials.  The exchange carries ``(d+2)(d+3)/2``
rows per task whatever the row count, keys are evenly spread (one row per key
per task), and nothing table-sized reaches the driver.  Only the final matrix,
of size O(d^2), is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_SCHEMA = "i int, j int, value double"


LABEL_COUNT_ROW = -1


def _partial_moments_kernel(width: int, label_counts: bool = False):
    """Build the per-task Arrow kernel; self-contained so workers need not import this package.

    With ``label_counts`` the task also emits ``(-1, label, count)`` rows: how
    many of its rows carry each integer label (at most one row per distinct
    label per task).
    """

    def kernel(batches):
        import numpy as np
        import pyarrow as pa

        k = width + 2
        acc = None
        counts = {}
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            y = batch.column(0)
            feats = batch.column(1)
            if y.null_count or feats.null_count:
                raise ValueError("moments input holds a NULL label or feature array")
            lengths = np.diff(np.asarray(feats.offsets))
            if lengths.size and (lengths.min() != width or lengths.max() != width):
                raise ValueError(
                    f"feature arrays must all have length {width}; "
                    f"found lengths {int(lengths.min())}..{int(lengths.max())}"
                )
            x = np.asarray(feats.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
            block = np.empty((n, k), dtype=np.float64)
            block[:, 0] = np.asarray(y.to_numpy(zero_copy_only=False), dtype=np.float64)
            block[:, 1:k - 1] = x.reshape(n, width)
            block[:, k - 1] = 1.0
            part = block.T @ block
            acc = part if acc is None else acc + part
            if label_counts:
                labels, freq = np.unique(block[:, 0].astype(np.int64), return_counts=True)
                for lab, c in zip(labels.tolist(), freq.tolist()):
                    counts[lab] = counts.get(lab, 0) + c
        if acc is None:
            return
        iu, ju = np.triu_indices(k)
        for start in range(0, len(iu), 1 << 20):
            i, j = iu[start:start + (1 << 20)], ju[start:start + (1 << 20)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(acc[i, j])],
                names=["i", "j", "value"],
            )
        if counts:
            labs = np.fromiter(counts.keys(), dtype=np.int64, count=len(counts))
            freq = np.fromiter(counts.values(), dtype=np.float64, count=len(counts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(labs), -1, dtype=np.int32)), pa.array(labs.astype(np.int32)),
                 pa.array(freq)],
                names=["i", "j", "value"],
            )

    return kernel


def grouped_moments(rows: DataFrame, width: int, group: Column, label_col: str = "year",
                    features_col: str = "features") -> dict[int, "Moments"]:
    """The moments of every value of ``group``, a whole number such as a fold or a day, from one scan.

    Moments add up, so a fit on any union of groups needs no further pass.  Tasks and driver hold one
    ``O(d^2)`` matrix for each group: groups must be few.  Groups without rows are missing.
    """
    def kernel(batches):
        import numpy as np
        import pyarrow as pa

        sums = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            groups = batch.column(0).to_numpy(zero_copy_only=False)
            x = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, width)
            block = np.column_stack([batch.column(1).to_numpy(zero_copy_only=False), x, np.ones(batch.num_rows)])
            for g in np.unique(groups).tolist():
                own = block[groups == g]
                sums[g] = sums.get(g, 0.0) + own.T @ own
        i, j = np.triu_indices(width + 2)
        for g, matrix in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), g, np.int64)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
                 pa.array(matrix[i, j])], names=["g", "i", "j", "value"])

    prepared = rows.select(group.cast("long").alias("g"), F.col(label_col).cast("double").alias("y"), features_col)
    cells = prepared.mapInArrow(kernel, f"g long, {CELL_SCHEMA}").groupBy("g", "i", "j").agg(F.sum("value"))
    found: dict[int, list] = {}
    for g, *cell in cells.collect():
        found.setdefault(g, []).append(cell)
    return {g: Moments.from_cells(own, width) for g, own in found.items()}


def moment_cells(rows: DataFrame, width: int, label_col: str = "year",
                 features_col: str = "features", label_counts: bool = False) -> DataFrame:
    """Upper triangle of ``sum u u^T`` as ``(i, j, value)``, ``0 <= i <= j <= width + 1``.

    Index 0 is the label, ``1..width`` the features and ``width + 1`` the intercept.
    With ``label_counts`` (integer labels) rows ``(-1, label, n)`` are added:
    the label histogram, from the same scan.
    """
    if width < 1:
        raise ValueError(f"feature width must be at least 1, got {width}")
    prepared = rows.select(F.col(label_col).cast("double").alias("y"),
                           F.col(features_col).cast("array<double>").alias("x"))
    partials = prepared.mapInArrow(_partial_moments_kernel(width, label_counts), CELL_SCHEMA)
    return partials.groupBy("i", "j").agg(F.sum("value").alias("value"))


def mirror(cells: DataFrame) -> DataFrame:
    """Full symmetric matrix from its upper triangle."""
    lower = cells.where(F.col("i") != F.col("j")).select(
        F.col("j").alias("i"), F.col("i").alias("j"), "value")
    return cells.unionByName(lower)


def xty_table(cells: DataFrame) -> DataFrame:
    """``X^T y`` as ``(i, value)``, i = 1..d+1 (the intercept entry is the label sum)."""
    return cells.where((F.col("i") == 0) & (F.col("j") >= 1)).select(F.col("j").alias("i"), "value")


def gram_table(cells: DataFrame) -> DataFrame:
    """``X^T X`` as ``(i, j, value)`` over all cells, i, j = 1..d+1."""
    return mirror(cells.where(F.col("i") >= 1))


def stacked_table(cells: DataFrame) -> DataFrame:
    """``X^T y`` stacked on ``X^T X``: rows i = 0..d+1, columns j = 1..d+1."""
    return xty_table(cells).select(F.lit(0).alias("i"), F.col("i").alias("j"), "value").unionByName(
        gram_table(cells))


def norms_table(cells: DataFrame) -> DataFrame:
    """Column L2 norms as ``(i, norm)``, i = 1..d+1, from the Gram diagonal."""
    return cells.where((F.col("i") == F.col("j")) & (F.col("i") >= 1)).select(
        "i", F.sqrt("value").alias("norm"))


@dataclass(frozen=True)
class Moments:
    """The collected ``(d + 2) x (d + 2)`` moment matrix of ``u = [y, x, 1]``."""

    matrix: np.ndarray

    @property
    def width(self) -> int:
        return self.matrix.shape[0] - 2

    @property
    def n(self) -> float:
        return float(self.matrix[-1, -1])

    @property
    def yty(self) -> float:
        return float(self.matrix[0, 0])

    @property
    def xty(self) -> np.ndarray:
        return self.matrix[0, 1:].copy()

    @property
    def gram(self) -> np.ndarray:
        return self.matrix[1:, 1:].copy()

    @property
    def norms(self) -> np.ndarray:
        return np.sqrt(np.diag(self.gram))

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.matrix + other.matrix)

    @staticmethod
    def zeros(width: int) -> "Moments":
        return Moments(np.zeros((width + 2, width + 2)))

    @staticmethod
    def from_cells(cell_rows, width: int) -> "Moments":
        """Build from collected ``(i, j, value)`` rows of the upper triangle (or the full matrix)."""
        k = width + 2
        m = np.zeros((k, k), dtype=np.float64)
        for r in cell_rows:
            i, j, v = int(r[0]), int(r[1]), float(r[2])
            if i < 0:
                continue
            m[i, j] = v
            m[j, i] = v
        return Moments(m)


def collect_moments(rows: DataFrame, width: int, label_col: str = "year",
                    features_col: str = "features") -> Moments:
    """Run the moments pass and bring the O(d^2) matrix to the driver."""
    cells = moment_cells(rows, width, label_col, features_col).collect()
    return Moments.from_cells(cells, width)


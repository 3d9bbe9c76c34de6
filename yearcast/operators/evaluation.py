"""Score held-out rows with a fitted model and summarise the errors.

Label and prediction come from the same row (a projection), so pairing never
depends on the position of values in separate lists, and scoring adds no
exchange before the final aggregate.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearcast.functions import linear as LF
from yearcast.operators.profile import fill_gaps
from yearcast.operators.regression import LinearModel


def score(rows: DataFrame, model: LinearModel, id_col: str = "line_id", label_col: str = "year",
          features_col: str = "features") -> DataFrame:
    """``(id, year, prediction, abs_error)`` for every row; predictions unrounded and unclamped."""
    pred = model.prediction(F.col(features_col))
    scored = rows.select(F.col(id_col), F.col(label_col).alias("year"), pred.alias("prediction"))
    return scored.withColumn("abs_error", LF.abs_error(F.col("year"), F.col("prediction")))


def predictions_table(rows: DataFrame, model: LinearModel, id_col: str = "line_id",
                      low: float = LF.DEFAULT_LOW, high: float = LF.DEFAULT_HIGH) -> DataFrame:
    """Every prediction form: raw, rounded for display, clamped, and the raw absolute error."""
    s = score(rows, model, id_col)
    p = F.col("prediction")
    return s.select(id_col, "year", "prediction",
                    LF.round_half_away(p).alias("prediction_rounded"),
                    LF.clamp(p, low, high).alias("prediction_clamped"),
                    "abs_error")


def mae(scored: DataFrame) -> DataFrame:
    """``(n_test, mae)`` from a scored frame."""
    return scored.agg(F.count(F.lit(1)).alias("n_test"), F.avg("abs_error").alias("mae"))


def clamp_report(scored: DataFrame, low: float = LF.DEFAULT_LOW, high: float = LF.DEFAULT_HIGH) -> DataFrame:
    """Rows moved up or down by the clamp and the error before and after it."""
    p = F.col("prediction")
    clamped = LF.clamp(p, low, high)
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(p < low, 1)).alias("n_low"),
        F.count(F.when(p > high, 1)).alias("n_high"),
        F.avg("abs_error").alias("mae"),
        F.avg(LF.abs_error(F.col("year"), clamped)).alias("mae_clamped"),
    )


def fit_quality(scored: DataFrame) -> DataFrame:
    """Held-out ``n_test``, MAE, RMSE and R² (against the held-out mean) in one aggregate."""
    e = F.col("prediction") - F.col("year")
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg("abs_error").alias("mae"),
        F.avg(e * e).alias("mse"),
        F.var_pop(F.col("year").cast("double")).alias("var"),
    )
    return agg.select(
        "n_test", "mae", F.sqrt("mse").alias("rmse"),
        F.when(F.col("var") > 0, F.lit(1.0) - F.col("mse") / F.col("var")).alias("r2"),
    )


def error_by_label(scored: DataFrame) -> DataFrame:
    """Per true label: count, mean absolute error and mean signed error (prediction - label)."""
    return scored.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("abs_error").alias("mae"),
        F.avg(F.col("prediction") - F.col("year")).alias("bias"),
    )


def error_histogram(scored: DataFrame) -> DataFrame:
    """Signed whole-year errors ``round(prediction) - year``, gaps filled.

    Fails, naming their number, if predictions are too far off for a whole-year error.
    """
    err = (F.round(F.col("prediction"), 0) - F.col("year")).try_cast("int")
    counts = scored.select(err.alias("error")).groupBy("error").agg(F.count(F.lit(1)).alias("n"))
    lost = F.raise_error(F.concat(F.col("n").cast("string"), F.lit(" predictions have no error in whole years: null, or beyond the integer range")))
    return fill_gaps(counts.select(F.coalesce("error", lost.cast("int")).alias("error"), "n"), "error", ["n"])


def worst_predictions(scored: DataFrame, k: int = 20, id_col: str = "line_id") -> DataFrame:
    """The ``k`` rows with the largest absolute error (ties by id), ranked from 1.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of
    k rows per task, not a full sort; ranks are assigned over those k rows.
    """
    top = scored.orderBy(F.desc("abs_error"), F.asc(id_col)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("abs_error"), F.asc(id_col)))
    return top.select(rank.cast("int").alias("rank"), id_col, "year", "prediction", "abs_error")


def head_predictions(scored: DataFrame, k: int = 4, id_col: str = "line_id") -> DataFrame:
    """The first ``k`` rows in file order (smallest ids), raw and rounded predictions."""
    top = scored.orderBy(F.asc(id_col)).limit(k)
    return top.select(id_col, "prediction", LF.round_half_away(F.col("prediction")).alias("prediction_rounded"))


def errors_of_models(rows: DataFrame, models: list, width: int) -> list[float | None]:
    """Mean absolute error of every weight vector in ``models`` (intercept last), from one scan; None without rows."""
    weights = np.array(models, dtype=np.float64).T

    def total(batches):
        import numpy as np
        import pyarrow as pa

        sums, n = np.zeros(weights.shape[1]), 0
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, width)
            year = batch.column(0).to_numpy(zero_copy_only=False)
            sums += np.abs(year[:, None] - x @ weights[:-1] - weights[-1]).sum(axis=0)
            n += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums), pa.array(np.full(len(sums), n))], names=["model", "error", "n"])

    parts = rows.select(F.col("year").cast("double"), "features").mapInArrow(total, "model long, error double, n long")
    found = {r["model"]: r["mae"] for r in parts.groupBy("model").agg(F.try_divide(F.sum("error"), F.sum("n")).alias("mae")).collect()}
    return [found.get(k) for k in range(len(models))]

"""Each fitting row predicted by the least-squares model of all the other rows, without a fit for each.

A row's leverage ``h`` is the share of its own label in its fitted value.  Taking the row out of the fit turns its
residual ``e`` into ``e / (1 - h)``, so one pass for the fit and one for the rows give every such prediction.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.operators.moments import Moments, collect_moments, grouped_moments
from yearcast.operators.regression import LinearModel, fit_ols_from_moments
from yearcast.operators.solve import SingularSystemError, scaled_system
from yearcast.plans.workspace import run_dir

#: Above this leverage ``1 - h`` loses digits, and the row gets a fit of its own.  Leverages add up to the number of
#: columns, so there are never more such rows than columns.
OWN_FIT = 0.999


def left_out_predictions(rows: DataFrame, width: int, id_col: str = "line_id") -> tuple[DataFrame, LinearModel]:
    """``(id_col, year, prediction)`` of every row, and the model fitted on all of them.

    The prediction is null where the other rows alone leave the fit singular.  Ids must be unique; a singular fit of
    all rows raises ``SingularSystemError``.
    """
    spark = rows.sparkSession
    moments = collect_moments(rows, width)
    model = fit_ols_from_moments(moments)[0]
    weights = np.array(model.weights)
    gram, _, norms = scaled_system(moments)
    root = (np.linalg.inv(np.linalg.cholesky(gram)) / norms).T  # a row times this has its leverage as squared length

    def score(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            n = batch.num_rows
            z = np.column_stack([batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(n, width), np.ones(n)])
            year = batch.column(1).to_numpy(zero_copy_only=False)
            leverage = np.square(z @ root).sum(axis=1)
            with np.errstate(all="ignore"):
                prediction = year - (year - z @ weights) / (1 - leverage)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prediction), pa.array(leverage)],
                                             names=["id", "year", "prediction", "leverage"])

    kind = rows.schema[id_col].dataType.simpleString()
    path = run_dir(spark, "left-out-predictions")
    schema = f"id {kind}, year int, prediction double, leverage double"
    rows.select(F.col(id_col).alias("id"), F.col("year").cast("int"), "features").mapInArrow(score, schema).write.parquet(path)
    scored = spark.read.schema(schema).parquet(path)
    own = [r["id"] for r in scored.where(F.col("leverage") > OWN_FIT).select("id").collect()]
    result = scored.where(F.col("leverage") <= OWN_FIT).select(F.col("id").alias(id_col), "year", "prediction")
    if own:
        place = F.coalesce(F.array_position(F.array(*map(F.lit, own)), F.col(id_col)), F.lit(0))
        fitted = _own_fits(grouped_moments(rows, width, place), width)
        fixed = spark.createDataFrame([(own[k - 1], *found) for k, found in fitted.items()], f"{id_col} {kind}, year int, prediction double")
        result = result.unionByName(fixed)
    return result, model


def _own_fits(parts: dict[int, Moments], width: int) -> dict[int, tuple[int, float | None]]:
    """Year and prediction of the single row of every part but part 0, from a fit on all other parts."""
    found = {}
    for k in parts.keys() - {0}:
        year, *row = parts[k].matrix[-1]
        try:
            others = sum((m for other, m in parts.items() if other != k), Moments.zeros(width))
            prediction = float(np.dot(row, fit_ols_from_moments(others)[0].weights))
        except SingularSystemError:
            prediction = None
        found[k] = (int(year), prediction)
    return found

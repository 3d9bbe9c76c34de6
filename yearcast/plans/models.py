"""Jobs that choose, check and apply year models over a folder of line tables.

Each takes ``(spark, data_dir)``.  Fits come from moments, which add up: one scan of the
training lines gives the sums of every fold or class of rows, and each model is solved from
the sums of those that it may see.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions import linear as LF
from yearcast.functions.lines import DEFAULT_WIDTH
from yearcast.operators import duplicates as D
from yearcast.operators.moments import Moments, collect_moments, grouped_moments
from yearcast.operators.regression import LinearModel, fit_ols_from_moments, weights_frame
from yearcast.operators.robust import fit_least_absolute
from yearcast.operators.solve import SingularSystemError, inverse_gram, solve_ridge, training_loss
from yearcast.plans.songs import test_path, train_path, typed_rows
from yearcast.plans.workspace import job_dir, run_dir

UNKNOWN_YEAR = 0  # the export's code for a song whose year is not known
PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0)
FOLDS = 5


def known_year() -> Column:
    return F.col("year") != UNKNOWN_YEAR


def matrix_times_vector(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """``(i, value)``: a matrix of one row ``(i, row)`` per index times a one-row table ``(vector)``.

    Rows stay where they are; only the vector, as long as a row, is sent to them.
    """
    values = vector.first()["vector"]
    return matrix.select("i", LF.dot(F.col("row"), F.array(*map(F.lit, values))).alias("value"))


def weight_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, standard error and t-value of every feature and the intercept."""
    m = collect_moments(typed_rows(spark, train_path(data_dir)), DEFAULT_WIDTH)
    inverse = inverse_gram(m)
    rows = [(k + 1, row.tolist()) for k, row in enumerate(inverse)]
    matrix = spark.createDataFrame(rows, "i int, row array<double>")
    weights = matrix_times_vector(matrix, spark.createDataFrame([(m.xty.tolist(),)], "vector array<double>"))
    free = m.n - len(inverse)
    variance = max(0.0, training_loss(m, fit_ols_from_moments(m)[1].weights) * m.n) / free if free > 0 else None
    error = F.sqrt(F.lit(variance).cast("double") * F.element_at("row", F.col("i")))
    return weights.join(matrix.select("i", error.alias("std_error")), "i").select(
        "i", F.col("value").alias("weight"), "std_error",
        F.when(F.col("std_error") > 0, F.col("value") / F.col("std_error")).alias("t_value"))


def complete_years(spark: SparkSession, train_location: str, out_path: str,
                   width: int = DEFAULT_WIDTH) -> LinearModel | None:
    """Write the training table with unknown years filled: ``line_id, year, features, filled``.

    Returns the model, fitted on rows of known year only, or None if no year is unknown and none can be fitted.
    A rerun replaces the table.
    """
    train = typed_rows(spark, train_location, width)
    try:
        model = fit_ols_from_moments(collect_moments(train.where(known_year()), width))[0]
    except SingularSystemError:
        if not train.where(~known_year()).isEmpty():
            raise
        model = None
    year = F.col("year")
    if model is not None:
        year = F.when(known_year(), year).otherwise(LF.round_half_away(LF.clamp(model.prediction(F.col("features")))))
    train.select("line_id", year.alias("year"), "features", (~known_year()).alias("filled")).write.mode("overwrite").parquet(out_path)
    return model


def fill_unknown_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated year of every training song whose year is unknown; the completed table is written beside it."""
    train = train_path(data_dir)
    out = f"{job_dir(spark, 'fill_unknown_years', train)}/completed"
    model = complete_years(spark, train, out)
    prediction = F.lit(None).cast("double") if model is None else model.prediction(F.col("features"))
    return spark.read.parquet(out).where("filled").select("line_id", prediction.alias("prediction"), F.col("year").alias("year_filled"))


def select_regularisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated and held-out error of every penalty on large weights, and the one to choose."""
    fold = F.pmod("line_id", F.lit(FOLDS)).cast("int")
    train = typed_rows(spark, train_path(data_dir)).where(known_year())
    test = typed_rows(spark, test_path(data_dir)).where(known_year())
    folds = grouped_moments(train, DEFAULT_WIDTH, fold)
    total = sum(folds.values(), Moments.zeros(DEFAULT_WIDTH))
    # A fold without rows needs no model of its own.
    others = {k: sum((m for g, m in folds.items() if g != k), Moments.zeros(DEFAULT_WIDTH)) for k in folds}

    def error(models: dict[int, np.ndarray]) -> Column:
        """Mean absolute error where each row is scored by the model of its fold."""
        weights = F.array(*(F.array(*map(F.lit, models.get(k, np.zeros(DEFAULT_WIDTH + 1)).tolist())) for k in range(FOLDS)))
        own = F.element_at(weights, fold + 1)
        return F.avg(F.abs(F.col("year") - LF.dot(LF.with_intercept(F.col("features")), own)))

    cv = train.agg(*(error({k: solve_ridge(m, p) for k, m in others.items()}).alias(f"p{n}") for n, p in enumerate(PENALTIES))).first()
    held_out = test.agg(*(F.avg(LF.abs_error(F.col("year"), LF.linear_predict(F.col("features"), solve_ridge(total, p)))).alias(f"p{n}")
                          for n, p in enumerate(PENALTIES))).first()
    best = min(range(len(PENALTIES)), key=lambda n: (cv[n], -PENALTIES[n]))
    return spark.createDataFrame([(p, cv[n], held_out[n], n == best) for n, p in enumerate(PENALTIES)],
                                 "penalty double, cv_mae double, test_mae double, chosen boolean")


def cleaned_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error with each fault of the exports left in or taken out.

    Songs are compared by hash first, so only rows whose hash repeats are grouped by their exact values.  One more scan
    gives the training sums of the other rows and of the copies, by known and unknown year; every variant's fit adds
    up the classes that it keeps.
    """
    train = D.with_key(typed_rows(spark, train_path(data_dir)))
    test = D.with_key(typed_rows(spark, test_path(data_dir)))
    repeated, common = D.repeated_hashes(train), D.common_hashes(test, train)
    flagged = train.join(repeated.withColumn("copy", F.lit(2)), "h", "left").select("year", "features", F.coalesce("copy", F.lit(0)).alias("class"))
    once = train.join(repeated, "h", "left_semi").select("year", "features").distinct().withColumn("class", F.lit(4))
    unknown = (~known_year()).cast("int")
    sums = grouped_moments(flagged.unionByName(once), DEFAULT_WIDTH, F.col("class") + unknown)

    # Classes: 0 single songs, 2 all copies, 4 one copy of each; one more where the year is unknown.
    variants = {"all": (0, 1, 2, 3), "known_years": (0, 2), "distinct_songs": (0, 1, 4, 5), "unleaked": (0, 1, 2, 3), "clean": (0, 4)}
    songs = train.join(common, "h", "left_semi").select("year", "features").distinct().withColumn("leaked", F.lit(True))
    held_out = test.join(songs, ["year", "features"], "left").withColumn("leaked", F.coalesce("leaked", F.lit(False)))
    figures, n_train = [], {}
    for name, classes in variants.items():
        m = sum((sums[c] for c in classes if c in sums), Moments.zeros(DEFAULT_WIDTH))
        n_train[name] = int(m.n)
        kept = F.lit(True)
        if name in ("known_years", "clean"):
            kept &= known_year()
        if name in ("unleaked", "clean"):
            kept &= ~F.col("leaked")
        try:
            miss = LF.abs_error(F.col("year"), fit_ols_from_moments(m)[0].prediction(F.col("features")))
        except SingularSystemError:
            miss = F.lit(None).cast("double")
        figures += [F.count_if(kept).alias(f"n_{name}"), F.avg(F.when(kept, miss)).alias(f"mae_{name}")]
    found = held_out.agg(*figures).first()
    return spark.createDataFrame([(v, n_train[v], found[f"n_{v}"], found[f"mae_{v}"]) for v in variants],
                                 "variant string, n_train bigint, n_test bigint, mae double")


def robust_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of least absolute error, proven to be within a percent of the best; lines are parsed once."""
    path = run_dir(spark, "robust_weights")
    typed_rows(spark, train_path(data_dir)).select("year", "features").write.parquet(path)
    return weights_frame(spark, fit_least_absolute(spark.read.parquet(path), DEFAULT_WIDTH))

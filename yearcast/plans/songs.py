"""Song-year analysis jobs over a folder of line tables.

Each public function takes ``(spark, data_dir)`` where ``data_dir`` holds the
Parquet line tables ``train_lines``, ``test_lines`` (``line_id``, ``value``),
and returns a DataFrame.  The cluster jobs also exist with explicit train and
test locations (:func:`evaluate_plain`, :func:`evaluate_fused`,
:func:`evaluate_scaled_clamped`).

Plan shape shared by every fitted figure: one scan of the training lines
(validate, type, partial moments per task, p^2-key aggregate), a p x p solve
on the driver, then one scan of the held-out lines that scores with literal
weights and aggregates.  No table-sized data is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions import linear as LF
from yearcast.functions.lines import DEFAULT_WIDTH
from yearcast.operators import duplicates as D
from yearcast.operators import evaluation as E
from yearcast.operators import moments as M
from yearcast.operators import parse as P
from yearcast.operators import profile as PR
from yearcast.operators.regression import (
    fit_ols_from_moments,
    fit_ols_iterative,
    weights_frame,
)
from yearcast.operators.solve import check_norms, condition_numbers, solve_scaled
from yearcast.plans.workspace import job_dir, shared_dir
from yearcast.sources.lines import read_line_table, read_lines

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def train_path(data_dir: str) -> str:
    """Location of the training line table in ``data_dir``."""
    return table_path(data_dir, "train_lines")


def test_path(data_dir: str) -> str:
    """Location of the held-out line table in ``data_dir``."""
    return table_path(data_dir, "test_lines")


def typed_rows(spark: SparkSession, path: str, width: int = DEFAULT_WIDTH, fmt: str = "parquet",
               numbered: bool = True) -> DataFrame:
    """Valid lines of the export at ``path`` (a Parquet line table, or plain text with ``fmt="text"``).

    Text lines are numbered in a pass of their own; without ``numbered`` their ``line_id`` is null.
    """
    return P.parse_labeled(read_lines(spark, path, fmt, numbered), width=width)


def fit_from_location(spark: SparkSession, path: str, width: int = DEFAULT_WIDTH,
                      scaled: bool = False, fmt: str = "parquet"):
    """Moments pass over the training lines at ``path`` and the driver-side solve."""
    m = M.collect_moments(typed_rows(spark, path, width, fmt, numbered=False), width)
    model, sol = fit_ols_from_moments(m, scaled)
    return model, sol, m


# ---------------------------------------------------------------- ingest views

def parse_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid training lines as ``(line_id, year, features)``."""
    return typed_rows(spark, train_path(data_dir))


def invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid training lines with their field count and first failing rule."""
    return P.invalid_lines(read_line_table(spark, train_path(data_dir)))


def repaired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined songs of both exports whose values are all there, but in another export's format."""
    train, test = (P.repaired_lines(read_line_table(spark, path(data_dir))).select(F.lit(source).alias("source"), "line_id", "year", "features")
                   for source, path in (("train", train_path), ("test", test_path)))
    return train.unionByName(test)


def width_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training lines counted by comma-separated field count."""
    return P.width_census(read_line_table(spark, train_path(data_dir)))


def feature_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature width of the training export, from its first all-numeric line."""
    return P.feature_width(read_line_table(spark, train_path(data_dir)))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training lines whose exact text occurs more than once."""
    return D.duplicate_lines(read_line_table(spark, train_path(data_dir)))


def approx_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raw lines per export (HyperLogLog++, about 1% error); 0 for an empty one."""
    train, test = (D.approx_distinct(read_line_table(spark, path(data_dir))).select(F.lit(source).alias("source"), "n_distinct")
                   for source, path in (("train", train_path), ("test", test_path)))
    return train.unionByName(test)


# ---------------------------------------------------------------- row operators

def project_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label of every valid training line."""
    return parse_labeled(spark, data_dir).select("line_id", "year")


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature vector of every valid training line."""
    return parse_labeled(spark, data_dir).select("line_id", "features")


def with_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid training line's features with the constant 1.0 appended as the last column."""
    return parse_labeled(spark, data_dir).select("line_id", LF.with_intercept(F.col("features")).alias("features"))


def abs_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute error of every held-out prediction."""
    return _scored_test(spark, data_dir).select("line_id", "abs_error")


def decade_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis labels of the year histogram: the year when divisible by ten, else empty."""
    return label_histogram(spark, data_dir).select("year", "tick")


# ---------------------------------------------------------------- profiles

def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of valid training lines."""
    return PR.profile(parse_labeled(spark, data_dir)).select("n")


def label_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and mean of the training years."""
    return PR.profile(parse_labeled(spark, data_dir)).select("year_sum", "year_mean")


def label_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of the training years (NULL below two rows)."""
    return PR.profile(parse_labeled(spark, data_dir)).select("year_stddev")


def label_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest training year."""
    return PR.profile(parse_labeled(spark, data_dir)).select("year_min", "year_max")


def column_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum over training rows of feature 1 times feature 2."""
    return PR.profile(parse_labeled(spark, data_dir)).select("f1_dot_f2")


def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the training labels and the first two features."""
    return PR.profile(parse_labeled(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid training lines per year present."""
    return PR.label_counts(parse_labeled(spark, data_dir))


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled training year histogram with decade tick labels, ascending."""
    return PR.label_histogram(parse_labeled(spark, data_dir))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation, extremes and L2 norm of every training feature."""
    return PR.feature_summary(parse_labeled(spark, data_dir))


def zscore_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features centred and divided by their training deviations."""
    return PR.zscore_features(parse_labeled(spark, data_dir))


def approx_year_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate training year quantiles at 1, 5, 25, 50, 75, 95 and 99 percent."""
    return PR.approx_quantiles(parse_labeled(spark, data_dir), QUANTILES)


def year_mix_train_vs_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out year counts and shares side by side, gaps filled."""
    return PR.year_mix(parse_labeled(spark, data_dir), typed_rows(spark, test_path(data_dir)))


# ---------------------------------------------------------------- moments

def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.moment_cells(parse_labeled(spark, data_dir), DEFAULT_WIDTH)


def xty(spark: SparkSession, data_dir: str) -> DataFrame:
    """``X^T y`` of the training rows, intercept entry last."""
    return M.xty_table(_cells(spark, data_dir))


def gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of ``X^T X`` of the training rows (intercept column last)."""
    return M.gram_table(_cells(spark, data_dir))


def column_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 norm of every training column, the intercept column (square root of n) last."""
    return M.norms_table(_cells(spark, data_dir))


def moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``X^T y`` (row 0) stacked on ``X^T X`` (rows 1..d+1)."""
    return M.stacked_table(_cells(spark, data_dir))


def leading_block_rows(m: M.Moments, weights: np.ndarray, k: int = 4) -> list:
    """First ``k`` entries of ``X^T y`` and of the weights, and the leading ``k x k`` block of ``X^T X``."""
    k = min(k, len(weights))
    rows = [("xty", i + 1, 0, float(m.xty[i])) for i in range(k)]
    g = m.gram
    rows += [("gram", i + 1, j + 1, float(g[i, j])) for i in range(k) for j in range(k)]
    rows += [("weight", i + 1, 0, float(weights[i])) for i in range(k)]
    return rows


def gram_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading entries of ``X^T y``, the 4 x 4 block of ``X^T X`` and the first four weights."""
    model, sol, m = fit_from_location(spark, train_path(data_dir))
    return spark.createDataFrame(leading_block_rows(m, sol.weights),
                                 "what string, i int, j int, value double")


def ols_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares weights of year on the 90 features, intercept last."""
    model, sol, m = fit_from_location(spark, train_path(data_dir))
    return weights_frame(spark, sol.weights)


def ols_weights_fused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares weights solved from the stacked ``[X^T y; X^T X]`` of one pass."""
    m = M.collect_moments(parse_labeled(spark, data_dir), DEFAULT_WIDTH)
    _, sol = fit_ols_from_moments(m)
    return weights_frame(spark, sol.weights)


def ols_weights_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column norms and the least-squares weights in L2-scaled space."""
    m = M.collect_moments(parse_labeled(spark, data_dir), DEFAULT_WIDTH)
    sol = solve_scaled(m)
    data = [(k + 1, float(n), float(w)) for k, (n, w) in enumerate(zip(sol.norms, sol.scaled_weights))]
    return spark.createDataFrame(data, "i int, norm double, weight_scaled double")


def condition_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition number of the Gram matrix before and after L2 column scaling."""
    m = M.collect_moments(parse_labeled(spark, data_dir), DEFAULT_WIDTH)
    raw, scaled = condition_numbers(m)
    return spark.createDataFrame([(raw, scaled)], "cond_raw double, cond_scaled double")


def ols_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares reached by L-BFGS passes over the training rows."""
    w, iters = fit_ols_iterative(parse_labeled(spark, data_dir))
    data = [(k + 1, float(v), iters) for k, v in enumerate(w)]
    return spark.createDataFrame(data, "i int, weight double, iterations int")


# ---------------------------------------------------------------- scoring

def _scored_test(spark: SparkSession, data_dir: str, scaled: bool = False) -> DataFrame:
    model, _, _ = fit_from_location(spark, train_path(data_dir), scaled=scaled)
    return E.score(typed_rows(spark, test_path(data_dir)), model)


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the training fit, unrounded and unclamped."""
    return _scored_test(spark, data_dir).select("line_id", "prediction")


def predict_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions rounded to whole years, halves away from zero."""
    s = _scored_test(spark, data_dir)
    return s.select("line_id", LF.round_half_away(F.col("prediction")).alias("prediction_rounded"))


def predict_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions held inside 1930..2010."""
    s = _scored_test(spark, data_dir)
    return s.select("line_id", LF.clamp(F.col("prediction")).alias("prediction_clamped"))


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out line's true year, prediction and absolute error, from the same row."""
    return _scored_test(spark, data_dir)


def head_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four held-out predictions in file order, raw and rounded."""
    return E.head_predictions(_scored_test(spark, data_dir))


def clamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error before and after clamping, with predictions moved each way."""
    return E.clamp_report(_scored_test(spark, data_dir))


def fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out MAE, RMSE and R² of the training fit."""
    return E.fit_quality(_scored_test(spark, data_dir))


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of the held-out predictions (unrounded, unclamped)."""
    return E.mae(_scored_test(spark, data_dir)).select("mae")


def mae_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out count, mean absolute error and bias per true year."""
    return E.error_by_label(_scored_test(spark, data_dir))


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty held-out lines with the largest absolute error, ranked."""
    return E.worst_predictions(_scored_test(spark, data_dir), 20)


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed whole-year held-out errors, gaps filled."""
    return E.error_histogram(_scored_test(spark, data_dir))


def scale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with every column (intercept included) divided by its training norm."""
    m = M.collect_moments(parse_labeled(spark, data_dir), DEFAULT_WIDTH)
    norms = m.norms
    check_norms(norms)
    test = typed_rows(spark, test_path(data_dir))
    return test.select("line_id", "year", LF.scale_features(F.col("features"), list(norms)).alias("features_scaled"))


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out lines whose year and features also occur in the training export."""
    return D.overlap_counts(typed_rows(spark, test_path(data_dir)), parse_labeled(spark, data_dir))


# ---------------------------------------------------------------- cluster jobs

def evaluate_plain(spark: SparkSession, train_location: str, test_location: str,
                   width: int = DEFAULT_WIDTH, fmt: str = "parquet") -> DataFrame:
    """Fit least squares on the training lines and report ``(n_test, mae)`` on the test lines."""
    model, _, _ = fit_from_location(spark, train_location, width, fmt=fmt)
    return E.mae(E.score(typed_rows(spark, test_location, width, fmt, numbered=False), model))


def evaluate_fused(spark: SparkSession, train_location: str, test_location: str,
                   width: int = DEFAULT_WIDTH, fmt: str = "parquet") -> DataFrame:
    """As :func:`evaluate_plain`; ``X^T y`` and ``X^T X`` come from one stacked moments pass."""
    m = M.collect_moments(typed_rows(spark, train_location, width, fmt, numbered=False), width)
    model, _ = fit_ols_from_moments(m)
    return E.mae(E.score(typed_rows(spark, test_location, width, fmt, numbered=False), model))


def evaluate_scaled_clamped(spark: SparkSession, train_location: str, test_location: str,
                            width: int = DEFAULT_WIDTH, low: float = LF.DEFAULT_LOW,
                            high: float = LF.DEFAULT_HIGH, fmt: str = "parquet") -> DataFrame:
    """Fit on columns scaled by their training L2 norms, clamp predictions, report the error."""
    model, _, _ = fit_from_location(spark, train_location, width, scaled=True, fmt=fmt)
    scored = E.score(typed_rows(spark, test_location, width, fmt, numbered=False), model)
    return E.clamp_report(scored, low, high).select("n_test", "n_low", "n_high", "mae_clamped")


def cluster_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training lines, mean absolute error on the held-out lines."""
    return evaluate_plain(spark, train_path(data_dir), test_path(data_dir))


def cluster_regression_fused(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`cluster_regression`, both training sums from one stacked pass."""
    return evaluate_fused(spark, train_path(data_dir), test_path(data_dir))


def cluster_regression_scaled_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on L2-scaled columns, clamp to 1930..2010, report the clamped error."""
    return evaluate_scaled_clamped(spark, train_path(data_dir), test_path(data_dir))


# ---------------------------------------------------------------- local analysis

@dataclass
class LocalAnalysis:
    summary: DataFrame          # one row of headline figures
    histogram: DataFrame        # (year, n, tick), gap filled, ascending
    leading_block: list         # (what, i, j, value) rows
    head: list                  # first four test rows: (line_id, prediction, prediction_rounded)
    scaled_weights: np.ndarray  # weights of the refit on L2-scaled columns
    norms: np.ndarray


LOCAL_SUMMARY_SCHEMA = ("n_train bigint, year_mean double, year_stddev double, year_min int, "
                        "year_max int, f1_dot_f2 double, n_test bigint, mae double, mae_clamped double")


def label_profile(label_counts: DataFrame) -> DataFrame:
    """``(n, s, q, lo, hi)`` from ``(year, n)`` rows: count, sum and sum of squares, exact.

    Sums are taken in ``decimal(38, 0)``, so the deviation derived from them
    has no cancellation error whatever the row count.
    """
    y = F.col("year").cast("decimal(38,0)")
    n = F.col("n").cast("decimal(38,0)")
    return label_counts.agg(F.sum("n").cast("long").alias("n"), F.sum(y * n).alias("s"),
                            F.sum(y * y * n).alias("q"), F.min("year").alias("lo"), F.max("year").alias("hi"))


def local_analysis(spark: SparkSession, train_location: str, test_location: str,
                   width: int = DEFAULT_WIDTH, fmt: str = "parquet") -> LocalAnalysis:
    """Profile the training rows, fit, and score the test rows plainly and clamped.

    One scan of the training lines yields the moment cells and the per-label
    counts together; that small table (O(d^2 + labels) rows) is checkpointed to
    the shared folder, and the profile, the gap-filled histogram, the leading
    block, the plain fit and the scaled refit all derive from it.  One scan of
    the test lines gives both errors and a top-k gives the first four
    predictions.
    """
    shared_dir(spark)
    train = typed_rows(spark, train_location, width, fmt, numbered=False)
    cells = M.moment_cells(train, width, label_counts=True).checkpoint()
    m = M.Moments.from_cells(cells.where(F.col("i") >= 0).collect(), width)
    counts = cells.where(F.col("i") == M.LABEL_COUNT_ROW).select(
        F.col("j").alias("year"), F.round("value").cast("long").alias("n"))
    prof = label_profile(counts).collect()[0]
    n_train = int(prof["n"] or 0)
    mean = std = None
    if n_train:
        s_, q_ = int(prof["s"]), int(prof["q"])
        mean = s_ / n_train
        if n_train >= 2:
            std = float(np.sqrt((q_ * n_train - s_ * s_) / (n_train * (n_train - 1))))
    f12 = float(m.matrix[1, 2]) if (n_train and width >= 2) else None
    hist = PR.fill_gaps(counts, "year", ["n"]).select(
        "year", "n", LF.tick_label(F.col("year")).alias("tick")).orderBy("year")

    model, sol = fit_ols_from_moments(m)
    scaled = solve_scaled(m)

    test = E.score(typed_rows(spark, test_location, width, fmt), model)
    metrics = E.clamp_report(test).collect()[0]
    head = E.head_predictions(test).collect()

    summary = spark.createDataFrame(
        [(n_train, mean, std, prof["lo"], prof["hi"], f12, metrics["n_test"], metrics["mae"],
          metrics["mae_clamped"])], LOCAL_SUMMARY_SCHEMA)
    return LocalAnalysis(summary, hist, leading_block_rows(m, sol.weights), head,
                         scaled.scaled_weights, scaled.norms)


def local_song_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline row of the local analysis (see :func:`local_analysis`); the histogram is written beside it."""
    train, test = train_path(data_dir), test_path(data_dir)
    result = local_analysis(spark, train, test)
    result.histogram.write.mode("overwrite").parquet(f"{job_dir(spark, 'local_song_analysis', train, test)}/histogram")
    return result.summary

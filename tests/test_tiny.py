"""Hand-checkable two-feature fixture: training rows satisfy year = 2*x1 - 3*x2 + 1990 exactly."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import close
from yearcast.functions import linear as LF
from yearcast.operators import evaluation as E
from yearcast.operators import moments as M
from yearcast.operators import parse as P
from yearcast.operators import profile as PR
from yearcast.operators.regression import fit_ols_from_moments
from yearcast.operators.solve import condition_numbers, solve_scaled
from yearcast.plans.songs import label_profile, local_analysis

TRAIN = ["1990,0,0", "1992,1,0", "1987,0,1", "1989,1,1", "1994,2,0", "1992,4,2"]
TEST = ["1991,0.125,0", "1930,0,30", "2005,20,0", "1989,1,1"]


def lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string")


@pytest.fixture(scope="module")
def train(spark):
    return P.parse_labeled(lines(spark, TRAIN), width=2).cache()


@pytest.fixture(scope="module")
def test_rows(spark):
    return P.parse_labeled(lines(spark, TEST), width=2).cache()


@pytest.fixture(scope="module")
def tiny_moments(train):
    return M.collect_moments(train, 2)


def test_profile(train):
    r = PR.profile(train).collect()[0]
    assert (r.n, r.year_sum, r.year_min, r.year_max) == (6, 11944, 1987, 1994)
    assert close(r.year_mean, 1990.666667, rel=1e-6)
    assert close(r.year_stddev, math.sqrt(94 / 15))
    assert close(r.f1_dot_f2, 9.0)


def test_histogram_gap_filled_with_ticks(train):
    rows = [tuple(r) for r in PR.label_histogram(train).collect()]
    assert [r[0] for r in rows] == list(range(1987, 1995))
    assert [r[1] for r in rows] == [1, 0, 1, 1, 0, 2, 0, 1]
    assert [r[2] for r in rows] == ["", "", "", "1990", "", "", "", ""]


def test_moments(tiny_moments):
    assert np.allclose(tiny_moments.xty, [15937, 7960, 11944])
    assert np.allclose(tiny_moments.gram, [[22, 9, 8], [9, 6, 4], [8, 4, 6]])
    assert np.allclose(tiny_moments.norms, [math.sqrt(22), math.sqrt(6), math.sqrt(6)])


def test_weights_plain_and_scaled(tiny_moments):
    model, sol = fit_ols_from_moments(tiny_moments)
    assert np.allclose(sol.weights, [2, -3, 1990], atol=1e-9)
    scaled = solve_scaled(tiny_moments)
    assert np.allclose(scaled.scaled_weights, [9.380832, -7.348469, 4874.484588], atol=1e-6)


def test_scoring_round_clamp_mae(spark, tiny_moments, test_rows):
    model, _ = fit_ols_from_moments(tiny_moments)
    table = E.predictions_table(test_rows, model).orderBy("line_id").collect()
    assert np.allclose([r.prediction for r in table], [1990.25, 1900, 2030, 1989])
    assert [r.prediction_rounded for r in table] == [1990, 1900, 2030, 1989]
    assert np.allclose([r.prediction_clamped for r in table], [1990.25, 1930, 2010, 1989])
    rep = E.clamp_report(E.score(test_rows, model)).collect()[0]
    assert (rep.n_test, rep.n_low, rep.n_high) == (4, 1, 1)
    assert close(rep.mae, 13.9375) and close(rep.mae_clamped, 1.4375)


def test_scaled_model_scores_like_plain(tiny_moments, test_rows):
    plain, _ = fit_ols_from_moments(tiny_moments)
    scaled, _ = fit_ols_from_moments(tiny_moments, scaled=True)
    a = E.score(test_rows, plain).orderBy("line_id").collect()
    b = E.score(test_rows, scaled).orderBy("line_id").collect()
    assert np.allclose([r.prediction for r in a], [r.prediction for r in b], atol=1e-9)


def test_exact_label_profile(train):
    r = label_profile(PR.label_counts(train)).collect()[0]
    assert (r.n, int(r.s), r.lo, r.hi) == (6, 11944, 1987, 1994)
    assert (int(r.q) * 6 - int(r.s) ** 2) / (6 * 5) == pytest.approx(94 / 15)


def test_local_analysis_on_line_tables(spark, tmp_path):
    import os

    for name, rows in (("train", TRAIN), ("test", TEST)):
        spark.createDataFrame(list(enumerate(rows)), "line_id bigint, value string").write.parquet(
            os.path.join(str(tmp_path), name))
    res = local_analysis(spark, os.path.join(str(tmp_path), "train"), os.path.join(str(tmp_path), "test"), width=2)
    r = res.summary.collect()[0]
    assert (r.n_train, r.year_min, r.year_max, r.n_test) == (6, 1987, 1994, 4)
    assert close(r.year_stddev, math.sqrt(94 / 15)) and close(r.f1_dot_f2, 9.0)
    assert close(r.mae, 13.9375) and close(r.mae_clamped, 1.4375)
    assert [x.n for x in res.histogram.collect()] == [1, 0, 1, 1, 0, 2, 0, 1]
    assert [x.prediction_rounded for x in res.head] == [1990, 1900, 2030, 1989]
    assert np.allclose(res.scaled_weights, [9.380832, -7.348469, 4874.484588], atol=1e-6)


def test_condition_numbers_drop_with_scaling(tiny_moments):
    raw, scaled = condition_numbers(tiny_moments)
    eig = np.linalg.eigvalsh(tiny_moments.gram)
    assert close(raw, eig.max() / eig.min())
    assert scaled <= raw


def test_moment_kernel_matches_two_posexplodes(spark, train):
    """The Arrow kernel against the pure-SQL form of the same sums."""
    u = train.select(F.concat(F.array(F.col("year").cast("double")), "features", F.array(F.lit(1.0))).alias("u"))
    a = u.select(F.posexplode("u").alias("i", "a"), "u").select("i", "a", F.posexplode("u").alias("j", "b"))
    sql_cells = {(r.i, r.j): r.v for r in a.where("i <= j").groupBy("i", "j").agg(F.sum(F.col("a") * F.col("b")).alias("v")).collect()}
    arrow_cells = {(r.i, r.j): r.value for r in M.moment_cells(train, 2).collect()}
    assert sql_cells.keys() == arrow_cells.keys()
    assert all(close(sql_cells[k], arrow_cells[k]) for k in sql_cells)


def test_repartitioning_changes_nothing(train, tiny_moments):
    again = M.collect_moments(train.repartition(5), 2)
    assert np.allclose(again.matrix, tiny_moments.matrix, rtol=1e-12)


def test_round_half_away_and_clamp_edges(spark):
    df = spark.createDataFrame([(1998.5,), (1999.5,), (-2.5,), (float("nan"),), (None,), (1930.0,), (2010.0,)], "p double")
    rows = df.select(LF.round_half_away(F.col("p")).alias("r"), LF.clamp(F.col("p")).alias("c")).collect()
    assert [r.r for r in rows[:3]] == [1999, 2000, -3]
    assert math.isnan(rows[3].c) and rows[4].c is None
    assert rows[5].c == 1930.0 and rows[6].c == 2010.0


def test_gap_fill_across_several_blocks(spark):
    counts = spark.createDataFrame([(-5, 2), (0, 1), (200_000, 3)], "year int, n bigint")
    filled = PR.fill_gaps(counts, "year", ["n"])
    r = filled.agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("total"),
                   F.min("year").alias("lo"), F.max("year").alias("hi"),
                   F.countDistinct("year").alias("keys")).first()
    assert (r.rows, r.keys, r.total, r.lo, r.hi) == (200_006, 200_006, 6, -5, 200_000)
    assert filled.where("year = 65536 OR year = 131072").agg(F.sum("n")).first()[0] == 0

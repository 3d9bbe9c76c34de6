"""Laws the jobs promise: order independence, scaling invariance, sums that add up."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import close
from yearcast.operators import evaluation as E
from yearcast.operators import moments as M
from yearcast.operators.regression import fit_ols_from_moments
from yearcast.plans import songs as S


def test_weights_do_not_depend_on_row_order_or_partitioning(spark, sf001):
    rows = S.parse_labeled(spark, sf001)
    a = fit_ols_from_moments(M.collect_moments(rows, 90))[1].weights
    shuffled = rows.withColumn("_r", F.rand(11)).repartition(7, "_r").drop("_r")
    b = fit_ols_from_moments(M.collect_moments(shuffled, 90))[1].weights
    assert np.allclose(a, b, rtol=1e-8, atol=1e-10)


def test_scaled_fit_predicts_like_plain_fit(spark, sf001):
    m = M.collect_moments(S.parse_labeled(spark, sf001), 90)
    plain, _ = fit_ols_from_moments(m)
    scaled, _ = fit_ols_from_moments(m, scaled=True)
    test = S.typed_rows(spark, S.test_path(sf001))
    a = {r.line_id: r.prediction for r in E.score(test, plain).collect()}
    b = {r.line_id: r.prediction for r in E.score(test, scaled).collect()}
    assert a.keys() == b.keys()
    assert all(close(a[k], b[k], rel=1e-9, abs_tol=1e-7) for k in a)


def test_moment_identities(spark, sf001):
    rows = S.parse_labeled(spark, sf001)
    m = M.collect_moments(rows, 90)
    n = rows.count()
    g = m.gram
    assert np.allclose(g, g.T)
    assert g[-1, -1] == n
    assert close(m.xty[-1], float(rows.agg(F.sum("year")).first()[0]))
    hist = S.label_histogram(spark, sf001).agg(F.sum("n")).first()[0]
    assert hist == n


def test_clamping_never_raises_error_when_labels_are_in_bounds(spark, sf001):
    rep = S.clamp_report(spark, sf001).first()
    years = S.typed_rows(spark, S.test_path(sf001)).agg(F.min("year"), F.max("year")).first()
    if 1930 <= years[0] and years[1] <= 2010:
        assert rep.mae_clamped <= rep.mae


@settings(max_examples=15, deadline=None)
@given(st.integers(min_value=1, max_value=40), st.integers(min_value=1, max_value=6), st.integers(0, 2**31 - 1))
def test_moment_kernel_matches_numpy(spark, n, d, seed):
    rng = np.random.default_rng(seed)
    y = rng.integers(-5000, 5000, size=n)
    x = rng.normal(scale=rng.uniform(0.01, 1000), size=(n, d))
    df = spark.createDataFrame([(int(y[k]), [float(v) for v in x[k]]) for k in range(n)],
                               "year int, features array<double>").repartition(3)
    got = M.collect_moments(df, d).matrix
    u = np.column_stack([y.astype(float), x, np.ones(n)])
    assert np.allclose(got, u.T @ u, rtol=1e-10, atol=1e-6)

"""Fits on two derived tables with known answers: 64 informative features, and 4 badly scaled ones.

``wide``: from ``embeddings``, a year that depends on the first two coordinates,
clamped into 1930..2010 (the clamp then fires on both sides of predictions).
``tall``: from ``lineitem``, four columns whose scales differ by five orders of
magnitude (cond(X^T X) about 7e12 before scaling) and which do not predict the
year.  Expected values were computed independently with NumPy.
"""

import os

import pytest

from conftest import close, data_root
from yearcast.operators import evaluation as E
from yearcast.operators import moments as M
from yearcast.operators import profile as PR
from yearcast.operators.regression import fit_ols_from_moments

WIDE = {  # train, test, mean, deviation, first weight, intercept, mae, clamped mae, low, high
    "sf0.001": (400, 100, 1973.1025, 24.8105, 161.606535, 1973.530851, 5.132587, 3.764, 4, 9),
    "sf0.01": (400, 100, 1973.855, 25.390958, 160.86881, 1973.044969, 4.088476, 3.885011, 1, 3),
}
TALL = {  # train, test, mean, deviation, mae
    "sf0.001": (4731, 1269, 1997.92137, 1.972686, 1.673784),
    "sf0.01": (47934, 12066, 1997.917866, 1.964031, 1.713777),
}


@pytest.mark.parametrize("sf", sorted(WIDE))
def test_wide(spark, sf):
    emb = spark.read.parquet(os.path.join(data_root(), sf, "embeddings.parquet"))
    wide = emb.selectExpr(
        "vec_id AS line_id", "vec_id % 5 = 0 AS is_test",
        "CAST(least(greatest(floor(1970 + 200 * CAST(embedding[0] AS DOUBLE) "
        "- 120 * CAST(embedding[1] AS DOUBLE) + label), 1930), 2010) AS INT) AS year",
        "CAST(embedding AS ARRAY<DOUBLE>) AS features")
    train, test = wide.where("NOT is_test"), wide.where("is_test")
    model, sol = fit_ols_from_moments(M.collect_moments(train, 64))
    rep = E.clamp_report(E.score(test, model)).first()
    prof = PR.profile(train).first()
    n_tr, n_te, mean, std, w1, b, mae, mae_c, low, high = WIDE[sf]
    assert (prof.n, rep.n_test, rep.n_low, rep.n_high) == (n_tr, n_te, low, high)
    for got, want in ((prof.year_mean, mean), (prof.year_stddev, std), (sol.weights[0], w1),
                      (sol.weights[-1], b), (rep.mae, mae), (rep.mae_clamped, mae_c)):
        assert close(got, want, rel=0, abs_tol=1e-6)


@pytest.mark.parametrize("sf", sorted(TALL))
def test_tall(spark, sf):
    li = spark.read.parquet(os.path.join(data_root(), sf, "lineitem.parquet"))
    tall = li.selectExpr(
        "l_orderkey AS line_id", "l_orderkey % 5 = 0 AS is_test", "CAST(year(l_shipdate) AS INT) AS year",
        "array(CAST(l_quantity AS DOUBLE), CAST(l_extendedprice AS DOUBLE), "
        "CAST(l_discount AS DOUBLE), CAST(l_tax AS DOUBLE)) AS features")
    train, test = tall.where("NOT is_test"), tall.where("is_test")
    model, _ = fit_ols_from_moments(M.collect_moments(train, 4))
    rep = E.mae(E.score(test, model)).first()
    prof = PR.profile(train).first()
    n_tr, n_te, mean, std, mae = TALL[sf]
    assert (prof.n, rep.n_test) == (n_tr, n_te)
    for got, want in ((prof.year_mean, mean), (prof.year_stddev, std), (rep.mae, mae)):
        assert close(got, want, rel=0, abs_tol=1e-6)

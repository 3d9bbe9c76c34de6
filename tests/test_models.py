"""Model choice, robust fit, drift and refit jobs against plain NumPy over the same tables."""

import datetime
import os
from collections import Counter

import numpy as np
import pytest

from conftest import data_root, duck_views
from yearcast.operators.robust import fit_least_absolute
from yearcast.plans import models as M
from yearcast.plans import songs_sql as Q
from yearcast.streaming import arrivals_sql as AQ
from yearcast.streaming import drift, refits


class Songs:
    """Ids, years and feature rows of a reference query."""

    def __init__(self, con, sql, extra="line_id"):
        rows = con.sql(f"SELECT {extra}, year, features FROM ({sql})").fetchall()
        self.ids = [r[0] for r in rows]
        self.y = np.array([r[1] for r in rows], float)
        self.x = np.array([r[2] for r in rows], float).reshape(len(rows), 90) + 0.0

    @property
    def z(self):
        return np.column_stack([self.x, np.ones(len(self.y))])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = os.path.join(data_root(), request.param)
    con = duck_views(folder)
    arrivals = f"SELECT * FROM ({AQ.TAGGED_ARRIVALS}) WHERE valid"
    return folder, Songs(con, Q.TYPED_TRAIN), Songs(con, Q.TYPED_TEST), Songs(con, arrivals, "struct_pack(s := sent_at, r := received_at)")


def fit(x, y):
    z = np.column_stack([x, np.ones(len(y))])
    norms = np.linalg.norm(z, axis=0)
    return np.linalg.lstsq(z / norms, y, rcond=None)[0] / norms


def mae(w, x, y):
    return np.abs(y - np.column_stack([x, np.ones(len(y))]) @ w).mean()


def test_weight_significance(spark, tables):
    folder, train, *_ = tables
    w = fit(train.x, train.y)
    rest = ((train.y - train.z @ w) ** 2).sum() / (len(train.y) - 91)
    norms = np.linalg.norm(train.z, axis=0)
    error = np.sqrt(rest * np.diag(np.linalg.inv((train.z / norms).T @ (train.z / norms)))) / norms
    got = M.weight_significance(spark, folder).orderBy("i").toPandas()
    np.testing.assert_allclose(got["weight"], w, rtol=1e-6, atol=1e-9)
    np.testing.assert_allclose(got["std_error"], error, rtol=1e-6)
    np.testing.assert_allclose(got["t_value"], w / error, rtol=1e-5, atol=1e-6)


def test_fill_unknown_years(spark, tables):
    folder, train, *_ = tables
    known = train.y != 0
    guess = train.z[~known] @ fit(train.x[known], train.y[known])
    want = sorted((i, p) for i, k, p in zip(np.array(train.ids)[~known], known[~known], guess))
    got = sorted(map(tuple, M.fill_unknown_years(spark, folder).collect()))
    assert [g[0] for g in got] == [w[0] for w in want]
    np.testing.assert_allclose([g[1] for g in got], [w[1] for w in want], rtol=1e-6)
    assert [g[2] for g in got] == [int(np.floor(min(max(w[1], 1930), 2010) + 0.5)) for w in want]


def test_select_regularisation(spark, tables):
    folder, train, test, _ = tables
    got = M.select_regularisation(spark, folder).orderBy("penalty").collect()
    keep, held = train.y != 0, test.y != 0
    x, y, fold = train.x[keep], train.y[keep], np.array(train.ids)[keep] % 5

    def ridge(x, y, p):
        norms = np.append(np.linalg.norm(x, axis=0), 1.0)
        more = np.sqrt(p) * np.eye(91)[:90]
        return np.linalg.lstsq(np.vstack([np.column_stack([x, np.ones(len(y))]) / norms, more]), np.append(y, np.zeros(90)), rcond=None)[0] / norms

    for row in got:
        errors = [np.abs(y[fold == k] - np.column_stack([x, np.ones(len(y))])[fold == k] @ ridge(x[fold != k], y[fold != k], row.penalty)) for k in range(5)]
        assert np.concatenate(errors).mean() == pytest.approx(row.cv_mae, rel=1e-6)
        assert mae(ridge(x, y, row.penalty), test.x[held], test.y[held]) == pytest.approx(row.test_mae, rel=1e-6)
    assert [r.penalty for r in got if r.chosen] == [min(got, key=lambda r: (r.cv_mae, -r.penalty)).penalty]


def test_cleaned_evaluation(spark, tables):
    folder, train, test, _ = tables
    song = lambda t: [(y, *x) for y, x in zip(t.y.tolist(), t.x.tolist())]
    _, first = np.unique(np.column_stack([train.y, train.x]), axis=0, return_index=True)
    once = np.isin(np.arange(len(train.y)), first)
    found = set(song(train))
    fresh = np.array([s not in found for s in song(test)])
    yes, all_ = np.ones(len(train.y), bool), np.ones(len(test.y), bool)
    want = {"all": (yes, all_), "known_years": (train.y != 0, test.y != 0), "distinct_songs": (once, all_),
            "unleaked": (yes, fresh), "clean": (once & (train.y != 0), fresh & (test.y != 0))}
    got = {r.variant: r for r in M.cleaned_evaluation(spark, folder).collect()}
    assert set(got) == set(want)
    for name, (a, b) in want.items():
        assert (got[name].n_train, got[name].n_test) == (a.sum(), b.sum()), name
        assert got[name].mae == pytest.approx(mae(fit(train.x[a], train.y[a]), test.x[b], test.y[b]), rel=1e-6)


def test_robust_weights_are_near_the_least_absolute_error(spark, tables):
    folder, train, *_ = tables
    got = np.array([r.weight for r in M.robust_weights(spark, folder).orderBy("i").collect()])
    w, norms = fit(train.x, train.y), np.linalg.norm(train.z, axis=0)
    best = mae(w, train.x, train.y)
    for _ in range(500):
        root = 1 / np.sqrt(np.maximum(np.abs(train.y - train.z @ w), 1e-4))
        w = np.linalg.lstsq(train.z / norms * root[:, None], train.y * root, rcond=None)[0] / norms
        best = min(best, mae(w, train.x, train.y))
    assert mae(got, train.x, train.y) <= 1.01 * best + 0.01


def test_robust_fit_ignores_a_wrong_label_and_a_constant_column(spark):
    rows = [(2.0 * k + 1, [float(k), 3.0]) for k in range(50)] + [(1e6, [7.0, 3.0])]
    w = fit_least_absolute(spark.createDataFrame(rows, "year double, features array<double>"), 2)
    assert abs(w @ [10.0, 3.0, 1.0] - 21.0) < 1.0 or np.abs([y - w @ [*x, 1.0] for y, x in rows]).mean() <= 1.01 * 1e6 / 51 + 1
    with pytest.raises(ValueError):
        fit_least_absolute(spark.createDataFrame([], "year double, features array<double>"), 2)


def test_label_drift(spark, tables):
    folder, train, _, arrivals = tables
    usual = Counter(train.y.astype(int).tolist())
    days = {}
    for t, y in zip(arrivals.ids, arrivals.y.astype(int).tolist()):
        if t["s"] is not None:
            days.setdefault(t["s"].date(), Counter())[y] += 1
    got = {(r.day, r.year): r for r in drift.label_drift_by_day(spark, folder).collect()}
    assert set(got) == {(d, y) for d, own in days.items() for y in set(own) | set(usual)}
    for d, own in days.items():
        share = {y: (own[y] / own.total(), usual[y] / usual.total()) for y in set(own) | set(usual)}
        distance = sum(abs(a - b) for a, b in share.values()) / 2
        for y, (a, b) in share.items():
            r = got[d, y]
            assert r.n == own[y] and [r.share_day, r.share_train, r.distance] == pytest.approx([a, b, distance])


def test_label_drift_without_training_rows(spark):
    schema = "year int, sent_at timestamp"
    arrivals = spark.createDataFrame([(2000, datetime.datetime(2026, 11, 3)), (2001, None)], schema)
    rows = drift.label_drift(spark.createDataFrame([], schema), arrivals).collect()
    assert [(r.year, r.n, r.share_day, r.share_train, r.distance) for r in rows] == [(2000, 1, 1.0, None, None)]
    assert drift.label_drift(arrivals, spark.createDataFrame([], schema)).collect() == []


def test_feature_drift(spark, tables):
    folder, train, _, arrivals = tables
    got = drift.feed_feature_drift(spark, folder).orderBy("i").collect()
    assert [r.i for r in got] == list(range(1, 91))
    for r, a, b in zip(got, train.x.T, arrivals.x.T):
        at = np.union1d(a, b)
        gap = np.abs(np.searchsorted(np.sort(a), at, "right") / len(a) - np.searchsorted(np.sort(b), at, "right") / len(b)).max()
        assert r.max_gap == pytest.approx(gap, abs=1e-12)
        assert r.mean_shift == pytest.approx((b.mean() - a.mean()) / a.std(ddof=1), rel=1e-6, abs=1e-9)


def test_feature_drift_of_constant_and_missing_features(spark):
    rows = lambda *values: spark.createDataFrame([([float(v), 1.0],) for v in values], "features array<double>")
    got = drift.feature_drift(rows(1, 2, 3), rows(3, 1, 2, 1, 2, 3), 2).orderBy("i").collect()
    assert [(r.mean_shift, r.max_gap) for r in got] == [(0.0, 0.0), (None, 0.0)]
    for a, b in ((rows(1, 2), rows().limit(0)), (rows().limit(0), rows(1, 2)), (rows(), rows())):
        assert [tuple(r) for r in drift.feature_drift(a, b, 2).orderBy("i").collect()] == [(1, None, None), (2, None, None)]


def test_few_values_decide_the_largest_gap(spark, monkeypatch):
    monkeypatch.setattr(drift, "BINS", 50)
    monkeypatch.setattr(drift, "SAMPLE", 300)
    rng = np.random.default_rng(6)
    a = np.column_stack([rng.normal(size=4000), rng.integers(0, 3, 4000), rng.normal(size=4000) ** 9])
    b = np.column_stack([rng.normal(size=3000) + 0.3, rng.integers(0, 4, 3000), rng.normal(size=3000) ** 9])
    frame = lambda x: spark.createDataFrame([(row.tolist(),) for row in x], "features array<double>")
    for r, x, y in zip(drift.feature_drift(frame(a), frame(b), 3).orderBy("i").collect(), a.T, b.T):
        at = np.union1d(x, y)
        gap = np.abs(np.searchsorted(np.sort(x), at, "right") / len(x) - np.searchsorted(np.sort(y), at, "right") / len(y)).max()
        assert r.max_gap == pytest.approx(gap, abs=1e-12)
    sides = frame(a[:, :1]).selectExpr("features", "0 AS b").union(frame(b[:, :1]).selectExpr("features", "1 AS b"))
    assert drift._gap_values(sides, 7000, 1).count() < 3500


def test_values_left_to_compare_do_not_outgrow_two_alike_sides(spark, monkeypatch):
    monkeypatch.setattr(drift, "BINS", 20)
    monkeypatch.setattr(drift, "SAMPLE", 200)
    rng = np.random.default_rng(7)
    a, b = rng.normal(size=(30000, 2)), rng.normal(size=(20000, 2))
    a[:, 1], b[:, 1] = a[:, 1] ** 9, b[:, 1] ** 9
    rows = [(x.tolist(), s) for s, side in enumerate((a, b)) for x in side]
    sides = spark.createDataFrame(rows, "features array<double>, b int").cache()
    assert drift._gap_values(sides, 50000, 2).count() < 25000
    got = drift.feature_drift(sides.where("b = 0"), sides.where("b = 1"), 2).orderBy("i").collect()
    for r, x, y in zip(got, a.T, b.T):
        at = np.union1d(x, y)
        gap = np.abs(np.searchsorted(np.sort(x), at, "right") / len(x) - np.searchsorted(np.sort(y), at, "right") / len(y)).max()
        assert r.max_gap == pytest.approx(gap, abs=1e-12)


def test_refit_backtest(spark, tables):
    folder, train, _, arrivals = tables
    keep, known = train.y != 0, arrivals.y != 0
    day = np.array([t["r"].date() for t in arrivals.ids])
    got = refits.feed_refit_backtest(spark, folder).orderBy("day").collect()
    assert [r.day for r in got] == sorted(set(day[known]))
    fixed = fit(train.x[keep], train.y[keep])
    for r in got:
        own, before = known & (day == r.day), known & (day < r.day)
        x, y = np.vstack([train.x[keep], arrivals.x[before]]), np.append(train.y[keep], arrivals.y[before])
        assert (r.n, r.n_fit) == (own.sum(), len(y))
        assert r.mae_fixed == pytest.approx(mae(fixed, arrivals.x[own], arrivals.y[own]), rel=1e-6)
        assert r.mae_refit == pytest.approx(mae(fit(x, y), arrivals.x[own], arrivals.y[own]), rel=1e-6)


def test_model_release(spark, tables):
    folder, train, test, arrivals = tables
    keep, known, held = train.y != 0, arrivals.y != 0, test.y != 0
    x, y = np.vstack([train.x[keep], arrivals.x[known]]), np.append(train.y[keep], arrivals.y[known])
    models = {"current": (len(train.y), fit(train.x, train.y)), "candidate": (len(y), fit(x, y))}
    got = {r.model: r for r in refits.model_release(spark, folder).collect()}
    assert set(got) == set(models)
    for name, (n, w) in models.items():
        assert got[name].n_fit == n and got[name].mae == pytest.approx(mae(w, test.x[held], test.y[held]), rel=1e-6)
    best = min(models, key=lambda name: got[name].mae)
    assert [name for name, r in got.items() if r.published] == [best]
    saved = refits.saved_model(spark, refits.release_path(spark, folder))
    np.testing.assert_allclose(saved.weights, models[best][1], rtol=1e-5, atol=1e-8)

"""Approximate and iterative answers checked against exact brute-force figures."""

import numpy as np

from conftest import assert_same_rows, close, duck_views
from yearcast.operators import moments as M
from yearcast.operators.solve import solve_least_squares, training_loss
from yearcast.plans import ingest as I
from yearcast.plans import songs as S
from yearcast.plans import songs_sql as Q


def test_approx_year_quantiles_within_rank_error(spark, sf001):
    years = np.array(sorted(r.year for r in S.parse_labeled(spark, sf001).select("year").collect()))
    n = len(years)
    got = S.approx_year_quantiles(spark, sf001).orderBy("q").collect()
    assert [r.q for r in got] == list(S.QUANTILES)
    prev = None
    for r in got:
        smaller = int(np.sum(years < r.year))
        at_most = int(np.sum(years <= r.year))
        assert smaller <= (r.q + 0.01) * n and at_most >= (r.q - 0.01) * n, (r.q, r.year)
        assert prev is None or r.year >= prev
        prev = r.year


def test_approx_distinct_lines_within_five_percent(spark, sf001):
    duck = duck_views(sf001)
    exact = dict(duck.sql("SELECT 'train', count(DISTINCT value) FROM train_lines "
                          "UNION ALL SELECT 'test', count(DISTINCT value) FROM test_lines").fetchall())
    got = {r.source: r.n_distinct for r in S.approx_distinct_lines(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k in exact:
        assert abs(got[k] - exact[k]) <= 0.05 * exact[k]


def test_iterative_fit_reaches_the_least_squares_loss(spark, sf001):
    m = M.collect_moments(S.parse_labeled(spark, sf001), 90)
    best = training_loss(m, solve_least_squares(m).weights)
    rows = S.ols_iterative(spark, sf001).orderBy("i").collect()
    v = np.array([r.weight for r in rows])
    assert len(v) == 91 and len({r.iterations for r in rows}) == 1
    assert training_loss(m, v) <= best * (1 + 1e-6)


def test_condition_numbers_match_numpy(spark, sf001):
    m = M.collect_moments(S.parse_labeled(spark, sf001), 90)
    r = S.condition_number(spark, sf001).collect()[0]
    g = m.gram
    eig = np.linalg.eigvalsh(g)
    d = np.sqrt(np.diag(g))
    eig_s = np.linalg.eigvalsh(g / np.outer(d, d))
    assert close(r.cond_raw, eig.max() / eig.min(), rel=1e-4)
    assert close(r.cond_scaled, eig_s.max() / eig_s.min(), rel=1e-6)
    assert r.cond_scaled < r.cond_raw


def test_song_ingest_counts_and_outputs(spark, sf001, tmp_path):
    got = I.song_ingest(spark, sf001).collect()
    assert_same_rows(got, duck_views(sf001).sql(Q.SONG_INGEST).fetchall(), 1)
    sources = {"train": S.train_path(sf001), "test": S.test_path(sf001)}
    out = str(tmp_path / "ingest")
    first = I.ingest_exports(spark, sources, out).collect()
    # A rerun over the same output location replaces the outputs rather than appending to them.
    again = I.ingest_exports(spark, sources, out).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first)) == sorted(map(tuple, got))
    typed = I.read_typed(spark, out)
    assert typed.count() == sum(r.n_valid for r in got)
    assert I.read_quarantine(spark, out).count() == sum(r.n_invalid for r in got)
    assert_same_rows(typed.where("source = 'train'").drop("source").collect(),
                     duck_views(sf001).sql(Q.PARSE_LABELED).fetchall(), 1)


def test_prediction_export_matches_sql_and_reruns(spark, sf001, tmp_path):
    first = I.prediction_export(spark, sf001).collect()
    want = duck_views(sf001).sql(Q.PREDICTION_EXPORT).fetchall()
    assert_same_rows(first, want, 1)
    out = str(tmp_path / "predictions")
    for _ in range(2):
        again = I.export_predictions(spark, S.train_path(sf001), S.test_path(sf001), out)
    assert again.count() == len(want)

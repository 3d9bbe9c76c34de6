"""Left-out predictions, ranges, feature order, catalogue, repaired lines and model versions against plain NumPy and Python."""

import datetime
import re

import numpy as np
import pytest

from conftest import duck_views
from test_models import fit, mae, tables
from yearcast.operators.left_out import left_out_predictions
from yearcast.operators.moments import collect_moments
from yearcast.operators.parse import repaired_lines
from yearcast.operators.percentile import exact_percentile
from yearcast.operators.selection import forward_order
from yearcast.plans import songs, trust
from yearcast.streaming import catalogue, versions

ROW = "line_id long, year int, features array<double>"


def left_out(x, y):
    """Every row's prediction from a fit on all others; None where that fit is singular."""
    found = []
    for k in range(len(y)):
        others = np.arange(len(y)) != k
        z = np.column_stack([x, np.ones(len(y))])
        norms = np.linalg.norm(z[others], axis=0)
        singular = (norms == 0).any() or np.linalg.matrix_rank(z[others] / norms) < z.shape[1]
        found.append(None if singular else float(z[k] @ fit(x[others], y[others])))
    return found


def test_left_out_predictions_match_a_fit_for_each_row(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(40, 4))
    x[:, 2] = 0.0
    x[7, 2] = 3.0  # only this row holds the third feature
    x[11, 3] = 1e7  # this row alone decides the fourth feature's weight
    x[20] = x[21]
    y = np.round(2000 + x[:, 0] * 5 + rng.normal(size=40) * 3)
    rows = [(k * 3, int(b), a.tolist()) for k, (a, b) in enumerate(zip(x, y))]
    result, model = left_out_predictions(spark.createDataFrame(rows, ROW), 4)
    got = sorted(map(tuple, result.collect()))
    assert [g[:2] for g in got] == [r[:2] for r in rows]
    want = left_out(x, y)
    assert want[7] is None and want.count(None) == 1
    for g, w in zip(got, want):
        assert g[2] == (w if w is None else pytest.approx(w, rel=1e-7))
    np.testing.assert_allclose(model.weights, fit(x, y), rtol=1e-5, atol=1e-9)


@pytest.mark.parametrize("values", [[], [None], [3.0], [1.0] * 50 + [2.0] * 5 + [None], list(range(1000)), [10.0**k for k in range(-20, 21)]])
def test_exact_percentile(spark, values):
    rows = spark.createDataFrame([(v if v is None else float(v),) for v in values], "v double")
    known = sorted(v for v in values if v is not None)
    for percent in (0, 50, 90, 100):
        want = next((v for k, v in enumerate(known, 1) if 100 * k >= percent * len(known)), None)
        assert exact_percentile(rows, "v", percent) == want


def test_suspect_years_and_ranges(spark, tables):
    folder, train, test, _ = tables
    known = train.y != 0
    x, y, ids = train.x[known], train.y[known], np.array(train.ids)[known]
    norms = np.linalg.norm(train.z[known], axis=0)
    q, _ = np.linalg.qr(train.z[known] / norms)
    want = y - (y - train.z[known] @ fit(x, y)) / (1 - np.square(q).sum(axis=1))
    got = {r.line_id: r for r in trust.suspect_years(spark, folder).collect()}
    assert sorted(got) == sorted(ids.tolist())
    np.testing.assert_allclose([got[i].prediction for i in ids.tolist()], want, rtol=1e-6)
    assert [got[i].suspect for i in ids.tolist()] == (np.abs(y - want) > 3 * np.sqrt(np.mean((y - want) ** 2))).tolist()
    errors = np.sort(np.abs(y - want))
    reach = errors[-(-9 * len(errors) // 10) - 1]
    ranges = {r.line_id: r for r in trust.year_ranges(spark, folder).collect()}
    assert sorted(ranges) == sorted(test.ids)
    for i, prediction in zip(test.ids, test.z @ fit(x, y)):
        r = ranges[i]
        assert (r.prediction, r.year_low, r.year_high) == pytest.approx((prediction, prediction - reach, prediction + reach), rel=1e-6)


def test_feature_order_matches_trying_every_feature(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6)) + 5
    y = np.round(x @ rng.normal(size=6) * 10 + rng.normal(size=60))
    rows = spark.createDataFrame([(k, int(b), a.tolist()) for k, (a, b) in enumerate(zip(x, y))], ROW)
    picked = []
    while len(picked) < 6:
        loss = lambda j: np.sum((y - np.column_stack([x[:, [*picked, j]], np.ones(60)]) @ fit(x[:, [*picked, j]], y)) ** 2)
        picked.append(min((j for j in range(6) if j not in picked), key=loss))
    assert forward_order(collect_moments(rows, 6)) == [j + 1 for j in picked]


def test_feature_selection(spark, tables):
    folder, train, test, _ = tables
    known, held = train.y != 0, test.y != 0
    got = trust.feature_selection(spark, folder).orderBy("step").collect()
    assert [r.step for r in got] == list(range(1, 91)) and sorted(r.feature for r in got) == list(range(1, 91))
    for k in (1, 2, 10, 90):
        used = [r.feature - 1 for r in got[:k]]
        w = fit(train.x[known][:, used], train.y[known])
        assert got[k - 1].mae == pytest.approx(mae(w, test.x[held][:, used], test.y[held]), rel=1e-6)


def test_song_catalogue(spark, tables):
    folder, train, test, arrivals = tables
    want = {}
    feed_ids = {r.arrival_id: (r.year, tuple(v + 0.0 for v in r.features)) for r in catalogue.typed_arrivals(spark, catalogue.ingest_folder(spark, folder, "catalogue_test")).collect()}
    assert len(feed_ids) == len(arrivals.y)
    rows = [("train", i, y, tuple(x)) for i, y, x in zip(train.ids, train.y, train.x.tolist())]
    rows += [("test", i, y, tuple(x)) for i, y, x in zip(test.ids, test.y, test.x.tolist())]
    rows += [("feed", i, y, x) for i, (y, x) in feed_ids.items()]
    for source, i, year, x in rows:
        song = want.setdefault(x, {"train": [], "test": [], "feed": [], "years": set()})
        song[source].append(i)
        song["years"] |= {int(year)} - {0}
    for _ in range(2):  # a rerun replaces the table
        got = {tuple(r.features): r for r in catalogue.song_catalogue(spark, folder).collect()}
    assert set(got) == set(want)
    for x, song in want.items():
        source = next(s for s in ("train", "test", "feed") if song[s])
        r = got[x]
        assert (r.source, r.id, r.years) == (source, min(song[source]), sorted(song["years"]))
        assert (r.n_train, r.n_test, r.n_feed) == tuple(len(song[s]) for s in ("train", "test", "feed"))


def test_repaired_lines_of_made_up_formats(spark):
    lines = ["2001;1.5; 2", "2001,1.5,2", '"2001","1.5"," 2 "', "2001.0,1,2", '" 2001.00 ",1,2', "2001.5,1,2", "2001,,2", "2001;1,2", "2001,nan,2",
             '2001,"1,2', '2001,",2', '2001,""1"",2', ".0,1,2", "1;2", "", "\t2001.0\t;+1e2;.5"]
    got = repaired_lines(spark.createDataFrame(list(enumerate(lines)), "line_id long, value string"), width=2).collect()
    assert {r.line_id: (r.year, r.features) for r in got} == {0: (2001, [1.5, 2]), 2: (2001, [1.5, 2]), 3: (2001, [1, 2]), 4: (2001, [1, 2]), 15: (2001, [100, 0.5])}


def test_repaired_lines(spark, tables):
    folder, train, test, _ = tables
    want = {}
    for source, valid in (("train", train), ("test", test)):
        for i, line in duck_views(folder).sql(f"SELECT line_id, value FROM {source}_lines").fetchall():
            fields = [f.strip(" \t") for f in (line if "," in line else line.replace(";", ",")).split(",")]
            fields = [f[1:-1].strip(" \t") if len(f) > 1 and f[0] == f[-1] == '"' else f for f in fields]
            fields[0] = re.sub(r"\.0+$", "", fields[0])
            number = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
            if len(fields) == 91 and re.fullmatch(r"[+-]?[0-9]+", fields[0]) and all(map(number.fullmatch, fields[1:])):
                want[source, i] = (int(fields[0]), list(map(float, fields[1:])))
        for i in valid.ids:
            del want[source, i]
    got = {(r.source, r.line_id): (r.year, r.features) for r in songs.repaired_lines(spark, folder).collect()}
    assert got == want


def test_model_versions(spark, tables):
    folder, train, test, arrivals = tables
    known, fed, held = train.y != 0, arrivals.y != 0, test.y != 0
    day = np.array([t["r"].date() for t in arrivals.ids])
    got = versions.model_versions(spark, folder).orderBy("version").collect()
    assert [r.day for r in got] == [None, *sorted(set(day[fed]))]
    best = np.inf
    for r in got:
        seen = fed & (day <= r.day) if r.day else np.zeros(len(day), bool)
        x, y = np.vstack([train.x[known], arrivals.x[seen]]), np.append(train.y[known], arrivals.y[seen])
        assert r.n_fit == len(y) and r.mae == pytest.approx(mae(fit(x, y), test.x[held], test.y[held]), rel=1e-6)
        assert r.published == (r.mae < best)
        best = min(best, r.mae)
    path = versions.versions_path(spark, folder)
    np.testing.assert_allclose(versions.model_version(spark, path, 0).weights, fit(train.x[known], train.y[known]), rtol=1e-5, atol=1e-8)
    assert versions.model_version(spark, path) == versions.model_version(spark, path, max(r.version for r in got if r.published))


def test_versions_of_unchanged_days_stay(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(2)
    songs = lambda n, first: [(first + k, 1990 + int(rng.integers(20)), rng.normal(size=2).tolist()) for k in range(n)]
    train, test = (spark.createDataFrame(songs(20, 0), ROW) for _ in range(2))
    feed = [(i, y, x, datetime.datetime(2026, 11, 1 + i % 4, 12)) for i, y, x in songs(12, 0)]
    arrivals = lambda rows: spark.createDataFrame(rows, "arrival_id long, year int, features array<double>, received_at timestamp")
    weights = lambda saved: {r.version: r.w for r in saved.groupBy("version").agg({"weight": "collect_set"}).toDF("version", "w").collect()}
    path = str(tmp_path / "versions")
    first = weights(versions.update_versions(train, test, arrivals([r for r in feed if r[0] % 4 < 3]), path, 2))
    second = weights(versions.update_versions(train, test, arrivals(feed), path, 2))
    assert sorted(first) == [0, 1, 2, 3] and sorted(second) == [0, 1, 2, 3, 4]
    assert all(sorted(second[v]) == sorted(w) for v, w in first.items())
    monkeypatch.setattr(versions, "grouped_moments", None)  # nothing is new: no fit
    assert weights(versions.update_versions(train, test, arrivals(feed), path, 2)).keys() == second.keys()
    in_use = versions.model_version(spark, path)
    with pytest.raises(ValueError):
        versions.update_versions(train, test.limit(0), arrivals(feed), path, 2)
    assert versions.model_version(spark, path) == in_use

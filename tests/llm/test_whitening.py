"""Whitening against a plain eigendecomposition of the covariance matrix.  The vectors are made up for the tests."""

import numpy as np
import pytest

from yearcast.llm import whitening
from yearcast.llm.secular import Spectrum


def frame(spark, vectors):
    return spark.createDataFrame([(k, None if v is None else [int(x) for x in v], "x") for k, v in enumerate(vectors)], "id long, vector array<long>, v string")


@pytest.mark.parametrize("width", [1, 2, 7, 40])
@pytest.mark.parametrize("kind", ["plain", "repeated", "equal columns", "one row"])
def test_updates_match_a_whole_decomposition(width, kind):
    rng = np.random.default_rng(width)
    x = np.floor(rng.normal(size=(60, width)) * 100 * np.logspace(0, -2, width)).astype(np.int64)
    if kind == "repeated":
        x[20:] = x[0]
    if kind == "equal columns":
        x[:, width // 2] = x[:, 0]
    if kind == "one row":
        x = x[:1]
    one, two = Spectrum.empty(width), Spectrum.empty(width)
    for k, row in enumerate(x):
        (one if k % 3 else two).add(1, row, np.zeros((0, width)))
    one.merge(two)
    away = x - x.mean(0)
    assert one.n == len(x) and (one.total == x.sum(0)).all()
    assert np.allclose(one.vectors.T @ one.vectors, np.eye(width), atol=1e-12)
    assert np.allclose(one.vectors * one.values @ one.vectors.T, away.T @ away, atol=1e-12 * max(1, (away * away).sum()))


@pytest.mark.parametrize("fan_in", [2, 32])
def test_whitening_matches_a_plain_one(spark, monkeypatch, fan_in):
    monkeypatch.setattr(whitening, "FAN_IN", fan_in)
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 6)) * 200).astype(np.int64)
    x[1000:2000] = x[7]  # a third of all rows are copies, which count once
    data = frame(spark, [*x, None]).repartition(9)
    model = whitening.fit_whitening(data, 3)
    different = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(different.T, bias=True))
    assert model.n == len(different) and (model.total == different.sum(0)).all() and model.identity_error < 1e-10
    assert np.allclose(model.variances, values[::-1][:3], rtol=1e-12) and np.isclose(model.whole_variance, values.sum())
    got = {r["id"]: r["w"] for r in data.select("id", whitening.whitened(data["vector"], model).alias("w")).collect()}
    want = (x - different.mean(0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert got.pop(3000) == [None] * 3
    assert np.allclose(np.abs([got[k] for k in range(len(x))]), np.abs(want), atol=1e-9)


def test_directions_without_variance_give_null(spark):
    model = whitening.fit_whitening(frame(spark, [(1, 5), (3, 5), (5, 5)]))
    assert model.variances[0] == pytest.approx(8 / 3) and model.variances[1] == 0
    data = frame(spark, [(3, 5)])
    assert data.select(whitening.whitened(data["vector"], model)).first()[0] == [pytest.approx(0), None]
    assert list(whitening.fit_whitening(frame(spark, [(2, 2)])).variances) == [0, 0]


def test_nothing_to_fit(spark):
    assert whitening.fit_whitening(frame(spark, [])) is None
    assert whitening.fit_whitening(frame(spark, [None])) is None


def test_vectors_of_different_lengths_are_an_error(spark):
    with pytest.raises(ValueError, match="between 1 and 2 dimensions"):
        whitening.fit_whitening(frame(spark, [(1,), (1, 2)]))

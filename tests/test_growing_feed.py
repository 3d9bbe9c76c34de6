"""Feed jobs and the released model while the feed grows between two runs."""

import os
import shutil
import tempfile
import time

import numpy as np
import pytest

from conftest import assert_same_rows, duck_views
from test_models import fit, tables  # a fixture
from test_restart import split_parquet
from yearcast.plans.workspace import finished_folders
from yearcast.streaming import arrivals as A
from yearcast.streaming import arrivals_sql as AQ
from yearcast.streaming import refits


@pytest.fixture()
def growing(sf001):
    """A folder of tables whose feed has two of its three files, and a function that lets the third arrive."""
    scratch = tempfile.mkdtemp(prefix="yearcast-growing-")
    files = split_parquet(os.path.join(sf001, "song_arrivals.parquet"), os.path.join(scratch, "all"), 3, "received_at")
    data = os.path.join(scratch, "data")
    os.makedirs(os.path.join(data, "song_arrivals.parquet"))
    for name in ("train_lines.parquet", "test_lines.parquet"):
        os.symlink(os.path.join(sf001, name), os.path.join(data, name))
    land = lambda path: shutil.copy2(path, os.path.join(data, "song_arrivals.parquet"))
    for path in files[:2]:
        land(path)
    return data, lambda: land(files[2])


def test_only_new_files_are_processed(spark, sf001, growing, monkeypatch):
    data, arrive = growing
    write, sizes = A.write_arrivals, []

    def counted(batch, batch_id, *args):
        sizes.append((batch_id, batch.count()))
        write(batch, batch_id, *args)

    monkeypatch.setattr(A, "write_arrivals", counted)
    before = A.stream_ingest_arrivals(spark, data).count()
    A.stream_ingest_arrivals(spark, data)
    assert len(sizes) == 1  # nothing new, nothing done
    arrive()
    want = duck_views(sf001).sql(AQ.STREAM_INGEST_ARRIVALS).fetchall()
    assert_same_rows(A.stream_ingest_arrivals(spark, data).collect(), want, 1)
    assert [k for k, _ in sizes] == [0, 1] and sizes[1][1] < sizes[0][1] and before < len(want)

    changed = os.path.join(data, "song_arrivals.parquet", "part-000.parquet")
    os.utime(changed, (time.time(), time.time()))  # a file written anew makes all results doubtful
    assert_same_rows(A.stream_ingest_arrivals(spark, data).collect(), want, 1)
    assert [k for k, _ in sizes] == [0, 1, 0]
    os.remove(changed)
    assert A.stream_ingest_arrivals(spark, data).count() < len(want)


def test_released_model_outlives_new_data_and_failed_writes(spark, growing, monkeypatch):
    data, arrive = growing
    refits.model_release(spark, data)
    path = refits.release_path(spark, data)
    first = refits.saved_model(spark, path)
    arrive()
    assert refits.release_path(spark, data) == path and refits.saved_model(spark, path) == first

    def fails(*args, **kwargs):
        raise OSError("no space left, for the test")

    monkeypatch.setattr(refits, "weights_frame", fails)
    with pytest.raises(OSError):
        refits.model_release(spark, data)
    os.makedirs(f"{path.removeprefix('file:')}/000001")  # what a write leaves that stopped midway
    assert refits.saved_model(spark, path) == first
    monkeypatch.undo()
    refits.model_release(spark, data)
    assert len(finished_folders(spark, path)) == 2
    assert refits.saved_model(spark, path) != first and refits.saved_model(spark, path, 0) == first


def test_stale_model_alert(spark, tables):
    folder, train, test, arrivals = tables
    found = {r["day"]: r for r in refits.stale_model_alert(spark, folder).collect()}
    w = np.array(refits.saved_model(spark, refits.release_path(spark, folder)).weights)
    error = lambda rows: np.abs(rows.y - rows.z @ w)
    held = error(test)[test.y != 0]
    days = np.array([r["r"].date() for r in arrivals.ids])
    assert set(found) == set(days[arrivals.y != 0])
    for day, row in found.items():
        own = error(arrivals)[(days == day) & (arrivals.y != 0)]
        assert row["n"] == len(own) and row["mae"] == pytest.approx(own.mean(), rel=1e-6) and row["heldout_mae"] == pytest.approx(held.mean(), rel=1e-6)
        if len(own) > 1:
            z = (own.mean() - held.mean()) / np.sqrt(own.var(ddof=1) / len(own) + held.var(ddof=1) / len(held))
            assert row["z"] == pytest.approx(z, rel=1e-5, abs=1e-6) and row["alert"] == (z > 2.326)
        else:
            assert row["z"] is None and not row["alert"]


def test_stale_model_on_few_songs(spark):
    model = refits.LinearModel((1.0, 0.0))
    songs = lambda rows: spark.createDataFrame(rows, "year int, features array<double>, received_at timestamp")
    from datetime import datetime
    one, two = datetime(2026, 11, 2, 12), datetime(2026, 11, 3, 12)
    tests = songs([(2000, [2001.0], None), (2000, [2002.0], None), (2000, [1999.0], None)])
    feed = songs([(2000, [2000.0], one), (2000, [2050.0], two), (2000, [2051.0], two)])
    assert [(r.n, r.z is None, r.alert) for r in refits.stale_model(tests, feed, model).orderBy("day").collect()] == [(1, True, False), (2, False, True)]
    assert [(r.z, r.alert) for r in refits.stale_model(tests.where("year = 0"), feed, model).collect()] == [(None, False)] * 2

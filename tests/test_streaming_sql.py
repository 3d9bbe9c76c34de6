"""Final results of the feed jobs against their reference SQL in DuckDB."""

import os

import pytest

from conftest import assert_same_rows, data_root, duck_views
from yearcast.streaming import arrivals as A
from yearcast.streaming import arrivals_sql as AQ

CASES = [
    (A.stream_ingest_arrivals, AQ.STREAM_INGEST_ARRIVALS, 1),
    (A.stream_invalid_arrivals, AQ.STREAM_INVALID_ARRIVALS, 1),
    (A.stream_year_counts, AQ.STREAM_YEAR_COUNTS, 1),
    (A.stream_hourly_counts, AQ.STREAM_HOURLY_COUNTS, 1),
    (A.stream_late_arrivals, AQ.STREAM_LATE_ARRIVALS, 1),
    (A.stream_duplicate_bodies, AQ.STREAM_DUPLICATE_BODIES, 1),
    (A.stream_daily_mae, AQ.STREAM_DAILY_MAE, 1),
    (A.stream_score_arrivals, AQ.STREAM_SCORE_ARRIVALS, 0),
    (A.stream_ols_weights, AQ.STREAM_OLS_WEIGHTS, 1),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_reference_sql(spark, folder, job, sql, keys):
    # The "odd" copy reuses arrival ids (also for a different body) and repeats whole rows.
    data = os.path.join(data_root(), folder)
    got = job(spark, data).collect()
    want = duck_views(data).sql(sql).fetchall()
    assert_same_rows(got, want, keys, rel=1e-6, abs_tol=1e-6)

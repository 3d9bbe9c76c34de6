"""Every song-year job against its reference SQL, run in DuckDB over the same tables."""

import os

import pytest

from conftest import assert_same_rows, data_root, duck_views
from yearcast.plans import songs as S
from yearcast.plans import songs_sql as Q

CASES = [
    # (job, reference sql, number of leading key columns)
    (S.parse_labeled, Q.PARSE_LABELED, 1),
    (S.invalid_lines, Q.INVALID_LINES, 1),
    (S.width_census, Q.WIDTH_CENSUS, 1),
    (S.feature_width, Q.FEATURE_WIDTH, 0),
    (S.duplicate_lines, Q.DUPLICATE_LINES, 1),
    (S.profile, Q.PROFILE, 0),
    (S.label_counts, Q.LABEL_COUNTS, 1),
    (S.label_histogram, Q.LABEL_HISTOGRAM, 1),
    (S.feature_summary, Q.FEATURE_SUMMARY, 1),
    (S.zscore_features, Q.ZSCORE_FEATURES, 1),
    (S.year_mix_train_vs_test, Q.YEAR_MIX, 1),
    (S.xty, Q.XTY, 1),
    (S.gram, Q.GRAM, 2),
    (S.column_norms, Q.COLUMN_NORMS, 1),
    (S.moments, Q.MOMENTS, 2),
    (S.gram_block, Q.GRAM_BLOCK, 3),
    (S.ols_weights, Q.OLS_WEIGHTS, 1),
    (S.ols_weights_scaled, Q.OLS_WEIGHTS_SCALED, 1),
    (S.predict, Q.PREDICT, 1),
    (S.predict_rounded, Q.PREDICT_ROUNDED, 1),
    (S.predict_clamped, Q.PREDICT_CLAMPED, 1),
    (S.score_pairs, Q.SCORE_PAIRS, 1),
    (S.head_predictions, Q.HEAD_PREDICTIONS, 1),
    (S.clamp_report, Q.CLAMP_REPORT, 0),
    (S.mae_by_year, Q.MAE_BY_YEAR, 1),
    (S.fit_quality, Q.FIT_QUALITY, 0),
    (S.worst_predictions, Q.WORST_PREDICTIONS, 1),
    (S.error_histogram, Q.ERROR_HISTOGRAM, 1),
    (S.scale_columns, Q.SCALE_COLUMNS, 1),
    (S.train_test_overlap, Q.TRAIN_TEST_OVERLAP, 1),
    (S.cluster_regression, Q.CLUSTER_REGRESSION, 0),
    (S.cluster_regression_fused, Q.CLUSTER_REGRESSION, 0),
    (S.cluster_regression_scaled_clamped, Q.CLUSTER_REGRESSION_SCALED_CLAMPED, 0),
    (S.local_song_analysis, Q.LOCAL_SONG_ANALYSIS, 0),
    (S.project_label, Q.PROJECT_LABEL, 1),
    (S.project_features, Q.PROJECT_FEATURES, 1),
    (S.with_intercept, Q.WITH_INTERCEPT, 1),
    (S.abs_error, Q.ABS_ERROR, 1),
    (S.decade_ticks, Q.DECADE_TICKS, 1),
    (S.row_count, Q.ROW_COUNT, 0),
    (S.label_mean, Q.LABEL_MEAN, 0),
    (S.label_stddev, Q.LABEL_STDDEV, 0),
    (S.label_range, Q.LABEL_RANGE, 0),
    (S.column_dot, Q.COLUMN_DOT, 0),
    (S.mae, Q.MAE, 0),
    (S.ols_weights_fused, Q.OLS_WEIGHTS, 1),
]


@pytest.fixture(scope="module")
def ducks():
    return {}


# "odd" is a small copy of the tables with repeated rows and keys.
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, ducks, folder, job, sql, keys):
    data = os.path.join(data_root(), folder)
    if folder not in ducks:
        ducks[folder] = duck_views(data)
    got = job(spark, data).collect()
    want = ducks[folder].sql(sql).fetchall()
    assert_same_rows(got, want, keys, rel=1e-6, abs_tol=1e-6)

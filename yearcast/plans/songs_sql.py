"""Reference SQL (DuckDB dialect) stating what the song-year jobs return.

Each constant is a complete query over the views ``train_lines`` and
``test_lines`` (columns ``line_id``, ``value``).  The tests run them in DuckDB
and compare with the Spark jobs of :mod:`yearcast.plans.songs`; they are an
independent statement of the results, not the way the jobs compute them.
The least-squares weights are obtained by Gauss-Jordan elimination of the
L2-scaled normal equations in a recursive CTE.
"""

# Grammar of a valid line: a label, then 90 numbers, comma separated, padded by spaces or tabs.
VALID_LINE_REGEX = (
    r"[ \t]*[+-]?[0-9]+[ \t]*"
    r"(?:,[ \t]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t]*){90}"
)
NUMBER_REGEX = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
LABEL_REGEX = r"[+-]?[0-9]+"

_PAD = "' ' || chr(9)"


def _typed(table: str) -> str:
    return rf"""
    SELECT line_id, value, year, features FROM (
      SELECT line_id, value,
             TRY_CAST(regexp_extract(value, '^[ \t]*([+-]?[0-9]+)', 1) AS INTEGER) AS year,
             list_transform(string_split(value, ',')[2:91], lambda x: TRY_CAST(trim(x, {_PAD}) AS DOUBLE)) AS features
      FROM {table}
      WHERE regexp_full_match(value, '{VALID_LINE_REGEX}'))
    WHERE year IS NOT NULL AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))"""


TYPED_TRAIN = _typed("train_lines")
TYPED_TEST = _typed("test_lines")

# Least-squares weights of the training rows, (i, weight), i = 1..91, intercept last.
WEIGHTS_CTE = rf"""
  tr AS ({TYPED_TRAIN}),
  t AS (SELECT list_concat(features, [1.0::DOUBLE]) AS z, year::DOUBLE AS y FROM tr),
  g AS (SELECT i, j, sum(z[i] * z[j]) AS v FROM t, range(1, 92) a(i), range(1, 92) b(j) GROUP BY i, j
        UNION ALL
        SELECT i, 92 AS j, sum(z[i] * y) AS v FROM t, range(1, 92) a(i) GROUP BY i),
  nrm AS (SELECT i, sqrt(v) AS s FROM g WHERE i = j),
  sg AS (SELECT g.i, g.j, g.v / (ni.s * coalesce(nj.s, 1.0)) AS v
         FROM g JOIN nrm ni ON ni.i = g.i LEFT JOIN nrm nj ON nj.i = g.j),
  e(k, i, j, v) AS (
    SELECT 0, i, j, v FROM sg
    UNION ALL
    SELECT c.k + 1, c.i, c.j, CASE WHEN c.i = c.k + 1 THEN r.v / p.v ELSE c.v - q.v * r.v / p.v END
    FROM e c
    JOIN e r ON r.i = c.k + 1 AND r.j = c.j
    JOIN e q ON q.i = c.i AND q.j = c.k + 1
    JOIN e p ON p.i = c.k + 1 AND p.j = c.k + 1
    WHERE c.k < 91),
  w AS (SELECT e.i, e.v / nrm.s AS weight, e.v AS weight_scaled, nrm.s AS norm
        FROM e JOIN nrm ON nrm.i = e.i WHERE e.k = 91 AND e.j = 92)"""

# Test rows with their prediction w.[x, 1].
SCORED_CTE = rf"""{WEIGHTS_CTE},
  te AS ({TYPED_TEST}),
  pr AS (SELECT te.line_id, any_value(te.year) AS year,
                sum(CASE WHEN w.i = 91 THEN w.weight ELSE te.features[w.i] * w.weight END) AS prediction
         FROM te, w GROUP BY te.line_id),
  sc AS (SELECT line_id, year, prediction, abs(year - prediction) AS abs_error FROM pr)"""

PARSE_LABELED = f"SELECT line_id, year, features FROM ({TYPED_TRAIN})"

INVALID_LINES = rf"""
SELECT line_id, value, len(string_split(value, ','))::INTEGER AS n_fields,
       CASE WHEN len(string_split(value, ',')) <> 91 THEN 'width'
            WHEN NOT (regexp_full_match(trim(string_split(value, ',')[1], {_PAD}), '{LABEL_REGEX}')
                      AND TRY_CAST(trim(string_split(value, ',')[1], {_PAD}) AS INTEGER) IS NOT NULL) THEN 'year'
            ELSE 'feature' END AS reason
FROM train_lines WHERE line_id NOT IN (SELECT line_id FROM ({TYPED_TRAIN}))"""

WIDTH_CENSUS = """
SELECT len(string_split(value, ','))::INTEGER AS n_fields, count(*) AS n_lines
FROM train_lines GROUP BY 1"""

FEATURE_WIDTH = rf"""
WITH f AS (SELECT line_id, string_split(value, ',') AS p FROM train_lines),
ok AS (SELECT line_id, len(p) - 1 AS n_features FROM f
       WHERE regexp_full_match(trim(p[1], {_PAD}), '{LABEL_REGEX}')
         AND TRY_CAST(trim(p[1], {_PAD}) AS INTEGER) IS NOT NULL
         AND list_bool_and(list_transform(p[2:], lambda x: regexp_full_match(trim(x, {_PAD}), '{NUMBER_REGEX}')
                                               AND isfinite(TRY_CAST(trim(x, {_PAD}) AS DOUBLE)))) IS NOT FALSE)
SELECT line_id, n_features::INTEGER AS n_features FROM ok ORDER BY line_id LIMIT 1"""

PROFILE = f"""
SELECT count(*) AS n, sum(year)::BIGINT AS year_sum, sum(year)::DOUBLE / count(*) AS year_mean,
       stddev_samp(year) AS year_stddev, stddev_pop(year) AS year_stddev_pop,
       min(year) AS year_min, max(year) AS year_max, sum(features[1] * features[2]) AS f1_dot_f2
FROM ({TYPED_TRAIN})"""

LABEL_COUNTS = f"SELECT year, count(*) AS n FROM ({TYPED_TRAIN}) GROUP BY year"

LABEL_HISTOGRAM = f"""
WITH c AS (SELECT year, count(*) AS n FROM ({TYPED_TRAIN}) GROUP BY year),
b AS (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM c)
SELECT b.year::INTEGER AS year, coalesce(c.n, 0) AS n,
       CASE WHEN b.year % 10 = 0 THEN CAST(b.year AS VARCHAR) ELSE '' END AS tick
FROM b LEFT JOIN c ON c.year = b.year"""

FEATURE_SUMMARY = f"""
WITH t AS ({TYPED_TRAIN})
SELECT i::INTEGER AS i, avg(features[i]) AS mean, stddev_samp(features[i]) AS stddev,
       min(features[i]) AS min, max(features[i]) AS max, sqrt(sum(features[i] * features[i])) AS l2_norm
FROM t, range(1, 91) r(i) GROUP BY i"""

ZSCORE_FEATURES = f"""
WITH t AS ({TYPED_TRAIN}),
s AS (SELECT i, avg(features[i]) AS m, stddev_samp(features[i]) AS sd FROM t, range(1, 91) r(i) GROUP BY i)
SELECT t.line_id, any_value(t.year) AS year,
       list((t.features[s.i] - s.m) / s.sd ORDER BY s.i) AS features
FROM t, s GROUP BY t.line_id"""

APPROX_YEAR_QUANTILES = None  # an approximate answer; tested against exact ranks instead

YEAR_MIX = f"""
WITH a AS (SELECT year, 1 AS tr, 0 AS te FROM ({TYPED_TRAIN}) UNION ALL SELECT year, 0, 1 FROM ({TYPED_TEST})),
c AS (SELECT year, sum(tr) AS n_train, sum(te) AS n_test FROM a GROUP BY year),
b AS (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM c),
f AS (SELECT b.year::INTEGER AS year, coalesce(c.n_train, 0)::BIGINT AS n_train, coalesce(c.n_test, 0)::BIGINT AS n_test
      FROM b LEFT JOIN c ON c.year = b.year)
SELECT year, n_train, n_test, n_train / sum(n_train) OVER () AS share_train,
       n_test / sum(n_test) OVER () AS share_test FROM f"""

_MOMENT_ROWS = f"""
WITH t AS (SELECT list_concat([year::DOUBLE], features, [1.0::DOUBLE]) AS u FROM ({TYPED_TRAIN}))"""

XTY = _MOMENT_ROWS + """
SELECT (j - 1)::INTEGER AS i, sum(u[1] * u[j]) AS value FROM t, range(2, 93) b(j) GROUP BY j"""

GRAM = _MOMENT_ROWS + """
SELECT (i - 1)::INTEGER AS i, (j - 1)::INTEGER AS j, sum(u[i] * u[j]) AS value
FROM t, range(2, 93) a(i), range(2, 93) b(j) GROUP BY i, j"""

COLUMN_NORMS = _MOMENT_ROWS + """
SELECT (i - 1)::INTEGER AS i, sqrt(sum(u[i] * u[i])) AS norm FROM t, range(2, 93) a(i) GROUP BY i"""

MOMENTS = _MOMENT_ROWS + """
SELECT (i - 1)::INTEGER AS i, (j - 1)::INTEGER AS j, sum(u[i] * u[j]) AS value
FROM t, range(1, 93) a(i), range(2, 93) b(j) GROUP BY i, j"""

OLS_WEIGHTS = f"WITH RECURSIVE {WEIGHTS_CTE}\nSELECT i::INTEGER AS i, weight FROM w"

OLS_WEIGHTS_SCALED = f"WITH RECURSIVE {WEIGHTS_CTE}\nSELECT i::INTEGER AS i, norm, weight_scaled FROM w"

GRAM_BLOCK = f"""WITH RECURSIVE {WEIGHTS_CTE}
SELECT 'xty' AS what, i::INTEGER AS i, 0 AS j, v AS value FROM g WHERE j = 92 AND i <= 4
UNION ALL SELECT 'gram', i::INTEGER, j::INTEGER, v FROM g WHERE i <= 4 AND j <= 4
UNION ALL SELECT 'weight', i::INTEGER, 0, weight FROM w WHERE i <= 4"""

PREDICT = f"WITH RECURSIVE {SCORED_CTE}\nSELECT line_id, prediction FROM sc"

PREDICT_ROUNDED = f"""WITH RECURSIVE {SCORED_CTE}
SELECT line_id, CAST(sign(prediction) * floor(abs(prediction) + 0.5) AS INTEGER) AS prediction_rounded FROM sc"""

PREDICT_CLAMPED = f"""WITH RECURSIVE {SCORED_CTE}
SELECT line_id, CASE WHEN prediction < 1930 THEN 1930.0 WHEN prediction > 2010 THEN 2010.0
                     ELSE prediction END AS prediction_clamped FROM sc"""

SCORE_PAIRS = f"WITH RECURSIVE {SCORED_CTE}\nSELECT line_id, year, prediction, abs_error FROM sc"

HEAD_PREDICTIONS = f"""WITH RECURSIVE {SCORED_CTE}
SELECT line_id, prediction, CAST(sign(prediction) * floor(abs(prediction) + 0.5) AS INTEGER) AS prediction_rounded
FROM sc ORDER BY line_id LIMIT 4"""

CLAMP_REPORT = f"""WITH RECURSIVE {SCORED_CTE}
SELECT count(*) AS n_test, count(*) FILTER (WHERE prediction < 1930) AS n_low,
       count(*) FILTER (WHERE prediction > 2010) AS n_high, avg(abs_error) AS mae,
       avg(abs(year - CASE WHEN prediction < 1930 THEN 1930.0 WHEN prediction > 2010 THEN 2010.0
                           ELSE prediction END)) AS mae_clamped
FROM sc"""

FIT_QUALITY = f"""WITH RECURSIVE {SCORED_CTE}
SELECT count(*) AS n_test, avg(abs_error) AS mae, sqrt(avg((prediction - year) * (prediction - year))) AS rmse,
       CASE WHEN var_pop(year) > 0 THEN 1 - avg((prediction - year) * (prediction - year)) / var_pop(year) END AS r2
FROM sc"""

MAE_BY_YEAR = f"""WITH RECURSIVE {SCORED_CTE}
SELECT year, count(*) AS n, avg(abs_error) AS mae, avg(prediction - year) AS bias FROM sc GROUP BY year"""

WORST_PREDICTIONS = f"""WITH RECURSIVE {SCORED_CTE}
SELECT CAST(row_number() OVER (ORDER BY abs_error DESC, line_id) AS INTEGER) AS rank, line_id, year, prediction, abs_error
FROM sc ORDER BY abs_error DESC, line_id LIMIT 20"""

ERROR_HISTOGRAM = f"""WITH RECURSIVE {SCORED_CTE},
  er AS (SELECT CAST(sign(prediction) * floor(abs(prediction) + 0.5) AS BIGINT) - year AS error FROM sc),
  c AS (SELECT error, count(*) AS n FROM er GROUP BY error),
  b AS (SELECT unnest(range(min(error), max(error) + 1)) AS error FROM c)
SELECT b.error::INTEGER AS error, coalesce(c.n, 0) AS n FROM b LEFT JOIN c ON c.error = b.error"""

SCALE_COLUMNS = f"""
WITH t AS (SELECT list_concat(features, [1.0::DOUBLE]) AS z FROM ({TYPED_TRAIN})),
nrm AS (SELECT i, sqrt(sum(z[i] * z[i])) AS s FROM t, range(1, 92) a(i) GROUP BY i),
te AS ({TYPED_TEST})
SELECT te.line_id, any_value(te.year) AS year,
       list(CASE WHEN nrm.i = 91 THEN 1.0 ELSE te.features[nrm.i] END / nrm.s ORDER BY nrm.i) AS features_scaled
FROM te, nrm GROUP BY te.line_id"""

TRAIN_TEST_OVERLAP = f"""
WITH tr AS ({TYPED_TRAIN}), te AS ({TYPED_TEST})
SELECT te.line_id, count(*) AS n_train_matches FROM te JOIN tr ON tr.year = te.year AND tr.features = te.features
GROUP BY te.line_id"""

DUPLICATE_LINES = f"""
WITH g AS (SELECT value, min(line_id) AS first_line_id, count(*) AS n_lines FROM train_lines GROUP BY value HAVING count(*) >= 2)
SELECT first_line_id, n_lines, first_line_id IN (SELECT line_id FROM ({TYPED_TRAIN})) AS valid FROM g"""

CLUSTER_REGRESSION = f"""WITH RECURSIVE {SCORED_CTE}
SELECT count(*) AS n_test, avg(abs_error) AS mae FROM sc"""

CLUSTER_REGRESSION_SCALED_CLAMPED = f"""WITH RECURSIVE {SCORED_CTE}
SELECT count(*) AS n_test, count(*) FILTER (WHERE prediction < 1930) AS n_low,
       count(*) FILTER (WHERE prediction > 2010) AS n_high,
       avg(abs(year - CASE WHEN prediction < 1930 THEN 1930.0 WHEN prediction > 2010 THEN 2010.0
                           ELSE prediction END)) AS mae_clamped
FROM sc"""

LOCAL_SONG_ANALYSIS = f"""WITH RECURSIVE {SCORED_CTE}
SELECT (SELECT count(*) FROM tr) AS n_train, (SELECT avg(year) FROM tr) AS year_mean,
       (SELECT stddev_samp(year) FROM tr) AS year_stddev, (SELECT min(year) FROM tr) AS year_min,
       (SELECT max(year) FROM tr) AS year_max, (SELECT sum(features[1] * features[2]) FROM tr) AS f1_dot_f2,
       count(*) AS n_test, avg(abs_error) AS mae,
       avg(abs(year - CASE WHEN prediction < 1930 THEN 1930.0 WHEN prediction > 2010 THEN 2010.0
                           ELSE prediction END)) AS mae_clamped
FROM sc"""

SONG_INGEST = f"""
WITH l AS (SELECT 'train' AS source, line_id, value FROM train_lines
           UNION ALL SELECT 'test', line_id, value FROM test_lines),
v AS (SELECT 'train' AS source, line_id, value FROM ({TYPED_TRAIN})
      UNION ALL SELECT 'test', line_id, value FROM ({TYPED_TEST})),
c AS (SELECT source, count(*) AS n_lines FROM l GROUP BY source),
k AS (SELECT source, count(*) AS n_valid, count(*) - count(DISTINCT value) AS n_repeated FROM v GROUP BY source)
SELECT c.source, c.n_lines, coalesce(k.n_valid, 0) AS n_valid, c.n_lines - coalesce(k.n_valid, 0) AS n_invalid,
       coalesce(k.n_repeated, 0) AS n_repeated
FROM c LEFT JOIN k ON k.source = c.source"""

PREDICTION_EXPORT = f"""WITH RECURSIVE {SCORED_CTE}
SELECT line_id, year, prediction, CAST(sign(prediction) * floor(abs(prediction) + 0.5) AS INTEGER) AS prediction_rounded,
       CASE WHEN prediction < 1930 THEN 1930.0 WHEN prediction > 2010 THEN 2010.0 ELSE prediction END AS prediction_clamped,
       abs_error
FROM sc"""

PROJECT_LABEL = f"SELECT line_id, year FROM ({TYPED_TRAIN})"

PROJECT_FEATURES = f"SELECT line_id, features FROM ({TYPED_TRAIN})"

WITH_INTERCEPT = f"SELECT line_id, list_concat(features, [1.0::DOUBLE]) AS features FROM ({TYPED_TRAIN})"

ABS_ERROR = f"WITH RECURSIVE {SCORED_CTE}\nSELECT line_id, abs_error FROM sc"

DECADE_TICKS = f"SELECT year, tick FROM ({LABEL_HISTOGRAM})"

ROW_COUNT = f"SELECT count(*) AS n FROM ({TYPED_TRAIN})"

LABEL_MEAN = f"SELECT sum(year)::BIGINT AS year_sum, sum(year)::DOUBLE / count(*) AS year_mean FROM ({TYPED_TRAIN})"

LABEL_STDDEV = f"SELECT stddev_samp(year) AS year_stddev FROM ({TYPED_TRAIN})"

LABEL_RANGE = f"SELECT min(year) AS year_min, max(year) AS year_max FROM ({TYPED_TRAIN})"

COLUMN_DOT = f"SELECT sum(features[1] * features[2]) AS f1_dot_f2 FROM ({TYPED_TRAIN})"

MAE = f"WITH RECURSIVE {SCORED_CTE}\nSELECT avg(abs_error) AS mae FROM sc"

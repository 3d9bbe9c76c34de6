"""Reference SQL (DuckDB dialect) for the final results of the feed jobs.

Queries run over the views ``song_arrivals`` and ``train_lines``.  A distinct
arrival is the earliest delivery of each ``arrival_id``; timestamps are
compared in UTC.
"""

from yearcast.plans.songs_sql import TYPED_TRAIN, VALID_LINE_REGEX, WEIGHTS_CTE, LABEL_REGEX

_PAD = "' ' || chr(9)"

FIRST_DELIVERIES = """
  SELECT arrival_id, sent_at::TIMESTAMP AS sent_at, received_at::TIMESTAMP AS received_at, body
  FROM (SELECT *, row_number() OVER (PARTITION BY arrival_id ORDER BY received_at) AS delivery
        FROM song_arrivals)
  WHERE delivery = 1"""

TAGGED_ARRIVALS = rf"""
  SELECT *, (year IS NOT NULL AND regexp_full_match(body, '{VALID_LINE_REGEX}')
             AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))) AS valid
  FROM (SELECT arrival_id, sent_at, received_at, body,
               TRY_CAST(regexp_extract(body, '^[ \t]*([+-]?[0-9]+)', 1) AS INTEGER) AS year,
               list_transform(string_split(body, ',')[2:91], lambda x: TRY_CAST(trim(x, {_PAD}) AS DOUBLE)) AS features
        FROM ({FIRST_DELIVERIES}))"""

STREAM_INGEST_ARRIVALS = f"""
SELECT arrival_id, sent_at, received_at, year, features FROM ({TAGGED_ARRIVALS}) WHERE valid"""

STREAM_INVALID_ARRIVALS = rf"""
SELECT arrival_id, received_at, body,
       CASE WHEN len(string_split(body, ',')) <> 91 THEN 'width'
            WHEN NOT (regexp_full_match(trim(string_split(body, ',')[1], {_PAD}), '{LABEL_REGEX}')
                      AND TRY_CAST(trim(string_split(body, ',')[1], {_PAD}) AS INTEGER) IS NOT NULL) THEN 'year'
            ELSE 'feature' END AS reason
FROM ({TAGGED_ARRIVALS}) WHERE NOT valid"""

STREAM_YEAR_COUNTS = f"""
SELECT year, count(*) AS n FROM ({TAGGED_ARRIVALS}) WHERE valid GROUP BY year"""

STREAM_HOURLY_COUNTS = f"""
SELECT date_trunc('hour', sent_at) AS window_start, count(*) AS n_arrivals, count(*) FILTER (WHERE valid) AS n_valid
FROM ({TAGGED_ARRIVALS}) WHERE sent_at IS NOT NULL GROUP BY 1"""

STREAM_LATE_ARRIVALS = f"""
SELECT arrival_id, sent_at, received_at, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay_seconds
FROM ({FIRST_DELIVERIES})
WHERE sent_at IS NOT NULL AND (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 > 600"""

STREAM_DUPLICATE_BODIES = f"""
SELECT body, list(arrival_id ORDER BY arrival_id) AS arrival_ids, any_value(valid) AS valid
FROM ({TAGGED_ARRIVALS}) GROUP BY body HAVING count(*) > 1"""

_SCORED_ARRIVALS = f"""{WEIGHTS_CTE},
  va AS (SELECT * FROM ({TAGGED_ARRIVALS}) WHERE valid),
  sa AS (SELECT va.arrival_id, any_value(va.sent_at) AS sent_at, any_value(va.year) AS year,
                sum(CASE WHEN w.i = 91 THEN w.weight ELSE va.features[w.i] * w.weight END) AS prediction
         FROM va, w GROUP BY va.arrival_id)"""

STREAM_DAILY_MAE = f"""WITH RECURSIVE {_SCORED_ARRIVALS}
SELECT CAST(sent_at AS DATE) AS day, count(*) AS n, avg(abs(year - prediction)) AS mae,
       avg(prediction - year) AS bias
FROM sa WHERE sent_at IS NOT NULL GROUP BY 1"""

STREAM_SCORE_ARRIVALS = f"""WITH RECURSIVE {_SCORED_ARRIVALS}
SELECT count(*) AS n_scored, avg(abs(year - prediction)) AS mae,
       avg(abs(year - CASE WHEN prediction < 1930 THEN 1930.0 WHEN prediction > 2010 THEN 2010.0
                           ELSE prediction END)) AS mae_clamped
FROM sa"""

# Weights fitted on the training rows together with every valid distinct arrival.
_UNION_TYPED = f"""
  SELECT year, features FROM ({TYPED_TRAIN})
  UNION ALL SELECT year, features FROM ({TAGGED_ARRIVALS}) WHERE valid"""

STREAM_OLS_WEIGHTS = ("WITH RECURSIVE " + WEIGHTS_CTE.replace(f"tr AS ({TYPED_TRAIN})", f"tr AS ({_UNION_TYPED})")
                      + "\nSELECT i::INTEGER AS i, weight FROM w")

"""Stop-and-resume behaviour of the checkpointed ingest and feed jobs.

Inputs are split into several files in a scratch folder so runs can be cut
between files (resume) and a committed batch can be made to look uncommitted
(replay after a stop in the middle of a batch).
"""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, duck_views
from yearcast.plans import ingest as I
from yearcast.plans import songs_sql as Q
from yearcast.plans.songs import local_song_analysis, train_path
from yearcast.plans.songs import test_path as held_out_path
from yearcast.plans.workspace import job_dir
from yearcast.streaming import arrivals as A
from yearcast.streaming import arrivals_sql as AQ


def split_parquet(src: str, dest: str, parts: int, sort_by: str) -> list:
    """Write ``src`` as ``parts`` files in ``sort_by`` order, with increasing modification times."""
    table = pq.read_table(src).sort_by(sort_by)
    os.makedirs(dest, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    now = time.time() - 1000
    for k in range(parts):
        path = os.path.join(dest, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        os.utime(path, (now + k, now + k))
        paths.append(path)
    return paths


def drop_last_commit(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="yearcast-restart-")


def test_line_ingest_resumes_and_replays_exactly_once(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    files = split_parquet(os.path.join(sf001, "train_lines.parquet"), os.path.join(scratch, "all"), 4, "line_id")
    os.makedirs(src)
    for f in files[:2]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    I.resumable_ingest(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    first = I.typed_lines(spark, out).count()
    for f in files[2:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    drop_last_commit(ckpt)  # as if stopped after writing batch 1 but before committing it
    I.resumable_ingest(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()

    typed = I.typed_lines(spark, out)
    quarantine = I.quarantined_lines(spark, out)
    want = duck_views(sf001).sql(Q.PARSE_LABELED).fetchall()
    assert 0 < first < len(want)
    assert_same_rows(typed.collect(), want, 1)
    assert quarantine.count() == quarantine.select("line_id").distinct().count()
    n_lines = pq.read_metadata(os.path.join(sf001, "train_lines.parquet")).num_rows
    assert typed.count() + quarantine.count() == n_lines


FEED_RESULTS = [
    (A.start_arrival_ingest, A.typed_arrivals, AQ.STREAM_INGEST_ARRIVALS, 1),
    (A.start_arrival_ingest, A.invalid_arrivals, AQ.STREAM_INVALID_ARRIVALS, 1),
    (A.start_arrival_ingest, A.late_arrivals, AQ.STREAM_LATE_ARRIVALS, 1),
    (A.start_year_counts, A.year_counts, AQ.STREAM_YEAR_COUNTS, 1),
    (A.start_hourly_counts, A.hourly_counts, AQ.STREAM_HOURLY_COUNTS, 1),
]


def late_first_feed(src_dir: str, scratch: str, parts: int) -> list:
    """The feed in reverse order of receipt, and first deliveries made up for 40 of its last rows."""
    import pyarrow as pa
    import pyarrow.compute as pc

    table = pq.read_table(os.path.join(src_dir, "song_arrivals.parquet")).sort_by([("received_at", "descending")])
    part = table.slice(0, 40)
    earlier = pc.subtract(part["received_at"], pa.scalar(10**6, pa.duration("us")))
    body = pa.array([("1950" + b[4:]) if k % 2 else "n/a" for k, b in enumerate(part["body"].to_pylist())])
    made_up = part.set_column(2, "received_at", earlier.cast(part.schema.field("received_at").type)).set_column(3, "body", body)
    table = pa.concat_tables([table, made_up.cast(table.schema)])
    folder = os.path.join(scratch, "all")
    os.makedirs(folder)
    paths, now = [], time.time() - 1000
    step = (table.num_rows + parts - 1) // parts
    for k in range(parts):
        paths.append(os.path.join(folder, f"part-{k:03d}.parquet"))
        pq.write_table(table.slice(k * step, step), paths[-1])
        os.utime(paths[-1], (now + k, now + k))
    return paths


def feed_answer(paths: list, data_dir: str, sql: str) -> list:
    duck = duck_views(data_dir)
    duck.execute(f"CREATE OR REPLACE VIEW song_arrivals AS SELECT * FROM read_parquet({paths})")
    return duck.sql(sql).fetchall()


@pytest.mark.parametrize("start,read,sql,keys", FEED_RESULTS, ids=[r[1].__name__ for r in FEED_RESULTS])
def test_feed_in_any_order_and_batching_with_a_stop(spark, sf001, scratch, start, read, sql, keys):
    files = late_first_feed(sf001, scratch, 4)
    src = os.path.join(scratch, "feed")
    os.makedirs(src)
    for f in files[:2]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    A.run_to_end(start(spark, src, out, ckpt, max_files_per_trigger=1))
    drop_last_commit(ckpt)
    for f in files[2:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    A.run_to_end(start(spark, src, out, ckpt, max_files_per_trigger=1))
    want = feed_answer(files, sf001, sql)
    assert_same_rows(read(spark, out).collect(), want, keys)
    whole = os.path.join(scratch, "whole")
    A.run_to_end(start(spark, src, whole, os.path.join(scratch, "ckpt-whole")))
    assert_same_rows(read(spark, whole).collect(), want, keys)


def test_models_follow_replaced_deliveries(spark, sf001, scratch):
    files = late_first_feed(sf001, scratch, 3)
    src, train = os.path.dirname(files[0]), train_path(sf001)
    model = A.model_beside_checkpoint(spark, train, os.path.join(scratch, "model"))

    def run(start, name, *args):
        out, ckpt = os.path.join(scratch, name), os.path.join(scratch, f"{name}-ckpt")
        A.run_to_end(start(spark, src, *args, out, ckpt, max_files_per_trigger=1))
        return out, ckpt

    scores, _ = run(A.start_score_arrivals, "scores", model)
    assert_same_rows(A.running_error(spark, scores).collect(), feed_answer(files, sf001, AQ.STREAM_SCORE_ARRIVALS), 0)
    predictions = A.arrival_predictions(spark, scores)
    n_valid = len(feed_answer(files, sf001, AQ.STREAM_INGEST_ARRIVALS))
    assert predictions.count() == n_valid == predictions.select("arrival_id").distinct().count()
    daily, _ = run(A.start_daily_error, "daily", model)
    assert_same_rows(A.daily_error(spark, daily).collect(), feed_answer(files, sf001, AQ.STREAM_DAILY_MAE), 1)
    weights, ckpt = run(A.start_running_weights, "weights", train)
    assert_same_rows(A.running_weights(spark, train, weights, ckpt).collect(),
                     feed_answer(files, sf001, AQ.STREAM_OLS_WEIGHTS), 1)


def test_repeated_autumn_hour_keeps_its_instant(spark, scratch):
    """A made-up arrival sent in the first pass of the hour that New York's clocks repeat."""
    src = os.path.join(scratch, "feed")
    body = "2001," + ",".join(["1.5"] * 90)
    spark.range(1).selectExpr("id AS arrival_id", "timestamp_seconds(1793511000) AS sent_at",
                              "timestamp_seconds(1793511005) AS received_at", f"'{body}' AS body").write.parquet(src)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = os.path.join(scratch, "out")
        A.run_to_end(A.start_arrival_ingest(spark, src, out, os.path.join(scratch, "ckpt")))
        assert A.typed_arrivals(spark, out).selectExpr("unix_seconds(sent_at)").first()[0] == 1793511000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_registered_feed_job_resumes_after_a_stop(spark, sf001, scratch, monkeypatch):
    data = os.path.join(scratch, "data")
    split_parquet(os.path.join(sf001, "song_arrivals.parquet"), os.path.join(data, "song_arrivals.parquet"), 3,
                  "received_at")
    monkeypatch.setattr(A, "FILES_PER_BATCH", 1)
    write, written = A.write_arrivals, []

    def stop_at_second(batch, batch_id, *args):
        if batch_id == 1 and written == [0]:
            written.append("stopped")
            raise RuntimeError("stopped for the test")
        written.append(batch_id)
        write(batch, batch_id, *args)

    monkeypatch.setattr(A, "write_arrivals", stop_at_second)
    with pytest.raises(Exception):
        A.stream_ingest_arrivals(spark, data)
    want = duck_views(sf001).sql(AQ.STREAM_INGEST_ARRIVALS).fetchall()
    for _ in range(2):
        assert_same_rows(A.stream_ingest_arrivals(spark, data).collect(), want, 1)
    assert written == [0, "stopped", 1, 2]


def test_registered_write_jobs_replace_their_output(spark, sf0001):
    """A second run leaves one copy of each output, in the same folder."""
    data = sf0001
    train, test = train_path(data), held_out_path(data)
    folder = job_dir(spark, "song_ingest", train, test)
    first = I.song_ingest(spark, data).collect()
    assert sorted(I.song_ingest(spark, data).collect()) == sorted(first)
    assert I.read_typed(spark, folder).count() == sum(r.n_valid for r in first)
    n = I.prediction_export(spark, data).count()
    again = I.prediction_export(spark, data)
    assert again.count() == n == again.select("line_id").distinct().count()
    n = I.song_ingest_restart(spark, data).count()
    assert I.song_ingest_restart(spark, data).count() == n == next(r.n_valid for r in first if r.source == "train")


def test_ingest_of_an_empty_export_reports_zeros(spark, scratch):
    spark.createDataFrame([], "line_id bigint, value string").write.parquet(os.path.join(scratch, "none"))
    counts = I.ingest_exports(spark, {"none": os.path.join(scratch, "none")}, os.path.join(scratch, "out"))
    assert [tuple(r) for r in counts.collect()] == [("none", 0, 0, 0, 0)]


def test_local_analysis_writes_its_histogram(spark, sf0001):
    local_song_analysis(spark, sf0001)
    folder = job_dir(spark, "local_song_analysis", train_path(sf0001), held_out_path(sf0001))
    assert_same_rows(spark.read.parquet(f"{folder}/histogram").select("year", "n").collect(),
                     [r[:2] for r in duck_views(sf0001).sql(Q.LABEL_HISTOGRAM).fetchall()], 1)

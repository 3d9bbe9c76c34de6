"""Structured Streaming jobs over the feed of newly labelled songs.

Every job keeps a table of arrivals, one row per ``arrival_id`` as its first
delivery (:mod:`yearcast.streaming.deliveries`).  Running figures are additive:
each micro-batch adds the rows that it brought and takes away those that an
earlier delivery replaced, so the results depend neither on the order in which
the feed lands nor on how it is cut into batches.  A replayed batch rewrites its
own folders, and a restarted job goes on from its checkpoint.  Lateness never
drops a row: no watermark is used, because late songs must still count in their
``sent_at`` hour or day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions import linear as LF
from yearcast.functions.lines import DEFAULT_WIDTH
from yearcast.operators.moments import CELL_SCHEMA, Moments, moment_cells
from yearcast.operators.regression import fit_ols_from_moments, weights_frame
from yearcast.plans.songs import table_path, train_path, typed_rows
from yearcast.plans.workspace import feed_dir, path_exists
from yearcast.sources.feed import read_arrival_stream
from yearcast.streaming.deliveries import (
    FIRSTS_SCHEMA,
    add_to_totals,
    batch_folder,
    changes,
    current_arrivals,
    first_deliveries,
    latest_totals,
    prefer_rocksdb_state_store,
    utc_day,
    with_bodies,
    write_arrivals,
)

LATE_AFTER_SECONDS = 600.0
FILES_PER_BATCH = 1000  # progress of the folder-level jobs is committed after this many feed files


def arrivals_path(data_dir: str) -> str:
    """Location of the arrival feed table in ``data_dir``."""
    return table_path(data_dir, "song_arrivals")


def run_to_end(query) -> None:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_arrival_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, width: int = DEFAULT_WIDTH,
                         publish: Callable[[DataFrame, int], None] | None = None):
    """Keep the arrivals table under ``out_dir`` up to date with the feed at ``source``.

    ``publish(changes, batch_id)`` is called after each micro-batch with the signed
    rows that it changed, for figures kept beside the table.
    """
    prefer_rocksdb_state_store(spark)
    firsts = first_deliveries(read_arrival_stream(spark, source, max_files_per_trigger))
    table = f"{out_dir}/arrivals"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        keys = batch_folder(f"{out_dir}/firsts", batch_id)  # read twice: for the files that it came from, and for the rows
        batch.write.mode("overwrite").parquet(keys)
        firsts = batch.sparkSession.read.schema(FIRSTS_SCHEMA).parquet(keys)
        write_arrivals(with_bodies(firsts, source), batch_id, table, width)
        if publish is not None:
            publish(changes(batch.sparkSession, table, batch_id), batch_id)

    return (firsts.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def typed_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid arrivals of the table under ``out_dir``: ids, times, year and features."""
    return current_arrivals(spark, f"{out_dir}/arrivals").where("valid").select(
        "arrival_id", "sent_at", "received_at", "year", "features")


def invalid_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined arrivals of the table under ``out_dir``: raw body and reason."""
    return current_arrivals(spark, f"{out_dir}/arrivals").where("NOT valid").select(
        "arrival_id", "received_at", "body", "reason")


def late_arrivals(spark: SparkSession, out_dir: str, late_after_seconds: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Arrivals, valid or not, that landed more than ``late_after_seconds`` after they were sent."""
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1e6)
    return current_arrivals(spark, f"{out_dir}/arrivals").select(
        "arrival_id", "sent_at", "received_at", delay.alias("delay_seconds")
    ).where(F.col("delay_seconds") > F.lit(late_after_seconds))


def duplicate_bodies(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bodies, equal byte for byte, that arrived under more than one ``arrival_id``, with those ids ascending."""
    return (current_arrivals(spark, f"{out_dir}/arrivals").groupBy("body")
            .agg(F.array_sort(F.collect_list("arrival_id")).alias("arrival_ids"), F.first("valid").alias("valid"))
            .where(F.size("arrival_ids") > 1))


def ingest_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """Bring job ``job``'s arrivals table up to date with the feed of ``data_dir``; its output folder."""
    feed = arrivals_path(data_dir)
    base = feed_dir(spark, job, feed)
    run_to_end(start_arrival_ingest(spark, feed, f"{base}/out", f"{base}/checkpoint", FILES_PER_BATCH))
    return f"{base}/out"


def stream_ingest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final typed table of valid first deliveries, keyed by ``arrival_id``."""
    return typed_arrivals(spark, ingest_folder(spark, data_dir, "stream_ingest_arrivals"))


def stream_invalid_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of first deliveries whose body is invalid, each id once."""
    return invalid_arrivals(spark, ingest_folder(spark, data_dir, "stream_invalid_arrivals"))


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct arrivals that landed more than ten minutes after they were sent."""
    return late_arrivals(spark, ingest_folder(spark, data_dir, "stream_late_arrivals"))


def stream_duplicate_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs that the sender registered under several ids, each body once."""
    return duplicate_bodies(spark, ingest_folder(spark, data_dir, "stream_duplicate_bodies"))


# ---------------------------------------------------------------- running figures

YEAR_COUNTS_SCHEMA = "year int, n bigint"
HOURLY_COUNTS_SCHEMA = "window_start timestamp, n_arrivals bigint, n_valid bigint"
DAILY_ERROR_SCHEMA = "day date, n bigint, sum_abs double, sum_bias double"
RUNNING_ERROR_SCHEMA = "n_scored bigint, sum_abs double, sum_abs_clamped double"


def start_year_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None):
    """Keep the count of valid distinct arrivals per year under ``out_dir``."""
    add = add_to_totals(f"{out_dir}/totals", ["year"])

    def publish(changed: DataFrame, batch_id: int) -> None:
        add(changed.where("valid").groupBy("year").agg(F.sum("sign").alias("n")), batch_id)

    return start_arrival_ingest(spark, source, out_dir, checkpoint, max_files_per_trigger, publish=publish)


def year_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(year, n)`` after the last micro-batch of :func:`start_year_counts`."""
    return latest_totals(spark, f"{out_dir}/totals", YEAR_COUNTS_SCHEMA).where("n > 0")


def stream_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of valid distinct arrivals per year."""
    feed = arrivals_path(data_dir)
    base = feed_dir(spark, "stream_year_counts", feed)
    run_to_end(start_year_counts(spark, feed, f"{base}/out", f"{base}/checkpoint", FILES_PER_BATCH))
    return year_counts(spark, f"{base}/out")


def start_hourly_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None):
    """Keep distinct and valid arrivals per UTC hour of ``sent_at``; late rows count in their hour."""
    add = add_to_totals(f"{out_dir}/totals", ["window_start"])

    def publish(changed: DataFrame, batch_id: int) -> None:
        add(changed.where("sent_at IS NOT NULL").groupBy(F.window("sent_at", "1 hour").start.alias("window_start"))
            .agg(F.sum("sign").alias("n_arrivals"),
                 F.sum(F.when(F.col("valid"), F.col("sign")).otherwise(0)).alias("n_valid")), batch_id)

    return start_arrival_ingest(spark, source, out_dir, checkpoint, max_files_per_trigger, publish=publish)


def hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(window_start, n_arrivals, n_valid)`` after the last micro-batch of :func:`start_hourly_counts`."""
    return latest_totals(spark, f"{out_dir}/totals", HOURLY_COUNTS_SCHEMA).where("n_arrivals > 0")


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final distinct and valid arrivals per UTC hour of send time."""
    feed = arrivals_path(data_dir)
    base = feed_dir(spark, "stream_hourly_counts", feed)
    run_to_end(start_hourly_counts(spark, feed, f"{base}/out", f"{base}/checkpoint", FILES_PER_BATCH))
    return hourly_counts(spark, f"{base}/out")


def base_moments_in_checkpoint(spark: SparkSession, train_location: str, checkpoint: str,
                               width: int = DEFAULT_WIDTH) -> Moments:
    """Training moments kept beside the stream's checkpoint.

    The first start computes them (one moments pass) and writes the cells
    under ``<checkpoint>/base_moments``; every restart reads the same cells, so
    refits after a restart add arrivals to exactly the same training sums.
    """
    path = f"{checkpoint}/base_moments"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        moment_cells(typed_rows(spark, train_location, width), width).write.mode("overwrite").parquet(path)
    return Moments.from_cells(spark.read.parquet(path).select("i", "j", "value").collect(), width)


def model_beside_checkpoint(spark: SparkSession, train_location: str, checkpoint: str,
                            width: int = DEFAULT_WIDTH):
    """The training model, fitted from moments kept beside ``checkpoint``, so restarts reuse it exactly."""
    return fit_ols_from_moments(base_moments_in_checkpoint(spark, train_location, checkpoint, width))[0]


def start_daily_error(spark: SparkSession, source: str, model, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None):
    """Keep the model's error and bias on valid arrivals per UTC day of ``sent_at``."""
    add = add_to_totals(f"{out_dir}/totals", ["day"])
    miss = model.prediction(F.col("features")) - F.col("year")

    def publish(changed: DataFrame, batch_id: int) -> None:
        add(changed.where("valid AND sent_at IS NOT NULL")
            .select(utc_day(F.col("sent_at")).alias("day"), "sign", miss.alias("miss"))
            .groupBy("day").agg(F.sum("sign").alias("n"), F.sum(F.col("sign") * F.abs("miss")).alias("sum_abs"),
                                F.sum(F.col("sign") * F.col("miss")).alias("sum_bias")), batch_id)

    return start_arrival_ingest(spark, source, out_dir, checkpoint, max_files_per_trigger, publish=publish)


def daily_error(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(day, n, mae, bias)`` after the last micro-batch of :func:`start_daily_error`."""
    return latest_totals(spark, f"{out_dir}/totals", DAILY_ERROR_SCHEMA).where("n > 0").select(
        "day", "n", (F.col("sum_abs") / F.col("n")).alias("mae"), (F.col("sum_bias") / F.col("n")).alias("bias"))


def stream_daily_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-day error and bias of the training model on valid arrivals."""
    feed, train = arrivals_path(data_dir), train_path(data_dir)
    base = feed_dir(spark, "stream_daily_mae", feed, train)
    model = model_beside_checkpoint(spark, train, f"{base}/model")
    run_to_end(start_daily_error(spark, feed, model, f"{base}/out", f"{base}/checkpoint", FILES_PER_BATCH))
    return daily_error(spark, f"{base}/out")


def start_score_arrivals(spark: SparkSession, source: str, model, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, low: float = LF.DEFAULT_LOW,
                         high: float = LF.DEFAULT_HIGH):
    """Write each arrival's prediction by ``arrival_id`` and keep the running error of valid arrivals."""
    add = add_to_totals(f"{out_dir}/totals", [])
    prediction = model.prediction(F.col("features")).alias("prediction")

    def publish(changed: DataFrame, batch_id: int) -> None:
        folder = batch_folder(f"{out_dir}/predictions", batch_id)
        changed.select("arrival_id", "sign", "valid", "year", prediction).write.mode("overwrite").parquet(folder)
        p, y, sign = F.col("prediction"), F.col("year"), F.col("sign")
        sums = changed.sparkSession.read.parquet(folder).where("valid").agg(
            F.coalesce(F.sum(sign), F.lit(0)).alias("n_scored"),
            F.coalesce(F.sum(sign * F.abs(y - p)), F.lit(0.0)).alias("sum_abs"),
            F.coalesce(F.sum(sign * F.abs(y - LF.clamp(p, low, high))), F.lit(0.0)).alias("sum_abs_clamped"))
        add(sums, batch_id)

    return start_arrival_ingest(spark, source, out_dir, checkpoint, max_files_per_trigger, publish=publish)


def arrival_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(arrival_id, year, prediction)`` of every valid arrival, from the batch that last changed it."""
    rows = spark.read.parquet(f"{out_dir}/predictions")
    replaced = (rows.where("sign < 0").groupBy(F.col("arrival_id").alias("replaced_id"))
                .agg(F.max("batch").alias("replaced_in")))
    return (rows.where("sign > 0 AND valid")
            .join(replaced, F.col("arrival_id").eqNullSafe(F.col("replaced_id")), "left")
            .where("replaced_in IS NULL OR batch >= replaced_in").select("arrival_id", "year", "prediction"))


def running_error(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(n_scored, mae, mae_clamped)`` after the last micro-batch; null errors while nothing was scored."""
    n = F.col("n_scored")
    totals = latest_totals(spark, f"{out_dir}/totals", RUNNING_ERROR_SCHEMA).agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("n_scored"), F.sum("sum_abs").alias("a"), F.sum("sum_abs_clamped").alias("c"))
    return totals.select(n, F.when(n > 0, F.col("a") / n).alias("mae"), F.when(n > 0, F.col("c") / n).alias("mae_clamped"))


def stream_score_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running error of the training model over all valid arrivals."""
    feed, train = arrivals_path(data_dir), train_path(data_dir)
    base = feed_dir(spark, "stream_score_arrivals", feed, train)
    model = model_beside_checkpoint(spark, train, f"{base}/model")
    run_to_end(start_score_arrivals(spark, feed, model, f"{base}/out", f"{base}/checkpoint", FILES_PER_BATCH))
    return running_error(spark, f"{base}/out")


def start_running_weights(spark: SparkSession, source: str, train_location: str, out_dir: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          width: int = DEFAULT_WIDTH):
    """Keep the moment sums of valid arrivals; refit on them and the training moments after every micro-batch.

    The sums are one row per cell of the moment matrix, whatever the number of
    arrivals; the weights are written under ``weights/batch=<id>``.
    """
    base = base_moments_in_checkpoint(spark, train_location, checkpoint, width)
    add = add_to_totals(f"{out_dir}/totals", ["i", "j"])

    def publish(changed: DataFrame, batch_id: int) -> None:
        valid = changed.where("valid")
        added = moment_cells(valid.where("sign > 0"), width)
        removed = moment_cells(valid.where("sign < 0"), width)
        cells = added.unionByName(removed.withColumn("value", -F.col("value")))
        arrived = Moments.from_cells(add(cells, batch_id).collect(), width)
        _, solution = fit_ols_from_moments(base + arrived)
        weights_frame(changed.sparkSession, solution.weights).write.mode("overwrite").parquet(
            batch_folder(f"{out_dir}/weights", batch_id))

    return start_arrival_ingest(spark, source, out_dir, f"{checkpoint}/stream", max_files_per_trigger, width, publish)


def running_weights(spark: SparkSession, train_location: str, out_dir: str, checkpoint: str,
                    width: int = DEFAULT_WIDTH) -> DataFrame:
    """Weights after the last micro-batch of :func:`start_running_weights`."""
    base = base_moments_in_checkpoint(spark, train_location, checkpoint, width)
    arrived = Moments.from_cells(latest_totals(spark, f"{out_dir}/totals", CELL_SCHEMA).collect(), width)
    return weights_frame(spark, fit_ols_from_moments(base + arrived)[1].weights)


def stream_ols_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares weights over the training lines plus every valid arrival."""
    feed, train = arrivals_path(data_dir), train_path(data_dir)
    base = feed_dir(spark, "stream_ols_weights", feed, train)
    run_to_end(start_running_weights(spark, feed, train, f"{base}/out", f"{base}/checkpoint", FILES_PER_BATCH))
    return running_weights(spark, train, f"{base}/out", f"{base}/checkpoint")

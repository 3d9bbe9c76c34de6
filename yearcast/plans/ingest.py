"""Ingest jobs that write tables: typed rows, a quarantine, and a predictions table.

* :func:`ingest_exports` -- batch: validate every line of each export, write
  typed rows and quarantined lines per source in one write job, return
  per-source counts.  A rerun replaces both outputs.
* :func:`resumable_ingest` -- streaming: the same split for one export, with
  progress recorded in a checkpoint.  Every micro-batch writes its own folder
  with overwrite, so a batch replayed after a stop rewrites exactly the same
  rows; committed batches are never read or written again.
* :func:`export_predictions` -- fit on the training lines, score every valid
  test line, write the predictions table (a rerun replaces it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions import lines as L
from yearcast.functions.lines import DEFAULT_WIDTH
from yearcast.operators import evaluation as E
from yearcast.operators import parse as P
from yearcast.plans.songs import fit_from_location, test_path, train_path, typed_rows
from yearcast.plans.workspace import feed_dir, job_dir, path_exists
from yearcast.sources.feed import read_line_stream
from yearcast.sources.lines import read_lines

FILES_PER_BATCH = 1000  # the restartable ingest commits its progress after this many files


def _split(tagged: DataFrame, *keep: str) -> DataFrame:
    """Tagged lines as rows to write: typed ones with year and features, quarantined ones with raw value and reason."""
    valid = F.col("valid")
    return tagged.select(F.when(valid, F.lit("typed")).otherwise(F.lit("quarantine")).alias("kind"), *keep, "line_id",
                         "year", "features", F.when(~valid, F.col("value")).alias("value"), "reason")


def _written(spark: SparkSession, out_dir: str, kind: str, keep: str = "") -> DataFrame:
    """Rows of one kind written under ``out_dir``; ``keep`` declares further partition columns."""
    schema = f"line_id bigint, year int, features array<double>, value string, reason string, kind string{keep}"
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_dir).where(F.col("kind") == kind)


def ingest_exports(spark: SparkSession, sources: dict, out_dir: str,
                   width: int = DEFAULT_WIDTH, fmt: str = "parquet") -> DataFrame:
    """Validate each export, write typed rows and the quarantine, return per-source counts.

    One write job, the only full parse, produces both tables, partitioned by
    ``kind`` and ``source``; a rerun replaces them.  Line counts come from the
    written tables.  Repeated lines come from one aggregate on the raw text, and
    only texts that repeat are validated for it.  An empty export has a row of zeros.
    """
    raw = None
    for name, path in sources.items():
        part = read_lines(spark, path, fmt).withColumn("source", F.lit(name))
        raw = part if raw is None else raw.unionByName(part)
    tagged = P.tag_lines(raw, keep=["source"], width=width)
    _split(tagged, "source").write.mode("overwrite").partitionBy("kind", "source").parquet(out_dir)

    typed, bad = (_written(spark, out_dir, kind, ", source string").select("source", F.lit(flag).alias("ok"))
                  for kind, flag in (("typed", 1), ("quarantine", 0)))
    lines = typed.unionByName(bad).groupBy("source").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("ok").alias("n_valid"))
    repeated = (raw.groupBy("source", "value").agg(F.count(F.lit(1)).alias("k")).where("k > 1")
                .where(L.is_valid_line(F.col("value"), width))
                .groupBy("source").agg(F.sum(F.col("k") - 1).alias("n_repeated")))
    counts = (spark.createDataFrame([(name,) for name in sources], "source string")
              .join(lines, "source", "left").join(repeated, "source", "left").na.fill(0))
    return counts.select("source", "n_lines", "n_valid", (F.col("n_lines") - F.col("n_valid")).alias("n_invalid"),
                         "n_repeated")


def read_typed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed rows written by :func:`ingest_exports`: ``source, line_id, year, features``."""
    return _written(spark, out_dir, "typed", ", source string").select("source", "line_id", "year", "features")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined lines written by :func:`ingest_exports`: ``source, line_id, value, reason``."""
    return _written(spark, out_dir, "quarantine", ", source string").select("source", "line_id", "value", "reason")


def song_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both exports; per-source line, valid, invalid and repeated counts."""
    train, test = train_path(data_dir), test_path(data_dir)
    return ingest_exports(spark, {"train": train, "test": test}, job_dir(spark, "song_ingest", train, test))


def resumable_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, width: int = DEFAULT_WIDTH,
                     available_now: bool = True):
    """Start the checkpointed ingest of the line files at ``source``; returns the running query.

    Each micro-batch writes its typed and quarantined lines in one job to its own
    folder under ``out_dir``.  With ``available_now`` the query stops by itself
    once every file present at start has been processed.
    """
    stream = P.tag_lines(read_line_stream(spark, source, max_files_per_trigger), width=width)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _split(batch).write.mode("overwrite").partitionBy("kind").parquet(f"{out_dir}/batch={batch_id:012d}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def typed_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed rows of all batches of :func:`resumable_ingest`: ``line_id, year, features``."""
    return _written(spark, out_dir, "typed", ", batch bigint").select("line_id", "year", "features")


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined lines of all batches of :func:`resumable_ingest`: ``line_id, value, reason``."""
    return _written(spark, out_dir, "quarantine", ", batch bigint").select("line_id", "value", "reason")


def song_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed table of the training export; a run after a stop goes on from the last finished batch."""
    train = train_path(data_dir)
    base = feed_dir(spark, "song_ingest_restart", train)
    q = resumable_ingest(spark, train, f"{base}/out", f"{base}/checkpoint", FILES_PER_BATCH)
    q.awaitTermination()
    return typed_lines(spark, f"{base}/out")


def export_predictions(spark: SparkSession, train_location: str, test_location: str, out_path: str,
                       width: int = DEFAULT_WIDTH, fmt: str = "parquet") -> DataFrame:
    """Write ``(line_id, year, prediction, prediction_rounded, prediction_clamped, abs_error)``."""
    model, _, _ = fit_from_location(spark, train_location, width, fmt=fmt)
    table = E.predictions_table(typed_rows(spark, test_location, width, fmt), model)
    table.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def prediction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the predictions table of the held-out lines."""
    train, test = train_path(data_dir), test_path(data_dir)
    out = job_dir(spark, "prediction_export", train, test)
    return export_predictions(spark, train, test, f"{out}/predictions")

"""A model version for every day of the feed, to score with, compare or roll back to.

The table of versions has a row for each weight: ``version, day, n_fit, content, mae, published, i, weight``.  Every
run writes it anew in a folder of its own, which counts once its write is complete; until then the one before stays
in use.  ``content`` is a digest of all rows that a version was fitted on.  While it is the same, later runs keep the
version's weights as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions.lines import DEFAULT_WIDTH
from yearcast.operators.evaluation import errors_of_models
from yearcast.operators.moments import Moments, grouped_moments
from yearcast.operators.regression import LinearModel, fit_ols_from_moments
from yearcast.plans.models import known_year
from yearcast.plans.songs import test_path, train_path, typed_rows
from yearcast.plans.workspace import finished_folders, job_dir, next_folder
from yearcast.streaming.arrivals import arrivals_path, ingest_folder, typed_arrivals
from yearcast.streaming.deliveries import utc_day

VERSIONS_SCHEMA = "version int, day date, n_fit bigint, content bigint, mae double, published boolean, i int, weight double"
EXPORT = -1_000_000  # stands for the day of the training export, before all days of the feed


def saved_versions(spark: SparkSession, path: str) -> DataFrame:
    """The table of versions written last at ``path``; empty before the first."""
    finished = finished_folders(spark, path)
    return spark.read.schema(VERSIONS_SCHEMA).parquet(finished[-1]) if finished else spark.createDataFrame([], VERSIONS_SCHEMA)


def model_version(spark: SparkSession, path: str, version: int | None = None) -> LinearModel:
    """A saved version, to score songs without fitting again; without a number, the one published last."""
    saved = saved_versions(spark, path)
    if version is None:
        version = saved.where("published").agg(F.max("version")).first()[0]
    weights = saved.where(F.col("version") == version).orderBy("i").collect()
    if not weights:
        raise ValueError(f"no saved model version {version} at {path}")
    return LinearModel(tuple(r["weight"] for r in weights))


def versions_path(spark: SparkSession, data_dir: str) -> str:
    """Where :func:`model_versions` saves the versions for the tables of ``data_dir``."""
    return f"{job_dir(spark, 'model_versions', train_path(data_dir), test_path(data_dir), arrivals_path(data_dir))}/versions"


def update_versions(train: DataFrame, test: DataFrame, arrivals: DataFrame, path: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Fit what is new, judge every version on ``test``, save them all at ``path`` and return the saved table.

    ``train`` gives version 0 and each UTC day of the arrivals' ``received_at`` the next one, fitted on everything up
    to that day.  A version is published if it errs less on ``test`` than all before it.
    """
    spark = train.sparkSession
    rows = train.select(F.lit(EXPORT).alias("day"), F.col("line_id").alias("id"), "year", "features").unionByName(
        arrivals.select(F.unix_date(utc_day(F.col("received_at"))).alias("day"), F.col("arrival_id").alias("id"), "year", "features"))
    digest = F.bit_xor(F.xxhash64("day", "id", "year", "features"))
    days = {r["day"]: r for r in rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"), digest.alias("content")).collect()}
    days.setdefault(EXPORT, {"n": 0, "content": 0})
    kept = {(r["day"], r["content"]): r["weights"] for r in saved_versions(spark, path)
            .groupBy(F.coalesce(F.unix_date("day"), F.lit(EXPORT)).alias("day"), "content")
            .agg(F.array_sort(F.collect_list(F.struct("i", "weight"))).getField("weight").alias("weights")).collect()}

    versions, n, content = [], 0, 0
    for day, found in sorted(days.items()):
        n, content = n + found["n"], content ^ found["content"]
        versions.append((day, n, content))
    models = [kept.get((day, content)) for day, _, content in versions]
    if None in models:
        sums, seen = grouped_moments(rows, width, F.col("day")), Moments.zeros(width)
        for k, (day, *_) in enumerate(versions):
            seen = seen + sums.get(day, Moments.zeros(width))
            models[k] = models[k] or list(fit_ols_from_moments(seen)[0].weights)
    errors = errors_of_models(test, models, width)
    if errors[0] is None:
        raise ValueError("no held-out song of known year to compare the versions on")
    table = [(k, None if day == EXPORT else day, n, content, errors[k], all(errors[k] < e for e in errors[:k]), i, float(w))
             for k, (day, n, content) in enumerate(versions) for i, w in enumerate(models[k], 1)]
    frame = spark.createDataFrame(table, VERSIONS_SCHEMA.replace("day date", "day int"))
    frame.withColumn("day", F.date_from_unix_date("day")).coalesce(1).write.parquet(next_folder(spark, path))
    return saved_versions(spark, path)


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model version for the training export and each day of the feed, with its held-out error and whether it was published."""
    arrivals = typed_arrivals(spark, ingest_folder(spark, data_dir, "model_versions_feed")).where(known_year())
    train, test = (typed_rows(spark, path(data_dir)).where(known_year()) for path in (train_path, test_path))
    saved = update_versions(train, test, arrivals, versions_path(spark, data_dir))
    return saved.where("i = 1").select("version", "day", "n_fit", "mae", "published")

"""Refits of the year model with the feed: would they have helped, and which model to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions import linear as LF
from yearcast.functions.lines import DEFAULT_WIDTH
from yearcast.operators.moments import Moments, collect_moments, grouped_moments
from yearcast.operators.regression import LinearModel, fit_ols_from_moments, weights_frame
from yearcast.plans.models import known_year
from yearcast.plans.songs import test_path, train_path, typed_rows
from yearcast.plans.workspace import finished_folders, job_dir, next_folder
from yearcast.streaming.arrivals import arrivals_path, ingest_folder, typed_arrivals
from yearcast.streaming.deliveries import utc_day


def feed_refit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error on each day's arrivals of the fixed model and of one refitted on all days before.

    One scan of the arrivals gives the moments of every day.  The models of all days are
    solved from running sums and joined to the arrivals by day.
    """
    arrivals = typed_arrivals(spark, ingest_folder(spark, data_dir, "feed_refit_backtest")).where(known_year())
    arrivals = arrivals.withColumn("day", utc_day(F.col("received_at")))
    seen = collect_moments(typed_rows(spark, train_path(data_dir)).where(known_year()), DEFAULT_WIDTH)
    fixed = fit_ols_from_moments(seen)[0]
    models = []
    for day, added in sorted(grouped_moments(arrivals, DEFAULT_WIDTH, F.unix_date("day")).items()):
        models.append((day, int(seen.n), list(fit_ols_from_moments(seen)[0].weights)))
        seen = seen + added
    refits = spark.createDataFrame(models, "unix_day int, n_fit bigint, weights array<double>")
    scored = arrivals.join(refits.withColumn("day", F.date_from_unix_date("unix_day")), "day").select(
        "day", "n_fit", LF.abs_error(F.col("year"), fixed.prediction(F.col("features"))).alias("fixed"),
        LF.abs_error(F.col("year"), LF.dot(LF.with_intercept(F.col("features")), F.col("weights"))).alias("refit"))
    return scored.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.max("n_fit").alias("n_fit"),
                                     F.avg("fixed").alias("mae_fixed"), F.avg("refit").alias("mae_refit"))


def publish_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Save ``model`` as a new version under ``path``.  It is in use from the moment its write is complete; until
    then, and if the write fails, the version before stays."""
    weights_frame(spark, model.weights).coalesce(1).write.parquet(next_folder(spark, path))


def saved_model(spark: SparkSession, path: str, version: int = -1) -> LinearModel:
    """The model published last at ``path``, to score songs without fitting again; or an earlier ``version`` by its place."""
    weights = spark.read.schema("i int, weight double").parquet(finished_folders(spark, path)[version])
    return LinearModel(tuple(r["weight"] for r in weights.orderBy("i").collect()))


def release_path(spark: SparkSession, data_dir: str) -> str:
    """Where :func:`model_release` saves the models for the tables of ``data_dir``."""
    return f"{job_dir(spark, 'model_release', train_path(data_dir), test_path(data_dir), arrivals_path(data_dir))}/models"


def model_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model with one refitted on known years and the feed; publish the better.

    The weights are saved only after both models were fitted and judged, so a failure leaves the
    model saved before.
    """
    arrivals = typed_arrivals(spark, ingest_folder(spark, data_dir, "model_release_feed"))
    unknown = (~known_year()).cast("int")
    train = grouped_moments(typed_rows(spark, train_path(data_dir)), DEFAULT_WIDTH, unknown)
    known = train.get(0, Moments.zeros(DEFAULT_WIDTH))
    fitted = {"current": known + train.get(1, Moments.zeros(DEFAULT_WIDTH)),
              "candidate": known + collect_moments(arrivals.where(known_year()), DEFAULT_WIDTH)}
    models = {name: fit_ols_from_moments(m)[0] for name, m in fitted.items()}
    test = typed_rows(spark, test_path(data_dir)).where(known_year())
    errors = test.agg(*(F.avg(LF.abs_error(F.col("year"), model.prediction(F.col("features")))).alias(name)
                        for name, model in models.items())).first()
    if errors["current"] is None:
        raise ValueError("no held-out song of known year to compare the models on")
    best = "candidate" if errors["candidate"] < errors["current"] else "current"
    publish_model(spark, models[best], release_path(spark, data_dir))
    return spark.createDataFrame([(name, int(m.n), errors[name], name == best) for name, m in fitted.items()],
                                 "model string, n_fit bigint, mae double, published boolean")


def stale_model(tests: DataFrame, arrivals: DataFrame, model: LinearModel, limit: float = 2.326) -> DataFrame:
    """``(day, n, mae, heldout_mae, z, alert)`` for each UTC day of ``received_at``.

    ``z`` compares the day's mean error with the held-out one, in standard errors of their difference; ``alert`` tells
    whether it exceeds ``limit``, by default a chance of one in a hundred.  It is null, and no alert, when a side has fewer than
    two errors or no spread.
    """
    error = LF.abs_error(F.col("year"), model.prediction(F.col("features"))).alias("error")
    figures = lambda prefix: (F.count("error").alias(f"{prefix}n"), F.avg("error").alias(f"{prefix}mae"), F.var_samp("error").alias(f"{prefix}spread"))
    usual = tests.select(error).agg(*figures("heldout_")).first()
    days = arrivals.select(utc_day(F.col("received_at")).alias("day"), error).groupBy("day").agg(*figures(""))
    heldout = F.lit(usual["heldout_mae"]).cast("double")
    chance = F.sqrt(F.col("spread") / F.col("n") + F.lit(usual["heldout_spread"] / usual["heldout_n"] if usual["heldout_n"] > 1 else None).cast("double"))
    z = F.when((F.col("n") > 1) & (chance > 0), (F.col("mae") - heldout) / chance)
    return days.select("day", "n", "mae", heldout.alias("heldout_mae"), z.alias("z"), F.coalesce(z > limit, F.lit(False)).alias("alert"))


def stale_model_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the feed on which the released model errs more than on held-out songs, beyond chance."""
    model_release(spark, data_dir)
    model = saved_model(spark, release_path(spark, data_dir))
    arrivals = typed_arrivals(spark, ingest_folder(spark, data_dir, "model_release_feed"))
    return stale_model(typed_rows(spark, test_path(data_dir)).where(known_year()), arrivals.where(known_year()), model)

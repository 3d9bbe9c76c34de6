"""How far to trust labels, predictions and features: jobs over a folder of line tables.

Each takes ``(spark, data_dir)`` and leaves songs of unknown year out of its fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.functions import linear as LF
from yearcast.functions.lines import DEFAULT_WIDTH
from yearcast.operators.evaluation import errors_of_models
from yearcast.operators.left_out import left_out_predictions
from yearcast.operators.moments import collect_moments
from yearcast.operators.percentile import exact_percentile
from yearcast.operators.selection import forward_order, partial_weights
from yearcast.plans.models import known_year
from yearcast.plans.songs import test_path, train_path, typed_rows

SUSPECT = 3.0  # a label is suspect from so many usual errors on
TRUSTED_PERCENT = 90


def suspect_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training song's year as the model of all other songs predicts it, and whether its label looks wrong."""
    songs, _ = left_out_predictions(typed_rows(spark, train_path(data_dir)).where(known_year()), DEFAULT_WIDTH)
    miss = F.col("year") - F.col("prediction")
    usual = songs.agg(F.sqrt(F.avg(miss * miss))).first()[0]
    suspect = F.abs(miss) > F.lit(usual).cast("double") * SUSPECT
    return songs.select("line_id", "year", "prediction", F.coalesce(suspect, F.lit(False)).alias("suspect"))


def year_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held-out song's predicted year with a range that should hold the true one nine times in ten.

    The range is as wide as the model's errors on training songs that it was not fitted on.
    """
    songs, model = left_out_predictions(typed_rows(spark, train_path(data_dir)).where(known_year()), DEFAULT_WIDTH)
    errors = songs.select(LF.abs_error(F.col("year"), F.col("prediction")).alias("error"))
    reach = F.lit(exact_percentile(errors, "error", TRUSTED_PERCENT)).cast("double")
    scored = typed_rows(spark, test_path(data_dir)).select("line_id", model.prediction(F.col("features")).alias("prediction"))
    return scored.select("line_id", "prediction", (F.col("prediction") - reach).alias("year_low"), (F.col("prediction") + reach).alias("year_high"))


def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features in the order of their use for predicting the year, each with the held-out error of all up to it.

    One scan of the training lines serves all 90 fits, and one of the held-out lines scores them all.
    """
    moments = collect_moments(typed_rows(spark, train_path(data_dir)).where(known_year()), DEFAULT_WIDTH)
    order = forward_order(moments)
    models = [partial_weights(moments, order[:k]) for k in range(1, len(order) + 1)]
    errors = errors_of_models(typed_rows(spark, test_path(data_dir)).where(known_year()), models, DEFAULT_WIDTH)
    if errors[0] is None:
        raise ValueError("no held-out song of known year to judge the features on")
    return spark.createDataFrame([(k, *found) for k, found in enumerate(zip(order, errors), 1)], "step int, feature int, mae double")

"""Label and feature profiles of typed rows ``(year, features)``.

Every profile is one aggregation with map-side partial aggregation, so a label
that holds a large share of the rows costs one partial row per task, not a
hot reducer.  Gap filling works on the per-label counts alone.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearcast.functions import linear as LF


def profile(rows: DataFrame, label_col: str = "year", features_col: str = "features") -> DataFrame:
    """One row: n, label sum, mean, sample and population deviation, range, x1 . x2."""
    y = F.col(label_col)
    f = F.col(features_col)
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(y.cast("long")).alias("year_sum"),
        F.stddev_samp(y).alias("year_stddev"),
        F.stddev_pop(y).alias("year_stddev_pop"),
        F.min(y).alias("year_min"),
        F.max(y).alias("year_max"),
        F.sum(F.element_at(f, 1) * F.element_at(f, 2)).alias("f1_dot_f2"),
    )
    return agg.select(
        "n", "year_sum",
        (F.col("year_sum") / F.col("n")).alias("year_mean"),
        F.when(F.col("n") >= 2, F.col("year_stddev")).alias("year_stddev"),
        "year_stddev_pop", "year_min", "year_max", "f1_dot_f2",
    )


def label_counts(rows: DataFrame, label_col: str = "year") -> DataFrame:
    """Rows per label value present (one aggregate; a label with many rows is one partial per task)."""
    return rows.groupBy(F.col(label_col).alias("year")).agg(F.count(F.lit(1)).alias("n"))


#: Keys that one task row generates at once; longer gaps are cut into blocks of this size.
GAP_BLOCK = 1 << 16


def fill_gaps(counts: DataFrame, key: str, value_cols: Sequence[str], parallelism: int | None = None) -> DataFrame:
    """One row per integer ``key`` from the smallest to the largest, missing values 0.

    ``counts`` holds one row per present key.  Each row covers itself and the gap up to the next
    present key.  These ranges are cut into blocks, the blocks dealt out over the cluster, and only
    then turned into keys, so a very wide gap is generated by many tasks.  Everything happens in
    one branch: the input is read once.  A value that is null on a present row (unknown) stays null in the gap after it.
    """
    types = dict(counts.dtypes)
    here = F.col(key).cast("long")
    last = F.coalesce(F.lead(here).over(Window.orderBy(key)) - 1, here)
    covered = counts.select(here.alias("_key"), *value_cols, last.alias("_last"))
    blocks = covered.select("*", F.explode(F.sequence("_key", "_last", F.lit(GAP_BLOCK).cast("long"))).alias("_start"))
    spread = blocks.repartition(parallelism or counts.sparkSession.sparkContext.defaultParallelism)
    keys = spread.select("*", F.explode(F.sequence("_start", F.least(F.col("_start") + (GAP_BLOCK - 1), F.col("_last")))).alias("_at"))
    return keys.select(
        F.col("_at").cast(types[key]).alias(key),
        *(F.when(F.col("_at") == F.col("_key"), F.col(c)).otherwise(F.col(c) * 0).cast(types[c]).alias(c) for c in value_cols),
    )


def label_histogram(rows: DataFrame, label_col: str = "year", tick_every: int = 10) -> DataFrame:
    """Gap-filled label histogram with decade tick labels, ascending by label."""
    filled = fill_gaps(label_counts(rows, label_col), "year", ["n"])
    return filled.select("year", "n", LF.tick_label(F.col("year"), tick_every).alias("tick")).orderBy("year")


def _summary_vectors(rows: DataFrame, features_col: str):
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    summ = Summarizer.metrics("count", "mean", "std", "min", "max", "normL2")
    s = rows.select(array_to_vector(F.col(features_col)).alias("v")).select(summ.summary(F.col("v")).alias("s"))
    return s.select(
        F.col("s.count").alias("n"),
        vector_to_array("s.mean").alias("mean"),
        vector_to_array("s.std").alias("std"),
        vector_to_array("s.min").alias("min"),
        vector_to_array("s.max").alias("max"),
        vector_to_array("s.normL2").alias("l2"),
    )


def feature_summary(rows: DataFrame, features_col: str = "features") -> DataFrame:
    """Per-feature mean, sample deviation, extremes and L2 norm, one row per position i.

    One MLlib ``Summarizer`` pass (JVM, numerically stable merging of partial
    moments); the d-long result vectors are exploded into rows.
    """
    s = _summary_vectors(rows, features_col)
    z = s.select("n", F.posexplode(F.arrays_zip("mean", "std", "min", "max", "l2")).alias("pos", "c"))
    return z.select(
        (F.col("pos") + 1).cast("int").alias("i"),
        F.col("c.mean").alias("mean"),
        F.when(F.col("n") >= 2, F.col("c.std")).alias("stddev"),
        F.col("c.min").alias("min"),
        F.col("c.max").alias("max"),
        F.col("c.l2").alias("l2_norm"),
    )


def feature_moments(rows: DataFrame, features_col: str = "features") -> tuple[int, list, list]:
    """``(n, means, sample deviations)`` of every feature column, collected (O(d))."""
    r = _summary_vectors(rows, features_col).select("n", "mean", "std").collect()
    if not r or r[0]["n"] is None or r[0]["n"] == 0:
        return 0, [], []
    return int(r[0]["n"]), list(r[0]["mean"]), list(r[0]["std"])


def zscore_features(rows: DataFrame, id_col: str = "line_id", label_col: str = "year",
                    features_col: str = "features") -> DataFrame:
    """Centre each feature on its mean and divide by its sample deviation (both from ``rows``).

    Fails, naming the column, when a deviation is 0, and when there are fewer
    than two rows.
    """
    n, means, stds = feature_moments(rows, features_col)
    if n < 2:
        raise ValueError(f"standardising needs at least two rows, got {n}")
    zero = [k + 1 for k, s in enumerate(stds) if not s > 0]
    if zero:
        raise ValueError("standard deviation is 0 for feature column(s) " + ", ".join(map(str, zero)))
    return rows.select(F.col(id_col), F.col(label_col),
                       LF.standardize(F.col(features_col), means, stds).alias("features"))


def approx_quantiles(rows: DataFrame, probabilities: Sequence[float], label_col: str = "year",
                     accuracy: int = 10000) -> DataFrame:
    """Approximate label quantiles, one row per probability (rank error about 1/accuracy).

    ``percentile_approx`` keeps a mergeable summary per task; no sort of the data.
    """
    probs = [float(p) for p in probabilities]
    q = rows.agg(F.percentile_approx(F.col(label_col), F.array(*[F.lit(p) for p in probs]), accuracy).alias("v"))
    return q.select(F.posexplode("v").alias("pos", "year")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("pos") + 1).alias("q"),
        F.col("year").cast("int").alias("year"),
    )


def year_mix(train: DataFrame, test: DataFrame, label_col: str = "year") -> DataFrame:
    """Train and test label counts side by side, gaps filled, with each side's share.

    Shares are taken on the per-label table (one row per present label, so its
    global window is small) before the gaps are filled with zeros.  A side
    without rows has null shares.
    """
    both = train.select(F.col(label_col).alias("year"), F.lit(1).alias("tr"), F.lit(0).alias("te")).unionByName(
        test.select(F.col(label_col).alias("year"), F.lit(0).alias("tr"), F.lit(1).alias("te")))
    counts = both.groupBy("year").agg(F.sum("tr").cast("long").alias("n_train"),
                                      F.sum("te").cast("long").alias("n_test"))
    whole = Window.partitionBy()
    shares = counts.select(
        "year", "n_train", "n_test",
        F.try_divide("n_train", F.sum("n_train").over(whole)).alias("share_train"),
        F.try_divide("n_test", F.sum("n_test").over(whole)).alias("share_test"),
    )
    return fill_gaps(shares, "year", ["n_train", "n_test", "share_train", "share_test"])

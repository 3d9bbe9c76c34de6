"""How far newly labelled songs have moved away from the training export."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearcast.functions.lines import DEFAULT_WIDTH
from yearcast.plans.songs import train_path, typed_rows
from yearcast.plans.workspace import run_dir
from yearcast.streaming.arrivals import ingest_folder, typed_arrivals
from yearcast.streaming.deliveries import utc_day


def label_drift(train: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each day's year mix beside the training mix: one row per day and year found on either side.

    Both sides are counted first; what follows works on one row per year or per day and year.
    """
    n = F.count(F.lit(1)).alias("n")
    daily = arrivals.where("sent_at IS NOT NULL").groupBy(utc_day(F.col("sent_at")).alias("day"), "year").agg(n)
    days = [r["day"] for r in daily.select("day").distinct().collect()]
    usual = train.groupBy("year").agg(F.count(F.lit(1)).alias("n_train"))
    usual = usual.select(F.explode(F.array(*map(F.lit, days)).cast("array<date>")).alias("day"), "year", F.lit(0).cast("long").alias("n"), "n_train")
    both = daily.withColumn("n_train", F.lit(0).cast("long")).unionByName(usual)
    day = Window.partitionBy("day")
    both = both.groupBy("day", "year").agg(F.sum("n").alias("n"), F.sum("n_train").alias("n_train"))
    shares = both.select("day", "year", "n", (F.col("n") / F.sum("n").over(day)).alias("share_day"),
                         F.try_divide("n_train", F.sum("n_train").over(day)).alias("share_train"))
    return shares.withColumn("distance", F.sum(F.abs(F.col("share_day") - F.col("share_train"))).over(day) / 2)


def label_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release-year mix of every feed day compared with that of the training export."""
    arrivals = typed_arrivals(spark, ingest_folder(spark, data_dir, "label_drift_by_day"))
    return label_drift(typed_rows(spark, train_path(data_dir)), arrivals)


#: Bins for each feature, cut at the quantiles of about ``SAMPLE`` songs.  Neither number changes a result, only how many values are compared one by one.
BINS = 200
SAMPLE = 10_000
#: Values that one task compares, on average.
VALUES_PER_TASK = 500_000


def _binned(rows: DataFrame, edges: list[np.ndarray], wanted: np.ndarray | None = None) -> DataFrame:
    """Songs ``(b, features)`` counted by feature ``i`` and bin ``k``; or the values in the ``wanted`` bins, counted within small batches.

    A feature's bins hold the values up to its first edge, those above it up to the next, and so on, and those above its last
    edge.  Bins are numbered through all features.
    """
    width = len(edges)
    first = np.cumsum([0] + [len(e) + 1 for e in edges])

    def count(batches):
        import numpy as np
        import pyarrow as pa

        def table(k, v, a, b):
            i = np.searchsorted(first, k, "right") - 1
            return pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(k.astype(np.int32)), pa.array(v), pa.array(a), pa.array(b)],
                                              names=["i", "k", "v", "a", "b"])

        found = np.zeros((2, first[-1]), np.int64)
        for batch in batches:
            side = batch.column(0).to_numpy(zero_copy_only=False)
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, width) + 0.0
            bins = np.column_stack([first[i] + np.searchsorted(edges[i], x[:, i]) for i in range(width)])
            if wanted is None:
                for s in (0, 1):
                    found[s] += np.bincount(bins[side == s].ravel(), minlength=first[-1])
                continue
            here = wanted[bins]
            k, v, s = bins[here], x[here], np.broadcast_to(side[:, None], bins.shape)[here].astype(np.int64)
            if len(k):
                order = np.lexsort((v, k))
                k, v, s = k[order], v[order], s[order]
                starts = np.flatnonzero(np.append(True, (k[1:] != k[:-1]) | (v[1:] != v[:-1])))
                yield table(k[starts], v[starts], np.add.reduceat(1 - s, starts), np.add.reduceat(s, starts))
        if wanted is None:
            k = np.flatnonzero(found.any(axis=0))
            yield table(k, np.zeros(len(k)), found[0, k], found[1, k])

    return rows.select("b", "features").mapInArrow(count, "i int, k int, v double, a bigint, b bigint")


def _bin_counts(sides: DataFrame, edges: list[np.ndarray]) -> list[np.ndarray]:
    """For each feature, how many values of either side every bin holds."""
    ends = np.cumsum([len(e) + 1 for e in edges])
    counts = np.zeros((2, ends[-1]), np.int64)
    found = _binned(sides, edges).groupBy("k").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).toArrow()
    counts[:, found["k"].to_numpy()] = found["a"].to_numpy(), found["b"].to_numpy()
    return np.split(counts, ends[:-1], axis=1)


def _gap_bounds(counts: np.ndarray) -> tuple[float, np.ndarray]:
    """A feature's largest gap at an upper edge of its bins, and for each bin a bound on the gap inside it."""
    a, b = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    gap = np.cumsum(a - b)
    before = gap - (a - b)
    return np.abs(gap).max(), np.maximum(np.abs(before + a), np.abs(before - b))


def _finer(edges: np.ndarray, counts: np.ndarray, wanted: np.ndarray, gap: float) -> tuple[np.ndarray, np.ndarray]:
    """Edges that cut a feature's ``wanted`` bins and join the others; and which of the new bins are parts of wanted ones.

    Bins can only be ruled out if they hold a smaller share of the songs than ``gap``, so this sets into how many parts they are cut.
    """
    inner = np.flatnonzero(wanted[1:-1])
    low, high = edges[inner], edges[inner + 1]
    share = counts[:, inner + 1].sum() / max(counts.sum() * len(inner), 1)
    parts = int(min(max(10, 5 * share / gap), max(2, 50 * BINS / max(len(inner), 1)))) if gap > 0 else 1
    cuts = [low * (1 - p / parts) + high * (p / parts) for p in range(1, parts)]
    finer = np.unique(np.concatenate([edges[:1], low, *cuts, high, edges[-1:]]))
    return finer, wanted[np.searchsorted(edges, np.append(finer, np.inf))]


def _gap_values(sides: DataFrame, n: int, width: int) -> DataFrame:
    """``(i, k, v, a, b)``: how often either side has a value, for all values that may be at a feature's largest gap.

    Only values in bins ``k`` that may hold the largest gap are compared one by one.  These bins are cut finer while many values
    are left and cutting rules some out.  Each bin has a row at minus infinity, which counts all values below it.
    """
    sample = sides.select("features").sample(min(1.0, SAMPLE / max(n, 1)), seed=1).limit(2 * SAMPLE).collect()
    known = np.array([r["features"] for r in sample]).reshape(-1, width)
    edges = list(np.quantile(known, np.linspace(0, 1, BINS), axis=0, method="nearest").T + 0.0 if len(known) else np.zeros((width, 1)))
    inside = [np.full(len(e) + 1, True) for e in edges]
    left = np.inf
    while True:
        counts = _bin_counts(sides, edges)
        gaps, bounds = zip(*map(_gap_bounds, counts))
        wanted = [part & (bound > gap - 1e-9) for part, bound, gap in zip(inside, bounds, gaps)]
        before, left = left, sum(int(c[:, w].sum()) for c, w in zip(counts, wanted))
        if left <= width * max(SAMPLE, n // 20) or left > 0.9 * before:
            break
        edges, inside = zip(*map(_finer, edges, counts, wanted, gaps))
    feature = np.repeat(np.arange(width), [len(e) + 1 for e in edges])
    below = np.concatenate([np.cumsum(c, axis=1) - c for c in counts], axis=1)
    chosen = np.concatenate(wanted)
    starts = [(int(feature[k]), int(k), -np.inf, int(below[0, k]), int(below[1, k])) for k in np.flatnonzero(chosen)]
    values = _binned(sides, edges, chosen)
    return values.unionByName(sides.sparkSession.createDataFrame(starts, values.schema)).repartition(1 + left // VALUES_PER_TASK, "k")


def feature_drift(train: DataFrame, arrivals: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """``(i, mean_shift, max_gap)`` of every feature: shift in training deviations, and the largest gap
    between the two distribution functions.

    The few values that may hold the largest gap are summed up bin by bin, from the counts below each bin.  No task holds a
    whole feature.
    """
    spark = train.sparkSession
    path = run_dir(spark, "feature-sides")
    train.select("features", F.lit(0).alias("b")).unionByName(arrivals.select("features", F.lit(1).alias("b"))).write.parquet(path)
    sides = spark.read.schema("features array<double>, b int").parquet(path)
    old, new = (F.when(F.col("b") == side, F.col("v")) for side in (0, 1))
    means = sides.select("b", F.posexplode("features").alias("i", "v")).groupBy("i").agg(
        F.avg(old).alias("mean_a"), F.avg(new).alias("mean_b"), F.stddev_samp(old).alias("spread"), (F.min(old) < F.max(old)).alias("varies"))
    shift = F.when(F.col("varies"), (F.col("mean_b") - F.col("mean_a")) / F.col("spread"))

    n_old, n_new = sides.select(F.count_if(F.col("b") == 0), F.count_if(F.col("b") == 1)).first()
    up_to = Window.partitionBy("k").orderBy("v").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    share_a, share_b = (F.try_divide(F.sum(c).over(up_to), F.lit(n)) for c, n in (("a", n_old), ("b", n_new)))
    gaps = (_gap_values(sides, n_old + n_new, width).select("i", F.abs(share_a - share_b).alias("gap"))
            .groupBy("i").agg(F.max("gap").alias("max_gap")))
    every = spark.range(width).select(F.col("id").cast("int").alias("i"))
    return every.join(means, "i", "left").join(gaps, "i", "left").select((F.col("i") + 1).alias("i"), shift.alias("mean_shift"), "max_gap")


def feed_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audio features whose distribution in the feed differs from the training export."""
    arrivals = typed_arrivals(spark, ingest_folder(spark, data_dir, "feed_feature_drift"))
    return feature_drift(typed_rows(spark, train_path(data_dir)), arrivals)

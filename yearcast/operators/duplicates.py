"""Repeated records: exact duplicate lines, distinct-line estimates, train/test overlap.

Grouping by the raw line uses map-side partial aggregation, so a value held by
a large share of lines (an empty line, a header) collapses to one partial row
per task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.functions import lines as L
from yearcast.plans.workspace import run_dir


def duplicate_lines(lines: DataFrame, id_col: str = "line_id", value_col: str = "value",
                    width: int = L.DEFAULT_WIDTH) -> DataFrame:
    """Values held by two or more lines: first id, how many lines, and whether the line is valid.

    One aggregate on the exact text.  Partial aggregation collapses a value
    that many lines share (an empty line, a header) to one row per task before
    the exchange; unique lines cross it once.
    """
    grouped = lines.groupBy(F.col(value_col).alias("v")).agg(
        F.min(id_col).alias("first_line_id"), F.count(F.lit(1)).alias("n_lines"))
    return grouped.where(F.col("n_lines") >= 2).select(
        "first_line_id", "n_lines", L.is_valid_line(F.col("v"), width).alias("valid"))


def approx_distinct(lines: DataFrame, value_col: str = "value", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values (relative standard deviation ``rsd``)."""
    return lines.agg(F.approx_count_distinct(value_col, rsd).alias("n_distinct"))


#: So many 64-bit hashes (16 MB) are sent to every task; more are joined by a shuffle.
BROADCAST_HASHES = 2_000_000


def row_key(year, features) -> F.Column:
    """64-bit hash of a typed row; ``+ 0.0`` maps -0.0 to 0.0 so rows equal as doubles hash equal."""
    return F.xxhash64(year, F.transform(features, lambda x: x + F.lit(0.0)))


def with_key(rows: DataFrame) -> DataFrame:
    """Typed rows with their hash ``h``."""
    return rows.withColumn("h", row_key(F.col("year"), F.col("features")))


def _kept(hashes: DataFrame) -> DataFrame:
    """A column of hashes, found once and broadcast if few."""
    path = run_dir(hashes.sparkSession, "row-hashes")
    hashes.write.parquet(path)
    hashes = hashes.sparkSession.read.schema("h bigint").parquet(path)
    return F.broadcast(hashes) if hashes.count() <= BROADCAST_HASHES else hashes


def common_hashes(test: DataFrame, train: DataFrame) -> DataFrame:
    """Hashes ``h`` that occur on both sides; only hashes are compared, the features stay where they are."""
    return _kept(train.select("h").join(test.select("h").distinct(), "h", "left_semi").distinct())


def repeated_hashes(rows: DataFrame) -> DataFrame:
    """Hashes ``h`` held by two or more rows."""
    return _kept(rows.groupBy("h").count().where("count > 1").select("h"))


def overlap_counts(test: DataFrame, train: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Test rows with at least one train row of equal label and equal features (as doubles).

    The hashes found on both sides reduce both to the few rows that may match.
    Training rows are then counted per exact ``(year, features)`` (partial
    aggregation absorbs a heavily repeated row) and joined on the exact key, so
    hash collisions cannot produce a false match and each test row meets at most
    one aggregated row.  Spark normalises -0.0 to 0.0 in the exact keys.
    """
    test, train = with_key(test.select(id_col, "year", "features")), with_key(train.select("year", "features"))
    common = common_hashes(test, train)
    counts = (train.join(common, "h", "left_semi").groupBy("year", "features")
              .agg(F.count(F.lit(1)).alias("n_train_matches")))
    return test.join(common, "h", "left_semi").join(counts, ["year", "features"]).select(id_col, "n_train_matches")

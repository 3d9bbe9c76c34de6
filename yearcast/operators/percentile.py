"""Exact percentiles without sorting: counts in bins narrow the range down to the value asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 4096


def exact_percentile(rows: DataFrame, column: str, percent: int) -> float | None:
    """The smallest value of ``column`` such that at least ``percent`` percent of its values are at most that; nulls don't count.

    Each pass counts the values of the remaining range in bins, at most ``BINS + 1`` small rows, and goes on with the
    bin that holds the wanted rank, until all values in it are equal.  That takes three or four passes for a billion
    values, so ``rows`` should be cheap to read again.  Null without values.
    """
    value = F.col(column)
    low, high, n = rows.agg(F.min(value), F.max(value), F.count(value)).first()
    rank = max(1, -(-n * percent // 100))
    while n and low < high:
        place = F.floor((value - low) / (high - low) * BINS)
        bins = rows.where(value.between(low, high)).groupBy(place.alias("bin")).agg(F.count(value).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for b in sorted(bins.collect(), key=lambda b: b["bin"]):
            if rank <= b["n"]:
                low, high = b["low"], b["high"]
                break
            rank -= b["n"]
    return low

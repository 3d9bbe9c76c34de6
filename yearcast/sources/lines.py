"""Readers for raw line exports.

Two physical forms carry the same content:

* a *line table*: Parquet with ``line_id bigint, value string``, one row per
  physical line of an export (``line_id`` orders the lines);
* a *text export*: plain UTF-8 text, one record per ``\\n``-terminated line.

Both are read with declared schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_TABLE_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())]
)


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet line table (``line_id``, ``value``) with its declared schema."""
    return spark.read.schema(LINE_TABLE_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text export into ``(line_no, value)``, one row per line, in file order.

    ``value`` is the line without its ``\\n`` terminator, byte for byte: carriage
    returns, tabs, quotes and empty lines are kept (only ``\\n`` separates lines).
    ``line_no`` is the 1-based position of the line, counted across the files of
    ``path`` in path order.

    The position is computed without moving lines: each file split is read by
    one task, where ``monotonically_increasing_id`` is consecutive, so a line's
    position is its split's offset plus its rank inside the split.  Only the
    per-split counts (one row per split, a number bounded by the input size over
    the split size) are aggregated, ordered and sent to every task: a join by
    shuffle would deal the lines by split, so one task could get many splits.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("value"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    splits = raw.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_offset"),
    )
    return raw.join(F.broadcast(offsets), ["_file", "_block"]).select(
        (F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1).cast("long").alias("line_no"),
        F.col("value"),
    )


def read_lines(spark: SparkSession, location: str, fmt: str = "parquet", numbered: bool = True) -> DataFrame:
    """``(line_id, value)`` from a Parquet line table (``parquet``) or a plain text export (``text``).

    For text, ``line_id`` is the 1-based line number in file order, or null if not ``numbered``, which saves a pass.
    """
    if fmt == "parquet":
        return read_line_table(spark, location)
    if fmt == "text" and not numbered:
        return spark.read.option("lineSep", "\n").text(location).select(F.lit(None).cast("long").alias("line_id"), "value")
    if fmt == "text":
        return read_text_lines(spark, location).select(F.col("line_no").alias("line_id"), "value")
    raise ValueError(f"unknown line format {fmt!r}; use 'parquet' or 'text'")

"""Streaming readers: line exports and the arrival feed as Structured Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from yearcast.sources.lines import LINE_TABLE_SCHEMA

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    A folder (or glob) is used as is.  A single file is turned into a glob that
    matches only that file, because the stream source treats a plain path as
    the base folder of its partitions.
    """
    if any(ch in path for ch in "*?[]{}"):
        return path
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        head, _, name = path.rstrip("/").rpartition("/")
        return f"{head}/{name[:-1]}[{name[-1]}]"
    return path


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Line table files (``line_id``, ``value``) as a stream, with the declared schema."""
    reader = spark.readStream.schema(LINE_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def read_arrival_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The arrival feed (``arrival_id``, ``sent_at``, ``received_at``, ``body``) as a stream."""
    reader = spark.readStream.schema(ARRIVAL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))

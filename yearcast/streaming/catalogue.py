"""One catalogue of the distinct songs of both exports and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.plans.models import known_year
from yearcast.plans.songs import test_path, train_path, typed_rows
from yearcast.plans.workspace import job_dir
from yearcast.streaming.arrivals import arrivals_path, ingest_folder, typed_arrivals


def merge_songs(sources: dict[str, DataFrame]) -> DataFrame:
    """``(source, id, features, years, n_<source>...)``: one row for each distinct ``features`` in the typed rows ``(id, year, features)``.

    A song belongs to the first source that holds it, under its smallest id there.  ``years`` are its distinct known
    years, ascending.  All sources meet in one aggregation, which first merges each task's copies of a song.
    """
    rows = None
    for name, songs in sources.items():
        part = songs.select(F.lit(name).alias("source"), "id", "year", "features")
        rows = part if rows is None else rows.unionByName(part)
    own = {name: F.col("source") == name for name in sources}
    songs = rows.groupBy("features").agg(
        F.array_sort(F.collect_set(F.when(known_year(), F.col("year")))).alias("years"),
        *(F.count_if(here).alias(f"n_{name}") for name, here in own.items()),
        *(F.min(F.when(here, F.col("id"))).alias(f"id_{name}") for name, here in own.items()))
    source = F.coalesce(*(F.when(F.col(f"n_{name}") > 0, name) for name in sources))
    return songs.select(source.alias("source"), F.coalesce(*(f"id_{name}" for name in sources)).alias("id"), "features", "years",
                        *(f"n_{name}" for name in sources))


def song_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the catalogue of all songs; a rerun replaces it."""
    train, test, feed = train_path(data_dir), test_path(data_dir), arrivals_path(data_dir)
    arrivals = typed_arrivals(spark, ingest_folder(spark, data_dir, "song_catalogue_feed"))
    sources = {name: typed_rows(spark, path).withColumnRenamed("line_id", "id") for name, path in (("train", train), ("test", test))}
    songs = merge_songs(sources | {"feed": arrivals.withColumnRenamed("arrival_id", "id")})
    out = f"{job_dir(spark, 'song_catalogue', train, test, feed)}/songs"
    songs.write.mode("overwrite").parquet(out)
    return spark.read.schema(songs.schema).parquet(out)

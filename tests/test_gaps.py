"""Gap filling over wide ranges, at the integer limit, and with an empty side."""

import pytest
from pyspark.sql import functions as F

from yearcast.operators import evaluation, profile
from yearcast.plans import songs


def test_year_at_integer_limit(spark):
    counts = spark.createDataFrame([(2147483600, 2), (2147483647, 3)], "year int, n long")
    rows = {r["year"]: r["n"] for r in profile.fill_gaps(counts, "year", ["n"]).collect()}
    assert len(rows) == 48 and sum(rows.values()) == 5
    assert rows[2147483647] == 3 and rows[2147483601] == 0


def test_wide_gap_is_spread_over_tasks(spark):
    counts = spark.createDataFrame([(0, 1), (5_000_000, 1)], "year int, n long")
    filled = profile.fill_gaps(counts, "year", ["n"], parallelism=8)
    sizes = [r["count"] for r in filled.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5_000_001 and len(sizes) == 8 and max(sizes) < 1_500_000


def test_histogram_reads_its_input_once(spark, tmp_path):
    spark.range(50).select((F.col("id") * 3).cast("int").alias("year")).write.parquet(str(tmp_path / "t"))
    plan = profile.label_histogram(spark.read.parquet(str(tmp_path / "t")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_year_mix_with_an_empty_side(spark):
    train, test = spark.createDataFrame([(1990,), (1992,)], "year int"), spark.createDataFrame([], "year int")
    rows = {r["year"]: r for r in profile.year_mix(train, test).collect()}
    assert [rows[y]["share_train"] for y in (1990, 1991, 1992)] == [0.5, 0.0, 0.5]
    assert all(r["share_test"] is None and r["n_test"] == 0 for r in rows.values())


def test_errors_beyond_whole_years_are_reported(spark):
    scored = spark.createDataFrame([(2000, 2001.0), (2000, 1e12)], "year int, prediction double")
    with pytest.raises(Exception, match="1 predictions have no error in whole years"):
        evaluation.error_histogram(scored).collect()


def test_distinct_lines_of_an_empty_export(spark, tmp_path):
    lines = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "line_id long, value string")
    lines.write.parquet(str(tmp_path / "train_lines.parquet"))
    lines.limit(0).write.parquet(str(tmp_path / "test_lines.parquet"))
    assert {tuple(r) for r in songs.approx_distinct_lines(spark, str(tmp_path)).collect()} == {("train", 2), ("test", 0)}

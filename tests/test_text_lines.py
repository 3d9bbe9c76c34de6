"""Plain-text exports: line numbers in file order across files and splits, bytes kept."""

import os
import tempfile

from conftest import write_text_lines
from yearcast.sources.lines import read_text_lines


def test_line_numbers_across_files_and_splits(spark):
    folder = tempfile.mkdtemp(prefix="yearcast-text-")
    # Made-up lines: blanks, padding, a carriage return inside a line, quotes and long runs.
    first = ["2001,1,2", "", "   ", "a\rb", '"q",1', "x" * 5000] + [f"{k},{k}.5" for k in range(3000)]
    second = ["tail 1", "", "tail 3"]
    for name, lines in (("part-0.txt", first), ("part-1.txt", second)):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 2
        got = [(r.line_no, r.value) for r in df.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = list(enumerate(first + second, start=1))
    assert got == want


def test_write_then_read_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="yearcast-text-")
    values = ["b,2", "", "a,1", " c ,3 ", "tab\there"]
    df = spark.createDataFrame([(k * 10, v) for k, v in enumerate(values)], "line_id bigint, value string")
    write_text_lines(df, "line_id", "value", os.path.join(folder, "out"))
    got = [r.value for r in read_text_lines(spark, os.path.join(folder, "out")).orderBy("line_no").collect()]
    assert got == values


def test_numbering_lines_does_not_shuffle_them(spark, tmp_path):
    spark.range(2000).selectExpr("repeat(id, 100) AS value").write.text(str(tmp_path / "text"))
    for threshold in ("-1", "10MB"):
        old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        try:
            plan = read_text_lines(spark, str(tmp_path / "text"))._jdf.queryExecution().executedPlan().toString()
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan and "BroadcastHashJoin" in plan

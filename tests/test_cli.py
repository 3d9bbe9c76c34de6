"""The command line drives the jobs over plain text exports."""

import os
import re

from conftest import write_text_lines
from yearcast import cli

TRAIN = ["1990,0,0", "1992,1,0", "1987,0,1", "1989,1,1", "1994,2,0", "1992,4,2", "year,a,b"]
TEST = ["1991,0.125,0", "1930,0,30", "2005,20,0", "1989,1,1", ""]


def test_evaluate_and_local_analysis_from_text(spark, tmp_path, capsys):
    paths = {}
    for name, rows in (("train", TRAIN), ("test", TEST)):
        df = spark.createDataFrame(list(enumerate(rows)), "line_id bigint, value string")
        paths[name] = os.path.join(str(tmp_path), name)
        write_text_lines(df, "line_id", "value", paths[name])
    parser = cli.build_parser()
    cli.run(spark, parser.parse_args(["--format", "text", "--width", "2", "evaluate", "plain",
                                      paths["train"], paths["test"]]))
    out = capsys.readouterr().out
    assert any(abs(float(x) - 13.9375) < 1e-9 for x in re.findall(r"\d+\.\d+", out))
    cli.run(spark, parser.parse_args(["--format", "text", "--width", "2", "local-analysis",
                                      paths["train"], paths["test"]]))
    out = capsys.readouterr().out
    numbers = [float(x) for x in re.findall(r"\d+\.\d+", out)]
    assert any(abs(x - 1.4375) < 1e-9 for x in numbers) and "1990" in out


def test_profile_ingest_and_export_commands(spark, tmp_path, capsys):
    paths = {}
    for name, rows in (("train", TRAIN), ("test", TEST)):
        df = spark.createDataFrame(list(enumerate(rows)), "line_id bigint, value string")
        paths[name] = os.path.join(str(tmp_path), name)
        df.write.parquet(paths[name])
    parser = cli.build_parser()
    cli.run(spark, parser.parse_args(["--width", "2", "profile", paths["train"]]))
    out = capsys.readouterr().out
    assert "11944" in out and "1987" in out and "1994" in out
    ingest_dir = os.path.join(str(tmp_path), "ingest")
    cli.run(spark, parser.parse_args(["--width", "2", "ingest", ingest_dir,
                                      f"train={paths['train']}", f"test={paths['test']}"]))
    out = capsys.readouterr().out
    assert "train" in out and "test" in out
    from yearcast.plans.ingest import read_quarantine, read_typed
    assert read_typed(spark, ingest_dir).count() == 10
    assert read_quarantine(spark, ingest_dir).count() == 2
    pred_dir = os.path.join(str(tmp_path), "pred")
    cli.run(spark, parser.parse_args(["--width", "2", "export-predictions", paths["train"], paths["test"], pred_dir]))
    rows = spark.read.parquet(pred_dir).orderBy("line_id").collect()
    assert [r.prediction_rounded for r in rows] == [1990, 1900, 2030, 1989]

"""Physical plan shape: pruning, no row-at-a-time Python, no exchange before the final aggregate."""

import os

from yearcast.operators import evaluation as E
from yearcast.operators import moments as M
from yearcast.operators.regression import LinearModel
from yearcast.plans import songs as S


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_reads_only_needed_columns(spark, sf001):
    p = plan(S.parse_labeled(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in p or "struct<line_id:bigint,value:string>" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scoring_has_one_exchange_for_the_final_aggregate(spark, sf001):
    model = LinearModel(tuple([0.01] * 90 + [1990.0]))
    df = E.mae(E.score(S.typed_rows(spark, os.path.join(sf001, "test_lines.parquet")), model))
    p = plan(df)
    assert p.count("Exchange") == 1 and "SinglePartition" in p
    assert "EvalPython" not in p


def test_moments_pass_is_one_arrow_map_and_one_cell_exchange(spark, sf001):
    p = plan(M.moment_cells(S.parse_labeled(spark, sf001), 90))
    assert "MapInArrow" in p
    assert p.count("Exchange") == 1 and "hashpartitioning(i" in p
    assert "BatchEvalPython" not in p


def test_profile_is_a_single_aggregate(spark, sf001):
    p = plan(S.profile(spark, sf001))
    assert p.count("Exchange") == 1


def test_fit_on_text_reads_the_export_once(spark, tmp_path):
    spark.createDataFrame([("2001,1.5,2.5",)], "value string").write.text(str(tmp_path / "export"))
    p = plan(M.moment_cells(S.typed_rows(spark, str(tmp_path / "export"), 2, "text", numbered=False), 2))
    assert p.count("FileScan text") == 1 and "Join" not in p

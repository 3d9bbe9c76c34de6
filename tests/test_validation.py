"""Line validation: edge cases, failure modes, and agreement with a plain-Python statement of the grammar."""

import math
import random
import re

import pytest

from yearcast.operators import moments as M
from yearcast.functions import lines as L
from yearcast.operators import parse as P
from yearcast.operators import profile as PR
from yearcast.operators.solve import SingularSystemError, ZeroNormColumnError, solve_least_squares, solve_scaled


def lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string")


# Lines in these tests are made up for the tests, including the deliberately malformed ones.
CASES = [
    (" 2001 , 1.5 , 2 ", None),
    ("2001,1.5,2e3", None),
    ("+2001,-.5,+3.", None),
    ("\t2001\t,1E-5,-1.234560e+02", None),
    ("0,1,2", None),
    ("2001,nan,inf", "feature"),
    ("2001,NaN,1", "feature"),
    ("2001,Infinity,1", "feature"),
    ("2001,1e400,1", "feature"),
    ("2001,1d,2", "feature"),
    ("2001,0x1p3,2", "feature"),
    ("2001,,2", "feature"),
    ("2001,x,2", "feature"),
    ('2001,"1",2', "feature"),
    ("2001,1.2.3,2", "feature"),
    ("2001,.,2", "feature"),
    ("2001,1 2,2", "feature"),
    ("2001,1,2\r", "feature"),
    ("2001.0,1,2", "year"),
    ("99999999999,1,2", "year"),
    ("year,f1,f2", "year"),
    ("n/a,1,2", "year"),
    ("", "width"),
    ("   ", "width"),
    ("2001;1;2", "width"),
    ("2001,1,2,3", "width"),
    ("# comment", "width"),
]


def test_edge_cases(spark):
    tagged = P.tag_lines(lines(spark, [c[0] for c in CASES]), width=2).orderBy("line_id").collect()
    for (text, reason), row in zip(CASES, tagged):
        assert row.reason == reason, f"{text!r}: got {row.reason}, want {reason}"
        assert row.valid == (reason is None)
    parsed = {r.line_id: r for r in P.parse_labeled(lines(spark, [c[0] for c in CASES]), width=2).collect()}
    assert parsed[0].year == 2001 and parsed[0].features == [1.5, 2.0]
    assert parsed[1].features == [1.5, 2000.0]
    assert parsed[2].year == 2001 and parsed[2].features == [-0.5, 3.0]


def test_every_line_is_valid_or_quarantined(spark):
    df = lines(spark, [c[0] for c in CASES])
    valid = {r.line_id for r in P.parse_labeled(df, width=2).collect()}
    invalid = {r.line_id for r in P.invalid_lines(df, width=2).collect()}
    assert not (valid & invalid) and len(valid | invalid) == len(CASES)


_NUM = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
_LAB = re.compile(r"[+-]?[0-9]+")


def python_reason(line: str, width: int):
    parts = line.split(",")
    if len(parts) != width + 1:
        return "width"
    first = parts[0].strip(" \t")
    if not _LAB.fullmatch(first) or not (-2**31 <= int(first) < 2**31):
        return "year"
    for f in parts[1:]:
        t = f.strip(" \t")
        if not _NUM.fullmatch(t) or math.isinf(float(t)):
            return "feature"
    return None


def random_line(rng: random.Random, width: int) -> str:
    tokens = ["1", "-2.5", "+.5", "3.", "1e5", "-1.2E-3", " 4 ", "\t5", "", "x", "nan", "inf", "1d", "1e999",
              "1.2.3", "+", "e5", '"7"', "0x10", "1_0", "9" * 30, " ", "1e", ".", "-0"]
    labels = ["2001", " 1999 ", "+2000", "0", "-5", "2001.0", "99999999999", "", "abc", "2147483647", "2147483648"]
    n = width + rng.choice([0, 0, 0, 0, -1, 1])
    fields = [rng.choice(labels)] + [rng.choice(tokens) for _ in range(max(n, 0))]
    return ",".join(fields)


def test_validation_agrees_with_python_grammar(spark):
    rng = random.Random(7)
    width = 3
    sample = [random_line(rng, width) for _ in range(3000)]
    got = {r.line_id: r.reason for r in P.tag_lines(lines(spark, sample), width=width).collect()}
    for k, text in enumerate(sample):
        assert got[k] == python_reason(text, width), repr(text)


def test_one_row_has_null_deviation(spark):
    r = PR.profile(P.parse_labeled(lines(spark, ["2001,1,2"]), width=2)).collect()[0]
    assert r.n == 1 and r.year_stddev is None and r.year_stddev_pop == 0.0


def test_no_rows(spark):
    empty = P.parse_labeled(lines(spark, ["bad"]), width=2)
    r = PR.profile(empty).collect()[0]
    assert r.n == 0 and r.year_sum is None and r.year_mean is None and r.f1_dot_f2 is None
    assert PR.label_histogram(empty).count() == 0
    with pytest.raises(SingularSystemError):
        solve_least_squares(M.collect_moments(empty, 2))


def test_zero_column_is_named(spark):
    rows = P.parse_labeled(lines(spark, ["2001,0,1", "2002,0,2", "2003,0,4"]), width=2)
    with pytest.raises(ZeroNormColumnError, match="feature 1"):
        solve_scaled(M.collect_moments(rows, 2))


def test_collinear_columns_are_singular(spark):
    rows = P.parse_labeled(lines(spark, ["1,1,2", "2,2,4", "4,3,6", "5,4,8"]), width=2)
    with pytest.raises(SingularSystemError):
        solve_least_squares(M.collect_moments(rows, 2))


def test_feature_width_reads_first_numeric_line(spark):
    df = lines(spark, ["", "year,a,b", "2001,1,2,3", "2001,1,2"])
    r = P.feature_width(df).collect()
    assert [tuple(x) for x in r] == [(2, 3)]


def test_feature_width_stops_at_the_first_numeric_line(spark, monkeypatch):
    """Far apart ids, and nothing checked beyond the range that holds the line."""
    rows = [(-5, "no"), (3, "year,a,b"), (90_000, "2001,1,2,3"), (90_001, "2001,1"), (10**17, "2002,1"), (2**63 - 1, "2003")]
    lines = spark.createDataFrame(rows, "line_id bigint, value string")
    assert [tuple(r) for r in P.feature_width(lines).collect()] == [(90_000, 3)]
    assert [tuple(r) for r in P.feature_width(lines.where("line_id > 100000")).collect()] == [(10**17, 1)]
    assert P.feature_width(lines.where("line_id < 10")).collect() == []
    checked, numeric = [], L.all_fields_numeric
    monkeypatch.setattr(L, "all_fields_numeric", lambda v: checked.append(1) or numeric(v))
    P.feature_width(lines)
    assert len(checked) == 2

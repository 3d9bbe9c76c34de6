"""Exact copies against a plain dictionary of texts.  The texts are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from yearcast.llm import exact_copies

SCHEMA = "doc_id long, text string, digest string, keep_id long, often string"


def rows(texts):
    return [(k, t, "other", -k, None) for k, t in enumerate(texts)]


def plain(texts):
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups["".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")].append(k)
    return sorted((k, max(ids), len(ids), k == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for k in ids)


TEXTS = ["Same text", "same TEXT", "same text ", None, "", "Ärger", "ärger", "ÄRGER", "Ärger", "Kelvin", "kelvin", "a\0b", "A\0b", "x" * 300_000, "X" * 300_000] + ["copied everywhere"] * 60 + [f"text {k}" for k in range(40)]


def test_copies_match_a_plain_grouping(spark):
    docs = spark.createDataFrame(rows(TEXTS), SCHEMA).repartition(5)  # extra columns have the names of results
    assert sorted(map(tuple, exact_copies.exact_copies(docs).collect())) == plain(TEXTS)


@pytest.mark.parametrize("parts", [1, 10, 10_000])  # how common a text must be to be looked up first
def test_texts_of_one_digest_stay_apart(spark, monkeypatch, parts):
    monkeypatch.setattr(exact_copies, "HOT_PARTS", parts)
    docs = spark.createDataFrame(rows(TEXTS), SCHEMA).repartition(5)
    found = exact_copies.exact_copies(docs, digest=lambda text: F.length(text).cast("string"))
    assert sorted(tuple(r)[:4] for r in found.collect()) == [r[:4] for r in plain(TEXTS)]


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, "c")], "doc_id long, text string")
    found = sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_copies.exact_copies(docs).collect()), key=str)
    assert found == [(1, 1, 3, True), (1, 1, 3, True), (2, 2, 1, True), (None, 1, 3, False), (None, None, 1, True)]


def test_no_documents(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], SCHEMA)).collect() == []

"""All stages of the pipeline on a small corpus that is made up for the test."""

import os
import random

import pytest

import corpus_pipeline
from yearcast.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, full string, cut int, quality string"


def corpus():
    rng = random.Random(9)
    common = quality.COMMON_WORDS["en"].split()
    prose = lambda n: [rng.choice(common) if rng.random() < 0.3 else "".join(rng.choices("abcdefghijklm", k=6)) for _ in range(n)]
    good = [prose(200) for _ in range(80)]
    texts = [" ".join(words) for words in good]
    texts += [" ".join(words[:100] + ["changed"] + words[101:]) for words in good[:20]]  # near copies of the first twenty
    texts += ["too short", None, "", " | ".join(map(str, range(300)))]
    return [(k, t, "en", "hot" if k % 3 else None, len(t or ""), "x", 1, None) for k, t in enumerate(texts)]


def test_every_stage_takes_effect(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame(corpus(), SCHEMA)
    kept = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, str(tmp_path))
        if k < len(corpus_pipeline.STAGES) - 1:
            assert found.columns == docs.columns
        found.write.parquet(str(tmp_path / f"{k}"))
        docs = spark.read.parquet(str(tmp_path / f"{k}"))
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    assert kept[0] == set(range(100)) and kept[1] == set(range(80))
    assert kept[2] < kept[1] and 30 <= len(kept[2]) <= 50 and kept[3] == kept[2]
    assert all(r["ids"] for r in docs.collect())

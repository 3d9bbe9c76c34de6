"""Quality rules against a plain version of their measures.  The texts are made up for the tests."""

import math
import random
import re

import pytest

from yearcast.llm import quality

SCHEMA = "doc_id long, text string, lang string, kept string"


def frame(spark, rows):
    return spark.createDataFrame([(k, text, lang, "no") for k, (lang, text) in enumerate(rows)], SCHEMA)


def prose(rng, lang, n=150, share=0.3):
    letters = "абвгдежзиклмнопрст" if lang == "ru" else "abcdefghijklmnoprst"
    common = quality.COMMON_WORDS[lang].split()
    return " ".join(rng.choice(common) if rng.random() < share else "".join(rng.choices(letters, k=6)) for _ in range(n))


def verdicts(spark, rows, **limits):
    docs, rules = frame(spark, rows), quality.Rules(**limits)
    return {r["doc_id"]: r["quality"] for r in quality.quality_rules(docs, quality.language_references(docs, rules), rules).collect()}


def test_languages_do_not_judge_each_other(spark):
    rng = random.Random(7)
    russian = [("ru", prose(rng, "ru")) for _ in range(40)] + [("ru", " | ".join(f"{k}" for k in range(200)))]
    others = [("pl", prose(rng, "pl")) for _ in range(200)] + [("xx", prose(rng, "en")) for _ in range(5)]
    alone, beside = verdicts(spark, russian), verdicts(spark, russian + others)
    assert [alone[k] for k in range(41)] == [beside[k] for k in range(41)]
    assert all(alone[k]["kept"] for k in range(40)) and not alone[40]["kept"] and not alone[40]["base_failed"]
    assert all(beside[k]["kept"] for k in range(41, len(beside)))  # the last language has too few documents for references


def plain_measures(text, lang):
    """Shares of character classes (as UTF-8 letters, not bytes) and of common words, in millionths."""
    classes = [0] * 8
    for c in text:
        kind = 1 if c in " \t\n\r\f\v" else 2 if "a" <= c <= "z" else 3 if "A" <= c <= "Z" else 4 if c in "0123456789" else 5 if c in ".,;:?'\"()-" else 6 if c in "#*$%&|<>!=@^~_+/\\{}[]`" else 7 if c > "\x7f" else 0
        classes[kind] += 1
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    common = [words.count(w) for w in quality.COMMON_WORDS[lang].split()]
    common.append(len(words) - sum(common))
    return [[1_000_000 * n // max(1, sum(h)) for n in h] for h in (classes, common)]


def plain_distance(p, q):
    p, q = [x / sum(p) for x in p], [x / sum(q) for x in q]
    part = lambda a, b: sum(x * math.log2(2 * x / (x + y)) for x, y in zip(a, b) if x)
    return math.sqrt(max(0, (part(p, q) + part(q, p)) / 2))


@pytest.mark.parametrize("lang", ["en", "ru"])
def test_distances_match_a_plain_version(spark, lang):
    rng = random.Random(2)
    texts = [prose(rng, lang, 120 + k) for k in range(30)]  # the plain prose that makes the reference
    odd = [prose(rng, lang, 130, 0.02) + " #1 | Ünï <b>" * k for k in range(8)]
    found = verdicts(spark, [(lang, t) for t in texts + odd], min_documents=5, max_word_distance=0.2, max_class_distance=0.1)
    usual = [[sum(column) for column in zip(*(plain_measures(t, lang)[k] for t in texts))] for k in (0, 1)]
    for k, text in enumerate(texts + odd):
        far = [plain_distance(plain_measures(text, lang)[j], usual[j]) for j in (0, 1)]
        assert found[k]["class_distance"] == pytest.approx(far[0], abs=1e-6) and found[k]["word_distance"] == pytest.approx(far[1], abs=1e-6)
        assert found[k]["kept"] == (not found[k]["base_failed"] and far[0] <= 0.1 and far[1] <= 0.2)
    assert {found[k]["kept"] for k in found} == {True, False}


def test_odd_texts_and_names(spark):
    rows = [("en", None), (None, ""), ("not a language", "word " * 60), ("EN-us", "a" * 400_000), ("de", " ".join(map(str, range(200_000))))]
    found = verdicts(spark, rows)
    assert [found[k]["n_words"] for k in range(5)] == [0, 0, 60, 1, 200_000]
    assert [found[k]["kept"] for k in range(5)] == [False, False, False, False, True]
    docs = frame(spark, rows + rows)
    kept = quality.quality_filter(docs, {})
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [4, 9]
    assert quality.quality_rules(frame(spark, []), quality.language_references(frame(spark, []))).collect() == []

"""Spelling variants against a comparison of every pair of words.  The words are made up for the tests."""

import random
import re
from collections import Counter

from yearcast.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain(words, min_length, min_count, factor):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= factor * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n)


def variants(spark, words, **limits):
    frame = spark.createDataFrame([(w, 7, "x") for w in words], "word string, n int, around string")  # names that the search uses itself
    return sorted(map(tuple, spelling.spelling_variants(frame, **limits).collect()))


def test_variants_match_all_pairs(spark):
    rng, words = random.Random(3), [None, "", "a", "a"]
    for _ in range(250):  # two letters and short words, so that most words have neighbours and runs of equal letters
        words += ["".join(rng.choice("ab") for _ in range(rng.randrange(1, 8)))] * rng.choice([1, 1, 2, 5, 9, 40])
    words += ["größe"] * 30 + ["grösse"] * 9 + ["größ"] * 2 + ["grße", "x" * 3000, "x" * 2999]
    got = variants(spark, words, min_length=1, min_count=1, factor=2)
    assert got == plain(words, 1, 1, 2)
    assert any(form and form != root for _, form, root, *_ in got)
    assert variants(spark, words, min_length=4, min_count=3, factor=5) == plain(words, 4, 3, 5)


def test_long_chains_reach_their_root(spark):
    chain = ["abcdefghijkl"[:k] for k in range(3, 12)]
    words = [w for k, w in enumerate(chain) for _ in range(2**k)]
    assert {r[2] for r in variants(spark, words, min_length=1, min_count=1, factor=2)} == {chain[-1]}


def test_words_of_documents(spark):
    texts = ["Größe GRÖSSE über-all Straße2wort d'accord", None, "", "short w o r d s", "Ωmega lettersŸyes"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    found = sorted(map(tuple, spelling.document_words(docs, min_length=5).collect()))
    low = lambda w: "".join(c.lower() if "A" <= c <= "Z" else c for c in w)
    assert found == sorted((k, low(w)) for k, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 5)


def test_no_words(spark):
    assert variants(spark, []) == []
    assert variants(spark, [None, "lonely"], min_count=1) == [("lonely", None, "lonely", 1, 0, None)]

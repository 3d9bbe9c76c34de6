"""Corpus operators against plain versions of what they compute.  All texts here are made up for the tests."""

import os
import random
import zlib
from html import unescape

import numpy as np
import pytest
from pyspark.sql import functions as F

from yearcast.llm import bpe, components, html_text, license_scan, mixing, ngram_join, quality, sharding, token_counts, top_k, url_filter

DOC = "doc_id long, text string, lang string, source string"


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "en" if k % 3 else None, f"s{k % 4}") for k, t in enumerate(texts)], DOC)


def empty(spark):
    return spark.createDataFrame([], DOC)


def plain_groups(texts):
    """Every pair compared, groups by repeated relabelling."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return [(k, len(s), g) for k, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("often", [30, 3])  # with 3, most shared shingles take the way of frequent ones
def test_near_copies_match_all_pairs(spark, monkeypatch, often):
    monkeypatch.setattr(ngram_join, "FREQUENT", often)
    monkeypatch.setattr(ngram_join, "BLOCK", 900)
    rng = random.Random(5)
    passage, texts = prose(rng, 60), [None, "", "one", "One", "one two three", "Ä b c d e", "ä b c d e", "a b c\x1cd e f g"]
    for size in (8, 30, 90, 200, 600):
        for _ in range(4):
            base = prose(rng, size).split()
            for edits in (0, 0, 1, 2, 3, size // 20):
                words = list(base)
                for _ in range(edits):
                    words[rng.randrange(len(words))] = f"new{rng.randrange(9999)}"
                texts.append(" ".join(words))
        texts += [prose(rng, size) + " " + passage for _ in range(5)]
    got = sorted(map(tuple, ngram_join.near_copy_groups(documents(spark, texts)).collect()))
    assert got == plain_groups(texts)
    kept = {r["doc_id"] for r in ngram_join.drop_copies(documents(spark, texts)).collect()}
    assert kept == {k for k, _, g in got if k == g}


def test_near_copies_of_nothing(spark):
    assert ngram_join.near_copy_groups(empty(spark)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90), (5, 5)], "a long, b long")
    found = {r["id"]: r["component"] for r in components.components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90}


ODD_TEXTS = ["", None, "Plain text, it's fine.", "a  b\t\n c", "ΟΔΟΣ ΣΑΣ", "naïve café ½ ²", "we'LL they're 's", "日本語のテキスト", "x" * 500, "<|endoftext|> a<|endoftext|>", "🙂🙂 !!??", "\x1c\x85　z"]


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_encoding_equals_the_library(spark):
    tokenizers, path = pytest.importorskip("tokenizers"), vocabulary("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rows = bpe.decode_ids(bpe.encode_texts(documents(spark, ODD_TEXTS), path), path).collect()
    want = {k: library.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(ODD_TEXTS)}
    assert {r["doc_id"]: r["ids"] for r in rows} == want
    assert {r["doc_id"]: r["text"] for r in rows} == {k: t or "" for k, t in enumerate(ODD_TEXTS)}


def test_every_prefix_has_the_library_count(spark):
    tokenizers, path = pytest.importorskip("tokenizers"), vocabulary("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = [t for t in ODD_TEXTS if t and "<|" not in t and len(t) < 100]
    counted = token_counts.token_counts(documents(spark, texts), path)
    rows = counted.select("*", token_counts.longest_prefix(3).alias("fits"), token_counts.tokens_of_prefix(2).alias("two")).collect()
    for r in rows:
        text = token_counts.normalise(texts[r["doc_id"]])
        want = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert r["prefix_tokens"] == want and r["n_tokens"] == want[-1]
        assert r["fits"] == max(k for k, n in enumerate(want) if n <= 3) and r["two"] == want[min(2, len(text))]


def test_quality_measures_and_verdicts(spark):
    rng = random.Random(1)
    common = quality.COMMON_WORDS["en"].split()
    good = [" ".join(rng.choice(common) if rng.random() < 0.3 else f"word{'abcdefgh'[rng.randrange(8)]}{'xyz'[k % 3]}" for k in range(150)) for _ in range(40)]
    noise = " ".join("#$%&" for _ in range(60)) + " " + " ".join(f"&{k}|" for k in range(100))
    texts = [*good, noise, "too short", None, "same line here\nsame line here\n\n\nother", "a b c " * 60]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = {r["doc_id"]: r["quality"] for r in quality.quality_rules(docs, quality.language_references(docs)).collect()}
    assert all(rows[k]["kept"] for k in range(40))
    assert not any(rows[k]["kept"] for k in range(40, 45)) and not rows[40]["base_failed"]
    assert rows[40]["n_symbols"] == 60 * 4 + 200
    assert (rows[43]["n_words"], rows[43]["word_chars"], rows[43]["n_dup_lines"], rows[43]["n_repeat_words"]) == (7, 29, 1, 6)
    assert rows[44]["n_repeat_words"] == 180 and rows[42]["n_words"] == 0
    assert quality.quality_filter(docs, {}).columns == docs.columns


def test_junk_does_not_move_the_references(spark):
    rng = random.Random(4)
    common = quality.COMMON_WORDS["en"].split()
    word = lambda: "".join(rng.choice("abcdefghijklm") for _ in range(6))
    good = [" ".join(rng.choice(common) if rng.random() < 0.2 else word() for _ in range(150)) for _ in range(60)]
    junk = [" | ".join(word() for _ in range(150)) for _ in range(15)] + [" ".join(word() for _ in range(150)) for _ in range(15)]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(good + junk)], "doc_id long, text string, lang string")
    references = quality.language_references(docs)
    assert (references["en"] == quality.language_references(docs.where("doc_id < 60"))["en"]).all()
    assert {r["doc_id"] for r in quality.quality_filter(docs, references).collect()} == set(range(60))


def test_licences(spark):
    filler = " ".join(f"f{k}" for k in range(37))
    texts = [f"{filler}. {notice} {filler}" for _, notice in license_scan.NOTICES] + [filler, "", None, "licensed under the sea", license_scan.PASSAGES[0][1].upper()]
    found = {(r["doc_id"], r["license"]) for r in license_scan.find_notices(documents(spark, texts)).collect()}
    assert found == {(k, name) for k, (name, _) in enumerate(license_scan.NOTICES)} | {(len(texts) - 1, "Apache-2.0")}


def test_usual_wordings_of_licences(spark):
    said = {
        "Licensed under the MIT License": "MIT", "Licensed under CC BY 4.0": "CC-BY-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at": "MPL-2.0", "Released under the ISC license": "ISC",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0", "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    }
    texts = ["x " * (k % 9) + text + f" y{k} z" * 5 for k, text in enumerate(said)]
    found = sorted((r["doc_id"], r["license"]) for r in license_scan.find_notices(documents(spark, texts)).collect())
    assert found == list(enumerate(said.values()))


def test_short_verbatim_notices_are_always_found(spark):
    texts = [f"a{k} b{k} c{k} Released under the MIT License. d{k} e{k} f{k} g{k}" for k in range(20_000)]
    assert license_scan.find_notices(documents(spark, texts)).count() == len(texts)


def test_urls_rules_and_links(spark):
    link = '<a href="http://{}/x">'
    pages = [
        (1, "HTTP://A.Good.org/x?y", link.format("friend.net")), (2, "https://friend.net/", ""), (3, "http://bad.com/de/1", ""),
        (4, "http://fan.net/p#q", link.format("bad.com") * 3), (5, None, None), (6, "no address", ""), (7, "http://alone.net", link.format("alone.net")),
    ]
    rules = [("allow", "org/"), ("block", "com/de/"), ("block", "good.org/x")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_pages(df, rules[:2]).collect()}
    assert rows == {
        1: ("a.good.org", "/x", "org/", "allow"), 2: ("friend.net", "/", None, "allow"), 3: ("bad.com", "/de/1", "com/de/", "block"),
        4: ("fan.net", "/p", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("alone.net", "", None, "allow"),
    }
    assert {r["page_id"]: r["rule"] for r in url_filter.judge_pages(df, rules).collect()}[1] == "good.org/x"


def test_distrust_reaches_far_hosts(spark):
    links = spark.createDataFrame([(f"h{k + 1}", f"h{k}", 1) for k in range(14)], "source string, target string, n long")
    seeds = spark.createDataFrame([("h0", 0.0, 1.0)], "host string, trust double, distrust double")
    found = {r["host"]: r["distrust"] for r in url_filter.host_scores(links, seeds).collect()}
    assert found == pytest.approx({f"h{k}": 0.15 * 0.85**k for k in range(15)}, abs=1e-6)


def test_shortage_goes_to_siblings_first():
    offers = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000}
    assert mixing.leaf_budgets(400, offers, {}) == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 200}
    assert mixing.leaf_budgets(4000, offers, {}) == offers


def test_mixture_reaches_its_budget(spark):
    docs = documents(spark, [" ".join(["w"] * (1 + k % 7)) for k in range(3000)] + [None, ""])
    leaf = {"domain": F.lit("d"), "language": F.col("lang"), "source": F.col("source")}
    sized = mixing.sized_leaves(docs, leaf)
    rows = mixing.with_epochs(sized, mixing.plan_mixture(sized, 15_000, {("d", "en"): 3.0}, max_epochs=2)).collect()
    taken = sum(r["n_tokens"] * r["epochs"] for r in rows)
    assert len(rows) == 3002 and abs(taken - 15_000) < 8 * 8 and {r["epochs"] for r in rows} <= {0, 1, 2}
    sized = mixing.sized_leaves(empty(spark), leaf)
    assert mixing.with_epochs(sized, mixing.plan_mixture(sized, 0.5, {})).count() == 0


def test_mixture_is_the_same_with_many_blocks(spark):
    docs = spark.createDataFrame([(k, "d", "en", f"s{k % 40}", 100) for k in range(2000)], "doc_id long, domain string, language string, source string, n_tokens long")
    epochs = lambda **blocks: {r["doc_id"]: r["epochs"] for r in mixing.with_epochs(docs, mixing.plan_mixture(docs, 101_200, {}, **blocks)).collect()}
    many = epochs(block_tokens=1000)
    assert many == epochs() and sum(many.values()) == 1000


@pytest.mark.parametrize("copies", [5, 900])
def test_shards(spark, copies):
    rng = random.Random(3)
    texts = [prose(rng, rng.randrange(200)) for _ in range(1500)] + ["copy " * 50] * copies + [None, ""]
    rows = sharding.kd_shards(documents(spark, texts), n_shards=5).collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == [(k, len(t or "") + 1, zlib.crc32((t or "").encode())) for k, t in enumerate(texts)]
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(5)]
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes) / 5
    for s in range(5):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))
    assert sharding.kd_shards(empty(spark), n_shards=5).count() == 0


def test_top_k_of_odd_vectors(spark):
    search = lambda rows: sorted(map(tuple, top_k.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") == 0).select("query_id", "rank", "vec_id", "score").collect()))
    assert search([]) == [] and search([(0, [1, 2])]) == []
    assert search([(0, [1, 2]), (1, None), (2, [None, 1]), (4, [3, 0]), (3, [3, 0])]) == [(0, 1, 3, 3), (0, 2, 4, 3)]
    with pytest.raises(ValueError, match="1 vectors have another length"):
        search([(0, [1, 2]), (1, [1, 2]), (2, [1, 2]), (3, [1])])


@pytest.mark.parametrize("spread", [0, 30])
def test_top_k_matches_all_products(spark, spread):
    rng = np.random.default_rng(2)
    centres = rng.integers(-100, 100, (6, 8))
    data = {k: (centres[k % 6] * (spread > 0) + rng.integers(-3 - spread, 4 + spread, 8)).tolist() for k in range(900)}
    rows = [*data.items(), (1000, None), (1010, [None] * 8)]
    found = top_k.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 10 == 0, k=4, part_rows=100).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    for q in range(0, 900, 10):
        scores = sorted((-sum(a * b for a, b in zip(data[q], v)), k) for k, v in data.items() if k != q)[:4]
        assert got.pop(q) == [(-s, k) for s, k in scores]
    assert not got


def test_page_text(spark):
    template = '<html><head><title>T</title></head><body><nav><a>Menu</a></nav><div class="top-line">Always here</div>{}<footer>End</footer></body></html>'
    pages = [(k, "http://h.net/", template.format(f"<div class='story'>Story {k} &amp; <b>mo</b>re<br>line</div>")) for k in range(40)]
    pages += [(50, "http://h.net/", template.format("<article><h1>One</h1><p>two\n three<script>no()</script><div class='ad'>buy</div><p>four &lt;</article>")), (51, None, None), (52, "x", "just text")]
    texts = {r["page_id"]: r["text"] for r in html_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(texts[k] == unescape(f"Story {k} &amp; more line") for k in range(40))
    assert (texts[50], texts[51], texts[52]) == ("One two three four <", "", "just text")


@pytest.mark.parametrize("wrapper", ['class="content-sidebar-wrap"', 'class="has-sidebar"', 'class="no-header"', 'id="search-page"', 'class="sidebar"', 'role="search"'])
def test_wrappers_keep_their_article(wrapper):
    page = f"<body><div {wrapper}><div class='site-header'>Name</div><article>Story<div class='comments'><article>Reply</article></div></article></div><div class='comments'><article>Me too</article></div></body>"
    assert [text for *_, text in html_text.blocks(page)] == ["Story"]
    assert [text for *_, text in html_text.blocks("<div class='has-sidebar'>Text<form>Find</form><div class='x cookie-box'>Yes</div></div>")] == ["Text"]


def test_copies_and_tables_keep_their_text(spark):
    story = "<div class='story'>{}</div>"
    pages = [("copies.net", story.format("Same"))] * 700 + [("copies.net", story.format(f"Story {k}")) for k in range(30)] + [("table.net", "<table>" + "<tr><td>1</td></tr>" * 25 + "</table>")]
    pages += [("lines.net", f"<article><p>A long story, number {k}</p><div class='follow'>Follow us</div></article>") for k in range(30)]
    rows = [(k, f"http://{host}/", html) for k, (host, html) in enumerate(pages)]
    texts = [r["text"] for r in sorted(html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())]
    assert texts == ["Same"] * 700 + [f"Story {k}" for k in range(30)] + [" ".join("1" * 25)] + [f"A long story, number {k}" for k in range(30)]

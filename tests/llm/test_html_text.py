"""Main text of pages that are made up for the tests, and the style tree against a plain version."""

import math
from collections import Counter, defaultdict

import pytest

from yearcast.llm import html_text

SCHEMA = "page_id long, url string, html string, host string, styles string, blocks string"


def texts(spark, pages):
    frame = spark.createDataFrame([(k, url, html, "x", "y", "z") for k, (url, html) in enumerate(pages)], SCHEMA)
    return [r["text"] for r in sorted(html_text.main_texts(frame).collect())]


@pytest.mark.parametrize("html, text", [
    ("<html><head><title>No</title><meta charset=utf-8><body><article><p>The head has no end tag.</p></article>", "The head has no end tag."),
    ("<html><head><title>No</title><p>Nor has this a body tag.", "Nor has this a body tag."),
    ('<article data-title="Our hidden past"><p>Not hidden.</p></article>', "Not hidden."),
    ("<article><p hidden>No</p><p hidden=''>No</p><p HIDDEN='hidden'>No</p><p aria-hidden=true>No</p><p>Yes</p></article>", "Yes"),
    ("<article><p title=Don't>First.</p><p>It's the second.</p></article>", "First. It's the second."),
    ('<article><p class="a"">First.</p><p title="x > y">Second.</p><p title = \'"\'>Third.</p></article>', "First. Second. Third."),
    ("<article><a href=http://x.org/a/>Link</a> and <img alt='>'> text &amp; more</article>", "Link and text & more"),
    ("", ""), (None, ""), ("<", "<"), ("<p", ""), ("a < b", "a < b"),
    ("<article>" + "<b>" * 3000 + "deep" + "</b>" * 3000 + " end " + "long " * 50_000 + "</article>", "deep end " + ("long " * 50_000).strip()),
])
def test_markup_of_all_kinds(spark, html, text):
    assert texts(spark, [("http://a.org/", html)]) == [text]


def test_headings_that_recur_in_articles_stay(spark):
    page = "<article><h2>Introduction</h2><p>About {0} and more.</p><h2>Results</h2><p>For {0}: {0}.</p><div>Read our newsletter</div></article>"
    found = texts(spark, [(f"http://a.org/{k}", page.format(f"subject{k}")) for k in range(30)])
    assert found == [f"Introduction About subject{k} and more. Results For subject{k}: subject{k}." for k in range(30)]


def plain_unimportant(pages, min_pages, min_importance):
    shown, seen = defaultdict(lambda: defaultdict(Counter)), set()
    for host, blocks in pages:
        page = host, tuple(blocks)
        if page not in seen:
            seen.add(page)
            for style, text in {(b[0], b[-1]) for b in blocks}:
                shown[host][style][text] += 1
            for style in {b[0] for b in blocks}:
                shown[host, "pages"][style][""] += 1
    found = defaultdict(set)
    for (host, styles) in [(h, s) for h, s in shown.items() if isinstance(h, str)]:
        for style, contents in styles.items():
            n = shown[host, "pages"][style][""]
            entropy = math.log2(n) - sum(c * math.log2(c) for c in contents.values()) / sum(contents.values())
            if n >= min_pages and entropy < min_importance * math.log2(n):
                found[host].add(html_text._number(style))
    return dict(found)


def test_style_tree_matches_a_plain_version(spark):
    pages = []
    for k in range(90):
        host = "a.org" if k % 3 else "b.org"
        html = f"<div class=top>Welcome</div><div class=mood>{'good' if k % 2 else 'bad'} day</div><div class=part>{k // 20}</div><p>Story {k // 2}</p><p>End</p>"
        pages.append((f"http://{host}/{k}", html))
    pages += pages[:10]
    frame = spark.createDataFrame([(k, *p) for k, p in enumerate(pages)], "page_id long, url string, html string")
    parsed = html_text.page_blocks(frame)
    for limits in ((20, 0.5), (5, 0.3), (40, 0.9)):
        found = {r["host"]: set(r["styles"]) for r in html_text.unimportant_styles(parsed, *limits).collect()}
        assert found and found == plain_unimportant([(url[7:12], list(html_text.blocks(html))) for url, html in pages], *limits)


def test_pages_that_are_not_there(spark):
    assert texts(spark, []) == []
    assert texts(spark, [(None, "<p>One</p>"), (None, "<p>One</p>"), ("no address", None)]) == ["One", "One", ""]

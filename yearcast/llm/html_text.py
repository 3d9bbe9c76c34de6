"""Main text of web pages, found with a style tree of each site.

A page is a row of blocks, each with its presentation: the chain of elements around it, with their
classes.  Merging the pages of a host by presentation gives its site style tree, whose nodes know
on how many different pages they occur and which contents they hold there.  A node of articles holds
something else on every page; a node of the template holds the same few contents again and again,
so the entropy of its contents is low for the number of pages.  Such nodes, and elements that by
their tag, role or class are menus, headers, footers, notices, adverts, forms or comments, are
unimportant, and their branches are left out of every page.  A page with an article or main element
consists of what stands inside it, without the lines that the site repeats there.  Equal pages count once,
and repeated lines that make up most of an article stay, so a text that a site publishes several times is
kept each time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.llm.shipping import on_workers
from yearcast.llm.storage import saved

#: Elements whose content is never page text.  The head itself isn't one: its end may be left out, and then text begins the body.
SILENT = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "title", "select", "textarea", "button"}
#: Elements that hold a site's furniture.
FURNITURE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
#: The same by class, id or role: names made of these words, and of ``PLACING`` beside them.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "header", "masthead", "footer", "sidebar", "aside", "complementary", "contentinfo",
    "cookie", "cookies", "consent", "notice", "popup", "modal", "newsletter", "subscribe", "signup", "login", "search",
    "comment", "comments", "disqus", "reply", "replies", "share", "sharing", "social", "related", "widget", "toolbar", "pagination",
}
PLACING = {
    "site", "top", "bottom", "left", "right", "primary", "secondary", "global", "bar", "box", "block", "area", "list", "item", "items",
    "link", "links", "button", "buttons", "icons", "section", "slot", "unit", "container", "inner", "wrap", "wrapper", "form",
}
REPLIES = {"comment", "comments", "disqus", "reply", "replies"}
#: Elements that don't end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp",
    "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
OWN_TEXT = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# A quote opens an attribute's value only right after the equals sign; anywhere else it is a character like others.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')|=)*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?|["']""")
_WORD = re.compile(r"[a-z]+")


def _named_words(names: str, known: set[str]) -> set[str]:
    """The words of ``known`` by which one of the names, taken whole, marks furniture."""
    words = [set(_WORD.findall(name)) for name in names.split()]
    return {w for name in words if name <= known | PLACING for w in name & known}


def _attributes(text: str) -> dict[str, str]:
    """Attributes in lower case by name; of several with one name the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(text):
        if name:
            found.setdefault(name.lower(), "".join(values).lower())
    return found


def blocks(html: str) -> Iterator[tuple[str, bool, bool, str]]:
    """``(presentation, own, heading, text)`` of each text block outside the furniture, in page order.

    ``own`` tells whether the block lies in an article or main element, ``heading`` whether it is a heading.  A form, or an element that only its
    class, id or role calls furniture, is none if the page's article or main element lies in it; articles within
    comments or within another article don't count for that.
    """
    stack: list[tuple[str, str, bool, int]] = []  # tag, presentation, furniture, number if it may be furniture
    text: list[tuple[tuple[int, ...], str]] = []
    found: list[tuple[str, bool, bool, list[tuple[tuple[int, ...], str]]]] = []
    doubtful: tuple[int, ...] = ()  # numbers of the open elements that may be furniture
    replies: set[int] = set()
    cleared: set[int] = set()
    skip = own = count = 0
    place = ("", False, False)
    at = 0

    def flush() -> None:
        if text:
            found.append((*place, text.copy()))
            text.clear()

    def close(k: int) -> None:
        nonlocal skip, own, doubtful
        for tag, _, furniture, number in stack[k:]:
            skip -= furniture
            own -= tag in OWN_TEXT
            if number:
                doubtful = tuple(n for n in doubtful if n != number)
        del stack[k:]

    while at < len(html):
        match = _TOKEN.search(html, at)
        end = match.start() if match else len(html)
        if end > at and not skip:
            text.append((doubtful, html[at:end]))
        if not match:
            break
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag not in INLINE:
            flush()
        if match[1]:
            k = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if k is not None and not (tag in INLINE and any(t not in INLINE for t, *_ in stack[k:])):
                close(k)
        elif tag not in VOID:
            if tag in ("p", "li") and stack:  # these end where the next one begins
                k = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] not in INLINE), None)
                if k is not None and stack[k][0] == tag:
                    close(k)
            given = _attributes(match[3]) if match[3] else {}
            named = {name: given[name] for name in ("class", "id", "role") if name in given}
            # An article may have a heading part of its own.
            words = _named_words(" ".join(named.values()), FURNITURE_WORDS - {"header", "masthead"} if own else FURNITURE_WORDS) if named else set()
            furniture = tag in SILENT or tag in FURNITURE - {"form"} and not (own and tag == "header") or "hidden" in given or given.get("aria-hidden") == "true"
            doubt = tag == "form" or bool(words) and tag not in ("html", "body", *OWN_TEXT)
            if not match[3].endswith("/"):
                above = stack[-1][1] if stack else ""
                style = above if tag in INLINE else f"{above}/{tag}" + (f".{named['class']}" if named.get("class") else "")
                if tag == "main":
                    cleared.update(doubtful)
                elif tag == "article" and not any(t == "article" for t, *_ in stack):
                    cleared.update(n for n in doubtful if n not in replies)
                count += doubt
                stack.append((tag, style, furniture, count if doubt else 0))
                if doubt:
                    doubtful += (count,)
                    if words & REPLIES:
                        replies.add(count)
                skip += furniture
                own += tag in OWN_TEXT
            if tag in ("script", "style", "textarea", "title"):  # raw text up to its own end tag
                raw = re.compile(f"</{tag}", re.I).search(html, at)
                at = raw.start() if raw else len(html)
        if tag not in INLINE:
            place = (stack[-1][1] if stack else "", own > 0, any(t in HEADINGS for t, *_ in stack))
    flush()
    for style, is_own, heading, pieces in found:
        joined = " ".join(unescape("".join(t for numbers, t in pieces if cleared.issuperset(numbers))).split())
        if joined:
            yield style, is_own, heading, joined


def _number(style: str) -> int:
    """The same 64-bit number for a presentation on every machine, far shorter than the presentation."""
    return int.from_bytes(blake2b(style.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def page_blocks(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, host, blocks)`` of every page; ``blocks`` holds style (a number), own, heading and text."""

    def run(html: pd.Series) -> pd.Series:
        return html.map(lambda h: [{"style": _number(s), "own": o, "heading": b, "text": t} for s, o, b, t in blocks(h or "")])

    parse = F.pandas_udf(run, "array<struct<style: long, own: boolean, heading: boolean, text: string>>")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"://([^/?#]*)", 1))
    return on_workers(pages).select(id_col, url_col, host.alias("host"), parse(html_col).alias("blocks"))


def unimportant_styles(parsed: DataFrame, min_pages: int = 20, min_importance: float = 0.5) -> DataFrame:
    """``(host, styles)``: the style-tree nodes whose contents tell little.

    A node's importance is the entropy of its contents over the different pages that show it, relative to
    the entropy of as many different contents; of several contents on a page, the mean counts.  Nodes on
    fewer than ``min_pages`` different pages say nothing yet and stay.
    """
    contents = F.transform("blocks", lambda b: F.struct(b["style"].alias("style"), F.xxhash64(b["text"]).alias("content")))
    styles = F.transform("blocks", lambda b: F.struct(b["style"].alias("style"), F.lit(None).cast("long").alias("content")))  # count the pages
    pages = parsed.select("host", F.xxhash64("blocks").alias("page"), F.array_distinct(F.concat(contents, styles)).alias("nodes")).dropDuplicates(["host", "page"])
    shown = pages.select("host", F.inline("nodes")).groupBy("host", "style", "content").count()
    of_content = lambda x: F.sum(F.when(F.col("content").isNotNull(), x))
    nodes = shown.groupBy("host", "style").agg(F.sum(F.when(F.col("content").isNull(), F.col("count"))).alias("n"), (of_content(F.col("count") * F.log2("count")) / of_content(F.col("count"))).alias("shared"))
    entropy = F.log2("n") - F.col("shared")
    return nodes.where((F.col("n") >= min_pages) & (entropy < min_importance * F.log2("n"))).groupBy("host").agg(F.collect_set("style").alias("styles"))


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text)`` of every page: its important blocks, joined by single spaces.

    Important is what the site's style tree finds so: of the text inside the article or main element, or of all
    blocks on a page without one.  An article keeps its headings, which sites use again and again, and all its text if less
    than half of it is important.  A null or empty page gives an empty text; null urls
    share one host.  Repeated rows are kept; other columns are ignored.
    """
    parsed = saved(page_blocks(pages, id_col, url_col, html_col), "page-blocks")
    styles = saved(unimportant_styles(parsed), "page-styles")
    # Pages stay where they are while the styles of all hosts fit every task.
    few = styles.agg(F.coalesce(F.sum(F.size("styles")), F.lit(0)) <= 2_000_000).first()[0]
    judged = parsed.join(F.broadcast(styles) if few else styles, "host", "left")
    own = F.filter("blocks", lambda b: b["own"])
    important = lambda b: ~F.coalesce(F.array_contains(F.col("styles"), b["style"]), F.lit(False))
    length = lambda chosen: F.aggregate(chosen, F.lit(0), lambda n, b: n + F.length(b["text"]))
    telling = F.filter("blocks", lambda b: b["own"] & (b["heading"] | important(b)))
    chosen = F.when(F.size(own) == 0, F.filter("blocks", important)).when(2 * length(telling) >= length(own), telling).otherwise(own)
    return judged.select(id_col, url_col, F.array_join(F.transform(chosen, lambda b: b["text"]), " ").alias("text"))

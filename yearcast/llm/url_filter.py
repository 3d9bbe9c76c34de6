"""Allow or block pages by rules for their urls, and by link neighbourhood where no rule fits.

Hosts with allowed pages are trusted, hosts with blocked pages distrusted.  Trust follows links:
it is a personalised PageRank from the trusted hosts.  Distrust runs against them, from a blocked
host to those that link to it.  A page that no rule fits is blocked if its host has gathered
clearly more distrust than trust.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.llm.storage import saved

#: A url's host and path: all up to the first "://", host, path.
_URL = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, with A-Z in lower case; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def fitting_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> Column:
    """The longest of the rules ``(verdict, host/path)`` that fits, as ``struct(rule, verdict)``, or null.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    found: Column = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_scores(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """``(host, trust, distrust)`` of every host that some trust or distrust reaches.

    ``links`` has source, target and how many pages link; ``seeds`` has host, trust and distrust
    from 0 to 1.  Scores are in units of one seed, so limits on them hold for a web of any size.  Rounds go on
    until three of them change the scores by less than ``tolerance`` of the seeds' sum in total.
    """
    edges = links.where("source <> target").groupBy("source", "target").agg(F.sum("n").alias("n"))
    out, into = edges.groupBy("source").agg(F.sum("n").alias("total")), edges.groupBy("target").agg(F.sum("n").alias("total"))
    forward = edges.join(out, "source").select(F.lit(True).alias("good"), F.col("source").alias("host"), F.col("target").alias("to"), (F.col("n") / F.col("total")).alias("part"))
    backward = edges.join(into, "target").select(F.lit(False).alias("good"), F.col("target").alias("host"), F.col("source").alias("to"), (F.col("n") / F.col("total")).alias("part"))
    steps = saved(forward.unionByName(backward), "host-links")
    start = seeds.select(F.inline(F.array(*(F.struct(F.lit(good).alias("good"), F.col("host"), F.col(name).cast("double").alias("score")) for good, name in ((True, "trust"), (False, "distrust")))))).where("score > 0")
    start = saved(start, "host-seeds")
    scores = start
    if not steps.isEmpty():
        base = start.withColumn("score", F.col("score") * (1 - damping))
        total, change = start.agg(F.sum("score")).first()[0] or 0.0, float("inf")
        while change > tolerance * total:
            before = scores
            for _ in range(3):
                moved = steps.join(scores, ["good", "host"]).groupBy("good", F.col("to").alias("host")).agg(F.sum(F.col("part") * F.col("score") * damping).alias("score"))
                scores = base.unionByName(moved).groupBy("good", "host").agg(F.sum("score").alias("score"))
            scores = saved(scores, "host-scores")
            moves = scores.unionByName(before.withColumn("score", -F.col("score"))).groupBy("good", "host").agg(F.abs(F.sum("score")).alias("move"))
            change = moves.agg(F.sum("move")).first()[0] or 0.0
    score = lambda good: F.round(F.coalesce(F.sum(F.when(F.col("good") == good, F.col("score"))), F.lit(0.0)), 12)
    return scores.groupBy("host").agg(score(True).alias("trust"), score(False).alias("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], max_distrust: float = 2.0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, host, path, rule, verdict, trust, distrust)`` of every page.

    Without a fitting rule the verdict is ``block`` if the host's distrust is more than ``max_distrust`` times its
    trust, else ``allow``; so a host that no seed reaches is allowed.  Null urls and urls without ``://``
    have an empty host and path.  Repeated rows are judged alike; other columns are ignored.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    named = pages.select(id_col, host.alias("host"), path.alias("path"), F.array_distinct(F.regexp_extract_all(F.coalesce(F.col(html_col), F.lit("")), F.lit(_LINK), F.lit(1))).alias("links"))
    parsed = saved(named.withColumn("fit", fitting_rule(rules, F.col("host"), F.col("path"))), "page-urls")
    links = parsed.select(F.col("host").alias("source"), F.explode("links").alias("target")).withColumn("target", F.translate("target", _UPPER, _LOWER)).groupBy("source", "target").agg(F.count("*").alias("n"))
    share = lambda verdict: F.avg((F.col("fit.verdict") == verdict).cast("int"))
    seeds = parsed.where("fit is not null and host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    scores = host_scores(links.where("source <> '' and target <> ''"), seeds)
    judged = F.when(F.col("distrust") > max_distrust * F.col("trust"), "block").otherwise("allow")
    return parsed.join(scores, "host", "left").select(
        id_col, "host", "path", F.col("fit.rule").alias("rule"), F.coalesce(F.col("fit.verdict"), judged).alias("verdict"), F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")
    )

"""Mixing sources to target weights with a budget that runs down a tree.

Leaves are (domain, language, source) groups.  The total budget is shared among the domains by their
weights, each domain's part among its languages, and so on.  A branch that cannot use its part hands the rest
to its siblings first; only what all siblings together cannot use goes up to the next level.
Each leaf then takes documents from the front of a seeded shuffle, pass after pass (epochs), until
its tokens are reached: all documents once for each full epoch, and a prefix of the last one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearcast.llm.storage import saved

LEVELS = ["domain", "language", "source"]
Path = tuple[str, ...]


def share_out(budget: int, offers: Mapping[str, int], weights: Mapping[str, float]) -> dict[str, int]:
    """``budget`` divided by weight among siblings, none above its offer; what one cannot use goes
    to the others, again by weight.  Siblings of weight 0 get something only once all others are full."""
    given = dict.fromkeys(offers, 0)
    for group in ([k for k in offers if weights.get(k, 1.0) > 0], [k for k in offers if weights.get(k, 1.0) <= 0]):
        open_, left = sorted(group), budget - sum(given.values())
        while open_ and left > 0:
            whole = sum(weights.get(k, 1.0) or 1.0 for k in open_)
            full = [k for k in open_ if offers[k] <= left * (weights.get(k, 1.0) or 1.0) / whole]
            if not full:
                for k in open_:
                    given[k] = int(left * (weights.get(k, 1.0) or 1.0) / whole)
                break
            for k in full:
                given[k] = offers[k]
            left -= sum(offers[k] for k in full)
            open_ = [k for k in open_ if k not in full]
    return given


def leaf_budgets(budget: int, offers: Mapping[Path, int], weights: Mapping[Path, float]) -> dict[Path, int]:
    """Tokens for each leaf.  ``weights`` holds branches by their path from the root; a branch that
    it lacks weighs 1."""
    if set(offers) == {()}:
        return {(): min(budget, offers[()])}
    branches: dict[str, dict[Path, int]] = {}
    for path, offer in offers.items():
        branches.setdefault(path[0], {})[path[1:]] = offer
    given = share_out(budget, {k: sum(v.values()) for k, v in branches.items()}, {k[0]: w for k, w in weights.items() if len(k) == 1})
    out = {}
    for name, below in branches.items():
        inner = {k[1:]: w for k, w in weights.items() if len(k) > 1 and k[0] == name}
        out |= {(name, *path): n for path, n in leaf_budgets(given[name], below, inner).items()}
    return out


def word_count(text_col: str = "text") -> Column:
    """Number of words, the size that the budget counts unless the caller has exact tokens."""
    return F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def sized_leaves(docs: DataFrame, leaf: Mapping[str, Column], tokens: Column | None = None, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, domain, language, source, n_tokens)``: every row's leaf and size.  Null levels form
    branches named ``""``, null sizes count as 0."""
    size = F.coalesce(word_count() if tokens is None else tokens, F.lit(0)).cast("long").alias("n_tokens")
    return docs.select(id_col, *_levels(leaf), size)


def _levels(leaf: Mapping[str, Column]) -> list[Column]:
    return [F.coalesce(leaf[level].cast("string"), F.lit("")).alias(level) for level in LEVELS]


def plan_mixture(sized: DataFrame, budget: int | float, weights: Mapping[Path, float], id_col: str = "doc_id", seed: int = 17, max_epochs: int = 1, block_tokens: int = 20_000_000) -> DataFrame:
    """How much of each leaf to take: ``(domain, language, source, full, cut)``, one row a leaf.

    ``budget`` is a number of tokens, or a share of all tokens if it is a float.  ``full`` epochs
    take every document of the leaf, one more takes those whose place in its shuffle is at most
    ``cut``: the prefix whose size is nearest to the budget.  A leaf is taken ``max_epochs`` times at most.
    ``sized`` is read several times; the tree of leaves must fit the driver.
    """
    found = {tuple(r[:3]): r["n"] for r in sized.groupBy(LEVELS).agg(F.sum("n_tokens").alias("n")).collect()}
    total = sum(found.values())
    goal = leaf_budgets(int(budget * total) if isinstance(budget, float) else budget, {path: n * max_epochs for path, n in found.items()}, weights) if found else {}
    rows = [(*path, *(divmod(goal[path], n) if n else (0, 0))) for path, n in found.items()]
    budgets = sized.sparkSession.createDataFrame(rows, "domain string, language string, source string, full long, rest long")

    # Sums by block of the shuffle find the block in which the last epoch ends; only that block's
    # documents are put in order.  A block has about ``block_tokens`` tokens, however large the leaf.
    # If none of them is taken, the cut is the last place before the block.
    blocks = float(max(1, total // block_tokens))
    ordered = sized.join(_small(budgets, len(rows)), LEVELS).where("rest > 0").withColumn("place", _place(seed, id_col))
    ordered = ordered.withColumn("block", F.floor(F.col("place") / float(1 << 63) * blocks))
    before = Window.partitionBy(LEVELS).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = ordered.groupBy(*LEVELS, "block", "rest").agg(F.sum("n_tokens").alias("n"), F.max("place").alias("top"))
    sums = sums.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).withColumn("edge", F.max("top").over(before))
    last = sums.where("start < rest and start + n >= rest").select(*LEVELS, "block", "start", "edge")
    inside = Window.partitionBy(LEVELS).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    taken = ordered.join(_small(last, len(rows)), [*LEVELS, "block"]).withColumn("sum", F.col("start") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    cuts = taken.groupBy(LEVELS).agg(F.expr("coalesce(max(place) filter (where sum + n_tokens / 2 < rest), max(edge))").alias("cut"))
    return saved(budgets.drop("rest").join(cuts, LEVELS, "left"), "mixing-plan")


def _place(seed: int, id_col: str, full: str = "full") -> Column:
    """A document's place in the shuffle of the epoch after its leaf's full ones."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(full), F.col(id_col)), 1)


def _small(df: DataFrame, rows: int) -> DataFrame:
    """A table of one row a leaf, sent to all executors unless there are very many leaves."""
    return F.broadcast(df) if rows <= 50_000 else df


def with_epochs(rows: DataFrame, plan: DataFrame, leaf: Mapping[str, Column] | None = None, id_col: str = "doc_id", seed: int = 17) -> DataFrame:
    """``rows`` with ``epochs``: how often the planned mixture holds each, 0 if it leaves it out.

    Rows of equal ids in a leaf are taken or left together.  Without ``leaf`` the rows must have the level columns
    themselves.  Nothing is shuffled: a row's leaf and id decide.  Other columns stay as they are; one named ``epochs`` is replaced.
    """
    names = [f"_leaf_{level}" for level in LEVELS]
    own = rows.select("*", *(c.alias(n) for c, n in zip(_levels(leaf or {level: F.col(level) for level in LEVELS}), names)))
    plan = plan.select(*(F.col(level).alias(n) for level, n in zip(LEVELS, names)), F.col("full").alias("_leaf_full"), F.col("cut").alias("_leaf_cut"))
    epochs = F.col("_leaf_full") + F.when(_place(seed, id_col, "_leaf_full") <= F.col("_leaf_cut"), 1).otherwise(0)
    joined = own.join(_small(plan, plan.count()), names, "left").withColumn("epochs", F.coalesce(epochs, F.lit(0)).cast("int"))
    return joined.select(*(c for c in rows.columns if c != "epochs"), "epochs")

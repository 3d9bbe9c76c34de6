"""Exact Jaccard join of documents on word shingles, and the groups that its links form.

Two documents link if their shingle sets have a Jaccard similarity of at least ``PERCENT``.  Shingles
have one order for all documents: those of frequent passages last, else by hash.  Of two linked
documents at least one can miss only a quarter of its shingles in the other, so their prefixes, a
quarter of the set and a little more, must have shingles in common.

* Rare shingles index a prefix one by one.  Few documents share one, so pairs are formed and
  counted there, and only pairs with enough common prefix shingles are compared in full.
* Frequent shingles are indexed by combinations of two.  They reach the prefix only in documents made up
  mostly of frequent passages.  For a combination to be common, the prefix is extended by one
  shingle for each class that combinations are formed in.  Documents that share combinations
  form clusters, which are compared in blocks, so that no pair is ever a row.

All copies of one shingle set are joined first and go through this as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearcast.llm.batches import release, small
from yearcast.llm.components import components
from yearcast.llm.shipping import on_workers
from yearcast.llm.storage import saved
from yearcast.llm.words import WordHasher, mix, windows, word_sets

WORDS = 5
PERCENT = 75
#: A shingle in the prefixes of so many documents is frequent, up to ``MAX_FREQUENT`` of them.
FREQUENT = 30
MAX_FREQUENT = 250_000
#: Classes of frequent shingles, by number of shingles in the set.  Small sets use one class; large ones several,
#: which needs a longer prefix but forms fewer combinations.  Linked sets always share a row.
CLASSES = ((1, 0, 160), (32, 110, 1 << 62))
#: Shingles compared in one block of a cluster, on average.
BLOCK = 400_000


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's five-word runs, A-Z in lower case."""
    for words, _, _ in WordHasher(lower=True).words([(t or "").encode() for t in texts]):
        yield word_sets(words, WORDS)


def allowed_misses(n: int) -> int:
    """How many of ``n`` shingles a linked document can lack at most."""
    return n - -(-n * PERCENT // 100)


def _is_frequent(found: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    if not len(frequent):
        return np.zeros(len(found), bool)
    return frequent[np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)] == found


def signatures(found: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rare shingles of a set's prefix, and the combinations of its frequent ones."""
    often = _is_frequent(found, frequent)
    rare, common, need = found[~often], found[often], allowed_misses(len(found)) + 1
    if len(rare) >= need:
        return rare[:need], np.empty(0, np.uint64)
    out = []
    for classes, low, high in CLASSES:
        if low <= len(found) < high:
            kind, missing, members = mix(common) % np.uint64(classes), need - len(rare), {}
            for shingle, c in zip(common.tolist(), kind.tolist()):
                if missing <= 0:
                    break
                missing -= c in members
                members.setdefault(c, []).append(shingle)
            for group in members.values():
                if len(group) > 1:
                    x = np.array(group, np.uint64)
                    i, j = np.triu_indices(len(x), 1)
                    out.append(mix(x[i] * np.uint64(3) + mix(x[j]) + np.uint64(classes)))
    return rare, np.concatenate(out) if out else np.empty(0, np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    flat = np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)], dtype=np.int32)), pa.array(flat))


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of shingles that many documents share.

    The first count covers every document's prefix.  It misses most of a shared passage, as only the
    passage's smallest hashes are in prefixes, so the second counts all shingles that stand near a
    frequent one.  Which shingles are found only affects speed: any set gives the same links.
    """

    def near(frequent: np.ndarray | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small(batches):
                if frequent is None:
                    rows = [s[: allowed_misses(len(s)) + 1] for s in shingle_sets(batch.column(0).to_pylist())]
                else:
                    rows = [_neighbours(words, frequent) for words, _, _ in WordHasher(lower=True).words([(t or "").encode() for t in batch.column(0).to_pylist()])]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(rows).view(np.int64))], names=["s"])

        return run

    found = np.empty(0, np.uint64)
    for first in (True, False):
        if not first and not len(found):
            break
        counted = docs.mapInArrow(near(None if first else found), "s long").groupBy("s").count().where(F.col("count") >= FREQUENT)
        top = counted.orderBy(F.desc("count"), "s").limit(MAX_FREQUENT).toPandas()["s"].to_numpy(np.int64).view(np.uint64)
        found = np.union1d(found, top)
    return found


def _neighbours(words: np.ndarray, frequent: np.ndarray, reach: int = 24) -> np.ndarray:
    """Distinct shingles at most ``reach`` words from a frequent one."""
    runs = windows(words, WORDS)
    at = np.flatnonzero(_is_frequent(runs, frequent)) if len(runs) else runs
    if not len(at):
        return np.empty(0, np.uint64)
    edge = np.zeros(len(runs) + 1, np.int64)
    np.add.at(edge, np.maximum(at - reach, 0), 1)
    np.add.at(edge, np.minimum(at + reach + 1, len(runs)), -1)
    return np.unique(runs[np.cumsum(edge[:-1]) > 0])


def _indexed(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``(id, n, a, b, rare, combined)``: set size, two halves of the set's fingerprint, signatures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            sets = list(shingle_sets(batch.column(1).to_pylist()))
            prints = np.array([[np.bitwise_xor.reduce(s), mix(s + np.uint64(7)).sum(dtype=np.uint64)] if len(s) else [0, 0] for s in sets], np.uint64).view(np.int64).reshape(-1, 2)
            rare, combined = zip(*(signatures(s, frequent) for s in sets))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]), _lists(rare), _lists(combined)], names=["id", "n", "a", "b", "rare", "combined"])

    return docs.mapInArrow(run, "id long, n long, a long, b long, rare array<long>, combined array<long>")


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(id, shingles)`` of the wanted ids.  Few ids go to all tasks, so that the texts stay where they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(list(shingle_sets(batch.column(1).to_pylist())))], names=["id", "shingles"])

    wanted = F.broadcast(wanted) if wanted.count() <= 2_000_000 else wanted
    return docs.join(wanted, "id", "left_semi").mapInArrow(run, "id long, shingles array<long>")


def near_copy_links(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Members and links: ``(id, n_shingles, leader)`` of every document, where equal sets share
    the leader of smallest id, and ``(a, b)``, enough links between leaders to connect each group."""
    texts = on_workers(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    frequent = frequent_shingles(texts.select("text"))
    index = saved(_indexed(texts, frequent), "shingle-index")
    # Copies are joined by the set's fingerprint; an empty set is joined with nothing.
    leaders = index.where("n > 0").groupBy("n", "a", "b").agg(F.min("id").alias("leader"))
    members = index.select("id", "n", "a", "b").join(leaders, ["n", "a", "b"], "left")
    members = saved(members.select("id", F.col("n").alias("n_shingles"), F.coalesce("leader", "id").alias("leader")), "shingle-members")
    known = members.where("id = leader and n_shingles > 0").select("id", F.col("n_shingles").alias("n")).distinct()

    clusters = _clusters(index, known)
    pairs = _rare_pairs(index, known, clusters)
    sets = saved(_sets_of(texts, pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(clusters.select("id")).distinct()), "shingle-sets").dropDuplicates(["id"])
    return members, saved(_compared(pairs, sets).unionByName(_compared_blocks(clusters.join(known, "id"), sets)).distinct(), "near-copy-links")


def _clusters(index: DataFrame, known: DataFrame) -> DataFrame:
    """``(id, cluster)`` of leaders that share combinations of frequent shingles, directly or through others."""
    rows = index.where(F.size("combined") > 0).join(known, ["id", "n"]).select("id", F.explode("combined").alias("s"))
    rows = saved(rows, "shingle-combinations")
    hubs = rows.groupBy("s").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    edges = rows.join(hubs, "s").where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    return saved(components(edges), "shingle-clusters").select("id", F.col("component").alias("cluster"))


def _rare_pairs(index: DataFrame, known: DataFrame, clusters: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of leaders with enough rare prefix shingles in common to be linked.

    Up to where the first of two prefixes ends, all common shingles are counted; beyond it there
    can be no more than what is left of that document.  Pairs inside a cluster are compared there.
    """
    rows = index.where(F.size("rare") > 0).select("id", "n", F.size("rare").alias("k"), F.explode("rare").alias("s"))
    shared = rows.withColumn("more", F.lag("id").over(Window.partitionBy("s").orderBy("id")).isNotNull() | F.lead("id").over(Window.partitionBy("s").orderBy("id")).isNotNull()).where("more")
    shared = saved(shared.select("id", "n", "k", "s"), "shingle-shared").join(known, ["id", "n"]).join(clusters, "id", "left")
    a, b = (shared.select("s", *(F.col(c).alias(c + x) for c in ("id", "n", "k", "cluster"))) for x in "ab")
    near = (F.col("ida") < F.col("idb")) & (100 * F.least("na", "nb") >= PERCENT * F.greatest("na", "nb")) & ~F.coalesce(F.col("clustera") == F.col("clusterb"), F.lit(False))
    counted = a.join(b, (a["s"] == b["s"]) & near).groupBy("ida", "idb", "na", "nb", "ka", "kb").count()
    most = F.col("count") + F.greatest(F.col("na") - F.col("ka"), F.col("nb") - F.col("kb"))
    linked = (100 + PERCENT) * most >= PERCENT * (F.col("na") + F.col("nb"))
    return saved(counted.where(linked).select(F.col("ida").alias("a"), F.col("idb").alias("b")), "shingle-pairs")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= PERCENT * (F.size("x") + F.size("y") - common)).select("a", "b")


def _compared_blocks(clusters: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that connect each group within the clusters, found block against block."""
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    placed = clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # A block meets itself and every other one: its row goes to each pair of blocks that it is part of.
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least(o, F.col("block")).alias("i"), F.greatest(o, F.col("block")).alias("j")))
    tasks = placed.select("id", "cluster", F.inline(others)).join(sets, "id")

    def links(group: pd.DataFrame) -> pd.DataFrame:
        ids, found = group["id"].to_numpy(), [np.asarray(s, np.int64) for s in group["shingles"]]
        links = pd.DataFrame(connecting_links(ids, found), columns=["a", "b"], dtype="int64")
        release()
        return links

    return tasks.groupBy("cluster", "i", "j").applyInPandas(links, "a long, b long")


def connecting_links(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links among these documents; one is left out if those found before connect its ends already."""
    n = np.array([len(s) for s in sets])
    order = np.argsort(n, kind="stable")
    ids, n, sets = ids[order], n[order], [sets[k] for k in order]
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(n)])
    group, held, out = np.arange(len(ids)), np.zeros(len(values), np.int64), []
    for k in range(len(ids) - 1):
        end = int(np.searchsorted(n, n[k] * 100 // PERCENT, side="right"))
        if end <= k + 1 or (group[k + 1 : end] == group[k]).all():
            continue
        held[codes[starts[k] : starts[k + 1]]] = 1
        common = np.add.reduceat(held[codes[starts[k + 1] : starts[end]]], starts[k + 1 : end] - starts[k + 1])
        held[codes[starts[k] : starts[k + 1]]] = 0
        similar = np.flatnonzero(100 * common >= PERCENT * (n[k] + n[k + 1 : end] - common)) + k + 1
        for j in similar.tolist():
            if group[j] != group[k]:
                group[group == group[j]] = group[k]
                out.append((int(min(ids[k], ids[j])), int(max(ids[k], ids[j]))))
    return out


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_shingles, component_id)`` of every document.

    ``component_id`` is the smallest id that links lead to, the document's own included.  A text of fewer than
    five words is one shingle; null and empty texts have none and are linked with nothing.  Ids must be whole numbers,
    unique and not null.  An empty table gives an empty result; other columns are ignored.
    """
    members, links = near_copy_links(docs, id_col, text_col)
    groups = components(links).withColumnRenamed("id", "leader")
    return members.join(groups, "leader", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "leader").alias("component_id"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those near copies whose group has a document of smaller id."""
    groups = near_copy_groups(docs, id_col, text_col)
    dropped = saved(groups.where(F.col("component_id") < F.col(id_col)).select(id_col), "dropped-copies")
    return docs.join(F.broadcast(dropped) if dropped.count() <= 2_000_000 else dropped, id_col, "left_anti").select(docs.columns)

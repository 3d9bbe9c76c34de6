"""Exact top-k by inner product, with cover trees over queries and data searched together.

The vectors' cells around a bounded number of pivots are the upper level of both trees.  A task
takes one group of queries and a part of one cell, builds the lower levels there and descends both
trees at once.  For a pair of nodes with centres q and c and covering radii r and s no product
exceeds q.c + |q|s + |c|r + rs; the pair is dropped if that is below the worst kth score of
the query node.

The first pass searches each query group in its own cell and thereby fixes a lower bound for its
kth scores.  The second searches only those other cells that could beat it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearcast.llm.shipping import on_workers
from yearcast.llm.storage import saved

#: Rows of a leaf, searched by one matrix product.
LEAF = 256
#: Centres with fewer rows around them than a quarter leaf that a node tries before it takes its rows for scattered.
SPARSE_CENTRES = 16


@dataclass
class Node:
    """Rows of a group within ``radius`` of ``centre``; children cover parts of them."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list["Node"]


def _cover(points: np.ndarray, rows: np.ndarray) -> Node:
    centre = points[rows[0]]
    return Node(rows, centre, float(np.sqrt(((points[rows] - centre) ** 2).sum(1)).max()), [])


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A cover tree: each level's centres lie more than half its parent's radius apart and cover its points.

    Points with few others around them, as most are in many dimensions, share leaves instead of
    forming a node each; a leaf's radius covers them all the same.
    """
    node = _cover(points, np.arange(len(points)) if rows is None else rows)
    if len(node.rows) > LEAF and node.radius > 0:
        left, scattered = node.rows, []
        while len(left) and len(scattered) < SPARSE_CENTRES:
            near = ((points[left] - points[left[0]]) ** 2).sum(1) <= (node.radius / 2) ** 2
            if near.sum() < LEAF // 4:
                scattered.append(left[near])
            else:
                node.children.append(cover_tree(points, left[near]))
            left = left[~near]
        rest = np.concatenate([*scattered, left])
        node.children += [_cover(points, rest[k : k + LEAF]) for k in range(0, len(rest), LEAF)]
    return node


class Search:
    """The k best rows of ``data`` for each query; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int, worst: np.ndarray):
        self.queries, self.query_ids, self.data, self.ids, self.k = queries, query_ids, data, ids, k
        self.worst = worst.astype(float)  # each query's known kth score, from below
        self.best: list[list[tuple[int, int]]] = [[] for _ in queries]
        # Sums of products below 2^53 are exact in floating point, and much faster.
        large = float(np.abs(queries).max(initial=0)) * float(np.abs(data).max(initial=0)) * max(1, queries.shape[1])
        kind = np.float64 if large < 2**53 else np.int64 if large < 2**63 else object
        self.q, self.d = queries.astype(kind), data.astype(kind)

    def run(self) -> list[list[tuple[int, int]]]:
        if len(self.queries) and len(self.data):
            self.descend(cover_tree(self.queries.astype(float)), cover_tree(self.data.astype(float)))
        return self.best

    def bound(self, a: Node, b: Node) -> float:
        p, q = float(np.linalg.norm(a.centre)), float(np.linalg.norm(b.centre))
        top = float(a.centre @ b.centre) + p * b.radius + q * a.radius + a.radius * b.radius
        return top + 1e-9 * (p + a.radius) * (q + b.radius) + 1e-6  # rounding never prunes

    def descend(self, a: Node, b: Node) -> None:
        if self.bound(a, b) < self.worst[a.rows].min():
            return
        if not a.children and not b.children:
            return self.compare(a.rows, b.rows)
        if a.children and (a.radius >= b.radius or not b.children):
            for child in a.children:
                self.descend(child, b)
        else:
            for child in sorted(b.children, key=lambda c: -self.bound(a, c)):
                self.descend(a, child)

    def compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        for start in range(LEAF, len(rows), LEAF):  # a leaf of equal vectors may be large
            self.compare(queries, rows[start : start + LEAF])
        rows = rows[:LEAF]
        scores = self.q[queries] @ self.d[rows].T
        for i, own in zip(queries.tolist(), scores):
            keep = np.flatnonzero((own >= self.worst[i]) & (self.ids[rows] != self.query_ids[i]))
            if len(keep) > self.k:
                keep = keep[own[keep] >= np.sort(own[keep])[-self.k]]
            if len(keep):
                found = self.best[i] + [(-int(own[j]), int(self.ids[rows[j]])) for j in keep]
                self.best[i] = sorted(found)[: self.k]
                if len(self.best[i]) == self.k:
                    self.worst[i] = max(self.worst[i], -self.best[i][-1][0])


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.int64)


def top_k(vectors: DataFrame, is_query, k: int = 10, max_pivots: int = 64, part_rows: int = 20_000, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``(query_id, rank, id_col, score)``: each query's ``k`` largest inner products over all other rows.

    ``is_query`` is a condition on the rows; ``vector_col`` holds arrays of longs.  Ties go to the smaller id.
    Null vectors and vectors holding nulls take no part; vectors of different lengths raise a ``ValueError``.  At most
    ``max_pivots`` vectors, those with the smallest hashes of their ids, become pivots; they only decide how the
    work is divided, not what is found.  Ids must be unique.
    """
    rows = vectors.where(F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull())).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    pivots = [r["v"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(max_pivots).collect()]
    width = len(pivots[0]) if pivots else 0
    if others := rows.where(F.size("v") != width).count():
        raise ValueError(f"{others} vectors have another length than {width}")
    centres = np.array(pivots or [[]], dtype=float)

    def place(v: pd.Series) -> pd.DataFrame:
        points = np.array(v.tolist(), dtype=float).reshape(len(v), width)
        away = np.sqrt(np.maximum(0, ((points[:, None, :] - centres[None]) ** 2).sum(2))) if len(v) else np.zeros((0, len(centres)))
        cell = away.argmin(1) if len(v) else np.zeros(0, int)
        return pd.DataFrame({"cell": cell.astype("int32"), "away": away[np.arange(len(v)), cell]})

    def in_small_steps(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for v in batches:
            for start in range(0, max(1, len(v)), 1000):
                yield place(v.iloc[start : start + 1000])

    put = F.pandas_udf(in_small_steps, "cell int, away double")
    placed = on_workers(rows).withColumn("p", put("v")).select("id", "v", "is_query", "p.cell", "p.away")
    placed = saved(placed, "vector-cells")
    cells = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius"), F.count_if("is_query").alias("queries"), F.max(F.when(F.col("is_query"), F.col("away"))).alias("reach")).collect()}
    parts = {c: -(-r["n"] // part_rows) for c, r in cells.items()}
    asking = [c for c, r in cells.items() if r["queries"]]
    groups = max(1, -(-sum(r["queries"] for r in cells.values()) // 2000))

    def search(allowed: list[tuple[int, int]], bounds: DataFrame | None) -> DataFrame:
        """Search data cells for the queries of other cells, by pairs of (query cell, data cell)."""
        pairs = F.broadcast(spark.createDataFrame([(q, d, p) for q, d in allowed for p in range(parts[d])], "q int, d int, p int"))
        asked = placed.where("is_query")
        asked = asked.withColumn("worst", F.lit(float("-inf"))) if bounds is None else asked.join(bounds, "id", "left").fillna(float("-inf"), ["worst"])
        asked = asked.withColumn("g", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumnRenamed("cell", "q").join(pairs, "q")
        data = placed.withColumnRenamed("cell", "d").withColumn("p", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 20)).cast("int"))
        count = F.create_map(*(F.lit(x) for item in ({0: 1} | parts).items() for x in item))
        data = data.withColumn("p", F.col("p") % count[F.col("d")]).join(pairs.select("d", "p").distinct(), ["d", "p"]).withColumn("g", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        key = ["g", "d", "p"]

        def both(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
            if not len(a) or not len(b):
                return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
            best = Search(_matrix(a["v"]), a["id"].to_numpy(), _matrix(b["w"]), b["other"].to_numpy(), k, a["worst"].to_numpy()).run()
            return pd.DataFrame([(q, i, -s) for q, found in zip(a["id"], best) for s, i in found], columns=["query_id", "id", "score"]).astype("int64")

        asked, data = asked.select(*key, "id", "v", "worst"), data.select(*key, F.col("id").alias("other"), F.col("v").alias("w"))
        return asked.groupBy(key).cogroup(data.groupBy(key)).applyInPandas(both, "query_id long, id long, score long")

    spark = vectors.sparkSession
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    own = saved(search([(c, c) for c in asking], None).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "vectors-own-cell")
    worst = own.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("worst"))
    least = {r["cell"]: r["worst"] for r in placed.where("is_query").join(worst, "id", "left").groupBy("cell").agg(F.min(F.coalesce("worst", F.lit(float("-inf")))).alias("worst")).collect()}

    def may_hold(q: int, d: int) -> bool:
        a, b = np.linalg.norm(centres[q]), np.linalg.norm(centres[d])
        r, s = cells[q]["reach"], cells[d]["radius"]
        return q != d and (centres[q] @ centres[d] + a * s + b * r + r * s) * (1 + 1e-9) + 1e-6 + 1e-9 * a * b >= least[q]

    rest = search([(q, d) for q in asking for d in cells if may_hold(q, d)], worst)
    found = own.select("query_id", "id", "score").unionByName(rest).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")

"""Shards of near-equal size from a k-d tree over document metadata.

All documents start in one node.  A node that must still become several shards is split at the
weighted median of its widest metadata dimension, the weights being bytes, until every node is one
shard.  Medians come from distributed histograms: each pass sums bytes by bin for all nodes at once
and the next pass looks only into the bin that holds the median.

Rows with equal texts form one unit and stay together.  The few units that weigh a noticeable part
of a shard are placed first, and the medians leave room for them; a unit larger than a shard is
dealt out by document id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from yearcast.llm.storage import saved

_SPAN = 1 << 20
_BINS = 2048
_UNIT = ["_crc", "_hash", "_size", "_part"]


@dataclass
class _Node:
    """Shards ``first`` to ``last - 1``, to be divided by the order of ``dim``."""

    first: int
    last: int
    dim: str = ""
    want: float = 0.0
    low: int = 0
    high: int = 0
    below: int = 0
    cut: int | None = None


    @property
    def middle(self) -> int:
        return (self.first + self.last) // 2


def category(column: Column) -> Column:
    """A category as a place on a dimension: equal values together, their order arbitrary."""
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % _SPAN


def magnitude(column: Column) -> Column:
    """A positive size as a place on a dimension, by its logarithm."""
    return (F.log2(F.greatest(column, F.lit(1)).cast("double")) * (_SPAN / 64)).cast("long")


def kd_shards(docs: DataFrame, n_shards: int | None = None, target_bytes: int | None = None, dims: dict[str, Column] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, size, text_crc32, shard, slot)`` for every row of ``docs``.

    Give the number of shards, or the bytes that a shard should reach.  ``size`` is the text's
    UTF-8 bytes plus one, a null text counting as empty; ``slot`` numbers a shard's rows from 0
    without gaps.  ``dims`` are the metadata dimensions, whole numbers from 0 to 2^20 as ``category`` and
    ``magnitude`` make them; by default language, source and length.  An empty table gives an empty
    result; repeated rows, null ids and other columns are fine.
    """
    dims = dims or {"lang": category(F.col("lang")), "source": category(F.col("source")), "length": magnitude(F.octet_length(text_col) + 1)}
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(
        docs.select(
            F.col(id_col).alias("_id"), (F.octet_length(text) + 1).cast("long").alias("_size"), F.crc32(text.cast("binary")).alias("_crc"), F.xxhash64(text).alias("_hash"),
            *(F.coalesce(c, F.lit(0)).cast("long").alias(f"_d_{name}") for name, c in dims.items()),
        ),
        "shard-rows",
    )
    total, count = rows.agg(F.sum("_size"), F.count("*")).first()
    total = total or 0
    n = n_shards or max(1, math.ceil(total / target_bytes))
    share = max(1, total / n)

    units = rows.groupBy("_crc", "_hash", "_size").agg(F.sum("_size").alias("_bytes"), *(F.min(f"_d_{d}").alias(f"_d_{d}") for d in dims))
    units = saved(units, "shard-units")
    heavy = units.where(F.col("_bytes") > share / 16).select("_crc", "_hash", "_size", "_bytes").orderBy(F.desc("_bytes"), "_crc", "_hash").collect()  # at most 16 a shard
    filled, placed = [0.0] * n, []
    for crc, key, size, weight in heavy:
        parts = 1 if weight <= share else math.ceil(4 * weight / share)
        for part in range(parts):
            shard = filled.index(min(filled))
            filled[shard] += weight / parts
            placed.append((crc, key, size, part, parts, shard))
    spark = docs.sparkSession
    schema = "_crc long, _hash long, _size long, _part int, _parts int, _fixed int"
    fixed = spark.createDataFrame(placed, schema)
    light = units.join(F.broadcast(fixed.select("_crc", "_hash", "_size").distinct()), ["_crc", "_hash", "_size"], "left_anti")
    tree = _split(light, [f"_d_{d}" for d in dims], n, share, filled)

    parts = F.broadcast(fixed.select("_crc", "_hash", "_size", "_parts").distinct())
    own = rows.join(parts, ["_crc", "_hash", "_size"], "left").withColumn("_part", F.when(F.col("_parts").isNotNull(), F.pmod(F.xxhash64("_id"), F.col("_parts")).cast("int")).otherwise(0))
    where = tree.select("_crc", "_hash", "_size", "_shard")
    heavy_rows = own.where("_parts is not null").join(F.broadcast(fixed.drop("_parts")), _UNIT).withColumnRenamed("_fixed", "_shard")
    light_rows = own.where("_parts is null").join(where, ["_crc", "_hash", "_size"])
    columns = ["_id", "_size", "_crc", "_shard"]
    sharded = heavy_rows.select(columns).unionByName(light_rows.select(columns))
    return _numbered(saved(sharded, "shards"), max(1, count // (n * 50_000))).select(
        F.col("_id").alias(id_col), F.col("_size").alias("size"), F.col("_crc").alias("text_crc32"), F.col("_shard").alias("shard"), F.col("_slot").alias("slot")
    )


def _order(dim: str) -> Column:
    """A unit's place in a dimension's order: its value, then its text's hash."""
    return F.shiftleft(F.col(dim), 40) + F.shiftrightunsigned(F.col("_hash"), 24)


def _split(units: DataFrame, dims: list[str], n: int, share: float, filled: list[float]) -> DataFrame:
    """``units`` with ``_shard``; the tree's cuts are kept on the driver, one for each shard."""
    room = [max(0.0, share - f) for f in filled]
    shard: Column = F.lit(0)
    nodes = [_Node(0, n)]
    while any(node.last - node.first > 1 for node in nodes):
        placed = units.withColumn("_node", shard)
        ranges = {r["_node"]: r for r in placed.groupBy("_node").agg(F.sum("_bytes").alias("b"), *(F.min(d).alias(f"low{d}") for d in dims), *(F.max(d).alias(f"high{d}") for d in dims)).collect()}
        open_nodes = []
        for node in nodes:
            if node.last - node.first == 1:
                continue
            r = ranges.get(node.first)
            if r is None:
                node.cut, node.dim = 0, dims[0]
                continue
            node.dim = max(dims, key=lambda d: r[f"high{d}"] - r[f"low{d}"])
            free = sum(room[node.first : node.last]) or 1
            node.want = r["b"] * sum(room[node.first : node.middle]) / free
            node.low, node.high = r[f"low{node.dim}"] << 40, (r[f"high{node.dim}"] + 1) << 40
            open_nodes.append(node)
        while open_nodes:
            open_nodes = _narrow(placed, open_nodes)
        step: Column = shard
        for node in nodes:
            if node.last - node.first > 1:
                step = F.when((shard == node.first) & (_order(node.dim) >= node.cut), node.middle).otherwise(step)
        # The tree so far is fixed in a table, so each level's expression stays small.
        units, shard = saved(units.withColumn("_shard", step), "shard-level"), F.col("_shard")
        nodes = [part for node in nodes for part in ([_Node(node.first, node.middle), _Node(node.middle, node.last)] if node.last - node.first > 1 else [node])]
    return units.withColumn("_shard", shard.cast("int"))


def _narrow(placed: DataFrame, nodes: list[_Node]) -> list[_Node]:
    """Look once more into each node's range around its median; the nodes that need another look."""
    order, width = F.lit(None).cast("long"), F.lit(1).cast("long")
    low = F.lit(0).cast("long")
    for node in nodes:
        here = F.col("_node") == node.first
        order = F.when(here, _order(node.dim)).otherwise(order)
        low = F.when(here, F.lit(node.low)).otherwise(low)
        width = F.when(here, F.lit(max(1, -(-(node.high - node.low) // _BINS)))).otherwise(width)
    binned = placed.select("_node", "_bytes", order.alias("o"), F.floor((order - low) / width).alias("bin"))
    bins: dict[int, list] = {}
    for r in binned.where(F.col("bin").between(0, _BINS - 1)).groupBy("_node", "bin").agg(F.sum("_bytes").alias("b"), F.min("o").alias("low"), F.max("o").alias("high")).collect():
        bins.setdefault(r["_node"], []).append(r)
    again = []
    for node in nodes:
        node.cut = node.high
        for r in sorted(bins.get(node.first, []), key=lambda r: r["bin"]):
            if node.below + r["b"] >= node.want:
                if r["low"] == r["high"]:  # one unit: it goes to the side that brings the halves nearer
                    node.cut = r["low"] + (node.want - node.below > r["b"] / 2)
                else:
                    node.low, node.high = r["low"], r["high"] + 1
                    again.append(node)
                break
            node.below += r["b"]
    return again


def _numbered(rows: DataFrame, blocks: int) -> DataFrame:
    """Rows with ``_slot``, counted from 0 in each shard.  Every shard is numbered in blocks, each
    starting after the rows of those before it, so no task has to hold a whole shard."""
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("_id", "_crc"), F.lit(blocks)).cast("int"))
    before = Window.partitionBy("_shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_shard", "_block").count().select("_shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_shard", "_block").orderBy("_id", "_crc"))
    return rows.withColumn("_place", place).join(starts, ["_shard", "_block"]).withColumn("_slot", F.col("_start") + F.col("_place") - 1)

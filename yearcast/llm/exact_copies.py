"""Exact copies of texts, found without ever bringing all copies of a text together.

Copies are combined in three steps, each of which compares whole texts:

1. every task combines the copies among its own rows,
2. what the tasks found is dealt by text and by a salt that depends on the task, so the winners of a
   text with copies everywhere go to many tasks,
3. the few winners of the salts are combined to one per text.

What remains is a row of digest, winner and size for each text.  Documents find their row by digest alone, since
step 3 has shown which digests stand for one text; should two texts ever share a digest, their documents are told
apart by text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.llm.columns import ascii_lower
from yearcast.llm.storage import saved

#: A text with more than this part of all rows is looked up in a table that every task holds.  There can't be
#: more such texts than this number.
HOT_PARTS = 10_000


def sha256(text: Column) -> Column:
    """Lowercase hex digest of the text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def copy_groups(texts: DataFrame, salts: int = 64) -> DataFrame:
    """``(digest, keep_id, group_size)``, a row for each different text of ``(id, text, digest)``."""
    found = texts.withColumn("salt", F.spark_partition_id() % salts)
    salted = found.groupBy("digest", "text", "salt").agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n"))
    return salted.groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size")).drop("text")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", normalise: Callable[[Column], Column] = ascii_lower, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``(id_col, keep_id, group_size, kept, digest)`` of every row.

    Texts are equal if they are identical after ``normalise``; a null text counts as empty.  The row of
    largest id stays.  Rows that share both id and text stay or go together, and a row without an id stays only if none
    of its copies has one.  An empty table gives an empty result; other columns are ignored.
    """
    text = normalise(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("digest", digest(F.col("text")))
    groups = saved(copy_groups(texts), "copy-groups")
    totals = groups.agg(F.sum("group_size"), F.count(F.lit(1)), F.count_distinct("digest")).first()
    shared = totals[1] != totals[2]

    # Most texts have one row, which needs no look-up: it finds nothing and keeps itself.
    repeated = groups.where("group_size > 1")
    rows = texts.select("id", "digest")
    if shared:
        unclear = F.broadcast(saved(groups.groupBy("digest").count().where("count > 1").select("digest"), "shared-digests"))
        repeated, rows = repeated.join(unclear, "digest", "left_anti"), rows.join(unclear, "digest", "left_anti")
    hot = F.col("group_size") * HOT_PARTS > (totals[0] or 0)
    often = repeated.where(hot).select("digest", F.struct("keep_id", "group_size").alias("often"))
    seldom = repeated.where(~hot).select(F.col("digest").alias("key"), F.struct("keep_id", "group_size").alias("seldom"))
    # Rows that were found in the first table get keys of their own, so they spread over all tasks of the second join.
    rows = rows.join(F.broadcast(often), "digest", "left").withColumn("key", F.when(F.col("often").isNull(), F.col("digest")).otherwise(F.concat(F.lit("\0"), F.hash("id").cast("string"))))
    group = F.coalesce("often", "seldom", F.struct(F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")))
    found = rows.join(seldom, "key", "left").select("id", group.alias("group"), "digest").select("id", "group.*", "digest")
    if shared:
        found = found.unionByName(_by_text(texts.join(unclear, "digest", "left_semi"), groups.join(unclear, "digest", "left_semi")))
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def _by_text(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """The groups of documents whose digests stand for several texts: a group's text is that of its winner."""
    winners = texts.join(groups, "digest").where(F.col("id").eqNullSafe(F.col("keep_id"))).select("digest", "text", "keep_id", "group_size").distinct()
    return texts.join(winners, ["digest", "text"]).select("id", "keep_id", "group_size", "digest")

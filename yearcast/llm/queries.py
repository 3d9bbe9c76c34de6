"""The corpus jobs over a folder of tables, each with the parameters it runs with in production.

Every function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet`` and ``embeddings.parquet``, and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearcast.llm import bpe, exact_copies, html_text, license_scan, mixing, ngram_join, quality, sharding, token_counts, top_k, url_filter, whitening
from yearcast.llm.columns import finite_vector
from yearcast.llm.storage import saved


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: The context, in tokens, that documents are cut to.
CONTEXT = 2048


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and exact tokens of every document, whether it exceeds the context, and how many of its characters fit into it."""
    counts = token_counts.token_counts(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT).alias("over_limit"),
                         token_counts.longest_prefix(CONTEXT).cast("long").alias("chars_in_limit"))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    round_trip = bpe.decode_ids(bpe.encode_texts(_table(spark, data_dir, "documents"), path), path)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return round_trip.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    judged = quality.quality_rules(docs, quality.language_references(docs))
    return judged.select("doc_id", "quality.*")


#: Shares of the mixture by branch: document form, then language; sources weigh alike.
MIXTURE_WEIGHTS = {("article",): 0.5, ("long",): 0.4, ("note",): 0.1} | {(form, lang): w for form in ("article", "long", "note") for lang, w in (("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15))}


def mixture_leaf() -> dict[str, Column]:
    """A document's branch: its form by length (the domain level), its language, its source."""
    n = F.length("text")
    return {"domain": F.when(n >= 5000, "long").when(n >= 1000, "article").otherwise("note"), "language": F.col("lang"), "source": F.col("source")}


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mixture of half the corpus's words, at the target weights, holds each document."""
    sized = saved(mixing.sized_leaves(_table(spark, data_dir, "documents"), mixture_leaf()), "mixing-sizes")
    plan = mixing.plan_mixture(sized, 0.5, MIXTURE_WEIGHTS, max_epochs=2)
    return mixing.with_epochs(sized, plan)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    shards = sharding.kd_shards(_table(spark, data_dir, "documents"), n_shards=8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


#: Rules for page urls: verdict, then host and path; the longest that fits decides.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page allowed or blocked, by the url rules or else by its host's link neighbourhood."""
    return url_filter.judge_pages(_table(spark, data_dir, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence that a document carries a notice of."""
    return license_scan.find_notices(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten rows of highest inner product for every hundredth embedding, in 1/1024 steps."""
    vectors = _table(spark, data_dir, "embeddings").where(finite_vector("embedding"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    return top_k.top_k(vectors.select("vec_id", steps.alias("vector")), F.col("vec_id") % 100 == 0).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return html_text.main_texts(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies: Jaccard 0.75 or more on five-word shingles."""
    return ngram_join.near_copy_groups(_table(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding, in 1/256 steps, along the four directions of largest variance, each scaled to variance one.

    ``deviation`` is the squared distance from the mean in exact whole numbers: that of n times the vector from the sum.
    """
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = _table(spark, data_dir, "embeddings").where(finite_vector("embedding")).select("vec_id", steps.alias("vector"))
    model = whitening.fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    away = F.zip_with("vector", F.array(*(F.lit(int(t)) for t in model.total)), lambda x, t: (model.n * x - t) * (model.n * x - t))
    explained = F.array(*(F.lit(float(v / model.whole_variance) if model.whole_variance else None).cast("double") for v in model.variances))
    placed = vectors.select("vec_id", F.aggregate(away, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"), F.posexplode(whitening.whitened(F.col("vector"), model)).alias("k", "whitened"))
    return placed.select("vec_id", (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", F.get(explained, F.col("k")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one of its exact copies that stays, A-Z and a-z being equal."""
    return exact_copies.exact_copies(_table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")

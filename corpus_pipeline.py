"""From raw documents to token ids: quality rules, near copies, target mixture, encoding.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage before it kept.  Every
stage but the last returns the columns of ``documents``; the last returns each document's token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearcast.llm import bpe, mixing, ngram_join, quality
from yearcast.llm.queries import MIXTURE_WEIGHTS, mixture_leaf, tokenizer_file
from yearcast.llm.storage import saved


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, judged against their languages' usual text."""
    return quality.quality_filter(docs, quality.language_references(docs))


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one of smallest id, of each group of near copies."""
    return ngram_join.drop_copies(docs)


def keep_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of a mixture of half the words at the target weights, each at most once."""
    sized = saved(mixing.sized_leaves(docs, mixture_leaf()), "mixing-sizes")
    plan = mixing.plan_mixture(sized, 0.5, MIXTURE_WEIGHTS)
    return mixing.with_epochs(docs, plan, mixture_leaf()).where("epochs > 0").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every remaining document."""
    return bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_copies),
    ("mixing sources to target weights", keep_mixture),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline-{STAGES.index((name, stage)) + 1}")
    return docs

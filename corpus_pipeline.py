"""Prepare a document corpus for language-model training.

Five stages, each a function of (spark, documents, data folder): drop texts of
low quality, keep one document of every near-duplicate group, drop documents
that contain benchmark items, mask personal data, and encode the texts as
SentencePiece tokens.  Every stage but the last returns the columns of
``documents``; ``run`` writes each stage's result and starts the next from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import decontaminate, personal_data, quality, sentencepieces, simhash
from courtside.llm.common import read_table
from courtside.session import saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text the labelled examples suggest to be good.  Null texts are judged as empty."""
    model = quality.learn(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.CUTOFF)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; repeated rows of it count once.

    Rows that share an id are one document: it stays if any of them is the first of
    its group.  Rows without an id stay, as nothing names the one to drop.
    """
    groups = simhash.near_duplicates(docs)
    dropped = (groups.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("first"))
               .where("not first").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns).distinct()


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item.  Null and empty texts contain none and stay, repeated rows too."""
    return decontaminate.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data masked and ``n_chars`` brought up to date.

    Null texts stay null and keep their ``n_chars``.
    """
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: ``doc_id, ids, n_ids``.  Null and empty texts have none, repeated rows are kept."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepieces.tokenized(docs, sentencepieces.load_vocabulary(model))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("SentencePiece encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

"""Turns raw documents into a training corpus, stage by stage.

Toxic documents go first, then exact and near copies, then whatever gives benchmark items away;
what is left is mixed to the source weights. Every stage but the last returns the columns it was
given. Stages talk through Parquet files, so a stopped run loses at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldvalue.llm import decontamination, exact_dedup, mixing, simhash, toxicity
from fieldvalue.llm.common import table
from fieldvalue.session import fresh_path


def without_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that the model of the labelled ones calls toxic."""
    return toxicity.drop_toxic(docs, toxicity.corpus_model(docs, table(spark, base, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps the document with the smallest id of those with equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group that fingerprints of four-word shingles link within four bits."""
    return simhash.drop_near_copies(docs, shingle_words=4, max_bits=4)


def without_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that hold benchmark items."""
    return decontamination.drop_leaks(docs, table(spark, base, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Draws documents to the sources' weights; a row for each use, with its shard and place there."""
    return mixing.mix(docs, mixing.SOURCE_WEIGHTS, share=mixing.MIX_SHARE, max_repeats=mixing.MAX_REPEATS)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_leaks),
    ("mixing", mixed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The mixed corpus made from the documents in `base`."""
    docs, folder = table(spark, base, "documents"), fresh_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""The corpus pipeline: from raw documents to clean, distinct, tokenised ones."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aqualake.llm import bpe, decontaminate, exact, simhash, toxicity
from aqualake.llm.texts import stored, table


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, doesn't reject."""
    score = toxicity.scorer(spark, toxicity.fit(docs, table(spark, root, "labels")))
    return docs.where(score("text") < 0.5)


def remove_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return exact.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.drop_contaminated(docs, table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their token ids, little-endian unsigned 32-bit integers, as ``token_ids``."""
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return docs.withColumn("token_ids", bpe.encoder(spark, ranks)("text"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies the stages to the documents in ``root``; each stage's result is stored before the next reads it."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name}")
    return docs

"""From raw documents to packed training sequences.

Each stage takes what the stage before kept, written as Parquet, and returns
the documents that go on, with their columns; the last returns the packed
pieces. Stages can be run and rerun one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotlens.llm import language, minhash, mixing, packing, toxicity
from slotlens.llm.storage import saved, small_batches
from slotlens.llm.words import vocabulary_file


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with any letter; those in a language never learned stay, taken for the learned one most like it."""
    small_batches(spark)
    return language.keep_known_languages(docs)


def civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity chain, fitted on the folder's labels, does not flag."""
    small_batches(spark)
    return toxicity.keep_civil(spark, docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    small_batches(spark)
    return minhash.keep_one_of_each(spark, docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's share asks for, in training order."""
    return mixing.mixed_documents(spark, docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece's place in sequences of 4096 tokens."""
    small_batches(spark)
    return packing.pack_documents(spark, docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("known languages", known_languages),
    ("not toxic", civil),
    ("no near-duplicates", distinct),
    ("mixed by source", mixed),
    ("packed", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

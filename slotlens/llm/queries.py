"""One job per operator: read its table from a folder of Parquet tables, apply it to all rows, return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotlens.llm import embeddings, language, minhash, mixing, packing, quality, scoring, token_files, toxicity, urls
from slotlens.llm.storage import fresh_path
from slotlens.llm.words import vocabulary_file

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, in training order."""
    return mixing.mix_report(spark, _table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under word frequencies and under the attention model."""
    return scoring.score_documents(spark, _table(spark, folder, "documents"), vocabulary_file(PIECE_VOCABULARY))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, tokenizer measures and verdict of the quality rules for every document."""
    docs = _table(spark, folder, "documents")
    return quality.judge_quality(spark, docs, vocabulary_file(PIECE_VOCABULARY), vocabulary_file(WORD_VOCABULARY))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to, and which one is kept."""
    return minhash.near_duplicates(spark, _table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_languages(_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, then read every document's place and checksum back from them."""
    path = fresh_path(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), vocabulary_file(WORD_VOCABULARY), path)
    return token_files.read_documents(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which training sequence every piece of every document goes to, and where in it."""
    return packing.pack_documents(spark, _table(spark, folder, "documents"), vocabulary_file(WORD_VOCABULARY))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of every embedding."""
    return embeddings.near_vectors(spark, _table(spark, folder, "embeddings"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity verdict and category probabilities of every document."""
    return toxicity.score_toxicity(spark, _table(spark, folder, "documents"), _table(spark, folder, "labels"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL filter keeps every page, by a written rule or by mined ones."""
    return urls.filter_urls(spark, _table(spark, folder, "pages"))

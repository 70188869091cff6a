"""The corpus operators with production settings over the tables of a folder.

Every function takes the session and a folder that holds ``documents.parquet``
and the other tables named in it, and returns one row per document (or piece,
or pair), ready to be joined back by ``doc_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.collocations import collocations
from carelake.llm.decontamination import benchmark_leaks
from carelake.llm.line_dedup import drop_repeated_lines
from carelake.llm.line_quality import line_quality_scores
from carelake.llm.near_duplicates import near_duplicates
from carelake.llm.packing import pack_documents
from carelake.llm.repeated_text import drop_repeated_text
from carelake.llm.rule_outliers import rule_outliers
from carelake.llm.sharding import shard_by_bytes
from carelake.llm.similar_vectors import most_similar, whole_numbers
from carelake.llm.tables import fold
from carelake.llm.toxicity import toxicity_scores

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _with_verdict(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    return rule_outliers(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from its lines."""
    return _with_verdict(line_quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels")),
                         QUALITY_THRESHOLD)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document piece in 2048-token training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_table(spark, folder, "documents"), vocabulary)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes."""
    return shard_by_bytes(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return _with_verdict(toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels")),
                         TOXICITY_THRESHOLD)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that shares a passage with a benchmark item, and where."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document remains without repeated 200-byte strings."""
    return drop_repeated_text(_table(spark, folder, "documents")).drop("kept")


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without runs of lines that the corpus repeats."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents).select("doc_id", "removed_lines", "text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, over 4-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), words=4, percent=80)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of two or three words of every language."""
    return collocations(_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector, over components in 256ths."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", whole_numbers("embedding", 256).alias("vector"))
    return most_similar(vectors, F.col("vec_id") % 50 == 0, k=5)

"""Intermediate tables and bounded samples shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.sources.io import workspace_dir

# Labelled rows whose checksum leaves remainder 0 are never learned from.
FOLDS = 5


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to the shared workspace and reads it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no recomputation of what came before."""
    path = f"{workspace_dir(df.sparkSession)}/carelake/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column) -> Column:
    """Stable fold number of a document, from 0 to ``FOLDS - 1``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def hashed_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """The ``max_rows`` rows with the smallest hashes of ``key``, all if there are
    fewer. Rows far above the last hash needed are dropped where they lie, so
    what is sorted stays near ``max_rows`` on any number of partitions."""
    n, place = df.count(), F.xxhash64(key)
    share = (1.2 * max_rows + 1000) / max(n, 1)
    if share < 1:
        df = df.where(place < int(2**64 * share) - 2**63)
    return df.orderBy(place, key).limit(max_rows)


def labelled(labels: DataFrame, label: str) -> DataFrame:
    """All labelled ids outside the held-out fold, as columns doc_id and label (0 or 1)."""
    return (labels
            .where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)
                   & (fold(F.col("doc_id")) != 0))
            .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))


def labelled_sample(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled ids outside the held-out fold, chosen by a
    hash of the id, as columns doc_id, label (0 or 1) and fold."""
    return hashed_sample(labelled(labels, label), "doc_id", max_rows).withColumn("fold", fold(F.col("doc_id")))


def numbered(df: DataFrame, key: str, order: list[str], name: str, tiles: int = 256) -> DataFrame:
    """Adds ``name``: a gapless number from 0 within each value of ``key``.

    Rows of one key are first dealt over ``tiles`` by a hash of ``order`` and
    numbered there, so a key that holds most rows keeps no single task busy;
    the sizes of the tiles before it give each tile its first number."""
    tiled = df.withColumn("_tile", F.pmod(F.xxhash64(*order), F.lit(tiles)))
    before = Window.partitionBy(key).orderBy("_tile").rowsBetween(Window.unboundedPreceding, -1)
    base = (tiled.groupBy(key, "_tile").agg(F.count(F.lit(1)).alias("_rows"))
            .select(key, "_tile", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base")))
    within = F.row_number().over(Window.partitionBy(key, "_tile").orderBy(*order))
    return (tiled.withColumn("_within", within).join(base, [key, "_tile"])
            .withColumn(name, (F.col("_base") + F.col("_within") - 1).cast("long"))
            .drop("_tile", "_within", "_base"))

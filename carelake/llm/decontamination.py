"""Finds benchmark passages in training documents, small changes included.

Spaced seeds hash a few words of a window and ignore the rest, so a changed
word goes unnoticed where the mask has a gap. The two masks used here together
hit every window of 13 words with at most two changed ones. Seeds of benchmark
and documents are joined, and each hit fixes how the two texts lie against each
other; the words around it are then compared one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.tables import stored

MASKS = ("11101011", "110100111")
WINDOW, LEAST_EQUAL = 13, 11
# Benchmark seeds that are broadcast at once; a larger benchmark takes more passes.
SEEDS_AT_ONCE = 500_000

_USED = sorted({i for mask in MASKS for i, c in enumerate(mask) if c == "1"})


def _tokens(text: Column) -> Column:
    """Hashes of the lower-case words (letters and digits) of a text."""
    return F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame, *key: str) -> DataFrame:
    """``key``, pos and seed for every mask at every word of ``texts`` (key, tokens)."""
    n = F.size("tokens")
    shifted = [(F.slice("tokens", i + 1, n) if i else F.col("tokens")).alias(f"t{i}") for i in _USED]
    rows = texts.select(*key, F.posexplode(F.arrays_zip(*shifted)).alias("pos", "at"))
    inside = F.col(f"at.t{_USED[-1]}").isNotNull()  # the last word of the longest mask
    shorter = F.col(f"at.t{len(MASKS[0]) - 1}").isNotNull()
    hashes = [F.when(ok, F.xxhash64(F.lit(k), *(F.col(f"at.t{i}") for i, c in enumerate(mask) if c == "1")))
              for k, (mask, ok) in enumerate(zip(MASKS, (shorter, inside), strict=True))]
    return rows.select(*key, "pos", F.explode(F.array(*hashes)).alias("seed")).where("seed IS NOT NULL")


def _shared_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, _text (a hash of the text, which tells documents of one doc_id
    apart), item_id and ``b``, which sorts the most similar window last."""
    items = stored(benchmark.select("item_id", _tokens(F.col("text")).alias("tokens")).distinct()
                   .where(F.size("tokens") >= WINDOW), "benchmark-words")
    seeds = stored(_seeds(items, "item_id").withColumnRenamed("pos", "item_pos"), "benchmark-seeds")
    passes = -(-seeds.count() // SEEDS_AT_ONCE) or 1
    found = _seeds(docs.select("doc_id", F.xxhash64("text").alias("_text"), _tokens(F.col("text")).alias("tokens")),
                   "doc_id", "_text")
    hits = reduce(DataFrame.union, (
        found.join(F.broadcast(seeds.where(F.pmod("seed", F.lit(passes)) == k)), "seed")
        .select("doc_id", "_text", "item_id", (F.col("pos") - F.col("item_pos")).alias("shift")) for k in range(passes)))
    # How item and document lie against each other, with the item's words.
    laid = (hits.distinct().join(items.withColumnRenamed("tokens", "item"), "item_id")
            .groupBy(F.col("doc_id").alias("_doc_id"), "_text")
            .agg(F.collect_list(F.struct("item_id", "shift", "item")).alias("laid")))
    texts = (docs.select("doc_id", "text")
             .join(laid, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text")))
             .select("doc_id", "_text", "laid", _tokens(F.col("text")).alias("tokens")))

    def compared(x: Column) -> Column:
        start, skipped = F.greatest(x["shift"], F.lit(0)), F.greatest(-x["shift"], F.lit(0))
        own = F.slice(F.col("tokens"), start + 1, F.size(x["item"]) - skipped)
        equal = F.zip_with(own, F.slice(x["item"], skipped + 1, F.size(own)), lambda a, b: (a == b).cast("int"))
        return F.struct(x["item_id"].alias("item_id"), start.alias("start"), equal.alias("equal"))

    pairs = (texts.select("doc_id", "_text", F.explode(F.transform("laid", compared)).alias("c")).select("doc_id", "_text", "c.*")
             .where(F.size("equal") >= WINDOW))
    sums = F.transform(F.sequence(F.lit(1), F.size("equal") - WINDOW + 1), lambda s: F.aggregate(
        F.slice("equal", s, WINDOW), F.lit(0), lambda a, b: a + b))
    return (pairs.withColumn("sums", sums).withColumn("equal_words", F.array_max("sums"))
            .where(F.col("equal_words") >= LEAST_EQUAL)
            .select("doc_id", "_text", "item_id", F.struct(
                "equal_words", F.aggregate("equal", F.lit(0), lambda a, b: a + b).alias("shared_words"),
                (-(F.col("start") + F.array_position("sums", F.col("equal_words")) - 1)).alias("before")).alias("b")))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that share a passage: doc_id,
    item_id, ``start`` (word of the document where the most similar window
    begins), ``equal_words`` of the ``WINDOW`` words there, and ``shared_words``
    along the whole item.

    A window counts from ``LEAST_EQUAL`` equal words on. Null texts hold
    nothing; benchmark items under ``WINDOW`` words are too short to tell from
    chance and never match; repeated rows count once; other columns are ignored.
    """
    return (_shared_passages(docs, benchmark).groupBy("doc_id", "item_id").agg(F.max("b").alias("b"))
            .select("doc_id", "item_id", (-F.col("b.before")).cast("int").alias("start"), "b.equal_words", "b.shared_words"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with ``benchmark``, unchanged."""
    leaks = _shared_passages(docs, benchmark).select(F.col("doc_id").alias("_leak"), "_text").distinct()
    return docs.join(leaks, docs.doc_id.eqNullSafe(F.col("_leak")) & (F.xxhash64(docs.text) == F.col("_text")), "left_anti")

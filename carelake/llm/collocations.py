"""Word pairs and triples that belong together, per language.

A phrase is scored by its rarest-looking cut: how often it occurs, squared,
over the product of how often its two parts occur. Only pairs are counted for
the whole corpus. A triple can score no higher than its first pair's share of
the first word, nor than its last pair's share of the last word, so triples
are grown from the best pairs first, and only as far down as the limit needs.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.tables import stored
from carelake.llm.text_arrays import TextBlock, blocks, byte_set, mix

# Lower-case form of every byte; only A-Z change.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_ENDS_PIECE = byte_set(".,;:!?\n\x0b\x0c\r")
_NOT_WORD = _ENDS_PIECE | byte_set(" \t")

_COUNTS = "lang string, phrase string, n long"
SCALE = 1_000_000


def _slots(first: np.ndarray, second: np.ndarray, lang: str, filter_bits: int) -> np.ndarray:
    """Filter bit of word pairs given by the hashes of their words."""
    pair = mix(first * np.uint64(0x9FB21C651E98DF25) + second + np.uint64(zlib.crc32(lang.encode())))
    return (pair % np.uint64(filter_bits)).astype(np.int64)


class _Words:
    """The words of several texts: ``codes`` number them by their spelling, and
    words of one ``piece`` follow each other without punctuation between."""

    def __init__(self, texts: pa.Array):
        self.block = TextBlock.of(texts)
        self.block.data = _LOWER[self.block.data]
        data = self.block.data
        self.starts, self.ends, first = self.block.runs(~_NOT_WORD[data])
        # Words and the gaps between them take turns, so one array holds both.
        offsets = np.column_stack([self.starts, self.ends]).ravel().astype(np.int64)
        offsets = np.append(offsets, len(data))
        both = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
        words = both.take(pa.array(np.arange(0, len(both), 2))).dictionary_encode()
        self.spelling, self.codes = words.dictionary, words.indices.to_numpy().astype(np.int64)
        text = np.repeat(np.arange(len(self.block)), np.diff(first))
        self.piece = np.searchsorted(np.flatnonzero(_ENDS_PIECE[data]), self.starts) + text

    def phrases(self, size: int) -> np.ndarray:
        """First words of all runs of ``size`` words within a piece."""
        last = self.piece[size - 1:]
        return np.flatnonzero(self.piece[:len(last)] == last)

    def counted(self, at: np.ndarray, size: int, lang: str) -> pa.RecordBatch:
        """Every different phrase of ``size`` words among those starting at ``at``."""
        key = self.codes[at]
        for k in range(1, size):
            if k > 1:  # numbered anew, so that the product below fits 64 bits
                key = np.unique(key, return_inverse=True)[1]
            key = key * len(self.spelling) + self.codes[at + k]
        _, first, n = np.unique(key, return_index=True, return_counts=True)
        words = [self.spelling.take(pa.array(self.codes[at[first] + k])) for k in range(size)]
        phrase = pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())).cast(pa.string())
        return _count_rows(lang, phrase, n)


def _count_rows(lang: str, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(lang), len(phrase)), phrase, pa.array(n, pa.int64())], ["lang", "phrase", "n"])


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Words]]:
    for part, _ in blocks(batches):
        langs = part.column("lang")
        for lang in pc.unique(langs):
            yield lang.as_py(), _Words(part.filter(pc.equal(langs, lang)).column("text"))


def _count_words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and pairs; the phrase without words counts all words."""
    for lang, words in _by_language(batches):
        yield _count_rows(lang, pa.array([""]), np.array([len(words.codes)]))
        for size in (1, 2):
            yield words.counted(words.phrases(size), size, lang)


def _count_triples(grown: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of the triples whose first or last pair is in the filter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = grown.value
        for lang, words in _by_language(batches):
            hashes = words.block.hashes(words.starts, words.ends)
            slot = _slots(hashes[:-1], hashes[1:], lang, 64 * len(bits))
            grows = (bits[slot >> 6] >> (slot & 63)) & 1 == 1
            at = words.phrases(3)
            yield words.counted(at[grows[at] | grows[at + 1]], 3, lang)
    return count


def _filter(pairs: DataFrame, filter_bits: int) -> np.ndarray:
    """A bit array of fixed size in which the bits of all ``pairs`` are set."""
    def bits_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang")
            for lang in pc.unique(langs):
                part = batch.filter(pc.equal(langs, lang))
                hashes = [b.hashes(b.offsets[:-1], b.offsets[1:])
                          for b in (TextBlock.of(part.column(c)) for c in ("first", "last"))]
                slot = _slots(*hashes, lang.as_py(), filter_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slot >> 6), pa.array(np.left_shift(np.int64(1), slot & 63))], ["word", "bit"])

    words = (pairs.select("lang", "first", "last").mapInArrow(bits_set, "word long, bit long")
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    bits = np.zeros(filter_bits >> 6, np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return bits


def _ratio(top: list[str], bottom: list[str]) -> Column:
    """``SCALE`` times the product of ``top`` over that of ``bottom``, rounded
    down; exact for counts below 10^15."""
    def product(names: list[str]) -> str:
        return " * ".join(f"CAST({c} AS DECIMAL(15, 0))" for c in names)
    return F.expr(f"({product(top)} * {SCALE}BD) DIV ({product(bottom)})")


def _with_count(phrases: DataFrame, counts: DataFrame, part: str, name: str) -> DataFrame:
    """Adds as ``name`` how often the words in column ``part`` occur."""
    of = counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    return phrases.join(of, ["lang", part])


def _counted(documents: DataFrame, count: Callable, min_count: int) -> DataFrame:
    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return (rows.mapInArrow(count, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | (F.col("phrase") == "")))


def _scored_triples(triples: DataFrame, counts: DataFrame) -> DataFrame:
    """Triples with the lower-scoring of their two cuts."""
    words = F.split("phrase", " ")
    parts = triples.select("lang", "phrase", F.col("n").alias("a"), words[0].alias("w1"), words[2].alias("w3"),
                           F.concat_ws(" ", words[0], words[1]).alias("w12"),
                           F.concat_ws(" ", words[1], words[2]).alias("w23"))
    for part in ("w1", "w3", "w12", "w23"):
        parts = _with_count(parts, counts, part, f"n_{part}")
    cuts = [F.struct(_ratio(["a", "a"], [left, right]).alias("score"), F.lit(k).alias("k"),
                     F.col(left).alias("l"), F.col(right).alias("r"))
            for k, (left, right) in enumerate([("n_w1", "n_w23"), ("n_w12", "n_w3")])]
    return parts.withColumn("cut", F.least(*cuts)).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(documents: DataFrame, limit: int = 2000, min_count: int = 10, absorbed: int = 50,
                 filter_bits: int = 1 << 26) -> DataFrame:
    """The ``limit`` best phrases of two or three words of every language.

    Takes documents with lang (null: ``und``) and text (null: empty); other
    columns are ignored and repeated rows count each time. Letters A-Z are
    lower-cased, words lie between blanks and tabs, and no phrase crosses
    punctuation or a line break. Returns lang, rank, phrase, how often it occurs
    (a), how often the two parts of its lowest-scoring cut do (l, r), all words
    of the language (n) and the score in millionths. Phrases that occur less
    than ``min_count`` times are left out, and so are pairs of which at least
    ``absorbed`` percent stand inside one longer phrase. Equal scores are ranked
    by a, then by phrase. A language without such phrases has no rows.

    A task counts about 1 MB of text at once, or one text if that is longer. Which
    pairs to grow is told by a filter of ``filter_bits`` bits, a multiple of 64;
    with more pairs than bits it lets more triples be counted, never fewer.
    """
    spark = documents.sparkSession
    counts = stored(_counted(documents, _count_words_and_pairs, min_count), "phrase-counts")
    words = F.split("phrase", " ")
    pairs = counts.where(F.size(words) == 2).select(
        "lang", "phrase", F.col("n").alias("a"), words[0].alias("first"), words[1].alias("last"))
    pairs = _with_count(_with_count(pairs, counts, "first", "l"), counts, "last", "r")
    pairs = stored(pairs.withColumns({"score": _ratio(["a", "a"], ["l", "r"]), "head": _ratio(["a"], ["l"]),
                                      "tail": _ratio(["a"], ["r"])}), "scored-pairs")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    reach = 2 * limit
    while True:
        # Whatever is not grown now scores below the score of the pair at this rank.
        floors = (pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reach)
                  .groupBy("lang").agg(F.when(F.count("*") == reach, F.min("score")).otherwise(0).alias("floor")))
        open_pairs = pairs.join(floors, "lang")
        grown = spark.sparkContext.broadcast(
            _filter(open_pairs.where((F.col("head") >= F.col("floor")) | (F.col("tail") >= F.col("floor"))), filter_bits))
        triples = stored(_counted(documents, _count_triples(grown), min_count).where("phrase != ''"), "triples")
        inside = (triples.select("lang", "n", F.explode(F.array(
            F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
        alone = (pairs.join(inside, ["lang", "phrase"], "left")
                 .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a"))))
        columns = ["lang", "phrase", "a", "l", "r", "score"]
        settled = (alone.select(*columns).unionByName(_scored_triples(triples, counts).select(*columns))
                   .join(floors, "lang").where(F.col("score") >= F.col("floor"))
                   .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit))
        settled = stored(settled, "collocations")
        short = (floors.where("floor > 0").join(settled.groupBy("lang").agg(F.count("*").alias("found")), "lang", "left")
                 .where(F.coalesce("found", F.lit(0)) < limit))
        if short.isEmpty():
            break
        reach *= 8
    total = counts.where("phrase = ''").select("lang", "n")
    return settled.join(total, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Toxicity scores from gradient-boosted trees over dense text features.

The features count abusive words and how close they stand to a second-person
pronoun, capitals, punctuation, and words spelled with digits or symbols in
place of letters. The abusive vocabulary is a short base list of words joined
by word beginnings that mark toxic documents in the labelled sample, so that it
covers inflected words of every language in the corpus. The trees are fitted on part
of the sample and their output is calibrated on the rest by isotonic
regression, so that a score reads as a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from carelake.llm.tables import labelled_sample, stored
from carelake.llm.text_arrays import IS_SPACE, TextBlock, blocks, byte_set

# Common insults, a starting point for any corpus.
BASE_LEXICON = ("idiot", "moron", "stupid", "dumb", "loser", "scum", "trash", "garbage", "pathetic",
                "worthless", "disgusting", "clown", "imbecile", "freak", "jerk", "liar", "coward")
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "euch",
                 "tu", "te", "toi", "ton", "vous", "votre", "ti", "usted", "ustedes")
FEATURES = ("abuse_share", "abuse_words", "abuse_near_you", "you_share", "disguised_share",
            "disguised_words", "capital_share", "exclamation_share", "punctuation_share")

# Lengths in letters of the word beginnings that the vocabulary may hold.
STEM_LETTERS = range(3, 9)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Digits and symbols often written for the letter they resemble.
_PLAIN = _LOWER.copy()
_PLAIN[list(b"0134578@$!")] = list(b"oieastbasi")
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_CAPITAL = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_PUNCTUATION = byte_set(".,;:!?'\"()-#*$%&")


def word_keys(words) -> np.ndarray:
    """Sorted hashes of whole words, to look words of a text up in."""
    block = TextBlock.of(pa.array(list(words), pa.string()))
    return np.unique(block.hashes(block.offsets[:-1], block.offsets[1:]))


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _has_stem(plain: TextBlock, starts: np.ndarray, ends: np.ndarray, stems: np.ndarray) -> np.ndarray:
    """Whether each word begins with one of ``stems``."""
    leading = (plain.data & 0xC0) != 0x80
    letters = np.append(np.flatnonzero(leading), np.full(STEM_LETTERS[-1], len(leading)))
    nth = np.cumsum(leading)[starts] - 1 if len(starts) else starts
    found = np.zeros(len(starts), bool)
    for k in STEM_LETTERS:
        end = letters[nth + k]
        long_enough = np.flatnonzero((end <= ends) & ~found)
        found[long_enough] = _among(plain.hashes(starts[long_enough], end[long_enough]), stems)
    return found


def toxicity_features(block: TextBlock, abuse: np.ndarray, stems: np.ndarray,
                      you: np.ndarray) -> dict[str, np.ndarray]:
    """The features of each text; ``abuse``, ``stems`` and ``you`` are :func:`word_keys`."""
    n, data = len(block), block.data

    def looked_up(table):
        plain = TextBlock(table[data], block.offsets)
        starts, ends, first = plain.runs(_LETTER[plain.data])
        return plain, plain.hashes(starts, ends), starts, ends, first

    plain, keys, starts, ends, first = looked_up(_LOWER)
    text = np.repeat(np.arange(n), np.diff(first))
    abusive = _among(keys, abuse) | _has_stem(plain, starts, ends, stems)
    second = _among(keys, you)
    at, yous = np.flatnonzero(abusive), np.flatnonzero(second)
    near = np.zeros(len(at))
    if len(yous):
        for side in (-1, 0):
            other = yous[np.clip(np.searchsorted(yous, at) + side, 0, len(yous) - 1)]
            close = np.where(text[other] == text[at], 1 / (1.0 + np.abs(other - at)), 0)
            near = np.maximum(near, close)
    hits = np.bincount(text[at], minlength=n)

    _, respelled, places, _, first_respelled = looked_up(_PLAIN)
    is_abuse = _among(respelled, abuse)
    known = np.isin(places[is_abuse], starts[at])
    respelled_text = np.repeat(np.arange(n), np.diff(first_respelled))[is_abuse]
    disguised = np.bincount(respelled_text[~known], minlength=n)

    words = np.maximum(np.diff(first), 1)
    chars = np.maximum(block.count(~IS_SPACE[data]), 1)
    return {
        "abuse_share": hits / words, "abuse_words": hits,
        "abuse_near_you": np.bincount(text[at], weights=near, minlength=n),
        "you_share": np.bincount(text[yous], minlength=n) / words,
        "disguised_share": disguised / words, "disguised_words": disguised,
        "capital_share": block.count(_CAPITAL[data]) / chars,
        "exclamation_share": block.count(data == 33) / chars,
        "punctuation_share": block.count(_PUNCTUATION[data]) / chars,
    }


def abusive_stems(marked: DataFrame, max_stems: int = 500, min_share: float = 0.015,
                  min_ratio: float = 20.0) -> list[str]:
    """Word beginnings that stand in at least ``min_share`` of the toxic texts of
    ``marked`` (text, label) and ``min_ratio`` times as often as elsewhere."""
    texts = {r.label: r["count"] for r in marked.groupBy("label").count().collect()}
    if not texts.get(1):
        return []
    toxic = F.sum("label") / texts[1]
    other = (F.sum(1 - F.col("label")) + 0.5) / (texts.get(0, 0) + 1)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    heads = F.array_distinct(F.transform(F.split(lower, r"[^a-z\x{80}-\x{10FFFF}]+"),
                                         lambda w: F.substring(w, 1, STEM_LETTERS[-1])))
    stems = F.array_distinct(F.flatten(F.transform(F.array(*map(F.lit, STEM_LETTERS)), lambda k: F.transform(
        F.filter("heads", lambda w: F.length(w) >= k), lambda w: w.substr(F.lit(1), k)))))
    return [r.stem for r in (
        marked.select("label", heads.alias("heads")).select("label", F.explode(stems).alias("stem"))
        .groupBy("stem").agg(toxic.alias("share"), (toxic / other).alias("ratio"), F.sum("label").alias("n"))
        .where((F.col("share") >= min_share) & (F.col("ratio") >= min_ratio) & (F.col("n") >= 5))
        .orderBy(F.desc("ratio"), "stem").limit(max_stems).collect())]


def _features_of(docs: DataFrame, stems: list[str]) -> DataFrame:
    """All columns of ``docs`` but its text, with ``FEATURES``."""
    others = [c for c in docs.columns if c != "text"]
    abuse, heads, you = word_keys(BASE_LEXICON), word_keys(stems), word_keys(SECOND_PERSON)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches):
            found = toxicity_features(block, abuse, heads, you)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in others), *(pa.array(found[c], pa.float64()) for c in FEATURES)],
                names=[*others, *FEATURES])

    return docs.mapInArrow(measure, StructType(
        [docs.schema[c] for c in others] + [StructField(c, DoubleType()) for c in FEATURES]))


def _scored(docs: DataFrame, labels: DataFrame, max_label_rows: int, carried: Column) -> DataFrame:
    """``carried`` as column row, and the score, of every document."""
    rows = docs.select("text", carried.alias("row"))
    sample = F.broadcast(labelled_sample(labels, "toxic", max_label_rows))
    marked = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                    .join(sample, "doc_id"), "toxicity-sample")
    found = {r.label: r["count"] for r in marked.groupBy("label").count().collect()}
    if len(found) < 2:
        return rows.select("row", F.lit(float(found.get(1, 0) > 0)).alias("score"))

    stems = abusive_stems(marked)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    train = stored(_features_of(marked, stems), "toxicity-features")
    fitted_on = train.where("fold != 4")
    if fitted_on.select("label").distinct().count() < 2:
        fitted_on = train
    trees = GBTClassifier(labelCol="label", maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(
        vectors.transform(fitted_on.coalesce(2)))

    def raw(df: DataFrame) -> DataFrame:
        return (trees.transform(vectors.transform(df))
                .withColumn("raw", vector_to_array("probability")[1]))

    held_back = train.where("fold = 4")
    if held_back.select("label").distinct().count() < 2:
        held_back = train
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(
        raw(held_back).select("raw", F.col("label").cast("double").alias("label")))
    return curve.transform(raw(_features_of(rows, stems)).select("row", "raw")).select(
        "row", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_label_rows: int = 20_000) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher: toxic likelier) of every document.

    At most ``max_label_rows`` labelled documents are learned from, none of them
    in the held-out fold. Null texts count as empty; repeated rows are scored
    each; other columns are ignored. Where the labels hold no toxic or no clean
    document, every score is the share of toxic ones (0 without labels).
    """
    return _scored(docs, labels, max_label_rows, F.col("doc_id")).withColumnRenamed("row", "doc_id")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5,
                  max_label_rows: int = 20_000) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    return _scored(docs, labels, max_label_rows, whole).where(F.col("score") < threshold).select("row.*")

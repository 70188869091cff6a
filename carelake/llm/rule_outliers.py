"""Quality rules whose verdict comes from an isolation forest.

Every document is described by statistics that hand-written quality rules use:
word count and length, symbols, repeated lines, repeated passages, capitals,
digits, punctuation and line length. Trees of random splits isolate unusual
documents after few splits. As isolation forests do, each tree draws its splits
over a few documents of its own; how crowded its leaves are is then counted over
all documents. The path length at which a document counts as junk is not set by
hand but calibrated on all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.tables import hashed_sample, labelled, stored
from carelake.llm.text_arrays import IS_SPACE, TextBlock, blocks, byte_set, repeated_per_text, windows

REPEAT_WINDOW = 8
# Trees of the forest, and documents that each of them is grown over.
TREES, SAMPLE = 100, 256
# Steps in which anomaly scores are told apart when the threshold is set.
SCORE_STEPS = 10_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("word_length", "symbol_share", "capital_share", "digit_share", "punctuation_share",
          "dup_line_share", "repeat_share", "log_line_words")

_SYMBOL = byte_set("#*$%&|<>")
_PUNCTUATION = byte_set(".,;:!?'\"()-")
_CAPITAL = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = byte_set("0123456789")


def rule_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """The statistics of each text in ``block``, by column name."""
    data, n = block.data, len(block)
    starts, ends, first = block.words()
    n_words = np.diff(first)
    leading = (data & 0xC0) != 0x80
    word_chars = block.count(leading & ~IS_SPACE[data])
    n_symbols = block.count(_SYMBOL[data])

    line_starts, line_ends, first_line = block.lines()
    line_text = np.repeat(np.arange(n), np.diff(first_line))
    filled = block.count(~IS_SPACE[data], line_starts, line_ends) > 0
    line_starts, line_ends, line_text = (x[filled] for x in (line_starts, line_ends, line_text))
    _, leads = repeated_per_text(block.hashes(line_starts, line_ends), line_text)
    n_lines = np.bincount(line_text, minlength=n)
    n_dup_lines = np.bincount(line_text[~leads], minlength=n)

    at, keys = windows(block.hashes(starts, ends), first, REPEAT_WINDOW)
    word_text = np.repeat(np.arange(n), n_words)
    again, _ = repeated_per_text(keys, word_text[at])
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + REPEAT_WINDOW, -1)
    n_repeat = np.bincount(word_text[np.cumsum(cover)[:-1] > 0], minlength=n)

    chars, words, lines = (np.maximum(x, 1) for x in (word_chars, n_words, n_lines))
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat,
        "word_length": word_chars / words,
        "symbol_share": n_symbols / chars,
        "capital_share": block.count(_CAPITAL[data]) / chars,
        "digit_share": block.count(_DIGIT[data]) / chars,
        "punctuation_share": block.count(_PUNCTUATION[data]) / chars,
        "dup_line_share": n_dup_lines / lines,
        "repeat_share": n_repeat / words,
        "log_line_words": np.log1p(n_words / lines),
    }


def rule_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, the integer counts ``COUNTS`` and the ratios ``SHARES`` of every
    whole text. Null and empty texts have zero everywhere."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches):
            found = rule_counts(block)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(found[c], pa.int64()) for c in COUNTS),
                 *(pa.array(found[c], pa.float64()) for c in SHARES)],
                names=["doc_id", *COUNTS, *SHARES])

    fields = [f"{c} long" for c in COUNTS] + [f"{c} double" for c in SHARES]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, ", ".join([f"doc_id {kind}", *fields]))


class IsolationForest:
    """Full binary trees of random splits, stored level by level. Each tree has
    rows of its own where there are enough."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, sample: int = SAMPLE, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.depth = max(1, int(np.ceil(np.log2(max(2, min(sample, len(rows)))))))
        size = 2 ** (self.depth + 1)
        self.feature = np.zeros((trees, size), np.int64)
        self.split = np.zeros((trees, size))
        self.length = np.zeros((trees, size))  # path length where a leaf ends
        self.leaf = np.ones((trees, size), bool)
        own = rng.permutation(len(rows))[:trees * sample]
        for t in range(trees):
            picked = (own[t * sample:(t + 1) * sample] if len(own) == trees * sample
                      else rng.choice(len(rows), min(sample, len(rows)), replace=False))
            self._grow(t, 1, rows[picked], 0, rng)
        self.sample = min(sample, len(rows))
        self.usual = self._expected(self.sample)

    @staticmethod
    def _expected(n: int) -> float:
        """Mean path length of an unsuccessful search among ``n`` rows."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0

    def _grow(self, tree: int, node: int, rows: np.ndarray, depth: int, rng) -> None:
        low, high = rows.min(axis=0), rows.max(axis=0)
        open_ = np.flatnonzero(high > low)
        if depth == self.depth or len(rows) < 2 or not len(open_):
            self.length[tree, node] = depth + self._expected(len(rows))
            return
        f = rng.choice(open_)
        at = rng.uniform(low[f], high[f])
        goes_left = rows[:, f] <= at
        self.leaf[tree, node] = False
        self.feature[tree, node], self.split[tree, node] = f, at
        self._grow(tree, 2 * node, rows[goes_left], depth + 1, rng)
        self._grow(tree, 2 * node + 1, rows[~goes_left], depth + 1, rng)

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Per tree, the leaf in which each row ends."""
        every = np.arange(len(rows))
        for feature, split, leaf in zip(self.feature, self.split, self.leaf, strict=True):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                down = 2 * node + (rows[every, feature[node]] > split[node])
                node = np.where(leaf[node], node, down)
            yield node

    def weigh(self, counts: np.ndarray) -> None:
        """Takes the path lengths from ``counts``, the rows of a whole table that
        end in each leaf of each tree, as shares of a tree's own sample."""
        sizes = np.arange(1, self.sample + 1)
        crowd = self.sample * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        depth = np.floor(np.log2(np.maximum(np.arange(counts.shape[1]), 1)))
        self.length = depth + np.interp(crowd, sizes, [self._expected(n) for n in sizes])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score from 0 to 1: high where random splits isolate a row early."""
        total = np.zeros(len(rows))
        for length, node in zip(self.length, self.leaves(rows), strict=True):
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / max(self.usual, 1e-9))


def _shares(rows: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([rows.column(c).to_numpy(zero_copy_only=False) for c in SHARES])


def leaf_counts(stats: DataFrame, forest: IsolationForest) -> np.ndarray:
    """How many rows of ``stats`` end in each leaf, by tree and node."""
    shape = forest.leaf.shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for rows in batches:
            for tree, node in zip(counts, forest.leaves(_shares(rows)), strict=True):
                tree += np.bincount(node, minlength=shape[1])
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.ravel()[at])], names=["at", "n"])

    found = (stats.select(*SHARES).mapInArrow(count, "at long, n long")
             .groupBy("at").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(shape)
    counts.flat[found["at"].to_numpy(np.int64)] = found["n"]
    return counts


def with_anomaly(stats: DataFrame, forest: IsolationForest | None, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and each row's anomaly score; without a forest, 0."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            anomaly = forest.score(_shares(rows)) if forest else np.zeros(rows.num_rows)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), pa.array(anomaly)],
                                             names=[*keep, "anomaly"])

    return stats.mapInArrow(judge, stats.select(*keep).schema.add("anomaly", "double"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The anomaly above which documents labelled junk (0) and good (1) part best
    (largest difference of their shares). Without both kinds, nothing is junk."""
    steps = (scored.groupBy(F.ceil(F.col("anomaly") * SCORE_STEPS).alias("step"))
             .agg(F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") == 0).alias("bad"))
             .orderBy("step").toPandas())
    step, good, bad = (steps[c].to_numpy(float) for c in ("step", "good", "bad"))
    if not good.sum() or not bad.sum():
        return 1.0
    best = np.argmax(np.cumsum(good) / good.sum() - np.cumsum(bad) / bad.sum())
    following = step[best + 1] - 1 if best + 1 < len(step) else step[best]
    return float((step[best] + following) / 2 / SCORE_STEPS)


def rule_outliers(docs: DataFrame, labels: DataFrame, min_words: int = 20,
                  max_repeat_percent: int = 30, forest_rows: int = TREES * SAMPLE) -> DataFrame:
    """Marks junk documents.

    Returns doc_id, the counts, ``base_failed`` (under ``min_words`` words, or
    too many repeated words), ``kept`` and ``anomaly``. The forest draws its
    splits over ``forest_rows`` documents, ``SAMPLE`` for each tree; path lengths
    come from all documents that pass the base rule, and the threshold from all
    labelled ones among them. Every document is scored. Null texts count as
    empty and fail the base rule; repeated rows are scored each; an empty table
    gives an empty result; other columns are ignored.
    """
    stats = stored(rule_statistics(docs), "rule-statistics")
    stats = stats.withColumn("base_failed", (F.col("n_words") < min_words)
                             | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    passing = stats.where(~F.col("base_failed"))
    seen = hashed_sample(passing, "doc_id", forest_rows).select(*SHARES).toPandas().to_numpy(float)
    forest, limit = None, 1.0
    if len(seen):
        forest = IsolationForest(seen)
        forest.weigh(leaf_counts(passing, forest))
        limit = calibrated_threshold(
            with_anomaly(passing.join(labelled(labels, "quality"), "doc_id"), forest, ["label"]))
    kept = ~F.col("base_failed") & (F.col("anomaly") <= limit)
    return (with_anomaly(stats, forest, ["doc_id", *COUNTS, "base_failed"])
            .select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "anomaly"))

"""Document quality from a conditional random field over lines.

A linear chain labels every line of a text good or bad. A line's evidence is
its own statistics and those of its two neighbours; the chain adds how likely
good and bad lines are to follow each other. Forward-backward sums give each
line's probability of being good, and the mean over lines, weighted by their
length, is the quality of the document.

Labels exist for documents only. Training starts from each line carrying its
document's label and then relabels the lines of bad documents by what the
fitted chain finds, so that good passages of a bad document count as good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.tables import labelled_sample, stored
from carelake.llm.text_arrays import IS_SPACE, TextBlock, blocks, byte_set, repeated_per_text

_CLASSES = (byte_set("#*$%&|<>"), byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), byte_set("0123456789"),
            byte_set("!?"), byte_set(".,;:'\"()-"), byte_set("{}[]=/\\_~^+@"))


def line_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row of statistics per line with those of both neighbours, the line
    lengths in bytes, and the number of each text's first line."""
    starts, ends, first = block.lines()
    data, text = block.data, np.repeat(np.arange(len(block)), np.diff(first))
    filled = block.count(~IS_SPACE[data], starts, ends)
    word_starts, word_ends, _ = block.words()
    keys, line = block.hashes(word_starts, word_ends), np.searchsorted(starts, word_starts, "right") - 1
    words = np.bincount(line, minlength=len(starts))
    same = (keys[1:] == keys[:-1]) & (line[1:] == line[:-1])
    stutters = np.bincount(line[1:][same], minlength=len(starts))
    _, leads = repeated_per_text(block.hashes(starts, ends), text)
    own = np.column_stack([
        *(np.minimum(4 * block.count(table[data], starts, ends) / np.maximum(filled, 1), 1)
          for table in _CLASSES),
        np.minimum(filled / np.maximum(words, 1) / 10, 2), np.log1p(words) / 5, filled == 0,
        stutters / np.maximum(words, 1),
        ~leads & (filled > 0)]).astype(np.float32)
    none = np.zeros((1, own.shape[1]), np.float32)
    before, after = np.concatenate([none, own[:-1]]), np.concatenate([own[1:], none])
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    ones = np.ones((len(own), 1), np.float32)
    return np.hstack([own, before, after, ones]), ends - starts + 1, first


@dataclass
class LineField:
    """A two-state chain: ``weights`` score a line as good over bad, and
    ``follow[a, b]`` scores state b (1: good) after state a."""

    weights: np.ndarray
    follow: np.ndarray

    def marginals(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected number of
        each transition. Texts advance together, one line per step, longest
        first, so that a step touches only texts that still have lines."""
        n_lines = np.diff(first)
        order = np.argsort(-n_lines, kind="stable")
        begin, size = first[:-1][order], n_lines[order]
        alive = np.searchsorted(-size, -np.arange(size.max(initial=0)), "left")
        good = x @ self.weights
        forward, backward = np.zeros((len(x), 2)), np.zeros((len(x), 2))
        for t, m in enumerate(alive):
            at = begin[:m] + t
            if t:
                past = forward[at - 1]
                forward[at] = np.logaddexp(past[:, :1] + self.follow[0], past[:, 1:] + self.follow[1])
            forward[at, 1] += good[at]
        pairs = np.zeros((2, 2))
        last = begin + size - 1
        total = np.empty(len(size))
        total[:] = np.logaddexp(forward[last, 0], forward[last, 1])
        for t in range(len(alive) - 2, -1, -1):
            m = alive[t + 1]
            at = begin[:m] + t
            ahead = backward[at + 1].copy()
            ahead[:, 1] += good[at + 1]
            backward[at] = np.logaddexp(ahead[:, :1] + self.follow[:, 0], ahead[:, 1:] + self.follow[:, 1])
            joint = forward[at][:, :, None] + self.follow + ahead[:, None, :] - total[:m, None, None]
            pairs += np.exp(joint).sum(axis=0)
        text_total = np.empty(len(size))
        text_total[order] = total
        return np.exp(forward[:, 1] + backward[:, 1] - np.repeat(text_total, n_lines)), pairs

    def quality(self, x: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Length-weighted mean probability of a good line, per text."""
        good, _ = self.marginals(x, first)
        return np.add.reduceat(good * lengths, first[:-1]) / np.add.reduceat(lengths, first[:-1])


def fit_field(x: np.ndarray, first: np.ndarray, good_text: np.ndarray, relabels: int = 3,
              steps: int = 120, rate: float = 0.1) -> LineField:
    """Maximum-likelihood fit by Adam with a small ridge penalty."""
    text = np.repeat(np.arange(len(good_text)), np.diff(first))
    labels = good_text[text].astype(float)
    inner = np.ones(len(x), bool)
    inner[first[:-1]] = False
    after = np.flatnonzero(inner)
    theta = np.zeros(x.shape[1] + 4)
    for _ in range(relabels):
        seen = np.zeros((2, 2))
        state = (labels > 0.5).astype(int)
        np.add.at(seen, (state[after - 1], state[after]), 1)
        speed, spread = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, steps + 1):
            field = LineField(theta[:-4], theta[-4:].reshape(2, 2))
            good, pairs = field.marginals(x, first)
            slope = np.concatenate([x.T @ (state - good), (seen - pairs).ravel()]) / len(x) - 1e-4 * theta
            speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
            theta = theta + rate * speed / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        field = LineField(theta[:-4], theta[-4:].reshape(2, 2))
        good, _ = field.marginals(x, first)
        # A bad text keeps at least its worst line bad.
        worst = np.minimum.reduceat(good, first[:-1])[text]
        labels = np.where(good_text[text], 1.0, (good > 0.5) & (good > worst))
    return field


def _logit(q: np.ndarray) -> np.ndarray:
    q = np.clip(q, 1e-4, 1 - 1e-4)
    return np.log(q / (1 - q))


def fit_curve(quality: np.ndarray, good: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic curve from quality to the probability of label 1 (Newton steps)."""
    x = np.column_stack([np.ones(len(quality)), _logit(quality)])
    beta = np.array([0.0, 1.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (good - p) - 0.1 * (beta - [0, 1])
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta = beta + step * min(1.0, 2 / max(np.abs(step).max(), 1e-9))
    return np.array([beta[0], max(beta[1], 0.0)])


def line_quality_scores(docs: DataFrame, labels: DataFrame, max_label_rows: int = 5_000,
                        max_label_lines: int = 200_000) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher: better) of every document.

    The chain is fitted on at most ``max_label_rows`` labelled documents outside
    the held-out fold, each of at most ``max_label_lines / 100`` lines and
    ``max_label_lines`` together, chosen by a hash; every document is scored over all its lines.
    Null texts count as one empty line; repeated rows are scored each; other
    columns are ignored. Where the labels hold only one kind, every score is
    that label (0.5 without labels).
    """
    sample = F.broadcast(labelled_sample(labels, "quality", max_label_rows))
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1
    marked = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(sample, "doc_id")
              .where(n_lines <= max_label_lines // 100))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches):
            x, lengths, first = line_features(block)
            cells = [(x[a:b].tobytes(), lengths[a:b].tobytes()) for a, b in zip(first, first[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("place"), rows.column("label"), pa.array(np.diff(first)),
                 *(pa.array(c, pa.binary()) for c in zip(*cells, strict=True))],
                names=["place", "label", "n", "x", "lengths"])

    described = stored(marked.withColumn("place", F.xxhash64("doc_id", "text")).mapInArrow(
        describe, "place long, label int, n long, x binary, lengths binary"), "line-features")
    sizes = sorted(map(tuple, described.select("place", "n").collect()))
    last = np.searchsorted(np.cumsum([n for _, n in sizes]), max_label_lines, "right")
    fits = F.col("place") < sizes[last][0] if last < len(sizes) else F.lit(True)
    picked = described.where(fits).orderBy("place").collect()
    kinds = {r.label for r in picked}
    if len(kinds) < 2:
        return docs.select("doc_id", F.lit(float(kinds.pop()) if kinds else 0.5).alias("score"))
    lengths = np.concatenate([np.frombuffer(r.lengths, np.int64) for r in picked])
    x = np.concatenate([np.frombuffer(r.x, np.float32) for r in picked]).reshape(len(lengths), -1)
    first = np.cumsum([0, *(len(r.lengths) // 8 for r in picked)])
    good = np.array([r.label == 1 for r in picked])
    field = fit_field(x, first, good)
    curve = fit_curve(field.quality(x, lengths, first), good)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches):
            quality = field.quality(*line_features(block))
            score = 1 / (1 + np.exp(-np.clip(curve[0] + curve[1] * _logit(quality), -30, 30)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(score)],
                                             names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, score double")

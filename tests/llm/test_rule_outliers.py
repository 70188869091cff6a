"""Rule statistics against a plain-Python count, and the forest on held-out labels."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import rule_outliers as ro
from carelake.llm.rule_outliers import COUNTS, IsolationForest, rule_outliers, rule_statistics
from carelake.llm.tables import fold


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    spans = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    n = Counter(spans)
    covered = {i + k for i, s in enumerate(spans) if n[s] >= 2 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


ODD = ["", None, " ", "\n\n", "a", "a b\na b\n a b", "é ü x\x1cy <b>", "x " * 40,
       "one two three four five six seven eight nine " * 2, "tail\n", "  \U0001F600 &&",
       "long " + "word " * 30_000]


def test_counts_equal_a_plain_count(spark, raw_dir):
    # Made-up odd texts next to the corpus.
    odd = spark.createDataFrame(list(enumerate(ODD, 10**6)), "doc_id long, text string")
    docs = spark.read.parquet(f"{raw_dir}/documents.parquet").select("doc_id", "text").union(odd)
    want = {r.doc_id: counted(r.text) for r in docs.collect()}
    got = {r.doc_id: tuple(r[c] for c in COUNTS) for r in rule_statistics(docs).collect()}
    assert got == want


def test_forest_keeps_good_documents_it_never_saw(spark, raw_dir):
    docs = spark.read.parquet(f"{raw_dir}/documents.parquet")
    labels = spark.read.parquet(f"{raw_dir}/labels.parquet")
    rows = (rule_outliers(docs, labels).join(labels, "doc_id").where(fold(F.col("doc_id")) == 0)
            .groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))).collect()
    kept = {r.quality: r.kept for r in rows}
    assert kept[1] > 0.8 and kept[0] < 0.2


def test_every_tree_has_documents_of_its_own(spark, monkeypatch):
    grown, given = [], []
    grow = IsolationForest._grow

    def record(self, tree, node, rows, depth, rng):
        if depth == 0:
            grown.append(rows[:, 0])
        grow(self, tree, node, rows, depth, rng)

    with monkeypatch.context() as patch:
        patch.setattr(IsolationForest, "_grow", record)
        IsolationForest(np.arange(30_000.0)[:, None])
    assert len(np.unique(np.concatenate(grown))) == 100 * 256

    def forest(rows):
        given.append(len(rows))
        return IsolationForest(rows)

    monkeypatch.setattr(ro, "IsolationForest", forest)
    docs = spark.range(26_000).selectExpr("id AS doc_id", "array_join(sequence(id, id + 25), ' ') AS text")
    rule_outliers(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert given == [100 * 256]


def test_path_lengths_and_threshold_use_every_document(spark):
    n = 40_000
    stats = spark.range(n).select(F.col("id").alias("doc_id"), *[F.rand(i).alias(c) for i, c in enumerate(ro.SHARES)])
    forest = IsolationForest(np.random.default_rng(1).random((5000, len(ro.SHARES))))
    assert (ro.leaf_counts(stats, forest).sum(axis=1) == n).all()
    # One good document among many lies beyond all others: only a whole count keeps it.
    scored = spark.range(n).selectExpr("CAST(id % 2 AS int) AS label",
                                       f"CASE WHEN id = {n - 1} THEN 0.6 WHEN id % 2 = 1 THEN 0.3 ELSE 0.7 END AS anomaly")
    assert 0.6 <= ro.calibrated_threshold(scored) < 0.7


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_text(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, anomaly string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = rule_outliers(docs, labels).collect()
    assert [(r.n_words, r.base_failed, r.kept) for r in rows] == [(0, True, False)] * len(texts)

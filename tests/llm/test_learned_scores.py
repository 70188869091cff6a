"""Toxicity and line quality: held-out accuracy, and the chain against enumeration."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm.line_quality import LineField, line_quality_scores
from carelake.llm.rule_outliers import rule_outliers
from carelake.llm.tables import fold, hashed_sample
from carelake.llm.toxicity import toxicity_scores
from tests.conftest import data_dir


def accuracy(spark, folder, scorer, label, threshold):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = (scorer(docs, labels).join(labels, "doc_id").where(fold(F.col("doc_id")) == 0)
            .select("score", label).collect())
    assert all(0 <= r.score <= 1 for r in rows)
    hit = {k: [(r.score >= threshold) == (k == 1) for r in rows if r[label] == k] for k in (0, 1)}
    return [np.mean(hit[k]) for k in (0, 1)]


def test_toxicity_on_held_out_documents(spark):
    assert min(accuracy(spark, data_dir("sf0.1"), toxicity_scores, "toxic", 0.5)) > 0.85


def test_quality_on_held_out_documents(spark):
    assert min(accuracy(spark, data_dir("sf0.1"), line_quality_scores, "quality", 0.3)) > 0.85


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    x, first = rng.normal(size=(9, 4)), np.array([0, 4, 5, 9])
    field = LineField(rng.normal(size=4), rng.normal(size=(2, 2)))
    good, pairs = field.marginals(x, first)
    want, steps = np.zeros(9), np.zeros((2, 2))
    for a, b in itertools.pairwise(first):
        paths = list(itertools.product((0, 1), repeat=b - a))
        scores = np.array([sum(s * (x[a + i] @ field.weights) for i, s in enumerate(p))
                           + sum(field.follow[u, v] for u, v in itertools.pairwise(p)) for p in paths])
        chance = np.exp(scores) / np.exp(scores).sum()
        for p, c in zip(paths, chance, strict=True):
            want[a:b] += c * np.array(p)
            for u, v in itertools.pairwise(p):
                steps[u, v] += c
    assert np.allclose(good, want) and np.allclose(pairs, steps)


@pytest.mark.parametrize("scorer", [toxicity_scores, line_quality_scores])
def test_odd_tables(spark, scorer):
    # Made-up rows: null, empty and repeated texts, and columns named like the features.
    docs = spark.createDataFrame([(1, None, 0.5), (1, "", 0.5), (None, "a\n\n", 1.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None, None), (2, 1, 0)], "doc_id long, quality int, toxic int")
    assert scorer(docs, labels).count() == 3
    assert scorer(docs.limit(0), labels.limit(0)).count() == 0


@pytest.mark.parametrize("scorer", [toxicity_scores, line_quality_scores, rule_outliers])
def test_partitions_add_no_jobs(spark, raw_dir, scorer):
    docs = spark.read.parquet(f"{raw_dir}/documents.parquet")
    labels = spark.read.parquet(f"{raw_dir}/labels.parquet")
    jobs = []
    for parts in (4, 40):
        group = f"{scorer.__name__}-{parts}"
        spark.sparkContext.setJobGroup(group, group)
        scorer(docs.repartition(parts), labels.repartition(parts))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert abs(jobs[0] - jobs[1]) <= 3  # limits may look at the partitions in a few steps


def test_hashed_sample_is_the_same_on_any_partitions(spark):
    ids = spark.range(50_000).toDF("doc_id")
    expected = [r[0] for r in ids.orderBy(F.xxhash64("doc_id")).limit(500).collect()]
    assert [r[0] for r in hashed_sample(ids.repartition(20), "doc_id", 500).collect()] == expected
    assert hashed_sample(ids.limit(30), "doc_id", 500).count() == 30

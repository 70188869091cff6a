"""A task that fails on its first attempt is retried without changing what a
job writes or counts."""

from __future__ import annotations

import tempfile

from pyspark import TaskContext
from pyspark.sql import functions as F

from carelake.plans import cleansing
from carelake.sources.io import read_raw, sink_parquet
from carelake.sources.schemas import RAW_TYPES
from tests.compare import assert_same_rows, spark_rows


def _fail_first_attempt(_):
    ctx = TaskContext.get()
    if ctx is not None and ctx.partitionId() == 0 and ctx.attemptNumber() == 0:
        # Made up for the test: stands in for an executor lost mid-task.
        raise RuntimeError("simulated loss of the first task attempt")
    return True


def fail_first_attempt(col):
    return F.udf(_fail_first_attempt, "boolean")(col)


def test_retried_task_changes_neither_rows_nor_counts(spark, raw_dir):
    out = tempfile.mkdtemp(prefix="carelake-retry-")
    labs = read_raw(spark, raw_dir, "labevents", RAW_TYPES["labevents"]).repartition(4)
    items = read_raw(spark, raw_dir, "d_labitems", RAW_TYPES["d_labitems"])
    clean = cleansing.clean_labevents(labs, items)
    flaky = cleansing.clean_labevents(labs.filter(fail_first_attempt("row_id")), items)
    expected = sink_parquet(clean, f"{out}/clean")
    written = sink_parquet(flaky, f"{out}/flaky")
    assert written == expected
    assert_same_rows(spark_rows(spark.read.parquet(f"{out}/flaky")),
                     spark_rows(spark.read.parquet(f"{out}/clean")))


def test_retried_task_in_a_shuffle_stage(spark, raw_dir):
    icu = read_raw(spark, raw_dir, "icustays", RAW_TYPES["icustays"]).repartition(4)
    flaky = cleansing.clean_icustays(icu.filter(fail_first_attempt("row_id")))
    assert_same_rows(spark_rows(flaky), spark_rows(cleansing.clean_icustays(icu)))

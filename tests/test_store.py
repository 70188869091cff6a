"""The parted store: loads that stop, months replaced alone, and merged admissions.

All records are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake import jobs
from carelake.plans import lab_store
from carelake.sources import store
from carelake.streaming.admissions import merge_admissions, read_current
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.test_cleansing_rules import raw


def labs(spark, rows):
    return spark.createDataFrame(rows, "row_id long, charttime string, valuenum double").withColumn(
        "charttime", F.col("charttime").cast("timestamp_ntz"))


FIRST = [(1, "2015-01-31 23:59:59", 1.0), (1, "2015-01-31 23:59:59", 1.0), (2, "2015-02-01", 2.0), (3, None, 3.0)]


def files(df):
    return sorted(df.inputFiles())


def test_months_are_read_and_replaced_alone(spark, tmp_path):
    root = str(tmp_path)
    assert lab_store.load_months(labs(spark, FIRST), root) == ["2015-01", "2015-02", "undated"]
    whole = lab_store.read_months(spark, root)
    assert_same_rows(spark_rows(whole), spark_rows(labs(spark, FIRST)))
    january, others = (files(lab_store.read_months(spark, root, m)) for m in (["2015-01"], ["2015-02", "undated"]))
    assert files(whole) == sorted(january + others)
    # A correction of January, delivered with rows of February that are not to be touched.
    lab_store.load_months(labs(spark, [(1, "2015-01-30", 9.0), (2, "2015-02-01", 9.0)]), root, ["2015-01"])
    assert files(lab_store.read_months(spark, root, ["2015-02", "undated"])) == others
    assert [r.valuenum for r in lab_store.read_months(spark, root).orderBy("valuenum").collect()] == [2.0, 3.0, 9.0]
    # A month whose rows were all withdrawn becomes empty, and others still read.
    lab_store.load_months(labs(spark, []), root, ["2015-02"])
    assert lab_store.read_months(spark, root, ["2015-02"]).count() == 0
    assert lab_store.read_months(spark, root).count() == 2
    assert len(store.unused_folders(spark, root)) == 2
    assert lab_store.read_months(spark, root, ["1999-01"]).columns == ["row_id", "charttime", "valuenum"]


def test_stopped_load_changes_nothing(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    with pytest.raises(ValueError):
        lab_store.read_months(spark, root)
    lab_store.load_months(labs(spark, FIRST), root)
    before = spark_rows(lab_store.read_months(spark, root))
    newer = labs(spark, [(r, t, v + 10) for r, t, v in FIRST])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(store, "_commit", stop)  # all rows are written, the log is not
        lab_store.load_months(newer, root)
    broken = newer.withColumn("valuenum", F.when(F.col("row_id") == 3, F.raise_error(F.lit("stop"))).otherwise(0.0))
    with pytest.raises(Exception, match="stop"):  # some rows are written
        lab_store.load_months(broken, root)
    assert_same_rows(spark_rows(lab_store.read_months(spark, root)), before)
    for _ in range(2):  # loading the same rows again changes nothing
        lab_store.load_months(newer, root)
        assert_same_rows(spark_rows(lab_store.read_months(spark, root)), spark_rows(newer))


def test_job_matches_sql(spark, odd_dir, odd_duck):
    for _ in range(2):
        out = spark_rows(jobs.store_labs_by_month(spark, odd_dir))
        assert_same_rows(out, duck_rows(odd_duck, lab_store.RESULTS_PER_MONTH_SQL))


def test_merge_keeps_one_row_per_admission(spark, tmp_path, monkeypatch):
    def deliver(*rows):
        return raw(spark, "admissions", [{"row_id": r, "hadm_id": h, "insurance": i} for r, h, i in rows])

    def current():
        return sorted((r.hadm_id, r.row_id, r.insurance) for r in read_current(spark, target).collect())

    target = str(tmp_path)
    merge_admissions(deliver(), target)
    assert current() == []
    merge_admissions(deliver((5, 1, "new"), (2, 2, "a"), (2, 2, "a"), (9, None, "lost")), target, parts=4)
    merge_admissions(deliver((4, 1, "late"), (6, 3, "b")), target)
    assert current() == [(1, 5, "new"), (2, 2, "a"), (3, 6, "b")]
    batch = deliver((7, 2, "corrected"), (8, 4, "c"))
    with monkeypatch.context() as m, pytest.raises(ZeroDivisionError):
        m.setattr(store, "_commit", lambda *_: 1 // 0)
        merge_admissions(batch, target)
    assert current() == [(1, 5, "new"), (2, 2, "a"), (3, 6, "b")]
    for _ in range(2):  # the batch is replayed after the stop, and once more
        merge_admissions(batch, target)
        assert current() == [(1, 5, "new"), (2, 7, "corrected"), (3, 6, "b"), (4, 8, "c")]
    assert all(name.endswith("-4") for name in store.current_parts(spark, target))
    merge_admissions(deliver(), target)
    assert len(current()) == 4

"""Physical plan shape: filters reach the scan, cleansing of admissions and
patients does not shuffle, the lab dictionary is broadcast, top-k reports do
not sort globally, dedup limits rows before its shuffle, and no row is
evaluated in Python."""

from __future__ import annotations

from carelake import jobs
from carelake.plans import cleansing
from carelake.sources.io import read_raw
from carelake.sources.schemas import RAW_TYPES


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_admissions_cleansing_is_narrow_and_pushed_down(spark, raw_dir):
    for table, fn in (("admissions", cleansing.clean_admissions),
                      ("patients", cleansing.clean_patients)):
        p = plan(fn(read_raw(spark, raw_dir, table, RAW_TYPES[table])))
        assert "Exchange" not in p
        assert "PushedFilters: [IsNotNull(subject_id)" in p


def test_lab_dictionary_is_broadcast(spark, raw_dir):
    p = plan(jobs.lab_value_stats_by_item(spark, raw_dir))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_top_k_reports_use_take_ordered(spark, raw_dir):
    for job in (jobs.avg_stay_by_diagnosis, jobs.icu_readmission_top, jobs.top_diagnosis_codes):
        assert "TakeOrderedAndProject" in plan(job(spark, raw_dir))


def test_dedup_limits_before_shuffle(spark, raw_dir):
    p = plan(jobs.icu_visit_histogram(spark, raw_dir))
    assert "WindowGroupLimit" in p


def test_duplicate_report_shuffles_keys_and_hashes_only(spark, raw_dir):
    grouped = [line for line in plan(jobs.duplicate_row_report(spark, raw_dir)).splitlines()
               if "Exchange hashpartitioning" in line]
    assert len(grouped) == 9  # one per table, and one more for each of the four keys
    assert not [line for line in grouped if "row_id" in line or "diagnosis" in line or "charttime" in line]


def test_report_reads_only_needed_columns(spark, raw_dir):
    df = jobs.avg_stay_by_admission_type(spark, raw_dir)
    scan = [line for line in plan(df).splitlines() if "FileScan parquet" in line][0]
    assert "diagnosis" not in scan and "insurance" not in scan


def test_no_python_evaluation(spark, raw_dir):
    for name in ("avg_stay_by_diagnosis", "lab_value_stats_by_item", "word_count",
                 "referential_integrity_report", "merge_facilities", "duplicate_row_report"):
        p = plan(getattr(jobs, name)(spark, raw_dir))
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_joins_are_equi_joins(spark, raw_dir):
    for name in ("lab_value_stats_by_item", "referential_integrity_report",
                 "lab_charttime_outside_admission", "icu_lab_abnormal_rate_by_careunit"):
        p = plan(getattr(jobs, name)(spark, raw_dir))
        assert "Join" in p, name
        assert "CartesianProduct" not in p and "NestedLoopJoin" not in p, name


def test_copied_admissions_are_not_broadcast(spark, raw_dir):
    df = jobs.lab_charttime_outside_admission(spark, raw_dir)
    df.collect()  # adaptive execution settles the join during the run
    assert "BroadcastHashJoin" not in plan(df) and "SortMergeJoin" in plan(df)


def test_next_stay_jobs_read_their_input_once(spark, raw_dir):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # reuse shows up before the run
    try:
        for name in ("hospital_readmissions_within_30_days", "icu_readmissions_within_30_days",
                     "readmission_rate_by_admission_type"):
            p = plan(getattr(jobs, name)(spark, raw_dir))
            assert "Join" not in p and "ReusedExchange" in p, name
            assert p.count("FileScan parquet") == 1, name
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)

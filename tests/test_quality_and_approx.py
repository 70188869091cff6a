"""Data-quality reports and approximate aggregates against brute force."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from carelake import jobs
from carelake.plans import approx, cleansing, quality, records
from carelake.sources.io import read_raw
from carelake.sources.schemas import RAW_TABLES, RAW_TYPES
from tests.compare import assert_same_rows, spark_rows


def test_duplicate_rows_brute_force(spark):
    rows = [(1, 10, "a"), (1, 10, "a"), (2, 10, "b"), (3, None, "c"), (4, None, "d"),
            (5, 20, None), (5, 20, None), (6, 20, float("nan").__str__())]
    df = spark.createDataFrame(rows, "row_id long, k long, v string")
    out = quality.duplicate_rows(df, "t", ["k"]).first()
    distinct = set(rows)
    per_key = Counter(r[1] for r in distinct if r[1] is not None)
    assert (out.rows, out.distinct_rows, out.copies, out.conflicting_keys) == (
        len(rows), len(distinct), len(rows) - len(distinct),
        sum(1 for n in per_key.values() if n > 1))


def test_rows_that_look_alike_are_no_copies(spark):
    nan = float("nan")
    rows = [(1, "a", None, 0.0, [1, None]), (1, "a", None, -0.0, [1, None]),  # equal to Spark
            (1, None, "a", 0.0, [1, None]), (1, "a", None, 0.0, [None, 1]), (1, "a", "", 0.0, [1, None]),
            (1, "a", None, None, [1, None]), (2, "ab", "c", nan, None), (2, "ab", "c", nan, None),
            (2, "a", "bc", nan, None), (None, None, None, None, None), (None, None, None, None, None),
            (None, "", None, None, None), (3, None, None, 1.0, []), (3, None, None, 1.0, [])]
    df = spark.createDataFrame(rows, "k long, a string, `b.c` string, x double, items array<int>")
    for key, conflicts in ((["k"], 2), ([], 0)):
        assert tuple(quality.duplicate_rows(df, "t", key).first()) == ("t", 14, df.distinct().count(), 4, conflicts)


def test_referential_integrity_brute_force(spark):
    patients = spark.createDataFrame([(1,), (2,), (None,)], "subject_id long")
    admissions = spark.createDataFrame([(1, 100), (3, 101), (None, 102), (3, None)],
                                       "subject_id long, hadm_id long")
    tables = {"patients": patients, "admissions": admissions}
    checks = (("admissions", "subject_id", "patients", "subject_id"),)
    out = quality.referential_integrity_report(tables, checks).collect()
    assert [tuple(r) for r in out] == [("admissions", "subject_id", 4, 1, 2)]


def test_approx_distinct_within_five_percent(spark, raw_dir):
    labs = cleansing.lab_rows_kept(read_raw(spark, raw_dir, "labevents", RAW_TYPES["labevents"]))
    est = approx.approx_distinct_patients_per_item(labs)
    exact = labs.groupBy("itemid").agg(F.countDistinct("subject_id").alias("exact"))
    joined = est.join(exact, "itemid").collect()
    assert joined and all(abs(r.approx_patients - r.exact) <= 0.05 * r.exact for r in joined)


def _rank_ok(values: list[float], estimate: float, q: float) -> bool:
    """True when some position of ``estimate`` in the sorted values lies within
    1% of n of rank q * n."""
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < estimate)
    hi = sum(1 for v in values if v <= estimate)
    target, slack = q * n, 0.01 * n + 1
    return lo - slack <= target <= hi + slack


def test_approx_quantiles_rank_bound(spark, raw_dir):
    adm = cleansing.clean_admissions(read_raw(spark, raw_dir, "admissions", RAW_TYPES["admissions"]))
    est = {r.admission_type: r for r in approx.approx_stay_quantiles_by_type(adm).collect()}
    groups: dict[str, list[float]] = {}
    for r in adm.select("admission_type", "stay_length").collect():
        groups.setdefault(r.admission_type, []).append(r.stay_length)
    for t, values in groups.items():
        assert est[t].n == len(values)
        assert _rank_ok(values, est[t].p50, 0.5) and _rank_ok(values, est[t].p90, 0.9)


def test_approx_lab_median_rank_bound(spark, raw_dir):
    labs = cleansing.lab_rows_kept(read_raw(spark, raw_dir, "labevents", RAW_TYPES["labevents"]))
    est = {r.itemid: r.median_value for r in approx.approx_lab_value_median_by_item(labs).collect()}
    groups: dict[int, list[float]] = {}
    for r in labs.select("itemid", "valuenum").collect():
        groups.setdefault(r.itemid, []).append(r.valuenum)
    assert all(_rank_ok(v, est[k], 0.5) for k, v in groups.items())


def test_profile_table_job_matches_written_tables(spark, raw_dir):
    prof = jobs.profile_table(spark, raw_dir).collect()
    written = {r.table_name: r.rows_written for r in jobs.run_cleansing(spark, raw_dir).collect()}
    assert {r.table_name for r in prof} == set(written)
    assert all(r.row_count == written[r.table_name] for r in prof)
    types = {(r.table_name, r.column_name): r.data_type for r in prof}
    assert types[("labevents", "charttime")] == "timestamp_ntz"
    assert types[("admissions", "admittime")] == "date"
    assert types[("patients", "age")] == "double"
    positions = [r.position for r in prof if r.table_name == "labevents"]
    assert positions == list(range(1, 11))


def test_latest_records_are_idempotent(spark, raw_dir):
    adm = read_raw(spark, raw_dir, "admissions", RAW_TYPES["admissions"])
    once = records.latest_admission_records(adm)
    twice = records.latest_admission_records(once)
    merged = records.latest_admission_records(adm.unionByName(once))
    expected = spark_rows(once)
    assert_same_rows(spark_rows(twice), expected)
    assert_same_rows(spark_rows(merged), expected)
    assert once.groupBy("hadm_id").count().filter("count > 1").count() == 0
    assert once.filter("hadm_id IS NULL").count() == 0


def test_reports_on_empty_tables_hold_zeros(spark, raw_dir):
    tables = {t: read_raw(spark, raw_dir, t, RAW_TYPES.get(t)).limit(0) for t in RAW_TABLES}
    rows = quality.referential_integrity_report(tables).collect()
    assert len(rows) == len(quality.INTEGRITY_CHECKS)
    assert all(tuple(r)[2:] == (0, 0, 0) for r in rows)
    copies = quality.duplicate_row_report(tables, quality.NATURAL_KEYS).collect()
    assert all(tuple(r)[1:] == (0, 0, 0, 0) for r in copies)

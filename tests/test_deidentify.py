"""The research copy: no ids, no ages above 89, and every interval intact."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from carelake import jobs
from carelake.plans.deidentify import deidentified_stays, keyed_hash
from carelake.sources.io import output_dir
from tests.test_patients import day, stays

# Made up for these tests.
SECRET = b"a secret of the tests"


@pytest.mark.parametrize("secret", [SECRET, b"long" * 30])
def test_keyed_hash_is_hmac(spark, secret):
    found = spark.range(1).select(keyed_hash(secret, F.lit("subject_id:7"))).first()[0]
    assert found == hmac.new(secret, b"subject_id:7", hashlib.sha256).hexdigest()


def test_stays_by_hand(spark):
    people = spark.createDataFrame([(1, day(-90 * 365)), (2, day(10)), (4, day(-89 * 365 - 364))], "subject_id long, dob date")
    admissions = stays(spark, [(1, 10, 0, 4), (1, 11, 400, 410), (2, 20, 5, 9), (2, 21, 10, 12), (3, 30, 0, 1), (4, 40, 0, 1)])
    admissions = admissions.withColumn("hospital_expire_flag", F.lit(0))
    rows = deidentified_stays(admissions, people, SECRET).collect()
    assert sorted((r.stay_length, r.days_since_first, r.age) for r in rows if r.age is not None) == [
        (1, 0, 89), (2, 5, 0), (4, 0, 90), (10, 400, 90)]
    assert len(rows) == 6 and len({r.patient_key for r in rows}) == 4 and len({r.stay_key for r in rows}) == 6
    for r in rows:
        assert (r.discharge_date - r.admit_date).days == r.stay_length
    firsts = {r.patient_key: r.admit_date - dt.timedelta(r.days_since_first) for r in rows}
    assert all(firsts[r.patient_key] == r.admit_date - dt.timedelta(r.days_since_first) for r in rows)
    again = deidentified_stays(admissions, people, SECRET).collect()
    other = deidentified_stays(admissions, people, b"another").collect()
    assert sorted(again) == sorted(rows)
    assert not {r.patient_key for r in other} & {r.patient_key for r in rows}


def test_written_tables_still_join_and_keep_intervals(spark, odd_dir):
    jobs.deidentify_extracts(spark, odd_dir, SECRET)
    root = output_dir(spark, "deidentified", odd_dir)
    tables = {t: spark.read.parquet(f"{root}/{t}") for t in ("patients", "admissions", "icustays", "diagnoses_icd", "labevents")}
    for df in tables.values():
        assert not {"row_id", "subject_id", "hadm_id", "icustay_id", "dob", "age", "diagnosis", "value"} & set(df.columns)
    gap = (F.col("charttime") - F.col("admittime")).cast("string").alias("gap")
    same = ["patient_key", "stay_key"]
    copied = tables["labevents"].join(tables["admissions"], same)
    original = jobs._lab_rows(spark, odd_dir).join(jobs._current_admissions(spark, odd_dir), ["subject_id", "hadm_id"])
    assert copied.count() > 0
    assert sorted(map(str, copied.select("itemid", gap).collect())) == sorted(map(str, original.select("itemid", gap).collect()))

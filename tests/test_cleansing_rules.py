"""Edge cases of the cleansing rules on small hand-built raw rows.

All names, ids and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from carelake.operators import numeric_code_pattern
from carelake.plans import cleansing
from carelake.sources.io import read_raw
from carelake.sources.schemas import RAW_TYPES
from tests.compare import assert_same_rows, spark_rows


def raw(spark, table, rows):
    """Raw rows given as dicts; missing columns are NULL."""
    cols = RAW_TYPES[table]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    ddl = ", ".join(f"`{c}` {t}" for c, t in cols.items())
    return spark.createDataFrame(data, ddl)


def adm(row_id, admit, disch, **kw):
    return {"row_id": row_id, "subject_id": 1, "hadm_id": 100 + row_id,
            "admittime": admit, "dischtime": disch, **kw}


def test_stay_length_counts_midnights(spark):
    df = raw(spark, "admissions", [
        adm(1, "2015-01-01 23:59:00", "2015-01-02 00:01:00"),
        adm(2, "2015-01-01 00:01:00", "2015-01-01 23:59:00"),
        adm(3, "2015-01-01", "2015-12-31"),
        adm(4, "2015-01-01", "2016-01-01"),
        adm(5, "2015-01-02", "2015-01-01"),
    ])
    out = {r.row_id: r.stay_length for r in cleansing.clean_admissions(df).collect()}
    assert out == {1: 1, 3: 364}


def test_bad_date_text(spark):
    df = raw(spark, "admissions", [
        adm(1, "junk", "2015-01-03 00:00:00"),
        adm(2, "2015-01-01 10:00:00", "2015-01-03 00:00:00", deathtime="junk"),
        adm(3, "2015-02-31 10:00:00", "2015-03-03 00:00:00"),
        adm(4, "31/02/2013", "2015-03-03 00:00:00"),
        adm(5, "0000-00-00 00:00:00", "2015-03-03 00:00:00"),
        adm(6, "", "2015-03-03 00:00:00"),
    ])
    rows = cleansing.clean_admissions(df).collect()
    assert [(r.row_id, r.admittime, r.deathtime) for r in rows] == [
        (2, dt.date(2015, 1, 1), None)]


def test_diagnosis_text(spark):
    texts = ["S/P FALL", "SEPSIS;UTI", "?!", None, "Café x", "a\tb  C"]
    df = raw(spark, "admissions", [adm(i, "2015-01-01", "2015-01-03", diagnosis=t)
                                   for i, t in enumerate(texts)])
    out = {r.row_id: r.diagnosis for r in cleansing.clean_admissions(df).collect()}
    assert out == {0: "sp fall", 1: "sepsisuti", 2: "", 3: None, 4: "cafx", 5: "a\tb  c"}


def test_admission_type_recode_and_distribution(spark):
    types = ["URGENT", "urgent", "NEWBORN", None, "EMERGENCY", "Emergency ", "ELECTIVE"]
    df = raw(spark, "admissions", [adm(i, "2015-01-01", "2015-01-03", admission_type=t)
                                   for i, t in enumerate(types)])
    out = [r.admission_type for r in cleansing.clean_admissions(df).orderBy("row_id").collect()]
    assert out == ["URGENT", "OTHER", "OTHER", "OTHER", "EMERGENCY", "OTHER", "ELECTIVE"]
    dist = {r.admission_type: r["count"]
            for r in cleansing.admission_type_distribution(df).collect()}
    assert dist == {t: 1 for t in types}


def pat(row_id, gender="M", dob="1950-01-01", dod=None):
    return {"row_id": row_id, "subject_id": row_id, "gender": gender, "dob": dob, "dod": dod,
            "expire_flag": 0}


def test_patient_rules(spark):
    df = raw(spark, "patients", [
        pat(1, " f "), pat(2, "x"), pat(3, None), pat(4, "F\t"), pat(5, "m "), pat(6, ""),
        pat(7, dob="2020-12-31"), pat(8, dob="2021-01-01"), pat(9, dob="1899-12-31"),
        pat(10, dod="1950-01-01"), pat(11, dod="1949-12-31"), pat(12, dod="junk"),
        pat(13, dob="junk"),
    ])
    out = {r.row_id: r for r in cleansing.clean_patients(df).collect()}
    assert sorted(out) == [1, 2, 4, 5, 6, 7, 10, 12]
    assert {k: out[k].gender for k in (1, 2, 4, 5, 6)} == {
        1: "F", 2: "UNKNOWN", 4: "UNKNOWN", 5: "M", 6: "UNKNOWN"}
    assert out[12].dod is None
    assert out[7].age == (dt.date(2025, 1, 1) - dt.date(2020, 12, 31)).days / 365


def test_age_bounds(spark):
    as_of = dt.date(2025, 1, 1)
    kept = as_of - dt.timedelta(days=43_799)
    dropped = as_of - dt.timedelta(days=43_800)
    df = raw(spark, "patients", [pat(1, dob=str(kept)), pat(2, dob=str(dropped))])
    # Birth years must stay within 1900-2020 for these rows to reach the age rule.
    assert kept.year >= 1900 and dropped.year >= 1900
    out = cleansing.clean_patients(df, as_of="2025-01-01").collect()
    assert [r.row_id for r in out] == [1]


def diag(row_id, code, seq=1, hadm=10):
    return {"row_id": row_id, "subject_id": 1, "hadm_id": hadm, "seq_num": seq, "icd9_code": code}


def test_code_filter_as_written(spark):
    codes = ["9", "0010", "009.1", " 9 ", "10", "+10.", "4019", "V3000", "9.5x", "19", "90"]
    df = raw(spark, "diagnoses_icd", [diag(i, c, seq=i) for i, c in enumerate(codes)])
    kept = {r.icd9_code for r in cleansing.clean_diagnoses(df, as_written=True).collect()}
    assert kept == {"9", "0010", "009.1", " 9 ", "10", "+10."}


def test_code_cleanup(spark):
    df = raw(spark, "diagnoses_icd", [diag(1, " v30.00 ")])
    assert cleansing.clean_diagnoses(df, as_written=False).first().icd_code == "V3000"
    as_written = raw(spark, "diagnoses_icd", [diag(1, " 009.1 ")])
    assert cleansing.clean_diagnoses(as_written, as_written=True).first().icd_code == " 0091 "


def test_diagnosis_dedup_null_seq(spark):
    df = raw(spark, "diagnoses_icd", [diag(7, "4019", seq=None), diag(3, "4280", seq=None),
                                      diag(5, "4019", seq=2), diag(5, "4019", seq=2)])
    out = sorted((r.row_id, r.seq_num) for r in
                 cleansing.clean_diagnoses(df, as_written=False).collect())
    assert out == [(3, None), (5, 2)]


def lab(row_id, value_num, itemid=50800, value="x", charttime="2015-01-01 10:00:00"):
    return {"row_id": row_id, "subject_id": 1, "hadm_id": 10, "itemid": itemid,
            "charttime": charttime, "value": value, "valuenum": value_num,
            "valueuom": " mg/dL", "flag": " abnormal "}


def test_lab_rules(spark):
    labs = raw(spark, "labevents", [
        lab(1, 0.0), lab(2, 10000.0), lab(3, -0.01), lab(4, 10000.01), lab(5, float("nan")),
        lab(6, None), lab(7, 5.0, value="  a   b\t"), lab(8, 5.0, charttime="unknown"),
        lab(9, 5.0, itemid=99999), lab(10, 5.0, itemid=50801),
    ])
    items = spark.createDataFrame(
        [(1, 50800, "Sodium", "Blood", "Chem", None), (2, 50801, "pH", "Blood", "Gas", None),
         (3, 50801, "pH (venous)", "Blood", "Gas", None)],
        ", ".join(f"{c} {t}" for c, t in RAW_TYPES["d_labitems"].items()))
    out = cleansing.clean_labevents(labs, items)
    assert out.columns[0] == "itemid" and out.columns[-1] == "label"
    rows = out.collect()
    assert sorted(r.row_id for r in rows) == [1, 2, 7, 8, 9, 10, 10]
    by_id = {r.row_id: r for r in rows}
    assert by_id[7].value == "a b "
    assert by_id[8].charttime is None
    assert by_id[9].label is None
    assert {r.label for r in rows if r.row_id == 10} == {"pH", "pH (venous)"}
    assert by_id[1].valueuom == "MG/DL" and by_id[1].flag == "ABNORMAL"


def icu(row_id, stay, intime, outtime):
    return {"row_id": row_id, "subject_id": 1, "hadm_id": 10, "icustay_id": stay,
            "dbsource": "x", "first_careunit": " micu", "first_wardid": 1, "last_wardid": 1,
            "intime": intime, "outtime": outtime}


def test_icu_duration_and_dedup(spark):
    df = raw(spark, "icustays", [
        icu(1, 1, "2015-01-01 10:00:00", "2015-01-01 20:00:00"),
        icu(2, 2, "2015-01-01 10:00:00", "2015-01-02 01:00:00"),
        icu(3, 3, "2015-01-01", "2015-04-01"),
        icu(4, 4, "2015-01-01", "2015-04-02"),
        icu(5, 5, "2015-01-01", "2015-01-01"),
        icu(6, 5, "2015-01-01", "2015-01-03"),
        icu(8, 6, "2015-01-01", "2015-01-03"),
        icu(7, 6, "2015-01-01", "2015-01-04"),
    ])
    out = {r.icustay_id: r for r in cleansing.clean_icustays(df).collect()}
    assert sorted(out) == [2, 3, 5, 6]
    assert out[5].row_id == 6 and out[6].row_id == 7
    assert out[2].first_careunit == "MICU"
    assert "__icu_days" not in cleansing.clean_icustays(df).columns


def test_all_null_rows_are_dropped(spark):
    df = raw(spark, "admissions", [{}, adm(1, "2015-01-01", "2015-01-02")])
    assert cleansing.clean_admissions(df).count() == 1


def test_unknown_columns_pass_through(spark):
    df = raw(spark, "admissions", [adm(1, "2015-01-01", "2015-01-02")]).withColumn(
        "extra", F.lit("kept"))
    out = cleansing.clean_admissions(df)
    assert out.columns[-2:] == ["extra", "stay_length"]
    assert out.first().extra == "kept"


def test_cleansing_ignores_input_order_and_partitioning(spark, raw_dir):
    raw = {t: read_raw(spark, raw_dir, t, RAW_TYPES[t]) for t in RAW_TYPES if t in (
        "admissions", "patients", "diagnoses_icd", "labevents", "d_labitems", "icustays")}
    shuffled = {t: df.orderBy(F.rand(5)).repartition(7) for t, df in raw.items()}
    a = cleansing.cleansed_frames(raw)
    b = cleansing.cleansed_frames(shuffled)
    for t in a:
        assert_same_rows(spark_rows(a[t]), spark_rows(b[t]))
    for t, keys in (("diagnoses_icd", ["subject_id", "hadm_id", "seq_num"]), ("icustays", ["icustay_id"])):
        assert a[t].groupBy(*keys).count().filter("count > 1").count() == 0


def test_cleansed_schemas_match_declared_layout(spark, raw_dir):
    raw = {t: read_raw(spark, raw_dir, t, RAW_TYPES[t]) for t in (
        "admissions", "patients", "diagnoses_icd", "labevents", "d_labitems", "icustays")}
    for as_written in (True, False):
        frames = cleansing.cleansed_frames(raw, as_written=as_written)
        for t, df in frames.items():
            assert tuple(df.dtypes) == cleansing.CLEANSED_COLUMNS[t], t


def test_legacy_code_filter_equals_lenient_numeric_comparison(spark):
    alphabet = "019. +-V"
    codes = ["".join(p) for n in range(1, 6) for p in itertools.product(alphabet, repeat=n)]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    pattern = {r.code for r in df.filter(F.col("code").rlike(numeric_code_pattern([9, 10]))).collect()}
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        lenient = {r.code for r in df.filter("code = 9 OR code = 10").collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert len(codes) == 37_448
    assert pattern == lenient

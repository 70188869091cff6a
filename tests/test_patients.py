"""Patient reports and rejected rows on small hospital records made up here."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from carelake.plans import cleansing, patients, rejects
from carelake.sources.schemas import CLEANSED_TABLES
from tests.compare import spark_rows
from tests.test_cleansing_rules import raw

D = dt.date


def stays(spark, rows):
    """Cleansed stays: subject, hadm, admission and discharge (day of 2015), type."""
    start = D(2015, 1, 1)
    data = [(s, h, start + dt.timedelta(a), start + dt.timedelta(b), b - a, kind[0] if kind else "URGENT")
            for s, h, a, b, *kind in rows]
    return spark.createDataFrame(data, "subject_id long, hadm_id long, admittime date, dischtime date, "
                                       "stay_length int, admission_type string")


def day(n):
    return D(2015, 1, 1) + dt.timedelta(n)


def test_summary_counts_each_table_alone(spark):
    people = spark.createDataFrame([(1, "F", 40.0, None), (2, "M", 50.0, day(3))],
                                   "subject_id long, gender string, age double, dod date")
    icu = spark.createDataFrame([(1,), (1,), (1,), (9,)], "subject_id long")
    codes = spark.createDataFrame([(1, "4019"), (1, "4019"), (1, "25000")], "subject_id long, icd_code string")
    labs = spark.createDataFrame([(1, 7, dt.datetime(2015, 1, 2, 3)), (1, 7, dt.datetime(2015, 1, 2, 3)), (1, 8, None)],
                                 "subject_id long, row_id long, charttime timestamp_ntz")
    out = patients.patient_summary(people, stays(spark, [(1, 10, 0, 4), (1, 11, 9, 10)]), icu, codes, labs)
    assert sorted(map(tuple, out.collect())) == [
        (1, "F", 40.0, False, 2, 5, day(0), day(10), 3, 2, 2, dt.datetime(2015, 1, 2, 3)),
        (2, "M", 50.0, True, 0, 0, None, None, 0, 0, 0, None)]


def test_episodes_by_hand(spark):
    out = patients.hospital_episodes(stays(spark, [
        (1, 10, 0, 20), (1, 11, 2, 4), (1, 12, 15, 16),  # short stays inside a long one
        (1, 13, 20, 22), (1, 14, 23, 24),                # same day: joined; next day: a new episode
        (2, 21, 5, 6), (2, 20, 5, 9), (2, 22, 9, 10)]))
    assert sorted(map(tuple, out.collect())) == [
        (1, day(0), day(22), 4, 22, 10), (1, day(23), day(24), 1, 1, 14), (2, day(5), day(10), 3, 5, 20)]


def test_episodes_cover_the_same_days(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(30), h, a := rng.randrange(300), a + rng.randrange(1, 15)) for h in range(600)]
    episodes = spark_rows(patients.hospital_episodes(stays(spark, rows)))
    assert sum(e[3] for e in episodes) == len(rows)
    covered = {(s, day(n)) for s, _, a, b in rows for n in range(a, b + 1)}
    in_episodes = [(s, start + dt.timedelta(n)) for s, start, end, *_ in episodes for n in range((end - start).days + 1)]
    assert len(in_episodes) == len(set(in_episodes)) and set(in_episodes) == covered


def test_survival_by_hand(spark):
    # Discharged on day 10, followed to day 110, the last discharge of all.
    first = [(s, 100 + s, 5, 10) for s in range(1, 7)]
    admissions = stays(spark, [*first, (1, 200, 50, 60, "ELECTIVE"), (99, 300, 100, 110)])
    dods = {1: 30, 2: 30, 3: None, 4: 60, 5: 500, 6: 8}  # 5 died later, 6 before discharge
    people = spark.createDataFrame([(s, d and day(d)) for s, d in dods.items()], "subject_id long, dod date")
    out = patients.survival_after_discharge(admissions, people).orderBy("day").collect()
    # Five are followed; two die on day 20 and one of the remaining three on day 50.
    assert [tuple(r)[:4] for r in out] == [("URGENT", 20, 5, 2), ("URGENT", 50, 3, 1)]
    assert [r.survival for r in out] == pytest.approx([3 / 5, 3 / 5 * 2 / 3])


def test_first_day_labs_by_hand(spark):
    def at(text):
        return dt.datetime.fromisoformat(text)
    icu = spark.createDataFrame([(10, 1, at("2015-01-01 08:00")), (10, 2, at("2015-01-01 20:00"))],
                                "hadm_id long, icustay_id long, intime timestamp_ntz")
    rows = [(10, 5, 7, "2015-01-01 20:00", 3.0, "ABNORMAL"), (10, 4, 7, "2015-01-01 20:00", 4.0, None),
            (10, 4, 7, "2015-01-01 20:00", 4.0, None),  # a copy
            (10, 3, 7, "2015-01-02 08:00", 9.0, "DELTA"), (10, 2, 7, "2015-01-01 07:59", 1.0, None),
            (11, 1, 7, "2015-01-01 20:00", 1.0, None), (10, 6, 7, None, 1.0, None)]
    labs = spark.createDataFrame([(h, r, i, t and at(t), v, f) for h, r, i, t, v, f in rows],
                                 "hadm_id long, row_id long, itemid long, charttime timestamp_ntz, valuenum double, "
                                 "flag string")
    assert sorted(map(tuple, patients.icu_first_day_labs(icu, labs).collect())) == [
        (1, 7, 2, 3.0, 4.0, 3.5, 4.0, 1), (2, 7, 3, 3.0, 9.0, 16 / 3, 4.0, 1)]


def test_comorbidity_by_hand(spark):
    cases = {1: (["4280", "428", "41001"], 2), 2: (["25001", "25051"], 2), 3: (["1749", "1970"], 6),
             4: (["5712", "5723"], 3), 5: (["4019", "173", "V433", "71480"], 0), 6: (["042", "V434"], 7),
             7: (["1729", "3441", "585"], 6)}
    rows = [(h, code) for h, (codes, _) in cases.items() for code in [*codes, codes[0]]]
    for order in (rows, rows[::-1]):
        table = spark.createDataFrame(order, "hadm_id long, icd_code string")
        assert dict(map(tuple, patients.comorbidity_scores(table).collect())) == {h: s for h, (_, s) in cases.items()}


def icu_row(row_id, intime, outtime, icustay_id=1):
    return {"row_id": row_id, "subject_id": 1, "hadm_id": 1, "icustay_id": icustay_id, "intime": intime, "outtime": outtime}


def test_first_failed_rule_is_the_reason(spark):
    def reasons(table, rows, **kw):
        return sorted((r.row_id, r.reason) for r in rejects.rejected_rows(raw(spark, table, rows), table, **kw).collect())

    ids = {"subject_id": 1, "hadm_id": 1}
    assert reasons("admissions", [
        {"row_id": 1, **ids, "admittime": "junk"}, {"row_id": 2, **ids, "admittime": "junk", "dischtime": "2015-01-01"},
        {"row_id": 3, **ids, "admittime": "2015-01-02", "dischtime": "2015-01-01"},
        {"row_id": 4, **ids, "admittime": "2015-01-01 01:00:00", "dischtime": "2015-01-01 02:00:00"},
        {"row_id": 5, **ids, "admittime": "2015-01-01", "dischtime": "2015-01-02", "deathtime": "junk"}]) == [
            (1, "missing"), (2, "unreadable"), (3, "order"), (4, "range")]
    assert reasons("patients", [
        {"row_id": 1, "subject_id": 1, "gender": "F", "dob": "1899-01-01", "dod": "1898-01-01"},
        {"row_id": 2, "subject_id": 1, "gender": "F", "dob": "1899-01-01", "dod": "junk"}]) == [
            (1, "order"), (2, "range")]
    assert reasons("labevents", [
        {"row_id": n, **ids, "itemid": 1, "charttime": "junk", "valuenum": v}
        for n, v in enumerate([float("nan"), -1.0, 0.0, 10000.0])]) == [(0, "missing"), (1, "range")]
    codes = [{"row_id": 1, **ids, "seq_num": 1, "icd9_code": "009"}, {"row_id": 2, **ids, "seq_num": 1, "icd9_code": "9"},
             {"row_id": 3, **ids, "seq_num": 1, "icd9_code": "4019"}]
    assert reasons("diagnoses_icd", codes) == [(2, "duplicate"), (3, "code")]
    assert reasons("diagnoses_icd", codes, as_written=False) == [(2, "duplicate"), (3, "duplicate")]
    # The first valid row of a stay is kept; its copy and later versions are duplicates.
    assert reasons("icustays", [
        icu_row(1, "2015-01-05", "2015-01-01"), icu_row(2, "2015-01-01", "2015-01-03"),
        icu_row(2, "2015-01-01", "2015-01-03"), icu_row(3, "2015-01-01", "2015-01-04")]) == [
            (1, "range"), (2, "duplicate"), (3, "duplicate")]


def test_rejected_and_kept_rows_make_up_the_raw_table(spark, odd_dir, tmp_path):
    tables = cleansing.read_cleansing_inputs(spark, odd_dir)
    frames = cleansing.cleansed_frames(tables) | {"labevents": cleansing.lab_rows_kept(tables["labevents"])}
    for _ in range(2):  # a rerun replaces the quarantine tables
        folders = rejects.quarantine(spark, tables, str(tmp_path))
    listed = {r.table_name: r["count"] for r in rejects.rejection_list(spark, folders).groupBy("table_name").count().collect()}
    for table in CLEANSED_TABLES:
        quarantined = spark.read.parquet(folders[table])
        assert quarantined.columns == [*tables[table].columns, "reason"]
        assert listed[table] == quarantined.count()
        kept = sorted(r.row_id for r in frames[table].select("row_id").collect())
        rejected = [r.row_id for r in quarantined.select("row_id").collect()]
        assert sorted(kept + rejected) == sorted(r.row_id for r in tables[table].select("row_id").collect())

"""Corrections, lab times and shared diagnoses on small hospital records made up here."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from carelake.plans import cleansing
from carelake.plans.corrections import corrections
from carelake.plans.lab_times import assign_labs_to_admissions, icu_hourly_labs
from carelake.plans.patterns import comorbidity_patterns


def test_corrections_by_hand(spark):
    nan = float("nan")
    rows = [(3, 1, "a", 2.0), (1, 1, "A", 0.0001), (1, 1, "A", 0.0001), (7, 1, "A", None),  # undone: two changes
            (2, 2, None, nan), (5, 2, None, nan), (9_000_000, 2, " ", 1e20),                # equal, then far later
            (4, None, "x", 1.0), (6, None, "y", 1.0)]
    df = spark.createDataFrame(rows, "row_id long, id long, `first-name` string, los double")
    assert sorted(map(tuple, corrections(df, ["id"]).collect()), key=str) == sorted([
        (3, 1, "first-name", "A", "a"), (3, 1, "los", "0.0001", "2"),
        (7, 3, "first-name", "a", "A"), (7, 3, "los", "2", None),
        (9_000_000, 5, "first-name", None, " "), (9_000_000, 5, "los", "NaN", "100000000000000000000")], key=str)


def test_corrections_replay_to_the_latest_version(spark):
    rng = random.Random(2)
    rows = [(i * 300_000, rng.randrange(6), rng.choice("ab"), rng.choice([None, 1, 2])) for i in range(200)]
    df = spark.createDataFrame(rows, "row_id long, id long, a string, b int")
    state = {}
    for _, key, a, b in rows:
        state.setdefault(key, {"a": a, "b": None if b is None else str(b)})
    keys = {row_id: key for row_id, key, *_ in rows}
    for change in sorted(corrections(df, ["id"]).collect()):
        assert state[keys[change.row_id]][change.column_name] == change.old_value
        state[keys[change.row_id]][change.column_name] = change.new_value
    latest = {key: {"a": a, "b": None if b is None else str(b)} for _, key, a, b in rows}
    assert state == latest


LABS = ("row_id long, subject_id long, hadm_id long, itemid long, charttime string, value string, valuenum double, "
        "valueuom string, flag string")


def lab(row_id, subject, hadm, time):
    return (row_id, subject, hadm, 5, time, "1", 1.0, "mg", None)


def test_labs_get_the_stay_they_were_taken_in(spark):
    stays = spark.createDataFrame([
        (1, 12, "2015-01-01", "2015-01-20 10:00:00"), (1, 11, "2015-01-05 08:00:00", "2015-01-06 08:00:00"),
        (1, 10, "2015-01-05 08:00:00", "2015-01-07 08:00:00"), (1, 13, "2015-01-05 09:00:00", None),
        (None, 14, "2015-01-01", "2016-01-01")], "subject_id long, hadm_id long, admittime string, dischtime string")
    labs = spark.createDataFrame([
        lab(1, 1, None, "2015-01-05 08:00:00"), lab(1, 1, None, "2015-01-05 08:00:00"),  # tie: smallest id, copies alike
        lab(2, 1, None, "2015-01-01"), lab(3, 1, None, "2015-01-20 10:00:00"), lab(4, 1, None, "2015-01-20 10:00:01"),
        lab(5, 1, 99, "2015-01-05 08:00:00"), lab(6, None, None, "2015-01-05"), lab(7, 1, None, "soon"),
        lab(8, 1, None, None), lab(9, 2, None, "2015-01-05")], LABS)
    out = assign_labs_to_admissions(labs, stays)
    assert out.columns == [*labs.columns, "assigned"]
    assert sorted((r.row_id, r.hadm_id, r.assigned) for r in out.collect()) == [
        (1, 10, True), (1, 10, True), (2, 12, True), (3, 12, True), (4, None, False), (5, 99, False),
        (6, None, False), (7, None, False), (8, None, False), (9, None, False)]
    assert cleansing.lab_rows_kept(out).count() == 5


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_hourly_series_by_hand(spark, zone):
    # The night in which Berlin's clocks skip an hour; hospital times have no zone.
    start = dt.datetime(2015, 3, 29, 0, 30)

    def at(hours, minutes=0):
        return start + dt.timedelta(hours=hours, minutes=minutes)

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        icu = spark.createDataFrame([(1, 7, start, at(6)), (1, 8, at(4), at(5, 1))],
                                    "hadm_id long, icustay_id long, intime timestamp_ntz, outtime timestamp_ntz")
        labs = spark.createDataFrame(
            [(1, 1, 5, at(1), 10.0), (1, 1, 5, at(1), 10.0), (1, 2, 5, at(1, 59), 12.0), (1, 3, 5, at(1, 59), 13.0),
             (1, 4, 5, at(4), 20.0), (1, 5, 5, at(6), 99.0), (1, 6, 5, None, 99.0), (2, 7, 5, at(1), 99.0)],
            "hadm_id long, row_id long, itemid long, charttime timestamp_ntz, valuenum double")
        assert sorted(map(tuple, icu_hourly_labs(icu, labs).collect())) == [
            (7, 5, 1, 13.0, 3), (7, 5, 2, 13.0, 0), (7, 5, 3, 13.0, 0), (7, 5, 4, 20.0, 1), (7, 5, 5, 20.0, 0),
            (8, 5, 0, 20.0, 1), (8, 5, 1, 20.0, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_patterns_equal_brute_force(spark):
    rng = random.Random(8)
    held = {h: set(rng.sample("ABCDEFG", rng.randrange(1, 6))) for h in range(700)}
    rows = [(h, c) for h, codes in held.items() for c in [*codes, min(codes)]]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "hadm_id long, icd_code string")
    share = {c: sum(c in codes for codes in held.values()) / 700 for c in "ABCDEFG"}
    expected = {}
    for size in range(2, 8):
        for items in itertools.combinations("ABCDEFG", size):
            n, by_chance = sum(set(items) <= codes for codes in held.values()), 1.0
            for c in items:
                by_chance *= share[c]
            if n >= 7:
                expected[",".join(items)] = (size, n, pytest.approx(n / 700 / by_chance))
    assert {r.codes: tuple(r)[1:] for r in comorbidity_patterns(df).collect()} == expected


def test_patterns_need_enough_admissions(spark):
    four = spark.createDataFrame([(h, c) for h in range(4) for c in "AB"], "hadm_id long, icd_code string")
    five = four.union(spark.createDataFrame([(4, "A"), (4, "B"), (5, "C")], four.schema))
    assert comorbidity_patterns(four).collect() == comorbidity_patterns(four.limit(0)).collect() == []
    assert [(r.codes, r.size, r.n_admissions, round(r.lift, 9)) for r in comorbidity_patterns(five).collect()] == [
        ("A,B", 2, 5, 1.2)]

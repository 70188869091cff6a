"""Report rules on small built tables, against brute force in Python."""

from __future__ import annotations

import datetime as dt
import random

from carelake.plans import reports


def test_next_stay_matches_brute_force_with_hot_patient(spark):
    rng = random.Random(11)
    start = dt.datetime(2015, 1, 1)
    rows = []
    for stay in range(1, 1500):
        # Patient 1 holds most stays; several share a day or even an intime.
        subject = 1 if stay % 4 else rng.choice([2, 3, 4])
        intime = start + dt.timedelta(hours=rng.randrange(0, 24 * 200, 3))
        outtime = intime + dt.timedelta(hours=rng.randrange(1, 72))
        rows.append((subject, stay, intime, outtime))
    df = spark.createDataFrame(rows, "subject_id long, icustay_id long, "
                                     "intime timestamp_ntz, outtime timestamp_ntz")
    expected = set()
    by_subject: dict[int, list] = {}
    for r in rows:
        by_subject.setdefault(r[0], []).append(r)
    for stays in by_subject.values():
        stays.sort(key=lambda r: (r[2], r[1]))
        for cur, nxt in zip(stays, stays[1:]):
            days = (nxt[2].date() - cur[3].date()).days
            if 0 <= days <= 30:
                expected.add((cur[0], cur[1], nxt[1], days))
    got = {tuple(r) for r in reports.icu_readmissions_within_30_days(df).collect()}
    assert got == expected, (sorted(got - expected)[:5], sorted(expected - got)[:5])
    assert len(expected) > 100


def test_avg_stay_by_diagnosis_ranks_on_rounded_value(spark):
    # Means 1.005 and 1.0049 both round to 1.01 and 1.0; ties broken by text, NULL last.
    rows = ([("b", 1)] * 199 + [("b", 2)]) + [("a", 3), (None, 3), ("c", 1)]
    df = spark.createDataFrame(rows, "diagnosis string, stay_length int")
    out = [tuple(r) for r in reports.avg_stay_by_diagnosis(df, k=3).collect()]
    assert out == [("a", 3.0, 1), (None, 3.0, 1), ("b", 1.01, 200)]


def test_mortality_rate_by_age_totals(spark):
    rows = [(29.99, None), (30.0, dt.date(2020, 1, 1)), (60.0, None), (60.01, dt.date(2020, 1, 1)),
            (None, None), (70.0, None)]
    df = spark.createDataFrame(rows, "age double, dod date")
    out = [tuple(r) for r in reports.mortality_rate_by_age(df).collect()]
    assert out == [("30-60", 2, 1, 50.0), (">60", 3, 1, 33.33), ("<30", 1, 0, 0.0)]
    assert sum(r[1] for r in out) == len(rows)

"""Operators, facility merge and reports with results worked out by hand.

All names, addresses and records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelake import operators as op
from carelake.functions.columns import array_item, band
from carelake.operators import summaries
from carelake.plans import harmonize, reports
from carelake.sources import io
from carelake.sources.schemas import RAW_TYPES

STAYS = "diagnosis string, admission_type string, stay_length int"


def rows(df):
    return [tuple(r) for r in df.collect()]


def unordered(df):
    return sorted(rows(df), key=repr)


def pairs(spark, *values):
    return spark.createDataFrame(list(values), "k string, n int")


def test_scans(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"id": 1, "f": {"x": [1.5, 2.5]}}\n{"id": 2, "f": null}\n')
    nested = io.scan_json(spark, str(tmp_path / "a.json"), "id int, f struct<x:array<double>>")
    assert unordered(nested.select("id", array_item("f.x", 1), array_item("f.x", 2))) == [(1, 2.5, None), (2, None, None)]
    pairs(spark, ("a", 1), (None, 2)).write.parquet(str(tmp_path / "p"))
    assert unordered(io.scan_parquet(spark, str(tmp_path / "p"))) == [("a", 1), (None, 2)]


def test_rows_and_columns(spark):
    df = pairs(spark, ("a", 1), (None, 2), (None, None))
    assert unordered(op.drop_empty_rows(df)) == [("a", 1), (None, 2)]
    assert unordered(op.select_columns(df, ["n", F.col("k").alias("key")])) == [(1, "a"), (2, None), (None, None)]
    assert unordered(op.derive_columns(df, {"n": "n * 10", "m": F.col("n") + 1})) == [
        ("a", 10, 2), (None, 20, 3), (None, None, None)]
    tagged = op.add_constants(df, {"tag": ("x", "string"), "later": (None, "date")})
    assert tagged.dtypes[2:] == [("tag", "string"), ("later", "date")] and rows(tagged)[0] == ("a", 1, "x", None)
    assert op.drop_columns(df, ["k", "unknown"]).columns == ["n"]
    flat = op.flatten_fields(df.select("n", F.struct("k").alias("s")), {"key": "s.k"}, keep=["n"])
    assert flat.columns == ["n", "key"] and rows(flat)[0] == (1, "a")


def test_groups_and_order(spark):
    df = pairs(spark, ("a", 1), ("a", 4), ("b", None), (None, 3), (None, 5))
    assert unordered(op.mean_by(df, ["k"], "n")) == [("a", 2.5), ("b", None), (None, 4.0)]
    assert unordered(op.repeated_keys(df, ["k"])) == [("a", 2), (None, 2)]
    assert rows(summaries.row_count(df)) == [(5,)]
    assert [r[1] for r in rows(op.sort_desc(df, "n"))] == [5, 4, 3, 1, None]
    assert rows(op.preview(df, 2, [F.col("n").desc()])) == [(None, 5), ("a", 4)]
    assert op.preview(df, 3).count() == 3
    ages = pairs(spark, ("", 9), ("", 10), ("", 20), ("", 21), ("", None))
    bands = [("low", None, 9), ("mid", 10, 20)]
    assert [r[0] for r in rows(ages.select(band("n", bands, "else")))] == ["low", "mid", "mid", "else", "else"]


def test_unions(spark):
    df = pairs(spark, ("a", 1))
    other = spark.createDataFrame([(2, "b", True)], "n int, k string, extra boolean")
    assert unordered(op.union_by_name(df, other.drop("extra"), df)) == [("a", 1), ("a", 1), ("b", 2)]
    assert unordered(op.union_by_name(df, other, allow_missing=True)) == [("a", 1, None), ("b", 2, True)]
    assert unordered(op.union_all(df, other.select(F.lit("c"), "n"))) == [("a", 1), ("c", 2)]


def test_facilities_merged_by_hand(spark):
    permit = {"OBJECTID": 1, "HSISID": "0409", "NAME": "TEST DINER", "ADDRESS1": "1 A ST", "CITY": "Cary", "STATE": "NC",
              "POSTALCODE": "27511", "PHONENUMBER": "555", "RESTAURANTOPENDATE": "2011-05-09T00:00:00.000Z",
              "FACILITYTYPE": "Restaurant", "PERMITID": 7, "X": -78.5, "Y": 35.5}
    types = RAW_TYPES["facility_permits"]
    permits = spark.createDataFrame([tuple(permit.get(c) for c in types)], ", ".join(f"`{c}` {t}" for c, t in types.items()))
    fields = ("id string, premise_name string, premise_address1 string, premise_address2 string, premise_city string, "
              "premise_state string, premise_zip string, premise_phone string, opening_date string, closing_date string, "
              "type_description string, geolocation array<double>")
    listings = spark.createDataFrame(
        [(("56", "TEST CAFE", "2 B ST", "Unit 1", "DURHAM", "NC", "27701", None, "1994-09-01", "2001-02-03",
           "1 - Food Stand", [36.0, -78.9]),),
         (("57", None, None, None, None, None, None, None, None, None, "Food-Stand", [36.0]),)],
        f"fields struct<{fields.replace(' string', ':string').replace(' array', ':array')}>")
    wake = ("0409", "TEST DINER", "1 A ST", None, "Cary", "NC", "27511", "555", dt.date(2011, 5, 9), None, "Restaurant",
            -78.5, 35.5, "Wake", "NC_Wake_0409")
    durham = [("56", "TEST CAFE", "2 B ST", "Unit 1", "DURHAM", "NC", "27701", None, dt.date(1994, 9, 1),
               dt.date(2001, 2, 3), "Food Stand", 36.0, -78.9, "Durham", "NC_Durham_56"),
              ("57", *[None] * 10, 36.0, None, "Durham", None)]
    assert rows(harmonize.harmonize_permits(permits)) == [wake]
    assert unordered(harmonize.harmonize_listings(listings)) == durham
    assert unordered(harmonize.merge_facilities(permits, listings)) == sorted([wake, *durham], key=repr)


def test_stay_reports_by_hand(spark):
    stays = spark.createDataFrame([("flu", "URGENT", 1), ("flu", "OTHER", 2), ("flu", "OTHER", 2), ("fall", "URGENT", 4),
                                   ("cut", "URGENT", 4), (None, "OTHER", 9)], STAYS)
    assert rows(reports.avg_stay_by_diagnosis(stays, 3)) == [(None, 9.0, 1), ("cut", 4.0, 1), ("fall", 4.0, 1)]
    assert rows(reports.avg_stay_by_diagnosis(stays))[3] == ("flu", 1.67, 3)
    assert rows(reports.admissions_per_diagnosis(stays, 3)) == [("flu", 3), ("cut", 1), ("fall", 1)]
    assert unordered(reports.avg_stay_by_admission_type(stays)) == [("OTHER", 13 / 3), ("URGENT", 3.0)]
    assert unordered(reports.avg_stay_all_diagnoses(stays)) == [("cut", 4.0), ("fall", 4.0), ("flu", 5 / 3), (None, 9.0)]


def test_patient_reports_by_hand(spark):
    icu = spark.createDataFrame([(s,) for s in (5, 5, 3, 3, 8, 8, 8, 1)], "subject_id long")
    assert rows(reports.icu_readmission_top(icu, 2)) == [(8, 3), (3, 2)]
    assert unordered(reports.repeat_icu_visits(icu)) == [(3, 2), (5, 2), (8, 3)]
    people = spark.createDataFrame([("F", 20.0), ("F", 41.0), ("UNKNOWN", 7.0)], "gender string, age double")
    assert unordered(reports.avg_age_by_gender(people)) == [("F", 30.5), ("UNKNOWN", 7.0)]

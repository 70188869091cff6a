"""CSV extracts without declared types, on files made up here."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from carelake.plans import cleansing
from carelake.sources import inferred, io
from carelake.sources.schemas import RAW_TYPES

COLUMNS = {
    "ID": (["1", "-2", "+30"], "integer"),
    "BIG": (["1", "99999999999999999999", ""], "integer"),
    "VALUE": (["1", "NaN", "-Infinity"], "number"),
    "RATE": (["1.", "2.5e-3", ".5"], "number"),
    "SEEN": (["2015-01-31", "", "2015-02-28 23:59:59"], "time"),
    "JUNK": (["2015-01-31", "2015-02-28", "2015-02-30"], "text"),
    "EDGE": (["1", " 2", "3"], "text"),
    "NONE": (["", '""', ""], "text"),
    "CODE": (["1", "2", '"3, ""x"""'], "text"),
}


def written(folder, name, order, rows=range(3)):
    lines = [",".join(order)] + [",".join(COLUMNS[c][0][i] for c in order) for i in rows]
    (folder / name).write_text("\n".join(lines) + "\n")


def test_kinds_by_hand_in_any_order(spark, tmp_path):
    names = list(COLUMNS)
    for i in range(3):
        folder = tmp_path / str(i)
        folder.mkdir()
        written(folder, "PATIENTS.csv", names, random.Random(i).sample(range(3), 3))
        random.Random(i).shuffle(names)
        out = {r.column_name: r for r in inferred.source_report(spark, str(folder), ["patients"]).collect()}
        assert {c: r.kind for c, r in out.items()} == {c.lower(): kind for c, (_, kind) in COLUMNS.items()}
        assert all(r.rows == 3 for r in out.values())
        assert (out["none"].filled, out["seen"].filled, out["id"].filled) == (0, 2, 3)


def test_one_late_value_changes_the_kind(spark, tmp_path):
    for late, kind in (("5", "integer"), ("5.5", "number"), ("x", "text")):
        (tmp_path / "ICUSTAYS.csv").write_text("N\n" + "7\n" * 20000 + late + "\n")
        assert inferred.source_report(spark, str(tmp_path), ["icustays"]).first().kind == kind


def test_loaded_with_inferred_types(spark, tmp_path):
    written(tmp_path, "PATIENTS.csv", list(COLUMNS))
    out = inferred.load_source_table(spark, str(tmp_path), "patients")
    assert dict(out.dtypes) == {
        "id": "bigint", "big": "decimal(38,0)", "value": "double", "rate": "double", "seen": "timestamp_ntz",
        "junk": "string", "edge": "string", "none": "string", "code": "string"}
    last = out.collect()[2]
    assert (last.id, last.rate, last.seen, last.code) == (30, 0.5, dt.datetime(2015, 2, 28, 23, 59, 59), '3, "x"')


def test_table_delivered_twice_is_refused(spark, tmp_path):
    (tmp_path / "ADMISSIONS.csv").write_text("ROW_ID\n3\n")
    assert io.read_raw(spark, str(tmp_path), "admissions", RAW_TYPES["admissions"], "csv").count() == 1
    io.land_raw(spark.range(1).toDF("row_id"), str(tmp_path / "admissions"))
    for table in ("admissions", "patients"):
        with pytest.raises(ValueError, match=table):
            io.read_raw(spark, str(tmp_path), table, RAW_TYPES[table], "csv")


def test_cleansing_from_upper_case_csv_files(spark, odd_dir, tmp_path):
    for table in cleansing.read_cleansing_inputs(spark, odd_dir):
        df = spark.read.parquet(io.raw_table_path(odd_dir, table))
        io.land_raw(df.toDF(*map(str.upper, df.columns)), str(tmp_path / f"{table.upper()}.csv"))
    from_csv = cleansing.run_cleansing(spark, str(tmp_path), str(tmp_path / "a"), fmt="csv").rows_written
    assert from_csv == cleansing.run_cleansing(spark, odd_dir, str(tmp_path / "b")).rows_written


def test_kinds_are_found_over_all_files_of_a_table(spark, tmp_path):
    values = spark.createDataFrame([("1",), ("2",), ("3",), ("4",), ("5.5",)], "VALUENUM string").coalesce(1)
    io.land_raw(values, str(tmp_path / "LABEVENTS.csv"), rows_per_file=2)
    assert len(inferred.read_source_table(spark, str(tmp_path), "labevents").inputFiles()) == 3
    assert [tuple(r) for r in inferred.source_report(spark, str(tmp_path), ["labevents"]).collect()] == [
        ("labevents", "valuenum", "number", 5, 5)]

"""CSV landing and reading, Parquet overwrite, and SQL registration."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from carelake import jobs
from carelake.plans import cleansing, publish, reports, sql_reports
from carelake.sources import io
from carelake.sources.schemas import RAW_TYPES
from tests.compare import assert_same_rows, spark_rows


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="carelake-io-")


def test_land_raw_round_trip_keeps_every_value(spark):
    # Made-up values exercising quoting, edge whitespace and NULL versus empty text.
    rows = [(1, "", " a ", 'q"x,y', None, "b\\", 1.5),
            (2, "\t", "  ", "multi\nline", "z", '""', None),
            (3, None, "x", "", " ", "end,", float("nan"))]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string, d string, "
                                     "e string, f double")
    dst = os.path.join(fresh_dir(), "t")
    assert io.land_raw(df, dst) == 3
    assert io.land_raw(df, dst) == 3
    back = io.scan_csv(spark, dst)
    expected = df.select(*[df[c].cast("string").alias(c) for c in df.columns])
    assert back.columns == df.columns
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(expected.collect(), key=lambda r: r.id)


def test_large_tables_land_in_files_for_several_tasks(spark):
    dst = os.path.join(fresh_dir(), "t")
    assert io.land_raw(spark.range(1_200_000).coalesce(1), dst) == 1_200_000
    back = io.scan_csv(spark, dst, {"id": "long"})
    assert len(back.inputFiles()) == 3
    assert back.selectExpr("count(DISTINCT id)", "sum(id)").first() == (1_200_000, 1_200_000 * 1_199_999 // 2)


def test_scan_csv_binds_by_header_and_casts(spark):
    base = fresh_dir()
    df = spark.createDataFrame([("x", "12", "n1"), ("7", "oops", "n2")],
                               "admission_type string, row_id string, extra_note string")
    io.land_raw(df, os.path.join(base, "admissions"))
    out = io.scan_csv(spark, os.path.join(base, "admissions"), RAW_TYPES["admissions"])
    assert out.columns == ["row_id", "admission_type", "extra_note"]
    assert dict(out.dtypes)["row_id"] == "bigint"
    assert sorted((tuple(r) for r in out.collect()), key=lambda r: r[2]) == [
        (12, "x", "n1"), (None, "7", "n2")]


def test_run_cleansing_from_landed_csv_matches_parquet(spark, raw_dir):
    zone = fresh_dir()
    for name in cleansing.CLEANSED_TABLES + ("d_labitems",):
        io.land_raw(spark.read.parquet(io.raw_table_path(raw_dir, name)), f"{zone}/{name}")
    from_csv = cleansing.run_cleansing(spark, zone, f"{zone}/out", fmt="csv")
    from_parquet = cleansing.run_cleansing(spark, raw_dir, f"{zone}/out2")
    assert from_csv.rows_written == from_parquet.rows_written
    for t in cleansing.CLEANSED_TABLES:
        a = spark.read.parquet(from_csv.outputs[t])
        b = spark.read.parquet(from_parquet.outputs[t])
        assert a.dtypes == b.dtypes
        assert_same_rows(spark_rows(a), spark_rows(b))


def test_run_cleansing_rerun_replaces_and_reports(spark, raw_dir):
    out = fresh_dir()
    first = cleansing.run_cleansing(spark, raw_dir, out)
    second = cleansing.run_cleansing(spark, raw_dir, out)
    assert first.rows_written == second.rows_written
    for t, path in second.outputs.items():
        assert spark.read.parquet(path).count() == second.rows_written[t]
    nulls = second.patient_nulls
    profile = cleansing.patient_null_profile(
        io.read_raw(spark, raw_dir, "patients", RAW_TYPES["patients"])).first().asDict()
    assert nulls == profile
    assert second.admission_types.groupBy().sum("count").first()[0] == second.rows_written["admissions"]


def test_external_tables_follow_their_folders(spark, raw_dir):
    base = fresh_dir()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS regtest LOCATION '{base}/regtest.db'")
    path = f"{base}/t"
    spark.range(5).write.mode("overwrite").parquet(path)
    io.external_table(spark, "nums", path, "regtest")
    assert spark.sql("SELECT count(*) FROM regtest.nums").first()[0] == 5
    spark.range(7).write.mode("overwrite").parquet(path)
    io.external_table(spark, "nums", path, "regtest")
    assert spark.sql("SELECT count(*) FROM regtest.nums").first()[0] == 7
    spark.sql("DROP TABLE regtest.nums")
    assert spark.read.parquet(path).count() == 7


def test_register_external_tables_job(spark, raw_dir):
    counts = {r.table_name: r.row_count for r in jobs.register_external_tables(spark, raw_dir).collect()}
    written = {r.table_name: r.rows_written for r in jobs.run_cleansing(spark, raw_dir).collect()}
    assert counts == written
    # A report run as SQL over the registered names equals the DataFrame report.
    sql = spark.sql("SELECT admission_type, avg(stay_length) AS avg_days "
                    "FROM admissions GROUP BY admission_type")
    assert_same_rows(spark_rows(sql), spark_rows(jobs.avg_stay_by_admission_type(spark, raw_dir)))


def test_land_raw_extracts_job(spark, raw_dir):
    out = {r.table_name: r.rows_landed for r in jobs.land_raw_extracts(spark, raw_dir).collect()}
    assert set(out) == set(publish.LANDED_TABLES)
    assert out["labevents"] == spark.read.parquet(f"{raw_dir}/labevents.parquet").count()


def test_reports_over_registered_tables_match(spark, raw_dir):
    jobs.register_external_tables(spark, raw_dir, "clinical")
    table = {t: spark.table(f"clinical.{t}") for t in cleansing.CLEANSED_TABLES}
    raw = cleansing.read_cleansing_inputs(spark, raw_dir)
    lazy = cleansing.cleansed_frames(raw)
    cases = [(reports.avg_stay_by_diagnosis, "admissions"), (reports.admissions_per_diagnosis, "admissions"),
             (reports.avg_stay_all_diagnoses, "admissions"), (reports.mortality_rate_by_age, "patients"),
             (reports.avg_age_by_gender, "patients"), (reports.icu_readmission_top, "icustays"),
             (reports.repeat_icu_visits, "icustays"), (reports.lab_value_stats_by_item, "labevents")]
    for report, t in cases:
        assert_same_rows(spark_rows(report(table[t])), spark_rows(report(lazy[t])))


def test_report_views_match_dataframe_reports(spark, raw_dir):
    jobs.register_external_tables(spark, raw_dir, "clinical")
    views = sql_reports.create_report_views(spark, "clinical")
    assert len(views) == len(sql_reports.REPORT_VIEWS)
    table = {t: spark.table(f"clinical.{t}") for t in ("admissions", "patients", "icustays")}
    ordered = {"avg_stay_by_diagnosis", "icu_readmission_top", "mortality_rate_by_age",
               "admissions_per_diagnosis"}
    for name in sql_reports.REPORT_VIEWS:
        report = getattr(reports, name)
        source = {"mortality_rate_by_age": "patients", "avg_age_by_gender": "patients",
                  "icu_readmission_top": "icustays", "repeat_icu_visits": "icustays"}.get(
                      name, "admissions")
        expected = report(table[source])
        got = spark.table(f"clinical.{name}")
        assert got.columns == expected.columns, name
        assert_same_rows(spark_rows(got), spark_rows(expected), name in ordered)


def test_cluster_by_sorts_each_file_without_changing_rows(spark, raw_dir):
    out = fresh_dir()
    plain = cleansing.run_cleansing(spark, raw_dir, f"{out}/plain")
    clustered = cleansing.run_cleansing(spark, raw_dir, f"{out}/clustered",
                                        cluster_by={"labevents": ("itemid", "charttime")})
    assert plain.rows_written == clustered.rows_written
    a = spark.read.parquet(clustered.outputs["labevents"])
    assert_same_rows(spark_rows(a), spark_rows(spark.read.parquet(plain.outputs["labevents"])))
    for f in a.inputFiles():
        items = pq.read_table(f.replace("file://", ""), columns=["itemid"]).column(0).to_pylist()
        assert items == sorted(items)


def test_single_csv_file_with_an_upper_case_name(spark, tmp_path):
    (tmp_path / "ADMISSIONS.csv").write_text("ROW_ID,ADMISSION_TYPE\n3,URGENT\n")
    for multiline in (True, False):
        read = io.read_raw(spark, str(tmp_path), "admissions", RAW_TYPES["admissions"], "csv", multiline)
        assert [r.asDict() for r in read.collect()] == [{"row_id": 3, "admission_type": "URGENT"}]
    inferred = io.scan_csv(spark, str(tmp_path / "ADMISSIONS.csv"), infer=True)
    assert inferred.dtypes == [("ROW_ID", "int"), ("ADMISSION_TYPE", "string")]


def test_csv_headers_in_any_case_but_one_order(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a/1.csv").write_text("SUBJECT_ID,Note\n7,x\n")
    read = io.scan_csv(spark, str(tmp_path / "a"), {"subject_id": "bigint"})
    assert read.dtypes == [("subject_id", "bigint"), ("Note", "string")]
    assert [tuple(r) for r in read.collect()] == [(7, "x")]
    (tmp_path / "a/2.csv").write_text("Note,SUBJECT_ID\nlonger text,8\n")
    with pytest.raises(Exception, match="(?i)header"):
        io.scan_csv(spark, str(tmp_path / "a"), {"subject_id": "bigint"}).collect()


def test_null_counts_are_written_beside_the_patients(spark, odd_dir):
    jobs.cleanse_patients(spark, odd_dir)
    counts = spark.read.parquet(io.output_dir(spark, "patient_null_counts", odd_dir))
    assert counts.first().asDict() == jobs.patient_null_profile(spark, odd_dir).first().asDict()

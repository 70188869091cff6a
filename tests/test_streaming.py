"""Streams over Parquet files arriving in batches: restarting a query over
more files neither loses nor repeats rows, and the final result equals the
batch job over everything that arrived."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from carelake.plans import cleansing, records
from carelake.sources.io import read_raw
from carelake.sources.schemas import RAW_TYPES
from carelake.streaming import (
    admissions_upsert_stream,
    cleanse_lab_stream,
    lab_hourly_counts_stream,
    lab_item_counts_stream,
    read_current,
    read_hourly_counts,
)
from tests.compare import assert_same_rows, spark_rows


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_lab_stream_cleanse_resumes_without_loss(spark, raw_dir):
    base = tempfile.mkdtemp(prefix="carelake-stream-")
    labs = read_raw(spark, raw_dir, "labevents", RAW_TYPES["labevents"])
    items = read_raw(spark, raw_dir, "d_labitems", RAW_TYPES["d_labitems"])
    source, sink, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    pieces = labs.randomSplit([0.5, 0.5], seed=7)
    pieces[0].write.parquet(source)
    run(cleanse_lab_stream(spark, source, items, sink, ckpt, max_files_per_trigger=2))
    first = spark.read.parquet(sink).count()
    pieces[1].write.mode("append").parquet(source)
    # Restarted over the same checkpoint: only the new files are processed.
    run(cleanse_lab_stream(spark, source, items, sink, ckpt, max_files_per_trigger=2))
    run(cleanse_lab_stream(spark, source, items, sink, ckpt))
    out = spark.read.parquet(sink)
    assert 0 < first < out.count()
    assert_same_rows(spark_rows(out), spark_rows(cleansing.clean_labevents(labs, items)))


def test_lab_item_counts_state_survives_restart(spark, raw_dir):
    base = tempfile.mkdtemp(prefix="carelake-stream-")
    labs = read_raw(spark, raw_dir, "labevents", RAW_TYPES["labevents"])
    source, sink, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    a, b = labs.randomSplit([0.6, 0.4], seed=3)
    a.write.parquet(source)
    run(lab_item_counts_stream(spark, source, sink, ckpt))
    b.write.mode("append").parquet(source)
    run(lab_item_counts_stream(spark, source, sink, ckpt))
    expected = (cleansing.lab_rows_kept(labs).groupBy("itemid")
                .agg(F.count(F.lit(1)).alias("n_rows"), F.max("charttime").alias("last_charttime")))
    assert_same_rows(spark_rows(spark.read.parquet(sink)), spark_rows(expected))


def test_admissions_upsert_latest_delivery_wins(spark, raw_dir):
    base = tempfile.mkdtemp(prefix="carelake-stream-")
    adm = read_raw(spark, raw_dir, "admissions", RAW_TYPES["admissions"])
    source, target, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    # Later deliveries arrive first: the high row_id half, then the rest and
    # the whole table again as repeated copies.
    late_first = adm.filter(F.col("row_id") >= adm.approxQuantile("row_id", [0.5], 0)[0])
    late_first.write.parquet(source)
    run(admissions_upsert_stream(spark, source, target, ckpt))
    adm.write.mode("append").parquet(source)
    run(admissions_upsert_stream(spark, source, target, ckpt))
    expected = records.latest_admission_records(adm)
    # Replaying the whole source under a fresh checkpoint changes nothing.
    run(admissions_upsert_stream(spark, source, target, f"{base}/ckpt2"))
    out = read_current(spark, target)
    assert out.columns == adm.columns
    assert_same_rows(spark_rows(out), spark_rows(expected))


def test_hourly_counts_do_not_depend_on_batches(spark, raw_dir):
    base = tempfile.mkdtemp(prefix="carelake-stream-")
    labs = read_raw(spark, raw_dir, "labevents", RAW_TYPES["labevents"])
    labs.repartition(4, "row_id").write.parquet(f"{base}/in")
    kept = cleansing.lab_rows_kept(labs).filter(F.col("charttime").isNotNull())
    brute = (kept.groupBy(F.date_format("charttime", "yyyy-MM-dd HH").alias("hour"), "itemid")
             .agg(F.count(F.lit(1)).alias("n_rows")))
    for files in (1, 100):
        sink = f"{base}/out-{files}"
        run(lab_hourly_counts_stream(spark, f"{base}/in", sink, f"{base}/ckpt-{files}",
                                     max_files_per_trigger=files))
        out = read_hourly_counts(spark, sink)
        assert_same_rows(spark_rows(out.select(F.date_format("hour_start", "yyyy-MM-dd HH"), "itemid", "n_rows")),
                         spark_rows(brute))


def test_hourly_counts_tell_late_rows_and_keep_wall_clock_hours(spark):
    base = tempfile.mkdtemp(prefix="carelake-stream-")
    source, sink, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    cols = list(RAW_TYPES["labevents"])
    ddl = ", ".join(f"{c} {t}" for c, t in RAW_TYPES["labevents"].items())

    def batch(times):
        # Made-up lab rows: only their item and chart time matter here.
        rows = [(i, 1, 10, 50800, t, "1", 1.0, "mg", None) for i, t in enumerate(times)]
        spark.createDataFrame(rows, ddl).select(*cols).coalesce(1).write.mode("append").parquet(source)

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Clocks went forward at 02:00 on this day; the hospital's text did not.
        batch(["2015-03-08 01:10:00", "2015-03-08 02:20:00", "2015-03-08 05:05:00"])
        run(lab_hourly_counts_stream(spark, source, sink, ckpt))
        batch(["2015-03-08 02:30:00", "2015-03-08 04:30:00"])
        run(lab_hourly_counts_stream(spark, source, sink, ckpt))
        out = [(r.hour_start.hour, r.hour_end.hour, r.n_rows, r.late_rows, r.closed)
               for r in read_hourly_counts(spark, sink).orderBy("hour_start").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert out == [(1, 2, 1, 0, True), (2, 3, 2, 1, True), (4, 5, 1, 0, False), (5, 6, 1, 0, False)]

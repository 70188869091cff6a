"""Alerts on lab results that rose steeply, kept up to date while results arrive.

A result is an alert if it is at least ``FACTOR`` times its baseline: the lowest
value above 0 of the same patient and test in the 7 days before it. Results and
alerts lie in one table, in parts by month, alerts apart from the rest. Each
micro-batch reads the months around its results, works out their baselines
anew and replaces the months that may have changed in one step. So late results
count in full, a batch that is stopped leaves the table as it was, and one that
is replayed changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.operators.tables import dedup_by_key
from carelake.plans.cleansing import LAB_ROWS_KEPT_SQL, lab_rows_kept
from carelake.sources.store import current_parts, read_parts, replace_parts
from carelake.streaming.labs import raw_stream, start_query

FACTOR = 2
_RESULT = "row_id long, subject_id long, hadm_id long, itemid long, charttime timestamp_ntz, valuenum double"
_COLUMNS = [c.split()[0] for c in _RESULT.split(", ")]
_WEEK = "INTERVAL '7 00:00:00' DAY TO SECOND"
_INSTANT = "INTERVAL '0 00:00:00.000001' DAY TO SECOND"


def _month(time: Column) -> Column:
    return F.substring(time.cast("string"), 1, 7)


def _before(month: str) -> str:
    year, number = map(int, month.split("-"))
    return f"{year - (number == 1):04}-{(number - 2) % 12 + 1:02}"


def with_baseline(results: DataFrame) -> DataFrame:
    """Adds ``baseline``, NULL where there is none. Results of a patient and test are
    reduced to one row per time first, so repeated times don't lengthen the window."""
    key = ["subject_id", "itemid", "charttime"]
    lowest = results.groupBy(*key).agg(F.min(F.when(F.col("valuenum") > 0, F.col("valuenum"))).alias("lowest"))
    earlier = lowest.withColumn("baseline", F.expr(
        f"min(lowest) OVER (PARTITION BY subject_id, itemid ORDER BY charttime "
        f"RANGE BETWEEN {_WEEK} PRECEDING AND {_INSTANT} PRECEDING)"))
    return results.join(earlier.drop("lowest"), key).select(*results.columns, "baseline")


def add_results(batch: DataFrame, target: str) -> None:
    """Adds raw lab results to the table ``target`` and brings its alerts up to date."""
    spark = batch.sparkSession
    new = lab_rows_kept(batch).where("charttime IS NOT NULL").select(_COLUMNS).persist()
    try:
        # A result is part of the baselines of the 7 days after it.
        reached = F.explode(F.array(_month(F.col("charttime")), _month(F.col("charttime") + F.expr(_WEEK))))
        months = {r[0] for r in new.select(reached).distinct().collect()}
        if not months:
            return
        existing = current_parts(spark, target)
        near = [f"{kind}-{m}" for kind in ("alert", "other") for m in months | set(map(_before, months))]
        stored = [name for name in near if name in existing]
        results = new.union(read_parts(spark, target, stored).select(_COLUMNS)) if stored else new
        scored = with_baseline(dedup_by_key(results, ["row_id"]))
        kind = F.when(F.col("valuenum") >= FACTOR * F.col("baseline"), "alert").otherwise("other")
        replace_parts(scored, F.concat_ws("-", kind, _month(F.col("charttime"))), target,
                      [f"{kind}-{m}" for kind in ("alert", "other") for m in sorted(months)])
    finally:
        new.unpersist()


def lab_alerts_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Adds lab results arriving under ``source`` to the table ``target``."""
    writer = (raw_stream(spark, "labevents", source, max_files_per_trigger).writeStream
              .foreachBatch(lambda batch, _: add_results(batch, target))
              .option("checkpointLocation", checkpoint))
    return start_query(writer, available_now, processing_time).start()


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """All alerts so far, one row each, with their baseline."""
    alerts = [name for name in current_parts(spark, target) if name.startswith("alert-")]
    return read_parts(spark, target, alerts) if alerts else spark.createDataFrame([], f"{_RESULT}, baseline double")


LAB_ALERTS_SQL = f"""
WITH labs AS (SELECT DISTINCT ON (row_id) * FROM ({LAB_ROWS_KEPT_SQL}) WHERE charttime IS NOT NULL)
SELECT l.row_id, l.subject_id, l.hadm_id, l.itemid, l.charttime, l.valuenum, min(e.valuenum) AS baseline
FROM labs l JOIN labs e ON e.subject_id = l.subject_id AND e.itemid = l.itemid AND e.valuenum > 0
  AND e.charttime < l.charttime AND e.charttime >= l.charttime - INTERVAL 168 HOUR
GROUP BY ALL HAVING l.valuenum >= 2 * min(e.valuenum)
"""

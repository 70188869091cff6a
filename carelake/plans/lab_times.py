"""Lab results placed in time: the hospital stay in which a result was taken, and
hourly series of every ICU stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import parse_timestamp
from carelake.operators.tables import dedup_by_key
from carelake.plans.cleansing import CLEANSED_SQL, LAB_ROWS_KEPT_SQL, parse_timestamp_sql
from carelake.plans.records import LATEST_ADMISSION_RECORDS_SQL


def assign_labs_to_admissions(labs: DataFrame, admissions: DataFrame) -> DataFrame:
    """Every raw lab row; where ``hadm_id`` is NULL it becomes that of the patient's
    stay around ``charttime``, and ``assigned`` says so.

    ``admissions`` holds raw stays, each once. Of several stays around a result the
    one that began last wins, ties by smallest ``hadm_id``. A result without a
    patient, a readable time or a fitting stay keeps its NULL.

    Only results without a stay are looked up, each patient's time once, so copies
    get the same stay and rows that have one are never shuffled.
    """
    open_rows = labs.where("hadm_id IS NULL").drop("hadm_id")
    times = (open_rows.select("subject_id", "charttime").distinct()
             .withColumn("taken", parse_timestamp("charttime")).where("taken IS NOT NULL"))
    stays = admissions.select("subject_id", "hadm_id", parse_timestamp("admittime").alias("start"),
                              parse_timestamp("dischtime").alias("end"))
    # bitwise_not turns the order of whole numbers round.
    best = F.max_by("hadm_id", F.struct("start", F.bitwise_not("hadm_id")))
    found = (times.join(stays, "subject_id").where(F.col("taken").between(F.col("start"), F.col("end")))
             .groupBy("subject_id", "charttime").agg(best.alias("hadm_id")))
    filled = open_rows.join(found, ["subject_id", "charttime"], "left")
    return (labs.where("hadm_id IS NOT NULL").withColumn("assigned", F.lit(False))
            .unionByName(filled.withColumn("assigned", F.col("hadm_id").isNotNull())))


def _hours(start: str, end: Column) -> Column:
    """Full hours from ``start`` to ``end``, whatever the session's time zone."""
    gap = end - F.col(start)
    return (F.extract(F.lit("DAY"), gap) * 24 + F.extract(F.lit("HOUR"), gap)).cast("int")


def icu_hourly_labs(icustays: DataFrame, labs: DataFrame) -> DataFrame:
    """Each test of an ICU stay as an hourly series without gaps, from the hour of its
    first result to the stay's last hour.

    ``value`` is the latest result charted before the hour ends (ties by largest
    ``row_id``), carried forward where the hour has none; ``n_results`` counts the
    hour's own results. Repeated copies of a result count once.

    Results are reduced to one row per hour before the series are filled, so a
    series never holds more rows than the stay has hours.
    """
    last = _hours("intime", F.col("outtime") - F.expr("INTERVAL '0.000001' SECOND"))
    stays = icustays.select("hadm_id", "icustay_id", "intime", "outtime", last.alias("last_hour"))
    taken = (labs.select("hadm_id", "row_id", "itemid", "charttime", "valuenum").join(stays, "hadm_id")
             .where((F.col("charttime") >= F.col("intime")) & (F.col("charttime") < F.col("outtime"))))
    per_hour = (dedup_by_key(taken, ["icustay_id", "row_id"])
                .groupBy("icustay_id", "itemid", "last_hour", _hours("intime", F.col("charttime")).alias("first"))
                .agg(F.max_by("valuenum", F.struct("charttime", "row_id")).alias("value"),
                     F.count(F.lit(1)).alias("n")))
    following = F.lead("first").over(Window.partitionBy("icustay_id", "itemid").orderBy("first"))
    until = F.coalesce(following - 1, F.col("last_hour"))
    return (per_hour.withColumn("until", until)
            .select("*", F.explode(F.sequence("first", "until")).alias("hour"))
            .select("icustay_id", "itemid", "hour", "value",
                    F.when(F.col("hour") == F.col("first"), F.col("n")).otherwise(0).alias("n_results")))


# ---------------------------------------------------- SQL restatements

ASSIGN_LABS_TO_ADMISSIONS_SQL = f"""
WITH stays AS (
  SELECT subject_id, hadm_id, {parse_timestamp_sql('admittime')} AS "start", {parse_timestamp_sql('dischtime')} AS "end"
  FROM ({LATEST_ADMISSION_RECORDS_SQL})),
looked_up AS (
  SELECT l.*, (SELECT s.hadm_id FROM stays s
               WHERE l.hadm_id IS NULL AND s.subject_id = l.subject_id
                 AND {parse_timestamp_sql('l.charttime')} BETWEEN s."start" AND s."end"
               ORDER BY s."start" DESC, s.hadm_id LIMIT 1) AS found
  FROM labevents l)
SELECT * EXCLUDE (found) REPLACE (coalesce(hadm_id, found) AS hadm_id), found IS NOT NULL AS assigned FROM looked_up
"""

# Lays out every hour first and then carries values over the empty ones.
ICU_HOURLY_LABS_SQL = f"""
WITH labs AS (SELECT DISTINCT ON (row_id) * FROM ({LAB_ROWS_KEPT_SQL})), icu AS ({CLEANSED_SQL['icustays']}),
taken AS (
  SELECT icustay_id, itemid, valuenum, charttime, l.row_id, outtime, intime,
    CAST(floor(epoch(charttime - intime) / 3600) AS INTEGER) AS hour
  FROM icu i JOIN labs l ON l.hadm_id = i.hadm_id AND charttime >= intime AND charttime < outtime),
grid AS (
  SELECT icustay_id, itemid,
    unnest(range(min(hour), CAST(ceil(epoch(any_value(outtime - intime)) / 3600) AS INTEGER))) AS hour
  FROM taken GROUP BY icustay_id, itemid),
hours AS (
  SELECT icustay_id, itemid, hour, count(*) AS n, arg_max(valuenum, (charttime, row_id)) AS latest
  FROM taken GROUP BY icustay_id, itemid, hour)
SELECT icustay_id, itemid, CAST(g.hour AS INTEGER) AS hour,
  last_value(latest IGNORE NULLS) OVER (PARTITION BY icustay_id, itemid ORDER BY g.hour) AS value,
  coalesce(n, 0) AS n_results
FROM grid g LEFT JOIN hours h USING (icustay_id, itemid, hour)
"""

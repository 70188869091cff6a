"""Cleansed lab results in a store divided by calendar month, so that reports
read, and corrections replace, only the months concerned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.cleansing import CLEANSED_LABEVENTS_SQL
from carelake.sources.store import read_parts, replace_parts

# The part that holds results whose chart time is missing or can't be read.
UNDATED = "undated"


def load_months(labs: DataFrame, store: str, months: Sequence[str] | None = None) -> list[str]:
    """Puts cleansed lab results into the store, each month replacing its earlier
    load. ``months`` (``yyyy-MM`` or ``undated``) limits the load to these; by
    default all months with results are replaced. Returns the months replaced."""
    month = F.coalesce(F.date_format("charttime", "yyyy-MM"), F.lit(UNDATED))
    return replace_parts(labs, month, store, months)


def read_months(spark: SparkSession, store: str, months: Sequence[str] | None = None) -> DataFrame:
    """The stored results, all columns unchanged; with ``months`` only their files are read."""
    return read_parts(spark, store, months)


def results_per_month(labs: DataFrame) -> DataFrame:
    """Rows, tests and latest chart time per month; NULL for undated results."""
    return labs.groupBy(F.trunc("charttime", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("itemid").alias("n_items"),
        F.max("charttime").alias("last_charttime"))


RESULTS_PER_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', charttime) AS DATE) AS month, count(*) AS n_rows,
  count(DISTINCT itemid) AS n_items, max(charttime) AS last_charttime
FROM ({CLEANSED_LABEVENTS_SQL}) GROUP BY 1
"""

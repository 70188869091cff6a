"""Illnesses that belong together: sets of diagnosis codes shared by many admissions."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.plans.cleansing import CLEANSED_SQL

def comorbidity_patterns(diagnoses: DataFrame, min_percent: int = 1, min_admissions: int = 5) -> DataFrame:
    """Every set of two or more codes held by at least ``min_percent`` percent of the
    admissions and by at least ``min_admissions`` of them.

    ``codes`` lists a set in ascending order, joined by commas. ``lift`` is the set's
    share of all admissions over the share it would have if its codes occurred
    independently. Sets are grown from frequent codes by Spark's parallel FP-growth,
    over partitions by code, so no task sees all admissions.
    """
    held = diagnoses.select("hadm_id", "icd_code").distinct()
    n = held.select("hadm_id").distinct().count()
    enough = max(min_admissions, -(-n * min_percent // 100))
    single = held.groupBy("icd_code").agg(F.count(F.lit(1)).alias("alone")).where(F.col("alone") >= enough)
    # Other codes can't be in any set. Half a row less keeps the share from being rounded past the count.
    baskets = held.join(single, "icd_code", "left_semi").groupBy("hadm_id").agg(F.collect_set("icd_code").alias("items"))
    kept = baskets.count()
    if kept < enough:
        return baskets.sparkSession.createDataFrame([], "codes string, size int, n_admissions long, lift double")
    sets = FPGrowth(minSupport=(enough - 0.5) / kept).fit(baskets).freqItemsets
    sets = (sets.where((F.size("items") >= 2) & (F.col("freq") >= enough))
            .select(F.array_sort("items").alias("items"), F.col("freq").alias("n_admissions")))
    return (sets.select("items", "n_admissions", F.explode("items").alias("icd_code")).join(single, "icd_code")
            .groupBy("items", "n_admissions").agg(F.product(F.col("alone") / n).alias("by_chance"))
            .select(F.array_join("items", ",").alias("codes"), F.size("items").alias("size"), "n_admissions",
                    (F.col("n_admissions") / n / F.col("by_chance")).alias("lift")))


# ---------------------------------------------------- SQL restatement

# Grows each set by one later code at a time and keeps the list of its admissions.
COMORBIDITY_PATTERNS_SQL = f"""
WITH RECURSIVE held AS (SELECT DISTINCT hadm_id, icd_code FROM ({CLEANSED_SQL['diagnoses_icd_intended']})),
total AS (SELECT count(DISTINCT hadm_id) AS n FROM held),
single AS (
  SELECT icd_code, list(hadm_id) AS holders, count(*) / any_value(n) AS share FROM held, total
  GROUP BY icd_code HAVING count(*) >= 5 AND 100 * count(*) >= any_value(n)),
grown AS (
  SELECT [icd_code] AS items, holders, share AS by_chance FROM single
  UNION ALL
  SELECT list_append(items, icd_code), list_intersect(g.holders, s.holders), by_chance * share
  FROM grown g JOIN single s ON s.icd_code > g.items[-1], total
  WHERE len(list_intersect(g.holders, s.holders)) >= greatest(5, n / 100))
SELECT array_to_string(items, ',') AS codes, CAST(len(items) AS INTEGER) AS size, len(holders) AS n_admissions,
  len(holders) / n / by_chance AS lift
FROM grown, total WHERE len(items) >= 2
"""

"""Approximate aggregates for large lab and admission tables.

HyperLogLog distinct-count sketches and Greenwald-Khanna quantile sketches
are mergeable partial aggregates: each task summarises its rows in a bounded
sketch and only the sketches are shuffled, so a test or admission type that
holds a large share of rows costs no more memory than any other. The HLL
sketch keeps small groups as exact lists of hashed values, so groups of a few
patients are counted without register collisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the number of HLL registers: relative standard error about
# 1.04 / sqrt(2 ** 14), i.e. 0.8%.
DISTINCT_LG_K = 14
# Quantile sketch accuracy: rank error at most 1 / ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_patients_per_item(lab_rows: DataFrame,
                                      lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Exact rows and estimated distinct non-NULL patients per lab test."""
    sketch = F.hll_sketch_agg("subject_id", lg_k)
    return (lab_rows.groupBy("itemid")
            .agg(F.count(F.lit(1)).alias("n_rows"), sketch.alias("sketch"))
            .select("itemid", "n_rows",
                    F.hll_sketch_estimate("sketch").cast("double").alias("approx_patients")))


def approx_stay_quantiles_by_type(admissions: DataFrame,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Rows and estimated median and 90th percentile stay per admission type."""
    q = F.percentile_approx("stay_length", [0.5, 0.9], accuracy)
    return (admissions.groupBy("admission_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("admission_type", "n",
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))


def approx_lab_value_median_by_item(lab_rows: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Rows and an estimated median value per lab test."""
    return (lab_rows.groupBy("itemid")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("valuenum", 0.5, accuracy).alias("median_value")))

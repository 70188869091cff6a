"""Delivery bookkeeping for raw extracts: removing re-delivered copies,
keeping the latest delivery per entity, previews and even repartitioning.

Raw tables carry a delivery id, ``row_id``; rows sharing one are identical
copies, and a later ``row_id`` for the same entity is a correction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.tables import (
    dedup_by_key,
    keep_first_by_key,
    preview,
    repartition_rows,
)


def dedup_deliveries(df: DataFrame, delivery_id: str = "row_id") -> DataFrame:
    """One row per delivery id; copies of a delivery are dropped."""
    return dedup_by_key(df, [delivery_id])


def latest_by_key(df: DataFrame, keys: Sequence[str], delivery_id: str = "row_id") -> DataFrame:
    """Current state per entity: the row with the largest delivery id for
    each key. Rows with a NULL key are left out. Idempotent: applying it to its
    own output, or to the input plus its output, changes nothing."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return keep_first_by_key(df.filter(present), keys, [F.col(delivery_id).desc()])


def latest_admission_records(admissions: DataFrame) -> DataFrame:
    return latest_by_key(admissions, ["hadm_id"])


def latest_patient_records(patients: DataFrame) -> DataFrame:
    return latest_by_key(patients, ["subject_id"])


def preview_rows(df: DataFrame, n: int = 10, order_by: str = "row_id") -> DataFrame:
    """A repeatable preview: the first ``n`` rows by ``order_by``."""
    return preview(df, n, [F.col(order_by).asc()])


def repartition_evenly(df: DataFrame, n: int = 200) -> DataFrame:
    """The same rows over exactly ``n`` partitions of near-equal size."""
    return repartition_rows(df, n)


LATEST_ADMISSION_RECORDS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY hadm_id ORDER BY row_id DESC) AS rn
  FROM admissions WHERE hadm_id IS NOT NULL
) WHERE rn = 1
"""

LATEST_PATIENT_RECORDS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY row_id DESC) AS rn
  FROM patients WHERE subject_id IS NOT NULL
) WHERE rn = 1
"""

DEDUP_LABEVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id) AS rn FROM labevents
) WHERE rn = 1
"""

PREVIEW_LABEVENTS_SQL = "SELECT * FROM labevents ORDER BY row_id LIMIT 10"

REPARTITION_LABEVENTS_SQL = "SELECT * FROM labevents"

"""What the cleansing job leaves out, and why.

Each raw row that a cleansed table doesn't hold is tagged with the first rule
it fails, in the order in which the rules are checked, and kept with all its
raw columns in a quarantine table, from which it can be repaired and delivered
again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.columns import age_years, days_between, is_missing, parse_date, parse_timestamp, year_of
from carelake.operators.tables import numeric_code_pattern
from carelake.plans.cleansing import (
    AGE_YEARS,
    AS_OF,
    AS_WRITTEN_CODES,
    BIRTH_YEARS,
    ICU_DAYS,
    LAB_VALUES,
    STAY_DAYS,
)
from carelake.sources.io import sink_parquet
from carelake.sources.schemas import CLEANSED_TABLES

Checks = Sequence[tuple[str, Column]]


@dataclass(frozen=True)
class Rules:
    """Why rows of one table are left out: a value missing in ``required``, then
    the ``checks`` (reason and condition) in order, then a row with its ``key``
    that was kept instead."""

    required: tuple[str, ...]
    checks: Callable[..., Checks] = field(default=lambda **_: ())
    key: tuple[str, ...] = ()


def _admission_checks(**_) -> Checks:
    admitted, discharged = parse_date("admittime"), parse_date("dischtime")
    stay = days_between(admitted, discharged)
    return (("unreadable", admitted.isNull() | discharged.isNull()), ("order", discharged < admitted),
            ("range", (stay <= STAY_DAYS[0]) | (stay >= STAY_DAYS[1])))


def _patient_checks(as_of: str, **_) -> Checks:
    born, died = parse_date("dob"), parse_date("dod")
    age = age_years(born, as_of)
    return (("unreadable", born.isNull()), ("order", died < born),
            ("range", ~year_of(born).between(*BIRTH_YEARS) | (age < AGE_YEARS[0]) | (age >= AGE_YEARS[1])))


def _diagnosis_checks(as_written: bool, **_) -> Checks:
    return (("code", ~F.col("icd9_code").rlike(numeric_code_pattern(AS_WRITTEN_CODES))),) if as_written else ()


def _lab_checks(**_) -> Checks:
    return (("range", ~F.col("valuenum").between(*LAB_VALUES)),)


def _icu_checks(**_) -> Checks:
    entered, left = parse_timestamp("intime"), parse_timestamp("outtime")
    return (("unreadable", entered.isNull() | left.isNull()),
            ("range", ~days_between(entered, left).between(*ICU_DAYS)))


RULES: dict[str, Rules] = {
    "admissions": Rules(("subject_id", "hadm_id", "admittime", "dischtime"), _admission_checks),
    "patients": Rules(("subject_id", "gender", "dob"), _patient_checks),
    "diagnoses_icd": Rules(("subject_id", "hadm_id", "icd9_code"), _diagnosis_checks,
                           ("subject_id", "hadm_id", "seq_num")),
    "labevents": Rules(("subject_id", "hadm_id", "itemid", "charttime", "valuenum"), _lab_checks),
    "icustays": Rules(("subject_id", "hadm_id", "icustay_id", "intime", "outtime"), _icu_checks, ("icustay_id",)),
}


def rejected_rows(raw: DataFrame, table: str, as_of: str = AS_OF, as_written: bool = True) -> DataFrame:
    """The rows of a raw table that its cleansing leaves out, with ``reason``:
    missing, unreadable, order, range, code or duplicate, whichever comes first.

    Only tables with one row per key have duplicates, and only the rows that
    pass all other rules are compared for them.
    """
    rules, dtypes = RULES[table], dict(raw.dtypes)
    missing = reduce(Column.__or__, [is_missing(c, dtypes[c] in ("float", "double")) for c in rules.required])
    reason = F.when(missing, "missing")
    for name, fails in rules.checks(as_of=as_of, as_written=as_written):
        reason = reason.when(fails, name)
    tagged = raw.withColumn("reason", reason)
    failed = tagged.where("reason IS NOT NULL")
    if not rules.key:
        return failed
    place = "__place_in_key"
    copies = (tagged.where("reason IS NULL")
              .withColumn(place, F.row_number().over(Window.partitionBy(*rules.key).orderBy("row_id")))
              .where(F.col(place) > 1).drop(place).withColumn("reason", F.lit("duplicate")))
    return failed.unionByName(copies)


def quarantine(spark: SparkSession, raw: Mapping[str, DataFrame], out_dir: str, as_of: str = AS_OF,
               as_written: bool = True) -> dict[str, str]:
    """Writes the rejected rows of every table to a folder of its own below
    ``out_dir``, replacing those of an earlier run. Returns the folders."""
    folders = {table: f"{out_dir.rstrip('/')}/{table}" for table in CLEANSED_TABLES}
    for table, folder in folders.items():
        sink_parquet(rejected_rows(raw[table], table, as_of, as_written), folder)
    return folders


def rejection_list(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """All quarantined rows as table_name, row_id and reason."""
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(folder).select(F.lit(table).alias("table_name"), "row_id", "reason")
        for table, folder in folders.items()])

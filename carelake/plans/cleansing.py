"""The cleansing job: raw hospital extracts in, typed and filtered Parquet
tables out.

Each ``clean_*`` function is lazy and narrow (no shuffle) except where a table
is deduplicated on its key or labelled from the lab dictionary. Filters on
stored columns come first so they reach the Parquet scan. ``run_cleansing``
writes the five tables and gathers its counts during the writes.

The ``*_SQL`` constants restate each rule independently in DuckDB SQL over
the raw tables; the tests compare both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import (
    age_years,
    clean_text,
    collapse_whitespace,
    days_between,
    normalize_label,
    parse_date,
    parse_timestamp,
    recode_allowed,
    strip_dots,
    year_of,
)
from carelake.operators.summaries import count_by, null_profile
from carelake.operators.tables import (
    filter_numeric_code,
    filter_ordered,
    filter_ordered_or_open,
    filter_range,
    keep_first_by_key,
    lookup_join,
    require_columns,
)
from carelake.sources.io import read_raw, sink_parquet
from carelake.sources.schemas import CLEANSED_TABLES, RAW_TYPES

# Date at which patient ages are measured unless the caller gives another.
AS_OF = "2025-01-01"
# Admission types kept as they are; every other value becomes OTHER.
ADMISSION_TYPES = ("EMERGENCY", "URGENT", "ELECTIVE")
# Gender codes kept as they are; every other value becomes UNKNOWN.
GENDERS = ("M", "F")
# Plausibility bounds: stay days (exclusive), birth years, age years
# (upper exclusive), lab values, ICU days.
STAY_DAYS = (0, 365)
BIRTH_YEARS = (1900, 2020)
AGE_YEARS = (0, 120)
LAB_VALUES = (0, 10000)
ICU_DAYS = (1, 90)
# The legacy diagnosis filter: codes that read as one of these integers.
AS_WRITTEN_CODES = (9, 10)


# ------------------------------------------------------------- admissions


def admissions_before_recode(raw: DataFrame) -> DataFrame:
    """Admissions that pass every filter, with ``stay_length`` and cleaned
    diagnosis text, before the admission type is recoded."""
    return (raw
            .transform(require_columns, ["subject_id", "hadm_id", "admittime", "dischtime"])
            .withColumns({"admittime": parse_date("admittime"),
                          "dischtime": parse_date("dischtime"),
                          "deathtime": parse_date("deathtime")})
            .transform(filter_ordered, "admittime", "dischtime")
            .withColumn("stay_length", days_between("admittime", "dischtime"))
            .transform(filter_range, "stay_length", *STAY_DAYS, closed="neither")
            .withColumn("diagnosis", clean_text("diagnosis")))


def clean_admissions(raw: DataFrame) -> DataFrame:
    """Typed stays with ``stay_length`` 1-364, cleaned diagnosis text and
    admission types outside EMERGENCY, URGENT and ELECTIVE recoded to OTHER."""
    return admissions_before_recode(raw).withColumn(
        "admission_type", recode_allowed("admission_type", ADMISSION_TYPES, "OTHER"))


def admission_type_distribution(raw: DataFrame) -> DataFrame:
    """Cleansed admissions per admission type exactly as delivered."""
    return count_by(admissions_before_recode(raw).select("admission_type"),
                    ["admission_type"])


# --------------------------------------------------------------- patients


def clean_patients(raw: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Typed birth and death dates, birth years 1900-2020, death on or after
    birth, gender M, F or UNKNOWN, and ``age`` in [0, 120) at ``as_of``."""
    return (raw
            .transform(require_columns, ["subject_id", "gender", "dob"])
            .withColumns({"dob": parse_date("dob"), "dod": parse_date("dod")})
            .transform(filter_range, year_of("dob"), *BIRTH_YEARS)
            .transform(filter_ordered_or_open, "dob", "dod")
            .withColumn("gender", recode_allowed(normalize_label("gender"), GENDERS, "UNKNOWN"))
            .withColumn("age", age_years("dob", as_of))
            .transform(filter_range, "age", *AGE_YEARS, closed="left"))


# -------------------------------------------------------------- diagnoses


def clean_diagnoses(raw: DataFrame, as_written: bool = True) -> DataFrame:
    """Diagnosis codes with a dotless ``icd_code``, one row per
    ``(subject_id, hadm_id, seq_num)`` (smallest ``row_id``; NULL ``seq_num``
    values are one group).

    ``as_written=True`` keeps the legacy rule: ``icd_code`` only loses its
    dots, and only codes that read as the number 9 or 10 survive.
    ``as_written=False`` is the intended rule: trimmed, upper-cased, dotless
    codes and no code filter.
    """
    df = raw.transform(require_columns, ["subject_id", "hadm_id", "icd9_code"])
    if as_written:
        df = (df.withColumn("icd_code", strip_dots("icd9_code"))
                .transform(filter_numeric_code, "icd9_code", AS_WRITTEN_CODES))
    else:
        df = df.withColumn("icd_code", strip_dots(normalize_label("icd9_code")))
    return keep_first_by_key(df, ["subject_id", "hadm_id", "seq_num"], [F.col("row_id")])


# ------------------------------------------------------------- lab events


def lab_rows_kept(raw: DataFrame) -> DataFrame:
    """Lab rows that pass every filter, normalised, before labelling."""
    return (raw
            .transform(require_columns,
                       ["subject_id", "hadm_id", "itemid", "charttime", "valuenum"])
            .transform(filter_range, "valuenum", *LAB_VALUES)
            .withColumns({"charttime": parse_timestamp("charttime"),
                          "valueuom": normalize_label("valueuom"),
                          "value": collapse_whitespace("value"),
                          "flag": normalize_label("flag")}))


def clean_labevents(raw: DataFrame, items: DataFrame) -> DataFrame:
    """Lab measurements with parsed ``charttime``, values in [0, 10000],
    normalised text and the dictionary ``label`` (``itemid`` first)."""
    return lookup_join(lab_rows_kept(raw), items, "itemid", ["label"])


# ------------------------------------------------------------- ICU stays


def clean_icustays(raw: DataFrame) -> DataFrame:
    """ICU stays of 1-90 calendar days, one row per ``icustay_id`` (smallest
    ``row_id``), with a normalised first care unit."""
    days = "__icu_days"
    df = (raw
          .transform(require_columns, ["subject_id", "hadm_id", "icustay_id", "intime", "outtime"])
          .withColumns({"intime": parse_timestamp("intime"),
                        "outtime": parse_timestamp("outtime")})
          .withColumn(days, days_between("intime", "outtime"))
          .transform(filter_range, days, *ICU_DAYS)
          .drop(days))
    return (keep_first_by_key(df, ["icustay_id"], [F.col("row_id")])
            .withColumn("first_careunit", normalize_label("first_careunit")))


# ------------------------------------------------------------ the whole job

# Columns and Spark SQL types of the five cleansed tables, in order.
CLEANSED_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "admissions": (
        ("row_id", "bigint"), ("subject_id", "bigint"), ("hadm_id", "bigint"),
        ("admittime", "date"), ("dischtime", "date"), ("deathtime", "date"),
        ("admission_type", "string"), ("admission_location", "string"),
        ("discharge_location", "string"), ("insurance", "string"),
        ("marital_status", "string"), ("diagnosis", "string"),
        ("hospital_expire_flag", "int"), ("stay_length", "int")),
    "patients": (
        ("row_id", "bigint"), ("subject_id", "bigint"), ("gender", "string"),
        ("dob", "date"), ("dod", "date"), ("dod_hosp", "string"),
        ("expire_flag", "int"), ("age", "double")),
    "diagnoses_icd": (
        ("row_id", "bigint"), ("subject_id", "bigint"), ("hadm_id", "bigint"),
        ("seq_num", "int"), ("icd9_code", "string"), ("icd_code", "string")),
    "labevents": (
        ("itemid", "bigint"), ("row_id", "bigint"), ("subject_id", "bigint"),
        ("hadm_id", "bigint"), ("charttime", "timestamp_ntz"), ("value", "string"),
        ("valuenum", "double"), ("valueuom", "string"), ("flag", "string"),
        ("label", "string")),
    "icustays": (
        ("row_id", "bigint"), ("subject_id", "bigint"), ("hadm_id", "bigint"),
        ("icustay_id", "bigint"), ("dbsource", "string"), ("first_careunit", "string"),
        ("last_careunit", "string"), ("first_wardid", "int"), ("last_wardid", "int"),
        ("intime", "timestamp_ntz"), ("outtime", "timestamp_ntz"), ("los", "double")),
}


@dataclass
class CleansingRun:
    """What one run of the cleansing job wrote and observed."""

    rows_written: dict[str, int]
    outputs: dict[str, str]
    admission_types: DataFrame
    patient_nulls: dict[str, int]


def cleansed_frames(raw: Mapping[str, DataFrame], as_of: str = AS_OF,
                    as_written: bool = True) -> dict[str, DataFrame]:
    """The five cleansed tables as lazy DataFrames over raw DataFrames."""
    return {
        "admissions": clean_admissions(raw["admissions"]),
        "patients": clean_patients(raw["patients"], as_of),
        "diagnoses_icd": clean_diagnoses(raw["diagnoses_icd"], as_written),
        "labevents": clean_labevents(raw["labevents"], raw["d_labitems"]),
        "icustays": clean_icustays(raw["icustays"]),
    }


def read_cleansing_inputs(spark: SparkSession, raw_dir: str,
                          fmt: str = "parquet", multiline: bool = True) -> dict[str, DataFrame]:
    """The six raw extracts, known columns typed by name."""
    return {name: read_raw(spark, raw_dir, name, RAW_TYPES[name], fmt, multiline)
            for name in ("admissions", "patients", "diagnoses_icd", "labevents",
                         "d_labitems", "icustays")}


def run_cleansing(spark: SparkSession, raw_dir: str, out_dir: str,
                  as_of: str = AS_OF, as_written: bool = True,
                  fmt: str = "parquet", parallel: bool = False,
                  database: str | None = None,
                  cluster_by: Mapping[str, Sequence[str]] | None = None,
                  multiline: bool = True) -> CleansingRun:
    """Cleanses the six raw extracts of ``raw_dir`` into five Parquet folders
    under ``out_dir``, each replacing its earlier output.

    The patient NULL counts are observed while the patients table is written;
    the admission type distribution is returned as a lazy aggregate over the
    raw admissions. The writes are independent jobs; with ``parallel`` they
    are submitted concurrently, which helps only when each job is too small to
    fill the cluster. Tables of ``database`` registered over the outputs are
    refreshed, so SQL sees the new rows. ``cluster_by`` names, per table,
    columns to sort each written file by (a local sort, no shuffle), so that
    Parquet row-group statistics let later filtered reads skip data, e.g.
    ``{"labevents": ("itemid", "charttime")}`` for per-test lab queries. Turn
    ``multiline`` off to split large CSV files whose values hold no line breaks.
    """
    raw = read_cleansing_inputs(spark, raw_dir, fmt, multiline)
    frames = cleansed_frames(raw, as_of, as_written)
    nulls = Observation("patient_nulls")
    frames["patients"] = frames["patients"].observe(
        nulls, *[F.count_if(F.col(c).isNull()).alias(c)
                 for c in frames["patients"].columns])
    for table, cols in (cluster_by or {}).items():
        frames[table] = frames[table].sortWithinPartitions(*cols)
    outputs = {t: f"{out_dir.rstrip('/')}/{t}" for t in CLEANSED_TABLES}

    def write(table: str) -> tuple[str, int]:
        return table, sink_parquet(frames[table], outputs[table])

    if parallel:
        with ThreadPoolExecutor(max_workers=len(CLEANSED_TABLES)) as pool:
            written = dict(pool.map(write, CLEANSED_TABLES))
    else:
        written = dict(map(write, CLEANSED_TABLES))
    if database:
        for table in CLEANSED_TABLES:
            if spark.catalog.tableExists(f"{database}.{table}"):
                spark.catalog.refreshTable(f"{database}.{table}")
    return CleansingRun(
        rows_written={t: written[t] for t in CLEANSED_TABLES},
        outputs=outputs,
        admission_types=admission_type_distribution(raw["admissions"]),
        patient_nulls={k: int(v) for k, v in nulls.get.items()},
    )


def patient_null_profile(raw: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """NULL count of every column of the cleansed patients, as one row."""
    return null_profile(clean_patients(raw, as_of))


# ---------------------------------------------------- SQL restatements

# DuckDB: text yyyy-MM-dd HH:mm:ss or yyyy-MM-dd to a timestamp, else NULL.
_TS = ("(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
       "( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') THEN try_cast({c} AS TIMESTAMP) END)")


def parse_timestamp_sql(c: str) -> str:
    return _TS.format(c=c)


def admissions_before_recode_sql(source: str = "admissions") -> str:
    """DuckDB restatement of ``admissions_before_recode`` over ``source``."""
    return f"""
SELECT * FROM (
  SELECT *, CAST(date_diff('day', admittime, dischtime) AS INTEGER) AS stay_length
  FROM (
    SELECT * REPLACE (CAST({parse_timestamp_sql('admittime')} AS DATE) AS admittime,
                      CAST({parse_timestamp_sql('dischtime')} AS DATE) AS dischtime,
                      CAST({parse_timestamp_sql('deathtime')} AS DATE) AS deathtime)
    FROM {source}
    WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL
      AND admittime IS NOT NULL AND dischtime IS NOT NULL
  ) WHERE dischtime >= admittime
) WHERE stay_length > 0 AND stay_length < 365
"""


def cleansed_admissions_sql(source: str = "admissions") -> str:
    """DuckDB restatement of ``clean_admissions`` over ``source``."""
    return f"""
SELECT row_id, subject_id, hadm_id, admittime, dischtime, deathtime,
  CASE WHEN admission_type IN ('EMERGENCY', 'URGENT', 'ELECTIVE')
       THEN admission_type ELSE 'OTHER' END AS admission_type,
  admission_location, discharge_location, insurance, marital_status,
  lower(regexp_replace(diagnosis, '[^a-zA-Z0-9 \\t\\n\\x0B\\f\\r]', '', 'g')) AS diagnosis,
  hospital_expire_flag, stay_length
FROM ({admissions_before_recode_sql(source)})
"""


ADMISSIONS_BEFORE_RECODE_SQL = admissions_before_recode_sql()
CLEANSED_ADMISSIONS_SQL = cleansed_admissions_sql()

ADMISSION_TYPE_DISTRIBUTION_SQL = f"""
SELECT admission_type, count(*) AS count
FROM ({ADMISSIONS_BEFORE_RECODE_SQL}) GROUP BY admission_type
"""

CLEANSED_PATIENTS_SQL = f"""
SELECT row_id, subject_id,
  CASE WHEN upper(trim(gender, ' ')) IN ('M', 'F') THEN upper(trim(gender, ' '))
       ELSE 'UNKNOWN' END AS gender,
  dob, dod, dod_hosp, expire_flag, age
FROM (
  SELECT *, CAST(date_diff('day', dob, DATE '{AS_OF}') AS DOUBLE) / 365 AS age
  FROM (
    SELECT * REPLACE (CAST({parse_timestamp_sql('dob')} AS DATE) AS dob,
                      CAST({parse_timestamp_sql('dod')} AS DATE) AS dod)
    FROM patients
    WHERE subject_id IS NOT NULL AND gender IS NOT NULL AND dob IS NOT NULL
  ) WHERE year(dob) BETWEEN 1900 AND 2020 AND (dod IS NULL OR dod >= dob)
) WHERE age >= 0 AND age < 120
"""

PATIENT_NULL_PROFILE_SQL = f"""
SELECT count(*) FILTER (WHERE row_id IS NULL) AS row_id,
       count(*) FILTER (WHERE subject_id IS NULL) AS subject_id,
       count(*) FILTER (WHERE gender IS NULL) AS gender,
       count(*) FILTER (WHERE dob IS NULL) AS dob,
       count(*) FILTER (WHERE dod IS NULL) AS dod,
       count(*) FILTER (WHERE dod_hosp IS NULL) AS dod_hosp,
       count(*) FILTER (WHERE expire_flag IS NULL) AS expire_flag,
       count(*) FILTER (WHERE age IS NULL) AS age
FROM ({CLEANSED_PATIENTS_SQL})
"""

_DIAGNOSES_SQL = """
SELECT row_id, subject_id, hadm_id, seq_num, icd9_code, icd_code FROM (
  SELECT *, row_number() OVER (PARTITION BY subject_id, hadm_id, seq_num ORDER BY row_id) AS rn
  FROM (SELECT *, {code} AS icd_code FROM diagnoses_icd
        WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL AND icd9_code IS NOT NULL {filter})
) WHERE rn = 1
"""

CLEANSED_DIAGNOSES_SQL = _DIAGNOSES_SQL.format(
    code="replace(icd9_code, '.', '')",
    filter="AND regexp_full_match(icd9_code, ' *[+]?0*(9|10)([.][0-9]*)? *')")

CLEANSED_DIAGNOSES_INTENDED_SQL = _DIAGNOSES_SQL.format(
    code="replace(upper(trim(icd9_code, ' ')), '.', '')", filter="")

LAB_ROWS_KEPT_SQL = f"""
SELECT row_id, subject_id, hadm_id, itemid, {parse_timestamp_sql('charttime')} AS charttime,
  regexp_replace(trim(value, ' '), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g') AS value,
  valuenum, upper(trim(valueuom, ' ')) AS valueuom, upper(trim(flag, ' ')) AS flag
FROM labevents
WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL AND itemid IS NOT NULL
  AND charttime IS NOT NULL AND valuenum IS NOT NULL AND NOT isnan(valuenum)
  AND valuenum >= 0 AND valuenum <= 10000
"""

CLEANSED_LABEVENTS_SQL = f"""
SELECT l.itemid, l.row_id, l.subject_id, l.hadm_id, l.charttime, l.value,
       l.valuenum, l.valueuom, l.flag, d.label
FROM ({LAB_ROWS_KEPT_SQL}) l LEFT JOIN d_labitems d ON l.itemid = d.itemid
"""

CLEANSED_ICUSTAYS_SQL = f"""
SELECT row_id, subject_id, hadm_id, icustay_id, dbsource,
  upper(trim(first_careunit, ' ')) AS first_careunit, last_careunit,
  first_wardid, last_wardid, intime, outtime, los
FROM (
  SELECT *, row_number() OVER (PARTITION BY icustay_id ORDER BY row_id) AS rn
  FROM (
    SELECT * REPLACE ({parse_timestamp_sql('intime')} AS intime,
                      {parse_timestamp_sql('outtime')} AS outtime)
    FROM icustays
    WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL AND icustay_id IS NOT NULL
      AND intime IS NOT NULL AND outtime IS NOT NULL
  ) WHERE date_diff('day', CAST(intime AS DATE), CAST(outtime AS DATE)) BETWEEN 1 AND 90
) WHERE rn = 1
"""

# Cleansed relations by table name, for composing report SQL.
CLEANSED_SQL = {
    "admissions": CLEANSED_ADMISSIONS_SQL,
    "patients": CLEANSED_PATIENTS_SQL,
    "diagnoses_icd": CLEANSED_DIAGNOSES_SQL,
    "diagnoses_icd_intended": CLEANSED_DIAGNOSES_INTENDED_SQL,
    "labevents": CLEANSED_LABEVENTS_SQL,
    "icustays": CLEANSED_ICUSTAYS_SQL,
}


def with_cleansed(sql: str, *tables: str) -> str:
    """Prefixes report SQL over ``cleansed_<table>`` relations with the
    cleansing SQL that defines them."""
    ctes = ",\n".join(f"cleansed_{t} AS ({CLEANSED_SQL[t]})" for t in tables)
    return f"WITH {ctes}\n{sql}"

RUN_CLEANSING_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written FROM ({CLEANSED_SQL[t]})"
    for t in CLEANSED_TABLES)

PROFILE_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
    f"'{dtype}' AS data_type, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM ({CLEANSED_SQL[t]})"
    for t in CLEANSED_TABLES for i, (c, dtype) in enumerate(CLEANSED_COLUMNS[t]))

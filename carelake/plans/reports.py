"""Reports over the cleansed tables: length of stay, ICU revisits, mortality,
diagnosis codes and lab results.

Every report takes cleansed DataFrames (from ``carelake.plans.cleansing`` or
read back from the written Parquet tables) and is a grouped aggregation with a
map-side partial step, so a diagnosis, item or patient that holds a large share
of the rows is reduced before the shuffle. Top-k reports end in
``orderBy(...).limit(k)``, which Spark plans as a top-k without a global sort.

The ``*_SQL`` constants restate each report in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import age_group, days_between, rounded_ratio
from carelake.operators.summaries import count_by, rate_by, repeated_keys
from carelake.operators.tables import next_within_key, top_k
from carelake.plans.cleansing import LAB_ROWS_KEPT_SQL, cleansed_admissions_sql, with_cleansed
from carelake.plans.records import LATEST_ADMISSION_RECORDS_SQL


def _round_half_up_sql(num: str, den: str) -> str:
    return f"(((200 * ({num}) + ({den})) // (2 * ({den}))) / 100)"


# ------------------------------------------------------------- admissions


def avg_stay_by_diagnosis(admissions: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` diagnosis texts by mean stay rounded half up to 2 places,
    ranked on the rounded value, ties by diagnosis (NULL last)."""
    per = (admissions.groupBy("diagnosis")
           .agg(rounded_ratio(F.sum("stay_length"), F.count(F.lit(1))).alias("avg_stay_days"),
                F.count(F.lit(1)).alias("total_admissions")))
    return top_k(per, [F.col("avg_stay_days").desc(), F.col("diagnosis").asc_nulls_last()], k)


AVG_STAY_BY_DIAGNOSIS_SQL = with_cleansed(f"""
SELECT diagnosis,
       {_round_half_up_sql('sum(stay_length)', 'count(*)')} AS avg_stay_days,
       count(*) AS total_admissions
FROM cleansed_admissions GROUP BY diagnosis
ORDER BY avg_stay_days DESC, diagnosis ASC NULLS LAST LIMIT 20
""", "admissions")


def admissions_per_diagnosis(admissions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent diagnosis texts, ties by text (NULL last)."""
    per = count_by(admissions, ["diagnosis"], "total_admissions")
    return top_k(per, [F.col("total_admissions").desc(), F.col("diagnosis").asc_nulls_last()], k)


ADMISSIONS_PER_DIAGNOSIS_SQL = with_cleansed("""
SELECT diagnosis, count(*) AS total_admissions FROM cleansed_admissions
GROUP BY diagnosis ORDER BY total_admissions DESC, diagnosis ASC NULLS LAST LIMIT 10
""", "admissions")


def avg_stay_by_admission_type(admissions: DataFrame) -> DataFrame:
    return admissions.groupBy("admission_type").agg(F.avg("stay_length").alias("avg_days"))


AVG_STAY_BY_ADMISSION_TYPE_SQL = with_cleansed("""
SELECT admission_type, avg(stay_length) AS avg_days FROM cleansed_admissions
GROUP BY admission_type
""", "admissions")


def avg_stay_all_diagnoses(admissions: DataFrame) -> DataFrame:
    return admissions.groupBy("diagnosis").agg(F.avg("stay_length").alias("avg_stay_days"))


AVG_STAY_ALL_DIAGNOSES_SQL = with_cleansed("""
SELECT diagnosis, avg(stay_length) AS avg_stay_days FROM cleansed_admissions
GROUP BY diagnosis
""", "admissions")


def inhospital_mortality_by_admission_type(admissions: DataFrame) -> DataFrame:
    """Admissions, in-hospital deaths and their percentage per admission type."""
    return rate_by(admissions, ["admission_type"], F.col("hospital_expire_flag") == 1,
                   total="admissions", hits="deaths", pct="mortality_pct")


INHOSPITAL_MORTALITY_BY_ADMISSION_TYPE_SQL = with_cleansed(f"""
SELECT admission_type, count(*) AS admissions,
       count(*) FILTER (WHERE hospital_expire_flag = 1) AS deaths,
       {_round_half_up_sql('100 * count(*) FILTER (WHERE hospital_expire_flag = 1)', 'count(*)')}
         AS mortality_pct
FROM cleansed_admissions GROUP BY admission_type
""", "admissions")


def admissions_per_year(admissions: DataFrame) -> DataFrame:
    """Admissions, distinct patients and mean stay per admission year."""
    return (admissions.groupBy(F.year("admittime").alias("year"))
            .agg(F.count(F.lit(1)).alias("admissions"),
                 F.countDistinct("subject_id").alias("patients"),
                 F.avg("stay_length").alias("avg_stay")))


ADMISSIONS_PER_YEAR_SQL = with_cleansed("""
SELECT CAST(year(admittime) AS INTEGER) AS year, count(*) AS admissions,
       count(DISTINCT subject_id) AS patients, avg(stay_length) AS avg_stay
FROM cleansed_admissions GROUP BY 1
""", "admissions")


def stay_length_histogram(admissions: DataFrame) -> DataFrame:
    return count_by(admissions, ["stay_length"], "admissions")


STAY_LENGTH_HISTOGRAM_SQL = with_cleansed("""
SELECT stay_length, count(*) AS admissions FROM cleansed_admissions GROUP BY stay_length
""", "admissions")


def admissions_per_patient_top(admissions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` patients with the most admissions, with their total days."""
    per = (admissions.groupBy("subject_id")
           .agg(F.count(F.lit(1)).alias("admissions"),
                F.sum("stay_length").cast("long").alias("total_days")))
    return top_k(per, [F.col("admissions").desc(), F.col("subject_id").asc()], k)


ADMISSIONS_PER_PATIENT_TOP_SQL = with_cleansed("""
SELECT subject_id, count(*) AS admissions, CAST(sum(stay_length) AS BIGINT) AS total_days
FROM cleansed_admissions GROUP BY subject_id
ORDER BY admissions DESC, subject_id ASC LIMIT 20
""", "admissions")


# --------------------------------------------------------------- patients


def mortality_rate_by_age(patients: DataFrame) -> DataFrame:
    """Patients, deaths (any recorded ``dod``) and death percentage per age
    band, highest rate first."""
    per = rate_by(patients, [age_group("age").alias("age_group")], F.col("dod").isNotNull(),
                  total="total_patients", hits="deaths", pct="mortality_rate")
    return per.orderBy(F.col("mortality_rate").desc(), F.col("age_group").asc())


MORTALITY_RATE_BY_AGE_SQL = with_cleansed(f"""
SELECT age_group, count(*) AS total_patients,
       count(*) FILTER (WHERE dod IS NOT NULL) AS deaths,
       {_round_half_up_sql('100 * count(*) FILTER (WHERE dod IS NOT NULL)', 'count(*)')}
         AS mortality_rate
FROM (SELECT *, CASE WHEN age < 30 THEN '<30' WHEN age BETWEEN 30 AND 60 THEN '30-60'
                     ELSE '>60' END AS age_group FROM cleansed_patients)
GROUP BY age_group ORDER BY mortality_rate DESC, age_group ASC
""", "patients")


def avg_age_by_gender(patients: DataFrame) -> DataFrame:
    return patients.groupBy("gender").agg(F.avg("age").alias("avg_age"))


AVG_AGE_BY_GENDER_SQL = with_cleansed("""
SELECT gender, avg(age) AS avg_age FROM cleansed_patients GROUP BY gender
""", "patients")


def patients_by_gender_and_age(patients: DataFrame) -> DataFrame:
    return (patients.groupBy("gender", age_group("age").alias("age_group"))
            .agg(F.count(F.lit(1)).alias("patients"),
                 F.count_if(F.col("dod").isNotNull()).alias("deaths")))


PATIENTS_BY_GENDER_AND_AGE_SQL = with_cleansed("""
SELECT gender, age_group, count(*) AS patients,
       count(*) FILTER (WHERE dod IS NOT NULL) AS deaths
FROM (SELECT *, CASE WHEN age < 30 THEN '<30' WHEN age BETWEEN 30 AND 60 THEN '30-60'
                     ELSE '>60' END AS age_group FROM cleansed_patients)
GROUP BY gender, age_group
""", "patients")


# ------------------------------------------------------------- ICU stays


def icu_readmission_top(icustays: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` patients with the most ICU stays among those with more than
    one, ties by ``subject_id``."""
    per = repeated_keys(icustays, ["subject_id"], 2, "icu_visits")
    return top_k(per, [F.col("icu_visits").desc(), F.col("subject_id").asc()], k)


ICU_READMISSION_TOP_SQL = with_cleansed("""
SELECT subject_id, count(*) AS icu_visits FROM cleansed_icustays
GROUP BY subject_id HAVING count(*) > 1
ORDER BY icu_visits DESC, subject_id ASC LIMIT 20
""", "icustays")


def repeat_icu_visits(icustays: DataFrame) -> DataFrame:
    return repeated_keys(icustays, ["subject_id"], 2, "icu_visits")


REPEAT_ICU_VISITS_SQL = with_cleansed("""
SELECT subject_id, count(*) AS icu_visits FROM cleansed_icustays
GROUP BY subject_id HAVING count(*) > 1
""", "icustays")


def icu_stays_by_careunit(icustays: DataFrame) -> DataFrame:
    return (icustays.groupBy("first_careunit")
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.countDistinct("subject_id").alias("patients"),
                 F.avg("los").alias("avg_los")))


ICU_STAYS_BY_CAREUNIT_SQL = with_cleansed("""
SELECT first_careunit, count(*) AS stays, count(DISTINCT subject_id) AS patients,
       avg(los) AS avg_los
FROM cleansed_icustays GROUP BY first_careunit
""", "icustays")


def icu_visit_histogram(icustays: DataFrame) -> DataFrame:
    """Patients per number of ICU stays."""
    per = count_by(icustays, ["subject_id"], "icu_visits")
    return count_by(per, ["icu_visits"], "patients")


ICU_VISIT_HISTOGRAM_SQL = with_cleansed("""
SELECT icu_visits, count(*) AS patients FROM (
  SELECT subject_id, count(*) AS icu_visits FROM cleansed_icustays GROUP BY subject_id
) GROUP BY icu_visits
""", "icustays")


def next_stay(icustays: DataFrame) -> DataFrame:
    """Each ICU stay with the same patient's next stay in ``(intime,
    icustay_id)`` order: ``next_icustay_id`` and ``next_intime``.

    Windowed per patient and admission day (``next_within_key``), so a
    patient with a large share of all stays does not own a task.
    """
    return next_within_key(icustays.select("subject_id", "icustay_id", "intime", "outtime"),
                           "subject_id", ["intime", "icustay_id"], ["icustay_id", "intime"],
                           F.to_date("intime"))


def icu_readmissions_within_30_days(icustays: DataFrame, max_days: int = 30) -> DataFrame:
    """ICU stays followed by the same patient's next stay (by ``intime``,
    then ``icustay_id``) within ``max_days`` calendar days of leaving."""
    return (next_stay(icustays)
            .withColumn("days_to_next", days_between("outtime", "next_intime"))
            .filter(F.col("days_to_next").between(0, max_days))
            .select("subject_id", "icustay_id", "next_icustay_id", "days_to_next"))


ICU_READMISSIONS_WITHIN_30_DAYS_SQL = with_cleansed("""
SELECT subject_id, icustay_id, next_icustay_id, days_to_next FROM (
  SELECT subject_id, icustay_id,
         lead(icustay_id) OVER w AS next_icustay_id,
         CAST(date_diff('day', CAST(outtime AS DATE),
                        CAST(lead(intime) OVER w AS DATE)) AS INTEGER) AS days_to_next
  FROM cleansed_icustays
  WINDOW w AS (PARTITION BY subject_id ORDER BY intime, icustay_id)
) WHERE days_to_next BETWEEN 0 AND 30
""", "icustays")


# -------------------------------------------------------------- diagnoses


def diagnoses_per_admission(diagnoses: DataFrame) -> DataFrame:
    """Codes and distinct codes per admission."""
    return (diagnoses.groupBy("subject_id", "hadm_id")
            .agg(F.count(F.lit(1)).alias("n_codes"),
                 F.countDistinct("icd_code").alias("n_distinct_codes")))


DIAGNOSES_PER_ADMISSION_SQL = with_cleansed("""
SELECT subject_id, hadm_id, count(*) AS n_codes, count(DISTINCT icd_code) AS n_distinct_codes
FROM cleansed_diagnoses_icd_intended GROUP BY subject_id, hadm_id
""", "diagnoses_icd_intended")


def top_diagnosis_codes(diagnoses: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent codes with the admissions carrying them."""
    per = (diagnoses.groupBy("icd_code")
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.countDistinct("hadm_id").alias("n_admissions")))
    return top_k(per, [F.col("n_rows").desc(), F.col("icd_code").asc()], k)


TOP_DIAGNOSIS_CODES_SQL = with_cleansed("""
SELECT icd_code, count(*) AS n_rows, count(DISTINCT hadm_id) AS n_admissions
FROM cleansed_diagnoses_icd_intended GROUP BY icd_code
ORDER BY n_rows DESC, icd_code ASC LIMIT 20
""", "diagnoses_icd_intended")


# ------------------------------------------------------------- lab events


def lab_value_stats_by_item(labevents: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum value per test and label."""
    return (labevents.groupBy("itemid", "label")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("valuenum").alias("mean_value"),
                 F.min("valuenum").alias("min_value"), F.max("valuenum").alias("max_value")))


LAB_VALUE_STATS_BY_ITEM_SQL = with_cleansed("""
SELECT itemid, label, count(*) AS n, avg(valuenum) AS mean_value,
       min(valuenum) AS min_value, max(valuenum) AS max_value
FROM cleansed_labevents GROUP BY itemid, label
""", "labevents")


def abnormal_rate_by_item(lab_rows: DataFrame) -> DataFrame:
    """Share of results flagged ABNORMAL per test, over unlabelled kept rows
    (so a test listed twice in the dictionary still counts each row once)."""
    return rate_by(lab_rows, ["itemid"], F.col("flag") == "ABNORMAL",
                   total="total", hits="abnormal", pct="abnormal_pct")


ABNORMAL_RATE_BY_ITEM_SQL = f"""
WITH kept AS ({LAB_ROWS_KEPT_SQL})
SELECT itemid, count(*) AS total, count(*) FILTER (WHERE flag = 'ABNORMAL') AS abnormal,
       {_round_half_up_sql("100 * count(*) FILTER (WHERE flag = 'ABNORMAL')", 'count(*)')}
         AS abnormal_pct
FROM kept GROUP BY itemid
"""


def unlabeled_lab_items(labevents: DataFrame) -> DataFrame:
    """Tests missing from the dictionary, with their rows and patients."""
    return (labevents.filter(F.col("label").isNull()).groupBy("itemid")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("subject_id").alias("n_subjects")))


UNLABELED_LAB_ITEMS_SQL = with_cleansed("""
SELECT itemid, count(*) AS n_rows, count(DISTINCT subject_id) AS n_subjects
FROM cleansed_labevents WHERE label IS NULL GROUP BY itemid
""", "labevents")


# ------------------------------------------------------ readmissions


def next_admission(admissions: DataFrame) -> DataFrame:
    """Each hospital stay with the same patient's next one (by admission date,
    then ``hadm_id``) and ``days_to_next``, counted from discharge.

    ``admissions`` holds one row per stay (cleansed, latest delivery).
    """
    nxt = next_within_key(
        admissions.select("subject_id", "hadm_id", "admittime", "dischtime", "admission_type"),
        "subject_id", ["admittime", "hadm_id"], ["hadm_id", "admittime"], F.col("admittime"))
    return nxt.withColumn("days_to_next", F.datediff("next_admittime", "dischtime"))


def hospital_readmissions_within_30_days(admissions: DataFrame, max_days: int = 30) -> DataFrame:
    """Hospital stays followed by the same patient's next stay within
    ``max_days`` days of discharge."""
    return (next_admission(admissions).filter(F.col("days_to_next").between(0, max_days))
            .select("subject_id", "hadm_id", "next_hadm_id", "days_to_next"))


def readmission_rate_by_admission_type(admissions: DataFrame, max_days: int = 30) -> DataFrame:
    """Stays, stays followed by a readmission within ``max_days`` and their
    percentage per admission type."""
    return rate_by(next_admission(admissions), ["admission_type"],
                   F.col("days_to_next").between(0, max_days), total="admissions",
                   hits="readmitted", pct="readmission_pct")


_READMISSIONS_SQL = """
SELECT subject_id, hadm_id, next_hadm_id, days_to_next FROM (
  SELECT subject_id, hadm_id, lead(hadm_id) OVER w AS next_hadm_id,
         CAST(date_diff('day', dischtime, lead(admittime) OVER w) AS INTEGER) AS days_to_next
  FROM cleansed_current_admissions
  WINDOW w AS (PARTITION BY subject_id ORDER BY admittime, hadm_id)
) WHERE days_to_next BETWEEN 0 AND 30
"""

_CURRENT_ADMISSIONS_CTES = f"""
WITH current_admissions AS ({LATEST_ADMISSION_RECORDS_SQL}),
cleansed_current_admissions AS ({cleansed_admissions_sql('current_admissions')})
"""

HOSPITAL_READMISSIONS_WITHIN_30_DAYS_SQL = _CURRENT_ADMISSIONS_CTES + _READMISSIONS_SQL

READMISSION_RATE_BY_ADMISSION_TYPE_SQL = _CURRENT_ADMISSIONS_CTES + f"""
, readmitted AS ({_READMISSIONS_SQL})
SELECT a.admission_type, count(*) AS admissions, count(r.hadm_id) AS readmitted,
       {_round_half_up_sql('100 * count(r.hadm_id)', 'count(*)')} AS readmission_pct
FROM cleansed_current_admissions a LEFT JOIN readmitted r ON a.hadm_id = r.hadm_id
GROUP BY a.admission_type
"""


# ------------------------------------------------------------ ICU census


def icu_census_by_day(icustays: DataFrame) -> DataFrame:
    """Patients and stays present in each first care unit on each calendar
    day, a stay counting on every day from its admission day to its
    discharge day. Cleansed stays span at most 91 days, so the expansion is
    bounded per row."""
    days = icustays.select("first_careunit", "subject_id",
                           F.explode(F.sequence(F.to_date("intime"), F.to_date("outtime")))
                           .alias("day"))
    return (days.groupBy("first_careunit", "day")
            .agg(F.countDistinct("subject_id").alias("patients"),
                 F.count(F.lit(1)).alias("stays")))


ICU_CENSUS_BY_DAY_SQL = with_cleansed("""
SELECT first_careunit, day, count(DISTINCT subject_id) AS patients, count(*) AS stays
FROM (SELECT first_careunit, subject_id,
             CAST(unnest(generate_series(CAST(intime AS DATE), CAST(outtime AS DATE),
                                         INTERVAL 1 DAY)) AS DATE) AS day
      FROM cleansed_icustays)
GROUP BY first_careunit, day
""", "icustays")


# --------------------------------------------------- lab values over a stay


def lab_first_last_by_admission(lab_rows: DataFrame) -> DataFrame:
    """First and last numeric value of each test within each admission, by
    chart time (ties by ``row_id``); rows whose time does not parse are left
    out. Both ends are partial aggregates, so a busy admission or test is
    reduced before the shuffle."""
    order = F.struct("charttime", "row_id")
    return (lab_rows.filter(F.col("charttime").isNotNull())
            .groupBy("hadm_id", "itemid")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min("charttime").alias("first_charttime"),
                 F.min_by("valuenum", order).alias("first_value"),
                 F.max("charttime").alias("last_charttime"),
                 F.max_by("valuenum", order).alias("last_value")))


LAB_FIRST_LAST_BY_ADMISSION_SQL = f"""
SELECT hadm_id, itemid, count(*) AS n,
       min(charttime) AS first_charttime,
       arg_min(valuenum, {{'t': charttime, 'r': row_id}}) AS first_value,
       max(charttime) AS last_charttime,
       arg_max(valuenum, {{'t': charttime, 'r': row_id}}) AS last_value
FROM ({LAB_ROWS_KEPT_SQL}) WHERE charttime IS NOT NULL
GROUP BY hadm_id, itemid
"""


# ------------------------------------------------------ labs during ICU stays


def icu_lab_abnormal_rate_by_careunit(lab_rows: DataFrame, icustays: DataFrame) -> DataFrame:
    """Lab results charted during an ICU stay, and the share flagged ABNORMAL,
    per first care unit.

    A range join written as an equi-join on ``hadm_id`` plus the time
    condition: an admission has only a few ICU stays, so each lab row meets a
    bounded number of candidates, and adaptive execution splits an admission
    that holds many lab rows. A row inside two overlapping stays counts for
    both.
    """
    labs = lab_rows.filter(F.col("charttime").isNotNull()).select("hadm_id", "charttime", "flag")
    stays = icustays.select("hadm_id", "first_careunit", "intime", "outtime")
    during = labs.join(stays, "hadm_id").filter(
        F.col("charttime").between(F.col("intime"), F.col("outtime")))
    return rate_by(during, ["first_careunit"], F.col("flag") == "ABNORMAL",
                   total="lab_rows", hits="abnormal", pct="abnormal_pct")


ICU_LAB_ABNORMAL_RATE_BY_CAREUNIT_SQL = with_cleansed(f"""
SELECT s.first_careunit, count(*) AS lab_rows,
       count(*) FILTER (WHERE l.flag = 'ABNORMAL') AS abnormal,
       {_round_half_up_sql("100 * count(*) FILTER (WHERE l.flag = 'ABNORMAL')", 'count(*)')}
         AS abnormal_pct
FROM ({LAB_ROWS_KEPT_SQL}) l JOIN cleansed_icustays s ON l.hadm_id = s.hadm_id
WHERE l.charttime IS NOT NULL AND l.charttime BETWEEN s.intime AND s.outtime
GROUP BY s.first_careunit
""", "icustays")

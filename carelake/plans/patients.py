"""Reports that follow a patient through the hospital: the patient summary,
episodes of care, survival after discharge, first-day labs of ICU stays and
comorbidity scores.

All take cleansed tables. Unless a function says otherwise, stays and patients
are expected once each, as their latest delivery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import days_between
from carelake.operators.tables import dedup_by_key, keep_first_by_key
from carelake.plans.cleansing import CLEANSED_SQL, LAB_ROWS_KEPT_SQL, cleansed_admissions_sql
from carelake.plans.records import LATEST_ADMISSION_RECORDS_SQL, LATEST_PATIENT_RECORDS_SQL


def patient_summary(patients: DataFrame, admissions: DataFrame, icustays: DataFrame,
                    diagnoses: DataFrame, labs: DataFrame) -> DataFrame:
    """One row per patient with their stays, ICU stays, codes and lab results.

    Each table is reduced to one row per patient before it is joined, so a match
    in one table never multiplies the counts of another, and nothing but these
    rows meets in the joins. Repeated copies of a lab result count once.
    """
    per_patient = [
        admissions.groupBy("subject_id").agg(
            F.count(F.lit(1)).alias("admissions"), F.sum("stay_length").alias("hospital_days"),
            F.min("admittime").alias("first_admit"), F.max("dischtime").alias("last_discharge")),
        icustays.groupBy("subject_id").agg(F.count(F.lit(1)).alias("icu_stays")),
        diagnoses.groupBy("subject_id").agg(F.count_distinct("icd_code").alias("diagnosis_codes")),
        labs.groupBy("subject_id").agg(F.count_distinct("row_id").alias("lab_results"),
                                       F.max("charttime").alias("last_lab")),
    ]
    joined = reduce(lambda df, part: df.join(part, "subject_id", "left"), per_patient, patients)

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return joined.select(
        "subject_id", "gender", "age", F.col("dod").isNotNull().alias("died"), count("admissions"),
        count("hospital_days"), "first_admit", "last_discharge", count("icu_stays"),
        count("diagnosis_codes"), count("lab_results"), "last_lab")


def hospital_episodes(admissions: DataFrame) -> DataFrame:
    """Stays of a patient that share a day, directly or through other stays,
    joined into one episode of care; ``days`` counts the midnights in it.

    Stays are first reduced to one row per patient and day of admission. A
    patient then has no more rows than the calendar has days, however many stays
    were delivered, and the window that follows stays small.
    """
    days = admissions.groupBy("subject_id", "admittime").agg(
        F.max("dischtime").alias("dischtime"), F.count(F.lit(1)).alias("stays"), F.min("hadm_id").alias("hadm_id"))
    in_order = Window.partitionBy("subject_id").orderBy("admittime")
    latest_end = F.max("dischtime").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("admittime") > latest_end, F.lit(True))
    return (days.withColumn("starts", starts.cast("int"))
            .withColumn("episode", F.sum("starts").over(in_order))
            .groupBy("subject_id", "episode")
            .agg(F.min("admittime").alias("episode_start"), F.max("dischtime").alias("episode_end"),
                 F.sum("stays").alias("stays"), F.min_by("hadm_id", "admittime").alias("first_hadm_id"))
            .select("subject_id", "episode_start", "episode_end", "stays",
                    days_between("episode_start", "episode_end").alias("days"), "first_hadm_id"))


def survival_after_discharge(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Kaplan-Meier survival after each patient's first stay, per admission type.

    Patients who died during that stay, or before, don't enter. Nobody is
    followed beyond the last discharge in ``admissions``: who is alive then, or
    dies later, counts as followed until that day. One row per type and day with
    deaths; ``survival`` is the share still alive after that day.
    """
    end = admissions.agg(F.max("dischtime")).scalar()
    first = keep_first_by_key(admissions.select("subject_id", "hadm_id", "admittime", "dischtime", "admission_type"),
                              ["subject_id"], [F.col("admittime"), F.col("hadm_id")])
    died = F.coalesce(F.col("dod") <= F.col("end"), F.lit(False))
    followed = (first.join(patients.select("subject_id", "dod"), "subject_id")
                .where(F.col("dod").isNull() | (F.col("dod") > F.col("dischtime"))).withColumn("end", end)
                .select("admission_type", died.alias("died"),
                        days_between("dischtime", F.when(died, F.col("dod")).otherwise(F.col("end"))).alias("day")))
    per_day = followed.groupBy("admission_type", "day").agg(
        F.count(F.lit(1)).alias("left"), F.count_if("died").alias("deaths"))
    by_type = Window.partitionBy("admission_type")
    return (per_day.withColumn("at_risk", F.sum("left").over(by_type.orderBy(F.desc("day"))))
            .where("deaths > 0")
            .withColumn("survival", F.product(1 - F.col("deaths") / F.col("at_risk")).over(by_type.orderBy("day")))
            .select("admission_type", "day", "at_risk", "deaths", "survival"))


def icu_first_day_labs(icustays: DataFrame, labs: DataFrame) -> DataFrame:
    """Results of each test in the first 24 hours of every ICU stay.

    A result belongs to every stay of its admission that began within the 24
    hours before it, whenever that stay ended. Repeated copies count once.
    ``first_value`` is the earliest result, of equal times the one with the
    smallest ``row_id``; ``n_abnormal`` counts results flagged ABNORMAL.
    """
    day = F.expr("INTERVAL 24 HOURS")
    stays = icustays.select("hadm_id", "icustay_id", "intime")
    results = labs.select("hadm_id", "row_id", "itemid", "charttime", "valuenum", "flag")
    taken = results.join(stays, "hadm_id").where(
        (F.col("charttime") >= F.col("intime")) & (F.col("charttime") < F.col("intime") + day))
    return dedup_by_key(taken, ["icustay_id", "row_id"]).groupBy("icustay_id", "itemid").agg(
        F.count(F.lit(1)).alias("n_results"), F.min("valuenum").alias("min_value"),
        F.max("valuenum").alias("max_value"), F.avg("valuenum").alias("mean_value"),
        F.min_by("valuenum", F.struct("charttime", "row_id")).alias("first_value"),
        F.count_if(F.col("flag") == "ABNORMAL").alias("n_abnormal"))


# The Charlson conditions: weight, and the ICD-9 codes without dots that they
# begin with. Ranges include both ends.
CHARLSON: dict[str, tuple[int, str]] = {
    "infarction": (1, "410 412"),
    "heart failure": (1, "428"),
    "vascular disease": (1, "441 4439 7854 V434"),
    "cerebrovascular disease": (1, "430-438"),
    "dementia": (1, "290"),
    "lung disease": (1, "490-496 500-505 5064"),
    "rheumatic disease": (1, "7100 7101 7104 7140-7142 71481 725"),
    "ulcer": (1, "531-534"),
    "mild liver disease": (1, "5712 5714-5716"),
    "diabetes": (1, "2500-2503 2507"),
    "complicated diabetes": (2, "2504-2506"),
    "paralysis": (2, "342 3441"),
    "kidney disease": (2, "582 5830-5837 585 586 588"),
    "cancer": (2, "140-172 174-195 200-208"),
    "severe liver disease": (3, "4560-4562 5722-5728"),
    "metastasis": (6, "196-199"),
    "AIDS": (6, "042-044"),
}
# The severe form of a condition stands for the mild one as well.
OVERRULES = {"severe liver disease": "mild liver disease", "complicated diabetes": "diabetes",
             "metastasis": "cancer"}


def code_prefixes(ranges: str) -> list[str]:
    """``"410 430-432"`` gives 410, 430, 431 and 432."""
    out = []
    for part in ranges.split():
        first, _, last = part.partition("-")
        out += [str(n).zfill(len(first)) for n in range(int(first), int(last) + 1)] if last else [first]
    return out


def comorbidity_scores(diagnoses: DataFrame) -> DataFrame:
    """Charlson score of every admission: the weights of all conditions that its
    codes name, each once.

    The conditions of a code are bits of one number, so an admission is reduced
    to a single number before anything is shuffled.
    """
    bits = {name: 1 << i for i, name in enumerate(CHARLSON)}
    found = reduce(Column.bitwiseOR, [
        F.when(F.col("icd_code").rlike(f"^({'|'.join(code_prefixes(codes))})"), bits[name]).otherwise(0)
        for name, (_, codes) in CHARLSON.items()])
    severe = {mild: name for name, mild in OVERRULES.items()}

    def present(name: str) -> Column:
        return F.col("found").bitwiseAND(bits[name]) != 0

    weights = [F.when(present(name) & ~present(severe[name]) if name in severe else present(name), weight)
               .otherwise(0) for name, (weight, _) in CHARLSON.items()]
    return (diagnoses.groupBy("hadm_id").agg(F.bit_or(found).alias("found"))
            .select("hadm_id", reduce(Column.__add__, weights).alias("score")))


# ---------------------------------------------------- SQL restatements

_STAYS = f"stays AS ({cleansed_admissions_sql(f'({LATEST_ADMISSION_RECORDS_SQL})')})"
_PATIENTS = "people AS (" + CLEANSED_SQL["patients"].replace(
    "FROM patients", f"FROM ({LATEST_PATIENT_RECORDS_SQL})") + ")"
_LABS = f"labs AS (SELECT DISTINCT ON (row_id) * FROM ({LAB_ROWS_KEPT_SQL}))"

PATIENT_SUMMARY_SQL = f"""
WITH {_STAYS}, {_PATIENTS}, {_LABS},
icu AS ({CLEANSED_SQL['icustays']}), codes AS ({CLEANSED_SQL['diagnoses_icd_intended']})
SELECT subject_id, gender, age, dod IS NOT NULL AS died,
  (SELECT count(*) FROM stays s WHERE s.subject_id = p.subject_id) AS admissions,
  CAST((SELECT coalesce(sum(stay_length), 0) FROM stays s WHERE s.subject_id = p.subject_id) AS BIGINT)
    AS hospital_days,
  (SELECT min(admittime) FROM stays s WHERE s.subject_id = p.subject_id) AS first_admit,
  (SELECT max(dischtime) FROM stays s WHERE s.subject_id = p.subject_id) AS last_discharge,
  (SELECT count(*) FROM icu i WHERE i.subject_id = p.subject_id) AS icu_stays,
  (SELECT count(DISTINCT icd_code) FROM codes c WHERE c.subject_id = p.subject_id) AS diagnosis_codes,
  (SELECT count(*) FROM labs l WHERE l.subject_id = p.subject_id) AS lab_results,
  (SELECT max(charttime) FROM labs l WHERE l.subject_id = p.subject_id) AS last_lab
FROM people p
"""

# A stay covers its days and the nights between them; an episode is a stretch of
# covered days and nights without a gap.
HOSPITAL_EPISODES_SQL = f"""
WITH {_STAYS},
covered AS (
  SELECT DISTINCT subject_id, unnest(range(2 * date_diff('day', DATE '1970-01-01', admittime),
                                           2 * date_diff('day', DATE '1970-01-01', dischtime) + 1)) AS half
  FROM stays),
islands AS (
  SELECT subject_id, half, half - row_number() OVER (PARTITION BY subject_id ORDER BY half) AS island FROM covered),
episodes AS (
  SELECT subject_id, DATE '1970-01-01' + CAST(min(half) // 2 AS INTEGER) AS episode_start,
    DATE '1970-01-01' + CAST(max(half) // 2 AS INTEGER) AS episode_end
  FROM islands GROUP BY subject_id, island)
SELECT e.subject_id, episode_start, episode_end, count(*) AS stays,
  CAST(episode_end - episode_start AS INTEGER) AS days, arg_min(hadm_id, (admittime, hadm_id)) AS first_hadm_id
FROM episodes e JOIN stays s ON s.subject_id = e.subject_id AND s.admittime BETWEEN episode_start AND episode_end
GROUP BY e.subject_id, episode_start, episode_end
"""

SURVIVAL_AFTER_DISCHARGE_SQL = f"""
WITH {_STAYS}, {_PATIENTS},
entered AS (
  SELECT s.*, p.dod, (SELECT max(dischtime) FROM stays) AS last_day
  FROM (SELECT DISTINCT ON (subject_id) * FROM stays ORDER BY subject_id, admittime, hadm_id) s
  JOIN people p ON p.subject_id = s.subject_id WHERE p.dod IS NULL OR p.dod > s.dischtime),
followed AS (
  SELECT admission_type, coalesce(dod <= last_day, false) AS died,
    CAST(least(coalesce(dod, last_day), last_day) - dischtime AS INTEGER) AS day FROM entered),
steps AS (
  SELECT d.admission_type, d.day, count(*) AS at_risk, count(*) FILTER (WHERE f.died AND f.day = d.day) AS deaths
  FROM (SELECT DISTINCT admission_type, day FROM followed WHERE died) d
  JOIN followed f ON f.admission_type = d.admission_type AND f.day >= d.day GROUP BY d.admission_type, d.day)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY admission_type ORDER BY day) AS survival FROM steps
"""

ICU_FIRST_DAY_LABS_SQL = f"""
WITH {_LABS}, icu AS ({CLEANSED_SQL['icustays']})
SELECT icustay_id, itemid, count(*) AS n_results, min(valuenum) AS min_value, max(valuenum) AS max_value,
  avg(valuenum) AS mean_value, arg_min(valuenum, (charttime, l.row_id)) AS first_value,
  count(*) FILTER (WHERE flag = 'ABNORMAL') AS n_abnormal
FROM icu i JOIN labs l ON l.hadm_id = i.hadm_id AND charttime >= intime AND charttime < intime + INTERVAL 24 HOUR
GROUP BY icustay_id, itemid
"""


def _charlson_sql() -> str:
    """Looks every code up in a list of conditions instead of matching patterns."""
    listed = ", ".join(f"('{name}', {weight}, '{prefix}')" for name, (weight, codes) in CHARLSON.items()
                       for prefix in code_prefixes(codes))
    overruled = ", ".join(f"('{severe}', '{mild}')" for severe, mild in OVERRULES.items())
    return f"""
WITH codes AS ({CLEANSED_SQL['diagnoses_icd_intended']}),
conditions AS (SELECT * FROM (VALUES {listed}) AS t(name, weight, prefix)),
overruled AS (SELECT * FROM (VALUES {overruled}) AS t(severe, mild)),
present AS (
  SELECT DISTINCT hadm_id, name, weight FROM codes JOIN conditions ON starts_with(icd_code, prefix))
SELECT hadm_id, CAST(coalesce(sum(weight), 0) AS INTEGER) AS score
FROM (SELECT DISTINCT hadm_id FROM codes) LEFT JOIN (
  SELECT * FROM present p WHERE NOT EXISTS (
    SELECT 1 FROM overruled o JOIN present q ON q.name = o.severe
    WHERE o.mild = p.name AND q.hadm_id = p.hadm_id)) USING (hadm_id)
GROUP BY hadm_id
"""


COMORBIDITY_SCORES_SQL = _charlson_sql()

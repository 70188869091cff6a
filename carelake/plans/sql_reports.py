"""The length-of-stay, ICU and mortality reports as Spark SQL views over the
published tables, so analysts can query them by name.

Each view reads the external tables that ``publish.register_tables`` creates
(``<database>.admissions``, ``.patients``, ``.icustays``) and gives the same
rows as the DataFrame report in ``carelake.plans.reports``. Rounded means use
exact integer arithmetic (half up), like ``rounded_ratio``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# View name and its Spark SQL, with {db} standing for the database.
REPORT_VIEWS: dict[str, str] = {
    "avg_stay_by_diagnosis": """
        SELECT diagnosis,
               ((200 * sum(stay_length) + count(*)) DIV (2 * count(*))) / 100.0D AS avg_stay_days,
               count(*) AS total_admissions
        FROM {db}.admissions GROUP BY diagnosis
        ORDER BY avg_stay_days DESC, diagnosis ASC NULLS LAST LIMIT 20""",
    "icu_readmission_top": """
        SELECT subject_id, count(*) AS icu_visits FROM {db}.icustays
        GROUP BY subject_id HAVING count(*) > 1
        ORDER BY icu_visits DESC, subject_id ASC LIMIT 20""",
    "mortality_rate_by_age": """
        SELECT age_group, count(*) AS total_patients, count_if(dod IS NOT NULL) AS deaths,
               ((200 * 100 * count_if(dod IS NOT NULL) + count(*)) DIV (2 * count(*))) / 100.0D
                 AS mortality_rate
        FROM (SELECT *, CASE WHEN age < 30 THEN '<30' WHEN age BETWEEN 30 AND 60 THEN '30-60'
                             ELSE '>60' END AS age_group FROM {db}.patients)
        GROUP BY age_group ORDER BY mortality_rate DESC, age_group ASC""",
    "admissions_per_diagnosis": """
        SELECT diagnosis, count(*) AS total_admissions FROM {db}.admissions
        GROUP BY diagnosis ORDER BY total_admissions DESC, diagnosis ASC NULLS LAST LIMIT 10""",
    "avg_age_by_gender": """
        SELECT gender, avg(age) AS avg_age FROM {db}.patients GROUP BY gender""",
    "avg_stay_by_admission_type": """
        SELECT admission_type, avg(stay_length) AS avg_days FROM {db}.admissions
        GROUP BY admission_type""",
    "repeat_icu_visits": """
        SELECT subject_id, count(*) AS icu_visits FROM {db}.icustays
        GROUP BY subject_id HAVING count(*) > 1""",
    "avg_stay_all_diagnoses": """
        SELECT diagnosis, avg(stay_length) AS avg_stay_days FROM {db}.admissions
        GROUP BY diagnosis""",
}


def create_report_views(spark: SparkSession, database: str) -> list[str]:
    """Creates or replaces one view per report in ``database``; returns the
    qualified view names. The views are plain SQL, so they follow the tables
    when a rerun replaces their folders."""
    names = []
    for name, sql in REPORT_VIEWS.items():
        qualified = f"{database}.{name}"
        spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {sql.format(db=database)}")
        names.append(qualified)
    return names

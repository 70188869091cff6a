"""Every job with an independent SQL restatement gives the same rows as
DuckDB running that SQL over the raw tables."""

from __future__ import annotations

import pytest

from carelake import jobs, operator_jobs
from carelake.plans import (
    cleansing,
    corrections,
    harmonize,
    lab_times,
    patients,
    patterns,
    quality,
    records,
    reports,
)
from carelake.streaming.alerts import LAB_ALERTS_SQL
from tests.compare import assert_same_rows, duck_rows, spark_rows

# job, SQL, whether row order is part of the result
CASES = {
    "cleanse_admissions": (jobs.cleanse_admissions, cleansing.CLEANSED_ADMISSIONS_SQL, False),
    "cleanse_patients": (jobs.cleanse_patients, cleansing.CLEANSED_PATIENTS_SQL, False),
    "cleanse_diagnoses": (jobs.cleanse_diagnoses, cleansing.CLEANSED_DIAGNOSES_SQL, False),
    "cleanse_diagnoses_intended": (jobs.cleanse_diagnoses_intended,
                                   cleansing.CLEANSED_DIAGNOSES_INTENDED_SQL, False),
    "cleanse_labevents": (jobs.cleanse_labevents, cleansing.CLEANSED_LABEVENTS_SQL, False),
    "cleanse_icustays": (jobs.cleanse_icustays, cleansing.CLEANSED_ICUSTAYS_SQL, False),
    "admission_type_distribution": (jobs.admission_type_distribution,
                                    cleansing.ADMISSION_TYPE_DISTRIBUTION_SQL, False),
    "patient_null_profile": (jobs.patient_null_profile, cleansing.PATIENT_NULL_PROFILE_SQL, False),
    "avg_stay_by_diagnosis": (jobs.avg_stay_by_diagnosis, reports.AVG_STAY_BY_DIAGNOSIS_SQL, True),
    "admissions_per_diagnosis": (jobs.admissions_per_diagnosis,
                                 reports.ADMISSIONS_PER_DIAGNOSIS_SQL, True),
    "avg_stay_by_admission_type": (jobs.avg_stay_by_admission_type,
                                   reports.AVG_STAY_BY_ADMISSION_TYPE_SQL, False),
    "avg_stay_all_diagnoses": (jobs.avg_stay_all_diagnoses, reports.AVG_STAY_ALL_DIAGNOSES_SQL, False),
    "inhospital_mortality_by_admission_type": (
        jobs.inhospital_mortality_by_admission_type,
        reports.INHOSPITAL_MORTALITY_BY_ADMISSION_TYPE_SQL, False),
    "admissions_per_year": (jobs.admissions_per_year, reports.ADMISSIONS_PER_YEAR_SQL, False),
    "stay_length_histogram": (jobs.stay_length_histogram, reports.STAY_LENGTH_HISTOGRAM_SQL, False),
    "admissions_per_patient_top": (jobs.admissions_per_patient_top,
                                   reports.ADMISSIONS_PER_PATIENT_TOP_SQL, True),
    "mortality_rate_by_age": (jobs.mortality_rate_by_age, reports.MORTALITY_RATE_BY_AGE_SQL, True),
    "avg_age_by_gender": (jobs.avg_age_by_gender, reports.AVG_AGE_BY_GENDER_SQL, False),
    "patients_by_gender_and_age": (jobs.patients_by_gender_and_age,
                                   reports.PATIENTS_BY_GENDER_AND_AGE_SQL, False),
    "icu_readmission_top": (jobs.icu_readmission_top, reports.ICU_READMISSION_TOP_SQL, True),
    "repeat_icu_visits": (jobs.repeat_icu_visits, reports.REPEAT_ICU_VISITS_SQL, False),
    "icu_stays_by_careunit": (jobs.icu_stays_by_careunit, reports.ICU_STAYS_BY_CAREUNIT_SQL, False),
    "icu_visit_histogram": (jobs.icu_visit_histogram, reports.ICU_VISIT_HISTOGRAM_SQL, False),
    "icu_readmissions_within_30_days": (jobs.icu_readmissions_within_30_days,
                                        reports.ICU_READMISSIONS_WITHIN_30_DAYS_SQL, False),
    "diagnoses_per_admission": (jobs.diagnoses_per_admission,
                                reports.DIAGNOSES_PER_ADMISSION_SQL, False),
    "top_diagnosis_codes": (jobs.top_diagnosis_codes, reports.TOP_DIAGNOSIS_CODES_SQL, True),
    "lab_value_stats_by_item": (jobs.lab_value_stats_by_item,
                                reports.LAB_VALUE_STATS_BY_ITEM_SQL, False),
    "abnormal_rate_by_item": (jobs.abnormal_rate_by_item, reports.ABNORMAL_RATE_BY_ITEM_SQL, False),
    "unlabeled_lab_items": (jobs.unlabeled_lab_items, reports.UNLABELED_LAB_ITEMS_SQL, False),
    "latest_admission_records": (jobs.latest_admission_records,
                                 records.LATEST_ADMISSION_RECORDS_SQL, False),
    "latest_patient_records": (jobs.latest_patient_records, records.LATEST_PATIENT_RECORDS_SQL, False),
    "dedup_labevents": (jobs.dedup_labevents, records.DEDUP_LABEVENTS_SQL, False),
    "preview_rows": (jobs.preview_rows, records.PREVIEW_LABEVENTS_SQL, False),
    "referential_integrity_report": (jobs.referential_integrity_report,
                                     quality.REFERENTIAL_INTEGRITY_REPORT_SQL, False),
    "harmonize_permits": (jobs.harmonize_permits, harmonize.HARMONIZE_PERMITS_SQL, False),
    "harmonize_listings": (jobs.harmonize_listings, harmonize.HARMONIZE_LISTINGS_SQL, False),
    "merge_facilities": (jobs.merge_facilities, harmonize.MERGE_FACILITIES_SQL, False),
    "facility_counts_by_type": (jobs.facility_counts_by_type,
                                harmonize.FACILITY_COUNTS_BY_TYPE_SQL, False),
    "facilities_opened_by_year": (jobs.facilities_opened_by_year,
                                  harmonize.FACILITIES_OPENED_BY_YEAR_SQL, False),
    "enrich_rate_intervals": (jobs.enrich_rate_intervals, harmonize.ENRICH_RATE_INTERVALS_SQL, False),
    "rate_intervals_noop": (jobs.rate_intervals_noop, harmonize.RATE_INTERVALS_NOOP_SQL, False),
    "rate_interval_width_by_state": (jobs.rate_interval_width_by_state,
                                     harmonize.RATE_INTERVAL_WIDTH_BY_STATE_SQL, False),
    "icu_census_by_day": (jobs.icu_census_by_day, reports.ICU_CENSUS_BY_DAY_SQL, False),
    "lab_first_last_by_admission": (jobs.lab_first_last_by_admission,
                                    reports.LAB_FIRST_LAST_BY_ADMISSION_SQL, False),
    "icu_lab_abnormal_rate_by_careunit": (jobs.icu_lab_abnormal_rate_by_careunit,
                                          reports.ICU_LAB_ABNORMAL_RATE_BY_CAREUNIT_SQL, False),
    "hospital_readmissions_within_30_days": (
        jobs.hospital_readmissions_within_30_days,
        reports.HOSPITAL_READMISSIONS_WITHIN_30_DAYS_SQL, False),
    "readmission_rate_by_admission_type": (
        jobs.readmission_rate_by_admission_type,
        reports.READMISSION_RATE_BY_ADMISSION_TYPE_SQL, False),
    "patient_summary": (jobs.patient_summary, patients.PATIENT_SUMMARY_SQL, False),
    "hospital_episodes": (jobs.hospital_episodes, patients.HOSPITAL_EPISODES_SQL, False),
    "survival_after_discharge": (jobs.survival_after_discharge,
                                 patients.SURVIVAL_AFTER_DISCHARGE_SQL, False),
    "icu_first_day_labs": (jobs.icu_first_day_labs, patients.ICU_FIRST_DAY_LABS_SQL, False),
    "comorbidity_scores": (jobs.comorbidity_scores, patients.COMORBIDITY_SCORES_SQL, False),
    "delivery_changes": (jobs.delivery_changes, corrections.DELIVERY_CHANGES_SQL, False),
    "assign_labs_to_admissions": (jobs.assign_labs_to_admissions,
                                  lab_times.ASSIGN_LABS_TO_ADMISSIONS_SQL, False),
    "icu_hourly_labs": (jobs.icu_hourly_labs, lab_times.ICU_HOURLY_LABS_SQL, False),
    "lab_stream_alerts": (jobs.lab_stream_alerts, LAB_ALERTS_SQL, False),
    "comorbidity_patterns": (jobs.comorbidity_patterns, patterns.COMORBIDITY_PATTERNS_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, duck, raw_dir, name):
    job, sql, ordered = CASES[name]
    df = job(spark, raw_dir)
    expected = duck_rows(duck, sql)
    assert_same_rows(spark_rows(df), expected, ordered)
    assert df.columns == [d[0] for d in duck.execute(sql).description]


OPERATOR_JOBS = ["scan_parquet", "sink_parquet", "scan_csv", "scan_json", "external_table",
                 "drop_empty_rows", "require_columns", "filter_ordered", "filter_ordered_or_open",
                 "filter_range", "filter_numeric_code", "select_columns", "derive_columns",
                 "add_constants", "rename_columns", "drop_columns", "flatten_fields",
                 "lookup_join", "count_by", "mean_by", "rate_by", "repeated_keys", "row_count",
                 "null_profile", "dedup_by_key", "keep_first_by_key", "sort_desc", "top_k",
                 "union_by_name", "union_all", "replicate_rows", "column_functions",
                 "numeric_functions", "nested_functions"]


@pytest.mark.parametrize("name", OPERATOR_JOBS)
def test_operator_job_matches_sql(spark, duck, raw_dir, name):
    df = getattr(operator_jobs, f"{name}_job")(spark, raw_dir)
    sql = getattr(operator_jobs, f"{name.upper()}_SQL")
    ordered = name in ("sort_desc", "top_k")
    assert_same_rows(spark_rows(df), duck_rows(duck, sql), ordered)
    assert df.columns == [d[0] for d in duck.execute(sql).description]


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, odd_duck, odd_dir, name):
    job, sql, ordered = CASES[name]
    assert_same_rows(spark_rows(job(spark, odd_dir)), duck_rows(odd_duck, sql), ordered)

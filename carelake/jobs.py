"""Runnable jobs: each takes a ``SparkSession`` and the folder of a raw zone
(one ``<table>.parquet`` dataset per source table) and returns a DataFrame.

Reports cleanse their inputs lazily in the same plan, so Spark prunes every
column the report does not need and pushes the cleansing filters into the
scans. Jobs that must leave files behind (the cleansing writes, the landing
zone, the streams) write below the session's ``spark.checkpoint.dir`` in a
folder named after the job and its input, so a rerun replaces its own output.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.plans import (
    approx,
    cleansing,
    corrections,
    deidentify,
    harmonize,
    lab_store,
    lab_times,
    patients,
    patterns,
    publish,
    quality,
    records,
    rejects,
    reports,
    risk,
    sql_reports,
)
from carelake.functions.columns import parse_timestamp
from carelake.operators.summaries import word_count as word_count_op
from carelake.streaming import admissions as admissions_stream
from carelake.streaming import alerts as alerts_stream
from carelake.streaming import labs as labs_stream
from carelake.sources.io import output_dir, raw_table_path, read_raw, sink_parquet
from carelake.sources.schemas import CLEANSED_TABLES, NATURAL_KEYS, RAW_TABLES, RAW_TYPES


def _raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return read_raw(spark, raw_dir, name, RAW_TYPES.get(name))


def _admissions(spark, raw_dir):
    return cleansing.clean_admissions(_raw(spark, raw_dir, "admissions"))


def _patients(spark, raw_dir):
    return cleansing.clean_patients(_raw(spark, raw_dir, "patients"))


def _icustays(spark, raw_dir):
    return cleansing.clean_icustays(_raw(spark, raw_dir, "icustays"))


def _diagnoses(spark, raw_dir, as_written):
    return cleansing.clean_diagnoses(_raw(spark, raw_dir, "diagnoses_icd"), as_written)


def _labevents(spark, raw_dir):
    return cleansing.clean_labevents(_raw(spark, raw_dir, "labevents"),
                                     _raw(spark, raw_dir, "d_labitems"))


def _lab_rows(spark, raw_dir):
    return cleansing.lab_rows_kept(_raw(spark, raw_dir, "labevents"))


def _written(spark: SparkSession, raw_dir: str, job: str, df: DataFrame) -> DataFrame:
    """Writes ``df`` as the Parquet output of ``job`` and reads it back."""
    path = output_dir(spark, job, raw_dir)
    sink_parquet(df, path)
    return spark.read.parquet(path)


# ----------------------------------------------------------- cleansing


def cleanse_admissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleansed admissions, written as Parquet and read back. The counts per admission type
    before recoding are written beside them as ``admission_type_counts``."""
    _written(spark, raw_dir, "admission_type_counts", admission_type_distribution(spark, raw_dir))
    return _written(spark, raw_dir, "cleansed_admissions", _admissions(spark, raw_dir))


def cleanse_patients(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleansed patients (typed dates, plausible birth years, gender M/F/UNKNOWN, age at
    2025-01-01), written as Parquet and read back. The NULL counts per column are written
    beside them as ``patient_null_counts``."""
    cleansed, nulls = _patients(spark, raw_dir), Observation("patient_nulls")
    written = _written(spark, raw_dir, "cleansed_patients", cleansed.observe(
        nulls, *[F.count_if(F.col(c).isNull()).alias(c) for c in cleansed.columns]))
    _write_null_counts(spark, raw_dir, nulls.get)
    return written


def _write_null_counts(spark: SparkSession, raw_dir: str, nulls: dict[str, int]) -> None:
    """Writes the NULL counts that were observed while the patients were written."""
    _written(spark, raw_dir, "patient_null_counts", spark.createDataFrame(
        [tuple(nulls.values())], ", ".join(f"`{c}` long" for c in nulls)))


def cleanse_diagnoses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Diagnoses cleansed by the legacy rule (codes reading as 9 or 10 only)."""
    return _written(spark, raw_dir, "cleansed_diagnoses", _diagnoses(spark, raw_dir, True))


def cleanse_diagnoses_intended(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Diagnoses cleansed by the intended rule (trimmed, upper-cased, dotless codes, no
    code filter), one row per admission and sequence number, written and read back."""
    return _written(spark, raw_dir, "cleansed_diagnoses_intended",
                    _diagnoses(spark, raw_dir, False))


def cleanse_labevents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleansed lab measurements with their dictionary label, written as Parquet and read
    back."""
    return _written(spark, raw_dir, "cleansed_labevents", _labevents(spark, raw_dir))


def cleanse_icustays(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleansed ICU stays of 1-90 days, one row per stay id, written as Parquet and read
    back."""
    return _written(spark, raw_dir, "cleansed_icustays", _icustays(spark, raw_dir))


def admission_type_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Diagnostic: cleansed admissions per admission type as delivered, before recoding to
    OTHER."""
    return cleansing.admission_type_distribution(_raw(spark, raw_dir, "admissions"))


def patient_null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Diagnostic: NULL count of every column of the cleansed patients, as one row."""
    return cleansing.patient_null_profile(_raw(spark, raw_dir, "patients"))


def run_cleansing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole cleansing job; one row per written table with its row count. Both
    diagnostics are written too, as ``admission_type_counts`` and ``patient_null_counts``."""
    run = _cleansing_run(spark, raw_dir)
    _written(spark, raw_dir, "admission_type_counts", run.admission_types)
    _write_null_counts(spark, raw_dir, run.patient_nulls)
    return publish.rows_of(run.rows_written, spark, "rows_written")


# ------------------------------------------------------------- reports


def avg_stay_by_diagnosis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top 20 diagnosis texts by mean length of stay (rounded half up to 2 places) with
    admission counts."""
    return reports.avg_stay_by_diagnosis(_admissions(spark, raw_dir))


def admissions_per_diagnosis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten most frequent diagnosis texts with their admission counts."""
    return reports.admissions_per_diagnosis(_admissions(spark, raw_dir))


def avg_stay_by_admission_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean length of stay per recoded admission type."""
    return reports.avg_stay_by_admission_type(_admissions(spark, raw_dir))


def avg_stay_all_diagnoses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Unrounded mean length of stay for every diagnosis text."""
    return reports.avg_stay_all_diagnoses(_admissions(spark, raw_dir))


def inhospital_mortality_by_admission_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """In-hospital deaths and their percentage per recoded admission type."""
    return reports.inhospital_mortality_by_admission_type(_admissions(spark, raw_dir))


def admissions_per_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Admissions, distinct patients and mean stay per admission year."""
    return reports.admissions_per_year(_admissions(spark, raw_dir))


def stay_length_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Admissions per length of stay in days."""
    return reports.stay_length_histogram(_admissions(spark, raw_dir))


def admissions_per_patient_top(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 20 patients with the most admissions, with their total days in hospital."""
    return reports.admissions_per_patient_top(_admissions(spark, raw_dir))


def mortality_rate_by_age(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Patients, deaths and death percentage per age band, highest rate first."""
    return reports.mortality_rate_by_age(_patients(spark, raw_dir))


def avg_age_by_gender(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean age per normalised gender."""
    return reports.avg_age_by_gender(_patients(spark, raw_dir))


def patients_by_gender_and_age(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Patients and deaths per gender and age band."""
    return reports.patients_by_gender_and_age(_patients(spark, raw_dir))


def icu_readmission_top(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 20 patients with the most ICU stays among those with more than one."""
    return reports.icu_readmission_top(_icustays(spark, raw_dir))


def repeat_icu_visits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every patient with more than one ICU stay, with the number of stays."""
    return reports.repeat_icu_visits(_icustays(spark, raw_dir))


def icu_stays_by_careunit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """ICU stays, distinct patients and mean recorded length of stay per first care unit."""
    return reports.icu_stays_by_careunit(_icustays(spark, raw_dir))


def icu_visit_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Patients per number of ICU stays."""
    return reports.icu_visit_histogram(_icustays(spark, raw_dir))


def icu_readmissions_within_30_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """ICU stays followed by the same patient's next ICU stay within 30 days of leaving."""
    return reports.icu_readmissions_within_30_days(_icustays(spark, raw_dir))


def diagnoses_per_admission(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Codes and distinct codes per admission (intended cleansing)."""
    return reports.diagnoses_per_admission(_diagnoses(spark, raw_dir, False))


def top_diagnosis_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 20 most frequent diagnosis codes with the admissions carrying them."""
    return reports.top_diagnosis_codes(_diagnoses(spark, raw_dir, False))


def lab_value_stats_by_item(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum lab value per test and label."""
    return reports.lab_value_stats_by_item(_labevents(spark, raw_dir))


def abnormal_rate_by_item(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of lab results flagged ABNORMAL per test."""
    return reports.abnormal_rate_by_item(_lab_rows(spark, raw_dir))


def unlabeled_lab_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lab tests missing from the dictionary, with their rows and patients."""
    return reports.unlabeled_lab_items(_labevents(spark, raw_dir))


def approx_distinct_patients_per_item(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact rows and sketch-estimated distinct patients per lab test."""
    return approx.approx_distinct_patients_per_item(_lab_rows(spark, raw_dir))


def approx_lab_value_median_by_item(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and a sketch-estimated median value per lab test."""
    return approx.approx_lab_value_median_by_item(_lab_rows(spark, raw_dir))


def approx_stay_quantiles_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and sketch-estimated median and 90th percentile stay per admission type."""
    return approx.approx_stay_quantiles_by_type(_admissions(spark, raw_dir))


# ------------------------------------------------ raw-zone bookkeeping


def dedup_labevents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw lab extract without re-delivered copies: one row per delivery id."""
    return records.dedup_deliveries(_raw(spark, raw_dir, "labevents"))


def latest_admission_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current state of each admission: its latest delivery."""
    return records.latest_admission_records(_raw(spark, raw_dir, "admissions"))


def latest_patient_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current state of each patient: their latest delivery."""
    return records.latest_patient_records(_raw(spark, raw_dir, "patients"))


def preview_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten lab rows with the smallest delivery id."""
    return records.preview_rows(_raw(spark, raw_dir, "labevents"))


def repartition_labevents(spark: SparkSession, raw_dir: str, n: int = 200) -> DataFrame:
    """The raw lab rows spread evenly over ``n`` partitions, despite dominant tests."""
    return records.repartition_evenly(_raw(spark, raw_dir, "labevents"), n)


def _raw_tables(spark: SparkSession, raw_dir: str, names) -> dict[str, DataFrame]:
    return {n: _raw(spark, raw_dir, n) for n in names}


def table_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row count of every raw table."""
    return quality.table_row_counts(_raw_tables(spark, raw_dir, RAW_TABLES))


def null_profile_all_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL count of every top-level column of every raw table, in long form."""
    return quality.null_profile_all_tables(_raw_tables(spark, raw_dir, RAW_TABLES))


def referential_integrity_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw rows whose patient, admission or lab item id has no parent row."""
    names = ("patients", "admissions", "icustays", "diagnoses_icd", "labevents", "d_labitems")
    return quality.referential_integrity_report(_raw_tables(spark, raw_dir, names))


def duplicate_row_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact re-delivered copies and keys with conflicting versions per raw table."""
    return quality.duplicate_row_report(_raw_tables(spark, raw_dir, NATURAL_KEYS), NATURAL_KEYS)


# ------------------------------------------------ facilities and rates


def harmonize_permits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The flat facility permit export on the shared facility layout (county Wake)."""
    return harmonize.harmonize_permits(_raw(spark, raw_dir, "facility_permits"))


def harmonize_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The nested facility listing export on the shared facility layout (county Durham)."""
    return harmonize.harmonize_listings(_raw(spark, raw_dir, "facility_listings"))


def _merged(spark, raw_dir):
    return harmonize.merge_facilities(_raw(spark, raw_dir, "facility_permits"),
                                      _raw(spark, raw_dir, "facility_listings"))


def merge_facilities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Both facility exports in one table with the shared layout."""
    return _merged(spark, raw_dir)


def facility_counts_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merged facilities per county and type, and how many have coordinates."""
    return harmonize.facility_counts_by_type(_merged(spark, raw_dir))


def facilities_opened_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merged facilities opened per county and year, and how many have closed."""
    return harmonize.facilities_opened_by_year(_merged(spark, raw_dir))


def enrich_rate_intervals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """County rate estimates enlarged to 61 copies with renamed limits, midpoint and limit
    copies."""
    return harmonize.enrich_intervals(_raw(spark, raw_dir, "county_birth_rates"))


def rate_intervals_noop(spark: SparkSession, raw_dir: str) -> DataFrame:
    """County rate estimates enlarged to 61 copies with renamed limits only."""
    return harmonize.enrich_intervals(_raw(spark, raw_dir, "county_birth_rates"), mode="noop")


def rate_interval_width_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Counties, mean rate and mean confidence-interval width per state and year."""
    return harmonize.rate_interval_width_by_state(_raw(spark, raw_dir, "county_birth_rates"))


# ------------------------------------------------------------ text


def word_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Token frequencies over every document text."""
    return word_count_op(spark.read.parquet(raw_table_path(raw_dir, "documents")), "text")


# --------------------------------------------------- landing and publishing


def land_raw_extracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Copies the raw tables into a CSV landing zone; rows landed per table."""
    tables = _raw_tables(spark, raw_dir, publish.LANDED_TABLES)
    return publish.land_raw_extracts(spark, tables, output_dir(spark, "landing", raw_dir))


def _cleansing_run(spark: SparkSession, raw_dir: str) -> cleansing.CleansingRun:
    return cleansing.run_cleansing(spark, raw_dir, output_dir(spark, "cleansing", raw_dir),
                                   database=spark.catalog.currentDatabase())


def register_external_tables(spark: SparkSession, raw_dir: str,
                             database: str | None = None) -> DataFrame:
    """Runs the cleansing job, registers its five outputs in SQL under their
    table names (in the current database unless one is named), adds the report
    views over them, and reports the rows SQL sees under each table name."""
    run = _cleansing_run(spark, raw_dir)
    if database:
        catalog_dir = output_dir(spark, "catalog", raw_dir)
        publish.ensure_database(spark, database, f"{catalog_dir}/{database}.db")
    database = database or spark.catalog.currentDatabase()
    counts = publish.register_tables(spark, run.outputs, database)
    sql_reports.create_report_views(spark, database)
    return counts


def profile_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs the cleansing job and describes each written table's columns."""
    run = _cleansing_run(spark, raw_dir)
    return publish.profile_tables({t: spark.read.parquet(p) for t, p in run.outputs.items()})


# ------------------------------------------------------------- streams


def _stream_source(raw_dir: str, name: str) -> str:
    """Pattern that matches exactly one raw table, delivered as a file or a
    folder (file streams take a single file only through a pattern)."""
    path = raw_table_path(raw_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def _run_stream(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def lab_stream_cleanse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleanses the lab extract as a stream into an appended Parquet table."""
    base = output_dir(spark, "lab_stream_cleanse", raw_dir)
    _run_stream(labs_stream.cleanse_lab_stream(
        spark, _stream_source(raw_dir, "labevents"), _raw(spark, raw_dir, "d_labitems"),
        f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table")


def lab_stream_item_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running rows and latest chart time per lab test over the lab stream."""
    base = output_dir(spark, "lab_stream_item_counts", raw_dir)
    _run_stream(labs_stream.lab_item_counts_stream(
        spark, _stream_source(raw_dir, "labevents"), f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table")


def lab_stream_hourly_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lab rows per test and wall-clock hour over the lab stream, with late rows
    counted apart."""
    base = output_dir(spark, "lab_stream_hourly_counts", raw_dir)
    _run_stream(labs_stream.lab_hourly_counts_stream(
        spark, _stream_source(raw_dir, "labevents"), f"{base}/table", f"{base}/checkpoint"))
    return labs_stream.read_hourly_counts(spark, f"{base}/table")


def admissions_stream_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current admissions kept up to date from a stream of deliveries, latest delivery
    winning."""
    base = output_dir(spark, "admissions_stream_upsert", raw_dir)
    _run_stream(admissions_stream.admissions_upsert_stream(
        spark, _stream_source(raw_dir, "admissions"), f"{base}/table", f"{base}/checkpoint"))
    return admissions_stream.read_current(spark, f"{base}/table")


def lab_stream_alerts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lab results that at least doubled within a week, kept up to date over the lab stream."""
    base = output_dir(spark, "lab_stream_alerts", raw_dir)
    _run_stream(alerts_stream.lab_alerts_stream(
        spark, _stream_source(raw_dir, "labevents"), f"{base}/table", f"{base}/checkpoint"))
    return alerts_stream.read_alerts(spark, f"{base}/table")


# ------------------------------------------------------ timing checks


def lab_charttime_outside_admission(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lab results timed outside their admission, per test."""
    current = records.latest_admission_records(_raw(spark, raw_dir, "admissions"))
    windows = current.select("hadm_id", parse_timestamp("admittime").alias("admittime"),
                             parse_timestamp("dischtime").alias("dischtime"))
    return quality.lab_charttime_outside_admission(_lab_rows(spark, raw_dir), windows)


def icu_los_disagreement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """ICU stays whose recorded length of stay disagrees with their times."""
    return quality.icu_los_disagreement(_icustays(spark, raw_dir))


# ------------------------------------------------------ readmissions


def _current_admissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleansed admissions, one row per stay: the latest delivery of each."""
    return cleansing.clean_admissions(records.latest_admission_records(
        _raw(spark, raw_dir, "admissions")))


def hospital_readmissions_within_30_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stays followed by the same patient's next stay within 30 days of discharge."""
    return reports.hospital_readmissions_within_30_days(_current_admissions(spark, raw_dir))


def readmission_rate_by_admission_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stays, 30-day readmissions and their percentage per admission type."""
    return reports.readmission_rate_by_admission_type(_current_admissions(spark, raw_dir))


def icu_census_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Patients and stays present in each ICU care unit per calendar day."""
    return reports.icu_census_by_day(_icustays(spark, raw_dir))


def lab_first_last_by_admission(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First and last value of each lab test within each admission."""
    return reports.lab_first_last_by_admission(_lab_rows(spark, raw_dir))


def icu_lab_abnormal_rate_by_careunit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lab results charted during ICU stays and their abnormal share per care unit."""
    return reports.icu_lab_abnormal_rate_by_careunit(_lab_rows(spark, raw_dir),
                                                     _icustays(spark, raw_dir))


# ------------------------------------------------- patients over time


def _current_patients(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleansed patients, one row each: their latest delivery."""
    return cleansing.clean_patients(records.latest_patient_records(_raw(spark, raw_dir, "patients")))


def patient_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One wide row per patient over all five cleansed tables."""
    return patients.patient_summary(
        _current_patients(spark, raw_dir), _current_admissions(spark, raw_dir), _icustays(spark, raw_dir),
        _diagnoses(spark, raw_dir, False), _lab_rows(spark, raw_dir))


def hospital_episodes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stays of a patient that overlap or follow on the same day, as one episode of care."""
    return patients.hospital_episodes(_current_admissions(spark, raw_dir))


def survival_after_discharge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Survival curve after a patient's first stay, per admission type."""
    return patients.survival_after_discharge(_current_admissions(spark, raw_dir),
                                             _current_patients(spark, raw_dir))


def icu_first_day_labs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lab results of the first 24 hours of every ICU stay, per test."""
    return patients.icu_first_day_labs(_icustays(spark, raw_dir), _lab_rows(spark, raw_dir))


def comorbidity_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Charlson comorbidity score of every admission (intended diagnosis cleansing)."""
    return patients.comorbidity_scores(_diagnoses(spark, raw_dir, False))


def rejected_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw row that the cleansing leaves out, with the reason. The rows are written
    with all their columns to one quarantine table per source table."""
    raw = _raw_tables(spark, raw_dir, CLEANSED_TABLES)
    return rejects.rejection_list(spark, rejects.quarantine(spark, raw, output_dir(spark, "quarantine", raw_dir)))


def store_labs_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads the cleansed lab results into a store divided by month; one row per month in it."""
    store = output_dir(spark, "labs_by_month", raw_dir)
    lab_store.load_months(_labevents(spark, raw_dir), store)
    return lab_store.results_per_month(lab_store.read_months(spark, store))


def mortality_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Risk of dying in hospital for every stay, learned from other patients. A model of all
    patients is saved as ``mortality_models/all_patients``, for new admissions."""
    stays = _written(spark, raw_dir, "known_at_admission", risk.known_at_admission(
        _current_admissions(spark, raw_dir), _current_patients(spark, raw_dir)))
    models = output_dir(spark, "mortality_models", raw_dir)
    risk.learn_risk(stays, f"{models}/all_patients")
    return risk.cross_fitted_risk(stays, models)


def delivery_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every value that a later delivery changed in a patient, stay, ICU stay or diagnosis."""
    return corrections.delivery_changes(_raw_tables(spark, raw_dir, corrections.CORRECTED_TABLES))


def assign_labs_to_admissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All raw lab results; those without a hospital stay get the one they were taken in."""
    return lab_times.assign_labs_to_admissions(_raw(spark, raw_dir, "labevents"),
                                               latest_admission_records(spark, raw_dir))


def icu_hourly_labs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hourly series of every test of every ICU stay, the last value carried forward."""
    return lab_times.icu_hourly_labs(_icustays(spark, raw_dir), _lab_rows(spark, raw_dir))


def comorbidity_patterns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sets of diagnosis codes that at least one in a hundred admissions share."""
    return patterns.comorbidity_patterns(_diagnoses(spark, raw_dir, False))


def deidentify_extracts(spark: SparkSession, raw_dir: str, secret: bytes | None = None) -> DataFrame:
    """A copy of the clinical tables for research, written to ``deidentified``, and its stays
    with ages. Without a ``secret`` a new one is made and forgotten, so nobody can link the
    copy to the ids again; pass one to get the same keys in a later copy."""
    secret = secrets.token_bytes(32) if secret is None else secret
    stays, people = _current_admissions(spark, raw_dir), _current_patients(spark, raw_dir)
    deidentify.write_deidentified(
        {"patients": people, "admissions": stays, "icustays": _icustays(spark, raw_dir),
         "diagnoses_icd": _diagnoses(spark, raw_dir, False), "labevents": _lab_rows(spark, raw_dir)},
        secret, output_dir(spark, "deidentified", raw_dir))
    return deidentify.deidentified_stays(stays, people, secret)

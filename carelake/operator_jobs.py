"""Each reusable operator and column function applied on its own to a raw
table, the way the cleansing job and reports use it.

These jobs let a team run, time and check one building block at a time over
full tables. Every job takes ``(spark, raw_dir)`` and returns a DataFrame;
the ``*_SQL`` constants restate the exact ones in DuckDB SQL over the raw
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import functions as fn
from carelake import operators as op
from carelake.plans.cleansing import parse_timestamp_sql
from carelake.sources.io import (
    external_table,
    land_raw,
    output_dir,
    raw_table_path,
    read_raw,
    scan_csv,
    scan_json,
    scan_parquet,
    sink_parquet,
)
from carelake.sources.schemas import RAW_TYPES


def _raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return read_raw(spark, raw_dir, name, RAW_TYPES.get(name))


# ------------------------------------------------------ sources and sinks


def scan_parquet_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw admissions as delivered."""
    return scan_parquet(spark, raw_table_path(raw_dir, "admissions"))


SCAN_PARQUET_SQL = "SELECT * FROM admissions"


def sink_parquet_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Admissions written to a Parquet folder (replacing it) and read back."""
    path = output_dir(spark, "sink_parquet", raw_dir)
    sink_parquet(_raw(spark, raw_dir, "admissions"), path)
    return spark.read.parquet(path)


SINK_PARQUET_SQL = SCAN_PARQUET_SQL


def scan_csv_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lab events landed as CSV and read back by header with declared types."""
    path = output_dir(spark, "scan_csv", raw_dir)
    land_raw(_raw(spark, raw_dir, "labevents"), path)
    return scan_csv(spark, path, RAW_TYPES["labevents"])


SCAN_CSV_SQL = "SELECT * FROM labevents"


def scan_json_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The nested facility listings written as JSON lines and read back with
    their declared nested schema."""
    listings = spark.read.parquet(raw_table_path(raw_dir, "facility_listings"))
    path = output_dir(spark, "scan_json", raw_dir)
    listings.write.mode("overwrite").json(path)
    return scan_json(spark, path, listings.schema)


SCAN_JSON_SQL = "SELECT * FROM facility_listings"


def external_table_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw ICU stays registered as an external SQL table and queried."""
    name = external_table(spark, "raw_icustays", raw_table_path(raw_dir, "icustays"))
    return spark.sql(f"SELECT * FROM {name}")


EXTERNAL_TABLE_SQL = "SELECT * FROM icustays"


# ------------------------------------------------------- filters


def drop_empty_rows_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.drop_empty_rows(_raw(spark, raw_dir, "admissions"))


DROP_EMPTY_ROWS_SQL = ("SELECT * FROM admissions WHERE NOT (" + " AND ".join(
    f"{c} IS NULL" for c in RAW_TYPES["admissions"]) + ")")


def require_columns_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.require_columns(_raw(spark, raw_dir, "labevents"),
                              ["subject_id", "hadm_id", "itemid", "charttime", "valuenum"])


REQUIRE_COLUMNS_SQL = """
SELECT * FROM labevents WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL
  AND itemid IS NOT NULL AND charttime IS NOT NULL AND valuenum IS NOT NULL AND NOT isnan(valuenum)
"""


def _admission_dates(spark, raw_dir):
    return _raw(spark, raw_dir, "admissions").select(
        "row_id", fn.parse_date("admittime").alias("admittime"),
        fn.parse_date("dischtime").alias("dischtime"))


def filter_ordered_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.filter_ordered(_admission_dates(spark, raw_dir), "admittime", "dischtime")


_ADMISSION_DATES_SQL = f"""
SELECT row_id, CAST({parse_timestamp_sql('admittime')} AS DATE) AS admittime,
       CAST({parse_timestamp_sql('dischtime')} AS DATE) AS dischtime FROM admissions
"""
FILTER_ORDERED_SQL = f"SELECT * FROM ({_ADMISSION_DATES_SQL}) WHERE dischtime >= admittime"


def filter_ordered_or_open_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    pats = _raw(spark, raw_dir, "patients").select(
        "row_id", fn.parse_date("dob").alias("dob"), fn.parse_date("dod").alias("dod"))
    return op.filter_ordered_or_open(pats, "dob", "dod")


FILTER_ORDERED_OR_OPEN_SQL = f"""
SELECT * FROM (SELECT row_id, CAST({parse_timestamp_sql('dob')} AS DATE) AS dob,
                      CAST({parse_timestamp_sql('dod')} AS DATE) AS dod FROM patients)
WHERE dod IS NULL OR dod >= dob
"""


def filter_range_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.filter_range(_raw(spark, raw_dir, "labevents"), "valuenum", 0, 10000)


FILTER_RANGE_SQL = "SELECT * FROM labevents WHERE valuenum >= 0 AND valuenum <= 10000"


def filter_numeric_code_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.filter_numeric_code(_raw(spark, raw_dir, "diagnoses_icd"), "icd9_code", [9, 10])


FILTER_NUMERIC_CODE_SQL = """
SELECT * FROM diagnoses_icd WHERE regexp_full_match(icd9_code, ' *[+]?0*(9|10)([.][0-9]*)? *')
"""


# ------------------------------------------------------- projections


def select_columns_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.select_columns(_raw(spark, raw_dir, "d_labitems"),
                             ["itemid", F.col("label").alias("test_label")])


SELECT_COLUMNS_SQL = "SELECT itemid, label AS test_label FROM d_labitems"


def derive_columns_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.derive_columns(_raw(spark, raw_dir, "county_birth_rates"), {
        "width": F.col("upper_confidence_limit") - F.col("lower_confidence_limit"),
        "rate_pct": "birth_rate / 10"})


DERIVE_COLUMNS_SQL = """
SELECT *, upper_confidence_limit - lower_confidence_limit AS width, birth_rate / 10 AS rate_pct
FROM county_birth_rates
"""


def add_constants_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.add_constants(_raw(spark, raw_dir, "facility_permits"),
                            {"county": ("Wake", "string"), "dateEnd": (None, "date")})


ADD_CONSTANTS_SQL = """
SELECT *, 'Wake' AS county, CAST(NULL AS DATE) AS dateEnd FROM facility_permits
"""


def rename_columns_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.rename_columns(_raw(spark, raw_dir, "county_birth_rates"),
                             {"lower_confidence_limit": "Lower Confidence Limit",
                              "upper_confidence_limit": "Upper Confidence Limit"})


RENAME_COLUMNS_SQL = """
SELECT * RENAME (lower_confidence_limit AS "Lower Confidence Limit",
                 upper_confidence_limit AS "Upper Confidence Limit") FROM county_birth_rates
"""


def drop_columns_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.drop_columns(_raw(spark, raw_dir, "facility_permits"),
                           ["OBJECTID", "PERMITID", "GEOCODESTATUS"])


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (OBJECTID, PERMITID, GEOCODESTATUS) FROM facility_permits"


def flatten_fields_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.flatten_fields(spark.read.parquet(raw_table_path(raw_dir, "facility_listings")),
                             {"datasetId": "fields.id", "name": "fields.premise_name",
                              "geometry_type": "geometry.type"}, keep=["recordid"])


FLATTEN_FIELDS_SQL = """
SELECT recordid, fields.id AS datasetId, fields.premise_name AS name,
       geometry.type AS geometry_type FROM facility_listings
"""


# ------------------------------------------------------- join


def lookup_join_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.lookup_join(_raw(spark, raw_dir, "labevents"), _raw(spark, raw_dir, "d_labitems"),
                          "itemid", ["label"])


LOOKUP_JOIN_SQL = """
SELECT l.itemid, l.* EXCLUDE (itemid), d.label
FROM labevents l LEFT JOIN d_labitems d ON l.itemid = d.itemid
"""


# ------------------------------------------------------- aggregations


def count_by_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.count_by(_raw(spark, raw_dir, "admissions"), ["admission_type"])


COUNT_BY_SQL = "SELECT admission_type, count(*) AS count FROM admissions GROUP BY admission_type"


def mean_by_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.mean_by(_raw(spark, raw_dir, "icustays"), ["first_careunit"], "los")


MEAN_BY_SQL = "SELECT first_careunit, avg(los) AS avg_los FROM icustays GROUP BY first_careunit"


def rate_by_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.rate_by(_raw(spark, raw_dir, "admissions"), ["insurance"],
                      F.col("hospital_expire_flag") == 1)


RATE_BY_SQL = """
SELECT insurance, count(*) AS total, count(*) FILTER (WHERE hospital_expire_flag = 1) AS hits,
       ((200 * 100 * count(*) FILTER (WHERE hospital_expire_flag = 1) + count(*))
         // (2 * count(*))) / 100 AS pct
FROM admissions GROUP BY insurance
"""


def repeated_keys_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.repeated_keys(_raw(spark, raw_dir, "admissions"), ["subject_id"], 2)


REPEATED_KEYS_SQL = """
SELECT subject_id, count(*) AS count FROM admissions GROUP BY subject_id HAVING count(*) >= 2
"""


def row_count_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.row_count(_raw(spark, raw_dir, "labevents"))


ROW_COUNT_SQL = "SELECT count(*) AS rows FROM labevents"


def null_profile_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.null_profile(_raw(spark, raw_dir, "icustays"))


NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in RAW_TYPES["icustays"]) + " FROM icustays"


def dedup_by_key_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.dedup_by_key(_raw(spark, raw_dir, "patients"), ["row_id"])


DEDUP_BY_KEY_SQL = "SELECT DISTINCT * FROM patients"


def keep_first_by_key_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.keep_first_by_key(_raw(spark, raw_dir, "icustays"), ["icustay_id"],
                                [F.col("row_id")])


KEEP_FIRST_BY_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY icustay_id ORDER BY row_id) AS rn FROM icustays
) WHERE rn = 1
"""


# ------------------------------------------------------- ordering


def sort_desc_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.sort_desc(_raw(spark, raw_dir, "county_birth_rates"), "birth_rate",
                        [F.col("combined_fips_code"), F.col("year")])


SORT_DESC_SQL = """
SELECT * FROM county_birth_rates ORDER BY birth_rate DESC NULLS LAST, combined_fips_code, year
"""


def top_k_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.top_k(_raw(spark, raw_dir, "labevents"),
                    [F.col("valuenum").desc_nulls_last(), F.col("row_id")], 20)


TOP_K_SQL = "SELECT * FROM labevents ORDER BY valuenum DESC NULLS LAST, row_id LIMIT 20"


# ------------------------------------------------------- set operations


def union_by_name_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    adm = _raw(spark, raw_dir, "admissions").select("subject_id", "hadm_id")
    icu = _raw(spark, raw_dir, "icustays").select("hadm_id", "subject_id")
    return op.union_by_name(adm, icu)


UNION_BY_NAME_SQL = """
SELECT subject_id, hadm_id FROM admissions UNION ALL SELECT subject_id, hadm_id FROM icustays
"""


def union_all_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    adm = _raw(spark, raw_dir, "admissions").select("subject_id", "hadm_id")
    diag = _raw(spark, raw_dir, "diagnoses_icd").select("subject_id", "hadm_id")
    return op.union_all(adm, diag)


UNION_ALL_SQL = """
SELECT subject_id, hadm_id FROM admissions UNION ALL SELECT subject_id, hadm_id FROM diagnoses_icd
"""


def replicate_rows_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return op.replicate_rows(_raw(spark, raw_dir, "county_birth_rates"), 61)


REPLICATE_ROWS_SQL = "SELECT county_birth_rates.* FROM county_birth_rates, range(61)"


# ------------------------------------------------------- column functions


def column_functions_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every parsing and text function of the cleansing job applied to the
    raw admissions, patients and lab rows they are meant for, side by side."""
    adm = _raw(spark, raw_dir, "admissions")
    return adm.select(
        "row_id",
        fn.parse_date("admittime").alias("admit_date"),
        fn.parse_timestamp("dischtime").alias("disch_ts"),
        fn.days_between(fn.parse_date("admittime"), fn.parse_date("dischtime")).alias("days"),
        fn.year_of(fn.parse_date("admittime")).alias("admit_year"),
        fn.clean_text("diagnosis").alias("diagnosis_clean"),
        fn.normalize_label("admission_type").alias("type_label"),
        fn.collapse_whitespace("diagnosis").alias("diagnosis_spaced"),
        fn.recode_allowed("admission_type", ["EMERGENCY", "URGENT", "ELECTIVE"], "OTHER")
          .alias("type_recoded"),
        fn.join_parts(["insurance", "marital_status"], ", ").alias("insurance_status"),
    )


COLUMN_FUNCTIONS_SQL = f"""
SELECT row_id,
  CAST({parse_timestamp_sql('admittime')} AS DATE) AS admit_date,
  {parse_timestamp_sql('dischtime')} AS disch_ts,
  CAST(date_diff('day', CAST({parse_timestamp_sql('admittime')} AS DATE),
                 CAST({parse_timestamp_sql('dischtime')} AS DATE)) AS INTEGER) AS days,
  CAST(year(CAST({parse_timestamp_sql('admittime')} AS DATE)) AS INTEGER) AS admit_year,
  lower(regexp_replace(diagnosis, '[^a-zA-Z0-9 \\t\\n\\x0B\\f\\r]', '', 'g')) AS diagnosis_clean,
  upper(trim(admission_type, ' ')) AS type_label,
  regexp_replace(trim(diagnosis, ' '), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g') AS diagnosis_spaced,
  CASE WHEN admission_type IN ('EMERGENCY', 'URGENT', 'ELECTIVE') THEN admission_type
       ELSE 'OTHER' END AS type_recoded,
  insurance || ', ' || marital_status AS insurance_status
FROM admissions
"""


def numeric_functions_job(spark: SparkSession, raw_dir: str,
                          as_of: str = "2025-01-01") -> DataFrame:
    """Age, age band, banding, midpoints and exact rounded ratios over raw
    patients and rate estimates."""
    pats = _raw(spark, raw_dir, "patients").select(
        "row_id", fn.age_years(fn.parse_date("dob"), as_of).alias("age"))
    return pats.select(
        "row_id", "age", fn.age_group("age").alias("age_group"),
        fn.band("age", [("child", None, 17.999), ("adult", 18, 64.999)], "senior").alias("band"),
        fn.rounded_ratio(F.col("row_id") * 100, F.lit(7)).alias("ratio"))


NUMERIC_FUNCTIONS_SQL = f"""
SELECT row_id, age,
  CASE WHEN age < 30 THEN '<30' WHEN age BETWEEN 30 AND 60 THEN '30-60' ELSE '>60' END AS age_group,
  CASE WHEN age <= 17.999 THEN 'child' WHEN age >= 18 AND age <= 64.999 THEN 'adult'
       ELSE 'senior' END AS band,
  ((200 * row_id * 100 + 7) // 14) / 100 AS ratio
FROM (SELECT row_id, CAST(date_diff('day', CAST({parse_timestamp_sql('dob')} AS DATE),
                                    DATE '2025-01-01') AS DOUBLE) / 365 AS age FROM patients)
"""


def nested_functions_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Split pieces, array elements and midpoints over the nested listings."""
    listings = spark.read.parquet(raw_table_path(raw_dir, "facility_listings"))
    return listings.select(
        "recordid",
        fn.split_item("fields.type_description", " - ", 1).alias("type"),
        fn.array_item("fields.geolocation", 0).alias("lat"),
        fn.array_item("fields.geolocation", 1).alias("lon"),
        fn.midpoint(fn.array_item("geometry.coordinates", 0),
                    fn.array_item("fields.geolocation", 1)).alias("lon_mid"))


NESTED_FUNCTIONS_SQL = """
SELECT recordid,
  CASE WHEN len(string_split(fields.type_description, ' - ')) >= 2
       THEN string_split(fields.type_description, ' - ')[2] END AS type,
  fields.geolocation[1] AS lat, fields.geolocation[2] AS lon,
  (geometry.coordinates[1] + fields.geolocation[2]) / 2 AS lon_mid
FROM facility_listings
"""

"""Declared types of the raw hospital extracts and the facility and rate
inputs.

Raw times stay text: the cleansing jobs parse them, so that junk becomes NULL
rather than an error. Columns not listed here pass through as text when a
table is read from CSV.
"""

from __future__ import annotations

# Known columns of each raw table, in delivery order, with their Spark SQL type.
RAW_TYPES: dict[str, dict[str, str]] = {
    "patients": {
        "row_id": "bigint", "subject_id": "bigint", "gender": "string",
        "dob": "string", "dod": "string", "dod_hosp": "string",
        "expire_flag": "int",
    },
    "admissions": {
        "row_id": "bigint", "subject_id": "bigint", "hadm_id": "bigint",
        "admittime": "string", "dischtime": "string", "deathtime": "string",
        "admission_type": "string", "admission_location": "string",
        "discharge_location": "string", "insurance": "string",
        "marital_status": "string", "diagnosis": "string",
        "hospital_expire_flag": "int",
    },
    "icustays": {
        "row_id": "bigint", "subject_id": "bigint", "hadm_id": "bigint",
        "icustay_id": "bigint", "dbsource": "string", "first_careunit": "string",
        "last_careunit": "string", "first_wardid": "int", "last_wardid": "int",
        "intime": "string", "outtime": "string", "los": "double",
    },
    "diagnoses_icd": {
        "row_id": "bigint", "subject_id": "bigint", "hadm_id": "bigint",
        "seq_num": "int", "icd9_code": "string",
    },
    "labevents": {
        "row_id": "bigint", "subject_id": "bigint", "hadm_id": "bigint",
        "itemid": "bigint", "charttime": "string", "value": "string",
        "valuenum": "double", "valueuom": "string", "flag": "string",
    },
    "d_labitems": {
        "row_id": "bigint", "itemid": "bigint", "label": "string",
        "fluid": "string", "category": "string", "loinc_code": "string",
    },
    "facility_permits": {
        "OBJECTID": "bigint", "HSISID": "string", "NAME": "string",
        "ADDRESS1": "string", "ADDRESS2": "string", "CITY": "string",
        "STATE": "string", "POSTALCODE": "string", "PHONENUMBER": "string",
        "RESTAURANTOPENDATE": "string", "FACILITYTYPE": "string",
        "PERMITID": "bigint", "X": "double", "Y": "double",
        "GEOCODESTATUS": "string",
    },
    "county_birth_rates": {
        "year": "bigint", "state": "string", "county": "string",
        "state_fips_code": "bigint", "county_fips_code": "bigint",
        "combined_fips_code": "bigint", "birth_rate": "double",
        "lower_confidence_limit": "double", "upper_confidence_limit": "double",
    },
}

# The six extracts the cleansing job reads, and the five tables it writes.
CLEANSING_INPUTS = ("admissions", "patients", "diagnoses_icd", "labevents",
                    "d_labitems", "icustays")
CLEANSED_TABLES = ("admissions", "patients", "diagnoses_icd", "labevents",
                   "icustays")

# Raw clinical tables and the column(s) naming one real-world entity.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "patients": ("subject_id",),
    "admissions": ("hadm_id",),
    "icustays": ("icustay_id",),
    "diagnoses_icd": ("hadm_id", "seq_num"),
    "labevents": (),
}

# Every raw table of the hospital and facility inputs.
RAW_TABLES = ("patients", "admissions", "icustays", "diagnoses_icd",
              "labevents", "d_labitems", "facility_permits",
              "facility_listings", "county_birth_rates")

# Top-level columns of every raw table, in delivery order.
TOP_LEVEL_COLUMNS: dict[str, tuple[str, ...]] = {
    **{t: tuple(cols) for t, cols in RAW_TYPES.items()},
    "facility_listings": ("recordid", "record_timestamp", "geometry", "fields"),
}

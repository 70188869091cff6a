"""A copy of the clinical tables for research: keys instead of ids, moved dates and no
free text, with all intervals intact.

Keys and the days by which a patient's dates move come from an HMAC over the id, so
without the secret neither can be worked out, and the same secret gives the same
copy. Query plans and event logs of the session hold values derived from the secret;
keep them as safe as the secret itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import days_between
from carelake.sources.io import sink_parquet

# Dates move back by 1 to this many days.
MAX_DAYS = 3650
# Ages above this one are given as the next year, as they could name a person.
OLDEST = 89

_IDS = {"subject_id": "patient_key", "hadm_id": "stay_key", "icustay_id": "icu_key"}
# What the copy keeps of each cleansed table. Birth dates stay out, so no table tells an age.
_KEPT = {
    "patients": ("subject_id", "gender", "dod", "expire_flag"),
    "admissions": ("subject_id", "hadm_id", "admittime", "dischtime", "deathtime", "admission_type",
                   "stay_length", "hospital_expire_flag"),
    "icustays": ("subject_id", "hadm_id", "icustay_id", "first_careunit", "intime", "outtime"),
    "diagnoses_icd": ("subject_id", "hadm_id", "seq_num", "icd_code"),
    "labevents": ("subject_id", "hadm_id", "itemid", "charttime", "valuenum", "valueuom", "flag"),
}


def keyed_hash(secret: bytes, message: Column) -> Column:
    """HMAC-SHA256 of a text, in hex."""
    if not secret:
        raise ValueError("the secret must not be empty")
    key = (secret if len(secret) <= 64 else hashlib.sha256(secret).digest()).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))), 256)


def _key(secret: bytes, name: str) -> Column:
    hashed = keyed_hash(secret, F.concat(F.lit(f"{name}:"), F.col(name).cast("string")))
    return hashed.alias(_IDS[name])


def _days(secret: bytes) -> Column:
    hashed = keyed_hash(secret, F.concat(F.lit("days:"), F.col("subject_id").cast("string")))
    return (1 + F.conv(F.substring(hashed, 1, 12), 16, 10).cast("long") % MAX_DAYS).cast("int")


def deidentified(df: DataFrame, columns: tuple[str, ...], secret: bytes) -> DataFrame:
    """``columns`` of a cleansed table, ids replaced and dates moved."""
    types = dict(df.dtypes)
    out = []
    for c in columns:
        if c in _IDS:
            out.append(_key(secret, c))
        elif types[c] == "date":
            out.append(F.date_sub(c, _days(secret)).alias(c))
        elif types[c].startswith("timestamp"):
            out.append((F.col(c) - F.make_dt_interval(_days(secret))).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def write_deidentified(tables: Mapping[str, DataFrame], secret: bytes, target: str) -> dict[str, int]:
    """Writes the copy of all cleansed ``tables`` below ``target``; returns their row counts."""
    return {name: sink_parquet(deidentified(df, _KEPT[name], secret), f"{target}/{name}")
            for name, df in tables.items()}


def deidentified_stays(admissions: DataFrame, patients: DataFrame, secret: bytes) -> DataFrame:
    """One row per stay, with the patient's age and the days since their first stay.

    ``age`` is in full 365-day years, 90 for everyone above 89, and NULL for unknown
    patients and for stays before birth.
    """
    first = admissions.groupBy("subject_id").agg(F.min("admittime").alias("first_admit"))
    known = first.join(patients.select("subject_id", "dob"), "subject_id", "left")
    lived = days_between("dob", "admittime")
    age = F.when(lived >= 0, F.least(F.floor(lived / 365), F.lit(OLDEST + 1))).cast("int")
    return admissions.join(known, "subject_id").select(
        _key(secret, "subject_id"), _key(secret, "hadm_id"),
        F.date_sub("admittime", _days(secret)).alias("admit_date"),
        F.date_sub("dischtime", _days(secret)).alias("discharge_date"), "admission_type", "stay_length",
        "hospital_expire_flag", days_between("first_admit", "admittime").alias("days_since_first"), age.alias("age"))

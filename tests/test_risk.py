"""Mortality risk on stays made up here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from carelake.plans.risk import cross_fitted_risk, estimated_risk, known_at_admission, learn_risk

WORDS = ["sepsis", "fall", "chest", "pain", "left", "fever", "acute", "renal"]


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(2)
    rows = []
    for hadm in range(3000):
        kind = rng.choice(["URGENT", "EMERGENCY", "EMERGENCY", "ELECTIVE", "OTHER"])
        admitted = dt.date(2012, 1, 1) + dt.timedelta(rng.randrange(900))
        rows.append((rng.randrange(1200), hadm, admitted, kind, rng.choice(["CLINIC", "TRANSFER", None]), "Medicare",
                     rng.choice(["SINGLE", "MARRIED"]), " ".join(rng.sample(WORDS, 2)), int(kind == "URGENT")))
    admissions = spark.createDataFrame(rows, "subject_id long, hadm_id long, admittime date, admission_type string, "
                                             "admission_location string, insurance string, marital_status string, "
                                             "diagnosis string, hospital_expire_flag int")
    patients = spark.createDataFrame([(s, rng.choice("FM"), dt.date(1920 + s % 80, 3, 1)) for s in range(1100)],
                                     "subject_id long, gender string, dob date")
    return admissions, patients


def risks(stays, folder):
    return dict(map(tuple, cross_fitted_risk(stays, folder, folds=2).collect()))


def test_tokens_by_hand(spark, tables):
    admissions, patients = tables
    one = admissions.limit(1).select(*[F.lit(v).alias(c) for c, v in {
        "subject_id": 1, "hadm_id": 5, "admittime": dt.date(2011, 3, 1), "admission_type": "URGENT",
        "admission_location": None, "insurance": "Medicare", "marital_status": "SINGLE",
        "diagnosis": "left  fall"}.items()])
    same_day, later = one.withColumn("hadm_id", F.lit(6)), one.withColumns(
        {"hadm_id": F.lit(7), "admittime": F.lit(dt.date(2011, 4, 1)), "subject_id": F.lit(1), "diagnosis": F.lit(None)})
    stays = known_at_admission(one.union(same_day).union(later), patients.where("subject_id = 1").withColumn("gender", F.lit("F")))
    tokens = {r.hadm_id: set(r.tokens) for r in stays.collect()}
    common = {"age=9", "gender=F", "admission_type=URGENT", "insurance=Medicare", "marital_status=SINGLE"}
    assert tokens[5] == tokens[6] == common | {"earlier=0", "diagnosis=left  fall", "word=left", "word=fall"}
    assert tokens[7] == common | {"earlier=2", "word="}


def test_risk_follows_the_outcome_of_others_alone(tables, tmp_path):
    admissions, patients = tables
    stays = known_at_admission(admissions, patients).persist()
    found = risks(stays, str(tmp_path / "a"))
    kinds = {r.hadm_id: (r.subject_id, r.admission_type) for r in admissions.collect()}
    urgent = [risk for hadm, risk in found.items() if kinds[hadm][1] == "URGENT"]
    others = [risk for hadm, risk in found.items() if kinds[hadm][1] != "URGENT"]
    assert len(found) == 3000 and all(0 < risk < 1 for risk in found.values())
    assert sum(urgent) / len(urgent) > 0.5 and sum(others) / len(others) < 0.1
    # The outcomes of one patient's stays turn round; their own risks stay as they were.
    turned = stays.withColumn("died", F.when(F.col("subject_id") == 7, 1 - F.col("died")).otherwise(F.col("died")))
    again = risks(turned, str(tmp_path / "b"))
    own = [hadm for hadm, (subject, _) in kinds.items() if subject == 7]
    assert own and all(again[hadm] == found[hadm] for hadm in own)
    assert again != found


def test_saved_model_scores_new_admissions(tables, tmp_path):
    admissions, patients = tables
    learn_risk(known_at_admission(admissions, patients), str(tmp_path))
    new = known_at_admission(admissions.drop("hospital_expire_flag").limit(20), patients)
    assert estimated_risk(PipelineModel.load(str(tmp_path)), new).count() == 20

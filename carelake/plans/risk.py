"""The risk of dying in hospital, estimated from what is known at admission.

A stay is described by short tokens (``admission_type=URGENT``, ``word=sepsis``)
that a logistic regression weighs. Patients are dealt into folds, and the stays
of each fold are judged by a model that learned from the others, so no patient's
own outcome enters their risk. A further model learns from all patients and is
saved for new admissions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import days_between

FOLDS = 5
# Stays that a model learns from at most, chosen by a hash of their id.
MAX_TRAINING_STAYS = 1_000_000
_WEIGHTS = 1 << 12
# Stays before this one, from which on patients are alike.
_MANY_STAYS = 5


def known_at_admission(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """The tokens of every stay (hadm_id, subject_id, tokens), and the outcome
    ``died`` if the table has one. Unknown patients have neither age nor gender.

    Takes cleansed stays and patients, one row each. Nothing that is written
    down after admission enters the tokens.
    """
    # At most one row per patient and calendar day, so the window stays small.
    days = admissions.groupBy("subject_id", "admittime").count()
    before = Window.partitionBy("subject_id").orderBy("admittime").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("subject_id", "admittime", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    stays = (admissions.join(days, ["subject_id", "admittime"])
             .join(patients.select("subject_id", "gender", "dob"), "subject_id", "left"))

    def token(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}="), value.cast("string"))

    decade = F.floor(days_between("dob", "admittime") / 3650)
    facts = [token("age", decade), token("earlier", F.least("earlier", F.lit(_MANY_STAYS)))] + [
        token(c, F.col(c)) for c in ("gender", "admission_type", "admission_location", "insurance",
                                     "marital_status", "diagnosis")]
    words = F.transform(F.split(F.coalesce("diagnosis", F.lit("")), r"\s+"), lambda w: token("word", w))
    outcome = [F.col("hospital_expire_flag").cast("double").alias("died")] \
        if "hospital_expire_flag" in admissions.columns else []
    return stays.select("hadm_id", "subject_id", F.concat(F.array_compact(F.array(*facts)), words).alias("tokens"),
                        *outcome)


def learn_risk(stays: DataFrame, path: str, max_stays: int = MAX_TRAINING_STAYS) -> PipelineModel:
    """Learns from stays described by :func:`known_at_admission`. The model is
    saved at ``path``, replacing an earlier one, and returned as read from there,
    free of the training data that a freshly fitted model holds on to.

    Training rows are sorted in two partitions: however their sums arrive, the
    total of two is the same, so a rerun learns the very same weights.
    """
    hashed = HashingTF(inputCol="tokens", outputCol="features", numFeatures=_WEIGHTS, binary=True)
    share = F.pmod(F.xxhash64("hadm_id"), F.lit(max(stays.count(), 1))) < max_stays
    sample = stays.where(share & F.col("died").isNotNull()).repartition(2, "hadm_id").sortWithinPartitions("hadm_id")
    # Without standardisation rare tokens are held back as much as common ones.
    model = LogisticRegression(labelCol="died", regParam=0.01, standardization=False, maxIter=50)
    PipelineModel([hashed, model.fit(hashed.transform(sample))]).write().overwrite().save(path)
    return PipelineModel.load(path)


def estimated_risk(model: PipelineModel, stays: DataFrame) -> DataFrame:
    """hadm_id and risk, strictly between 0 and 1, for stays described by
    :func:`known_at_admission`."""
    risk = vector_to_array("probability")[1]
    return model.transform(stays).select("hadm_id", F.least(F.greatest(risk, F.lit(1e-9)), F.lit(1 - 1e-9)).alias("risk"))


def cross_fitted_risk(stays: DataFrame, folder: str, folds: int = FOLDS) -> DataFrame:
    """The risk of every stay from a model that never saw its patient. The models
    are saved in ``folder``. ``stays`` is read several times and should be stored."""
    fold = F.pmod(F.xxhash64("subject_id"), F.lit(folds))
    return reduce(DataFrame.unionByName, [
        estimated_risk(learn_risk(stays.where(fold != k), f"{folder}/without_fold_{k}"), stays.where(fold == k)) for k in range(folds)])

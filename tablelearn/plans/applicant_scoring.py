"""Score every applicant, with missing numbers filled in by the saved model itself."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Imputer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions import split as S
from tablelearn.operators import encode
from tablelearn.operators import learners as L
from tablelearn.operators import metrics as M
from tablelearn.plans.applicants import FEATURES, LABEL, applicants, usable
from tablelearn.sources import models as persist
from tablelearn.sources.workspace import new_folder

log = logging.getLogger(__name__)

USED = [f"{c}_used" for c in FEATURES]


def is_training_row():
    """Complete rows of the training side, labelled 0 or 1."""
    complete = usable(FEATURES[0]) & usable(FEATURES[1])
    return complete & labelled() & (S.bucket(S.key_text("applicant_id")) < S.TRAIN_BELOW)


def labelled():
    return F.coalesce(F.col(LABEL).isin(0.0, 1.0), F.lit(False))


def fit_with_fill(train: DataFrame) -> PipelineModel:
    """Boosted trees on salary and age, behind a stage that holds the training medians as fill values."""
    fill = Imputer(strategy="median", inputCols=list(FEATURES), outputCols=USED)
    boosting = L.gradient_boosting(labelCol=LABEL, featuresCol="features")
    return L.fit_pipeline(train.select(*FEATURES, LABEL), [fill, encode.assembler(USED), boosting])


def applicant_scoring_app(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save the model, load it, log its accuracy on other labelled applicants, and score everybody.

    Returns the values used, how many of them were filled in (n_filled), and
    the probability of label 1. There must be training rows.
    """
    people = applicants(spark, folder)
    model_dir = model_dir or new_folder(spark, "applicant-model")
    persist.save_model(fit_with_fill(people.where(is_training_row())), model_dir)
    model = persist.load_model(model_dir)
    others = people.where(labelled() & ~is_training_row())
    log.info("accuracy on labelled applicants not trained on: %s", M.accuracy(model.transform(others), LABEL, "prediction").first().asDict())
    n_filled = sum(((~usable(c)).cast("int") for c in FEATURES), F.lit(0))
    return model.transform(people.select("applicant_id", *FEATURES)).select(
        "applicant_id", *[F.col(u).alias(c) for u, c in zip(USED, FEATURES)], n_filled.alias("n_filled"),
        vector_to_array("probability")[1].alias("p_label"))

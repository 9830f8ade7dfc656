"""Learners: compressed fits equal row fits, laws of the scored outputs, persistence."""

import math
import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tablelearn.operators import learners as L
from tablelearn.plans import play_models

FEATURES = ("temperature", "outlook", "humidity", "windy")
VALUES = {
    "temperature": ["hot", "mild", "cool"],
    "outlook": ["sunny", "overcast", "rain"],
    "humidity": ["high", "normal"],
    "windy": ["false", "true"],
}


def made_up_weather(spark, n=1500, seed=7):
    """Made-up weather rows with a noisy rule for play, plus a few raw-case variants."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        r = {f: rnd.choice(v) for f, v in VALUES.items()}
        no = (r["outlook"] == "sunny" and r["humidity"] == "high") or (r["outlook"] == "rain" and r["windy"] == "true")
        if rnd.random() < 0.1:
            no = not no
        rows.append((i, r["temperature"], r["outlook"], r["humidity"], r["windy"], "no" if no else "yes"))
    return spark.createDataFrame(rows, "obs_id long, temperature string, outlook string, humidity string, windy string, play string")


def all_combos(spark):
    import itertools

    rows = list(itertools.product(*[VALUES[f] for f in FEATURES]))
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FEATURES))


def scored_map(model, combos):
    out = model.score(combos).select(*FEATURES, "outputLabel", vector_to_array("probability").alias("p"))
    return {tuple(r[f] for f in FEATURES): (r["outputLabel"], tuple(round(x, 12) for x in r["p"])) for r in out.collect()}


@pytest.mark.parametrize("make", [L.decision_tree, L.gradient_boosting, L.naive_bayes])
def test_compressed_fit_equals_row_fit(spark, make):
    df = made_up_weather(spark)
    compressed = L.fit_category_classifier(df, make(), FEATURES, "play")
    # Row fit: same pipeline, estimator fitted on every row.
    from pyspark.ml import PipelineModel

    prefix = PipelineModel(L.category_stages(compressed.vocab, FEATURES, "play"))
    est = make().setLabelCol("label").setFeaturesCol("features")
    row_model = est.fit(prefix.transform(df))
    raw = L.CategoryModel(PipelineModel(list(prefix.stages) + [row_model, compressed.model.stages[-1]]),
                          compressed.vocab, FEATURES, "play")
    combos = all_combos(spark)
    assert scored_map(compressed, combos) == scored_map(raw, combos)


def test_forest_laws(spark):
    df = made_up_weather(spark)
    model = L.fit_category_classifier(df, L.random_forest(), FEATURES, "play")
    out = model.score(df).select("play", "outputLabel", model.p_of("yes").alias("p")).collect()
    assert all(0.0 <= r["p"] <= 1.0 for r in out)
    assert all((r["outputLabel"] == "yes") == (r["p"] > 0.5) for r in out if abs(r["p"] - 0.5) > 1e-9)
    acc = sum(r["play"] == r["outputLabel"] for r in out) / len(out)
    assert acc > 0.8


def test_forest_rows_are_dealt_over_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(play_models, "ROWS_PER_TASK", 100)
    rows = made_up_weather(spark, 1500).coalesce(1).withColumn("side", F.lit("train"))
    with play_models.prepared(rows) as data, play_models.raw_training_rows(data) as train:
        sizes = [r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1500 and max(sizes) <= 110


def test_boosting_rejects_three_classes(spark):
    df = made_up_weather(spark).withColumn("play", F.when(F.col("obs_id") % 3 == 0, "maybe").otherwise(F.col("play")))
    with pytest.raises(Exception):
        L.fit_category_classifier(df, L.gradient_boosting(), FEATURES, "play")


def test_logistic_and_linear_laws(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        salary = rnd.randrange(20, 150) * 1000.0
        age = float(rnd.randrange(20, 70))
        p = 1 / (1 + math.exp(-(salary - 70000) / 20000))
        rows.append((i, salary, age, 1.0 if rnd.random() < p else 0.0))
    df = spark.createDataFrame(rows, "applicant_id long, salary double, age double, label double")
    lr = L.fit_numeric(df, L.logistic_regression(reg=0.01), ("salary", "age"), "label")
    m = lr.stages[-1]
    w, b = m.coefficients.toArray(), m.intercept
    out = lr.transform(df).select("salary", "age", vector_to_array("probability")[1].alias("p"), "prediction").collect()
    for r in out:
        assert abs(r["p"] - 1 / (1 + math.exp(-(b + w[0] * r["salary"] + w[1] * r["age"])))) < 1e-9
        assert r["prediction"] == (1.0 if r["p"] > 0.5 else 0.0)
    lin = L.fit_numeric(df, L.linear_regression(), ("salary", "age"), "label")
    lm = lin.stages[-1]
    for r in lin.transform(df).select("salary", "age", "prediction").collect():
        assert abs(r["prediction"] - (lm.intercept + lm.coefficients[0] * r["salary"] + lm.coefficients[1] * r["age"])) < 1e-9


def test_bins_are_the_callers(spark):
    rows = spark.createDataFrame([(f"v{i % 40}", "yes" if i % 3 else "no") for i in range(400)], "colour string, play string")
    with pytest.raises(Exception, match="maxBins"):
        L.fit_category_classifier(rows, L.decision_tree(max_bins=32), ["colour"], "play")
    assert L.fit_category_classifier(rows, L.decision_tree(max_bins=40), ["colour"], "play").score(rows).count() == 400
    few = rows.where("colour < 'v14'")
    model = L.fit_category_classifier(few, L.decision_tree(max_bins=8), ["colour"], "play", handle_invalid="keep")
    assert model.model.stages[-2].getMaxBins() == 8
    assert model.score(rows).where("outputLabel IS NULL").count() == 0  # values it never saw are scored, too


def test_one_tree_tries_a_share_of_the_features_too():
    assert L.random_forest(num_trees=1).getFeatureSubsetStrategy() == "sqrt"

"""Metrics against MLlib's evaluators, NumPy and brute force, on made-up scored rows."""

import random

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import array_to_vector

from tablelearn.operators import metrics as M


def scored(spark, n=400, seed=1):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        y = float(rnd.random() < 0.4)
        p1 = min(max(rnd.random() * 0.6 + 0.4 * y, 0.0), 1.0)
        rows.append((y, float(p1 > 0.5), [1 - p1, p1]))
    df = spark.createDataFrame(rows, "label double, prediction double, p array<double>")
    return df.withColumn("probability", array_to_vector("p"))


def test_accuracy_and_log_loss_equal_mllib(spark):
    df = scored(spark)
    acc = M.accuracy(df).first()["accuracy"]
    want = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(df)
    assert acc == pytest.approx(want, abs=1e-12)
    from pyspark.sql import functions as F

    p_true = F.when(F.col("label") == 1.0, F.col("p")[1]).otherwise(F.col("p")[0])
    ll = M.log_loss(df, p_true).first()["log_loss"]
    want_ll = MulticlassClassificationEvaluator(metricName="logLoss").evaluate(df)
    assert ll == pytest.approx(want_ll, rel=1e-9)


def test_empty_metrics_give_zero_and_null(spark):
    df = scored(spark).limit(0)
    assert tuple(M.accuracy(df).first()) == (0, None)
    r = M.regression_error(df).first()
    assert r["n"] == 0 and r["rmse"] is None and r["r2"] is None


def test_regression_error_equals_mllib(spark):
    rnd = random.Random(2)
    rows = [(float(x), float(x) + rnd.gauss(0, 1)) for x in range(200)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    r = M.regression_error(df).first()
    for name in ("rmse", "mae", "r2"):
        assert r[name] == pytest.approx(RegressionEvaluator(metricName=name).evaluate(df), rel=1e-9)


def test_correlation_matches_numpy_and_constant_column(spark):
    rnd = np.random.default_rng(5)
    x = rnd.normal(size=(300, 3))
    x[:, 1] = x[:, 0] * 2 + rnd.normal(scale=0.1, size=300) + 1e5
    rows = [(float(a), float(b), float(c), 7.0) for a, b, c in x]
    df = spark.createDataFrame(rows, "a double, b double, c double, k double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in M.correlation_long(df, ["a", "b", "c", "k"]).collect()}
    want = np.corrcoef(x.T)
    names = ["a", "b", "c"]
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            assert got[(a, b)] == pytest.approx(want[i, j], abs=1e-9)
    assert got[("k", "k")] == 1.0
    assert np.isnan(got[("a", "k")]) and np.isnan(got[("k", "c")])


def test_auc_matches_pairwise_count_with_ties(spark):
    rnd = random.Random(4)
    rows = [(float(rnd.random() < 0.5), float(rnd.randrange(10)) / 10) for _ in range(300)]
    df = spark.createDataFrame(rows, "label double, p double")
    pos = [p for y, p in rows if y == 1.0]
    neg = [p for y, p in rows if y == 0.0]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert M.binary_auc(df, "p", "label") == pytest.approx(want, abs=1e-12)


def test_confusion_includes_zero_cells(spark):
    df = spark.createDataFrame([("yes", "yes"), ("no", "yes")], "t string, p string")
    got = {(r["t"], r["p"]): r["n"] for r in M.confusion(df, "t", "p", ["yes", "no"]).collect()}
    assert got == {("yes", "yes"): 1, ("yes", "no"): 0, ("no", "yes"): 1, ("no", "no"): 0}


def test_constant_labels_give_null_r2_not_an_error(spark):
    df = spark.createDataFrame([(1.0, 0.5), (1.0, 0.7)], "label double, prediction double")
    r = M.regression_error(df).first()
    assert r["n"] == 2 and r["r2"] is None and r["rmse"] > 0

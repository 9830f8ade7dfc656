"""Generic preparation operators on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from tablelearn.operators import encode, learners


def test_wrappers_round_trip(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "y"), ("a", "x")], "c string, lab string")
    coded, model = encode.index_categories(df, ["c"])
    coded, labels = encode.index_label(coded, "lab")
    assert labels == ["x", "y"]
    out = encode.decode(coded.withColumn("prediction", F.col("label")), labels)
    assert all(r["outputLabel"] == r["lab"] for r in out.collect())
    fitted = learners.fit_pipeline(coded, [encode.assembler(["c_index"])])
    assert "features" in learners.score(fitted, coded).columns

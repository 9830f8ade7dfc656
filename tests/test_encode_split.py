"""Vocabularies, codes, decoding and the keyed split."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tablelearn.functions import split as S
from tablelearn.operators import encode


def test_vocabulary_orders_by_count_then_value(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("a",), (None,)], "c string")
    assert encode.learn_vocabularies(df, ["c"]) == {"c": ["z", "a", "b"]}


def test_weighted_vocabulary_counts_weights(spark):
    df = spark.createDataFrame([("x", 1.0), ("y", 3.0), ("x", 1.0)], "c string, weight double")
    assert encode.learn_vocabularies(df, ["c"], weight="weight") == {"c": ["y", "x"]}


def test_indexer_and_decoder_round_trip(spark):
    vocab = {"c": ["z", "a", "b"]}
    df = spark.createDataFrame([("a",), ("b",), ("z",)], "c string")
    coded = encode.category_indexer(vocab, ["c"]).transform(df)
    back = encode.decoder(vocab["c"], "c_index", "back").transform(coded)
    assert sorted((r["c"], r["c_index"], r["back"]) for r in back.collect()) == [
        ("a", 1.0, "a"), ("b", 2.0, "b"), ("z", 0.0, "z")]


def test_unseen_value_raises(spark):
    df = spark.createDataFrame([("q",)], "c string")
    with pytest.raises(Exception):
        encode.category_indexer({"c": ["a"]}, ["c"]).transform(df).collect()


def test_decode_outside_vocabulary_raises(spark):
    df = spark.createDataFrame([(0.0,), (5.0,)], "code double")
    with pytest.raises(Exception):
        df.select(encode.decode_checked(["yes", "no"], "code")).collect()


def test_bucket_matches_python_md5(spark):
    keys = [0, 1, 42, 123456789, -7]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = {r["k"]: r["b"] for r in df.select("k", S.bucket(S.key_text("k")).alias("b")).collect()}
    for k in keys:
        assert got[k] == int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) % 10000


def test_composite_key_text(spark):
    df = spark.createDataFrame([("f.csv", 12)], "file_name string, line_no bigint")
    b = df.select(S.bucket(S.key_text("file_name", "line_no"))).first()[0]
    assert b == int(hashlib.md5(b"42:f.csv:12").hexdigest()[:8], 16) % 10000


def test_split_sides_disjoint_and_complete(spark, sf001):
    from tablelearn.plans import observations

    t = observations.train_test_split(spark, sf001)
    n = t.count()
    assert t.select("obs_id").distinct().count() == n
    sides = {r["side"]: r["count"] for r in t.groupBy("side").count().collect()}
    assert sides["train"] + sides["test"] == n
    assert t.where((F.col("side") == "train") != (F.col("bucket") < 7000)).count() == 0

"""Apps and reports against brute force, other implementations and the laws they must obey."""

import csv
import math

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from tablelearn.plans import applicants, backtest, customers, file_repair, observations
from tests.compare import duck

COLUMNS = ["temperature", "outlook", "humidity", "windy", "play"]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_logistic_weights_vanish_at_the_default_penalty(spark, sf001):
    r = applicants.logistic_coefficients(spark, sf001).first()
    train, _ = applicants.split(applicants.model_rows(applicants.applicants(spark, sf001)))
    p = train.agg(F.avg("label")).first()[0]
    assert (r["w_salary"], r["w_age"]) == (0.0, 0.0)
    assert r["intercept"] == pytest.approx(math.log(p / (1 - p)), abs=1e-4)


def test_association_equals_the_row_test(spark, sf0001):
    got = {r["feature"]: r for r in backtest.feature_label_association(spark, sf0001).collect()}
    rows = observations.assemble_features(spark, sf0001)
    vectors = rows.select("label", array_to_vector("features").alias("features"))
    tested = ChiSquareTest.test(vectors, "features", "label", True).collect()
    for r in tested:
        own = got[COLUMNS[r["featureIndex"]]]
        assert own["chi2"] == pytest.approx(r["statistic"], rel=1e-9)
        assert own["p_value"] == pytest.approx(r["pValue"], abs=1e-9)
        assert own["dof"] == r["degreesOfFreedom"] and 0 <= own["cramers_v"] <= 1


def test_backtest_knows_nothing_of_later_months(spark, sf0001, tmp_path):
    whole = sorted(tuple(r) for r in backtest.play_model_backtest(spark, sf0001).collect())
    assert sum(r[3] * r[2] for r in whole) / sum(r[2] for r in whole) >= 0.85
    assert all(b[1] == a[1] + a[2] for a, b in zip(whole, whole[1:]))
    # Only what was observed before the second predicted month.
    feed = observations.feed(spark, sf0001)
    current = feed.groupBy("obs_id").agg(F.max_by("observed_at", "ingested_at").alias("t")).where(F.col("t") < F.lit(whole[1][0]))
    feed.join(current.select("obs_id"), "obs_id").write.parquet(str(tmp_path / "weather_obs.parquet"))
    assert sorted(tuple(r) for r in backtest.play_model_backtest(spark, str(tmp_path)).collect()) == whole[:1]


def test_file_repair_equals_python_csv(spark, sf0001):
    lines = duck(sf0001).execute("SELECT file_name, line_no, line FROM weather_lines").fetchall()
    order = {}
    for f, n, line in lines:
        if n == 1:
            names = [x.strip(" ").lower() for x in next(csv.reader([line.removesuffix("\r")]), [])]
            order[f] = names if sorted(names) == sorted(COLUMNS) else None
    want = []
    for f, n, line in lines:
        text = line.removesuffix("\r")
        if text and not (n == 1 and order[f]):
            fields = (next(csv.reader([text])) + [None] * 5)[:5]
            by_name = dict(zip(order[f] or COLUMNS, fields))
            want.append((f, n, *[by_name[c] or None for c in COLUMNS]))
    assert rows_of(file_repair.weather_file_repair(spark, sf0001)) == sorted(want, key=str)


def test_file_repair_binds_fields_to_a_reordered_header(spark, tmp_path):
    # Made-up files: the expected header, a reordered one, and none.
    rows = [("a", 1, "temperature,outlook,humidity,windy,play"), ("a", 2, "hot,rain,high,true,no"),
            ("b", 1, "Play, windy,humidity,outlook,temperature\r"), ("b", 2, "no,true,high,rain,hot"), ("b", 3, "yes"),
            ("c", 1, "hot,rain,high,true,no"), ("c", 2, "")]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(str(tmp_path / "weather_lines.parquet"))
    same = ("hot", "rain", "high", "true", "no")
    assert rows_of(file_repair.weather_file_repair(spark, str(tmp_path))) == [
        ("a", 2, *same), ("b", 2, *same), ("b", 3, None, None, None, None, "yes"), ("c", 1, *same)]


def test_file_repair_leaves_the_loaded_rows_alone(spark, tmp_path):
    # Made-up files: one as expected, one without a header.
    rows = [("a", 1, "temperature,outlook,humidity,windy,play"), ("a", 2, "hot,rain,high,true,no"), ("b", 1, "mild,rain,high,true,no")]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(str(tmp_path / "weather_lines.parquet"))
    out = str(tmp_path / "table")
    file_repair.weather_file_repair(spark, str(tmp_path), out)
    files = lambda part: [r[0] for r in spark.read.parquet(f"{out}/{part}").select("file_name").collect()]
    assert (files("loaded"), files("misread"), files("repaired")) == (["a"], ["b"], ["b"])


def test_customer_features_and_probabilities(spark, sf0001):
    scored = customers.customer_reorder_app(spark, sf0001)
    want = duck(sf0001).execute(f"""
        WITH o AS (SELECT o_custkey AS k, o_orderdate::DATE AS d, o_totalprice::DOUBLE AS p FROM read_parquet('{sf0001}/orders.parquet')
                   WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL)
        SELECT k, count(*), sum(CASE WHEN p IS NULL OR isnan(p) THEN 0 ELSE p END), date_diff('day', max(d), DATE '2001-04-30'),
               CASE WHEN k IN (SELECT k FROM o WHERE d > DATE '2001-04-30' AND d <= DATE '2001-04-30' + 90) THEN 1.0 ELSE 0.0 END
        FROM o WHERE d <= DATE '2001-04-30' GROUP BY k""").fetchall()
    got = {r["c_custkey"]: r for r in scored.collect()}
    assert len(got) == len(want) > 0
    for k, n, spend, days, again in want:
        r = got[k]
        assert (r["n_orders"], r["days_since_last"], r["reordered"]) == (n, days, again)
        assert r["total_spend"] == pytest.approx(spend) and 0 <= r["p_reorder"] <= 1

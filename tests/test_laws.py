"""Jobs whose output SQL cannot state exactly, checked against the laws they must obey
(held-out accuracy, functional forms, tolerances) on the sf0.01 tables."""

import csv
import math

import pytest
from pyspark.sql import functions as F

from tablelearn.plans import applicants, observations, play_models, streams
from tests.compare import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def share_equal(df, a, b):
    return df.agg(F.avg((F.col(a) == F.col(b)).cast("double"))).first()[0]


@pytest.mark.parametrize("job", [play_models.decision_tree, play_models.random_forest, play_models.gradient_boosting])
def test_play_classifiers_hold_out_accuracy_and_consistency(spark, sf001, job):
    out = job(spark, sf001)
    assert share_equal(out, "play", "prediction") >= 0.85
    test = observations.train_test_split(spark, sf001).where("side = 'test'")
    assert out.count() == test.count()
    feats = observations.assemble_features(spark, sf001).select("obs_id", F.col("features").cast("string").alias("f"))
    per_features = out.join(feats, "obs_id").groupBy("f").agg(F.countDistinct("prediction").alias("k"))
    assert per_features.where("k > 1").count() == 0


def test_forest_probability_law(spark, sf001):
    out = play_models.random_forest(spark, sf001)
    bad = out.where((F.col("p_yes") < 0) | (F.col("p_yes") > 1)
                    | ((F.col("p_yes") > 0.5) & (F.col("prediction") != "yes"))
                    | ((F.col("p_yes") < 0.5) & (F.col("prediction") != "no")))
    assert bad.count() == 0


def test_staged_fit_and_batch_score(spark, sf001):
    staged = play_models.staged_fit(spark, sf001)
    assert share_equal(staged, "play", "output_label") >= 0.85
    scored = play_models.batch_score(spark, sf001)
    assert scored.select("obs_id").distinct().count() == scored.count()
    bad = scored.where((F.col("p_yes") < 0) | (F.col("p_yes") > 1) | ((F.col("p_yes") > 0.5) & (F.col("prediction") != "yes")))
    assert bad.count() == 0


def test_model_save_round_trip(spark, sf001):
    out = play_models.model_save(spark, sf001)
    assert out.where(F.col("prediction_before") != F.col("prediction_after")).count() == 0
    assert out.count() > 0


def test_logistic_law(spark, sf001):
    out = applicants.logistic_regression(spark, sf001).join(
        applicants.applicants(spark, sf001).select("applicant_id", "salary", "age"), "applicant_id")
    coef = applicants.logistic_coefficients(spark, sf001).first()
    z = coef["intercept"] + coef["w_salary"] * F.col("salary") + coef["w_age"] * F.col("age")
    p = 1 / (1 + F.exp(-z))
    assert out.where(F.abs(F.col("probability") - p) > 1e-9).count() == 0
    assert out.where(F.col("prediction") != F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)).count() == 0


def test_linear_law_and_error_bound(spark, sf001):
    out = applicants.linear_regression(spark, sf001)
    base = applicants.regression_error(spark, sf001).first()["rmse"]
    rmse = math.sqrt(out.agg(F.avg((F.col("label") - F.col("prediction")) ** 2)).first()[0])
    assert rmse <= 1.01 * base


def test_random_split_proportions(spark, sf001):
    r = observations.random_split_proportions(spark, sf001).first()
    assert r["n"] == observations.train_test_split(spark, sf001).count()
    assert r["n_train"] + r["n_test"] == r["n"]
    assert abs(r["n_test"] / r["n"] - 0.3) <= 4 * math.sqrt(0.21 / r["n"])


def test_category_distinct_approx_within_tolerance(spark, sf001, con):
    got = {r["column"]: r["approx_distinct"] for r in observations.category_distinct_approx(spark, sf001).collect()}
    for c, est in got.items():
        exact = con.execute(f"SELECT count(DISTINCT {c}) FROM weather_obs").fetchall()[0][0]
        assert abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_salary_quantiles_rank_law(spark, sf001, con):
    for r in applicants.salary_quantiles_approx(spark, sf001).collect():
        c, q, v = r["column"], r["q"], r["value"]
        n, lo, hi = con.execute(
            f"SELECT count(*), count(*) FILTER (WHERE {c} < {v}) + 1, count(*) FILTER (WHERE {c} <= {v}) "
            f"FROM applicants WHERE {c} IS NOT NULL AND NOT isnan({c})").fetchall()[0]
        target = math.ceil(q * n)
        assert lo <= hi and min(abs(target - lo), abs(target - hi), 0 if lo <= target <= hi else n) <= 0.001 * n + 1e-9


def test_model_reports(spark, sf001):
    depth = {r["max_depth"]: r for r in play_models.tree_depth_grid(spark, sf001).collect()}
    assert len({r["n_test"] for r in depth.values()}) == 1
    assert depth[5]["accuracy"] >= 0.85 and all(r["accuracy"] >= 0.5 for r in depth.values())
    cv = play_models.cross_validated_tree(spark, sf001).collect()
    assert sum(r["chosen"] for r in cv) == 1
    assert [r for r in cv if r["max_depth"] == 5][0]["mean_accuracy"] >= 0.85
    curve = sorted(play_models.boosting_round_curve(spark, sf001).collect(), key=lambda r: r["round"])
    assert curve[-1]["log_loss"] < curve[0]["log_loss"] and curve[-1]["accuracy"] >= 0.85
    comp = {r["model"]: r for r in play_models.classifier_comparison(spark, sf001).collect()}
    for m in ("tree", "forest", "boosting"):
        assert comp[m]["accuracy"] >= 0.85 and comp[m]["accuracy"] > comp["majority"]["accuracy"]
    nb = play_models.naive_bayes(spark, sf001)
    assert comp["bayes"]["accuracy"] == pytest.approx(share_equal(nb, "play", "prediction"), abs=1e-12)
    imp = {r["feature"]: r["importance"] for r in play_models.feature_importance_forest(spark, sf001).collect()}
    assert sum(imp.values()) == pytest.approx(1.0, abs=1e-9) and imp["outlook"] >= imp["temperature"]
    bins = play_models.probability_calibration(spark, sf001).collect()
    total = sum(r["n"] for r in bins)
    assert total == depth[5]["n_test"]
    assert abs(sum(r["n"] * (r["mean_p"] - r["rate_yes"]) for r in bins)) / total <= 0.05
    assert all(r["bin"] / 10 - 1e-12 <= r["mean_p"] <= (r["bin"] + 1) / 10 + 1e-12 for r in bins)
    sizes = play_models.forest_size_curve(spark, sf001).collect()
    assert all(r["accuracy"] >= 0.85 for r in sizes if r["num_trees"] >= 10)
    cm = play_models.confusion_matrix(spark, sf001).collect()
    assert len(cm) == 4 and sum(r["n"] for r in cm if r["play"] == r["prediction"]) >= 0.85 * total
    st = play_models.station_accuracy(spark, sf001).collect()
    assert sum(r["n_test"] for r in st) == total
    assert sum(r["n_correct"] for r in st) / total >= 0.85


def test_logistic_reports(spark, sf001):
    auc = applicants.logistic_auc(spark, sf001).first()
    assert 0 <= auc["auc"] <= 1
    grid = {r["reg_param"]: r for r in applicants.logistic_reg_grid(spark, sf001).collect()}
    assert len({r["n_test"] for r in grid.values()}) == 1
    hist = applicants.logistic_objective_history(spark, sf001).collect()
    assert len(hist) >= 1 and all(math.isfinite(r["objective"]) for r in hist)


def test_tree_rules_cover_the_predictions(spark, sf001):
    rules = play_models.tree_structure_export(spark, sf001).collect()
    assert rules and all(r["prediction"] in ("yes", "no") for r in rules)


def test_stream_scores_cover_valid_current_rows(spark, sf001, con):
    got = streams.stream_score_observations(spark, sf001)
    want = con.execute("""
        SELECT count(*) FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at DESC) rn FROM weather_obs)
        WHERE rn = 1 AND lower(trim(temperature)) IN ('hot','mild','cool') AND lower(trim(outlook)) IN ('sunny','overcast','rain')
          AND lower(trim(humidity)) IN ('high','normal') AND lower(trim(windy)) IN ('false','true')""").fetchall()[0][0]
    assert got.count() == want
    acc = streams.stream_running_accuracy(spark, sf001).agg(F.sum("n_correct") / F.sum("n")).first()[0]
    assert acc >= 0.85


def _holds(rule: str, row: dict) -> bool:
    import re

    if rule == "always":
        return True
    for cond in rule.split(" AND "):
        m = re.match(r"(\w+) (in|not in) \{(.*)\}", cond)
        vals = {v.strip() for v in m.group(3).split(",")}
        inside = row[m.group(1)] in vals
        if inside != (m.group(2) == "in"):
            return False
    return True


def test_leaf_profile_rules_match_leaf_indices(spark, sf001):
    prof = play_models.tree_leaf_profile(spark, sf001).collect()
    total = sum(r["n_train"] for r in prof)
    assert total == observations.train_test_split(spark, sf001).where("side = 'train'").count()
    # Every training combination satisfies exactly the rule of the leaf MLlib puts it in.
    import itertools

    values = {"temperature": ["hot", "mild", "cool"], "outlook": ["sunny", "overcast", "rain"],
              "humidity": ["high", "normal"], "windy": ["false", "true"]}
    for combo in itertools.product(*values.values()):
        row = dict(zip(values, combo))
        assert sum(_holds(r["rule"], row) for r in prof) == 1
    for r in prof:
        if r["n_train"] > 0:
            assert (r["prediction"] == "yes") == (r["share_yes"] > 0.5) or abs(r["share_yes"] - 0.5) < 1e-12


def test_forest_tree_agreement(spark, sf001):
    out = play_models.forest_tree_agreement(spark, sf001)
    rows = out.collect()
    assert len(rows) == observations.train_test_split(spark, sf001).where("side = 'test'").count()
    assert all(0 <= r["n_agree"] <= r["n_trees"] == 10 for r in rows)
    # The forest predicts the class with the larger mean share, so at least one tree agrees with it.
    assert all(r["n_agree"] >= 1 for r in rows)
    assert all((r["prediction"] == "yes") == (r["p_yes"] > 0.5) for r in rows if abs(r["p_yes"] - 0.5) > 1e-9)


def test_station_drift_weekly(spark, sf001, con):
    got = {(r["station_id"], r["week_start"]): (r["n_test"], round(r["share_yes"], 9)) for r in
           play_models.station_drift_weekly(spark, sf001).collect()}
    want = con.execute("""
        WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at DESC) rn
                                    FROM weather_obs) WHERE rn = 1),
        m AS (SELECT * FROM cur WHERE lower(trim(temperature)) IN ('hot','mild','cool')
                AND lower(trim(outlook)) IN ('sunny','overcast','rain') AND lower(trim(humidity)) IN ('high','normal')
                AND lower(trim(windy)) IN ('false','true') AND lower(trim(play)) IN ('yes','no')
                AND observed_at IS NOT NULL
                AND ('0x' || substr(md5('42:' || CAST(obs_id AS VARCHAR)), 1, 8))::BIGINT % 10000 >= 7000)
        SELECT station_id, CAST(date_trunc('week', CAST(timezone('UTC', observed_at) AS DATE)) AS DATE),
               count(*), avg(CASE WHEN lower(trim(play)) = 'yes' THEN 1.0 ELSE 0.0 END)
        FROM m GROUP BY ALL""").fetchall()
    assert got == {(s, w): (n, round(float(p), 9)) for s, w, n, p in want}


def test_logistic_threshold_curve_matches_brute_force(spark, sf001):
    got = {r["threshold"]: r for r in applicants.logistic_threshold_curve(spark, sf001).collect()}
    scored = applicants.logistic_regression(spark, sf001).select("label", "probability").collect()
    assert sorted(got) == [round(0.1 * i, 1) for i in range(1, 10)]
    for t, r in got.items():
        tp = sum(1 for s in scored if s["probability"] > t and s["label"] == 1.0)
        fp = sum(1 for s in scored if s["probability"] > t and s["label"] != 1.0)
        fn = sum(1 for s in scored if s["probability"] <= t and s["label"] == 1.0)
        assert r["n_test"] == len(scored)
        assert r["precision"] == (tp / (tp + fp) if tp + fp else None)
        assert r["recall"] == (tp / (tp + fn) if tp + fn else None)
        assert r["accuracy"] == pytest.approx((len(scored) - fp - fn) / len(scored), abs=1e-12)


def test_batch_score_covers_current_rows_with_valid_features(spark, sf001, con):
    want = con.execute("""
        SELECT count(*) FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at DESC) rn FROM weather_obs)
        WHERE rn = 1 AND lower(trim(temperature)) IN ('hot','mild','cool') AND lower(trim(outlook)) IN ('sunny','overcast','rain')
          AND lower(trim(humidity)) IN ('high','normal') AND lower(trim(windy)) IN ('false','true')""").fetchall()[0][0]
    assert play_models.batch_score(spark, sf001).count() == want
    assert play_models.model_save(spark, sf001).count() == want

"""Jobs that score with a saved model: filled-in values, corrected probabilities and changed predictions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablelearn.plans import applicant_scoring, observations, play_models, prediction_changes
from tests.compare import duck


def test_everybody_is_scored_with_median_fill(spark, sf0001):
    got = {r["applicant_id"]: r for r in applicant_scoring.applicant_scoring_app(spark, sf0001).collect()}
    people = duck(sf0001).execute("SELECT applicant_id, salary, age, label FROM applicants").fetchall()
    missing = lambda x: x is None or x != x
    trains = {r[0] for r in spark.read.parquet(f"{sf0001}/applicants.parquet").where(applicant_scoring.is_training_row()).select("applicant_id").collect()}
    assert sorted(got) == sorted(p[0] for p in people)
    for i, column in ((1, "salary"), (2, "age")):
        known = sorted(p[i] for p in people if p[0] in trains)
        low, high = known[int(len(known) * 0.49)], known[int(len(known) * 0.51)]
        filled = {got[p[0]][column] for p in people if missing(p[i])}
        assert len(filled) == 1 and low <= filled.pop() <= high
        assert all(got[p[0]][column] == p[i] for p in people if not missing(p[i]))
    assert all(got[p[0]]["n_filled"] == missing(p[1]) + missing(p[2]) for p in people)
    mean = lambda label: sum(x := [got[p[0]]["p_label"] for p in people if p[0] in trains and p[3] == label]) / len(x)
    assert mean(1.0) > mean(0.0)


def test_changes_replay_to_the_current_predictions(spark, sf0001):
    seen = {}
    for r in sorted(prediction_changes.prediction_change_feed(spark, sf0001).collect(), key=lambda r: r["change_date"]):
        assert r["old_prediction"] == seen.get(r["obs_id"]) != r["new_prediction"]
        seen[r["obs_id"]] = r["new_prediction"]
    want = {r["obs_id"]: r["prediction"] for r in play_models.batch_score(spark, sf0001).collect()}
    assert {i: p for i, p in seen.items() if p} == want


def test_changes_day_by_day_equal_one_run(spark, sf0001, tmp_path):
    model = play_models.fit_play_tree(spark, sf0001).model
    # Made-up deliveries: observation 1 is corrected twice, 2 loses its outlook and gets it back, 3 never has one.
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    row = lambda i, sent, outlook, humidity="high": (i, 1, None, sent, "hot", outlook, humidity, "false", None, None)
    days = {2: [row(1, at(2, 1), "sunny"), row(1, at(2, 5), "overcast"), row(2, at(2, 1), "overcast"), row(3, at(2, 1), None)],
            3: [row(1, at(3, 1), "overcast"), row(2, at(3, 1), "fog"), row(2, at(3, 1), "fog")],
            5: [row(2, at(5, 1), "overcast"), row(1, at(5, 1), None)]}
    frame = lambda rows: spark.createDataFrame(rows, observations.OBS_SCHEMA)
    changes = lambda table: sorted(map(tuple, prediction_changes.read_changes(spark, table).collect()))
    whole, daily = str(tmp_path / "whole"), str(tmp_path / "daily")
    prediction_changes.publish_changes(frame(sum(days.values(), [])), model, whole)
    prediction_changes.publish_changes(frame(days[2]), model, daily)
    for day in (3, 5, 3, 5):  # running a day again changes nothing
        prediction_changes.publish_changes(frame(days[day]), model, daily, since=dt.date(2026, 3, day))
    assert changes(daily) == changes(whole)
    assert [(r[0], r[1].day, r[2], r[3]) for r in changes(whole)] == [
        (1, 2, None, "yes"), (1, 5, "yes", None), (2, 2, None, "yes"), (2, 3, "yes", None), (2, 5, None, "yes")]

"""Physical plans of the scoring and report jobs stay in the JVM and scan only what they need."""

from tablelearn.plans import observations, play_models

PYTHON_OR_RDD = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "ExistingRDD")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plans_have_no_python_or_rdd(spark, sf0001):
    for job in (play_models.decision_tree, play_models.random_forest, play_models.batch_score):
        p = plan(job(spark, sf0001))
        assert not any(n in p for n in PYTHON_OR_RDD), p


def test_dedup_limits_before_the_shuffle_and_prunes_remarks(spark, sf0001):
    p = plan(observations.index_categories(spark, sf0001))
    assert "WindowGroupLimit" in p
    assert "remarks" not in p


def test_split_filter_runs_before_the_shuffle(spark, sf0001):
    p = plan(observations.accuracy(spark, sf0001))
    below_exchange = p.split("Exchange")[-1]
    assert "md5" in below_exchange


def test_scoring_pass_reads_the_written_model_rows_with_the_side_filter_pushed(spark, sf0001):
    p = plan(play_models.decision_tree(spark, sf0001))
    assert "Exchange" not in p
    assert "PushedFilters: [IsNotNull(side), EqualTo(side,test)]" in p


def test_dates_are_utc_whatever_the_session_time_zone(spark, sf0001):
    from tablelearn.plans import streams

    def run():
        a = sorted(tuple(r) for r in observations.vocabulary_drift_by_month(spark, sf0001).collect())
        b = sorted(tuple(r) for r in streams.stream_label_share_weekly(spark, sf0001).collect())
        return a, b

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

"""How well monthly retraining of the play tree would have served, and which features go with play at all."""

from __future__ import annotations

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions import weather as W
from tablelearn.operators import learners as L
from tablelearn.operators import metrics as M
from tablelearn.operators.weather_rows import model_rows
from tablelearn.plans.observations import feed


def known_before(counts: list, month) -> dict[str, list[str]]:
    """Vocabularies from the months before `month`; allowed values not seen by then come last."""
    seen = {c: Counter({v: 0 for v in W.ALLOWED[c]}) for c in W.COLUMNS}
    for r in counts:
        if r["month"] < month:
            for c in W.COLUMNS:
                seen[c][r[c]] += r[L.WEIGHT]
    return {c: sorted(n, key=lambda v, n=n: (-n[v], v)) for c, n in seen.items()}


def play_model_backtest(spark: SparkSession, folder: str, parallelism: int = 4) -> DataFrame:
    """(month, n_train, n_test, accuracy, baseline): each month predicted by the tree of all earlier ones.

    The feed is collapsed once to counts per month and value combination, at most
    72 rows a month, on which the tree is exactly that of the rows. Nothing about
    a month or later ones reaches the model that predicts it.
    """
    rows = model_rows(feed(spark, folder), need_time=True).withColumn("month", F.trunc(W.utc_date("observed_at"), "MM"))
    counts = L.compress(rows, W.COLUMNS, extra_group=["month"]).collect()
    combos = spark.createDataFrame(counts, f"month date, {', '.join(f'{c} string' for c in W.COLUMNS)}, {L.WEIGHT} double").coalesce(1)

    def predicted(month):
        train = combos.where(F.col("month") < F.lit(month)).groupBy(*W.COLUMNS).agg(F.sum(L.WEIGHT).alias(L.WEIGHT))
        model = L.fit_category_classifier(train, L.decision_tree(), W.FEATURES, W.LABEL, vocab=known_before(counts, month), weight=L.WEIGHT)
        test = combos.where(F.col("month") == F.lit(month))
        result = M.accuracy(model.score(test), W.LABEL, "outputLabel", weight=L.WEIGHT).first()
        fitted = {v: sum(r[L.WEIGHT] for r in counts if r["month"] < month and r[W.LABEL] == v) for v in W.ALLOWED[W.LABEL]}
        usual = "yes" if fitted["yes"] > fitted["no"] else "no"
        hits = sum(r[L.WEIGHT] for r in counts if r["month"] == month and r[W.LABEL] == usual)
        return month, int(sum(fitted.values())), int(result["n"]), result["accuracy"], hits / result["n"]

    months = sorted({r["month"] for r in counts})[1:]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(predicted, months))
    return spark.createDataFrame(results, "month date, n_train bigint, n_test bigint, accuracy double, baseline double")


def chi_squared_tail(x: float, dof: int) -> float:
    """Probability that a chi-squared variable is at least x, for one or two degrees of freedom (none: 1)."""
    return {0: 1.0, 1: math.erfc(math.sqrt(x / 2)), 2: math.exp(-x / 2)}[dof]


def feature_label_association(spark: SparkSession, folder: str) -> DataFrame:
    """(feature, n, chi2, dof, p_value, cramers_v): Pearson's test of each weather feature against play.

    Play has two values and a feature at most three, so there are at most two
    degrees of freedom.
    """
    counts = L.compress(model_rows(feed(spark, folder)), W.COLUMNS).collect()
    n = sum(r[L.WEIGHT] for r in counts)
    results = []
    for f in W.FEATURES:
        pairs, values, plays = Counter(), Counter(), Counter()
        for r in counts:
            pairs[r[f], r[W.LABEL]] += r[L.WEIGHT]
            values[r[f]] += r[L.WEIGHT]
            plays[r[W.LABEL]] += r[L.WEIGHT]
        chi2 = sum((pairs[v, p] - values[v] * plays[p] / n) ** 2 / (values[v] * plays[p] / n) for v in values for p in plays)
        least = min(len(values), len(plays)) - 1
        dof = (len(values) - 1) * (len(plays) - 1) if least > 0 else 0
        chi2 = chi2 if dof else 0.0
        results.append((f, int(n), float(chi2), dof, chi_squared_tail(chi2, dof), min(1.0, math.sqrt(chi2 / (n * least))) if dof else None))
    return spark.createDataFrame(results, "feature string, n bigint, chi2 double, dof int, p_value double, cramers_v double")

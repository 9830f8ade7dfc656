"""Models that predict play from the four weather categories, over weather_obs.

Every job shares one preparation: the model rows (latest delivery per obs_id
with five valid values, in clean form), split by the keyed md5 bucket, then
collapsed into (side, temperature, outlook, humidity, windy, play) -> weight.
That collapsed table has at most 2 x 36 x 2 rows whatever the feed size; it
is built in one map-side-combined aggregation, kept in memory for the few
fits and evaluations that follow, and released when the job returns.
Vocabularies are learned from all model rows, the most frequent value first.
Jobs that must report per-row results score the raw test rows with the
fitted PipelineModel, a narrow JVM-side projection with no shuffle.
"""

from __future__ import annotations

import logging
import math
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions import weather as W
from tablelearn.operators import encode
from tablelearn.operators import learners as L
from tablelearn.operators import metrics as M
from tablelearn.operators.weather_rows import current_observations, model_rows, with_clean, with_split
from tablelearn.plans.observations import feed
from tablelearn.sources import models as persist
from tablelearn.sources.workspace import materialize, new_folder

log = logging.getLogger(__name__)

FEATURES = W.FEATURES
LABEL = W.LABEL
WEIGHT = L.WEIGHT
ROWS_PER_TASK = 500_000  # training rows that one task of a forest's fit holds


@dataclass
class PlayData:
    rows: DataFrame  # model rows with bucket and side
    combos: DataFrame  # (side, features, play, weight), cached
    vocab: dict

    def train_combos(self) -> DataFrame:
        return self.combos.where(F.col("side") == "train")

    def test_combos(self) -> DataFrame:
        return self.combos.where(F.col("side") == "test")

    def train_rows(self) -> DataFrame:
        return self.rows.where(F.col("side") == "train")

    def test_rows(self) -> DataFrame:
        return self.rows.where(F.col("side") == "test")


@contextmanager
def play_data(spark: SparkSession, folder: str, extra_group: tuple = (), reuse_rows: bool = False):
    """Model rows of the feed, split, collapsed and encoded.

    With `reuse_rows`, for jobs that pass over the model rows again to score
    them row by row, the narrow model rows are written once as a Parquet
    table in the shared checkpoint folder: the second pass then reads that
    table (pruned, filter pushed down) instead of scanning and deduplicating
    the whole feed again, and the lineage stops there if an executor is lost.
    """
    rows = with_split(model_rows(feed(spark, folder)))
    if reuse_rows:
        rows = materialize(rows, "model-rows")
    with prepared(rows, extra_group) as data:
        yield data


@contextmanager
def prepared(rows: DataFrame, extra_group: tuple = ()):
    """Collapse split model rows (with a `side` column) and learn vocabularies."""
    for name, col in extra_group:
        rows = rows.withColumn(name, col)
    combos = L.compress(rows, W.COLUMNS, extra_group=["side"] + [n for n, _ in extra_group]).cache()
    try:
        vocab = encode.learn_vocabularies(combos, W.COLUMNS, weight=WEIGHT)
        yield PlayData(rows, combos, vocab)
    finally:
        combos.unpersist()


def fit(data: PlayData, estimator) -> L.CategoryModel:
    """Fit on the training side: compressed rows when exact, raw rows otherwise."""
    if L.compressible(estimator):
        return L.fit_category_classifier(data.train_combos(), estimator, FEATURES, LABEL, vocab=data.vocab, weight=WEIGHT)
    with raw_training_rows(data) as rows:
        return L.fit_category_classifier(rows, estimator, FEATURES, LABEL, vocab=data.vocab)


@contextmanager
def raw_training_rows(data: PlayData):
    """The narrow training rows, persisted while row-level learners pass over them several times.

    A forest holds over 150 bytes for each of them, but as a table they take so few
    that Spark would read any number of them in a task per core. So they are dealt
    over as many tasks as their number asks for.
    """
    rows = data.train_rows().select(*W.COLUMNS)
    n = data.train_combos().agg(F.sum(WEIGHT)).first()[0] or 0
    if n > ROWS_PER_TASK:
        rows = rows.repartition(max(math.ceil(n / ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism))
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def fit_all(data: PlayData, estimators: dict, parallelism: int = 4) -> dict:
    """Fit several estimators concurrently, as MLlib's tuning does with `parallelism`.

    Small fits are bound by job scheduling latency, so running them side by
    side shortens the whole; the forest's raw rows are persisted once for all.
    """
    with raw_training_rows(data) as rows:
        def one(est):
            if L.compressible(est):
                return fit(data, est)
            return L.fit_category_classifier(rows, est, FEATURES, LABEL, vocab=data.vocab)

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            futures = {name: pool.submit(one, est) for name, est in estimators.items()}
            return {name: f.result() for name, f in futures.items()}


def weighted_accuracy(model: L.CategoryModel, combos: DataFrame) -> DataFrame:
    scored = model.score(combos)
    return M.accuracy(scored, LABEL, "outputLabel", weight=WEIGHT)


def _predictions(model: L.CategoryModel, rows: DataFrame, with_p_yes: bool = False) -> DataFrame:
    scored = model.score(rows.select("obs_id", *W.COLUMNS))
    cols = ["obs_id", LABEL, F.col("outputLabel").alias("prediction")]
    if with_p_yes:
        cols.append(model.p_of("yes").alias("p_yes"))
    return scored.select(*cols)


# ---------------------------------------------------------------- the four classifiers

def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Gini tree (depth <= 5) fitted on training rows; obs_id, play, prediction for test rows."""
    with play_data(spark, folder, reuse_rows=True) as data:
        model = fit(data, L.decision_tree())
        return _predictions(model, data.test_rows())


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Ten bagged trees (seed 42); obs_id, play, prediction, p_yes for test rows."""
    with play_data(spark, folder, reuse_rows=True) as data:
        model = fit(data, L.random_forest())
        return _predictions(model, data.test_rows(), with_p_yes=True)


def gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Five logistic-loss boosting rounds; obs_id, play, prediction for test rows."""
    with play_data(spark, folder, reuse_rows=True) as data:
        model = fit(data, L.gradient_boosting())
        return _predictions(model, data.test_rows())


def naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes over category codes; obs_id, play, prediction, p_yes."""
    with play_data(spark, folder, reuse_rows=True) as data:
        model = fit(data, L.naive_bayes())
        return _predictions(model, data.test_rows(), with_p_yes=True)


def naive_bayes_class_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per training class: row count and the summed code of each feature."""
    with play_data(spark, folder) as data:
        t = data.train_combos()
        w = F.col(WEIGHT)
        aggs = [F.sum(w).cast("bigint").alias("n")]
        aggs += [F.sum(encode.code_of(data.vocab[f], f) * w).alias(f"s_{f}") for f in FEATURES]
        stats = t.groupBy(LABEL).agg(*aggs)
        return spark.createDataFrame(stats.collect(), stats.schema)  # a row per class, taken while the rows are cached


# ---------------------------------------------------------------- pipelines, scoring, persistence

def staged_fit(spark: SparkSession, folder: str) -> DataFrame:
    """All stages (encoders included) fitted on training rows only; test rows scored without play."""
    with play_data(spark, folder, reuse_rows=True) as data:
        t = data.train_combos()
        model = L.fit_category_classifier(t, L.decision_tree(), FEATURES, LABEL, weight=WEIGHT)
        # The truth rides along under another name, so the chain scores rows without a label.
        test = data.test_rows().select("obs_id", *FEATURES, F.col(LABEL).alias("_truth"))
        return model.score(test).select("obs_id", F.col("_truth").alias(LABEL), F.col("outputLabel").alias("output_label"))


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Every current row with usable features, scored by the tree: prediction and p_yes.

    The current rows are written once and serve both the fit (their model
    rows) and the scoring, so the feed is deduplicated once.
    """
    current = materialize(current_observations(feed(spark, folder)), "current-rows")
    with prepared(with_split(model_rows_of(current))) as data:
        model = fit(data, L.decision_tree())
    scored = model.score(scorable_of(current).select("obs_id", *FEATURES))
    return scored.select("obs_id", F.col("outputLabel").alias("prediction"), model.p_of("yes").alias("p_yes"))


def model_rows_of(current: DataFrame) -> DataFrame:
    """Model rows from already-deduplicated current rows."""
    return with_clean(current.where(W.all_valid()))


def scorable_of(current: DataFrame) -> DataFrame:
    """Rows with four valid features from already-deduplicated current rows."""
    return with_clean(current.where(W.all_valid(FEATURES)), FEATURES)


def fit_play_tree(spark: SparkSession, folder: str) -> L.CategoryModel:
    with play_data(spark, folder) as data:
        return fit(data, L.decision_tree())


def model_save(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Save the fitted tree with its encoders, reload it, and score unlabelled rows with both.

    Both models run in one narrow projection over the same rows, so the
    comparison needs no join; the current rows are written once for the fit
    and the scoring.
    """
    current = materialize(current_observations(feed(spark, folder)), "current-rows")
    with prepared(with_split(model_rows_of(current))) as data:
        model = fit(data, L.decision_tree())
    model_dir = model_dir or new_folder(spark, "play-tree-model")
    persist.save_model(model.model, model_dir)
    reloaded = persist.load_model(model_dir)
    rows = scorable_of(current).select("obs_id", *FEATURES)
    before = model.model.transform(rows).select(
        "obs_id", *FEATURES, F.col("outputLabel").alias("prediction_before"))
    return reloaded.transform(before).select(
        "obs_id", "prediction_before", F.col("outputLabel").alias("prediction_after"))


# ---------------------------------------------------------------- evaluation reports

def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """(play, prediction, n) for the tree on test rows, all four pairs."""
    with play_data(spark, folder) as data:
        model = fit(data, L.decision_tree())
        scored = model.score(data.test_combos()).select(LABEL, F.col("outputLabel").alias("prediction"), WEIGHT)
        counts = scored.groupBy(LABEL, "prediction").agg(F.sum(WEIGHT).cast("bigint").alias("n"))
        labels = data.vocab[LABEL]
        grid = spark.createDataFrame([(a, b) for a in sorted(labels, reverse=True) for b in sorted(labels, reverse=True)],
                                     f"{LABEL} string, prediction string")
        out = grid.join(F.broadcast(counts), [LABEL, "prediction"], "left").select(
            LABEL, "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
        return spark.createDataFrame(out.collect(), out.schema)


def station_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Tree accuracy per station on test rows (rows collapsed per station before scoring)."""
    with play_data(spark, folder, reuse_rows=True) as data:
        model = fit(data, L.decision_tree())
    test = data.test_rows()
    per_station = L.compress(test, W.COLUMNS, extra_group=["station_id"])
    scored = model.score(per_station)
    hit = F.when(F.col(LABEL) == F.col("outputLabel"), F.col(WEIGHT)).otherwise(0.0)
    return scored.groupBy("station_id").agg(
        F.sum(WEIGHT).cast("bigint").alias("n_test"), F.sum(hit).cast("bigint").alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_test"))


def classifier_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy of tree, forest, boosting and Bayes against the majority rate."""
    with play_data(spark, folder, reuse_rows=True) as data:
        models = fit_all(data, {"tree": L.decision_tree(), "forest": L.random_forest(),
                                "boosting": L.gradient_boosting(), "bayes": L.naive_bayes()})
        results = []
        for name, model in models.items():
            r = weighted_accuracy(model, data.test_combos()).first()
            results.append((name, int(r["n"]), r["accuracy"]))
        train = data.train_combos().groupBy(LABEL).agg(F.sum(WEIGHT).alias("n"))
        majority = train.orderBy(F.col("n").desc(), F.col(LABEL)).first()[LABEL]
        r = M.accuracy(data.test_combos().withColumn("_m", F.lit(majority)), LABEL, "_m", weight=WEIGHT).first()
        results.append(("majority", int(r["n"]), r["accuracy"]))
    return spark.createDataFrame(results, "model string, n_test bigint, accuracy double")


def feature_importance_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity-decrease importance of each feature in the ten-tree forest."""
    with play_data(spark, folder, reuse_rows=True) as data:
        model = fit(data, L.random_forest())
    imp = model.model.stages[-2].featureImportances.toArray()
    return spark.createDataFrame([(f, float(imp[i])) for i, f in enumerate(FEATURES)], "feature string, importance double")


def probability_calibration(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Forest p_yes against the observed 'yes' rate in ten probability bins."""
    with play_data(spark, folder, reuse_rows=True) as data:
        model = fit(data, L.random_forest())
        scored = model.score(data.test_combos()).select(LABEL, WEIGHT, model.p_of("yes").alias("p"))
        b = F.least(F.floor(F.col("p") * bins).cast("int"), F.lit(bins - 1))
        w = F.col(WEIGHT)
        out = scored.groupBy(b.alias("bin")).agg(
            F.sum(w).cast("bigint").alias("n"),
            (F.sum(F.col("p") * w) / F.sum(w)).alias("mean_p"),
            (F.sum(F.when(F.col(LABEL) == "yes", w).otherwise(0.0)) / F.sum(w)).alias("rate_yes"),
        )
        return spark.createDataFrame(out.collect(), out.schema)


def _grid(spark, data: PlayData, name: str, values, make) -> DataFrame:
    models = fit_all(data, {v: make(v) for v in values})
    rows = []
    for v in values:
        r = weighted_accuracy(models[v], data.test_combos()).first()
        rows.append((v, int(r["n"]), r["accuracy"]))
    return spark.createDataFrame(rows, f"{name} int, n_test bigint, accuracy double")


def tree_depth_grid(spark: SparkSession, folder: str, depths=(1, 2, 3, 4, 5, 8)) -> DataFrame:
    """Test accuracy of the play tree for each maximum depth."""
    with play_data(spark, folder) as data:
        return _grid(spark, data, "max_depth", depths, lambda d: L.decision_tree(max_depth=d))


def forest_size_curve(spark: SparkSession, folder: str, sizes=(1, 5, 10, 20)) -> DataFrame:
    """Test accuracy of the play forest as the number of trees grows."""
    with play_data(spark, folder, reuse_rows=True) as data:
        return _grid(spark, data, "num_trees", sizes, lambda n: L.random_forest(num_trees=n))


def cross_validated_tree(spark: SparkSession, folder: str, depths=(2, 3, 5), folds: int = 3) -> DataFrame:
    """Pick the tree depth by 3-fold cross-validation on training rows (fold = bucket mod 3).

    MLlib's CrossValidator runs on the collapsed rows with a weighted
    evaluator, which gives the row-level fold accuracies exactly. The best
    depth is refitted on all training rows and its test accuracy logged.
    """
    with play_data(spark, folder, extra_group=(("fold", (F.col("bucket") % folds).cast("int")),)) as data:
        prefix = PipelineModel(L.category_stages(data.vocab, FEATURES, LABEL))
        train = prefix.transform(data.train_combos())
        tree = L.decision_tree().setLabelCol("label").setFeaturesCol("features").setWeightCol(WEIGHT)
        grid = ParamGridBuilder().addGrid(tree.maxDepth, list(depths)).build()
        ev = MulticlassClassificationEvaluator(metricName="accuracy", labelCol="label", predictionCol="prediction", weightCol=WEIGHT)
        cv = CrossValidator(estimator=tree, estimatorParamMaps=grid, evaluator=ev, numFolds=folds, foldCol="fold", parallelism=len(depths), seed=42)
        cv_model = cv.fit(train)
        means = list(cv_model.avgMetrics)
        best = max(range(len(depths)), key=lambda i: (means[i], -depths[i]))
        test = prefix.transform(data.test_combos())
        log.info("cross-validated depth %s: test accuracy %s", depths[best], ev.evaluate(cv_model.bestModel.transform(test)))
    return spark.createDataFrame([(d, float(m), i == best) for i, (d, m) in enumerate(zip(depths, means))],
                                 "max_depth int, mean_accuracy double, chosen boolean")


def boosting_round_curve(spark: SparkSession, folder: str, rounds: int = 5) -> DataFrame:
    """Accuracy and log loss of the first r boosting rounds, r = 1..5, on test rows.

    The margin after r rounds is the weighted sum of the first r trees'
    outputs; each tree is applied as its own MLlib model in one projection.
    """
    with play_data(spark, folder) as data:
        model = fit(data, L.gradient_boosting(max_iter=rounds))
        gbt = model.model.stages[-2]
        prefix = PipelineModel(model.model.stages[:-2])
        scored = prefix.transform(data.test_combos())
        for i, tree in enumerate(gbt.trees):
            scored = tree.copy().setFeaturesCol("features").setPredictionCol(f"_t{i}").transform(scored)
        weights = gbt.treeWeights
        out = []
        for r in range(1, len(gbt.trees) + 1):
            margin = sum((F.col(f"_t{i}") * weights[i] for i in range(r)), F.lit(0.0))
            p1 = 1.0 / (1.0 + F.exp(-2.0 * margin))
            pred = F.when(margin > 0, 1.0).otherwise(0.0)
            p_true = F.when(F.col("label") == 1.0, p1).otherwise(1.0 - p1)
            out.append(F.struct(
                F.lit(r).alias("round"),
                (F.sum(F.when(pred == F.col("label"), F.col(WEIGHT)).otherwise(0.0)) / F.sum(WEIGHT)).alias("accuracy"),
                (F.sum(-F.ln(M.clipped(p_true)) * F.col(WEIGHT)) / F.sum(WEIGHT)).alias("log_loss"),
            ))
        res = scored.agg(*[o.alias(f"r{i}") for i, o in enumerate(out)])
        res = res.select(F.explode(F.array(*[F.col(f"r{i}") for i in range(len(out))])).alias("x")).select("x.*")
        return spark.createDataFrame(res.collect(), res.schema)


_SPLIT = re.compile(r"^(\s*)(If|Else) \(feature (\d+) (in|not in) \{([^}]*)\}\)")
_THRESHOLD = re.compile(r"^(\s*)(If|Else) \(feature (\d+) (<=|>) ([^)]+)\)")
_LEAF = re.compile(r"^(\s*)Predict: ([0-9.]+)")


def tree_rules(model: L.CategoryModel) -> list[tuple]:
    """(leaf, rule, prediction) for each leaf of the fitted tree, left to right.

    Leaves are numbered in the order MLlib numbers them for `leafCol`
    (pre-order, left branch first), so rules can be joined to leaf indices.
    """
    tree = model.model.stages[-2]
    names = model.features
    labels = model.labels
    path: list[str] = []
    rows = []
    for line in tree.toDebugString.splitlines()[1:]:
        m = _SPLIT.match(line)
        t = _THRESHOLD.match(line)
        if m or t:
            g = m or t
            level = len(g.group(1)) - 2  # the root split is indented by two spaces
            feat = names[int(g.group(3))]
            if m:
                codes = [int(float(c)) for c in m.group(5).split(",") if c.strip()]
                vals = ", ".join(model.vocab[feat][c] for c in codes)
                cond = f"{feat} {m.group(4)} {{{vals}}}"
            else:
                cond = f"{feat} {t.group(4)} {t.group(5)}"
            del path[level:]
            path.append(cond)
            continue
        m = _LEAF.match(line)
        if m:
            rows.append((len(rows), " AND ".join(path) or "always", labels[int(float(m.group(2)))]))
    return rows


def tree_structure_export(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted play tree as readable rules, one row per leaf."""
    model = fit_play_tree(spark, folder)
    return spark.createDataFrame(tree_rules(model), "leaf int, rule string, prediction string")


def tree_leaf_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per leaf of the play tree: its rule, training rows, share of 'yes' and prediction.

    MLlib tags each collapsed training row with its leaf (`leafCol`), so the
    profile is one small weighted aggregation.
    """
    with play_data(spark, folder) as data:
        model = fit(data, L.decision_tree())
        tree = model.model.stages[-2].copy().setLeafCol("leaf")
        prefix = PipelineModel(model.model.stages[:-2])
        tagged = tree.transform(prefix.transform(data.train_combos()))
        w = F.col(WEIGHT)
        counts = tagged.groupBy(F.col("leaf").cast("int").alias("leaf")).agg(
            F.sum(w).cast("bigint").alias("n_train"),
            (F.sum(F.when(F.col(LABEL) == "yes", w).otherwise(0.0)) / F.sum(w)).alias("share_yes"),
        ).collect()
    rules = spark.createDataFrame(tree_rules(model), "leaf int, rule string, prediction string")
    stats = spark.createDataFrame([tuple(r) for r in counts], "leaf int, n_train bigint, share_yes double")
    return rules.join(stats, "leaf", "left").select(
        "leaf", "rule", F.coalesce("n_train", F.lit(0)).alias("n_train"), "share_yes", "prediction")


def forest_tree_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per test observation: the forest's prediction, p_yes, and how many of its trees agree.

    Each tree of the fitted forest is applied as its own MLlib model inside
    one projection over the test rows; no Python and no shuffle beyond the
    current-row dedup.
    """
    with play_data(spark, folder, reuse_rows=True) as data:
        model = fit(data, L.random_forest())
    forest = model.model.stages[-2]
    prefix = PipelineModel(model.model.stages[:-2])
    scored = prefix.transform(data.test_rows().select("obs_id", *W.COLUMNS))
    scored = forest.copy().setPredictionCol("prediction").setProbabilityCol("probability").transform(scored)
    for i, tree in enumerate(forest.trees):
        scored = tree.copy().setFeaturesCol("features").setPredictionCol(f"_t{i}") \
            .setProbabilityCol(f"_tp{i}").setRawPredictionCol(f"_tr{i}").transform(scored)
    agree = sum((F.col(f"_t{i}") == F.col("prediction")).cast("int") for i in range(len(forest.trees)))
    labels = model.labels
    return scored.select(
        "obs_id", LABEL, encode.decode_checked(labels, "prediction").alias("prediction"),
        model.p_of("yes").alias("p_yes"), agree.alias("n_agree"), F.lit(len(forest.trees)).alias("n_trees"),
    )


def station_drift_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and Monday-starting UTC week of observed_at, over test rows with a time:
    rows, share of 'yes' and the tree's accuracy, to find stations drifting from the model.

    Test rows are collapsed to (station, week, features, play) counts before
    scoring, so the model runs on a table bounded by stations x weeks x 72.
    """
    with play_data(spark, folder, reuse_rows=True) as data:
        model = fit(data, L.decision_tree())
    test = data.test_rows().where(F.col("observed_at").isNotNull()).withColumn(
        "week_start", W.week_start(W.utc_date("observed_at")))
    grouped = L.compress(test, W.COLUMNS, extra_group=["station_id", "week_start"])
    scored = model.score(grouped)
    w = F.col(WEIGHT)
    return scored.groupBy("station_id", "week_start").agg(
        F.sum(w).cast("bigint").alias("n_test"),
        (F.sum(F.when(F.col(LABEL) == "yes", w).otherwise(0.0)) / F.sum(w)).alias("share_yes"),
        (F.sum(F.when(F.col(LABEL) == F.col("outputLabel"), w).otherwise(0.0)) / F.sum(w)).alias("accuracy"),
    )


def naive_bayes_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted naive Bayes model as a table: per class, its log prior, and per feature the
    log-probability the class gives one unit of that feature's code (smoothing 1)."""
    with play_data(spark, folder) as data:
        model = fit(data, L.naive_bayes())
    nb = model.model.stages[-2]
    pi, theta = nb.pi.toArray(), nb.theta.toArray()
    rows = [(cls, f, float(pi[c]), float(theta[c][j]))
            for c, cls in enumerate(model.labels) for j, f in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "play string, feature string, log_prior double, log_theta double")

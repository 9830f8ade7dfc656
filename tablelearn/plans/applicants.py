"""Numeric models and profiles over the applicants table.

Model rows are applicants whose salary, age and label are all present and
not NaN; outliers are kept. The keyed md5 bucket of applicant_id splits
them 70/30. The linear models are fitted on rows (no collapsing: their
standardisation uses a sample deviation that row weights would change).
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions import split as S
from tablelearn.operators import encode, prepare
from tablelearn.operators import learners as L
from tablelearn.operators import metrics as M
from tablelearn.sources.files import read_table, write_table
from tablelearn.sources.workspace import new_folder

log = logging.getLogger(__name__)

TABLE = "applicants"
FEATURES = ("salary", "age")
LABEL = "label"
NUMERIC = FEATURES + (LABEL,)


# The declared applicant schema.
SCHEMA = "applicant_id BIGINT, submitted_at TIMESTAMP, salary DOUBLE, age DOUBLE, label DOUBLE"


def applicants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE, SCHEMA)


def usable(col: str):
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def model_rows(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in NUMERIC:
        cond = cond & usable(c)
    return df.where(cond)


def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    b = S.bucket(S.key_text("applicant_id"))
    return df.where(b < S.TRAIN_BELOW), df.where(b >= S.TRAIN_BELOW)


def rejection_reason():
    expr = None
    for c in reversed(NUMERIC):
        branch = F.when(F.col(c).isNull(), F.lit(f"{c}_null")).when(F.isnan(F.col(c)), F.lit(f"{c}_nan"))
        expr = branch if expr is None else branch.otherwise(expr)
    return expr


# ---------------------------------------------------------------- examples

def to_labeled(df: DataFrame, features=FEATURES, label: str = LABEL, keep=("applicant_id",)) -> DataFrame:
    """(keep..., label, features vector) from numeric columns, built in the JVM."""
    return prepare.to_labeled(df, features, label, keep=keep)


def labeled_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """applicant_id, label, features = [salary, age] for every usable applicant."""
    return to_labeled(model_rows(applicants(spark, folder))).select(
        "applicant_id", "label", encode.to_array("features").alias("features"))


# ---------------------------------------------------------------- logistic regression

def fit_logistic(train: DataFrame, **kw):
    return L.fit_numeric(train, L.logistic_regression(**kw), FEATURES, LABEL)


def _logistic_scored(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(
        "applicant_id", LABEL, vector_to_array("probability")[1].alias("probability"), "prediction")


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net logistic regression fitted on training applicants; test rows scored."""
    train, test = split(model_rows(applicants(spark, folder)))
    return _logistic_scored(fit_logistic(train), test)


def salary_logistic_app(spark: SparkSession, folder: str, show: int = 20) -> DataFrame:
    """The whole numeric classification app: reject unusable rows, split, fit, score, show."""
    raw = applicants(spark, folder)
    train, test = split(model_rows(raw))
    scored = _logistic_scored(fit_logistic(train), test)
    for r in scored.orderBy("applicant_id").limit(show).collect():
        log.info("scored %s", r.asDict())
    return scored


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """n_train, intercept and the salary and age weights on the input scale."""
    train, _ = split(model_rows(applicants(spark, folder)))
    lr = fit_logistic(train).stages[-1]
    w = lr.coefficients.toArray()
    n = train.count()
    return train.sparkSession.createDataFrame(
        [(int(n), float(lr.intercept), float(w[0]), float(w[1]))],
        "n_train bigint, intercept double, w_salary double, w_age double")


def logistic_objective_history(spark: SparkSession, folder: str) -> DataFrame:
    """Objective value after each iteration of the logistic fit."""
    train, _ = split(model_rows(applicants(spark, folder)))
    history = fit_logistic(train).stages[-1].summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, objective double")


def logistic_reg_grid(spark: SparkSession, folder: str, regs=(0.3, 0.1, 0.01, 0.001), parallelism: int = 4) -> DataFrame:
    """Test accuracy and count of non-zero weights for each regularisation strength.

    The narrow training and test rows are persisted once and the fits run
    side by side, as MLlib's tuning does with `parallelism`.
    """
    train, test = split(model_rows(applicants(spark, folder)))
    train = train.select(*FEATURES, LABEL).persist()
    test = test.select(*FEATURES, LABEL).persist()

    def one(reg):
        model = fit_logistic(train, reg=reg)
        r = M.accuracy(model.transform(test), LABEL, "prediction").first()
        nz = int(sum(1 for v in model.stages[-1].coefficients.toArray() if v != 0.0))
        return (float(reg), int(r["n"]), r["accuracy"], nz)

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            rows = list(pool.map(one, regs))
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(rows, "reg_param double, n_test bigint, accuracy double, n_nonzero int")


def logistic_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC area of the logistic probabilities on test applicants."""
    train, test = split(model_rows(applicants(spark, folder)))
    scored = fit_logistic(train).transform(test).select(
        LABEL, vector_to_array("probability")[1].alias("p"))
    counts = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("pos")).first()
    n, pos = int(counts["n"]), int(counts["pos"] or 0)
    auc = M.binary_auc(scored, "p", LABEL) if 0 < pos < n else None
    return spark.createDataFrame([(n, pos, auc)], "n_test bigint, n_pos bigint, auc double")


# ---------------------------------------------------------------- least squares

def fit_linear(train: DataFrame, features=FEATURES, **kw):
    return L.fit_numeric(train, L.linear_regression(**kw), features, LABEL)


def linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net least squares of label on salary and age; test rows predicted."""
    train, test = split(model_rows(applicants(spark, folder)))
    return fit_linear(train).transform(test).select("applicant_id", LABEL, "prediction")


def salary_linear_app(spark: SparkSession, folder: str) -> DataFrame:
    """The whole regression app: fit, predict the holdout, log rmse, mae and r2."""
    train, test = split(model_rows(applicants(spark, folder)))
    scored = fit_linear(train).transform(test).select("applicant_id", LABEL, "prediction")
    log.info("holdout error %s", M.regression_error(scored, LABEL, "prediction").first().asDict())
    return scored


def linear_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """n_train, coefficient and intercept of the least-squares fit on salary alone."""
    train, _ = split(model_rows(applicants(spark, folder)))
    model = fit_linear(train, features=("salary",)).stages[-1]
    n = model.summary.numInstances
    return spark.createDataFrame([(int(n), float(model.coefficients[0]), float(model.intercept))],
                                 "n_train bigint, coefficient double, intercept double")


def regression_error(spark: SparkSession, folder: str) -> DataFrame:
    """rmse, mae and r2 on test applicants of predicting the training mean label."""
    train, test = split(model_rows(applicants(spark, folder)))
    mean = train.agg(F.avg(LABEL)).scalar()
    return M.regression_error(test.select(LABEL, mean.alias("prediction")), LABEL, "prediction")


# ---------------------------------------------------------------- profiles

def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of salary, age and label."""
    return M.correlation_long(model_rows(applicants(spark, folder)), NUMERIC)


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric column: rows, nulls, NaNs and summary statistics of the rest, one pass."""
    df = applicants(spark, folder)
    one = F.lit(1)
    aggs = [F.count(one).alias("n_rows")]
    for c in NUMERIC:
        x = F.col(c)
        ok = usable(c)
        v = F.when(ok, x)
        aggs += [
            F.count(F.when(x.isNull(), one)).alias(f"{c}__null"),
            F.count(F.when(x.isNotNull() & F.isnan(x), one)).alias(f"{c}__nan"),
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__sd"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.count(F.when(ok & (x <= 0), one)).alias(f"{c}__nonpos"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"), F.col("n_rows"), F.col(f"{c}__null").alias("n_null"),
            F.col(f"{c}__nan").alias("n_nan"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
            F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("stddev"),
            F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
            F.col(f"{c}__nonpos").alias("n_nonpositive"),
        )
        for c in NUMERIC
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def salary_quantiles_approx(spark: SparkSession, folder: str, rel_error: float = 0.0001) -> DataFrame:
    """Approximate quantiles of salary and age (Greenwald-Khanna sketch, one pass)."""
    df = applicants(spark, folder)
    acc = int(round(1.0 / rel_error))
    aggs = [F.percentile_approx(F.when(usable(c), F.col(c)), list(QUANTILES), acc).alias(c) for c in FEATURES]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column"), F.lit(q).alias("q"), F.col(c)[i].alias("value"))
        for c in FEATURES for i, q in enumerate(QUANTILES)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ---------------------------------------------------------------- quarantine

def rejected_applicants(df: DataFrame) -> DataFrame:
    return df.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def applicant_invalid_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write unusable applicants with the first reason to a quarantine table; return (id, reason)."""
    out = out or new_folder(spark, "applicant-quarantine")
    write_table(rejected_applicants(applicants(spark, folder)), out)
    return spark.read.parquet(out).select("applicant_id", "reason")


THRESHOLDS = tuple(round(0.1 * i, 1) for i in range(1, 10))


def logistic_threshold_curve(spark: SparkSession, folder: str, thresholds=THRESHOLDS) -> DataFrame:
    """Precision, recall and accuracy of the logistic model on test applicants per threshold.

    Every threshold's confusion counts come from one conditional-sum
    aggregation over the scored test rows. Precision is null when nothing is
    predicted positive, recall when the test side has no positive label.
    """
    train, test = split(model_rows(applicants(spark, folder)))
    scored = fit_logistic(train).transform(test).select(LABEL, vector_to_array("probability")[1].alias("p"))
    pos = F.col(LABEL) == 1.0
    aggs = [F.count(F.lit(1)).alias("n_test")]
    for i, t in enumerate(thresholds):
        pred = F.col("p") > t
        aggs += [
            F.count(F.when(pred & pos, 1)).alias(f"tp{i}"),
            F.count(F.when(pred & ~pos, 1)).alias(f"fp{i}"),
            F.count(F.when(~pred & pos, 1)).alias(f"fn{i}"),
        ]
    wide = scored.agg(*aggs)
    rows = []
    for i, t in enumerate(thresholds):
        tp, fp, fn = F.col(f"tp{i}"), F.col(f"fp{i}"), F.col(f"fn{i}")
        rows.append(F.struct(
            F.lit(float(t)).alias("threshold"), F.col("n_test"),
            F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
            F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
            F.when(F.col("n_test") > 0, (F.col("n_test") - fp - fn) / F.col("n_test")).alias("accuracy"),
        ))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")

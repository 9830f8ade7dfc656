"""Evaluation metrics as one-row (or small) DataFrames.

Each metric is one aggregation, so it is computed with partial
(map-side) aggregation and a single tiny shuffle, whatever the table size.
Empty inputs give n = 0 and null metrics rather than NaN or an error.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EPS = 1e-15


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _w(weight: str | None) -> Column:
    return F.lit(1.0) if weight is None else F.col(weight)


def accuracy(scored: DataFrame, label="label", prediction="prediction", weight: str | None = None) -> DataFrame:
    """(n, accuracy): share of rows whose prediction equals the label."""
    w = _w(weight)
    hit = F.when(_col(label) == _col(prediction), w).otherwise(F.lit(0.0))
    n = F.sum(w)
    return scored.agg(
        F.coalesce(n, F.lit(0.0)).cast("bigint").alias("n"),
        F.when(n > 0, F.sum(hit) / n).alias("accuracy"),
    )


def clipped(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(EPS)), F.lit(1.0 - EPS))


def log_loss(scored: DataFrame, p_true: str | Column, weight: str | None = None) -> DataFrame:
    """(n, log_loss): mean of -ln p(true class), p clipped to [1e-15, 1 - 1e-15]."""
    w = _w(weight)
    n = F.sum(w)
    return scored.agg(
        F.coalesce(n, F.lit(0.0)).cast("bigint").alias("n"),
        F.when(n > 0, F.sum(-F.ln(clipped(_col(p_true))) * w) / n).alias("log_loss"),
    )


def regression_error(scored: DataFrame, label="label", prediction="prediction") -> DataFrame:
    """(n, rmse, mae, r2) in one pass: r2 from the sums of y, y^2 and squared errors."""
    y, p = _col(label), _col(prediction)
    err = y - p
    s = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.sum(F.abs(err)).alias("sae"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
    )
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    return s.select(
        F.col("n"),
        F.when(F.col("n") > 0, F.sqrt(F.col("sse") / F.col("n"))).alias("rmse"),
        F.when(F.col("n") > 0, F.col("sae") / F.col("n")).alias("mae"),
        F.when((F.col("n") > 0) & (sst > 0), 1.0 - F.col("sse") / sst).alias("r2"),
    )


def moment_columns(cols) -> list[Column]:
    """Population variances v<i> and co-variances c<i>_<j> of the columns, as aggregate columns.

    Spark's central-moment aggregates are mergeable and numerically stable,
    and they skip nulls, so wrapping a column in `when(valid, x)` restricts it.
    """
    x = [_col(c).cast("double") for c in cols]
    d = len(x)
    aggs = [F.var_pop(x[i]).alias(f"v{i}") for i in range(d)]
    for i in range(d):
        for j in range(i + 1, d):
            aggs.append(F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}"))
    return aggs


def correlation_from_moments(moments: DataFrame, d: int, names) -> DataFrame:
    """(col_a, col_b, corr) for every ordered pair, from a one-row table of `moment_columns`.

    A constant column gives NaN off the diagonal; the diagonal is 1.
    """
    names = list(names)
    entries = []
    for i in range(d):
        for j in range(d):
            if i == j:
                c = F.lit(1.0)
            else:
                a, b = min(i, j), max(i, j)
                va, vb, cab = F.col(f"v{a}"), F.col(f"v{b}"), F.col(f"c{a}_{b}")
                r = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cab / F.sqrt(va * vb)))
                c = F.when((va > 0) & (vb > 0), r).otherwise(F.lit(float("nan")))
            entries.append(F.struct(F.lit(names[i]).alias("col_a"), F.lit(names[j]).alias("col_b"), c.alias("corr")))
    return moments.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def correlation_long(df: DataFrame, cols, names=None) -> DataFrame:
    """Pearson correlation of every ordered pair of columns as (col_a, col_b, corr).

    One pass of moments (partially aggregated per partition), then d*d rows
    built from that one aggregate row.
    """
    cols = list(cols)
    names = list(names) if names is not None else cols
    return correlation_from_moments(df.agg(*moment_columns(cols)), len(cols), names)


def binary_auc(scored: DataFrame, score: str, label: str) -> float:
    """Exact area under the ROC curve (ties count one half), distributed.

    MLlib sorts the distinct scores across the cluster; numBins=0 turns off
    its down-sampling so the area is exact.
    """
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return ev.evaluate(scored)


def confusion(scored: DataFrame, truth: str, predicted: str, classes) -> DataFrame:
    """Counts for every (truth, predicted) pair of classes, zero counts included."""
    spark: SparkSession = scored.sparkSession
    classes = list(classes)
    counts = scored.groupBy(F.col(truth).alias("_t"), F.col(predicted).alias("_p")).count()
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], f"{truth} string, {predicted} string")
    return grid.join(
        F.broadcast(counts), (grid[truth] == counts["_t"]) & (grid[predicted] == counts["_p"]), "left"
    ).select(grid[truth], grid[predicted], F.coalesce(counts["count"], F.lit(0)).cast("bigint").alias("n"))


def correlation(df: DataFrame, cols) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, as (col_a, col_b, corr)."""
    return correlation_long(df, cols)

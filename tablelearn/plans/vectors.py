"""Fixed-length vectors from dense or sparse rows (feature_vectors), and their correlations."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, ElementwiseProduct, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions import vectors as V
from tablelearn.operators import metrics as M
from tablelearn.sources import models as persist
from tablelearn.sources.files import VECTORS_SCHEMA, read_table
from tablelearn.sources.workspace import materialize, new_folder

log = logging.getLogger(__name__)

TABLE = "feature_vectors"
SIZE = 6


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE, VECTORS_SCHEMA)


def with_reason(df: DataFrame, size: int = SIZE) -> DataFrame:
    return df.withColumn("reason", V.invalid_reason(size))


def build_vectors(df: DataFrame, size: int = SIZE) -> DataFrame:
    """(vec_id, features) for the valid rows: dense lists as they are, sparse ones expanded."""
    ok = with_reason(df, size).where(F.col("reason").isNull())
    return ok.select("vec_id", V.uniform_vector(size).alias("features"))


def vector_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Uniform length-6 vectors of the valid feature_vectors rows."""
    return build_vectors(feature_vectors(spark, folder))


def vector_invalid_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left out of vector building, counted by the first failing check."""
    return with_reason(feature_vectors(spark, folder)).where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n"))


def vector_correlation_app(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 6 positions over valid vectors.

    One pass: the same aggregation counts the left-out rows (logged) and
    takes the moments of the valid vectors, whose positions are read only
    for valid rows. The d*d result is built from that single row.
    """
    df = with_reason(feature_vectors(spark, folder))
    valid = F.col("reason").isNull()
    vec = F.when(valid, V.uniform_vector(SIZE))
    row = df.agg(
        F.count(F.when(~valid, 1)).alias("left_out"),
        *M.moment_columns([vec[i] for i in range(SIZE)]),
    ).first()
    log.info("vector rows left out: %s", row["left_out"])
    moments = spark.createDataFrame([row]).drop("left_out")
    corr = M.correlation_from_moments(moments, SIZE, list(range(SIZE)))
    return corr.select(F.col("col_a").cast("int"), F.col("col_b").cast("int"), "corr")


def fit_components(vectors: DataFrame, k: int) -> PipelineModel:
    """Standardise `features` (vectors) and project them on their k directions of greatest variance, as `components`.

    Each direction's largest entry is made positive, so that refits agree.
    """
    scaled = Pipeline(stages=[
        StandardScaler(inputCol="features", outputCol="standard", withMean=True, withStd=True),
        PCA(k=k, inputCol="standard", outputCol="projected")]).fit(vectors)
    directions = scaled.stages[-1].pc.toArray()
    largest = directions[abs(directions).argmax(0), range(k)]
    signs = ElementwiseProduct(scalingVec=[1.0 if x >= 0 else -1.0 for x in largest], inputCol="projected", outputCol="components")
    return PipelineModel([*scaled.stages, signs])


def vector_principal_components(spark: SparkSession, folder: str, model_dir: str | None = None, k: int = 3) -> DataFrame:
    """Three uncorrelated components of the valid vectors (vec_id, pc1, pc2, pc3), as input for linear models.

    The fitted reduction is saved to `model_dir` (a new shared folder by default).
    Fewer than two vectors have no variance, and 0 in all components.
    """
    vectors = materialize(vector_columns(spark, folder), "vectors")
    names = [f"pc{i + 1}" for i in range(k)]
    if vectors.limit(2).count() < 2:
        return vectors.select("vec_id", *[F.lit(0.0).alias(c) for c in names])
    vectors = vectors.withColumn("features", array_to_vector("features"))
    model = fit_components(vectors, k)
    persist.save_model(model, model_dir or new_folder(spark, "vector-components"))
    components = model.transform(vectors).select("vec_id", vector_to_array("components").alias("c"))
    return components.select("vec_id", *[F.col("c")[i].alias(c) for i, c in enumerate(names)])

"""Publish only the play predictions that changed, one batch for each day of deliveries.

Replaying all batches in order gives every observation's current prediction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions import weather as W
from tablelearn.operators.dedupe import latest_per_key
from tablelearn.plans.observations import feed
from tablelearn.plans.streams import saved_play_tree
from tablelearn.sources import models as persist
from tablelearn.sources.workspace import new_folder
from tablelearn.streaming.jobs import score_valid_rows

DAY = "change_date"
SCHEMA = f"obs_id BIGINT, old_prediction STRING, new_prediction STRING, {DAY} DATE"


def read_changes(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(table).select("obs_id", DAY, "old_prediction", "new_prediction")


def publish_changes(deliveries: DataFrame, model: PipelineModel, table: str, since: dt.date | None = None) -> None:
    """Write the changes of every day in `deliveries`, or of those from `since` on.

    What was known before `since` is read from the table's earlier days, so a run
    needs only the deliveries from that day on, and a repeated run writes the same
    changes again. A day's state of an observation is its latest delivery so far;
    without four usable features it has no prediction.
    """
    rows = deliveries.select("obs_id", "ingested_at", W.utc_date("ingested_at").alias(DAY), *W.FEATURES)
    if since is not None:
        rows = rows.where(F.col(DAY) >= F.lit(since))
    states = score_valid_rows(model, latest_per_key(rows, [DAY, "obs_id"], "ingested_at")).select(
        "obs_id", DAY, F.col("prediction_text").alias("new_prediction"))
    if since is not None:
        earlier = read_changes(deliveries.sparkSession, table).where(F.col(DAY) < F.lit(since))
        states = states.unionByName(latest_per_key(earlier, "obs_id", DAY).drop("old_prediction"))
    before = F.lag("new_prediction").over(Window.partitionBy("obs_id").orderBy(DAY))
    changes = states.withColumn("old_prediction", before).where(~F.col("old_prediction").eqNullSafe(F.col("new_prediction")))
    if since is not None:
        changes = changes.where(F.col(DAY) >= F.lit(since))
    # Rebalancing gives each day few files, and splits a day that is large.
    (changes.hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY).parquet(table))


def prediction_change_feed(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The changes of every day in the feed, by a saved play tree."""
    table = table or new_folder(spark, "prediction-changes")
    publish_changes(feed(spark, folder), persist.load_model(saved_play_tree(spark, folder)), table)
    return read_changes(spark, table)

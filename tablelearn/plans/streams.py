"""The streaming jobs run once over a folder of tables, from a fresh checkpoint.

Each job streams the table's files, writes its sink under a new folder on
shared storage, and returns the sink's current contents. Run the functions
in `tablelearn.streaming.jobs` directly to keep a checkpoint across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.plans.play_models import fit_play_tree
from tablelearn.sources import models as persist
from tablelearn.sources.workspace import new_folder
from tablelearn.streaming import jobs as J
from tablelearn.streaming import outages


def _work(spark: SparkSession, label: str) -> tuple[str, str]:
    root = new_folder(spark, label)
    return f"{root}/table", f"{root}/checkpoint"


def observation_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The feed streamed into an append table, one row per distinct (obs_id, ingested_at)."""
    table, ck = _work(spark, "observation-stream")
    J.ingest_observations(spark, J.table_source(folder, "weather_obs"), table, ck)
    return spark.read.parquet(table)


def kpi_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """KPI line files streamed into a typed append table."""
    table, ck = _work(spark, "kpi-stream")
    J.ingest_kpi_lines(spark, J.table_source(folder, "kpi_lines"), table, ck)
    return spark.read.parquet(table)


def stream_station_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station daily counts of current observations and outcomes, corrections applied."""
    table, ck = _work(spark, "station-daily")
    J.station_daily_counts(spark, J.table_source(folder, "weather_obs"), table, ck)
    return J.read_station_daily_counts(spark, table)


def stream_label_share_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly share of 'yes' over labelled current observations."""
    table, ck = _work(spark, "label-share")
    J.label_share_weekly(spark, J.table_source(folder, "weather_obs"), table, ck)
    return J.read_label_share_weekly(spark, table)


def saved_play_tree(spark: SparkSession, folder: str) -> str:
    """Fit the play tree, save it to a new folder and return the folder."""
    model_dir = new_folder(spark, "play-tree-model")
    persist.save_model(fit_play_tree(spark, folder).model, model_dir)
    return model_dir


def stream_score_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One current prediction per observation from a saved tree, upserted by obs_id."""
    model_dir = saved_play_tree(spark, folder)
    table, ck = _work(spark, "stream-scores")
    J.score_observations(spark, model_dir, J.table_source(folder, "weather_obs"), table, ck)
    return J.read_scores(spark, table)


def stream_running_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station accuracy of a saved tree over labelled current observations."""
    model_dir = saved_play_tree(spark, folder)
    table, ck = _work(spark, "running-accuracy")
    J.running_accuracy(spark, model_dir, J.table_source(folder, "weather_obs"), table, ck)
    return J.read_running_accuracy(spark, table)


def stream_late_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-station counts by observed_at with a one-day watermark."""
    table, ck = _work(spark, "late-windows")
    J.late_window_counts(spark, J.table_source(folder, "weather_obs"), table, ck)
    return spark.read.parquet(table)


def station_outage_monitor(spark: SparkSession, folder: str, hours: int = 12) -> DataFrame:
    """Periods of more than `hours` between two successive observation times of a station."""
    rows, ck = _work(spark, "station-outages")
    table = new_folder(spark, "outages")
    outages.watch_outages(spark, J.table_source(folder, "weather_obs"), rows, table, ck, hours)
    length = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    return outages.read_outages(spark, table).withColumn("silent_hours", length / F.lit(float(outages.HOUR)))

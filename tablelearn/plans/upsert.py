"""Merge the observation feed into a current-state table, one ingestion day at a time.

The target is a batch table (see `sources.batch_table`). A run writes the days that
are over as one partition, named for the first of them, and the last day, which may
still go on, as its own; each holds its latest delivery per obs_id. The current
state is, per obs_id, the row with the greatest ingested_at over all partitions.

A run starts at the last applied day and writes it again, because more of it may
have arrived since: its partition is replaced. So the feed given to a run must hold the whole of that day.
Applying a day twice, one day per run, or many days in one run all give the same
table. Progress is a marker per run under `_progress`, written after the run's
data, so a stopped run resumes where it was. `fold_days` rewrites a table that
has gathered many runs as one partition.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions import weather as W
from tablelearn.operators.dedupe import latest_per_key
from tablelearn.sources import batch_table as BT
from tablelearn.sources.files import OBS_SCHEMA, read_table
from tablelearn.sources.workspace import new_folder

DAY = "ingest_day"


def last_applied(spark: SparkSession, table: str):
    """Date of the last applied batch, or None when nothing was applied."""
    try:
        return spark.read.parquet(f"{table}/_progress").agg(F.max("last_day")).first()[0]
    except AnalysisException:
        return None


def _mark(spark: SparkSession, table: str, last) -> None:
    spark.createDataFrame([(last,)], "last_day date").write.mode("overwrite").parquet(
        f"{table}/_progress/day={last.isoformat()}")


def apply_day_batches(spark: SparkSession, feed: DataFrame, table: str, max_days: int | None = None):
    """Apply the last applied day again and the later ones (all, or the next `max_days`); return the last day applied."""
    done = last_applied(spark, table)
    rows = feed.withColumn(DAY, W.utc_date("ingested_at"))
    if done is not None:
        rows = rows.where(F.col(DAY) >= F.lit(done))
    # The days are a calendar-bounded list; read only ingested_at to find them.
    found = sorted(r[0] for r in rows.select(DAY).distinct().collect())
    days = [d for d in found if d != done][:max_days]
    if not found:
        return done
    if max_days is not None:
        rows = rows.where(F.col(DAY).isin([*days, *([done] if done else [])]))
    last = days[-1] if days else done
    part = F.when(F.col(DAY) < F.lit(last), F.lit((done or days[0]).isoformat())).otherwise(F.lit(last.isoformat()))
    # Copies of a hot observation collapse in every task before the only shuffle. With two
    # partitions at most, each task writes two files at most, whatever number of days it holds.
    batch = latest_per_key(rows.withColumn(BT.BATCH, part).drop(DAY), [BT.BATCH, "obs_id"], "ingested_at")
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BT.BATCH).parquet(table))
    _mark(spark, table, last)
    return last


def fold_days(spark: SparkSession, table: str, out: str) -> None:
    """Write the table's current state to `out` as one partition; later runs can go on there."""
    BT.compact_latest(spark, table, out, "obs_id", "ingested_at", batch_id="folded")
    _mark(spark, out, last_applied(spark, table))


def current_state(spark: SparkSession, table: str) -> DataFrame:
    """One row per obs_id: the delivery with the greatest ingested_at, columns as delivered."""
    return BT.latest(spark, table, "obs_id", "ingested_at", OBS_SCHEMA).select(
        "obs_id", "station_id", "observed_at", "ingested_at", *W.COLUMNS, "remarks")


def observation_upsert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge every pending ingestion day of the feed into the target and return its state."""
    table = table or new_folder(spark, "observation-state")
    apply_day_batches(spark, read_table(spark, folder, "weather_obs", OBS_SCHEMA), table)
    return current_state(spark, table)

"""Periods in which a station sent nothing, corrected as late observations arrive.

The stream keeps each observation's current row in its checkpointed state and
in a table. After a run, the silent periods of that table are compared with the
published ones, and only the differences are published, as a new revision: a
new or shorter period, or a withdrawn one (without an end). No row is ever too late.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.sources import batch_table as BT
from tablelearn.sources.files import OBS_SCHEMA
from tablelearn.streaming.jobs import KEY, ORDER, keep_current, read_stream

HOUR = 3_600_000_000  # microseconds
ROWS_SCHEMA = "obs_id BIGINT, ingested_at TIMESTAMP, station_id BIGINT, observed_at TIMESTAMP"
OUTAGES_SCHEMA = "station_id BIGINT, silent_from TIMESTAMP, silent_until TIMESTAMP"


def silent_periods(current: DataFrame, hours: int) -> DataFrame:
    """(station_id, silent_from, silent_until) of successive observation times more than `hours` apart.

    Two times within one span of `hours` can't be that far apart, so a span's
    first and last time say all. They are combined before the shuffle: a station
    with a third of all rows reaches the window as a few rows a day.
    """
    width, at = hours * HOUR, F.unix_micros("observed_at")
    spans = (current.where(F.col("observed_at").isNotNull())
             .groupBy("station_id", (at - F.pmod(at, F.lit(width))).alias("span"))
             .agg(F.min(at).alias("first"), F.max(at).alias("last")))
    following = F.lead("first").over(Window.partitionBy("station_id").orderBy("span"))
    gaps = spans.select("station_id", "last", following.alias("next")).where(F.col("next") - F.col("last") > width)
    return gaps.select("station_id", F.timestamp_micros("last").alias("silent_from"), F.timestamp_micros("next").alias("silent_until"))


def _revisions(spark: SparkSession, table: str) -> DataFrame:
    schema = f"{OUTAGES_SCHEMA}, {BT.BATCH} INT"
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing published yet


def read_outages(spark: SparkSession, table: str) -> DataFrame:
    """The silent periods as last published."""
    last = _revisions(spark, table).groupBy("station_id", "silent_from").agg(F.max_by("silent_until", BT.BATCH).alias("silent_until"))
    return last.where(F.col("silent_until").isNotNull())


def publish_outages(spark: SparkSession, rows: str, table: str, hours: int) -> None:
    """Add a revision to `table` that makes it agree with the current rows stored at `rows`."""
    now = silent_periods(BT.latest(spark, rows, KEY, ORDER, ROWS_SCHEMA), hours)
    published = read_outages(spark, table).withColumnRenamed("silent_until", "published")
    changes = now.join(published, ["station_id", "silent_from"], "full_outer").where(
        ~F.col("silent_until").eqNullSafe(F.col("published"))).drop("published")
    revision = _revisions(spark, table).agg(F.coalesce(F.max(BT.BATCH) + 1, F.lit(0))).first()[0]
    BT.write_batch(changes, table, revision)


def watch_outages(spark: SparkSession, source: str, rows: str, table: str, checkpoint: str, hours: int = 12,
                  max_files: int | None = None) -> None:
    """Take in the observations that arrived since the last run and correct the published outages."""
    stream = read_stream(spark, source, OBS_SCHEMA, max_files)
    keep_current(stream, {c: F.col(c) for c in ("station_id", "observed_at")}, rows, checkpoint)
    publish_outages(spark, rows, table, hours)

"""The model rows of the weather feed, and its train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions import split as S
from tablelearn.functions import weather as W
from tablelearn.operators.dedupe import latest_per_key

OBS_COLUMNS = ("obs_id", "station_id", "observed_at", "ingested_at") + W.COLUMNS


def current_observations(obs: DataFrame, columns=OBS_COLUMNS) -> DataFrame:
    """Per obs_id, the delivery with the latest ingested_at (columns as delivered)."""
    return latest_per_key(obs.select(*columns), "obs_id", "ingested_at")


def with_clean(df: DataFrame, names=W.COLUMNS) -> DataFrame:
    """Replace the named category columns by their clean form."""
    return df.select(*[W.clean(c).alias(c) if c in names else F.col(c) for c in df.columns])


def model_rows(obs: DataFrame, require=W.COLUMNS, need_time: bool = False, columns=OBS_COLUMNS) -> DataFrame:
    """Current rows whose `require` columns are all valid, values in clean form."""
    cur = current_observations(obs, columns)
    cond = W.all_valid(require)
    if need_time:
        cond = cond & F.col("observed_at").isNotNull()
    return with_clean(cur.where(cond))


def with_split(df: DataFrame, key: str = "obs_id") -> DataFrame:
    """Add the keyed bucket and side ('train' when bucket < 7000)."""
    b = S.bucket(S.key_text(key))
    return df.withColumn("bucket", b).withColumn("side", S.side(F.col("bucket")))


def split_rows(df: DataFrame, key: str = "obs_id") -> tuple[DataFrame, DataFrame]:
    """(train, test) by the keyed bucket."""
    b = S.bucket(S.key_text(key))
    return df.where(b < S.TRAIN_BELOW), df.where(b >= S.TRAIN_BELOW)

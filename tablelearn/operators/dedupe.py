"""Current-state views of a feed with re-deliveries and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest `order_col`.

    Rows equal in (key, order_col) are identical copies, so which copy wins
    does not matter. Spark plans `row_number() == 1` with a partial
    WindowGroupLimit before the shuffle, so copies are dropped map-side and
    only one row per key and input partition crosses the network.
    """
    w = Window.partitionBy(*([key] if isinstance(key, str) else key)).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")

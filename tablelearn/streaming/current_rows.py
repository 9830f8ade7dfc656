"""Keep each observation's current row in streaming state.

`current_rows` groups a stream by key and keeps the delivery with the greatest
order value, with built-in aggregates: copies of one observation are combined
before the shuffle, and the state (RocksDB) is one small row per key. Each
micro-batch emits the rows of the keys it touched. A sink that keeps the latest
row per key can be counted at any time, corrections included.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def current_rows(stream: DataFrame, key: str, order: str, payload: dict[str, Column]) -> DataFrame:
    """(key, order, payload columns) of each key's latest delivery; for update mode."""
    row = F.struct(*[c.alias(name) for name, c in payload.items()])
    return (stream.groupBy(key).agg(F.max(order).alias(order), F.max_by(row, order).alias("_row"))
            .select(key, order, "_row.*"))


@contextmanager
def state_store_session(spark: SparkSession):
    """Start queries with the RocksDB state store, then restore the session setting.

    A checkpoint records the provider it was created with, so restarts keep
    using it whatever the session says later.
    """
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, before)

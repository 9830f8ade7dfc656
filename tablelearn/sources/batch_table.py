"""A table written in numbered batches, safe to rewrite.

Each batch is stored in its own `batch=<id>` partition and written with
dynamic partition overwrite, so writing the same batch again (a replayed
micro-batch, a re-run day) replaces it instead of adding rows. Readers
combine the batches: the latest row per key for keyed tables, the sum per
key for additive count tables. `compact_latest` and `compact_summed` fold
a table's batches into a new table holding one batch, so reads stay cheap
as batches accumulate; the old table is left in place for its owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.dedupe import latest_per_key

BATCH = "batch"


def write_batch(df: DataFrame, path: str, batch_id) -> None:
    (df.withColumn(BATCH, F.lit(str(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def latest(spark: SparkSession, path: str, key: str, order_col: str, schema: str | None = None) -> DataFrame:
    """Current state of a keyed table: per key, the row with the greatest `order_col`.

    With the declared `schema` of its columns, a table without any row can be read as well.
    """
    reader = spark.read if schema is None else spark.read.schema(f"{schema}, {BATCH} STRING")
    return latest_per_key(reader.parquet(path), key, order_col).drop(BATCH)


def summed(spark: SparkSession, path: str, keys, measures) -> DataFrame:
    """Current state of an additive table: per key, the sum of every batch's deltas."""
    t = spark.read.parquet(path)
    return t.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def compact_latest(spark: SparkSession, path: str, out: str, key: str, order_col: str, batch_id="0") -> None:
    """Write the current state of a keyed table to `out` as a single batch."""
    write_batch(latest(spark, path, key, order_col), out, batch_id)


def compact_summed(spark: SparkSession, path: str, out: str, keys, measures, batch_id="0") -> None:
    """Write the summed state of an additive table to `out` as a single batch."""
    write_batch(summed(spark, path, keys, measures), out, batch_id)

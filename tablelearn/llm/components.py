"""Connected components of a link table, without bringing links to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.sources.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b): the smallest id reachable from it.

    Large-star and small-star steps alternate until every id points straight at
    its component's smallest one. Each round is written to shared storage, so
    lineage stays short; the number of rounds grows with the logarithm of the
    longest chain. Minima are aggregated before the shuffle, and Spark splits a
    join on an id with very many links.
    """
    now = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    state = None
    while True:
        both = now.union(now.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
        now = materialize(small.filter("a <> b").distinct(), "links")
        before, state = state, now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())

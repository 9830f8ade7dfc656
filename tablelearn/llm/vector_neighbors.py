"""Find near-identical embeddings with Euclidean p-stable hashing.

Vectors are scaled to length 1, so a cosine of at least c is a distance of at
most sqrt(2 - 2c). Each of several tables projects them on a few random normal
directions and rounds the shifted projections to a width: near vectors mostly
round alike. Vectors that share a bucket are compared by exact cosine in double
precision, block against block, so that a bucket of any size is shared out.

With the default 12 tables of 8 projections and width 1.5, a pair at a cosine of
exactly 0.98 is missed once in 500 times, and closer pairs less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.components import connected_components
from tablelearn.llm.grouped import groups
from tablelearn.sources.workspace import materialize

COSINE = 0.98
TABLES, PROJECTIONS, WIDTH = 12, 8, 1.5
BLOCK = 1000


def buckets(units: np.ndarray, seed: int, tables: int, projections: int, width: float) -> np.ndarray:
    """A number per vector and table that near vectors are likely to share."""
    random = np.random.default_rng([seed, units.shape[1]])
    directions = random.standard_normal((units.shape[1], tables * projections))
    cells = np.floor((units @ directions + random.uniform(0, width, tables * projections)) / width).astype(np.int64)
    mix = random.integers(1 << 62, size=projections) | 1
    return (cells.reshape(len(units), tables, projections) * mix).sum(2)


def scaled(rows: list) -> np.ndarray:
    x = np.array(rows, dtype=np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def component_roots(near: np.ndarray) -> np.ndarray:
    """For each node of a small graph, given as a matrix, the first node of its component."""
    roots = np.arange(len(near))
    while True:
        new = np.minimum(roots, np.where(near, roots[None, :], len(near)).min(1))
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def link_vectors(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", label: str = "label",
                 cosine: float = COSINE, tables: int = TABLES, projections: int = PROJECTIONS, width: float = WIDTH,
                 seed: int = 11) -> DataFrame:
    """(key, n_links, component_id, kept), one row per row of `vectors`.

    Only vectors with the same label are compared, and none without a label.
    Null, empty and zero vectors and those with a null or non-finite component
    have no links. Equal vectors are compared once and counted as often as they
    occur. Keys are whole numbers; a null key has no links.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(embedding).alias("v"), F.col(label).cast("string").alias("label"))
    finite = F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.coalesce(finite & F.exists("v", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull(), F.lit(False))
    rows = rows.withColumn("usable", usable).withColumns({"h": F.xxhash64("label", "v"), "g": F.xxhash64(F.lit(seed), "v", "label")})
    same = materialize(rows.filter("usable").groupBy("h", "g").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v"), F.first("label").alias("label")), "distinct-vectors")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["v"].map(len)):
                out = part[["label", "first"]].copy()
                out["codes"] = list(buckets(scaled(part["v"].tolist()), seed, tables, projections, width))
                out["d"] = len(part["v"].iloc[0])
                yield out

    # Buckets are made and counted from ids alone; vectors join those that hold two or more.
    codes = materialize(same.select("label", "first", "v").mapInPandas(hashed, "label string, first long, codes array<long>, d int"), "vector-codes")
    placed = codes.select("label", "d", "first", F.posexplode("codes").alias("t", "code")).select("first", "t", F.xxhash64("label", "d", "t", "code").alias("bucket"))
    # Close vectors share the buckets of most tables. Buckets with the same members are compared once, in the first of these tables.
    shared = (placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("first")).alias("members"), F.min("t").alias("t"))
              .filter("n > 1").groupBy("n", "members").agg(F.min(F.struct("t", "bucket")).alias("b"))
              .select("b.bucket", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    members = materialize(placed.join(materialize(shared, "shared-buckets"), "bucket"), "bucket-members")
    blocked = (members.join(same.select("first", "copies", "v"), "first").join(codes.select("first", "codes"), "first")
               .withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("other", "blocks"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups(batches, ["bucket", "i", "j"]):
            if len(group) < 2:
                continue
            ids, copies, t = group["first"].to_numpy(), group["copies"].to_numpy(), int(group["t"].iloc[0])
            units, codes, block = scaled(group["v"].tolist()), np.stack(group["codes"].tolist()), group["block"].to_numpy()
            near = units @ units.T >= cosine
            np.fill_diagonal(near, False)
            if group["i"].iloc[0] != group["j"].iloc[0]:
                near &= block[:, None] != block[None, :]
            a, b = np.nonzero(near)
            if len(a):
                # A pair counts in the first table that both share a bucket in.
                new = ~(codes[a, :t] == codes[b, :t]).any(1)
                links = np.bincount(a[new], weights=copies[b[new]], minlength=len(ids)).astype(np.int64)
                roots = ids[component_roots(near)]
                wanted = (links > 0) | (roots != ids)
                yield pd.DataFrame({"a": ids[wanted], "b": roots[wanted], "n": links[wanted]})

    found = materialize(blocked.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j", "first")
                        .mapInPandas(compare, "a long, b long, n long"), "vector-links")
    counts = found.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "first")
    parts = connected_components(found.select("a", "b")).withColumnRenamed("id", "first")
    by_vector = same.select("h", "g", "first", "copies").join(counts, "first", "left").join(parts, "first", "left")
    component = F.when(F.col("usable"), F.coalesce("component", "first")).otherwise(F.col("id"))
    return (
        rows.drop("v", "label").join(by_vector, ["h", "g"], "left")
        .select(F.col("id").alias(key),
                F.when(F.col("usable"), F.coalesce("n", F.lit(0)) + F.col("copies") - 1).otherwise(0).cast("long").alias("n_links"),
                component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
    )

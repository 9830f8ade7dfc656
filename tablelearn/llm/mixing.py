"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words. A document's expected copies are
its source's target over its source's size. Within a source the expected copies
are summed from the shortest document to the longest, one offset per source is
added, and a document is taken once for each whole number its interval crosses.
Sampling along the sorted lengths keeps the words taken close to the target.

The running sum is made in two levels, so that no task ever holds a source:
documents are dealt into cells of about `CELL_ROWS` rows of similar length, the
cells' totals are summed in order, and each cell sums its own rows. Sums are of
whole units (2**-24 copies), so they don't depend on the order of addition and
a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.llm.texts import WORD, identity, small
from tablelearn.sources.workspace import materialize

UNIT = 1 << 24
CELL_ROWS = 500
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share=TOTAL_SHARE, most_repeats=MOST_REPEATS) -> DataFrame:
    """Add `target` to one row per source (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share
    `total_share` of all sizes. No target exceeds `most_repeats` times its
    source's size; what a source can't take is shared among the others by weight.
    The common level (words per unit of weight) is the largest of the levels
    that result when the first k sources, by how soon they fill up, are full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    full_first = Window.orderBy("_fills_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return (
        sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("_most", F.col("source_size") * most_repeats)
        .withColumn("_fills_at", F.col("_most") / F.col("_weight"))
        .withColumn("_full", F.coalesce(F.sum("_most").over(full_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(full_first.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", (F.sum("source_size").over(everything) * total_share - F.col("_full")) / F.col("_open"))
        .withColumn("target", F.least(F.col("_most"), F.max("_level").over(everything) * F.col("_weight")))
        .select("source", "source_size", "target")
    )


def _named(source: str) -> Column:
    """A source's name that is never null, to join on."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 7,
                weights=WEIGHTS, total_share=TOTAL_SHARE, most_repeats=MOST_REPEATS) -> DataFrame:
    """How often each document is taken: `key`, _key, _hash, source, size, source_size, target, copies, taken.

    size counts the text's words (null: 0) and taken is size times copies. One
    row per row of `docs`, copies 0 included. Repeated rows of one document get
    the same copies. Empty texts are sampled like others and weigh nothing; a
    source without words has target 0 and none of its documents is taken.
    """
    rows = identity(docs, key, text).select(
        F.col(key).alias("_id"), "_key", "_hash", F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = materialize(rows, "document-sizes").withColumn("_source", _named("source"))
    targets = materialize(
        source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, most_repeats)
        .withColumn("_source", _named("source")).drop("source")
        .withColumn("_units", F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * UNIT))
                    .otherwise(0).cast("long")),
        "source-targets")

    # Cells: eight per doubling of the length, each split by a hash into parts of about CELL_ROWS rows.
    order = F.xxhash64(F.lit(seed), "_key", "_hash")
    rows = rows.withColumn("_order", order).withColumn("_band", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
    bands = materialize(
        rows.groupBy("_source", "_band").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).alias("_parts")), "length-bands")
    celled = (rows.join(small(bands), ["_source", "_band"]).join(small(targets), "_source")
              .withColumn("_part", F.pmod(F.col("_order"), F.col("_parts"))))
    cell = ["_source", "_band", "_part"]
    before = Window.partitionBy("_source").orderBy("_band", "_part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(UNIT))
    starts = materialize(
        celled.groupBy(*cell).agg(F.sum("_units").alias("_sum"))
        .withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0)) + offset).select(*cell, "_start"),
        "cell-starts")
    within = Window.partitionBy(*cell).orderBy("size", "_order", "_key").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_start") + F.sum("_units").over(within)
    crossed = F.floor(F.col("_end") / UNIT) - F.floor((F.col("_end") - F.col("_units")) / UNIT)
    return (
        celled.join(small(starts), cell).withColumn("_end", end).withColumn("copies", crossed.cast("long"))
        .select(F.col("_id").alias(key), "_key", "_hash", "source", "size", "source_size", "target", "copies",
                (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **settings) -> DataFrame:
    """The documents of the mix, with all their columns: each as often as it is taken."""
    taken = (mix_sources(docs, key, text, source, **settings).filter("copies > 0")
             .groupBy("_key", "_hash").agg(F.max("copies").alias("_copies")))
    joined = identity(docs, key, text).join(small(materialize(taken, "taken-documents")), ["_key", "_hash"])
    return (joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))

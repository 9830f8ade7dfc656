"""From raw documents to a training mix, in five stages.

Each stage takes (spark, documents, folder of tables) and returns the documents
it keeps, with the columns of `documents`. `run` applies them one after another
and writes each result, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm import benchmark_overlap, line_windows, mixing, shingle_join, toxicity
from tablelearn.llm.texts import read_texts, shielded
from tablelearn.sources import files
from tablelearn.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that are likelier toxic than not, as the labels mark it."""
    model = toxicity.fit_toxicity(docs, files.read_table(spark, folder, "labels"), F.lit(True))
    docs, own = shielded(docs, ["score"])
    return toxicity.score_toxicity(docs, model).filter("score < 0.5").select(*own)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go."""
    docs, own = shielded(docs, ["n_lines", "n_removed"])
    left = line_windows.dedupe_lines(docs).filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return left.select(*own)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return shingle_join.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents of which a twentieth or more stands in the benchmark."""
    return benchmark_overlap.remove_contaminated(docs, files.read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of `documents`."""
    docs = read_texts(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

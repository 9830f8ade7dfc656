"""What the corpus operators share: reading text tables, words, row identity and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.sources import files

# One word: everything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Rows per Arrow batch for text tables. Texts can hold over 100,000 characters, so a
# worker must not be handed Spark's default of 10,000 rows at once.
TEXT_ROWS_PER_BATCH = 250

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """`docs`, a table with long texts, with its session's Arrow batches sized for it.

    Spark reads the setting when a result is computed, so it has to stay.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_ROWS_PER_BATCH)
    return docs


def read_texts(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return in_small_batches(files.read_table(spark, folder, name))


def words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z only) words of a text as UTF-8; none for null.

    `bytes.split` cuts at exactly the characters that `WORD` leaves out.
    """
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def remainder(key: str | Column, n: int) -> Column:
    """crc32 of the key as text, modulo n: a fold that any tool can reproduce. A null key has remainder 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string") if isinstance(key, str) else key) % n, F.lit(0))


def identity(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with `_key` and `_hash`, which name a document.

    Rows that repeat both the key and the text are deliveries of one document
    and share its result; rows that repeat only the key stay apart. Neither
    column is null, so they can be joined on.
    """
    return docs.withColumns({
        "_key": F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")),
        "_hash": F.xxhash64(F.col(text).isNull(), F.coalesce(F.col(text), F.lit(""))),
    })


def small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """`df`, a written table of narrow rows, marked for broadcast only if it has at most `max_rows` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def present(texts: pd.Series) -> Iterator[str]:
    """The texts of a batch, with null as an empty text."""
    return (t if isinstance(t, str) else "" for t in texts)


def shielded(docs: DataFrame, names: Iterable[str]) -> tuple[DataFrame, list[Column]]:
    """`docs` with columns of these names set aside, and what selects its own columns again afterwards."""
    aside = {c: f"_own_{c}" for c in names if c in docs.columns}
    return docs.withColumnsRenamed(aside), [F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns]

"""Reproducible keyed split buckets.

A row's bucket is the first 8 hex digits of md5('42:' + key), read as an
integer, modulo 10000. Rows with bucket < 7000 train, the rest test. The
bucket depends only on the key, so the split is the same on any layout,
any cluster size and any engine that can compute md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALT = "42:"
BUCKETS = 10_000
TRAIN_BELOW = 7_000


def key_text(*parts: str | Column, sep: str = ":") -> Column:
    """Join key parts as text, e.g. file_name and line_no as 'file:12'."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws(sep, *[c.cast("string") for c in cols])


def bucket(key: Column, salt: str = SALT) -> Column:
    """md5 bucket of a text key, as an int in [0, 10000)."""
    head = F.substring(F.md5(F.concat(F.lit(salt), key)), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(BUCKETS)).cast("int")


def side(bucket_col: Column, train_below: int = TRAIN_BELOW) -> Column:
    return F.when(bucket_col < train_below, F.lit("train")).otherwise(F.lit("test"))

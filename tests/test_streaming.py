"""Streaming jobs and the day-batched upsert: restarts lose and repeat nothing.

The observation rows here are made up for the tests: a few observations
with exact re-deliveries, corrections and late arrivals, landed as several
files that arrive between runs.
"""

import datetime as dt
import os

import pytest

from tablelearn.plans import observations, upsert
from tablelearn.sources import batch_table
from tablelearn.sources.files import OBS_SCHEMA


def ts(day, hour=0):
    return dt.datetime(2026, 3, day, hour, 0, 0)


# (obs_id, station, observed_at, ingested_at, temperature, outlook, humidity, windy, play, remarks)
FILE1 = [
    (1, 10, ts(2, 1), ts(2, 2), "hot", "sunny", "high", "false", "no", None),
    (1, 10, ts(2, 1), ts(2, 2), "hot", "sunny", "high", "false", "no", None),  # re-delivery
    (2, 10, ts(2, 3), ts(2, 4), "mild", "rain", "normal", "true", " YES", "late rain"),
    (3, 20, None, ts(2, 5), "cool", "overcast", "high", "true", None, ""),
]
FILE2 = [
    (1, 10, ts(2, 1), ts(3, 9), "hot", "sunny", "high", "false", "yes", "corrected"),  # correction
    (4, 20, ts(3, 1), ts(3, 2), "Hot ", "foggy", "high", "false", "no", None),
    (2, 10, ts(2, 3), ts(2, 4), "mild", "rain", "normal", "true", " YES", "late rain"),  # late re-delivery
]
FILE3 = [
    (4, 20, ts(3, 1), ts(5, 2), "hot", "sunny", "high", "false", "no", None),  # fixes obs 4
    (5, 30, ts(9, 1), ts(9, 1), "mild", "overcast", "normal", "false", "maybe", None),
    (1, 10, ts(2, 1), ts(3, 9), "hot", "sunny", "high", "false", "yes", "corrected"),  # re-delivery of correction
]


def all_rows():
    return FILE1 + FILE2 + FILE3


def current(rows):
    best = {}
    for r in rows:
        if r[0] not in best or r[3] > best[r[0]][3]:
            best[r[0]] = r
    return best


@pytest.fixture()
def dirs(tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    return str(src), str(tmp_path / "table"), str(tmp_path / "checkpoint")


# KPI files made up for the tests, arriving one by one.
KPI_FILES = {
    "k1": [("a.tsv", 1, "1\t1\t100"), ("a.tsv", 2, "2\tn/a\t100"), ("a.tsv", 3, "")],
    "k2": [("b.tsv", 1, "3   1\t100"), ("b.tsv", 2, "4\t2\t50\t9")],
    "k3": [("c.tsv", 1, "5\t3")],
}


def test_compacted_tables_read_the_same(spark, tmp_path):
    from tablelearn.sources import batch_table as BT

    keyed, summed = str(tmp_path / "keyed"), str(tmp_path / "summed")
    BT.write_batch(spark.createDataFrame([(1, 5, "a"), (2, 1, "b")], "k long, t long, v string"), keyed, 1)
    BT.write_batch(spark.createDataFrame([(1, 7, "c")], "k long, t long, v string"), keyed, 2)
    BT.write_batch(spark.createDataFrame([(1, 7, "c")], "k long, t long, v string"), keyed, 2)  # replayed batch
    BT.compact_latest(spark, keyed, keyed + "-c", "k", "t")
    state = sorted(tuple(r) for r in BT.latest(spark, keyed + "-c", "k", "t").collect())
    assert state == sorted(tuple(r) for r in BT.latest(spark, keyed, "k", "t").collect()) == [(1, 7, "c"), (2, 1, "b")]
    BT.write_batch(spark.createDataFrame([("x", 2), ("y", 1)], "g string, n long"), summed, 1)
    BT.write_batch(spark.createDataFrame([("x", -1)], "g string, n long"), summed, 2)
    BT.compact_summed(spark, summed, summed + "-c", ["g"], ["n"])
    got = sorted(tuple(r) for r in BT.summed(spark, summed + "-c", ["g"], ["n"]).collect())
    assert got == sorted(tuple(r) for r in BT.summed(spark, summed, ["g"], ["n"]).collect()) == [("x", 1), ("y", 1)]


def test_stored_tables_without_rows_can_be_read(spark, tmp_path):
    none = spark.createDataFrame([], OBS_SCHEMA)
    observations.write_clean_observations(none, str(tmp_path / "clean"))
    assert observations.read_clean_observations(spark, str(tmp_path / "clean")).count() == 0
    batch_table.write_batch(none, str(tmp_path / "state"), "2024-01-01")
    assert upsert.current_state(spark, str(tmp_path / "state")).count() == 0

"""Differences between classifiers, feature reliance, station codes and vector components against plain recomputation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablelearn.operators.weather_rows import model_rows
from tablelearn.plans import station_history
from tablelearn.plans.observations import feed


def test_station_history_moves_each_row_once_after_its_span_is_known(spark, capsys):
    # Made up: observation 2 is delivered early, then corrected after its time.
    rows = [(1, 5, "2024-01-02 00:00", "2024-01-02 01:00", "yes"), (2, 5, "2024-01-03 00:00", "2024-01-04 00:00", "no"),
            (2, 5, "2024-01-05 00:00", "2024-01-06 00:00", "no"), (3, 5, "2024-01-05 00:00", "2024-01-05 00:00", "yes"),
            (4, None, "2024-01-05 00:00", "2024-01-05 00:00", "yes")]
    obs = spark.createDataFrame(rows, "obs_id long, station_id long, observed_at string, ingested_at string, play string").withColumns(
        {c: F.to_timestamp(c) for c in ("observed_at", "ingested_at")})
    history = station_history.station_history(obs)
    history.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") <= 3  # daily sums, their running totals, and the rows
    got = {r["obs_id"]: (r["n_prior"], r["n_yes_prior"], r["n_no_prior"], r["share_yes_prior"]) for r in history.collect()}
    assert got == {1: (0, 0, 0, None), 2: (1, 1, 0, 1.0), 3: (2, 1, 1, 0.5), 4: (0, 0, 0, None)}

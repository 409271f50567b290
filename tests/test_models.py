"""The model log: latest usable model, save gaps, stable numbering and drift."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from sensorflow.operators.models import center_drift, center_numbers, collect_latest, latest_models, save_gaps
from sensorflow.operators.scoring import score_all_tiers

T0 = dt.datetime(2025, 3, 3)


def log(spark):
    rows = [
        (1, "model_1", 1, T0, [[2.0, 0.0], [0.0, 0.0]]),
        (2, "model_1", 2, T0 + dt.timedelta(seconds=1.5), [[3.0, 4.0], [0.0, 0.0], [1.0, 1.0]]),
        (3, "model_1", 3, T0 + dt.timedelta(seconds=4), None),
        (4, "model_2", 1, T0, None),
        (5, "model_3", 1, T0, []),
        (6, "model_3", 2, T0 + dt.timedelta(minutes=5), [[1.0, 1.0], [1.0, 1.0]]),
    ]
    return spark.createDataFrame(rows, "model_id long, tier string, version int, saved_at timestamp, "
                                       "centers array<array<double>>")


def test_latest_model_skips_lost_centres(spark):
    got = {r["tier"]: (r["version"], r["n_centers"]) for r in latest_models(log(spark)).collect()}
    assert got == {"model_1": (2, 3), "model_3": (2, 2)}


def test_gaps_are_seconds_since_the_previous_save(spark):
    got = {(r["tier"], r["version"]): r["gap_seconds"] for r in save_gaps(log(spark)).collect()}
    assert got[("model_1", 1)] is None
    assert got[("model_1", 2)] == pytest.approx(1.5)
    assert got[("model_1", 3)] == pytest.approx(2.5)
    assert got[("model_3", 2)] == pytest.approx(300.0)


def test_numbering_is_the_lexicographic_rank(spark):
    got = {(r["model_id"], r["stored_index"]): r["cluster"] for r in center_numbers(log(spark)).collect()}
    assert got[(1, 0)] == 1 and got[(1, 1)] == 0
    assert [got[(2, i)] for i in range(3)] == [2, 0, 1]
    assert (got[(6, 0)], got[(6, 1)]) == (0, 1)


def test_drift_compares_numbered_centres_of_consecutive_usable_saves(spark):
    got = {(r["tier"], r["version"], r["cluster"]): (r["prev_version"], r["shift"])
           for r in center_drift(log(spark)).collect()}
    assert got == {("model_1", 2, 0): (1, 0.0), ("model_1", 2, 1): (1, math.sqrt(2))}


def test_scoring_fans_out_over_tiers_with_models(spark):
    models = collect_latest(log(spark))
    df = spark.createDataFrame([(1, [0.9, 0.9])], "line_no long, features array<double>")
    got = {r["tier"]: (r["model_version"], r["prediction"]) for r in score_all_tiers(df, models).collect()}
    assert got == {"model_1": (2, 2), "model_3": (2, 0)}

"""k-means fits, stable cluster numbers, nearest-centre scoring and the silhouette."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow.functions.vectors import nearest_center, nearest_fixed_center


def planted(spark, n=60, seed=3):
    rng = np.random.default_rng(seed)
    centres = np.array([[0.003, 70.0, 0.005, 0.014, 19.0], [0.004, 62.0, 0.006, 0.016, 29.0],
                        [0.0047, 48.0, 0.007, 0.019, 24.0]])
    rows = []
    for j, c in enumerate(centres):
        for _ in range(n):
            rows.append((j, [float(v) for v in c + rng.normal(0, 0.3, 5) * np.array([0, 1, 0, 0, 1])]))
    return spark.createDataFrame(rows, "group int, features array<double>"), centres


def test_nearest_centre_ties_go_to_lower_index(spark):
    df = spark.createDataFrame([([1.0, 0.0],), ([0.0, 0.0],), ([2.0, 0.0],)], "features array<double>")
    centres = [[0.0, 0.0], [2.0, 0.0]]
    fixed = [r["p"] for r in df.select(nearest_fixed_center(F.col("features"), centres).alias("p")).collect()]
    per_row = [r["p"] for r in df.select(nearest_center(
        F.col("features"), F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres])).alias("p")).collect()]
    assert fixed == per_row == [0, 0, 1]

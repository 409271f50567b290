"""Session helpers: spreading single-split inputs and shared work folders."""

from __future__ import annotations

from sensorflow.session import new_work_dir, spread_small


def test_only_inputs_with_fewer_splits_than_cores_are_spread(spark):
    cores = spark.sparkContext.defaultParallelism
    small = spark.range(10).coalesce(1)
    assert spread_small(small).rdd.getNumPartitions() == cores
    big = spark.range(100).repartition(cores * 2)
    assert spread_small(big) is big


def test_work_folders_are_fresh_and_below_the_shared_folder(spark):
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(spark.sparkContext.getCheckpointDir().rstrip("/"))

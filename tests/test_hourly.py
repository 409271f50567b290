"""Hourly device figures from a stream of messages."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from sensorflow.sources.topic import publish_to_folder, subscribe_to_folder
from sensorflow.streaming.hourly import read_hourly, reading_hour, start_hourly


def test_hours_from_times_in_text(spark):
    given = {"3599.9": 0, " 3.6E3 ": 3600, "-1": None, "253402300800": None, "n/a": None, "NaN": None, None: None}
    rows = spark.createDataFrame([(t,) for t in given], "ts string").select("ts", F.unix_seconds(reading_hour("ts")))
    assert {r[0]: r[1] for r in rows.collect()} == given


def test_late_readings_count_in_their_hour_and_a_restart_counts_none_twice(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("topic", "hours", "checkpoint"))
    arrivals = [  # made-up messages, the last one of each run late or broken
        [{"ts": 7200, "device": "a", "temp": "20", "humidity": 50}, {"ts": "10", "device": "a", "temp": "n/a"}],
        [{"ts": "7300", "device": "a", "temp": "22"}, {"ts": "11", "device": None, "temp": 1}, ["no object"]],
    ]
    for run, sent in enumerate(arrivals):
        rows = [(0, 10 * run + i, dt.datetime(2025, 3, 3), json.dumps(m).encode()) for i, m in enumerate(sent)]
        publish_to_folder(spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary"),
                          source)
        for _ in range(2):
            start_hourly(subscribe_to_folder(spark, source), out, checkpoint).awaitTermination()
    got = read_hourly(spark, out).select("device", F.unix_seconds("hour"), "readings", "mean_temp", "mean_humidity")
    assert {tuple(r) for r in got.collect()} == {
        ("a", 7200, 2, 21.0, 50.0), ("a", 0, 1, None, None), (None, 0, 1, 1.0, None)}

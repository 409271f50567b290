"""Streaming jobs over a folder of batch files: reading, tier training and live scoring."""

from __future__ import annotations

import datetime as dt
import json
import os

from sensorflow.operators.batching import assign_batches
from sensorflow.sources.batch_files import read_batch_folder
from sensorflow.sources.topic import TOPIC_FRAME, decode_messages
from sensorflow.streaming.scoring import read_scores, start_scoring
from sensorflow.streaming.topic import start_consumer

BASE = 1_741_000_000


def reading(co, humidity, temp, device="d1"):
    return {"ts": "1.7E9", "device": device, "co": str(co), "humidity": str(humidity), "light": "true",
            "lpg": "0.006", "motion": "false", "smoke": "0.016", "temp": str(temp)}


def group(i, n):
    """n readings around one of three well-separated centres."""
    centres = [(0.003, 70.0, 19.0), (0.004, 62.0, 29.0), (0.0047, 48.0, 24.0)]
    c = centres[i % 3]
    return [reading(c[0], c[1] + 0.1 * k, c[2] + 0.05 * k) for k in range(n)]


def write_batch(folder, name, body, minute):
    path = os.path.join(folder, "batches", "gw", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(body)
    os.utime(path, (BASE + 60 * minute, BASE + 60 * minute))


def batch_body(items):
    return json.dumps(items)


def training_files(root):
    # Made-up batch files for the test; the first and the last have no content.
    write_batch(root, "batch_1.json", "", 1)
    write_batch(root, "batch_2.json", batch_body(group(0, 3) + group(1, 3) + group(2, 3)), 2)
    write_batch(root, "batch_3.json", batch_body(group(0, 4) + group(1, 4)), 3)
    write_batch(root, "batch_4.json", batch_body([reading(1, 1, 1)] * 3), 4)
    write_batch(root, "batch_5.json", batch_body(group(2, 6)), 5)
    write_batch(root, "batch_6.json", batch_body(group(1, 9)), 6)
    write_batch(root, "batch_7.json", "", 7)


def test_live_scoring_uses_each_tiers_latest_model_and_resumes(spark, tmp_path):
    root = str(tmp_path)
    models = os.path.join(root, "models.parquet")
    spark.createDataFrame(
        [("model_1", 1, [[0.0, 0.0, 0.0, 0.0, 0.0]]), ("model_1", 2, [[0.0, 70.0, 0.0, 0.0, 19.0],
                                                                       [0.0, 48.0, 0.0, 0.0, 24.0]]),
         ("model_2", 1, None)], "tier string, version int, centers array<array<double>>").write.parquet(models)
    write_batch(root, "batch_1.json", batch_body(group(0, 2) + [reading("n/a", 1, 1)]), 1)
    src, out, ck = os.path.join(root, "batches"), os.path.join(root, "scores"), os.path.join(root, "ck")

    def load(s):
        return s.read.parquet(models)

    start_scoring(spark, src, load, out, ck, relative_to=root).awaitTermination()
    write_batch(root, "batch_2.json", batch_body(group(2, 1)), 2)
    start_scoring(spark, src, load, out, ck, relative_to=root).awaitTermination()
    got = sorted((r["path"].split("/")[-1], r["element"], r["tier"], r["model_version"], r["prediction"])
                 for r in read_scores(spark, out).collect())
    assert got == [("batch_1.json", 0, "model_1", 2, 0), ("batch_1.json", 1, "model_1", 2, 0),
                   ("batch_2.json", 0, "model_1", 2, 1)]


class Topic:
    """A folder of made-up topic frames, 120 messages with one broken value, and its consumer."""

    def __init__(self, spark, root):
        t0 = dt.datetime(2025, 3, 3)
        frames = []
        for i in range(120):
            value = b"ping" if i == 7 else json.dumps(reading(0.003, 50 + i % 7, 20)).encode()
            frames.append((None, value, "telemetry-raw", i % 3, i // 3, t0 + dt.timedelta(seconds=40 * i), 0))
        self.spark, self.root, self.src = spark, root, os.path.join(root, "topic")
        self.frames = spark.createDataFrame(frames, TOPIC_FRAME)

    def arrive(self, chunk, first, end):
        part = os.path.join(self.src, f"chunk={chunk}")
        self.frames.where(f"offset >= {first} AND offset < {end}").coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            os.utime(os.path.join(part, name), (BASE + chunk, BASE + chunk))

    def consume(self):
        stream = self.spark.readStream.schema(TOPIC_FRAME).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", True).parquet(self.src)
        query, consumer = start_consumer(stream, os.path.join(self.root, "out"), os.path.join(self.root, "ck"),
                                         max_rows=10, max_seconds=300)
        query.awaitTermination()
        return consumer


def assigned(spark, consumer):
    return sorted(tuple(r) for r in consumer.assignments(spark).select("partition", "offset", "batch_id",
                                                                       "batch_rows").collect())


def test_topic_consumer_matches_the_whole_topic_batched_at_once(spark, tmp_path):
    topic = Topic(spark, str(tmp_path))
    # Stop after two chunks, resume when the third has arrived, then resume again with nothing new.
    topic.arrive(0, 0, 13)
    topic.arrive(1, 13, 26)
    topic.consume()
    topic.arrive(2, 26, 40)
    topic.consume()
    consumer = topic.consume()
    consumer.close_open(spark)
    got = assigned(spark, consumer)
    whole = assign_batches(decode_messages(topic.frames, keep=("partition", "offset", "timestamp")), "timestamp",
                           order=("partition", "offset"), max_rows=10, max_seconds=300)
    want = sorted(tuple(r) for r in whole.select("partition", "offset", "batch_id", "batch_rows").collect())
    assert got == want and len(got) == 119
    assert [(r["partition"], r["offset"], r["reason"]) for r in consumer.set_aside(spark).collect()] == [
        (1, 2, "not_json")]
    assert read_batch_folder(spark, consumer.path("batches")).count() == len({r[2] for r in want})

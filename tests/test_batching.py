"""Count-or-time batching against a plain sequential loop."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from sensorflow.operators import batching
from sensorflow.operators.batching import OpenBatches, PartitionSummary, assign_batches, batch_bounds

T0 = dt.datetime(2025, 3, 3)


def loop(times, max_rows, max_seconds):
    """The definition, one row at a time: batch number and size per row."""
    out, batch, cur, clock = [], 1, [], None
    for t in times:
        clock = t if clock is None else clock
        cur.append(t)
        if len(cur) >= max_rows or (t - clock).total_seconds() >= max_seconds:
            out += [(batch, len(cur))] * len(cur)
            batch, cur, clock = batch + 1, [], t
    out += [(batch, len(cur))] * len(cur)
    return out


def test_closing_row_belongs_to_the_batch_it_closes(spark):
    times = [T0 + dt.timedelta(seconds=s) for s in (0, 1, 2, 3, 12, 13, 30)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "n long, ts timestamp")
    got = [r["batch_id"] for r in assign_batches(df, "ts", order=("n",), max_rows=3, max_seconds=10)
           .orderBy("n").collect()]
    assert got == [1, 1, 1, 2, 2, 3, 3]


def test_bounds_jump_from_close_to_close():
    t = np.array([0, 1, 2, 3, 12, 13, 30]) * 1_000_000
    closes, count, clock = batch_bounds(t, 3, 10_000_000)
    assert closes == [2, 4, 6] and count == 0 and clock == 30_000_000


def test_random_sequences_per_key_match_the_loop_across_arrow_batches(spark):
    rnd = random.Random(11)
    rows, per_key = [], {}
    for i in range(700):
        key = rnd.choice(["a", "b", "c", None])
        ts = T0 + dt.timedelta(seconds=rnd.choice([1, 2, 5, 40, 200, 400]) * i // 3)
        rows.append((i, key, ts))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    try:
        df = spark.createDataFrame(rows, "n long, k string, ts timestamp")
        got = {r["n"]: (r["batch_id"], r["batch_rows"]) for r in
               assign_batches(df, "ts", order=("n",), keys=("k",), max_rows=7, max_seconds=120).collect()}
        whole = {r["n"]: (r["batch_id"], r["batch_rows"]) for r in
                 assign_batches(df, "ts", order=("n",), max_rows=7, max_seconds=120).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for key in ["a", "b", "c", None]:
        mine = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))
        want = loop([r[2] for r in mine], 7, 120)
        assert [got[r[0]] for r in mine] == want
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    assert [whole[r[0]] for r in ordered] == loop([r[2] for r in ordered], 7, 120)


def test_batches_spanning_many_small_partitions_match_the_loop(spark):
    rnd = random.Random(5)
    rows, t = [], T0
    for i in range(300):
        t = t + dt.timedelta(seconds=rnd.choice([0, 1, 2, 30]))
        rows.append((i, "hot" if rnd.random() < 0.8 else "cold", t))
    df = spark.createDataFrame(rows, "n long, k string, ts timestamp")
    got = {r["n"]: (r["batch_id"], r["batch_rows"], r["closed_at"]) for r in
           assign_batches(df, "ts", order=("n",), keys=("k",), max_rows=50, max_seconds=600,
                          partitions=100).collect()}
    for key in ("hot", "cold"):
        mine = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))
        want = loop([r[2] for r in mine], 50, 600)
        assert [got[r[0]][:2] for r in mine] == want
        ends = {}
        for r in mine:
            ends[got[r[0]][0]] = r[2]
        assert all(got[r[0]][2] == ends[got[r[0]][0]] for r in mine)


def test_summaries_are_combined_in_a_tree(spark, monkeypatch):
    monkeypatch.setattr(batching, "SUMMARIES_PER_GROUP", 4)
    chained, chain = [], batching.chain_partitions
    monkeypatch.setattr(batching, "chain_partitions", lambda top, *given: (chained.append(len(top)), chain(top, *given))[1])
    rnd = random.Random(15)
    rows, t = [], T0
    for i in range(400):
        t = t + dt.timedelta(seconds=rnd.choice([0, 1, 2, 30]))
        rows.append((i, "hot" if rnd.random() < 0.8 else rnd.choice("abc"), t))
    df = spark.createDataFrame(rows, "n long, k string, ts timestamp")
    for max_rows, max_seconds in ((50, 600), (7, 40), (1000, 100_000)):
        got = {r["n"]: r for r in assign_batches(df, "ts", order=("n",), keys=("k",), max_rows=max_rows, max_seconds=max_seconds,
                                                 partitions=40).collect()}
        for key in ("hot", *"abc"):
            mine = [r for r in rows if r[1] == key]
            assert [(got[r[0]]["batch_id"], got[r[0]]["batch_rows"]) for r in mine] == loop([r[2] for r in mine], max_rows, max_seconds)
            ends = {got[r[0]]["batch_id"]: r[2] for r in mine}
            assert all(got[r[0]]["closed_at"] == ends[got[r[0]]["batch_id"]] for r in mine)
    assert chained and max(chained) <= 4


def summary_of(times: list[int], keys: str, max_rows: int, max_us: int, start: dict) -> tuple:
    summary = PartitionSummary(max_rows, max_us, start)
    summary.add(np.array(times), list(keys))
    return keys[0], keys[-1], summary.packed()


def test_states_from_a_tree_equal_those_from_one_chain():
    rnd = random.Random(2)
    for _ in range(400):
        n, max_rows, max_us = rnd.randint(8, 60), rnd.randint(1, 9), rnd.randint(1, 30)
        keys = "".join(sorted(rnd.choice("aaaabc") for _ in range(n)))
        times = sum((sorted(rnd.randint(50, 120) for _ in range(keys.count(k))) for k in "abc"), [])
        start = {k: (rnd.choice([None, 45]), rnd.randint(0, 3)) for k in "abc" if rnd.random() < 0.4}
        cuts = [0, *sorted(rnd.sample(range(1, n), 7)), n]
        parts = [(i, *summary_of(times[a:b], keys[a:b], max_rows, max_us, start)) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        blocks = [parts[:3], parts[3:5], parts[5:]]
        top = [(i, b[0][1], b[-1][2], batching.combine((p[1:] for p in b), max_rows, max_us, start)) for i, b in enumerate(blocks)]
        above = batching.chain_partitions(top, max_rows, max_us, start)
        got = {}
        for i, block in enumerate(blocks):
            got |= batching.chain_partitions(block, max_rows, max_us, start, above[i])
        assert got == batching.chain_partitions(parts, max_rows, max_us, start)


def test_many_keys_continue_from_a_table_of_states(spark):
    rnd = random.Random(6)
    rows, t = [], T0
    for i in range(600):
        t = t + dt.timedelta(seconds=rnd.choice([0, 1, 2, 30]))
        rows.append((i, f"k{rnd.randint(0, 40)}" if i % 3 else "hot", t))
    df = spark.createDataFrame(rows, "n long, k string, ts timestamp")
    run = lambda part, **more: assign_batches(part, "ts", order=("n",), keys=("k",), max_rows=5, max_seconds=200, partitions=7, **more)
    whole = {r["n"]: r["batch_id"] for r in run(df).collect()}
    first = run(df.where("n < 300"), with_closed=True).withColumn("_key", batching.key_text(["k"]))
    state = first.groupBy("_key").agg(F.expr("coalesce(max(unix_micros(closed_at)) filter (where closed), min(unix_micros(ts)))").alias("clock"),
                                      F.expr("coalesce(max(batch_id) filter (where closed), 0)").alias("closed"))
    left = first.where("not closed").select("n", "k", "ts")
    got = {r["n"]: r["batch_id"] for r in first.where("closed").collect()}
    got |= {r["n"]: r["batch_id"] for r in run(df.where("n >= 300").union(left), start=state).collect()}
    assert got == whole


def test_one_partition_in_small_arrow_batches_is_never_held_whole(spark, monkeypatch):
    rnd = random.Random(8)
    rows, t = [], T0
    for i in range(3000):
        t = t + dt.timedelta(seconds=rnd.choice([0, 1, 2, 30, 200]))
        rows.append((i, rnd.choice("aaaaab"), t))
    held = []
    add = OpenBatches.add
    monkeypatch.setattr(OpenBatches, "add", lambda self, t: (add(self, t), held.append(len(self.times)))[0])
    summary = PartitionSummary(40, 600_000_000)
    for i in range(0, 3000, 25):
        summary.add(np.array([int(r[2].timestamp() * 1e6) for r in rows[i:i + 25]]), ["a"] * 25)
    assert max(held) <= 40 and summary.first.rows == 3000

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    try:
        df = spark.createDataFrame(rows, "n long, k string, ts timestamp")
        for partitions in (1, 3):
            got = {r["n"]: (r["batch_id"], r["batch_rows"]) for r in
                   assign_batches(df, "ts", order=("n",), keys=("k",), max_rows=40, max_seconds=600,
                                  partitions=partitions).collect()}
            for key in "ab":
                mine = [r for r in rows if r[1] == key]
                assert [got[r[0]] for r in mine] == loop([r[2] for r in mine], 40, 600)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_per_key_batch_files_do_not_collide(spark, tmp_path):
    from sensorflow.sources.batch_files import batch_bodies, read_written_batches, write_batch_files

    # Made-up readings for the test: two devices whose batch numbers and close times coincide.
    rows = [(i, dev, T0 + dt.timedelta(seconds=i // 2)) for i, dev in enumerate(["a", "b"] * 4)]
    df = spark.createDataFrame(rows, "n long, device string, ts timestamp").select(
        "n", "device", "ts", *[F.lit(None).cast("string").alias(k)
                              for k in ("co", "humidity", "light", "lpg", "motion", "smoke", "temp")],
        F.col("ts").cast("string").alias("ts_text"))
    batched = assign_batches(df, "ts", order=("n",), keys=("device",), max_rows=2, max_seconds=60)
    out = str(tmp_path / "batches")
    write_batch_files(batch_bodies(batched, order=("ts", "n"), keys=("device",)), out)
    files = read_written_batches(spark, out).collect()
    assert len(files) == 4 and len({f["path"] for f in files}) == 4


def test_rows_are_prepared_once_and_may_be_dropped(spark):
    seen = spark.sparkContext.accumulator(0)

    def passed_on(batches):
        for pdf in batches:
            seen.add(len(pdf))
            yield pdf[pdf["n"] % 5 != 0]

    rows = spark.createDataFrame([(i, T0 + dt.timedelta(seconds=i)) for i in range(100)], "n long, ts timestamp")
    cached = []
    got = assign_batches(rows, "ts", order=("n",), max_rows=7, cached=cached, prepare=lambda df, keep: df.mapInPandas(
        passed_on, df.select("n", "ts", *keep).schema)).orderBy("n").collect()
    cached[0].unpersist()
    assert seen.value == 100
    kept = [n for n in range(100) if n % 5]
    assert [(r["n"], r["batch_id"]) for r in got] == [(n, 1 + i // 7) for i, n in enumerate(kept)]

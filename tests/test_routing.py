"""Batch bodies, quarantine, running totals and tier routing."""

from __future__ import annotations

import datetime as dt
import random


from sensorflow.operators.ordering import running_total
from sensorflow.operators.routing import cumulative_membership, route_files
from sensorflow.sources.batch_files import explode_readings, quarantine, with_readings, with_valid_rows

T0 = dt.datetime(2025, 3, 3)


def test_running_total_matches_a_plain_cumulative_sum(spark):
    rnd = random.Random(7)
    rows = [(f"p{i:04d}", T0 + dt.timedelta(seconds=rnd.randrange(10**6)), rnd.randrange(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "path string, modified_at timestamp, valid_rows long")
    got = {r["path"]: r["running_total"]
           for r in running_total(df, ("modified_at", "path"), "valid_rows", partitions=7).collect()}
    acc, want = 0, {}
    for p, _, v in sorted(rows, key=lambda r: (r[1], r[0])):
        acc += v
        want[p] = acc
    assert got == want


def test_whole_files_go_to_tiers_by_running_total(spark):
    sizes = [3000, 2000, 1, 9999, 1, 0]
    rows = [(f"b{i}", T0 + dt.timedelta(minutes=i), n) for i, n in enumerate(sizes)]
    routed = route_files(spark.createDataFrame(rows, "path string, modified_at timestamp, valid_rows long"))
    got = {r["path"]: r["tier"] for r in routed.collect()}
    assert [got[f"b{i}"] for i in range(len(sizes))] == ["model_1", "model_1", "model_2", "model_3", None, None]
    last = {r["path"]: r["tier"] for r in route_files(
        spark.createDataFrame(rows, "path string, modified_at timestamp, valid_rows long"), overflow="last").collect()}
    assert last["b4"] == "model_3" and last["b5"] is None


def test_nested_tiers_contain_earlier_files(spark):
    rows = [("a", T0, 4000), ("b", T0 + dt.timedelta(1), 4000), ("c", T0 + dt.timedelta(2), 4000)]
    routed = route_files(spark.createDataFrame(rows, "path string, modified_at timestamp, valid_rows long"))
    got = sorted((r["tier"], r["path"]) for r in cumulative_membership(routed).collect())
    assert got == [("model_1", "a"), ("model_2", "a"), ("model_2", "b"), ("model_3", "a"), ("model_3", "b"),
                   ("model_3", "c")]


def bodies(spark, items):
    return spark.createDataFrame([(f"f{i}", b, len(b)) for i, b in enumerate(items)],
                                 "path string, body string, size_bytes long")


def test_quarantine_names_the_first_problem(spark):
    # Made-up batch bodies for the test, most of them deliberately broken.
    items = ["", "   ", "[]", '[{"co": "1"}', "ping", '{"co": "1"}', "5", '[1, {"co": "1"}]', "[null]",
             '  [ {"co": "1"} ]  ', '[{"co": "1"}] tail']
    got = {r["path"]: r["reason"] for r in quarantine(bodies(spark, items)).collect()}
    assert got == {"f0": "empty", "f1": "empty", "f3": "not_json", "f4": "not_json", "f5": "not_array",
                   "f6": "not_array", "f7": "bad_element", "f8": "bad_element", "f10": "not_json"}


def test_elements_keep_objects_with_positions_and_text(spark):
    # Made-up readings for the test: a number value, an extra key, a missing key
    # and a non-object element in the same array.
    items = ['[{"co": 0.0031, "humidity": "70.5", "X": 1}, 7, {"CO": "1", "temp": null}]', "[1", ""]
    rows = explode_readings(with_readings(bodies(spark, items))).collect()
    assert [(r["path"], r["element"]) for r in rows] == [("f0", 0), ("f0", 2)]
    assert (rows[0]["co"], rows[0]["humidity"], rows[0]["temp"]) == ("0.0031", "70.5", None)
    assert rows[1]["co"] is None


def test_valid_rows_count_finite_readings_per_file(spark):
    ok = '{"co": "0.1", "humidity": "50", "lpg": "0.2", "smoke": "0.3", "temp": "20"}'
    bad = '{"co": "n/a", "humidity": "50", "lpg": "0.2", "smoke": "0.3", "temp": "20"}'
    items = [f"[{ok}, {ok}, {bad}]", f"[{ok}", "[]"]
    got = {r["path"]: r["valid_rows"]
           for r in with_valid_rows(with_readings(bodies(spark, items))).select("path", "valid_rows").collect()}
    assert got == {"f0": 2, "f1": 0, "f2": 0}

"""Stored results: scanning damaged files, writing tiers, and the query service's filters."""

from __future__ import annotations

import json

import pytest

from sensorflow.operators.query import filter_ranges, range_predicate, recommend, results_by_file, select_tier
from sensorflow.sources.results import parse_result_files, read_results, scan_result_files, write_results


def line(temp=20.0, humidity=60.0, prediction=0, device="d1", **extra):
    obj = {"ts": "1.7E9", "device": device, "co": 0.004, "humidity": humidity, "light": 1, "lpg": 0.006,
           "motion": 0, "smoke": 0.016, "temp": temp,
           "features": {"type": 1, "values": [0.004, humidity, 0.006, 0.016, temp]}, "prediction": prediction}
    obj.update(extra)
    return json.dumps({k: v for k, v in obj.items() if v is not None})


def files(spark, tier="model_1"):
    # Made-up result files for the test: good, cut-off, blank-line, empty and non-object lines.
    good = line(20.0) + "\n" + line(21.0, prediction=1) + "\n"
    broken = line(20.0) + "\n" + '{"ts": "1.7E9", "dev' + "\n"
    blank = line(20.0) + "\n\n" + line(22.0) + "\n"
    array = line(20.0) + "\n[1, 2]\n"
    rows = [
        (f"results/{tier}/part-0.json", tier, good),
        (f"results/{tier}/part-1.json", tier, broken),
        (f"results/{tier}/part-2.json", tier, blank),
        (f"results/{tier}/part-3.json", tier, ""),
        (f"results/{tier}/part-4.json", tier, array),
        (f"results/{tier}/_SUCCESS", tier, ""),
        (f"results/{tier}/notes.txt", tier, line(20.0)),
    ]
    return spark.createDataFrame(rows, "path string, tier string, body string")


def test_drop_file_keeps_only_files_without_bad_lines(spark):
    out = scan_result_files(files(spark)).collect()
    assert sorted((r["source"], r["temp"]) for r in out) == [("part-0", 20.0), ("part-0", 21.0)]
    assert out[0]["features"] == [0.004, 60.0, 0.006, 0.016, out[0]["temp"]]


def test_drop_row_keeps_good_lines_of_damaged_files(spark):
    out = scan_result_files(files(spark), on_corrupt="drop_row").collect()
    assert sorted((r["source"], r["temp"]) for r in out) == [
        ("part-0", 20.0), ("part-0", 21.0), ("part-1", 20.0), ("part-2", 20.0), ("part-2", 22.0), ("part-4", 20.0)]


def test_fail_mode_raises_on_a_bad_line(spark):
    with pytest.raises(Exception):
        scan_result_files(files(spark), on_corrupt="fail").collect()


def test_nested_results_keep_line_order(spark):
    parsed = parse_result_files(files(spark))
    assert [len(r["lines"]) for r in parsed.where("source = 'part-0'").collect()] == [2]


def test_missing_values_count_as_infinity(spark):
    rows = spark.createDataFrame([(None, 1), (10.0, 2), (30.0, 3)], "temp double, prediction int")
    only_min = {r["prediction"] for r in filter_ranges(rows, {"temp": {"min": 5}}).collect()}
    only_max = {r["prediction"] for r in filter_ranges(rows, {"temp": {"max": 20}}).collect()}
    assert only_min == {1, 2, 3} and only_max == {2}
    assert filter_ranges(rows, {"temp": {}}).count() == 3
    assert filter_ranges(rows, {"temp": {"min": 20, "max": 5}}).count() == 0


def test_stored_float_text_passes_its_own_bound(spark):
    body = line(temp=19.8, humidity=50.7) + "\n"
    rows = scan_result_files(spark.createDataFrame([("results/model_1/a.json", "model_1", body)],
                                                   "path string, tier string, body string"))
    assert filter_ranges(rows, {"temp": {"min": 19.8, "max": 19.8}, "humidity": {"min": 50.7}}).count() == 1


def test_bad_requests_are_errors(spark):
    with pytest.raises(ValueError):
        range_predicate({})
    with pytest.raises(ValueError):
        range_predicate({"tmp": {"min": 1}}, ["temp"])
    with pytest.raises(ValueError):
        range_predicate({"temp": {"min": "20"}}, ["temp"])
    rows = spark.createDataFrame([("model_1", 1.0)], "tier string, temp double")
    with pytest.raises(ValueError):
        select_tier(rows, "MODEL_1")


def test_weather_keeps_duplicates(spark):
    body = line(temp=22.0, humidity=40.0) + "\n" + line(temp=22.0, humidity=40.0) + "\n" + line(temp=30.0) + "\n"
    rows = scan_result_files(spark.createDataFrame(
        [("results/model_1/a.json", "model_1", body), ("results/model_2/a.json", "model_2", body)],
        "path string, tier string, body string"))
    out = recommend(rows, temperature_min=20, temperature_max=25, humidity_max=60).collect()
    assert len(out) == 4 and set(out[0].asDict()) == {"device", "humidity", "temp"}


def test_results_by_file_labels_rows_with_stems(spark):
    rows = scan_result_files(files(spark, "model_3"), tiers=["model_3"])
    assert {r["source"] for r in results_by_file(rows).collect()} == {"part-0"}


def test_write_replaces_only_the_written_tier(spark, tmp_path):
    root = str(tmp_path / "results")
    both = scan_result_files(files(spark, "model_1")).unionByName(scan_result_files(files(spark, "model_2")))
    write_results(both, root)
    assert read_results(spark, root).count() == 4
    new = read_results(spark, root, tiers=["model_2"]).limit(1).checkpoint(eager=True)
    write_results(new, root)
    counts = {r["tier"]: r["count"] for r in read_results(spark, root).groupBy("tier").count().collect()}
    assert counts == {"model_1": 2, "model_2": 1}


def test_folder_reader_drops_damaged_files(spark, tmp_path):
    root = tmp_path / "results"
    for name, body in [("a.json", line(20.0) + "\n"), ("b.json", line(21.0) + "\n\n" + line(22.0) + "\n"),
                       ("c.json", "")]:
        (root / "tier=model_1").mkdir(parents=True, exist_ok=True)
        (root / "tier=model_1" / name).write_text(body)
    assert [r["temp"] for r in read_results(spark, str(root)).collect()] == [20.0]
    assert sorted(r["temp"] for r in read_results(spark, str(root), on_corrupt="drop_row").collect()) == [
        20.0, 21.0, 22.0]


def test_sparse_stored_vectors_read_as_dense(spark):
    # A made-up stored line whose vector was written in sparse form.
    sparse = json.dumps({"ts": "1", "device": "d", "temp": 20.0, "humidity": 60.0, "prediction": 0,
                         "features": {"type": 0, "size": 5, "indices": [1, 4], "values": [60.0, 20.0]}})
    rows = scan_result_files(spark.createDataFrame([("results/model_1/a.json", "model_1", sparse + "\n")],
                                                   "path string, tier string, body string")).collect()
    assert rows[0]["features"] == [0.0, 60.0, 0.0, 0.0, 20.0]


def test_parquet_copy_replaces_only_the_tiers_written(spark, tmp_path):
    from sensorflow.sources.results import to_parquet

    out = str(tmp_path / "table")
    both = scan_result_files(files(spark, "model_1")).unionByName(scan_result_files(files(spark, "model_2")))
    to_parquet(both, out)
    to_parquet(scan_result_files(files(spark, "model_2")).limit(1), out)
    counts = {r["tier"]: r["count"] for r in spark.read.parquet(out).groupBy("tier").count().collect()}
    assert counts == {"model_1": 2, "model_2": 1}


def test_a_named_tier_without_rows_is_emptied(spark, tmp_path):
    from sensorflow.sources.results import read_results, to_parquet, write_results

    both = scan_result_files(files(spark, "model_1")).unionByName(scan_result_files(files(spark, "model_2")))
    for name, write, read in (("table", to_parquet, spark.read.parquet),
                              ("lines", write_results, lambda out: read_results(spark, out))):
        out = str(tmp_path / name)
        write(both, out)
        write(both.where("tier = 'model_1'"), out, tiers=["model_1", "model_2"])
        assert {r["tier"] for r in read(out).select("tier").collect()} == {"model_1"}
        write(both.where("false"), out, tiers=["model_1"])
        assert read(out).count() == 0


def test_a_reader_that_started_before_a_rewrite_sees_the_old_rows(spark, tmp_path):
    from sensorflow.sources.results import read_results, write_results

    def rows(temp, tier):
        return spark.createDataFrame([("1", "d", temp, [0.1] * 5, 0, tier)] * 3,
                                     "ts string, device string, temp float, features array<double>, prediction int, tier string")

    root = str(tmp_path / "results")
    write_results(rows(1.0, "model_1").union(rows(5.0, "model_2")), root)
    before = read_results(spark, root)
    write_results(rows(2.0, "model_1"), root)
    assert sorted(r.temp for r in before.collect()) == [1.0] * 3 + [5.0] * 3
    assert sorted(r.temp for r in read_results(spark, root).collect()) == [2.0] * 3 + [5.0] * 3

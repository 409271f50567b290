"""Classifying logged requests and answering them in bulk."""

from __future__ import annotations

import json

from sensorflow.operators.requests import answer_all_results, answer_filters, answer_weather, classify
from sensorflow.sources.results import scan_result_files

# Made-up request log for the test, with malformed routes and bodies.
REQUESTS = [
    (1, "POST", "/results/model_1/filter", '{"temp": {"min": 20, "max": 25}}'),
    (2, "POST", "/results/MODEL_1/filter", '{"temp": {}}'),
    (3, "POST", "/results/model_1/filter", None),
    (4, "POST", "/results/model_1/filter", '{"temp": {"min": 20'),
    (5, "POST", "/results/model_1/filter", "{}"),
    (6, "POST", "/results/model_1/filter", '{"temp": {"min": "20"}}'),
    (7, "POST", "/results/model_1/filter", '{"temp": 20}'),
    (8, "POST", "/results/model_1/filter", '{"light": {"min": true}}'),
    (9, "GET", "/results/model_2", None),
    (10, "GET", "/results/model_4", None),
    (11, "POST", "/recommendations/weather", '{"temperature_min": 20, "humidity_max": 60, "other": "x"}'),
    (12, "POST", "/recommendations/weather", '{"temperature_max": "25"}'),
    (13, "GET", "/recommendation/weather", None),
    (14, "POST", "/results/model_1/filter/x", '{"temp": {}}'),
    (15, "POST", "/results/", '{"temp": {}}'),
    (16, "POST", "/results/model_1/filter", "[]"),
    (17, "POST", "/results/model_1/filter", '{"Temp": {"max": 25}}'),
    (18, "POST", "/results/model_1/filter", '{"temp": {"min": 25, "max": 20}}'),
    (19, "POST", "/results/model_1/filter", '{"temp": {"min": "x"}, "temp": {"min": 1, "min": 30}}'),
]


def log(spark):
    return spark.createDataFrame(REQUESTS, "request_id long, method string, route string, body string")


def test_requests_get_kind_tier_and_status(spark):
    got = {r["request_id"]: (r["kind"], r["tier"], r["status"]) for r in classify(log(spark)).collect()}
    assert got == {
        1: ("filter", "model_1", "ok"), 2: ("filter", "MODEL_1", "unknown_tier"),
        3: ("filter", "model_1", "no_criteria"), 4: ("filter", "model_1", "bad_json"),
        5: ("filter", "model_1", "no_criteria"), 6: ("filter", "model_1", "bad_bound"),
        7: ("filter", "model_1", "bad_bound"), 8: ("filter", "model_1", "bad_bound"),
        9: ("all", "model_2", "ok"), 10: ("all", "model_4", "unknown_tier"),
        11: ("weather", None, "ok"), 12: ("weather", None, "bad_bound"), 13: ("unknown", None, "unknown_route"),
        14: ("unknown", None, "unknown_route"), 15: ("unknown", None, "unknown_route"),
        16: ("filter", "model_1", "no_criteria"), 17: ("filter", "model_1", "ok"), 18: ("filter", "model_1", "ok"),
        19: ("filter", "model_1", "ok"),
    }


def stored(spark):
    def line(temp, humidity, pred, device):
        return json.dumps({"ts": "1", "device": device, "temp": temp, "humidity": humidity, "prediction": pred})
    m1 = "\n".join([line(21.0, 50.0, 0, "a"), line(21.0, 50.0, 0, "a"), line(24.0, 55.0, 1, "b"),
                    line(30.0, 70.0, 1, "b")]) + "\n"
    m2 = line(22.0, 40.0, 2, "a") + "\n"
    return scan_result_files(spark.createDataFrame(
        [("results/model_1/p0.json", "model_1", m1), ("results/model_2/p0.json", "model_2", m2)],
        "path string, tier string, body string"))


def test_filters_count_matches_per_cluster(spark):
    got = sorted(tuple(r) for r in answer_filters(log(spark), stored(spark)).collect())
    assert got == [(1, 0, 2), (1, 1, 1), (19, 1, 1)]


def test_blocks_of_requests_give_the_same_answers(spark):
    # Made-up requests for the test: unknown names, missing values and many requests with one answer.
    bodies = ['{"pressure": {"min": 5}}', '{"pressure": {"max": 5}}', '{"co": {"min": 1}}', '{"co": {"max": 1}}',
              '{"prediction": {"min": 1, "max": 1}}', '{"temp": {}}'] * 5
    many = spark.createDataFrame([(i, "POST", "/results/model_1/filter", b) for i, b in enumerate(bodies)],
                                 log(spark).schema)
    want = sorted((i, p, 2) for i in range(30) for p in (0, 1) if i % 6 in (0, 2, 5) or (i % 6 == 4 and p == 1))
    for per_pass in (100, 7):
        assert sorted(tuple(r) for r in answer_filters(many, stored(spark), per_pass).collect()) == want


def test_weather_counts_matches_per_device_across_tiers(spark):
    got = sorted(tuple(r) for r in answer_weather(log(spark), stored(spark)).collect())
    assert got == [(11, "a", 3), (11, "b", 1)]


def test_all_results_lists_files_with_row_counts(spark):
    got = [tuple(r) for r in answer_all_results(log(spark), stored(spark)).collect()]
    assert got == [(9, "p0", 1)]

"""Topic messages: decoding, quarantine reasons and encoding."""

from __future__ import annotations

import json

from sensorflow.sources.topic import decode_messages, quarantine_messages, to_messages

# Made-up message values for the test, including broken ones.
VALUES = [
    b'{"ts": "1.7E9", "device": "d1", "co": 0.0031, "humidity": "70.5", "fw": "2"}',
    b'  {"device": "d2", "light": true}  ',
    b"",
    None,
    b"\xff\xfe{}",
    b'{"ts": "1.7E9", "dev',
    b"ping",
    b"null",
    b"[]",
    b'"text"',
    b"5",
]


def messages(spark):
    rows = [(0, i, v) for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary").selectExpr(
        "partition", "offset", "value", "timestamp'2025-03-03 00:00:00' AS timestamp")


def test_decode_keeps_objects_and_reads_values_as_text(spark):
    got = {r["offset"]: r for r in decode_messages(messages(spark)).collect()}
    assert set(got) == {0, 1}
    assert (got[0]["co"], got[0]["humidity"], got[0]["temp"]) == ("0.0031", "70.5", None)
    assert got[1]["light"] == "true"


def test_quarantine_gives_the_first_reason(spark):
    got = {r["offset"]: r["reason"] for r in quarantine_messages(messages(spark)).collect()}
    assert got == {2: "empty", 3: "empty", 4: "not_utf8", 5: "not_json", 6: "not_json", 7: "not_object",
                   8: "not_object", 9: "not_object", 10: "not_object"}


def test_encoded_messages_round_trip(spark):
    df = spark.createDataFrame([("1.7E9", "d1", " 0.1 ", None, "True", "x", "false", "y", "19.8")],
                               "ts string, device string, co string, humidity string, light string, "
                               "lpg string, motion string, smoke string, temp string")
    value = to_messages(df).collect()[0]["value"]
    obj = json.loads(bytes(value).decode("utf-8"))
    assert obj == {"ts": "1.7E9", "device": "d1", "co": " 0.1 ", "humidity": None, "light": "True", "lpg": "x",
                   "motion": "false", "smoke": "y", "temp": "19.8"}
    back = decode_messages(to_messages(df, keep=()).selectExpr("0 AS partition", "0L AS offset", "value"))
    assert back.collect()[0]["co"] == " 0.1 "


def test_white_space_only_is_not_json_and_padded_objects_decode(spark):
    # Made-up message values for the test.
    rows = [(0, 0, b"   "), (0, 1, b'\n {"device": "d9"}\t'), (0, 2, b"{}")]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary").selectExpr(
        "partition", "offset", "value", "timestamp'2025-03-03 00:00:00' AS timestamp")
    assert [(r["offset"], r["reason"]) for r in quarantine_messages(df).collect()] == [(0, "not_json")]
    got = {r["offset"]: r["device"] for r in decode_messages(df).collect()}
    assert got == {1: "d9", 2: None}


def test_a_message_is_parsed_once_for_all_its_keys(spark):
    rows = spark.createDataFrame([(0, 1, bytearray(b'{"temp": 1.50}'))], "partition int, offset long, value binary")
    plan = decode_messages(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1

"""Measures against plain definitions; the classifier on held-out labels."""

from __future__ import annotations

import os
import re

from sensorflow.llm import quality
from sensorflow.session import read_table

COLUMNS = "doc_id long, text string, kept string, quality string"
TEXTS = [None, "", "  \n\t", "a b c a b c", "x " * 60, "é #|ü <b>\n\n \né #|ü <b>\né #|ü <b> ", "one two three four",
         " ".join(f"w{i % 37}　é" for i in range(90)), " ".join(map(str, range(200))), "\x1c \x85 x\x0by"]


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    word = r"[^\x20\x09-\x0D]+"
    words = re.findall(word, text)
    lines = [x for x in text.split("\n") if re.search(word, x)]
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(again))


def test_measures_equal_plain_definitions():
    for text in TEXTS:
        assert quality.measure(text) == plain_measures(text)


def test_every_row_is_judged(spark):
    rows = [(i, t, "clash", None) for i, t in enumerate(TEXTS)] + [(None, TEXTS[8], None, None), (0, None, None, None)]
    got = quality.judge(spark.createDataFrame(rows, COLUMNS), None).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if r.kept} == {None, 8}
    assert quality.judge(spark.createDataFrame([], COLUMNS), None).count() == 0


def test_no_model_without_both_classes(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert quality.train(docs, spark.createDataFrame([(1, 1, 0), (None, 0, 0)], "doc_id long, quality int, toxic int")) is None


def test_classifier_agrees_with_labels_that_it_did_not_see(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality.train(docs, labels.where("doc_id % 3 > 0"))
    got = quality.judge(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id").where("not base_failed").collect()
    assert sum(r.kept == (r.quality == 1) for r in got) >= 0.95 * len(got) > 50

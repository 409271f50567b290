"""Scores of the language model against plain counting, and its worth on held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow.llm import language_model
from sensorflow.session import read_table


def tokens(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), " "]


def plain_scores(rows: list[tuple], weights: np.ndarray) -> dict:
    known = [tokens(t) for _, t, held_out in rows if not held_out]
    single = Counter(w for ws in known for w in ws)
    pairs = Counter(p for ws in known for p in zip(["start", *ws], ws))
    single["start"] = len(known)
    n, v = sum(map(len, known)), len(single) - 1
    out = {}
    for i, text, held_out in rows:
        ws, base, score = tokens(text), 0.0, 0.0
        for before, w in zip(["start", *ws], ws):
            count = single[w] if w != "start" else 0
            base += math.log10((count + 0.1) / (n + 0.1 * (v + 1)))
            mix = weights[single[before].bit_length()]
            score += math.log10(mix[0] / (v + 1) + mix[1] * count / max(n, 1) + mix[2] * pairs[before, w] / max(single[before], 1))
        out[i] = (held_out, len(ws), sum(w in single and single[w] > 0 for w in ws), n, base, score)
    return out


def check(spark, monkeypatch, rows: list[tuple]) -> list:
    """Compare with plain counting, with the weights that the model learned."""
    learned = []
    learn = language_model.learn_weights
    monkeypatch.setattr(language_model, "learn_weights", lambda *a: learned.append(learn(*a)) or learned[-1])
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, out boolean, chunk string, n int")
    found = language_model.score(docs, F.col("out")).collect()
    expected = plain_scores(rows, learned[0])
    assert len(found) == len(rows)
    for doc_id, *values in found:
        assert values == pytest.approx(list(expected[doc_id]), rel=1e-9)
    assert np.allclose(learned[0].sum(1), 1) and (learned[0][:, 0] > 0).all()
    return found


def made_up_texts() -> list[tuple]:
    """Texts made up for the test, in which each word mostly follows from the one before."""
    rng, rows = random.Random(2), []
    for i in range(300):
        at, words = rng.randrange(50), []
        for _ in range(rng.randint(0, 60)):
            at = (at * 7 + 3) % 50 if rng.random() < 0.8 else rng.randrange(60)
            words.append(f"W{at}é")
        rows.append((i, " ".join(words), i % 10 == 0))
    return rows + [(1000, None, False), (1001, "", True), (1002, " \t\n", False), (1003, "neu " * 40_000, True), (1004, rows[1][1], False)]


@pytest.mark.parametrize("chunk", [8_000_000, 5_000])
def test_scores_equal_plain_counting(spark, monkeypatch, chunk):
    monkeypatch.setattr(language_model, "CHUNK", chunk)
    found = check(spark, monkeypatch, made_up_texts())
    held = [r for r in found if r.held_out and r.doc_id < 1000]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_nothing_to_learn_from(spark, monkeypatch):
    check(spark, monkeypatch, [(1, "a b", True), (2, None, True)])
    check(spark, monkeypatch, [(1, "a b", False)])
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score(docs, F.lit(False)).collect() == []


def test_whole_table_is_scored(spark, tables):
    docs = {r.doc_id: r.text for r in read_table(spark, tables, "documents").collect()}
    found = language_model.score_query(spark, tables).collect()
    assert {r.doc_id: r.held_out for r in found} == {i: crc32(str(i).encode()) % 10 == 0 for i in docs}
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(tokens(t)) for i, t in docs.items()}
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_weights_are_learned_from_all_training_documents(spark, monkeypatch):
    learned, learn = [], language_model.learn_weights
    monkeypatch.setattr(language_model, "learn_weights", lambda *a: learned.append(learn(*a)) or learned[-1])
    docs = spark.createDataFrame(made_up_texts(), "doc_id long, text string, out boolean")
    for chunk in (8_000_000, 5_000):
        monkeypatch.setattr(language_model, "CHUNK", chunk)
        language_model.score(docs, F.col("out"))
    assert np.allclose(*learned)

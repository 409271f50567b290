"""Piece counts against a greedy search that builds the pieces."""

from __future__ import annotations

import random

from sensorflow.llm import wordpieces
from sensorflow.llm.pieces import MARK, read_model, tokenizer_folder


def greedy(word: str, vocabulary: set) -> int | None:
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in vocabulary), None)
        if size is None:
            return None
        word, count = word[size:], count + 1
    return count


def test_counts_equal_a_greedy_search():
    rng = random.Random(6)
    for _ in range(300):
        vocabulary = {"".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(rng.randint(1, 12))}
        counter = wordpieces.PieceCounter(sorted(vocabulary))
        for _ in range(30):
            word = "".join(rng.choices("abcd", weights=(5, 5, 5, 1), k=rng.randint(0, 15)))
            assert counter.count(word) == greedy(word, vocabulary)


def test_every_row_is_counted(spark):
    vocabulary = wordpieces.read_vocabulary(read_model(tokenizer_folder()))
    texts = [None, "", "Words and\tmore wörds", "\U00013000 x", "long" * 2000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "a b", None), (2, texts[2], None)]
    known = set(vocabulary)
    expected = []
    for key, text, _ in rows:
        counts = [greedy(MARK + w, known) for w in (text or "").split()]
        expected.append((key, len(counts), sum(c or 1 for c in counts), counts.count(None)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    assert sorted(map(tuple, wordpieces.count_tokens(frame, vocabulary).collect()), key=str) == sorted(expected, key=str)
    assert wordpieces.count_tokens(frame.limit(0), vocabulary).count() == 0

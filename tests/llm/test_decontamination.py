"""Quotations against a comparison of every item with every text."""

from __future__ import annotations

import random

from sensorflow.llm import decontamination as d


def least_edits(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_quotations_equal_a_full_comparison(spark):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdefgh  É.", k=n))
    items = [(i, text(rng.randint(32, 150))) for i in range(8)] + [(8, None), (9, "short"), (None, text(90))]
    docs = [(0, None, "x"), (1, "", "x"), (None, items[0][1], "x"), (2, items[10][1].upper(), "x")]
    for key in range(3, 60):
        item = list(items[key % 8][1])
        for _ in range(rng.randint(0, len(item) // 9)):
            at = rng.randrange(len(item))
            item[at:at + rng.randint(0, 1)] = rng.choice(["", "q", "\n"])
        docs.append((key, text(rng.randint(0, 200)) + "".join(item) + text(rng.randint(0, 50)), "x"))
    expected = set()
    for i, item in items:
        item = d.plain(item)
        if len(item) >= d.MIN_CHARS:
            found = ((k, i, least_edits(item, d.plain(t))) for k, t, _ in docs)
            expected |= {x for x in found if x[2] <= len(item) // d.CHARS_PER_EDIT}
    assert 20 < len(expected) < 60
    frames = spark.createDataFrame(docs, "doc_id long, text string, item_id string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in d.quotations(*frames).collect()} == expected
    assert d.quotations(frames[0], frames[1].limit(0)).count() == d.quotations(frames[0].limit(0), frames[1]).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Who was Ada?"), (2, "cat"), (3, " "), (4, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Say:  who was\nADA? A cat"), (2, "Who was Ad?"), (3, "concatenate"), (4, "scat cat."), (5, None)],
                                 "doc_id long, text string")
    got = {tuple(r) for r in d.quotations(docs, items).collect()}
    assert got == {(1, 1, 0, 17), (1, 2, 0, 23), (4, 2, 0, 8)}
    assert d.drop_quoting(docs, items).count() == 5


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(d, "BLOCK_CHARS", 50)
    items = spark.createDataFrame([(i, f"{i} " + "some benchmark question " * 3) for i in range(5)], "item_id long, text string")
    got = d.quotations(items.withColumnRenamed("item_id", "doc_id"), items).where("edits = 0").collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(5)]

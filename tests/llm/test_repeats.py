"""Suffix arrays and repeated bytes against plain versions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np

from sensorflow.llm import repeats
from sensorflow.llm.suffixes import suffix_array

COLUMNS = "doc_id long, text string, kept string"


def test_suffix_order():
    rng = random.Random(3)
    for n in [*range(12), 50, 301, 900]:
        for symbols in (1, 2, 5, 1000):
            text = [rng.randint(1, symbols) for _ in range(n)]
            assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(n), key=lambda i: text[i:])


def plain(texts: list) -> list:
    raws = [(t or "").encode() for t in texts]
    count = Counter(r[i:i + 400] for r in raws for i in range(len(r) - 399))
    out = []
    for r in raws:
        gone = [False] * len(r)
        for i in range(len(r) - 399):
            if count[r[i:i + 400]] > 1:
                gone[i:i + 400] = [True] * 400
        out.append((len(r), sum(gone), sum(k for k, _ in groupby(gone)), bytes(b for b, g in zip(r, gone) if not g)))
    return out


def made_up_texts() -> list:
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcde é\n", k=n))
    shared, line, long = text(390), text(450), text(3000)
    texts = [None, "", "short", "short", "z" * 399, "z" * 399, "y" * 900, "xyz" * 400, "xyz" * 300 + "!", long, long,
             long[:1200] + "#" + long[1201:], text(500) + long[700:1500] + text(100), line + text(50) + line]
    for _ in range(12):
        texts += [text(rng.randint(0, 300)) + line + text(300), text(100) + shared + text(200)]
    return texts


def test_removed_bytes_equal_a_plain_search(spark, monkeypatch):
    texts = made_up_texts()
    expected = plain(texts)
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    for hot in (repeats.HOT, 5):
        monkeypatch.setattr(repeats, "HOT", hot)
        got = sorted(repeats.remove_repeats(spark.createDataFrame(rows, COLUMNS)).collect())
        assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == expected


def compared_groups(spark, monkeypatch, texts: list, hot: int) -> list[int]:
    """Sizes of the groups that a suffix array sorts, after a check of the result."""
    split, small = repeats.in_small_groups, []

    def watched(*given):
        small.append(split(*given))
        return small[-1]

    monkeypatch.setattr(repeats, "in_small_groups", watched)
    monkeypatch.setattr(repeats, "HOT", hot)
    got = sorted(repeats.remove_repeats(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], COLUMNS)).collect())
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == plain(texts)
    return [r[1] for r in small[0][0].selectExpr("anchor", "size(starts) n").groupBy("anchor").sum("n").collect()]


def test_a_line_that_recurs_within_few_texts_is_not_compared_in_one_task(spark, monkeypatch):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcde ", k=n))
    line = text(300)
    texts = ["".join(line + text(150) for _ in range(40)) for _ in range(2)] + [text(200) + line + text(200)]
    assert all(n <= 20 for n in compared_groups(spark, monkeypatch, texts, 20))


def test_common_passages_are_found_to_the_byte(spark, monkeypatch):
    rng = random.Random(6)
    text = lambda n: "".join(rng.choices("abcde ", k=n))
    passage, line = text(700), text(130)
    texts = [text(rng.randint(0, 400)) + passage[rng.randint(0, 90):rng.randint(480, 700)] + text(rng.randint(0, 400)) for _ in range(60)]
    texts += [text(200) + line + text(300) + line + text(90) for _ in range(40)] + ["ab" * 600, "b" + "ab" * 500]
    sizes = compared_groups(spark, monkeypatch, texts, 6)
    assert sizes and max(sizes) <= 6


def test_long_texts_are_examined_in_pieces():
    rng = random.Random(1)
    raw = bytes(rng.choices(range(256), k=repeats.PIECE + 3000))
    runs = list(repeats.anchors(raw))
    assert runs[0][0] == 0 and runs[-1][1] == len(raw) - 399
    assert all(a[1] == b[0] for a, b in zip(runs, runs[1:]))
    inner = {(f + 7, e + 7, n, at + 7) for f, e, n, at in runs}
    assert len(inner & set(repeats.anchors(b"shifted" + raw))) > 0.9 * len(runs)


def test_no_rows_and_null_ids(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], COLUMNS)).count() == 0
    got = repeats.remove_repeats(spark.createDataFrame([(None, "q" * 500, None)] * 2, COLUMNS)).collect()
    assert [(r.doc_id, r.n_removed) for r in got] == [(None, 500)] * 2


def test_occurrences_of_a_common_passage_in_one_text_share_a_row(spark, monkeypatch):
    monkeypatch.setattr(repeats, "HOT", 20)
    passage = "".join(random.Random(7).choices("abcde ", k=600))
    spans = repeats.repeated_spans(spark.createDataFrame([(1, passage * 40, "x")], COLUMNS)).collect()
    assert max(len(r.spans) for r in spans) > 30

"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from sensorflow.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_variants(words: dict[str, int]) -> set[tuple]:
    near = {w: [x for x in words if one_edit_apart(w, x)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words[form[w]] if form[w] else None))
    return rows


def made_up_words() -> dict[str, int]:
    """Misspelt words made up for the test, with ties, chains of forms and a very long word."""
    rng, words = random.Random(3), {}
    letters = "abcdeéÿß"
    for _ in range(60):
        word = rng.choices(letters, k=rng.randint(5, 9))
        for _ in range(8):
            words["".join(word)] = rng.choice([3, 4, 8, 20, 50, 400])
            i = rng.randrange(len(word))
            word[i:i + rng.randint(0, 1)] = rng.choices(letters, k=rng.randint(0, 1))
    return words | {"a" * 5000: 9, "a" * 5001: 3, "chain": 3, "chains": 6, "chainso": 12, "chainsoa": 24, "chainsoab": 48}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    words = made_up_words()
    rows = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, near string")
    found = [tuple(r) for r in spelling.variants(rows).collect()]
    assert len(found) == len(words) and set(found) == plain_variants(words)


def test_neighbourhoods_hold_the_keys_of_all_words_one_edit_away():
    rng = random.Random(1)
    for _ in range(300):
        word = "".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 9)))
        i = rng.randrange(len(word))
        other = word[:i] + "".join(rng.choices("xyzabc", k=rng.randint(0, 1))) + word[i + rng.randint(0, 1):]
        assert other == "" or int(spelling.terms(other)[0].sum()) in spelling.neighbourhood(word).tolist()


def test_words_are_counted_in_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD", 3)
    texts = [None, "", "Éclair éclair ÉCLAIR hello-HELLO hello1hello ab", "filler " * 50_000, "hello", "hello"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    counts = {r.word: r.n for r in spelling.count_words(docs, min_count=2).collect()}
    assert counts == {"hello": 6, "filler": 50_000, "Éclair": 2}


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("a b",)], "text string")
    assert spelling.variants(spelling.count_words(docs)).collect() == []

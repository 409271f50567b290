"""Spelling variants: words one edit apart, each led to the commonest way it is written.

To find all words one edit apart without comparing every two, letters are first hashed to a few
symbols.  One edit of a word is at most one edit of its reduced form, so the full neighbourhood
of every reduced form is generated and joined with the reduced vocabulary.  Few symbols keep
neighbourhoods small; what meets there is then compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tasks import ensure_shared_folder, map_rows, stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
#: How many times as common a word must be to be taken for the right form of another.
MIN_RATIO = 2
#: Symbols that letters are hashed to.
SYMBOLS = 8
#: Distinct words that a task counts before it hands them on.
HELD = 300_000

#: A word's key is the sum of its symbols' values times powers of an odd base, modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(0, 1 << 63, SYMBOLS, np.uint64)


def lower_ascii(text: str) -> str:
    """The text with A-Z, and no other letters, in lower case."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of all words in whole texts that are long and common enough.

    Words are runs of Latin letters, A-Z in lower case.  Null and empty texts have none.
    """
    counted = map_rows(docs.select("text"), lambda: _Counts(min_letters), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class _Counts:
    """Counts words over many texts and hands them on when it holds many, and at the end."""

    def __init__(self, min_letters: int):
        self.min_letters, self.counts = min_letters, Counter()

    def __call__(self, text: str | None) -> list[tuple[str, int]]:
        self.counts.update(LETTERS.findall(lower_ascii(text or "")))
        return self.end() if len(self.counts) > HELD else []

    def end(self) -> list[tuple[str, int]]:
        counts, self.counts = self.counts, Counter()
        return [(w, n) for w, n in counts.items() if len(w) >= self.min_letters]


def powers(n: int) -> np.ndarray:
    """The base to the powers 0 to n - 1, modulo 2**64."""
    return np.concatenate([np.ones(1, np.uint64), np.full(n - 1, _BASE, np.uint64)]).cumprod(dtype=np.uint64)


def terms(word: str) -> tuple[np.ndarray, np.ndarray]:
    """What each letter adds to the key of a word's reduced form, and the powers used, one more than letters."""
    symbols = np.frombuffer(word.encode("utf-32-le"), np.uint32) * np.uint32(2654435761) >> np.uint32(16)
    base = powers(len(word) + 1)
    return _VALUES[symbols % SYMBOLS] * base[:-1], base


def neighbourhood(word: str) -> np.ndarray:
    """Keys of the reduced form of a word and of all forms one edit from it, each once."""
    term, base = terms(word)
    before = np.concatenate([np.zeros(1, np.uint64), term.cumsum(dtype=np.uint64)])
    after = before[-1] - before
    inverse = np.uint64(pow(_BASE, -1, 1 << 64))
    deleted = before[:-1] + after[1:] * inverse
    placed = _VALUES[:, None] * base
    replaced = before[:-1] + placed[:, :-1] + after[1:]
    inserted = before + placed + after * np.uint64(_BASE)
    return np.unique(np.concatenate([before[-1:], deleted, replaced.ravel(), inserted.ravel()]))


def _key(word: str) -> int:
    return int(terms(word)[0].sum(dtype=np.uint64).astype(np.int64))


def _larger_neighbours(key: int, word: str) -> Iterator[tuple[int, int]]:
    """Links from a reduced form to its neighbours; each pair is named by its smaller key alone."""
    near = neighbourhood(word).astype(np.int64)
    return ((key, other) for other in near[near >= key].tolist())


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words exactly one inserted, deleted or replaced letter apart.

    ``words`` has ``word`` and ``n``, each word once.  Returns ``word, n, near, near_n`` for both directions.
    """
    keyed = stored(map_rows(words.select("word", "n"), lambda: lambda word, n: [(word, n, _key(word))],
                            "word string, n long, key long"), "reduced-words")
    forms = keyed.groupBy("key").agg(F.min("word").alias("word"))
    links = map_rows(forms, lambda: _larger_neighbours, "key long, other long")
    met = links.join(forms.select(F.col("key").alias("other")), "other")
    pairs = (met.join(keyed, "key")
             .join(keyed.select(F.col("key").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n")), "other")
             .where("(key != other or word < near) and levenshtein(word, near, 1) = 1"))
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                            F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def variants(words: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Lead every word to the form that it is most likely a variant of.

    ``words`` has ``word`` and ``n``, each word once.  A word's form is its commonest near word (of
    equals, the first in code-point order), if that is at least ``min_ratio`` times as common; ``root`` is the
    last word reached by following forms.  Returns ``word, form, root, n, n_near, form_n`` for every word; ``form``
    and ``form_n`` are null, and ``root`` is the word itself, where nothing is common enough.
    """
    ensure_shared_folder(words.sparkSession)
    words = stored(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    likely = -F.col("best.less") >= min_ratio * F.col("n")
    led = stored(words.join(best, "word", "left").select(
        "word", F.when(likely, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(likely, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _last_forms(led.where("form is not null").select("word", F.col("form").alias("root")))
    return led.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                  "n", "n_near", "form_n")


def _last_forms(steps: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` to the end.  Each pass doubles the steps taken; counts rise along them, so they end."""
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if onward.join(steps, "root", "left_semi").isEmpty():
            return steps
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")

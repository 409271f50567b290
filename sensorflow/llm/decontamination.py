"""Benchmark items that documents quote, with a limited share of edits.

An item of m characters may differ in m / 12.  Cut into one piece more than it may
have edits, at least one piece of every quotation is untouched.  So one pass over
a document finds all pieces at once, and only the places around hits are compared,
with Myers' bit-parallel edit distance.  Short items count only as whole words, without edits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import read_table

from .tasks import map_rows, where_text

#: Characters of an item for each edit allowed, and the least length of items that may have any.
CHARS_PER_EDIT, MIN_CHARS = 12, 32
#: Characters of items that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000


def plain(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def distance(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of an item to any part of a text, and where the first such part ends."""
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    up, down, score = full, 0, len(item)
    best = (score, 0)
    for at, c in enumerate(text, 1):
        eq = masks.get(c, 0)
        across = (((eq & up) + up) ^ up) | eq
        plus, minus = down | ~(across | up), up & across
        score += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1, minus << 1
        eq |= down
        up, down = (minus | ~(eq | plus)) & full, plus & eq & full
        if score < best[0]:
            best = (score, at)
    return best


def allowed(item: str) -> int:
    """Edits that a quotation of an item may have."""
    return len(item) // CHARS_PER_EDIT if len(item) >= MIN_CHARS else 0


def cuts_word(text: str, first: int, end: int) -> bool:
    """Whether a stretch of text starts or ends inside a word."""
    return any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (first, end))


class Finder:
    """Finds the items in one text after another."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text) in enumerate(items):
            count = allowed(text) + 1
            cuts = [len(text) * i // count for i in range(count + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((n, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def __call__(self, key: int | None, text: str | None) -> list[tuple]:
        text = plain(text)
        best: dict[int, tuple[int, int]] = {}
        tried = set()
        for at, places in self.automaton.iter(text):
            for n, end in places:
                first = at + 1 - end
                if (n, first) in tried or best.get(n, (1,))[0] == 0:
                    continue
                tried.add((n, first))
                item = self.items[n][1]
                if len(item) < MIN_CHARS and cuts_word(text, first, at + 1):
                    continue
                slack = allowed(item)
                begin = max(0, first - slack)
                edits, stop = distance(item, text[begin:first + len(item) + slack])
                if edits <= slack and (n not in best or (edits, begin + stop) < best[n]):
                    best[n] = (edits, begin + stop)
        return [(key, self.items[n][0], edits, stop) for n, (edits, stop) in best.items()]


def quotations(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Which documents quote which items.

    ``items`` has ``item_id`` and ``text``.  Returns ``doc_id``, ``item_id``,
    ``edits`` of the best quotation and ``end``, where it ends in the document in
    lower case with single spaces; no row for a document without one.  Null texts
    quote nothing, and items that are null or empty are not looked for.  Those shorter
    than 32 characters are found as whole words without edits.  Repeated documents and items give repeated rows.  Items go to the
    tasks in blocks of bounded size, with a pass over the documents for each.
    """
    found = None
    for known in _blocks(items, 1):
        passed = map_rows(docs.select("doc_id", "text"), _start(known), "doc_id long, item_id long, edits int, end int")
        found = passed if found is None else found.union(passed)
    return found


def drop_quoting(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that quote no item, with all their columns; items under 32 characters are too common to drop documents for."""
    for known in _blocks(items, MIN_CHARS):
        docs = where_text(docs, _quotes_nothing(known))
    return docs


def _blocks(items: DataFrame, least: int) -> Iterator[list[tuple[int, str]]]:
    long = items.select("item_id", "text").where(F.length("text") >= least)
    blocks = (long.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    for block in range(blocks):
        part = long.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield [(r.item_id, t) for r in part if len(t := plain(r.text)) >= least]


def _quotes_nothing(items: list[tuple[int, str]]) -> Callable:
    def start():
        find = _start(items)()
        return lambda text: not find(None, text)

    return start


def _start(items: list[tuple[int, str]]) -> Callable:
    return lambda: Finder(items) if items else lambda key, text: []


def quotations_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that quote a benchmark item."""
    return quotations(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

"""Removal of byte strings that occur more than once in the corpus.

A window (400 bytes unless told otherwise) is repeated if the same bytes also start anywhere else.
Sorting all suffixes of a corpus in one go moves it many times over, so windows
first meet where they can match.  Each has an anchor: of its strings a quarter as long, the
one with the least hash.  Equal windows have equal anchors at the same place, and
about one position in 150 is one.  Only the surroundings of anchors that occur
again move on.  They are gathered by anchor, in blocks of bounded size; a suffix
array sorts each block, and windows with equal neighbours are repeated.  Anchors
that are too common for one task are told apart by more and more of the text around them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import read_table

from .suffixes import suffix_array
from .tasks import as_batch, map_rows, stored

WINDOW = 400
#: Window starts examined at a time, and bytes sorted at a time.
PIECE, BLOCK = 1 << 18, 1 << 19
#: An anchor with more occurrences, in one text or in many, is split by the text around it, into this many slices at a time.
HOT, SLICES = 2000, 7
_BITS = np.uint64(PIECE.bit_length())
_BASE = 0x9E3779B97F4A7C15
_UP, _DOWN = (np.cumprod(np.array([1] + [b] * (PIECE + WINDOW), np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
_MIX = np.uint64(0xD6E8FEB86659FD93)


def hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` symbols; the string may be as long as a piece with its last window."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * _UP[:len(symbols)])])
    runs = sums[length:] - sums[:-length]
    return runs * _DOWN[:len(runs)] * _MIX


def anchors(raw: bytes, window: int = WINDOW) -> Iterator[tuple[int, int, int, int]]:
    """Runs of window starts with one anchor: first, end, the anchor's hash and its place."""
    anchor = window // 4
    width = window - anchor + 1
    for base in range(0, len(raw) - window + 1, PIECE):
        part = np.frombuffer(raw, np.uint8, min(PIECE + window - 1, len(raw) - base), base)
        names = hashes(part, anchor)
        keys = (names >> _BITS << _BITS) | np.arange(len(names), dtype=np.uint64)
        padded = np.concatenate([keys, np.full(-len(keys) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
        ahead = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(padded, 1).ravel()
        count = len(part) - window + 1
        at = np.minimum(ahead[:count], behind[width - 1:width - 1 + count]) & ((np.uint64(1) << _BITS) - np.uint64(1))
        cuts = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1, [count]])
        places = at[cuts[:-1]].astype(np.int64)
        found = names[places].view(np.int64)
        yield from zip((cuts[:-1] + base).tolist(), (cuts[1:] + base).tolist(), found.tolist(), (places + base).tolist())


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Spans of repeated windows for each different text, which ``one`` and ``two``, two hashes, name.

    A row has ``spans``, an array of ``[first, end)``, which count bytes and may overlap.  Texts that occur twice or
    more are repeated as a whole and marked by a span to the end of time, -1.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.xxhash64("text").alias("one"), F.xxhash64(F.lit(1), "text").alias("two"))
    copies = texts.groupBy("one", "two").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))

    def start():
        def each(text, one, two):
            found: dict[int, int] = {}
            for _, _, name, _ in anchors(text.encode(), window):
                found[name] = found.get(name, 0) + 1
            return [(name, one, two, n) for name, n in found.items()]

        return each

    seen = stored(map_rows(texts.select("text", "one", "two"), start, "anchor long, one long, two long, n long"), "anchors")
    again = (seen.groupBy("anchor").agg(F.sum("n").alias("n"), (F.max("n") > 1).alias("again"),
                                        (F.min("one") != F.max("one")).alias("shared"))
             .where("again or shared").select("anchor", (F.col("n") > HOT).alias("hot")))
    wanted = (seen.join(again, "anchor").groupBy("one", "two")
              .agg(F.collect_set(F.struct("anchor", "hot")).alias("wanted")).join(copies, ["one", "two"]))
    near = stored(_surroundings(texts.join(wanted.withColumnRenamed("doc_id", "own"), ["one", "two"])
                                .where("doc_id <=> own").select("text", "one", "two", "wanted"), window), "surroundings")

    small, spans = in_small_groups(near, window)
    sorted_ = small.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _comparison(window), "one long, two long, first int, end int")
    whole = copies.where("n > 1").select("one", "two", F.lit(0).alias("first"), F.lit(-1).alias("end"))
    single = sorted_.union(whole).select("one", "two", F.array(F.struct("first", "end")).alias("spans"))
    return reduce(DataFrame.union, spans, single)


def _surroundings(texts: DataFrame, window: int) -> DataFrame:
    """The bytes of all windows around each wanted anchor, which stands ``back`` bytes after their start."""

    def start():
        def each(text, one, two, wanted):
            hot = {w["anchor"]: w["hot"] for w in wanted}
            raw, found = text.encode(), {}
            for first, end, name, at in anchors(raw, window):
                if name in hot:
                    found.setdefault((name, at - first, raw[first:end + window - 1]), []).append(first)
            return [(name, hot[name], back, one, two, starts, data) for (name, back, data), starts in found.items()]

        return each

    return map_rows(texts, start, "anchor long, hot boolean, back int, one long, two long, starts array<int>, bytes binary")


def in_small_groups(near: DataFrame, window: int) -> tuple[DataFrame, list[DataFrame]]:
    """Surroundings whose groups, by ``anchor``, have at most ``HOT`` occurrences, and the spans found repeated on the way.

    Equal surroundings of a hot anchor are repeated throughout, and one of them stands for all.
    Different ones are cut into slices, by how far before the anchor a window starts.  All windows of a
    slice share the bytes in its middle, whose hash is the slice's new anchor.  Slices without a
    partner drop out, and those that are still hot are cut again, down to single windows.
    """
    columns = ("anchor", "one", "two", "starts", "bytes")
    small, spans = near.where("not hot").select(*columns), []
    hot, width = near.where("hot").drop("hot"), window - window // 4 + 1
    while not hot.isEmpty():
        hot = hot.withColumn("name", F.sha2("bytes", 256))
        different = hot.groupBy("anchor", "name").agg(
            F.sum(F.size("starts")).alias("n"),
            F.first(F.struct("back", "one", "two", F.col("starts")[0].alias("start"), "bytes")).alias("row"))
        spans.append(hot.select("anchor", "name", "one", "two", "starts", F.length("bytes").alias("size"))
                     .join(different.where("n > 1").select("anchor", "name"), ["anchor", "name"])
                     .select("one", "two", F.transform("starts", lambda first: F.struct(
                         first.alias("first"), (first + F.col("size")).alias("end"))).alias("spans")))
        if width == 1:
            break
        width = -(-width // SLICES)
        slices = stored(_slices(different.select("row.*"), width, window), "slices")
        partners = slices.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
        met = slices.join(partners, "anchor")
        small = small.union(met.where(F.col("n") <= HOT).select(*columns))
        hot = met.where(F.col("n") > HOT).drop("n")
    return small, spans


def _slices(rows: DataFrame, width: int, window: int) -> DataFrame:
    """Surroundings cut where the distance from a window's start to the anchor is a multiple of ``width``."""

    def start():
        def each(back, one, two, at, data):
            last = len(data) - window
            for number in range((back - last) // width, back // width + 1):
                near, far = back - number * width, back - (number + 1) * width + 1
                first, end = max(far, 0), min(near, last)
                shared = xxhash.xxh3_64_intdigest(data[near:far + window], number) - (1 << 63)
                yield shared, back - first, one, two, [at + first], data[first:end + window]

        return each

    return map_rows(rows, start, "anchor long, back int, one long, two long, starts array<int>, bytes binary")


def _comparison(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Spans of the windows that occur again among the surroundings of the same anchor."""
        schema = pa.schema([("one", pa.int64()), ("two", pa.int64()), ("first", pa.int32()), ("end", pa.int32())])
        block: dict[bytes, list] = {}
        held, last = 0, None
        for batch in batches:
            for anchor, one, two, starts, data in zip(*((v.as_py() for v in c) for c in batch.columns)):
                if anchor != last and held > BLOCK:
                    if rows := list(_repeated(block, window)):
                        yield as_batch(rows, schema)
                    block, held = {}, 0
                last = anchor
                if data not in block:
                    held += len(data)
                block.setdefault(data, []).extend((one, two, s) for s in starts)
        if rows := list(_repeated(block, window)):
            yield as_batch(rows, schema)

    return compare


def _repeated(block: dict[bytes, list], window: int) -> Iterator[tuple]:
    """Surroundings that occur twice are repeated throughout; a suffix array finds the repeated windows of the others."""
    if not block:
        return
    symbols = np.concatenate([np.append(np.frombuffer(d, np.uint8).astype(np.int64) + 1, 257 + i)
                              for i, d in enumerate(block)])
    order = suffix_array(symbols)
    order = order[order <= len(symbols) - window]
    names = np.concatenate([hashes(symbols[i:i + PIECE + window - 1], window)
                            for i in range(0, len(symbols) - window + 1, PIECE)])
    same = names[order[1:]] == names[order[:-1]]
    again = np.zeros(len(symbols), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    base = 0
    for data, places in block.items():
        count = len(data) - window + 1
        flags = again[base:base + count] if len(places) == 1 else np.ones(count, bool)
        edges = np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(-1, 2)
        for one, two, start in places:
            for first, end in edges.tolist():
                yield one, two, start + first, start + end + window - 1
        base += len(data) + 1


def remove_repeats(docs: DataFrame, *others: str, window: int = WINDOW) -> DataFrame:
    """Every document without its repeated bytes.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the bytes left, which may cut a character).  All copies of a
    repeated string go, the first one too.  Null and short texts stay as they are, a
    null one as no bytes; every row gives a row, repeated rows and null ids included.
    ``others`` names columns to pass on; their names must differ from those above and from ``spans``,
    ``one`` and ``two``.  Strings of ``window`` bytes count as repeated.
    """
    spans = repeated_spans(docs, window).groupBy("one", "two").agg(F.flatten(F.collect_set("spans")).alias("spans"))
    text = F.coalesce("text", F.lit(""))
    found = (docs.select("doc_id", "text", *others, F.xxhash64(text).alias("one"), F.xxhash64(F.lit(1), text).alias("two"))
             .join(spans, ["one", "two"], "left").select("doc_id", "text", "spans", *others))

    def start():
        def each(key, value, cut, *rest):
            raw = (value or "").encode()
            gone = np.zeros(len(raw) + 1, np.int64)
            for span in cut or []:
                end = len(raw) if span["end"] < 0 else span["end"]
                if end - span["first"] >= window:
                    gone[span["first"]] += 1
                    gone[end] -= 1
            removed = np.cumsum(gone[:-1]) > 0
            runs = int(np.count_nonzero(np.diff(removed, prepend=False) & removed))
            return [(key, len(raw), int(removed.sum()), runs, np.frombuffer(raw, np.uint8)[~removed].tobytes(), *rest)]

        return each

    return map_rows(found, start, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
                    + "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in others))


def whole_characters(kept: str) -> Column:
    """The bytes of a column as text, without characters that were cut."""

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        return column.map(lambda b: bytes(b).decode(errors="ignore"))

    return decode(kept)


def repeats_query(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every document, a digest of what is left, and that as text."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))

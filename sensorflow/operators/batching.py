"""Count-or-time batching: cut ordered sequences into batches, in parallel.

A batch closes when it holds ``max_rows`` rows, or on the first row whose
time is ``max_seconds`` or more after the batch clock started; that row
belongs to the closing batch and the next clock starts at its time.  The
first clock starts at the key's first row; the last open batch closes at the
end.  Batches are numbered from 1 per key.

Each boundary depends on the one before, so this is a scan, not a window.
It still runs in parallel, and a key holding a large share of the rows is
split over many tasks:

1. Rows are range-partitioned on ``(keys, time, order)`` and sorted, so each
   partition holds a contiguous stretch of the global order and a hot key
   spreads over many partitions.
2. Each task summarises the key segment its partition starts with.  A batch
   entering a partition is fully described by its row count (below
   ``max_rows``) and its clock, and it closes within the first ``max_rows``
   rows or not at all.  So the summary is: the times of the first
   ``max_rows`` rows and, for a fresh batch starting after each of those rows,
   how many batches close before the segment ends and which batch is left
   open.  All these batches are followed at once while the rows stream by; those
   that close at the same row go on as one.  The key segment a
   partition ends with starts inside it, so its outcome is computed outright.
3. Tasks combine the summaries of neighbouring partitions into one of the
   same form, level by level, until a few are left.  The driver chains those:
   a few array look-ups each, no rows.  Going back down, tasks chain the
   summaries below each, from the state that it starts in.  The driver holds a
   dozen numbers per partition, whatever ``max_rows`` is.
4. Each task labels its rows from the entering state it is handed, and holds
   back only those of the batch that is still open.

Neither pass keeps more than an Arrow batch and ``max_rows`` rows in memory,
however large a partition is.
"""

from __future__ import annotations

import io
import json
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import BATCH_MAX_ROWS, BATCH_MAX_SECONDS

# Neighbouring summaries that one task combines, or the driver chains (at most ~8 MB).
SUMMARIES_PER_GROUP = 256
SUMMARY = "_part int, first_key string, last_key string, starts string, summary binary"
# Stands for a clock that the next row starts.
NO_CLOCK = -(1 << 63)


def batch_bounds(t: np.ndarray, max_rows: int, max_us: int, count: int = 0, clock: int | None = None,
                 start: int = 0) -> tuple[list[int], int, int | None]:
    """Closing positions for the times ``t[start:]`` of one key.

    ``count`` and ``clock`` describe the batch already open before
    ``start``.  Returns the positions of the rows that close a batch, and
    the open batch's count and clock after the last row.  One binary
    search per batch.
    """
    closes = []
    i, n = start, len(t)
    while i < n:
        if clock is None:
            clock = int(t[i])
        by_count = i + (max_rows - count) - 1
        by_time = i + int(np.searchsorted(t[i:n], clock + max_us, side="left"))
        e = min(by_count, by_time)
        if e < n:
            closes.append(e)
            clock = int(t[e])
            count = 0
            i = e + 1
        else:
            count += n - i
            i = n
    return closes, count, clock


class OpenBatches:
    """Follows a fresh batch from each of a segment's first ``max_rows`` rows to the segment's end.

    Fresh batch ``i`` starts after row ``i``, the row that closed the batch before it.
    ``closes`` counts the batches closed since; ``last`` is the row that closed the latest.
    """

    def __init__(self, max_rows: int, max_us: int):
        self.max_rows, self.max_us, self.rows = max_rows, max_us, 0
        self.head = self.times = self.last = self.closes = np.empty(0, np.int64)

    def add(self, t: np.ndarray) -> None:
        """Go on over the segment's next rows."""
        fresh = max(0, min(len(t), self.max_rows - len(self.head)))
        self.head = np.concatenate([self.head, t[:fresh]])
        first = self.rows - len(self.times)
        times = np.concatenate([self.times, t])
        last = np.concatenate([self.last, self.rows + np.arange(fresh)]) - first
        here = np.arange(len(times))
        onward = np.minimum(here + self.max_rows, np.searchsorted(times, times + self.max_us, side="left"))
        closed = onward < len(times)
        jump, count = np.where(closed, onward, here), closed.astype(np.int64)
        while (jump[jump] != jump).any():
            count = count + count[jump]
            jump = jump[jump]
        self.closes = np.concatenate([self.closes, np.zeros(fresh, np.int64)]) + count[last]
        last = jump[last]
        self.rows += len(t)
        self.times = times[last.min():]
        self.last = last + first

    def outcome(self) -> dict[str, np.ndarray]:
        """Per fresh batch: batches closed, and size and clock of the batch left open."""
        return {"closes": self.closes, "open_rows": self.rows - 1 - self.last,
                "open_clock": self.times[self.last - (self.rows - len(self.times))]}


def enter(seg: dict, rows: int, clock: int, max_rows: int, max_us: int) -> tuple[int, int, int, int | None]:
    """Run a summarised segment from an entering batch of ``rows`` rows and ``clock``.

    Returns ``(closes, open_rows, open_clock, first_close)``;
    ``first_close`` is the segment row closing the entering batch, or None
    when it stays open to the end.
    """
    head, n = seg["head"], int(seg["rows"])
    e = min(max_rows - rows - 1, int(np.searchsorted(head, clock + max_us, side="left")))
    if e >= n:
        return 0, rows + n, clock, None
    if e + 1 >= n:
        return 1, 0, int(head[e]), e
    return 1 + int(seg["closes"][e]), int(seg["open_rows"][e]), int(seg["open_clock"][e]), e


def _before(start: dict | None, key: str) -> tuple[int | None, int]:
    """A key's clock (None: it starts at the next row) and closed batches from before these rows."""
    clock, closed = (start or {}).get(key) or (None, 0)
    return None if clock is None else int(clock), int(closed)


def _starts(rows: pd.DataFrame) -> dict:
    """What the keys of these rows had before them: clock and closed batches, as their first rows carry it."""
    if "_closed" not in rows:
        return {}
    known = rows.loc[rows["_closed"] >= 0, ["_key", "_clock", "_closed"]].drop_duplicates("_key")
    return {key: (None if clock == NO_CLOCK else clock, closed) for key, clock, closed in
            zip(known["_key"], known["_clock"].tolist(), known["_closed"].tolist())}


def _segments(keys: list[str]) -> list[tuple[int, int]]:
    n = len(keys)
    k = np.asarray(keys, dtype=object)
    starts = [0] + (np.flatnonzero(k[1:] != k[:-1]) + 1).tolist()
    return list(zip(starts, starts[1:] + [n]))


class PartitionSummary:
    """The summary of one partition (see the module notes), built while its rows stream by.

    ``start`` may give, per key, the clock and closed-batch count the key
    had before these rows; it applies to keys that start in this partition.
    """

    def __init__(self, max_rows: int, max_us: int, start: dict | None = None):
        self.max_rows, self.max_us, self.start = max_rows, max_us, start
        self.first = OpenBatches(max_rows, max_us)
        self.keys: list[str] = []
        self.later = None

    def add(self, t: np.ndarray, keys: list[str]) -> None:
        for a, b in _segments(keys):
            if not self.keys or keys[a] != self.keys[-1]:
                self.later = (0, 0, _before(self.start, keys[a])[0]) if self.keys else None
                self.keys = [*self.keys[:1], keys[a]]
            if self.later is None:
                self.first.add(t[a:b])
                self.first_last = t[b - 1]
            else:
                closed, rows, clock = self.later
                closes, rows, clock = batch_bounds(t[a:b], self.max_rows, self.max_us, rows, clock)
                self.later = (closed + len(closes), rows, clock)
                self.last = t[b - 1]

    def packed(self) -> bytes:
        return _pack({"head": self.first.head, "rows": self.first.rows, "last": self.first_last, **self.first.outcome()},
                     None if self.later is None else (*self.later, self.last))


def _pack(first: dict, last_outcome: tuple | None) -> bytes:
    """A summary as bytes: its first key segment, and the outcome of the last key's if that starts inside."""
    parts = first if last_outcome is None else {**first, "last_outcome": np.array(last_outcome, dtype=np.int64)}
    buf = io.BytesIO()
    np.savez_compressed(buf, **parts)
    return buf.getvalue()


def _unpack(blob: bytes) -> tuple[dict, tuple | None]:
    with np.load(io.BytesIO(blob)) as z:
        seg = {name: z[name] for name in z.files}
    last_outcome = seg.pop("last_outcome", None)
    seg.update(rows=int(seg["rows"]), last=int(seg["last"]))
    return seg, None if last_outcome is None else tuple(last_outcome.tolist())


def _joined(one: dict, two: dict, max_rows: int, max_us: int) -> dict:
    """The summary of a key segment that goes on in the next partition."""
    fresh = max_rows - len(one["head"])
    e = np.minimum(max_rows - one["open_rows"] - 1, np.searchsorted(two["head"], one["open_clock"] + max_us, side="left"))
    closed = e < two["rows"]
    at = np.where(closed, e, 0)
    through = {"closes": one["closes"] + np.where(closed, 1 + two["closes"][at], 0),
               "open_rows": np.where(closed, two["open_rows"][at], one["open_rows"] + two["rows"]),
               "open_clock": np.where(closed, two["open_clock"][at], one["open_clock"]), "head": one["head"]}
    return {"rows": one["rows"] + two["rows"], "last": two["last"],
            **{name: np.concatenate([values, two[name][:fresh]]) for name, values in through.items()}}


def combine(summaries, max_rows: int, max_us: int, start: dict | None = None) -> bytes:
    """One summary for neighbouring partitions, of the same form as theirs.

    ``summaries`` yields ``(first key, last key, summary)`` in partition order.
    """
    first = later = key = None
    for first_key, last_key, blob in summaries:
        seg, last_outcome = _unpack(blob)
        if first is None:
            first = seg
        elif later is None and first_key == key:
            first = _joined(first, seg, max_rows, max_us)
        else:
            closed, rows, clock = later[:3] if first_key == key else (0, 0, _before(start, first_key)[0])
            closes, rows, clock, _ = enter(seg, rows, int(seg["head"][0]) if clock is None else clock, max_rows, max_us)
            later = (closed + closes, rows, clock, seg["last"])
        later, key = last_outcome or later, last_key
    return _pack(first, later)


def chain_partitions(summaries, max_rows: int, max_us: int, start: dict | None = None, around: dict | None = None) -> dict:
    """Hand every partition the state its first key segment starts in.

    ``summaries`` yields ``(partition, first key, last key, summary)`` in
    partition order; each is used once and dropped, so they may stream in.
    Returns per partition ``first_rows``, ``first_clock``, ``first_ids``
    (the entering batch and the batches its key closed before) and, for
    batches that cross a partition edge, their final size and close time
    (``first_total``/``first_closed_at``/``first_closed`` for the
    partition's first batch, ``last_...`` for its last).  ``start`` may give
    a key's clock and closed-batch count from before these rows.  If the partitions are
    some of many, ``around`` is the state that their combined summary got.
    """
    states: dict[int, dict] = {}
    prev_key, carry, open_b = None, None, None
    start = start or {}

    def flush(batch, total, closed_at, by_rule=False):
        for part, side in batch["members"]:
            states[part][f"{side}_total"] = int(total)
            states[part][f"{side}_closed_at"] = int(closed_at)
            states[part][f"{side}_closed"] = by_rule

    last_part = -1
    for part, first_key, last_key, blob in summaries:
        if part <= last_part:
            raise ValueError("partition summaries must arrive in partition order")
        seg, last_outcome = _unpack(blob)
        if around and last_part < 0:
            prev_key, carry = first_key, (around["first_rows"], around["first_clock"], around["first_ids"])
            if around["first_rows"]:
                open_b = {"rows": around["first_rows"], "last": None, "members": []}
        last_part = part
        st = states.setdefault(part, {})
        if carry is not None and first_key == prev_key:
            rows, clock, ids = carry
        else:
            if open_b is not None:
                flush(open_b, open_b["rows"], open_b["last"])
                open_b = None
            rows, (clock, ids) = 0, _before(start, first_key)
            clock = int(seg["head"][0]) if clock is None else clock
        st.update(first_rows=rows, first_clock=clock, first_ids=ids)
        only = last_outcome is None
        closes, o_rows, o_clock, e = enter(seg, rows, clock, max_rows, max_us)
        if e is not None:
            if open_b is not None:
                open_b["members"].append((part, "first"))
                flush(open_b, rows + e + 1, seg["head"][e], True)
                open_b = None
            if o_rows > 0 and only:
                open_b = {"rows": o_rows, "last": seg["last"], "members": [(part, "last")]}
        elif open_b is not None:
            open_b["members"].append((part, "first"))
            open_b["rows"] += seg["rows"]
            open_b["last"] = seg["last"]
            if only:
                open_b["members"].append((part, "last"))
            else:
                flush(open_b, open_b["rows"], open_b["last"])
                open_b = None
        elif only:
            open_b = {"rows": seg["rows"], "last": seg["last"], "members": [(part, "first"), (part, "last")]}
        carry, prev_key = (o_rows, o_clock, ids + closes), first_key
        if not only:
            n_closes, o_rows, o_clock, last_t = last_outcome
            n_closes += int(start[last_key][1]) if last_key in start else 0
            carry, prev_key = (o_rows, o_clock, n_closes), last_key
            if o_rows > 0:
                open_b = {"rows": o_rows, "last": last_t, "members": [(part, "last")]}
    if open_b is not None and around:
        flush(open_b, around["last_total"], around["last_closed_at"], around["last_closed"])
    elif open_b is not None:
        flush(open_b, open_b["rows"], open_b["last"])
    return states


def _in_order(rows: pd.DataFrame) -> list[tuple]:
    return list(rows.sort_values("_part")[["_part", "first_key", "last_key", "summary"]].itertuples(index=False, name=None))


def _edge_starts(rows: pd.DataFrame) -> dict:
    """What the first and last keys of summarised partitions had before these rows."""
    return {key: state for starts in rows["starts"] for key, state in json.loads(starts).items()}


def partition_states(summaries: DataFrame, count: int, max_rows: int, max_us: int) -> dict:
    """``chain_partitions`` for the summaries of ``count`` partitions, in a tree of tasks."""
    size = SUMMARIES_PER_GROUP
    group = F.floor(F.col("_part") / size).cast("int").alias("_group")
    levels = [summaries.persist(StorageLevel.MEMORY_AND_DISK)]

    def combined(key, rows):
        parts, start = _in_order(rows), _edge_starts(rows)
        edges = {k: start[k] for k in (parts[0][1], parts[-1][2]) if k in start}
        return pd.DataFrame({"_part": [key[0]], "first_key": [parts[0][1]], "last_key": [parts[-1][2]],
                             "starts": [json.dumps(edges)],
                             "summary": [combine((p[1:] for p in parts), max_rows, max_us, start)]})

    def chained_below(above):
        def chained(key, rows):
            found = chain_partitions(_in_order(rows), max_rows, max_us, _edge_starts(rows), above[key[0]])
            return pd.DataFrame({"_part": list(found), "state": [json.dumps(s) for s in found.values()]})

        return chained

    try:
        while count > size:
            count = -(-count // size)
            levels.append(levels[-1].groupBy(group).applyInPandas(combined, SUMMARY).persist(StorageLevel.MEMORY_AND_DISK))
        top = levels[-1].toPandas()
        states = chain_partitions(_in_order(top), max_rows, max_us, _edge_starts(top))
        for level in levels[-2::-1]:
            below = level.groupBy(group).applyInPandas(chained_below(states), "_part int, state string").collect()
            states = {r["_part"]: json.loads(r["state"]) for r in below}
        return states
    finally:
        for level in levels:
            level.unpersist()


class PartitionLabels:
    """Batch number, size, close time (µs) and closed-by-rule flag of a partition's rows, stretch by stretch."""

    def __init__(self, state: dict, max_rows: int, max_us: int, start: dict | None = None):
        self.state, self.ends = state, {k: v for k, v in state.items() if k.startswith("last_")}
        self.max_rows, self.max_us, self.start, self.key = max_rows, max_us, start, None

    def label(self, t: np.ndarray, keys: list[str], final: bool) -> tuple[np.ndarray, ...]:
        """Labels of the rows whose batch is known whole.

        Unless this is the partition's ``final`` stretch, the rows of the batch
        still open get none; give them again at the start of the next stretch.
        """
        n = len(t)
        batch_id, size, closed = np.zeros((3, n), dtype=np.int64)
        by_rule = np.zeros(n, dtype=bool)
        segs = _segments(keys)
        if self.key is not None and keys[0] != self.key:
            self.state = self._fresh(keys[0])
        for a, b in segs:
            state = self.state = self.state if a == 0 else self._fresh(keys[a])
            closes, _, _ = batch_bounds(t[a:b], self.max_rows, self.max_us, state["first_rows"], state["first_clock"])
            edges = [a] + [a + e + 1 for e in closes]
            open_tail = edges[-1] < b
            if open_tail:
                edges.append(b)
            for j, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
                batch_id[lo:hi] = state["first_ids"] + 1 + j
                size[lo:hi] = hi - lo
                closed[lo:hi] = t[hi - 1]
                by_rule[lo:hi] = not (open_tail and hi == b)
                crossing = []
                if j == 0 and "first_total" in state:
                    crossing.append((state, "first"))
                if final and b == n and hi == b and open_tail and "last_total" in self.ends:
                    crossing.append((self.ends, "last"))
                for known, side in crossing:
                    size[lo:hi] = known[f"{side}_total"]
                    closed[lo:hi] = known[f"{side}_closed_at"]
                    by_rule[lo:hi] = known[f"{side}_closed"]
            if closes:
                self.state = {"first_rows": 0, "first_clock": int(t[a + closes[-1]]),
                              "first_ids": state["first_ids"] + len(closes)}
        self.key = keys[-1]
        known = n if final or not open_tail else edges[-2]
        return batch_id[:known], size[:known], closed[:known], by_rule[:known]

    def _fresh(self, key: str) -> dict:
        clock, ids = _before(self.start, key)
        return {"first_rows": 0, "first_clock": clock, "first_ids": ids}


def _with_end(items):
    """Each item, and whether it is the last."""
    items = iter(items)
    held = next(items, None)
    for item in items:
        yield held, False
        held = item
    if held is not None:
        yield held, True


def key_text(keys: Sequence[str]) -> F.Column:
    """The text that identifies a key's rows in batching states."""
    return F.to_json(F.struct(*[F.col(k) for k in keys])) if keys else F.lit("")


def assign_batches(df: DataFrame, time_col: str, order: Sequence[str] = (), keys: Sequence[str] = (),
                   max_rows: int = BATCH_MAX_ROWS, max_seconds: float = BATCH_MAX_SECONDS,
                   partitions: int | None = None, start: DataFrame | None = None,
                   with_closed: bool = False, cached: list | None = None,
                   prepare: Callable[[DataFrame, tuple[str, ...]], DataFrame] | None = None) -> DataFrame:
    """Add ``batch_id`` (from 1 per key), ``batch_rows`` and ``closed_at`` to every row.

    Rows are ordered by ``time_col`` then ``order`` within each key; the
    order must identify rows uniquely, so that both passes see the same
    sequence.  ``closed_at`` is the time of the batch's last row.

    To continue an earlier run, ``start`` has a row per key: ``_key`` (``key_text`` of its
    values), ``clock`` in microseconds (null: the next row starts it) and ``closed``, the
    count of its closed batches.  The rows of its still-open batch are included in ``df``.
    It is joined to the rows, so keys may be many.  With
    ``with_closed`` a ``closed`` column tells batches closed by the count
    or time rule from those merely ended by the end of the rows.

    Finding the ranges reads ``df`` once more than dealing out its rows.  Costly work on the rows, such as
    decoding them, is better left to ``prepare``, which runs once, on rows in their place.  It
    may drop rows, and keeps the columns that it is given the names of, besides those that the result is to have.

    The sorted rows are persisted for the two passes; when ``cached`` is a
    list the persisted frame is appended to it, so a caller that runs this
    repeatedly can release it once the result is written.
    """
    keys, order = list(keys), list(order)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(c).asc_nulls_first() for c in (*keys, time_col, *order)]
    rows = df.withColumn("_key", key_text(keys))
    before = []
    if start is not None:
        before = ["_clock", "_closed"]
        rows = rows.join(start.select("_key", F.coalesce("clock", F.lit(NO_CLOCK)).alias("_clock"), F.col("closed").alias("_closed")),
                         "_key", "left").withColumns({"_clock": F.coalesce("_clock", F.lit(NO_CLOCK)),
                                                      "_closed": F.coalesce("_closed", F.lit(-1).cast("long"))})
    ranged = rows.repartitionByRange(n_parts, *sort).sortWithinPartitions(*sort)
    if prepare is not None:
        ranged = prepare(ranged, ("_key", *before))
    fields = [f for f in ranged.schema.fields if f.name not in ("_key", *before)]
    ranged = (ranged.withColumns({"_part": F.spark_partition_id(), "_t": F.unix_micros(F.col(time_col))})
              .persist(StorageLevel.MEMORY_AND_DISK))
    if cached is not None:
        cached.append(ranged)
    max_us = int(round(max_seconds * 1_000_000))

    def summarise(batches):
        summary, first, edges = PartitionSummary(max_rows, max_us), None, {}
        for pdf in batches:
            if len(pdf):
                first = int(pdf["_part"].iloc[0])
                summary.start = _starts(pdf)
                summary.add(pdf["_t"].to_numpy(dtype=np.int64), pdf["_key"].tolist())
                edges = {k: v for k, v in (edges | summary.start).items() if k in (summary.keys[0], summary.keys[-1])}
        if first is not None:
            yield pd.DataFrame({"_part": [first], "first_key": [summary.keys[0]],
                                "last_key": [summary.keys[-1]], "starts": [json.dumps(edges)],
                                "summary": [summary.packed()]})

    summaries = ranged.select("_part", "_key", "_t", *before).mapInPandas(summarise, SUMMARY)
    states = partition_states(summaries, n_parts, max_rows, max_us)

    schema = T.StructType(fields + [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("batch_rows", T.IntegerType(), False),
        T.StructField("closed_at", T.TimestampType(), False),
    ] + ([T.StructField("closed", T.BooleanType(), False)] if with_closed else []))
    cols = [f.name for f in fields]

    def label(batches):
        labels, held = None, None
        for pdf, final in _with_end(pdf for pdf in batches if len(pdf)):
            labels = labels or PartitionLabels(states[int(pdf["_part"].iloc[0])], max_rows, max_us)
            if held is not None and len(held):
                pdf = pd.concat([held, pdf], ignore_index=True)
            labels.start = _starts(pdf)
            ids, sizes, closed, by_rule = labels.label(pdf["_t"].to_numpy(dtype=np.int64), pdf["_key"].tolist(), final)
            held, out = pdf.iloc[len(ids):], pdf[cols].iloc[:len(ids)].copy()
            out["batch_id"] = ids
            out["batch_rows"] = sizes.astype("int32")
            out["closed_at"] = pd.to_datetime(closed, unit="us", utc=True)
            if with_closed:
                out["closed"] = by_rule
            yield out

    return ranged.mapInPandas(label, schema)

"""Scores of texts by an n-gram language model with deleted interpolation.

A token's probability mixes the relative frequencies of its n-grams of every order with a uniform
share for words never seen.  The mixture's weights depend on how often the context occurs.  They are
learned by expectation-maximisation on all training documents, each judged by the counts that
remain when its own are deleted.

Counts cover the whole corpus and grow with it, so no task holds them all.  Documents are dealt into chunks
of bounded size.  A chunk asks for the counts of its distinct n-grams, in slices of the space of keys; one
group adds up a slice over all chunks and answers in the order of the questions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import read_table

from .tasks import ensure_shared_folder, stored

#: Longest n-grams counted.
ORDER = 2
#: Bytes of text in a chunk, on average.
CHUNK = 8_000_000
#: Ends a text; no word holds a space.
END = b" "
#: Added to every count, and to that of one unseen word, in the base score.
ADDED = 0.1
#: Steps by which a ratio of probabilities doubles, where equal cases are gathered to learn the weights.
STEPS = 8
#: Stands for a frequency of zero among such steps.
NEVER = -10_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Tokens(dict):
    """Hashes of tokens, each worked out once."""

    def __missing__(self, token: bytes) -> int:
        self[token] = value = xxhash.xxh64_intdigest(token)
        return value


def grams(text: str | None, tokens: dict, order: int = ORDER) -> list[np.ndarray]:
    """Keys of the n-grams that end at each token of a text, for orders one and up; the last token is the end.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Before the first token stand as many start marks as an n-gram needs.
    """
    words = (text or "").encode().lower().split()
    words.append(END)
    last = np.fromiter(map(tokens.__getitem__, words), np.uint64, len(words))
    keys = [last]
    for n in range(2, order + 1):
        before = np.concatenate([np.full(1, n, np.uint64), keys[-1][:-1]])
        keys.append((before ^ before >> np.uint64(31)) * _MIX + last)
    return keys


def pack(numbers: np.ndarray) -> bytes:
    """Integers as bytes sorted by weight, which compress well where most are small."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The integers that ``pack`` was given."""
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


_ASKED = "n int, slice long, chunk long, keys binary, counts binary"
_ANSWERED = "chunk long, n int, slice long, counts binary, seen long, total long"


def ask(chunks: DataFrame, slices: int, order: int) -> DataFrame:
    """Each chunk's distinct n-grams, and how often its training documents hold them, cut into slices of keys."""
    edges = np.array([(i << 64) // slices for i in range(slices)], np.uint64)

    def run(key: tuple, docs: pa.Table) -> pa.Table:
        tokens, every, known = _Tokens(), [[] for _ in range(order)], [[] for _ in range(order)]
        for text, held_out in zip(docs.column("text"), docs.column("held_out").to_pylist()):
            for n, keys in enumerate(grams(text.as_py(), tokens, order)):
                (every if held_out else known)[n].append(keys)
        rows = []
        for n in range(order):
            trained, times = distinct(_joined(known[n]))
            keys = distinct(_joined([trained, *every[n]]))[0] if every[n] else trained
            counts = np.zeros(len(keys), np.uint64)
            counts[np.searchsorted(keys, trained)] = times
            cuts = [*np.searchsorted(keys, edges).tolist(), len(keys)]
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    rows.append((n + 1, i, key[0].as_py(), pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(counts[a:b])))
        return pa.table(dict(zip(("n", "slice", "chunk", "keys", "counts"), map(list, zip(*rows)))),
                        pa.schema([("n", pa.int32()), ("slice", pa.int64()), ("chunk", pa.int64()),
                                   ("keys", pa.binary()), ("counts", pa.binary())]))

    return chunks.groupBy("chunk").applyInArrow(run, _ASKED)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and how often each occurs."""
    keys = np.sort(keys)
    starts = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
    return keys[starts], np.diff(starts, append=len(keys))


def _joined(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *arrays])


def answer(asked: DataFrame) -> DataFrame:
    """Counts over all chunks, for each chunk in the order of its keys.

    One more row for each slice, without a chunk, says how many n-grams
    the training documents hold there, distinct (``seen``) and in ``total``.
    """
    fields = pa.schema([("chunk", pa.int64()), ("n", pa.int32()), ("slice", pa.int64()), ("counts", pa.binary()),
                        ("seen", pa.int64()), ("total", pa.int64())])

    def run(key: tuple, pieces: pa.Table) -> pa.Table:
        keys = [unpack(k.as_py()).cumsum(dtype=np.uint64) for k in pieces.column("keys")]
        counts = _joined([unpack(c.as_py()) for c in pieces.column("counts")])
        place, found = pd.factorize(_joined(keys))
        totals = np.zeros(len(found), np.uint64)
        np.add.at(totals, place, counts)
        parts = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
        n = len(parts)
        return pa.table([[*pieces.column("chunk").to_pylist(), None], [key[0].as_py()] * (n + 1), [key[1].as_py()] * (n + 1),
                         [*map(pack, parts), None], [None] * n + [int(np.count_nonzero(totals))],
                         [None] * n + [int(totals.sum())]], schema=fields)

    return asked.groupBy("n", "slice").applyInArrow(run, _ANSWERED)


def texts_with_counts(docs: pa.Table, answers: pa.Table, order: int) -> Iterator[tuple[bool, list[np.ndarray], tuple[np.ndarray, ...]]]:
    """Whether it is held out, keys and corpus counts of each text of a chunk, order by order."""
    tokens = _Tokens()
    texts = [grams(text.as_py(), tokens, order) for text in docs.column("text")]
    answers = answers.sort_by([("n", "ascending"), ("slice", "ascending")])
    ends, counts = np.cumsum([len(t[0]) for t in texts])[:-1], []
    for n, keys in enumerate(zip(*texts), 1):
        place, found = pd.factorize(np.concatenate(keys))
        pieces = answers.filter(pc.field("n") == n).column("counts")
        known = np.empty(len(found), np.int64)
        known[np.argsort(found)] = np.concatenate([unpack(c.as_py()) for c in pieces])
        counts.append(np.split(known[place], ends))
    yield from zip(docs.column("held_out").to_pylist(), texts, zip(*counts))


def frequencies(counts: Sequence[np.ndarray], tokens: int, texts: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Relative frequency of each token after its contexts, shortest first, and the bucket of its longest one.

    Buckets double in width; 0 is for contexts never seen.
    """
    found, context = [counts[0] / max(tokens, 1)], np.full(len(counts[0]), tokens)
    for shorter, longer in zip(counts, counts[1:]):
        context = np.concatenate([[texts], shorter[:-1]])
        found.append(longer / np.maximum(context, 1))
    return found, np.frexp(context.astype(np.float64))[1]


def learn_weights(cases: DataFrame, order: int) -> np.ndarray:
    """Mixture weights by bucket: first that of the uniform share, then those of orders one and up.

    ``cases`` has ``bucket``, ``ratios`` (each order's frequency over the uniform share, in rounded steps) and ``n``.
    Each bucket counts one more case, which only the uniform share explains, so that no unseen word is impossible.
    """
    rows = cases.groupBy("bucket", "ratios").agg(F.sum("n").alias("n")).orderBy("bucket", "ratios").collect()
    unseen = [(b, [NEVER] * order, 1) for b in range(65)]
    bucket, steps, n = (np.array(x) for x in zip(*((r.bucket, r.ratios, r.n) for r in rows), *unseen))
    ratios = np.column_stack([np.ones(len(n)), np.where(steps == NEVER, 0, np.exp2(steps / STEPS))])
    totals = np.bincount(bucket, n, 65)[:, None]
    weights, moved = np.full((65, order + 1), 1 / (order + 1)), 1.0
    while moved > 1e-5:
        share = weights[bucket] * ratios
        share *= (n / share.sum(1))[:, None]
        new = np.column_stack([np.bincount(bucket, s, 65) for s in share.T]) / totals
        weights, moved = new, np.abs(new - weights).max()
    return weights


def score(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """Log10 probability of every text under a model of the documents that are not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens that the training documents hold), ``train_tokens``,
    ``base_score`` (single tokens with a constant added to every count) and ``score`` for every row, repeated
    rows included.  A null or empty text is an end alone.  A null ``held_out`` counts as false.  If no document is
    for training, all words are unseen.  A long text is scored whole, in memory of one task.
    """
    ensure_shared_folder(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size, texts = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if(~F.col("held_out"))).first()
    chunks = -(-size // CHUNK) or 1
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))
    answers = stored(answer(ask(docs, chunks, order)), "ngram-counts")
    single = answers.where("chunk is null and n = 1").agg(F.sum("seen"), F.sum("total")).first()
    seen, tokens = (x or 0 for x in single)
    answers = answers.where("chunk is not null").select("chunk", "n", "slice", "counts")
    uniform = 1 / (seen + 1)

    def cases(docs: pa.Table, answers: pa.Table) -> pa.Table:
        found = [np.empty((0, order + 1), np.int32)]
        for held_out, keys, counts in texts_with_counts(docs, answers, order):
            if held_out:
                continue
            own = [np.unique(k, return_inverse=True, return_counts=True)[1:] for k in keys]
            left = [c - times[place] for c, (place, times) in zip(counts, own)]
            parts, bucket = frequencies(left, tokens - len(keys[0]), texts - 1)
            steps = [np.where(p > 0, np.rint(STEPS * np.log2(np.maximum(p, 1e-300) / uniform)), NEVER) for p in parts]
            found.append(np.column_stack([bucket, *steps]).astype(np.int32))
        equal = pd.DataFrame(np.concatenate(found)).value_counts(sort=False)
        rows = equal.index.to_frame().to_numpy(np.int32)
        return pa.table([pa.array(rows[:, 0], pa.int32()), pa.array(rows[:, 1:].tolist(), pa.list_(pa.int32())),
                         pa.array(equal.to_numpy(), pa.int64())], ["bucket", "ratios", "n"])

    def scores(docs: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        for _, keys, counts in texts_with_counts(docs, answers, order):
            parts, bucket = frequencies(counts, tokens, texts)
            mixed = sum(w * p for w, p in zip(weights[bucket].T, [uniform, *parts]))
            base = np.log10((counts[0] + ADDED) / (tokens + ADDED * (seen + 1)))
            rows.append((len(keys[0]), np.count_nonzero(counts[0]), tokens, base.sum(), np.log10(mixed).sum()))
        names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
        kinds = [pa.int64()] * 3 + [pa.float64()] * 2
        found = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, kinds)]
        return pa.table([docs.column("doc_id"), docs.column("held_out"), *found], ["doc_id", "held_out", *names])

    weights = learn_weights(_together(docs, answers, cases, "bucket int, ratios array<int>, n long"), order)
    return _together(docs, answers, scores, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, "
                     "n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _together(docs: DataFrame, answers: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run a function over each chunk's documents and the answers that it got."""
    return docs.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(run, schema)


def in_training(doc_id: str = "doc_id") -> Column:
    """False for a tenth of all documents, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 != 0


def score_query(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, learning from nine tenths of them."""
    return score(read_table(spark, folder, "documents"), ~in_training())

"""Quality rules: fixed base limits, then a classifier trained on labelled documents.

The classifier is a logistic regression over hashed word n-grams (one and two
words) and character n-grams (three characters), as shares of the document.  Its
margins are turned into probabilities on labelled documents that it was not
fitted on, weighted so that both classes count as often as in all labels.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import read_table

from .tasks import hashed_sample, map_rows, stored, where_text

MIN_WORDS = 50
#: Most words, in per cent, in repeated three-word windows.
MAX_REPEATED = 50
#: Least probability of good quality.
MIN_PROBABILITY = 0.5
#: Labelled documents of each class used for fitting and calibration.
SAMPLE = 2000
#: Hash buckets of the word n-grams, and of the character n-grams.
BUCKETS = 1 << 15
SYMBOLS = b"#*$%&|<>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    """Weights by bucket, and the line that turns a margin into a calibrated one."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, buckets: np.ndarray, shares: np.ndarray) -> float:
        margin = float(self.weights[buckets] @ shares)
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -50, 50))))


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated three-word windows.

    Words are runs of anything but ASCII white space.  A line counts as repeated
    if it has a word and equals an earlier line.  A null text has none of these.
    """
    raw = (text or "").encode()
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    inner = sum(len(w) - sum(map(w.count, _TAILS)) if not w.isascii() else len(w) for w in words)
    return (len(words), inner, sum(map(raw.count, _SYMBOLS)), len(lines) - len(set(lines)), _repeated(words))


_SYMBOLS = [bytes([b]) for b in SYMBOLS]
#: Bytes that continue a character in UTF-8.
_TAILS = [bytes([b]) for b in range(0x80, 0xC0)]


def _repeated(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    word = np.array([ids.setdefault(w, len(ids)) for w in words], np.int64)
    _, pair = np.unique(word[:-1] * len(ids) + word[1:], return_inverse=True)
    _, window, count = np.unique(pair[:-1] * len(ids) + word[2:], return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[window] > 1)
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[starts + i] = True
    return int(covered.sum())


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's n-grams, ascending, and each one's share of the n-grams of its kind."""
    words = np.fromiter(map(crc32, (text or "").lower().encode().split()), np.uint64)
    chars = np.frombuffer((text or "").encode("utf-32-le"), np.uint32).astype(np.uint64)
    buckets, shares = [], []
    for start, grams in ((0, (words, words[:-1] * _MIX + words[1:])),
                         (BUCKETS, ((chars[:-2] * _MIX + chars[1:-1]) * _MIX + chars[2:],))):
        hashed = np.concatenate(grams) * _MIX >> np.uint64(64 - BUCKETS.bit_length() + 1)
        if len(hashed):
            counts = np.bincount(hashed.astype(np.int64), minlength=BUCKETS)
            found = np.flatnonzero(counts)
            buckets.append(found + start)
            shares.append(counts[found] / len(hashed))
    if not buckets:
        return np.empty(0, np.int64), np.empty(0)
    return np.concatenate(buckets), np.concatenate(shares)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Fit and calibrate the classifier; None if the labelled documents are not of both classes.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  Of each class about
    ``sample`` labels are used, chosen by a hash of the id; a quarter of them
    calibrates.  Labels without an id, a class or a document are left out.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    sizes = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return None
    chosen = [hashed_sample(known.where(F.col("quality") == q), sample, "doc_id") for q in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = stored(map_rows(texts, lambda: lambda key, text, quality: [(key, quality, *map(np.ndarray.tolist, features(text)))],
                           "doc_id long, quality int, buckets array<int>, shares array<double>"), "quality-sample")
    size = 2 * BUCKETS
    vector = F.udf(lambda b, s: SparseVector(size, b, s), VectorUDT())
    rows = rows.select("quality", vector("buckets", "shares").alias("features"),
                       (F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(4)) == 0).alias("held")).persist()
    try:
        counts = {(r.held, r.quality): r["count"] for r in rows.groupBy("held", "quality").count().collect()}
        if len(counts) < 4:
            return None
        fit = LogisticRegression(labelCol="quality", regParam=0.01, maxIter=50).fit(rows.where("not held"))
        weights = fit.coefficients.toArray()
        margin = F.udf(lambda v: float(weights[v.indices] @ v.values), "double")
        share = F.when(F.col("quality") == 1, sizes[1] / counts[True, 1]).otherwise(sizes[0] / counts[True, 0])
        scored = rows.where("held").select("quality", array_to_vector(F.array(margin("features"))).alias("margin"),
                                           share.alias("weight"))
        line = LogisticRegression(labelCol="quality", featuresCol="margin", weightCol="weight", regParam=0.001).fit(scored)
        return QualityModel(weights, float(line.coefficients[0]), line.intercept)
    finally:
        rows.unpersist()


def judge(docs: DataFrame, model: QualityModel | None, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Measures and verdict of every document.

    A document fails the base limits if it has too few words or too many of
    them in repeated windows; it is kept if it passes them and the classifier
    gives good quality at least ``min_probability``.  Null and empty texts fail.
    Without a model the base limits decide alone.  Repeated rows are judged alike.
    """

    verdict = _verdict(model, min_probability)
    return map_rows(docs.select("doc_id", "text"), lambda: lambda key, text: [(key, *verdict(text))],
                    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                    "n_repeat_words long, base_failed boolean, kept boolean, probability double")


def _verdict(model: QualityModel | None, min_probability: float) -> Callable[[str | None], tuple]:
    def verdict(text: str | None) -> tuple:
        found = measure(text)
        failed = found[0] < MIN_WORDS or 100 * found[4] > MAX_REPEATED * found[0]
        p = None if failed or model is None else model.probability(*features(text))
        return (*found, failed, not failed and (p is None or p >= min_probability), p)

    return verdict


def keep_good(docs: DataFrame, model: QualityModel | None, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""
    verdict = _verdict(model, min_probability)
    return where_text(docs, lambda: lambda text: verdict(text)[6])


def quality_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents with a classifier trained on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return judge(docs, train(docs, read_table(spark, folder, "labels")))

"""Compressed vectors: each part of a vector is replaced by the number of its nearest codebook entry.

All arithmetic is on integers, so results are exact and the same on every machine.  Parts and
entries are compared after a Walsh-Hadamard transform, which multiplies every squared distance by
the padded length and gathers most of it in the first coefficients.  Squared differences are added up in
order of sequency, and an entry is left as soon as its sum exceeds the distance of one known to be closer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import read_table

from .tasks import ensure_shared_folder, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Steps of the integer grid for each unit of a component.
SCALE = 4096
#: Coefficients compared before entries are left out.
FIRST = 2


def transform(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of integer rows, zero-padded to a power of two, in order of sequency."""
    size = 1 << max(parts.shape[-1] - 1, 0).bit_length()
    out = np.zeros((*parts.shape[:-1], size), np.int64)
    out[..., :parts.shape[-1]] = parts
    step = 1
    while step < size:
        pairs = out.reshape(*parts.shape[:-1], -1, 2, step)
        out = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], -2).reshape(out.shape)
        step *= 2
    return out[..., sequency_order(size)]


def sequency_order(size: int) -> np.ndarray:
    """Positions of the transform's coefficients by the number of sign changes of their functions."""
    i = np.arange(size)
    signs = np.bitwise_count(i[:, None] & i) & 1
    return np.argsort((signs[:, 1:] != signs[:, :-1]).sum(1), kind="stable")


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry (of equals, the first) of each part and its squared distance, from their transforms."""
    rows, size = np.arange(len(parts)), parts.shape[1]
    begun = ((parts[:, None, :FIRST] - entries[None, :, :FIRST]) ** 2).sum(2)
    known = ((parts - entries[begun.argmin(1)]) ** 2).sum(1)
    row, entry = np.nonzero(begun <= known[:, None])
    total = begun[row, entry]
    for i in range(FIRST, size):
        total += (parts[row, i] - entries[entry, i]) ** 2
        left = total <= known[row]
        row, entry, total = row[left], entry[left], total[left]
    full = np.full(begun.shape, np.iinfo(np.int64).max)
    full[row, entry] = total
    best = full.argmin(1)
    return best, full[rows, best] // size


def largest(width: int) -> int:
    """Largest integer that a component can have for transformed squared distances to fit into 64 bits."""
    return (1 << 30) // (1 << max(width // PARTS - 1, 0).bit_length())


def _grid(vectors: pa.Array, width: int) -> np.ndarray:
    """Integer components, rows by parts by positions; short vectors are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    out[np.arange(width) < lengths[:, None]] = np.clip(values, -largest(width), largest(width)).astype(np.int64)
    return out.reshape(len(vectors), PARTS, -1)


def _assign(grid: np.ndarray, books: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    return [nearest(transform(grid[:, p]), transform(books[p])) for p in range(PARTS)]


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is neither null nor holds a null or a number that is not finite."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(column).isNotNull() & ~bad)


def fit_codebooks(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks of all vectors, parts by entries by positions; None if there are none.

    ``vectors`` has ``vec_id`` and ``vector``.  Each part's entries start as that part of the first
    vectors by id (of equal ids, by value).  A round gives every part to its nearest entry and moves each entry to
    the rounded-down mean of its parts; unused entries stay.  Tasks hand on one sum for each entry and position.
    """
    longest = vectors.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return None
    width = max(1, -(-longest // PARTS)) * PARTS
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = _grid(pa.array([r.vector for r in first], pa.list_(pa.float64())), width).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _moved(vectors.select("vector"), books, width)
    return books


def _moved(vectors: DataFrame, books: np.ndarray, width: int) -> np.ndarray:
    """The codebooks after one round."""
    parts, entries, length = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            grid = _grid(batch.column(0), width)
            for p, (best, _) in enumerate(_assign(grid, books)):
                np.add.at(total[p], best, grid[:, p])
                count[p] += np.bincount(best, minlength=entries)
        if count.any():
            yield pa.record_batch({"place": np.arange(total.size), "total": total.ravel(), "n": count.repeat(length)})

    rows = (vectors.mapInArrow(sums, "place long, total long, n long").groupBy("place")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).where("n > 0").collect())
    moved = books.copy().ravel()
    for r in rows:
        moved[r.place] = int(r.total) // r.n
    return moved.reshape(books.shape)


def digest(books: np.ndarray) -> str:
    """Hex digest of all entries' components in order, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encode(vectors: DataFrame, books: np.ndarray, *others: str) -> DataFrame:
    """``vec_id``, ``code`` (two hex digits a part), ``error`` (squared distance to the coded vector) and ``others``."""
    kept = ["vec_id", *others]
    schema = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in kept)
    width = books.shape[0] * books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _assign(_grid(batch.column(0), width), books)
            codes = np.stack([best for best, _ in found], 1).astype(np.uint8)
            yield pa.record_batch([*batch.columns[1:], pa.array([c.tobytes().hex() for c in codes], pa.string()),
                                   pa.array(sum(error for _, error in found), pa.int64())], [*kept, "code", "error"])

    return vectors.select("vector", *kept).mapInArrow(run, f"{schema}, code string, error long")


def compress(vectors: DataFrame, column: str = "embedding", label: str = "label") -> DataFrame:
    """Code every usable vector with codebooks fitted to all of them.

    Returns ``vec_id, code, error, label_error`` (errors summed over equal labels, nulls together) and
    ``codebooks_sha256``.  Unusable vectors give no row, repeated ones one each.  Vectors shorter than the
    longest count as filled up with zeros.  Components too large for exact sums (see ``largest``; 32768 at 64
    components) count as the largest that fits.  No vectors give no rows.
    """
    ensure_shared_folder(vectors.sparkSession)
    kept = usable(vectors, column).select("vec_id", F.col(column).alias("vector"), F.col(label).alias("label"))
    books = fit_codebooks(kept)
    if books is None:
        return kept.where("false").selectExpr("vec_id", "'' code", "0L error", "0L label_error", "'' codebooks_sha256")
    coded = stored(encode(kept, books, "label"), "vector-codes")
    # Few rows, and of known size once stored: Spark broadcasts them if they are small and shuffles otherwise.
    errors = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))


def compress_query(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with each one's error and that of its label."""
    return compress(read_table(spark, folder, "embeddings"))

"""Vector codes against a plain loop over integers."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np

from sensorflow.llm import vector_codes
from sensorflow.session import read_table

COLUMNS = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows: list[tuple]) -> set[tuple]:
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // 8
    cut = {i: [v[p * size:p * size + size] for p in range(8)] for i, v, _ in kept}
    books = [[cut[i][p] for i, _, _ in kept[:16]] for p in range(8)]

    def nearest(part: list[int], book: list) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(6):
        for p in range(8):
            held = defaultdict(list)
            for parts in cut.values():
                held[nearest(parts[p], books[p])[1]].append(parts[p])
            for k, parts in held.items():
                books[p][k] = [sum(c) // len(parts) for c in zip(*parts)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found, errors = [], defaultdict(int)
    for i, _, label in kept:
        best = [nearest(part, book) for part, book in zip(cut[i], books)]
        found.append((i, "".join(f"{k:02x}" for _, k in best), sum(e for e, _ in best), label))
        errors[label] += found[-1][2]
    return {(i, code, error, errors[label], digest) for i, code, error, label in found}


def made_up_vectors(width: int, n: int = 120) -> list[tuple]:
    rng = random.Random(width)
    rows = [(i, [float(np.float32(rng.gauss(i % 7, 0.3))) for _ in range(width)], rng.choice([None, 1, 2])) for i in range(n)]
    rows += [(n + i, rows[5][1], 1) for i in range(20)]  # ties
    return rows + [(-1, None, 1), (-2, [None] * width, 1), (-3, [math.nan] * width, 1), (-4, [1.0] * (width - 1) + [-math.inf], None)]


def test_codes_equal_a_plain_loop(spark):
    for width in (8, 24, 64):
        rows = made_up_vectors(width)
        frame = spark.createDataFrame([(*r, "x") for r in rows], COLUMNS).repartition(3)
        assert {tuple(r) for r in vector_codes.compress(frame).collect()} == plain_codes(rows)


def test_codes_of_the_tables(spark, tables):
    rows = [(r.vec_id, r.embedding, r.label) for r in read_table(spark, tables, "embeddings").collect()]
    found = [tuple(r) for r in vector_codes.compress_query(spark, tables).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_codes(rows)


def test_odd_vectors(spark):
    empty = spark.createDataFrame([(1, None, 1, "x")], COLUMNS)
    assert vector_codes.compress(empty).collect() == []
    rows = [(1, [3e38] * 8, 1, "x"), (2, [-3e38] * 8, 1, "x"), (3, [0.5] * 3, 1, "x"), (3, [0.5] * 3, 1, "x"), (4, [], None, "x")]
    found = vector_codes.compress(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(r.vec_id for r in found) == [1, 2, 3, 3, 4]


def test_transform_keeps_distances_and_sorts_by_sign_changes():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-9999, 9999, (2, 50, 6))
    assert (((vector_codes.transform(a) - vector_codes.transform(b)) ** 2).sum(1) == 8 * ((a - b) ** 2).sum(1)).all()
    functions = vector_codes.transform(np.eye(16, dtype=np.int64)).T
    assert (functions[:, 1:] != functions[:, :-1]).sum(1).tolist() == list(range(16))

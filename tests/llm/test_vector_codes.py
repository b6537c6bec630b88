"""Product quantisation against a version that compares every part with every entry."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from sitelens.llm.vector_codes import compress_vectors, compressed_embeddings, nearest_entries

VECTORS = "vec_id long, embedding array<float>, label int"


def test_equal_average_search_equals_comparing_all():
    rng = np.random.default_rng(0)
    for spread in (1, 3, 1000):
        for _ in range(50):
            entries, parts = rng.integers(-spread, spread + 1, (rng.integers(1, 17), 4)), rng.integers(-spread, spread + 1, (200, 4))
            squares = ((parts[:, None] - entries) ** 2).sum(axis=2)
            index, distance = nearest_entries(parts, entries)
            assert (index == squares.argmin(axis=1)).all() and (distance == squares.min(axis=1)).all()


def quantised(vectors, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks of whole-number vectors, one part position after another."""
    codes, errors, books = [], 0, []
    for part in np.split(vectors, parts, axis=1):
        book = part[:entries].copy()
        for k in range(rounds + 1):
            squares = ((part[:, None] - book) ** 2).sum(axis=2)
            nearest = squares.argmin(axis=1)
            for e in set(nearest.tolist()) if k < rounds else ():
                book[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
        codes.append(nearest), books.append(book)
        errors = errors + squares.min(axis=1)
    return np.stack(codes, axis=1), errors, np.stack(books)


def test_codes_equal_plain_quantisation(spark, scratch):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((300, 32)).astype(np.float32) / 4
    vectors[100:140] = vectors[3]
    rows = [(i, v.tolist(), None if i % 7 == 0 else i % 3) for i, v in enumerate(vectors)]
    odd = [(-1, None, 1), (-2, [None, *[0.5] * 31], 1), (-3, [float("nan")] * 32, 1), (-4, [float("-inf")] * 32, None), (-5, [], 1), (900, [1.0] * 8, 1)]
    spark.createDataFrame(odd + rows[::-1], VECTORS).repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    codes, errors, books = quantised(np.floor(vectors.astype(float) * 4096).astype(np.int64))
    by_label = Counter()
    for (_, _, label), error in zip(rows, errors.tolist()):
        by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    want = [(i, bytes(c.tolist()).hex(), e, by_label[r[2]], digest) for (i, c), e, r in zip(enumerate(codes), errors.tolist(), rows)]
    assert sorted(map(tuple, compressed_embeddings(spark, scratch).collect())) == want


def test_few_rows_and_clashing_columns(spark):
    few = spark.createDataFrame([(2, [0.5] * 8, 1), (2, [0.5] * 8, 1), (1, [0.25] * 8, 1)], VECTORS).selectExpr("*", "7 AS code", "8 AS `x y`")
    found, books = compress_vectors(few)
    assert found.columns == ["vec_id", "label", "x y", "code", "error"]
    assert sorted((r.vec_id, bytes(r.code).hex(), r.error) for r in found.collect()) == [(1, "00" * 8, 0), (2, "01" * 8, 0), (2, "01" * 8, 0)]
    assert books.shape == (8, 3, 1)


def test_empty_tables_and_refused_vectors(spark):
    found, books = compress_vectors(spark.createDataFrame([(1, None, 1)], VECTORS))
    assert found.collect() == [] and books.size == 0
    for vector in ([0.5] * 9, [40_000.0] * 64):
        with pytest.raises(ValueError):
            compress_vectors(spark.createDataFrame([(1, vector, 1)], VECTORS))

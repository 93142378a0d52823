"""Hard negatives and vector codes against brute-force versions.

All vectors are made up for the tests. They hold ties, near copies, zeros, null
and non-finite components, short vectors and rows without an id or a label.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lading.llm import hard_negatives, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, rank int"


def odd_vectors(n: int, width: int = 8, seed: int = 3) -> list[tuple]:
    rng = np.random.default_rng(seed)
    matrix = np.round(rng.normal(size=(n, width)), 1)
    matrix[n // 2:n // 2 + n // 4] = matrix[0] + np.round(rng.normal(size=(n // 4, width)) / 50, 2)
    matrix[n - 5:] = matrix[5:10]
    rows = [(i, v.tolist(), int(rng.integers(3))) for i, v in enumerate(matrix)]
    odd = [(1000, None, 1), (1001, [None] * width, 1), (1002, [float("nan")] * width, 2), (1003, rows[0][1], None),
           (1004, [float("inf")] + [0.0] * (width - 1), 0), (1010, [0.0] * width, 0), (None, rows[0][1], 0)]
    return rows + odd


def frame(spark, rows):
    return spark.createDataFrame([(*row, "clashing", 7) for row in rows], SCHEMA)


def whole(rows, scale):
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    return [(i, np.floor(scale * np.float32(v).astype(float)).astype(int), label) for i, v, label in kept]


def expected_negatives(rows, k=5):
    kept = [r for r in whole(rows, 256) if r[0] is not None and r[2] is not None]
    found = []
    for a, v, label in kept:
        if a % 10:
            continue
        score = lambda w: int(sum(x * y for x, y in zip(v.tolist(), w.tolist())))
        ranked = sorted((-score(w), i, other) for i, w, other in kept if i != a)
        for p, i, _ in [r for r in ranked if r[2] == label][:k]:
            near = [(n, s) for s, n, other in ranked if other != label and 80 * -p <= 100 * -s <= 100 * -p]
            found += [(a, i, rank, n, -p, -s) for rank, (n, s) in enumerate(near[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("width", [3, 8, 20])
def test_hard_negatives_equal_a_full_search(spark, width, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 9)
    rows = odd_vectors(160, width) + [(1005, [0.5], 1)]
    found = hard_negatives.hard_negatives(frame(spark, rows).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected_negatives(rows)


def test_hard_negatives_without_rows_or_anchors(spark):
    rows = frame(spark, odd_vectors(20))
    for vectors in (rows.limit(0), rows.where("vec_id > 1000")):
        assert hard_negatives.hard_negatives(vectors, F.col("vec_id") == 4).count() == 0


def test_rare_labels_fill_their_windows_from_low_scores(spark):
    rows = [(i, [1.0, 0.0] if i else [-1.0, 0.1], i % 50) for i in range(200)]
    found = hard_negatives.best_rows(
        frame(spark, rows), frame(spark, rows[:1]).toArrow(), np.full((1, 1), hard_negatives.LOWEST),
        np.full((1, 1), hard_negatives.HIGHEST), 5, True, 256)
    assert sorted(r.vec_id for r in found.collect()) == [50, 100, 150]


def expected_codes(rows, n_entries, parts=4):
    kept = sorted((r for r in whole(rows, 1024)), key=lambda r: (r[0] is None, r[0] or 0))
    cut = np.stack([v.reshape(parts, -1) for _, v, _ in kept])
    books = cut[:n_entries].transpose(1, 0, 2).copy()
    nearest = lambda: ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
    for _ in range(4):
        entry = nearest().argmin(axis=2)
        for p, e in np.ndindex(*books.shape[:2]):
            if (members := cut[entry[:, p] == e, p]).size:
                books[p, e] = members.sum(axis=0) // len(members)
    entry, error = nearest().argmin(axis=2), nearest().min(axis=2).sum(axis=1).tolist()
    by_label = {}
    for (_, _, label), e in zip(kept, error):
        by_label[label] = by_label.get(label, 0) + e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return {(i, "".join(f"{x:02x}" for x in code), e, by_label[label], digest)
            for (i, _, label), code, e in zip(kept, entry.tolist(), error)}


@pytest.mark.parametrize("n_entries", [1, 60, 256])
def test_codes_equal_a_full_search(spark, n_entries):
    rows = odd_vectors(200)
    found = vector_codes.vector_codes(frame(spark, rows).repartition(3), n_entries=n_entries)
    assert set(map(tuple, found.collect())) == expected_codes(rows, n_entries)


def test_vectors_without_a_code(spark):
    rows = frame(spark, odd_vectors(20))
    assert vector_codes.vector_codes(rows.limit(0)).count() == 0
    assert vector_codes.vector_codes(rows.where("vec_id between 1000 and 1002")).count() == 0
    short = vector_codes.vector_codes(rows.union(frame(spark, [(2000, [1.0], 1)]))).where("vec_id = 2000").first()
    assert short.code is None and short.error is None
    with pytest.raises(ValueError):
        vector_codes.vector_codes(frame(spark, [(1, [1.0, 2.0, 3.0], 1)]))


def test_tree_leaves_children_out():
    rng = np.random.default_rng(5)
    centres = rng.integers(-9000, 9000, (16, 4))
    entries = (centres[rng.integers(16, size=256)] + rng.integers(-20, 20, (256, 4))).astype(float)
    queries = entries[rng.integers(256, size=50)] + rng.integers(-5, 5, (50, 4))
    seen = []
    squares = vector_codes.squares
    tree = vector_codes.build(entries, np.arange(256))
    try:
        vector_codes.squares = lambda q, p: seen.append(len(q) * len(p)) or squares(q, p)
        entry, best = vector_codes.nearest(tree, entries, queries)
    finally:
        vector_codes.squares = squares
    every = squares(queries, entries)
    assert (entry == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()
    assert sum(seen) < every.size / 2

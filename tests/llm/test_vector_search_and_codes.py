"""Vector codes and exact search against plain versions that compare everything with everything."""

import hashlib

import numpy as np
import pytest

from bazaar.llm import exact_search, queries
from bazaar.llm.exact_search import best_products, largest_products
from bazaar.llm.vector_codes import assign, compress, squared_distances

SCHEMA = "vec_id long, label int, embedding array<float>, code string, nearest string"
NAN, INFINITE = float("nan"), float("inf")
ODD = [None, [], [None] * 8, [NAN] * 8, [INFINITE] + [0.0] * 7, [1.0] * 3, [3e38] * 8]


def rows(n=300, width=8, seed=1):
    """Vectors with copies, ties and zeros, then odd ones under ids of their own."""
    x = np.random.default_rng(seed).normal(size=(n, width)).astype(np.float32).round(1)
    x[1::7], x[5] = x[0], 0
    known = [(i, None if i % 11 == 0 else i % 3, v.tolist(), "mine", "too") for i, v in enumerate(x)]
    return known, known + [(1000 + 20 * i, 1, v, "mine", "too") for i, v in enumerate(ODD)]


def test_moved_entries_are_enough():
    draw = np.random.default_rng(0)
    points, entries = draw.integers(-9, 9, (400, 3)), draw.integers(-9, 9, (20, 3))
    nearest, distance = assign(points, entries, np.ones(20, bool), np.full(400, -1), np.full(400, -1))
    for _ in range(10):
        moved = draw.random(20) < 0.3
        entries = np.where(moved[:, None], draw.integers(-9, 9, (20, 3)), entries)
        nearest, distance = assign(points, entries, moved, nearest, distance)
        whole = squared_distances(points, entries)
        assert (nearest == whole.argmin(axis=1)).all() and (distance == whole.min(axis=1)).all()


def test_large_numbers_stay_exact():
    points = np.array([[(1 << 27) - 1, 0], [-(1 << 27) + 1, 1]])
    assert squared_distances(points, points).tolist() == [[0, (2 * ((1 << 27) - 1)) ** 2 + 1], [(2 * ((1 << 27) - 1)) ** 2 + 1, 0]]


def lloyd(x, entries, rounds):
    """Codes, errors and codebooks of four parts, every part compared with every entry in every round."""
    parts = np.split(x, 4, axis=1)
    books = [p[:entries].copy() for p in parts]
    apart = lambda p, b: np.stack([((p - e) ** 2).sum(axis=1) for e in b], axis=1)
    for _ in range(rounds):
        for p, b in zip(parts, books):
            own = apart(p, b).argmin(axis=1)
            for i in set(own.tolist()):
                b[i] = p[own == i].sum(axis=0) // (own == i).sum()
    found = [apart(p, b) for p, b in zip(parts, books)]
    return np.stack([f.argmin(axis=1) for f in found], axis=1), sum(f.min(axis=1) for f in found), books


def test_codes_equal_plain_rounds(spark):
    known, given = rows()
    x = np.floor(1024 * np.array([r[2] for r in known], np.float32).astype(float)).astype(np.int64)
    codes, errors, books = lloyd(x, 32, 4)
    found, codebooks = compress(spark.createDataFrame(given, SCHEMA), entries=32)
    assert all((a == b).all() for a, b in zip(codebooks, books))
    assert {r.row.vec_id: (r.nearest, r.error) for r in found.collect()} == {i: (c, e) for i, (c, e) in enumerate(zip(codes.tolist(), errors.tolist()))}
    assert found.select("row.code", "row.nearest").distinct().collect() == [("mine", "too")]


def test_few_or_no_vectors_are_encoded(spark):
    found, codebooks = compress(spark.createDataFrame([(1, 1, [0.5] * 6, "", "")] * 2, SCHEMA))
    assert [r.error for r in found.collect()] == [0, 0] and [b.shape for b in codebooks] == [(2, 2), (2, 2), (2, 1), (2, 1)]
    for given in ([], [(1, 1, None, "", "")]):
        assert compress(spark.createDataFrame(given, SCHEMA)).rows.count() == 0


def products(known, k):
    x = np.floor(64 * np.array([r[2] for r in known], np.float32).astype(float)).astype(np.int64)
    whole, ids = x @ x.T, np.arange(len(x))
    return [(i, rank + 1, j, whole[i, j]) for i in ids[::20].tolist()
            for rank, j in enumerate([j for j in np.lexsort((ids, -whole[i])).tolist() if j != i][:k])]


@pytest.mark.parametrize("block", [exact_search.BLOCK, 50])
def test_search_equals_comparing_all(spark, monkeypatch, block):
    monkeypatch.setattr(exact_search, "BLOCK", block)
    known, given = rows()
    vectors = spark.createDataFrame(given + given[:30], SCHEMA)  # repeated rows count once
    found = largest_products(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == products(known, 20)


def test_segments_never_lose_a_result():
    draw = np.random.default_rng(5)
    x = (draw.normal(size=(3000, 64)) + 4 * draw.normal(size=(30, 64))[draw.integers(0, 30, 3000)]).round().astype(np.int64) * 50
    ids = np.arange(3000)
    row, vector, score = best_products(x[:300], ids[:300], x, ids, 5)
    whole = x[:300] @ x.T
    whole[ids[:300], ids[:300]] = -(1 << 62)
    best = np.argsort(-whole, axis=1, kind="stable")[:, :5]
    assert vector.reshape(300, 5).tolist() == best.tolist() and (score == whole[row, vector]).all()


def test_few_or_no_vectors_are_found(spark):
    two = spark.createDataFrame([(0, 1, [1.0, 2.0], "", ""), (1, 1, [1.0, -1.0], "", "")], SCHEMA)
    assert [tuple(r) for r in largest_products(two, two).orderBy("query_id").collect()] == [(0, 1, 1, -4096), (1, 1, 0, -4096)]
    assert largest_products(two.limit(0), two).count() == largest_products(two, two.limit(0)).count() == 0


def test_queries_over_a_folder_of_vectors(spark, tmp_path):
    known, given = rows()
    spark.createDataFrame(given, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    x = np.floor(1024 * np.array([r[2] for r in known], np.float32).astype(float)).astype(np.int64)
    errors = dict(zip((r[0] for r in known), lloyd(x, 256, 4)[1].tolist()))
    books = hashlib.sha256(",".join(str(v) for b in lloyd(x, 256, 4)[2] for v in b.ravel()).encode()).hexdigest()
    codes = lloyd(x, 256, 4)[0]
    label = {r[0]: r[1] for r in known}
    found = queries.compressed_vectors(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == {
        (i, bytes(codes[i].tolist()).hex(), e, sum(errors[j] for j in errors if label[j] == label[i]), books) for i, e in errors.items()}
    found = queries.most_similar_vectors(spark, str(tmp_path)).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == products(known, 20)

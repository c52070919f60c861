"""Vector codes, hard negatives and exact search against plain loops."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from starloom.llm import hard_negatives, vector_codes, vector_search

NOTHING = float("nan"), float("inf")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Clustered vectors with ties, repeated rows, odd components and columns whose names the operators use."""
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 0.2, (4, 32))
    found = []
    for i in range(400):
        vector = np.float32(centres[i % 4] + rng.normal(0, 0.08, 32)).tolist()
        found.append((i, vector, [3, None, 1, 2][i % 4] if i % 9 else 3))
    found += [(400, found[4][1], 1), (401, found[4][1], 2), (402, None, 1), (403, [None] * 32, 1), (404, [0.0] * 32, 2)]
    found += [(405 + i, [x, *found[i][1][1:]], 1) for i, x in enumerate(NOTHING)]
    found += [found[0], found[0], found[100], found[13]]
    return found


@pytest.fixture(scope="module")
def vectors(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    return frame.withColumns({"id": F.lit("a"), "code": F.lit(1), "score": F.lit(2), "rank": F.lit(3)}).repartition(3)


def usable(rows: list[tuple], scale: int) -> list[tuple]:
    return [(i, [math.floor(x * scale) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]


def test_codes_equal_those_of_plain_loops(vectors, rows):
    kept = sorted(usable(rows, 256))
    parts = [[np.array(v[p:p + 2]) for _, v, _ in kept] for p in range(0, 32, 2)]
    books = [part[:64] for part in parts]

    def nearest(point, book):
        return min((int(((point - entry) ** 2).sum()), n) for n, entry in enumerate(book))

    for _ in range(2):
        for p, (part, book) in enumerate(zip(parts, books, strict=True)):
            near = [nearest(x, book)[1] for x in part]
            books[p] = [sum(x for x, n in zip(part, near, strict=True) if n == e) // near.count(e) if e in near else book[e]
                        for e in range(64)]
    found = vector_codes.fit(vectors)
    assert found.tolist() == [[e.tolist() for e in book] for book in books]
    coded = vector_codes.encode(vectors, found)
    assert coded.columns == ["vec_id", "label", "id", "code", "score", "rank", "code_", "error"]
    expected = []
    for r, (i, _, _) in enumerate(kept):
        best = [nearest(part[r], book) for part, book in zip(parts, books, strict=True)]
        expected.append((i, bytes(n for _, n in best), sum(d for d, _ in best)))
    assert sorted((r.vec_id, bytes(r["code_"]), r.error) for r in coded.collect()) == sorted(expected)


def test_a_grid_that_forgets_and_confuses_cells_still_finds_the_nearest(monkeypatch):
    rng = np.random.default_rng(1)
    book, points = rng.integers(-90, 90, (64, 4)), rng.integers(-120, 120, (3000, 4))
    distance = ((points[:, None] - book) ** 2).sum(2)
    monkeypatch.setattr(vector_codes, "CELLS", 500)
    monkeypatch.setattr(vector_codes, "_hashed", lambda cells: (cells.sum(1) % 900).astype(np.uint64))
    grid = vector_codes.Grid(book)
    for at in range(0, 3000, 300):
        entry, least = grid.nearest(points[at:at + 300])
        assert entry.tolist() == distance[at:at + 300].argmin(1).tolist()
        assert least.tolist() == distance[at:at + 300].min(1).tolist()


@pytest.mark.parametrize("size", [hard_negatives.BLOCK_VECTORS, 60])
def test_hard_negatives_equal_those_of_plain_loops(vectors, rows, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", size)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 5)
    kept = [r for r in usable(rows, 256) if r[2] is not None]
    expected = []
    for i, anchor, label in {r[0]: r for r in kept if r[0] % 10 == 0}.values():
        scored = sorted((-int(np.dot(anchor, v)), j, other) for j, v, other in kept if j != i)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 30 * -minus <= 100 * -s[0] <= 90 * -minus][:10]
            expected += [(i, positive, n, j, -minus, -m) for n, (m, j, _) in enumerate(inside, 1)]
    found = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(expected) > 500
    assert sorted(map(tuple, found)) == sorted(expected)


def test_search_with_repeated_queries(vectors, rows):
    kept = usable(rows, 1024)
    expected = []
    for i, query, _ in {r[0]: r for r in kept if r[0] % 100 == 0}.values():
        best = sorted((-int(np.dot(query, v)), j) for j, v, _ in kept if j != i)[:10]
        expected += [(i, n, j, -minus) for n, (minus, j) in enumerate(best, 1)]
    assert sorted(map(tuple, vector_search.top_products(vectors, F.col("vec_id") % 100 == 0).collect())) == sorted(expected)


def test_empty_tables_and_vectors_without_components(spark):
    fields = "vec_id long, embedding array<float>, label int"
    for given, pairs in (([], 0), ([(i, [], i % 2) for i in range(4)], 12)):
        table = spark.createDataFrame(given, fields)
        assert vector_search.top_products(table, F.lit(True)).count() == pairs
        coded = vector_codes.encode(table, vector_codes.fit(table)).collect()
        assert [r.error for r in coded] == [0] * len(given)
        # Each has one positive and two negatives, all with a score of zero.
        assert hard_negatives.mine(table, F.lit(True)).count() == 2 * len(given)

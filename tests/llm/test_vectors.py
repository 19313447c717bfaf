import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_near_duplicates import smallest_reachable
from usagebook.llm import embedding_duplicates, nearest_vectors

VECTORS = "vec_id long, embedding array<float>, label int, cell int, key int"
ODD = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [1.0, 2.0]]


def made_up(random, n):
    """Random vectors, groups of close ones, chains, scaled and exact copies, and a hot group."""
    rows = []
    while len(rows) < n:
        base = random.normal(size=8)
        rows += [base + random.normal(size=8) * random.choice([0, 0.02, 0.3, 0.5]) for _ in range(random.integers(1, 7))]
    hot = random.normal(size=8)
    rows += [hot + random.normal(size=8) * 0.01 for _ in range(n // 3)] + [rows[0]] * 5 + [rows[1] * 3]
    return np.array(rows, np.float32)


def table(spark, points):
    rows = [(i, p.tolist(), 1, 2, 3) for i, p in enumerate(points)] + [(10_000 + i, v, 1, 2, 3) for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows, VECTORS)


@pytest.mark.parametrize("block", [4096, 100])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    points = made_up(np.random.default_rng(block), 300)
    u = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    close = np.triu(u @ u.T >= 0.9, 1)
    links = np.argwhere(close)
    component = smallest_reachable(range(len(u)), links.tolist())
    count = (close | close.T).sum(1)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates.link_embeddings(table(spark, points)).collect()}
    want = {i: (count[i], component[i], component[i] == i) for i in range(len(u))}
    assert got == want | {10_000 + i: (0, 10_000 + i, True) for i in range(len(ODD))}


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "PER_CELL", 60)
    monkeypatch.setattr(nearest_vectors, "PART", 25)
    points = made_up(np.random.default_rng(5), 300)
    whole = np.floor(256 * points.astype(float)).astype(int)
    want = []
    for q in range(0, len(points), 10):
        order = sorted((-int(whole[q] @ whole[i]), i) for i in range(len(points)) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(order)]
    # Zero vectors take part, with score 0.
    docs = table(spark, points).where("vec_id != 10002")
    got = nearest_vectors.search(docs, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want


def test_far_cells_are_not_sent():
    centres = np.array([[100.0, 0], [-100.0, 0], [0, 100.0]])
    needed = nearest_vectors.needed_cells(centres, np.array([1.0, 1, -1]), np.array([1.0, 1, 1]), np.array([10, 10, 3]), 5)
    assert needed.tolist() == [[True, False, False], [False, True, False], [False, False, False]]


def test_empty_and_tiny_tables(spark):
    none = spark.createDataFrame([], VECTORS)
    assert embedding_duplicates.link_embeddings(none).count() == 0
    assert nearest_vectors.search(none, F.lit(True)).count() == 0
    few = spark.createDataFrame([(50, [1.0, 0.0], 0, 0, 0), (7, [1.0, 0.0], 0, 0, 0), (8, [0.0, 1.0], 0, 0, 0)], VECTORS)
    assert [tuple(r) for r in nearest_vectors.search(few, F.col("vec_id") == 50).orderBy("rank").collect()] == [
        (50, 1, 7, 65536), (50, 2, 8, 0)]


def test_repeated_rows_and_rarer_lengths(spark):
    rows = [(50, [1.0, 0.0])] * 3 + [(7, [1.0, 0.0]), (8, [0.0, 1.0])] + [(50 + i, [1.0, 2.0, 3.0]) for i in (1, 2)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_vectors.search(vectors, F.col("vec_id").isin(7, 51))
    assert sorted(map(tuple, got.collect())) == [(7, 1, 50, 65536), (7, 2, 8, 0), (51, 1, 52, 14 * 65536)]
    links = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates.link_embeddings(vectors).collect()}
    assert links == {50: (3, 7), 7: (3, 7), 8: (0, 8), 51: (1, 51), 52: (1, 51)}

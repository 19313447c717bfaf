import numpy as np
import pytest

from usagebook.llm import whitening

VECTORS = "vec_id long, embedding array<float>, n int, component string"


@pytest.mark.parametrize("values", [[9, 5, 4, 3, 1, 0.1], [7, 7, 7, 2, 2, 1], [1e6, 3, 1e-3, 1e-6, 0, 0], [0] * 6, [2]])
def test_components_equal_a_full_decomposition(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    for bound in (0.05, 1.5, 2.5, 8, 1e7):
        assert whitening.eigenvalues_above(bound, matrix) == sum(v > bound for v in values)
    low, high, count = whitening.interval_of_largest(matrix, 2)
    assert count == sum(v >= values[min(1, len(values) - 1)] > 0 for v in values)
    if count:
        found, vectors = whitening.components_between(matrix, low, high, count)
        assert np.allclose(found, values[:count], rtol=0, atol=1e-13 * max(values) * 10)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(values))
        assert np.allclose(vectors.T @ vectors, np.eye(count))


def whole_numbers(vectors):
    return np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(int) + 100_000


def check(rows, vectors):
    """Rows are the whitened components of ``vectors`` alone, given by id."""
    x = np.array([whole_numbers(v) for _, v in vectors])
    n = len(x)
    away = x - x.mean(0)
    covariance = away.T @ away / n
    values, directions = (a[..., ::-1] for a in np.linalg.eigh(covariance))
    found = min(8, len(values))
    assert len(rows) == n * found
    exact = {i: int(((n * v.astype(object) - x.astype(object).sum(0)) ** 2).sum()) for (i, _), v in zip(vectors, x)}
    for c in range(1, found + 1):
        got = {r.vec_id: r for r in rows if r.component == c}
        want = away @ directions[:, c - 1] / np.sqrt(values[c - 1])
        whitened = np.array([got[i].whitened for i, _ in vectors])
        assert min(np.abs(whitened - want).max(), np.abs(whitened + want).max()) < 1e-8
        for i, r in got.items():
            assert (r.n, r.deviation) == (n, exact[i]) and r.identity_error < 1e-9
            assert abs(r.explained - values[c - 1] / np.trace(covariance)) < 1e-12


def test_whitened_vectors_equal_a_plain_version(spark):
    random = np.random.default_rng(2)
    good = [(i, (random.normal(size=12) * np.arange(1, 13) / 10 + 3).tolist()) for i in range(200)]
    good += [(200 + i, good[0][1]) for i in range(70)]
    short = [(300 + i, random.normal(size=3).tolist()) for i in range(9)]
    odd = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    rows = [(i, v, 1, "x") for i, v in good + short] + [(400 + i, v, 1, "x") for i, v in enumerate(odd)]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    check([r for r in got if r.vec_id < 300], good)
    check([r for r in got if r.vec_id >= 300], short)


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0], 1, "")], [(None, [1.0, 2.0], 1, "")] * 5):
        assert whitening.whiten(spark.createDataFrame(rows, VECTORS)).isEmpty()


def test_repeated_rows_and_null_ids_count(spark):
    rows = [(1, [0.0, 1.0], 1, "")] * 3 + [(None, [4.0, 1.0], 1, "")]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted((r.vec_id or 0, r.component, r.n, round(abs(r.whitened), 9)) for r in got) == [
        (0, 1, 4, round(3 ** 0.5, 9))] + [(1, 1, 4, round(3 ** -0.5, 9))] * 3


def test_a_deviation_beyond_a_long_is_null(spark):
    rows = [(1, [0.0], 1, ""), (2, [4e9], 1, "")]
    assert {r.deviation for r in whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect()} == {None}

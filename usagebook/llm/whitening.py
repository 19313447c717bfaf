"""Whitening of embeddings: their strongest principal components, scaled to variance one.

The sums and the covariance of all vectors are gathered in passes over the table, in which each task
adds up its own rows. The eigenvalues that are wanted are then located and solved for as FEAST does:

* The number of eigenvalues above a bound is read off the signs of an elimination's pivots (the
  inertia). Halving finds an interval that holds just the largest ones.
* A contour around this interval is crossed at a few complex points. Solving the shifted covariance
  for some vectors at each of them, and adding up, leaves the part of the vectors that lies in the
  interval's eigenspace; a Rayleigh-Ritz step separates the components in it.
* The components found must be as many as the inertia has counted, so none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
# Entries become whole numbers, so that sums are exact: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000
POINTS = 8  # on the upper half of the contour; the lower half mirrors it
MOST_ROUNDS = 200
_EPS = np.finfo(float).eps
_LONG = 2.0 ** 63


def eigenvalues_above(bound: float, matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``: the positive pivots of ``matrix - bound``."""
    rest, above = matrix - bound * np.eye(len(matrix)), 0
    while len(rest) and (sizes := np.abs(rest)).max() > 0:
        k = int(np.diag(sizes).argmax())
        if sizes[k, k] >= 0.6 * sizes.max():
            pivot = [k]
            above += int(rest[k, k] > 0)
        else:  # two rows whose block has an eigenvalue of either sign
            pivot = list(np.unravel_index(sizes.argmax(), sizes.shape))
            above += 1
        others = np.setdiff1d(np.arange(len(rest)), pivot)
        across = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(rest[np.ix_(pivot, pivot)], across.T)
    return above


def interval_of_largest(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """Bounds around the ``wanted`` largest eigenvalues of a covariance, and how many lie between them.

    These are more where equal eigenvalues can't be parted, and fewer where the others are zero.
    """
    high = np.abs(matrix).sum(1).max() * (1 + 1e-6)
    low = high * len(matrix) * _EPS * 8
    count = eigenvalues_above(low, matrix) if high > 0 else 0
    upper = high
    while count > wanted and upper - low > 1e-13 * high:
        middle = (low + upper) / 2
        found = eigenvalues_above(middle, matrix)
        if found >= wanted:
            low, count = middle, found
        else:
            upper = middle
    return low, high, count


def components_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between two bounds, largest first, and their unit eigenvectors as columns."""
    size = len(matrix)
    middle, radius = (low + high) / 2, (high - low) / 2
    places, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 - places))
    tries = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 8)))
    for _ in range(MOST_ROUNDS):
        inside = sum(weight / 2 * (radius * turn * np.linalg.solve((middle + radius * turn) * np.eye(size) - matrix, tries)).real
                     for turn, weight in zip(turns, weights))
        basis = np.linalg.qr(inside)[0]
        values, mixes = np.linalg.eigh(basis.T @ matrix @ basis)
        tries = basis @ mixes
        chosen = np.argsort(-values)[:count]
        left_over = np.abs(matrix @ tries[:, chosen] - tries[:, chosen] * values[chosen]).max()
        if (values > low).sum() == count and left_over <= 50 * size * _EPS * high:
            return values[chosen], tries[:, chosen]
    raise ArithmeticError(f"the {count} largest components were not all found")


@dataclass
class Whitening:
    """What turns vectors of one length into whitened components."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def apply(self, deviations: np.ndarray) -> np.ndarray:
        return deviations / self.rows @ self.directions / np.sqrt(self.variances)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows whose vector is there and has finite entries only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & finite)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors in a batch, where they are and their entries as whole numbers."""
    column = batch.column("embedding")
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == length)
        entries = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        whole = np.floor(entries * SCALE) + SHIFT
        if np.abs(whole).max() >= 2.0 ** 53:
            raise OverflowError("an embedding's entry is too large to be a whole number of its own")
        yield at, whole.astype(np.int64).reshape(len(at), length)


def _added(vectors: DataFrame, share: Callable[[np.ndarray], np.ndarray], kind: type) -> dict[int, np.ndarray]:
    """The sum of ``share(rows)`` over all rows, for each length of vectors.

    A task sums its own rows first. Then each row of these matrices is summed in one task, so that the
    driver gets a single matrix, however many tasks there are.
    """
    columns = "length int, line int, numbers binary"

    def packed(sums: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in sums], pa.int32()), pa.array([k[1] for k in sums], pa.int32()),
             pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["length", "line", "numbers"])

    def of_task(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, rows in _by_length(batch):
                length = rows.shape[1]
                sums[length] = sums.get(length, 0) + share(rows)
        yield packed({(length, line): x for length, lines in sums.items() for line, x in enumerate(lines)})

    def of_tasks(batches):
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for length, line, numbers in zip(*(c.to_pylist() for c in batch.columns)):
                sums[length, line] = sums.get((length, line), 0) + np.frombuffer(numbers, kind)
        yield packed(sums)

    parts = vectors.select("embedding").mapInArrow(of_task, columns)
    found = parts.repartition("length", "line").mapInArrow(of_tasks, columns).collect()
    lines = {length: [] for length in sorted({row.length for row in found})}
    for row in sorted(found, key=lambda row: row.line):
        lines[row.length].append(np.frombuffer(row.numbers, kind))
    return {length: np.stack(x) for length, x in lines.items()}


def fit(vectors: DataFrame, components: int = COMPONENTS) -> tuple[dict[int, Whitening], dict[int, float]]:
    """The whitening for each length of vectors, and how far whitened vectors' covariance is from the identity."""
    counts = _added(vectors, lambda x: np.concatenate([[len(x)], x.sum(0)])[None], np.int64)
    totals = {length: (int(x[0, 0]), x[0, 1:]) for length, x in counts.items()}

    def products(rows: np.ndarray) -> np.ndarray:
        n, sums = totals[rows.shape[1]]
        centred = (n * rows - sums) / n
        return centred.T @ centred

    fits = {}
    for length, x in _added(vectors, products, np.float64).items():
        covariance = (x + x.T) / 2 / totals[length][0]
        low, high, count = interval_of_largest(covariance, min(components, length))
        values, directions = components_between(covariance, low, high, count) if count else (np.zeros(0), np.zeros((length, 0)))
        fits[length] = Whitening(*totals[length], values[:components], directions[:, :components], float(np.trace(covariance)))

    def whitened_products(rows: np.ndarray) -> np.ndarray:
        w = fits[rows.shape[1]]
        whitened = w.apply(w.rows * rows - w.sums)
        return whitened.T @ whitened

    errors = {length: float(np.abs(x / fits[length].rows - np.eye(len(x))).max())
              for length, x in _added(vectors, whitened_products, np.float64).items()}
    return fits, errors


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The whitened components of every row of ``vectors(vec_id, embedding)``, one in each row.

    ``component`` counts from 1 by falling variance; ``whitened`` is the vector's deviation from the
    mean in that direction over its standard deviation; ``explained`` is the component's share of all
    variance. ``deviation`` is the squared distance from the mean times ``n`` squared, exactly, and
    null where a long can't hold it. ``identity_error`` is how far the whitened vectors' covariance
    is from the identity.

    Null vectors and vectors with null or non-finite entries are left out. Repeated rows and null ids
    count like all others. Vectors of different lengths are whitened apart. Directions in which all
    vectors agree have no component, so equal vectors, or a single one, give no rows. Other columns
    are not read.
    """
    good = usable_vectors(vectors)
    fits, errors = fit(good, components)
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def project(batches):
        for batch in batches:
            for at, rows in _by_length(batch):
                w = fits[rows.shape[1]]
                found = len(w.variances)
                away = w.rows * rows - w.sums
                squares = np.repeat((away * away).sum(1), found)
                too_large = np.repeat((away.astype(np.float64) ** 2).sum(1) >= _LONG, found)
                size = len(at) * found
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(np.repeat(at, found))),
                     pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(at))),
                     pa.array(np.full(size, w.rows)), pa.array(squares, mask=too_large),
                     pa.array(w.apply(away).ravel()), pa.array(np.tile(w.variances / (w.total_variance or 1), len(at))),
                     pa.array(np.full(size, errors.get(rows.shape[1], 0.0)))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return good.mapInArrow(project, f"vec_id {kind}, component int, n long, deviation long, whitened double, "
                                    "explained double, identity_error double")

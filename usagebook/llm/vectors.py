"""Vectors grouped around pivots, for comparing all rows without moving all rows everywhere."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagebook.llm.tables import drawn

MOST_CELLS = 1024


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that have components, all of them finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)


def same_length(vectors: DataFrame) -> list[DataFrame]:
    """The vectors apart by their length, as only those of one length can be compared; an empty table gives one."""
    length = F.size("embedding")
    found = sorted(r.n for r in vectors.select(length.alias("n")).distinct().collect())
    return [vectors.where(length == n) for n in found or [0]]


def matrix(column: pd.Series) -> np.ndarray:
    """A column of vectors as rows of doubles."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 1))


def pivots(vectors: DataFrame, rows: int, per_cell: int) -> np.ndarray:
    """Some vectors to group the others around: one for each ``per_cell`` rows, at most ``MOST_CELLS``."""
    n = min(MOST_CELLS, max(1, -(-rows // per_cell)))
    return matrix(drawn(vectors.select("vec_id", "embedding"), n, "vec_id").toPandas()["embedding"])


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point its nearest centre and the distance to it."""
    squares = (centres ** 2).sum(1)
    cell = np.concatenate([(squares - 2 * (points[a:a + 8192] @ centres.T)).argmin(1)
                           for a in range(0, len(points), 8192)] or [np.zeros(0, np.int64)])
    return cell, np.linalg.norm(points - centres[cell], axis=1)

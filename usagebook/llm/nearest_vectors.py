"""Exact search for the vectors with the highest inner products, as a join of Voronoi cells.

Queries and data are grouped around the same pivots. From the size and radius of each cell follows
how large the products between two cells can be at most, and how large the best ones must be at
least; data cells that cannot reach a query cell's best are not sent to it. Each task then solves
one query cell against one part of the data, and the best of all tasks are merged.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagebook.llm.tables import written
from usagebook.llm.vectors import matrix, nearest, pivots, same_length, usable

PER_CELL = 16_384
PART = 8_192


def needed_cells(centres: np.ndarray, query_radius: np.ndarray, data_radius: np.ndarray, data_count: np.ndarray,
                 best: int) -> np.ndarray:
    """Which data cells (columns) can hold one of the ``best`` products of a query cell (rows).

    A radius below 0 marks an empty cell. A query may be a data row itself, which doesn't count.
    """
    norm = np.linalg.norm(centres, axis=1)
    q, d = np.maximum(query_radius, 0)[:, None], np.maximum(data_radius, 0)[None]
    spread = q * norm[None] + d * norm[:, None] + q * d
    middle = centres @ centres.T
    slack = 1e-9 * (np.abs(middle) + spread) + 1e-6
    low = np.where(data_count[None] > 0, middle - spread - slack, -np.inf)
    order = np.argsort(-low, axis=1)
    enough = np.cumsum(data_count[order], axis=1) > best
    at = np.where(enough.any(1), enough.argmax(1), low.shape[1] - 1)
    least = np.where(enough.any(1), np.take_along_axis(low, np.take_along_axis(order, at[:, None], 1), 1)[:, 0], -np.inf)
    return (middle + spread + slack >= least[:, None]) & (query_radius[:, None] >= 0) & (data_count[None] > 0)


def best_products(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, best: int) -> pd.DataFrame:
    """The highest products of each query with rows of other ids; of equal ones those with smaller ids."""
    order = np.argsort(ids, kind="stable")
    data, ids = data[order], ids[order]
    largest = max(np.abs(queries).max(initial=0), np.abs(data).max(initial=0))
    exact = largest * largest * data.shape[1] < 2 ** 53
    out = []
    for a in range(0, len(queries), 256):
        q = queries[a:a + 256]
        score = q @ data.T if exact else np.array([[sum(int(x) * int(y) for x, y in zip(u, v)) for v in data] for u in q], object)
        for row, own in zip(score, query_ids[a:a + 256]):
            if exact and len(row) > best + 1:
                # Everything above the last place, and ties on it in order of their ids.
                last = np.partition(row, len(row) - best - 1)[len(row) - best - 1]
                at = np.flatnonzero(row >= last)
            else:
                at = np.arange(len(row))
            at = at[ids[at] != own]
            at = np.array(sorted(at, key=lambda i: (-row[i], ids[i])))[:best].astype(np.int64)
            out.append(pd.DataFrame({"query_id": own, "vec_id": ids[at], "score": [int(x) for x in row[at]]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def search(vectors: DataFrame, is_query, best: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``best`` other rows for each row where ``is_query`` holds.

    The score is the inner product of the vectors after turning each component x into
    floor(``scale`` * x); ties go to the smaller id. Vectors that are null, empty, or that hold a null
    or non-finite component take no part, nor do rows with a null id. Vectors are compared with those
    of their own length. Rows equal in id and vector are one, and rows that share an id are not
    matched with each other. Other columns are not read.
    """
    good = usable(vectors).dropDuplicates(["vec_id", "embedding"])
    return functools.reduce(DataFrame.unionByName, [_search(v, is_query, best, scale) for v in same_length(good)])


def _search(good: DataFrame, is_query, best: int, scale: int) -> DataFrame:
    spark = good.sparkSession
    centres = np.floor(scale * pivots(good, good.count(), PER_CELL))
    sent = spark.sparkContext.broadcast(centres)

    @F.pandas_udf("cell int, away double")
    def place(column: pd.Series) -> pd.DataFrame:
        cell, away = nearest(np.floor(scale * matrix(column)), sent.value) if len(column) else ([], [])
        return pd.DataFrame({"cell": cell, "away": away})

    placed = written(good.withColumn("query", is_query).withColumn("p", place("embedding")).select(
        "vec_id", "embedding", "query", "p.cell", "p.away"), "voronoi")
    # One row per cell, and the number of cells is bounded.
    cells = placed.groupBy("cell").agg(F.max(F.when(F.col("query"), F.col("away"))).alias("q"), F.max("away").alias("d"),
                                       F.count(F.lit(1)).alias("n")).toPandas()
    size = len(centres)
    query_radius, data_radius, count = np.full(size, -1.0), np.full(size, -1.0), np.zeros(size, np.int64)
    at = cells["cell"].to_numpy(dtype=np.int64)
    query_radius[at], data_radius[at], count[at] = cells["q"].fillna(-1), cells["d"], cells["n"]
    needed = np.argwhere(needed_cells(centres, query_radius, data_radius, count, best)) if len(at) else []
    wanted = F.broadcast(spark.createDataFrame(
        [(int(q), int(d), int(-(-count[d] // PART))) for q, d in needed], "query_cell int, cell int, parts int"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    data = placed.join(wanted, "cell").select("vec_id", "embedding", F.lit(False).alias("query"), "query_cell", "cell", part.alias("part"))
    asked = placed.where("query").withColumnRenamed("cell", "query_cell").join(wanted, "query_cell").select(
        "vec_id", "embedding", F.lit(True).alias("query"), "query_cell", "cell",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["query"].to_numpy()
        points, ids = np.floor(scale * matrix(rows["embedding"])), rows["vec_id"].to_numpy()
        return best_products(points[asks], ids[asks], points[~asks], ids[~asks], best)

    found = data.unionByName(asked).groupBy("query_cell", "cell", "part").applyInPandas(
        solve, "query_id long, vec_id long, score long")
    place_of = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place_of).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")

"""All pairs of embeddings above a cosine threshold, found by walking two cover trees at once.

On unit vectors a cosine is a distance. Vectors are grouped around pivots and cut into blocks, and
each block becomes a tree: a few centres cover everything within a radius, each level halves the
radius, and centres stay centres further down. Two trees are compared from the top: a pair of nodes
is dropped if no two of their members can be close enough, and counted whole if all must be.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagebook.llm.components import connected, spanning_links
from usagebook.llm.tables import written
from usagebook.llm.vectors import matrix, nearest, pivots, same_length, usable

BLOCK = 4096
RADII = (0.5, 0.25, 0.125)
SAFE = 1e-7  # more than rounding can shift a distance


def unit(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def tree_paths(points: np.ndarray) -> np.ndarray:
    """For each unit vector the row of the centre above it on every level, widest radius first."""
    n = len(points)
    cosine = points @ points.T
    owners, centres = [], np.zeros(0, np.int64)
    for radius in RADII:
        near = cosine >= 1 - radius * radius / 2
        np.fill_diagonal(near, True)
        owner = np.where(near.sum(1) == 1, np.arange(n), -1)
        rest = np.flatnonzero(owner < 0)
        # Centres of the wider level come first, so they stay centres.
        for i in np.concatenate([rest[np.isin(rest, centres)], rest[~np.isin(rest, centres)]]):
            if owner[i] < 0:
                owner[near[i] & (owner < 0)] = i
        owners.append(owner)
        centres = np.unique(owner)
    paths = np.empty((n, len(RADII)), np.int64)
    below = np.arange(n)
    for level in reversed(range(len(RADII))):
        below = owners[level][below]
        paths[:, level] = below
    return paths


class Level:
    """The nodes of one level: their centres, members, covering radii and places in the level above."""

    def __init__(self, points: np.ndarray, centre: np.ndarray):
        self.centre, self.node = np.unique(centre, return_inverse=True)
        distance = np.linalg.norm(points - points[centre], axis=1)
        self.radius = np.zeros(len(self.centre))
        np.maximum.at(self.radius, self.node, distance)
        self.members = np.argsort(self.node, kind="stable")
        self.begin = np.searchsorted(self.node[self.members], np.arange(len(self.centre) + 1))

    def of(self, node: int) -> np.ndarray:
        return self.members[self.begin[node]:self.begin[node + 1]]


def _products(begin_x, size_x, begin_y, size_y) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All combinations of two ranges for each row, and the row they come from."""
    total = size_x * size_y
    row = np.repeat(np.arange(len(total)), total)
    k = np.arange(int(total.sum())) - np.repeat(np.cumsum(total) - total, total)
    return begin_x[row] + k // size_y[row], begin_y[row] + k % size_y[row], row


def count_links(points: np.ndarray, copies: np.ndarray, paths: np.ndarray, second: np.ndarray,
                threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the trees of two blocks, or within one if ``second`` is nowhere true.

    Returns how many vectors each row links to, copies included, and links that connect what is linked.
    """
    n, reach = len(points), np.sqrt(2 - 2 * threshold)
    levels = [Level(points, paths[:, k]) for k in range(paths.shape[1])] + [Level(points, np.arange(n))]
    linked, ends_a, ends_b = np.zeros(n, np.int64), [], []

    def all_linked(level: Level, x: int, y: int) -> None:
        p, q = level.of(x), level.of(y)
        linked[p] += copies[q].sum()
        if x == y:
            linked[p] -= copies[p]
        else:
            linked[q] += copies[p].sum()
        ends_a.extend((p, q))
        ends_b.extend((np.full(len(p), q[0]), np.full(len(q), p[0])))

    def walk(depth: int, x: np.ndarray, y: np.ndarray, distance: np.ndarray) -> None:
        """Go on with pairs of nodes of one level whose centres' distances are known."""
        level = levels[depth]
        if depth == len(levels) - 1:
            close = (x != y) & (np.einsum("ij,ij->i", points[level.centre[x]], points[level.centre[y]]) >= threshold)
            p, q = level.centre[x[close]], level.centre[y[close]]
            np.add.at(linked, p, copies[q])
            np.add.at(linked, q, copies[p])
            ends_a.append(p)
            ends_b.append(q)
            return
        spread = level.radius[x] + level.radius[y]
        inside = (distance + spread <= reach - SAFE) & (spread > 0)
        for i in np.flatnonzero(inside):
            all_linked(level, x[i], y[i])
        going = (distance <= spread + reach + SAFE) & ~inside
        x, y = x[going], y[going]
        below = levels[depth + 1]
        parent = level.node[below.centre]
        order = np.argsort(parent, kind="stable")
        begin = np.searchsorted(parent[order], np.arange(len(level.centre) + 1))
        size = np.diff(begin)
        for part in np.split(np.arange(len(x)), np.flatnonzero(np.diff(np.cumsum(size[x] * size[y]) // 200_000)) + 1):
            a, b, row = _products(begin[x[part]], size[x[part]], begin[y[part]], size[y[part]])
            a, b = order[a], order[b]
            once = (x[part][row] != y[part][row]) | (a <= b)
            a, b = a[once], b[once]
            for k in range(0, len(a), 200_000):
                u, v = a[k:k + 200_000], b[k:k + 200_000]
                walk(depth + 1, u, v, np.linalg.norm(points[below.centre[u]] - points[below.centre[v]], axis=1))

    top = levels[0]
    other = second[top.centre]
    left, right = (np.flatnonzero(~other), np.flatnonzero(other)) if other.any() else (np.arange(len(other)),) * 2
    # A first look at all pairs of top nodes in single precision, with room for its rounding.
    rough = points[top.centre].astype(np.float32)
    widest = top.radius[right].max(initial=0)
    for k in range(0, len(left), 1024):
        part = left[k:k + 1024]
        limit = np.minimum(top.radius[part] + widest + reach, 2)
        i, j = np.nonzero(rough[part] @ rough[right].T >= (1 - limit * limit / 2 - 1e-4).astype(np.float32)[:, None])
        x, y = part[i], right[j]
        if not other.any():
            x, y = x[x <= y], y[x <= y]
        walk(0, x, y, np.linalg.norm(points[top.centre[x]] - points[top.centre[y]], axis=1))
    a, b = (np.concatenate(e) if e else np.zeros(0, np.int64) for e in (ends_a, ends_b))
    return linked, *spanning_links(n, a, b)


def _blocks(texts: DataFrame, rows: int, reach: float) -> DataFrame:
    """The vectors with their trees, once for each pair of blocks (``task``) that may hold links."""
    spark = texts.sparkSession
    centres = pivots(texts, rows, 4 * BLOCK)
    centres = unit(centres) if len(centres) else centres
    sent = spark.sparkContext.broadcast(centres)

    @F.pandas_udf("cell int, away double")
    def place(column: pd.Series) -> pd.DataFrame:
        cell, away = nearest(unit(matrix(column)), sent.value) if len(column) else ([], [])
        return pd.DataFrame({"cell": cell, "away": away})

    placed = written(texts.withColumn("p", place("embedding")).select("*", "p.cell", "p.away").drop("p"), "cells")
    cells = placed.groupBy("cell").agg(F.max("away").alias("radius"), F.count(F.lit(1)).alias("n")).toPandas()
    cell, radius = cells["cell"].to_numpy(), cells["radius"].to_numpy()
    blocks = -(-cells["n"].to_numpy() // BLOCK)
    apart = np.linalg.norm(centres[cell][:, None] - centres[cell][None], axis=2) if len(cell) else np.zeros((0, 0))
    pairs = [(int(cell[i]), int(blocks[i]), int(cell[j]), int(blocks[j]))
             for i, j in np.argwhere(apart <= radius[:, None] + radius[None] + reach + SAFE)]
    # At most the square of the number of cells, which is bounded.
    near = F.broadcast(spark.createDataFrame(pairs, "cell int, blocks int, other_cell int, other_blocks int"))
    sizes = F.broadcast(near.select("cell", "blocks").distinct())
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["vec_id"].to_numpy()
        return rows.assign(path=list(ids[tree_paths(unit(matrix(rows["embedding"])))]))

    trees = placed.drop("away").join(sizes, "cell").withColumn("block", block).drop("blocks")
    trees = trees.groupBy("cell", "block").applyInPandas(
        grow, "vec_id long, embedding array<float>, copies long, cell int, block int, path array<long>")
    own = F.struct("cell", "block")
    other = F.struct(F.col("other_cell").alias("cell"), F.col("other_block").alias("block"))
    return trees.join(near.drop("blocks"), "cell").withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))).select(
        "vec_id", "embedding", "copies", "path", (own > other).alias("second"),
        F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")).alias("task"))


def link_embeddings(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other vectors with a cosine of at least ``threshold``, ``component_id`` is
    the smallest id that links lead to, the vector's own included, and ``kept`` marks that vector.
    Vectors that are null, empty, zero, or that hold a null or non-finite component link with nothing,
    nor do rows with a null id. Vectors are compared with those of their own length. Rows that share
    id and vector count as copies of each other. Other columns are not read.
    """
    good = usable(vectors).where(F.exists("embedding", lambda x: x != 0)).withColumn("embedding", F.col("embedding").cast("array<float>"))
    linked = functools.reduce(DataFrame.unionByName, [_linked(v, threshold) for v in same_length(good)])
    each = linked.groupBy("vec_id").agg(F.max("n").alias("n"), F.min("component").alias("component"))
    own = F.col("vec_id")
    return vectors.select("vec_id").join(each, "vec_id", "left").select(
        own, F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", own).cast("long").alias("component_id"),
        F.coalesce(F.col("component") == own, F.lit(True)).alias("kept"))


def _linked(good: DataFrame, threshold: float) -> DataFrame:
    """``vec_id, n, component`` for vectors of one length, as ``link_embeddings`` counts them."""
    # Equal vectors are compared once.
    key = F.xxhash64("embedding", F.lit(1))
    same = written(good.groupBy(key.alias("key"), "embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")),
                   "vectors")
    rows = same.count()

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["vec_id"].to_numpy()
        order = np.argsort(ids)
        paths = order[np.searchsorted(ids[order], matrix(rows["path"]).astype(np.int64))]
        linked, a, b = count_links(unit(matrix(rows["embedding"])), rows["copies"].to_numpy(), paths,
                                   rows["second"].to_numpy(), threshold)
        to = np.arange(len(ids))
        to[a] = b
        return pd.DataFrame({"a": ids, "b": ids[to], "linked": linked})[linked > 0]

    found = written(_blocks(same.drop("key"), rows, float(np.sqrt(2 - 2 * threshold))).groupBy("task").applyInPandas(
        compare, "a long, b long, linked long"), "vector_links")
    links = found.groupBy("a").agg(F.sum("linked").alias("linked"))
    groups = connected(found.select("a", "b"))
    distinct = same.join(links, same.vec_id == links.a, "left").join(groups, same.vec_id == groups.node, "left").select(
        "key", F.col("vec_id").alias("first"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n"),
        F.coalesce("component", "vec_id").alias("component"))
    return good.select("vec_id", key.alias("key")).join(distinct, "key").select("vec_id", "n", "component")

"""Catalog maintenance as set operations: keyed lookups, appends, deletes and updates.

Stored tables are immutable Parquet; every operator returns the next state
of a table (or the rows asked for) and leaves writing to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagebook.functions.joins import broadcast_if_small


class KeyClash(ValueError):
    """A batch repeats a key or collides with a stored key."""


def key_lookup(table: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Stored rows whose key equals a requested key exactly; each row once, however often requested."""
    return table.join(broadcast_if_small(keys.select(*on).distinct()), on, "left_semi").select(*table.columns)


def key_clashes(stored: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Batch keys that repeat within the batch or already exist in ``stored``."""
    repeated = batch.groupBy(*key).count().filter(F.col("count") > 1).select(*key)
    existing = batch.select(*key).distinct().join(stored.select(*key), key, "left_semi")
    return repeated.unionByName(existing).distinct()


def append_unique(stored: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Stored rows plus the batch, refusing the whole batch on any key clash."""
    clashes = key_clashes(stored, batch, key)
    if not clashes.isEmpty():
        sample = [tuple(r) for r in clashes.limit(5).collect()]
        raise KeyClash(f"batch rejected: keys already present or repeated, e.g. {sample}")
    return stored.unionByName(batch.select(*stored.columns))


def append_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows plus every batch row, with no deduplication."""
    return stored.unionByName(batch.select(*stored.columns))


def rows_from_arrays(arrays: DataFrame, columns: list[str]) -> DataFrame:
    """Rows from parallel arrays (one array column per field), zipped by position."""
    return arrays.select(F.inline(F.arrays_zip(*[F.col(c) for c in columns]))).select(*columns)


def delete_outcomes(table: DataFrame, requested: DataFrame, key: str,
                    references: list[tuple[DataFrame, str]]) -> DataFrame:
    """Outcome per distinct requested id: 'refused' (still referenced), 'deleted' or 'unknown'."""
    req = requested.select(F.col(key).alias("id")).distinct()
    known = table.select(F.col(key).alias("id"), F.lit(True).alias("known")).distinct()
    refs = None
    for df, col in references:
        part = df.select(F.col(col).alias("id")).filter(F.col("id").isNotNull()).distinct()
        refs = part if refs is None else refs.unionByName(part)
    refs = refs.distinct().withColumn("referenced", F.lit(True))
    out = req.join(known, "id", "left").join(refs, "id", "left")
    return out.select("id", F.when(F.col("referenced").isNotNull(), "refused")
                      .when(F.col("known").isNotNull(), "deleted").otherwise("unknown").alias("outcome"))


def apply_deletes(table: DataFrame, outcomes: DataFrame, key: str) -> DataFrame:
    """The table without the rows whose delete went through; nothing cascades."""
    gone = outcomes.filter(F.col("outcome") == "deleted").select(F.col("id").alias(key))
    return table.join(gone, key, "left_anti")


def bulk_update(table: DataFrame, changes: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` for keys present in ``changes`` (null can be assigned); others unchanged.

    A key that occurs twice in ``changes`` has no single new value, so the whole batch is refused.
    """
    repeated = changes.groupBy(*key).count().filter(F.col("count") > 1)
    if not repeated.isEmpty():
        raise KeyClash(f"changes rejected: keys repeated, e.g. {[tuple(r) for r in repeated.select(*key).limit(5).collect()]}")
    ch = changes.select(*key, *[F.col(c).alias(f"__new_{c}") for c in columns]).withColumn("__hit", F.lit(True))
    joined = table.join(ch, key, "left")
    return joined.select(*[
        F.when(F.col("__hit").isNotNull(), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in columns
        else F.col(c) for c in table.columns])

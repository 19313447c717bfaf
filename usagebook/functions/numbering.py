"""Gapless numbers in key order, without gathering the rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagebook.sources.tables import checkpointed

# A row's increasing id holds its partition above this bit and its place in the partition below.
PLACE_BITS = 33


def numbered(df: DataFrame, *order: str, first: int = 0, column: str = "id") -> DataFrame:
    """``df`` with ``column`` counting up from ``first`` in the order of ``order``, which should be unique.

    Rows are sorted by key range; each range then starts where the rows before it end. The sorted
    rows are saved once, as ranges come from a sample and would differ if they were drawn again.
    """
    placed = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", PLACE_BITS)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    within = F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    # One row per partition, so always small.
    return placed.join(F.broadcast(starts), part == F.col("part")).select(
        *df.columns, (F.col("start") + within + first).cast("long").alias(column))

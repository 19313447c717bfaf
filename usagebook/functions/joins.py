"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parquet bytes up to which a dimension is sent to every task. Beyond it the join is left to the
# planner (sort-merge, or an adaptive broadcast when the size at run time turns out small).
BROADCAST_BYTES = 16 << 20


def broadcast_if_small(df: DataFrame, bounded_by: DataFrame | None = None, per_row: int = 1) -> DataFrame:
    """Mark ``df`` for broadcast if the optimizer's size estimate proves it small.

    The estimate is that of ``df`` itself or, when ``df`` is derived by joins, windows or aggregates,
    that of the table ``bounded_by`` it comes from, each of whose rows yields at most ``per_row`` rows
    of ``df``. It comes from file sizes, so no job runs while a plan is built.
    """
    source = df if bounded_by is None else bounded_by
    estimate = source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(df) if 0 <= estimate * per_row <= BROADCAST_BYTES else df

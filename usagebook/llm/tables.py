"""Reading the text tables, keeping intermediate results, and feeding texts to numpy in bounded pieces."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagebook.sources.tables import new_run_dir, table_path

# Characters of text that are worked on at once. One longer text is a piece of its own.
CHARACTERS_AT_ONCE = 1 << 20
# The same where arrays take many bytes for each character.
FEWER_CHARACTERS = 1 << 18


def prepare_text_session(spark: SparkSession) -> None:
    """Texts are long, so Python workers get fewer rows and bytes at a time than Spark sends by default."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare_text_session(spark)
    return spark.read.parquet(table_path(folder, name))


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once, stored under the session's shared work folder and read back.

    Later steps then depend on the stored files alone, so losing an executor costs no recomputation.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, label)}.parquet"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def give_back_memory() -> None:
    """Return freed memory to the system.

    Python workers stay alive between tasks. Left alone, each idle one holds what its largest task needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have and need it
    if trim is not None:
        trim(0)


def tidy(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``step``, giving back the memory of each task at its end."""
    @functools.wraps(step)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        give_back_memory()

    return run


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                at_once: int = CHARACTERS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts together hold at most about ``at_once`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                          dtype=np.int64)
        begin = 0
        while begin < batch.num_rows:
            before = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, before + at_once, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def larger(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``rows`` rows, but for the last one."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, a null counting as an empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def drawn(df: DataFrame, rows: int, key: str) -> DataFrame:
    """At most ``rows`` rows, spread evenly over the table by a hash of their ``key``.

    Tasks pass on little more than the rows that are wanted, however many tasks there are.
    """
    total, scale = df.count(), 1 << 40
    h = F.xxhash64(key)
    some = df if total <= rows else df.where(F.pmod(h, F.lit(scale)) < int(scale * min(1, 1.2 * rows / total)) + 1)
    return some.orderBy(h, key).limit(rows)


def drawn_evenly(df: DataFrame, rows: int, key: str, group: str) -> DataFrame:
    """About ``rows`` rows, as many of each ``group`` as the others' sizes allow, spread by a hash of their ``key``.

    Small groups are taken whole. Only the groups' sizes reach the driver; beyond ``rows`` groups, the largest count.
    """
    scale = 1 << 40
    sizes = df.groupBy(group).count().orderBy(F.desc("count"), group).limit(rows).collect()
    left, shares = rows, {}
    for i, r in enumerate(reversed(sizes)):  # the smallest first: what they leave goes to the others
        wanted = left // (len(sizes) - i)
        shares[r[group]] = int(scale * min(1, wanted / r["count"])) + 1
        left -= min(wanted, r["count"])
    if not shares:
        return df.limit(0)
    limits = df.sparkSession.createDataFrame(list(shares.items()), f"{group} {df.schema[group].dataType.simpleString()}, share long")
    return df.join(F.broadcast(limits), group).where(F.pmod(F.xxhash64(key), F.lit(scale)) < F.col("share")).select(*df.columns)


def held_out(id_column: str = "doc_id"):
    """True for the fifth of all rows that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))

"""The three snapshot listings as one stream, and exactly-once batch commits.

Snapshot exports land as Parquet files named ``<listing>*.parquet`` in a
landing folder (one new file per export). The three listings are read as
file streams with their explicit schemas and unioned into one stream of
tagged rows, so a micro-batch sees every listing's new rows together.

Micro-batches are written by :class:`BatchCommitLog`: each attempt writes a
fresh folder and then atomically creates the batch's commit marker. A batch
replayed after a failure finds its marker and is skipped; a half-written
attempt is never read because it has no marker. Nothing is ever deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagebook.sources import schemas

LISTINGS = {
    "app": ("app_snap", schemas.APP_SNAP),
    "process": ("process_snap", schemas.PROCESS_SNAP),
    "service_instance": ("service_instance_snap", schemas.SERVICE_INSTANCE_SNAP),
}


def listing_stream(spark: SparkSession, landing: str, table: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).parquet(os.path.join(landing, f"{table}*.parquet"))


def unified_stream(spark: SparkSession, landing: str, listings=("app", "process", "service_instance")) -> DataFrame:
    """One stream of ``(listing, snapshot_ts, received_at, app, process, service_instance)`` rows.

    Exactly one of the three struct columns is set per row: the listing's
    original row, untouched.
    """
    parts = []
    for name in listings:
        table, schema = LISTINGS[name]
        s = listing_stream(spark, landing, table, schema)
        cols = [F.lit(name).alias("listing"), "snapshot_ts", "received_at"]
        for other in LISTINGS:
            if other == name:
                cols.append(F.struct(*[F.col(c) for c in schema.fieldNames()]).alias(other))
            else:
                cols.append(F.lit(None).cast(LISTINGS[other][1]).alias(other))
        parts.append(s.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_listing(rows: DataFrame, name: str) -> DataFrame:
    """The original rows of one listing from a unified batch or staging table."""
    return rows.filter(F.col("listing") == name).select(f"{name}.*")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class BatchCommitLog:
    """Exactly-once bookkeeping for ``foreachBatch`` writers under one state folder."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir
        self.commits = os.path.join(state_dir, "commits")
        self._attempts: dict[int, str] = {}  # markers never change, so each is read once

    def committed(self) -> dict[int, str]:
        """Committed batch id -> attempt folder name."""
        fs, p = _fs(self.spark, self.commits)
        if not fs.exists(p):
            return {}
        out = {}
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("batch-"):
                batch_id = int(name[len("batch-"):])
                if batch_id not in self._attempts:
                    stream = fs.open(st.getPath())
                    self._attempts[batch_id] = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
                    stream.close()
                out[batch_id] = self._attempts[batch_id]
        return out

    def is_committed(self, batch_id: int) -> bool:
        return batch_id in self.committed()

    def new_attempt(self, batch_id: int) -> str:
        return os.path.join(self.state_dir, "batches", f"batch={batch_id}", f"attempt={uuid.uuid4().hex}")

    def commit(self, batch_id: int, attempt_dir: str) -> None:
        attempt = os.path.basename(attempt_dir)[len("attempt="):]
        # The marker is named by the batch alone, so a second attempt of it can't commit too.
        fs, p = _fs(self.spark, os.path.join(self.commits, f"batch-{batch_id}"))
        marker = fs.create(p, False)
        marker.write(bytearray(attempt, "utf-8"))
        marker.close()

    def attempt_dirs(self) -> list[tuple[int, str]]:
        """Committed attempt folders in batch order (one commit per batch)."""
        return [(bid, os.path.join(self.state_dir, "batches", f"batch={bid}", f"attempt={a}"))
                for bid, a in sorted(self.committed().items())]

    def read(self, table: str, schema=None) -> DataFrame | None:
        """``table`` over all committed attempts in one scan, with a ``batch_id`` column.

        Files of uncommitted attempts are dropped by a semi join on the
        (batch, attempt) pairs of the commit log, which has one row per batch.
        """
        committed = self.committed()
        pattern = os.path.join(self.state_dir, "batches", "batch=*", "attempt=*", f"{table}.parquet")
        fs, p = _fs(self.spark, pattern)
        if not committed or not fs.globStatus(p):
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        df = reader.parquet(pattern)
        path = F.col("_metadata.file_path")
        df = df.withColumn("batch_id", F.regexp_extract(path, r"batch=(\d+)/", 1).cast("long")).withColumn(
            "attempt", F.regexp_extract(path, r"attempt=([0-9a-f]+)/", 1))
        ok = self.spark.createDataFrame(sorted(committed.items()), "batch_id long, attempt string")
        return df.join(F.broadcast(ok), ["batch_id", "attempt"], "left_semi").drop("attempt")

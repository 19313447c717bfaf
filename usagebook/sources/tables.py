"""Loading the stored tables of one deployment folder.

Every table lives as ``<folder>/<name>.parquet`` and is read with its explicit
schema. Column pruning and filters reach the Parquet scan because each
operator selects only what it needs after this lazy read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from usagebook.sources import schemas


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the charging rules depend on.

    Hours, days and months are cut in UTC unless a job says otherwise, so the
    session zone must be UTC; adaptive execution re-plans joins and splits
    skewed partitions (one shared gateway resource can hold a large share of
    all measurements).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Overflow and division by zero must fail a job instead of giving a wrong charge.
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the stored tables of one folder: ``Tables(spark, d).usage_reading``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare_session(spark)
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for written state and lineage cuts.

    A cluster names it in ``spark.checkpoint.dir``; that setting is always
    honoured. Only when it is unset (a bare local session) is a folder chosen
    here and recorded as the session's checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        import tempfile

        folder = tempfile.mkdtemp(prefix="usagebook-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the shared work folder, with its lineage cut.

    For a small intermediate result that several branches of one plan read:
    they then read the saved files instead of recomputing it from the facts.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_work_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work folder for one run's outputs."""
    return os.path.join(shared_work_dir(spark), "usagebook", f"{label}-{uuid.uuid4().hex}")

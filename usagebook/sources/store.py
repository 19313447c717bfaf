"""A log-structured store of usage tables over plain Parquet folders.

The stored state is a list of folders, oldest first: the base deployment
folder, then one output folder per recording or posting run. Each folder
holds ``<table>.parquet`` (a file or a folder of part files). A table is
the union of its rows over all folders, starting at the newest folder that
marks its version as a full replacement (``<table>.replaces``): appends
(facts, readings, discovered dimensions) just add rows, while a run that
rewrites a table whole (merged report nodes, upserted resources) starts it
afresh.

Runs never modify an existing folder and end with a marker, before which nothing
of them is read, so a crashed run leaves the previous state intact and is simply
repeated into a fresh folder. Of the tables in ``VERSIONED`` a run writes only the rows that it
changes: of rows with one key, the newest counts. A run may also write the facts of some readings
anew, for instance with their prices; these then stand in for the older rows.
"""

from __future__ import annotations

import functools
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagebook.sources import schemas
from usagebook.sources.tables import prepare_session, table_path

log = logging.getLogger(__name__)

# Dimension tables discovered by recording that the base folder may lack.
EXTRA_SCHEMAS = {"resource_kind": schemas.RESOURCE_KIND, "meter": schemas.METER}


# Tables with row versions, and their keys.
VERSIONED = {"resource_node": ["customer_id", "resource_natural_id"]}

# Marks a run folder whose tables are complete.
FINISHED = "finished"
# The readings whose facts a run has written anew, as a table of ``reading_id``.
REPLACED_READINGS = "replaced_reading"


def finish_run(spark: SparkSession, folder: str) -> None:
    """Make a run's tables visible, all at once; the last step of every job that writes."""
    fs, marker = fs_path(spark, os.path.join(folder, FINISHED))
    fs.create(marker, True).close()


def _schema(name: str):
    return schemas.TABLES.get(name) or EXTRA_SCHEMAS[name]


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = fs_path(spark, path)
    return fs.exists(hpath)


def _marker(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.replaces")


class StoredTables:
    """Read the current state of every table across a list of folders."""

    def __init__(self, spark: SparkSession, folders: list[str]):
        self.spark = prepare_session(spark)
        self.folders = list(folders)

    def with_run(self, folder: str) -> "StoredTables":
        return StoredTables(self.spark, self.folders + [folder])

    def _read(self, folder: str, name: str) -> DataFrame | None:
        path = table_path(folder, name)
        if not path_exists(self.spark, path):
            return None
        schema = _schema(name)
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def read(self, name: str) -> DataFrame:
        # Whatever a run wrote counts once the run has finished.
        finished = self.folders[:1] + [f for f in self.folders[1:] if path_exists(self.spark, os.path.join(f, FINISHED))]
        start = 0
        for i, f in enumerate(finished):
            if i > 0 and path_exists(self.spark, _marker(f, name)):
                start = i
        folders = finished[start:]
        if name in VERSIONED and len(folders) > 1:
            return self._newest_versions(folders, name)
        out = None
        for f in folders:
            replaced = table_path(f, REPLACED_READINGS)
            if name == "usage_measurement" and out is not None and path_exists(self.spark, replaced):
                # The run rewrote all facts of these readings (a few hundred ids a month).
                out = out.join(self.spark.read.parquet(replaced), "reading_id", "left_anti").select(*out.columns)
            part = self._read(f, name)
            if part is not None:
                out = part if out is None else out.unionByName(part)
        return self.spark.createDataFrame([], _schema(name)) if out is None else out

    def _newest_versions(self, folders: list[str], name: str) -> DataFrame:
        parts = [(i, self._read(f, name)) for i, f in enumerate(folders)]
        rows = [part.withColumn("version", F.lit(i)) for i, part in parts if part is not None]
        if not rows:
            return self.spark.createDataFrame([], _schema(name))
        key, columns = VERSIONED[name], _schema(name).fieldNames()
        others = F.struct(*(c for c in columns if c not in key))
        return functools.reduce(DataFrame.unionByName, rows).groupBy(*key).agg(
            F.max_by(others, F.struct("version", others)).alias("row")).select(
            *(c if c in key else F.col(f"row.{c}").alias(c) for c in columns))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or (name not in schemas.TABLES and name not in EXTRA_SCHEMAS):
            raise AttributeError(name)
        return self.read(name)


def compact_store(store: StoredTables, out_folder: str, tables: list[str] | None = None) -> StoredTables:
    """Write the current rows of every table into one folder, each marked as a full version.

    Long-running recording adds one folder per run; compacting them into a
    fresh folder keeps later reads to a single scan per table. Returns a store
    over the compacted folder alone.
    """
    names = tables or [n for n in list(schemas.TABLES) + list(EXTRA_SCHEMAS)
                       if n not in ("app_snap", "process_snap", "service_instance_snap")]
    for name in names:
        write_table(store.read(name), out_folder, name, replaces=True)
    finish_run(store.spark, out_folder)
    return StoredTables(store.spark, [out_folder])


# Rows that one task sorts in memory. Repeated ids compress so well that the bytes of a shuffle or file say little about them.
ROWS_PER_TASK = 500_000


def tasks_for(rows: int) -> int:
    """How many tasks share ``rows`` rows, so that none has to spill them when it sorts."""
    return max(1, -(-rows // ROWS_PER_TASK))


def write_table(df: DataFrame, folder: str, name: str, partition_by: str | None = None,
                replaces: bool = False, together: str | None = None, rows: int | None = None) -> str:
    """Write one table of a run folder; the run folder is new, so nothing is overwritten.

    ``replaces`` marks the written rows as the table's complete new version. Rows with one value of
    ``together``, such as a long id that returns every hour, lie next to each other in a file, which then
    hardly grows by repeating it. If the number of ``rows`` is known, each task gets a like share of them.
    """
    path = table_path(folder, name)
    if partition_by and together and rows is not None:
        df = df.repartitionByRange(tasks_for(rows), partition_by, together)
    elif partition_by:
        # Let adaptive execution size the write tasks per partition value:
        # small days are coalesced, heavy ones split across several files.
        df = df.hint("rebalance", partition_by)
    if together:
        df = df.sortWithinPartitions(*([partition_by] if partition_by else []), together)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    if replaces:
        spark = df.sparkSession
        fs, hpath = fs_path(spark, _marker(folder, name))
        fs.create(hpath, False).close()
    log.info("wrote %s", path)
    return path


def read_written(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def with_reading_day(measurements: DataFrame, created_at: str = "reading_created_at") -> DataFrame:
    """Add the ``reading_day`` partition column (UTC date of the reading, ``yyyy-MM-dd``).

    Day partitions keep file counts sane for hourly appends while still
    letting a month's jobs prune to 28-31 partitions.
    """
    return measurements.withColumn("reading_day", F.date_format(created_at, "yyyy-MM-dd"))
